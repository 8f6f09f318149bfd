"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are hashed, and the digests are shuffled into
the same buckets for a sort-merge join. Neither the index nor the text is shuffled, and each batch only appends files.
"""

from __future__ import annotations

import json
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.documents import TEXT_HASH_SQL, read_table, prepare_texts
from tablewarden.operators.joins import join_dimension
from tablewarden.session import generate_output_path, spool, spool_and_count
from tablewarden.sources.folders import Folder

_NORMALISED_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LAYOUT_FILE = "_layout.json"


def exact_duplicates(
    spark: SparkSession, source: str, index: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Add the documents to the digest index at ``index``, or to a new index, and flag which ones to keep."""
    return deduplicate(read_table(spark, source), index, deliveries).drop("text_hash")


def deduplicate(
    docs: DataFrame, index_path: str | None = None, deliveries: int = 1
) -> DataFrame:
    """Return one row per document with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after lowercasing A-Z; null text equals empty text. If the index already
    has a document for a text, that document is kept. Otherwise the one with the largest id is kept, with null ids
    ranked last. Duplicate rows get the same decision, and each counts toward ``group_size``, the number of rows in
    ``docs`` with that text. Rerunning the same documents is idempotent: neither the index nor the result changes.

    ``deliveries`` is the number of batches to commit, split by id range with the highest range first. Batching does
    not affect the result, but a failed backfill retains the batches it has already committed.
    """
    digests = prepare_texts(docs).selectExpr(
        "doc_id", TEXT_HASH_SQL, f"unhex(sha2({_NORMALISED_TEXT_SQL}, 256)) AS digest"
    )
    digests, min_id, max_id = spool_and_count(digests, "min(doc_id)", "max(doc_id)")
    ids_per_batch = (max_id - min_id) // deliveries + 1
    batch_id_sql = f"({max_id}BD - nvl(doc_id, {min_id})) DIV {ids_per_batch}"
    with DigestIndex(
        docs.sparkSession, index_path or generate_output_path(docs.sparkSession)
    ) as digest_index:
        for batch_id in range(deliveries):
            digest_index.add(digests.filter(f"{batch_id_sql} = {batch_id}"))
        groups = digest_index.merged_with(
            digests.groupBy("digest").agg(F.expr("count(*) AS group_size")), "inner"
        )
    result_exprs = (
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
    return join_dimension(digests, groups, ["digest"], "inner").selectExpr(
        "doc_id", *result_exprs, "text_hash"
    )


class DigestIndex:
    """Persistent mapping from ``digest`` to ``keep_id``, stored at ``path``. Concurrent writers are not supported.

    ``buckets`` is fixed at creation and defaults to the number of shuffle partitions. Spark reads bucketing metadata
    only from its catalog, so the directory is registered as an external table for the duration of the ``with`` block.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.exists(_LAYOUT_FILE):
            layout = {
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions"))
            }
            folder.create_text(_LAYOUT_FILE, json.dumps(layout))
        self.spark, self.path = spark, folder.path
        self.buckets: int = json.loads(folder.read_text(_LAYOUT_FILE))["buckets"]
        self._table = f"digest_index_{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.spark.sql(f"DROP TABLE {self._table}")

    @property
    def entries(self) -> DataFrame:
        return self.spark.table(self._table)

    def merged_with(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join ``df``, which must be unique on ``digest``, with the index entries.

        ``df`` is written out first to discard its partitioning. Otherwise Spark might shuffle the index to match it.
        """
        return spool(df).join(self.entries.hint("merge"), "digest", how)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return new index entries for (``doc_id``, ``digest``) rows. Duplicates are aggregated before the shuffle."""
        return self.merged_with(
            digests.groupBy("digest").agg(F.expr("max(doc_id) AS keep_id")), "anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the ``unseen`` entries as one sorted file per bucket. Safe to retry after a failure."""
        self.unseen(digests).write.insertInto(self._table)
