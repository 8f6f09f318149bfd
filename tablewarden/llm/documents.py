"""Helpers for reading documents, splitting text and applying filter decisions."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.joins import broadcast_if_small
from tablewarden.operators.tasks import Batches
from tablewarden.session import checkpoint_and_count

WORDS_SQL = r"array_remove(split(text, r'[\x20\x09-\x0D]+'), '')"

# Forms a composite key with ``doc_id`` to distinguish rows with duplicate or null ids.
TEXT_HASH_SQL = "xxhash64(text) AS text_hash"

_SENTENCE_END = re.compile(r"""[.!?]["')\]»”’]*\s+|[。！？\n]\s*""")
_ROW_GROUP_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def prepare_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and the SQL ``extra_exprs`` for expensive per-document processing.

    Spark cannot split a Parquet row group, so input from a few small files is first repartitioned across all cores.
    """
    df = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "nvl(CAST(text AS STRING), '') AS text",
        *extra_exprs,
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if (
        _estimate_size_bytes(docs) < parallelism * _ROW_GROUP_BYTES
        and 0 < 2 * len(docs.inputFiles()) <= parallelism
    ):
        return df.repartition(parallelism)
    return df


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Filter ``docs`` by ``decisions`` (``doc_id``, ``text_hash``, ``kept``), preserving all columns.

    Rows with the same id and text are all retained if any is marked ``kept``. With ``once``, they are deduplicated.
    """
    by_key = decisions.groupBy("doc_id", "text_hash").agg(
        F.expr("bool_or(kept) AS kept"), F.expr("count(*) AS n")
    )
    affected_keys = by_key.filter("NOT kept OR n > 1" if once else "NOT kept")
    affected_keys, num_affected, num_duplicate_keys = checkpoint_and_count(
        affected_keys, "count(*)", "count_if(kept)"
    )
    text_hash = F.expr("xxhash64(nvl(CAST(doc.text AS STRING), ''))")

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        condition = F.expr("CAST(doc.doc_id AS BIGINT) <=> listed.doc_id") & (
            text_hash == F.col("listed.text_hash")
        )
        return docs.alias("doc").join(
            broadcast_if_small(keys, num_affected).alias("listed"), condition, how
        )

    if not num_duplicate_keys:
        return join_docs(affected_keys, "anti")
    temp_col = f"hash_{uuid.uuid4().hex}"
    duplicates = join_docs(affected_keys.filter("kept"), "semi").withColumn(
        temp_col, text_hash
    )
    return join_docs(affected_keys, "anti").union(
        duplicates.dropDuplicates(["doc_id", temp_col]).drop(temp_col)
    )


def sql_let(body: str, **bindings: str) -> str:
    """Return SQL for ``body`` with each of ``bindings`` evaluated once. A binding may reference earlier ones.

    A plain column is not enough: Spark may inline it into a lambda and re-evaluate it for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def uniform(seed: int, *key: str) -> str:
    """Return SQL for a uniform value in [0, 1), hashed from ``key`` and ``seed`` to be stable across task retries."""
    return f"shiftrightunsigned(xxhash64({int(seed)}, {', '.join(key)}), 11) / {2**53}D"


def sentences(text: str) -> list[str]:
    """Split ``text`` losslessly after each sentence terminator or newline and its trailing whitespace."""
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text)),
        len(text),
    ]
    return [text[start:stop] for start, stop in pairwise(boundaries) if start < stop]


def split_batches(batches: Batches) -> Batches:
    """Split Arrow batches into chunks with a few megabytes of ``text`` to bound per-batch memory use."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            yield batch[start:stop]


def chunk_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into consecutive index ranges. Each totals less than ``target_size`` excluding its last item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])
