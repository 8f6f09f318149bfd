"""Hash-bucketed lookup tables that let each micro-batch read only the partitions it needs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import broadcast_if_small
from tablewarden.session import max_group_rows
from tablewarden.sources.folders import Folder

MAX_BUCKETS = 100_000

_LAYOUT_FILE = "layout.json"


class BucketedLookup:
    """A copy of ``df`` stored at ``path``, hash-partitioned by ``key`` into buckets of about ``max_group_rows`` rows.

    The data is written only once, so a restarted stream sees the same snapshot as its first run.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], path: str):
        spark = df.sparkSession
        folder = Folder(df.sparkSession, path)
        self._key = list(key)
        if not folder.exists(_LAYOUT_FILE):
            n_buckets = min(df.count() // max_group_rows(spark) + 1, MAX_BUCKETS)
            data_dir = uuid.uuid4().hex
            bucketed_df = df.selectExpr(
                "*", f"{self._bucket(n_buckets)} AS bucket"
            ).repartition("bucket")
            bucketed_df.write.partitionBy("bucket").parquet(f"{path}/{data_dir}")
            folder.create_text(
                _LAYOUT_FILE, json.dumps({"buckets": n_buckets, "files": data_dir})
            )
        layout = json.loads(folder.read_text(_LAYOUT_FILE))
        self._n_buckets = layout["buckets"]
        self._rows = spark.read.schema(f"{df.schema.toDDL()}, bucket int").parquet(
            f"{path}/{layout['files']}"
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``keys_df``, scanning only the matching buckets.

        The key columns in ``keys_df`` must have the same names and types as in the lookup table.
        """
        n_keys, bucket_ids = keys_df.selectExpr(
            "count(*)", f"collect_set({self._bucket(self._n_buckets)})"
        ).first()
        distinct_keys_df = broadcast_if_small(
            keys_df.selectExpr(*self._key).distinct(), n_keys
        )
        return (
            self._rows.filter(F.col("bucket").isin(bucket_ids))
            .drop("bucket")
            .join(distinct_keys_df, self._key, "semi")
        )

    def _bucket(self, n_buckets: int) -> str:
        return f"int(pmod(xxhash64({', '.join(self._key)}), {n_buckets}))"
