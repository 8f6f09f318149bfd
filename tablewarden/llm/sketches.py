"""Mergeable quantile sketches stored as DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in buckets whose bounds grow geometrically, so every quantile is accurate to within
``RELATIVE_ERROR`` and a group takes a few hundred rows regardless of its size. Sketches merge by adding counts. Merging
is exact, so results are independent of partitioning and retries, and stored sketches can be combined with new ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

# Values below this count as zero and share the null bucket.
MIN_TRACKED_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch (``keys``, ``bucket``, ``n``) of the non-negative ``value_col`` per group, ignoring nulls."""
    bucket = F.expr(
        f"IF({value_col} < {MIN_TRACKED_VALUE}, NULL, ceil(ln({value_col}) / ln({_BUCKET_GROWTH_FACTOR}D))) AS bucket"
    )
    return (
        df.groupBy(*keys, bucket)
        .agg(F.expr(f"count({value_col}) AS n"))
        .filter("n > 0")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``sketches`` that share the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.expr("sum(n) AS n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge the sketches by ``keys`` and return the value count ``n`` and one column per entry in ``quantiles``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_df = merge(sketches, keys).selectExpr(
        "*",
        f"sum(n) OVER ({partition_clause} ORDER BY bucket NULLS FIRST) / sum(n) OVER ({partition_clause}) AS reached",
        f"nvl(2 * pow({_BUCKET_GROWTH_FACTOR}D, bucket) / {_BUCKET_GROWTH_FACTOR + 1}D, 0) AS middle",
    )
    quantile_exprs = (
        F.expr(f"min(IF(reached >= {quantile}D, middle, NULL)) AS {name}")
        for name, quantile in quantiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(F.expr("sum(n) AS n"), *quantile_exprs)
