"""Skew-tolerant joins and deduplication by key."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.session import max_group_rows

MAX_LITERAL_KEYS = 64


def join_dimension(
    rows: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``dimension`` that may be too large to broadcast.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Neither holds next to an aggregation on the same keys, so a hash
    of the keys is added as an extra join key. This forces dedicated shuffles for the join and is cheap to sort by.
    """
    hash_expr = f"{key_hash(join_keys)} AS _spread"
    joined = rows.selectExpr("*", hash_expr).join(
        dimension.selectExpr("*", hash_expr), ["_spread", *join_keys], how
    )
    return joined.drop("_spread")


def add_lookup_columns(
    rows: DataFrame, dimension: DataFrame, on: Mapping[str, str], *value_exprs: str
) -> DataFrame:
    """Left join as in ``join_dimension``, adding the SQL ``value_exprs`` evaluated on the matching ``dimension`` row.

    ``on`` maps each key column of the dimension to the SQL expression over ``rows`` that it must equal.
    """
    join_keys = [f"_key{i}" for i in range(len(on) + 1)]

    def alias_join_keys(key_exprs: Collection[str]) -> list[str]:
        return [
            f"{sql} AS {key}"
            for sql, key in zip([key_hash(key_exprs), *key_exprs], join_keys)
        ]

    lookup_df = dimension.selectExpr(*alias_join_keys(on.keys()), *value_exprs)
    return (
        rows.selectExpr("*", *alias_join_keys(on.values()))
        .join(lookup_df, join_keys, "left")
        .drop(*join_keys)
    )


def key_hash(keys: Iterable[str]) -> str:
    """Return a SQL expression that hashes ``keys``.

    Keys are cast to strings so that equal int and bigint values match. Decimal keys need the same scale on both sides.
    """
    return "xxhash64(" + ", ".join(f"CAST({key} AS STRING)" for key in keys) + ")"


def flag_members(rows: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` marking rows that match ``members`` on all its columns. ``members`` must be distinct."""
    joined = add_lookup_columns(
        rows, members, {column: column for column in members.columns}, "true AS _member"
    )
    return joined.selectExpr("* EXCEPT (_member)", f"_member IS NOT NULL AS {flag}")


def build_membership_flagger(
    members: DataFrame,
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a ``(rows, flag)`` version of ``flag_members`` optimized for small sets, such as one head's departments.

    Up to ``MAX_LITERAL_KEYS`` members are inlined as a literal predicate, which avoids a shuffle and lets a filter
    on the flag be pushed down to the Parquet scan. Larger sets fall back to a join.
    """
    collected_members = members.limit(MAX_LITERAL_KEYS + 1).collect()
    if len(collected_members) > MAX_LITERAL_KEYS:
        return lambda rows, flag: flag_members(rows, members, flag)
    predicates = (
        reduce(operator.and_, (F.col(name) == member[name] for name in members.columns))
        for member in collected_members
    )
    is_member = reduce(operator.or_, predicates, F.lit(False))
    return lambda rows, flag: rows.withColumn(flag, is_member)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its row count ``n_rows`` is at most ``max_group_rows``."""
    return F.broadcast(df) if n_rows <= max_group_rows(df.sparkSession) else df


def filter_to_keys(table: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Semi join the key columns of a large ``table`` to ``keys_df``, which has at most ``n_keys`` rows.

    A left or anti join cannot broadcast its left side, however small, and would shuffle the whole table.
    Joining to this result instead only requires a scan of the table.
    """
    filter_keys = (
        F.broadcast(keys_df)
        if n_keys <= max_group_rows(keys_df.sparkSession)
        else keys_df.distinct()
    )
    return table.selectExpr(*keys_df.columns).join(filter_keys, keys_df.columns, "semi")


def first_per_key(rows: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Return the row with the lowest ``order`` per key. Partial aggregation reduces skewed keys before the shuffle."""
    return _deduplicate_by_key(rows, key, "min_by", order)


def last_per_key(rows: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Return the row with the highest ``order`` per key. Partial aggregation reduces skewed keys before the shuffle."""
    return _deduplicate_by_key(rows, key, "max_by", order)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    value_columns = ", ".join(column for column in rows.columns if column not in key)
    deduplicated = rows.groupBy(*key).agg(
        F.expr(f"{agg_func}(struct({value_columns}), {order}) AS _chosen")
    )
    return deduplicated.selectExpr(
        *(column if column in key else f"_chosen.{column}" for column in rows.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
