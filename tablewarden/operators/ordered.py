"""Skew-tolerant running totals, lag and lead over groups of any size.

A plain window sorts each group in one task. Here, a group larger than ``max_group_rows`` is split into blocks of
consecutive ``order`` values. Each block gets its own window, and values that cross block boundaries are computed
by applying the same window functions to one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import broadcast_if_small, join_dimension
from tablewarden.session import checkpoint, checkpoint_and_count, max_group_rows

Expressions = Mapping[str, str]


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    weight: str = "1",
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of groups that fit in one task and rows of skewed groups (None if there are none).

    If given, ``sized_by`` is used to estimate group sizes. It should be cheaper to compute than ``df`` and have
    a similar number of rows per key.
    """
    hash_expr = f"xxhash64({', '.join(keys)}) AS _hash"
    group_sizes = (
        (df if sized_by is None else sized_by)
        .groupBy(F.expr(hash_expr))
        .agg(F.expr(f"sum({weight}) AS _load"))
    )
    skewed_keys, n_skewed = checkpoint_and_count(
        group_sizes.filter(f"_load > {max_group_rows(df.sparkSession)}")
    )
    if not n_skewed:
        return df, None
    hashed_df, skewed_keys = df.selectExpr("*", hash_expr), broadcast_if_small(
        skewed_keys, n_skewed
    )
    regular_df, skewed_df = (
        join_dimension(hashed_df, skewed_keys, ["_hash"], how).drop("_hash")
        for how in ("anti", "semi")
    )
    return regular_df, checkpoint(skewed_df)


def with_ordered_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    totals: Expressions | None = None,
    previous: Expressions | None = None,
    following: Expressions | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, an integer column unique within each group.

    Each mapping goes from an output column name to a SQL expression. ``totals`` computes a running sum that includes
    the current row, ``previous`` applies lag, and ``following`` applies lead. Summed values must not be null.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    regular_df, skewed_df = split_skewed_groups(df, keys, sized_by=sized_by)
    regular_result = _apply_windows(
        regular_df, keys, order, totals, previous, following
    )
    if skewed_df is None:
        return regular_result
    skewed_result = _apply_windows_by_block(
        skewed_df, keys, order, totals, previous, following
    )
    cast_totals = {
        name: F.col(name).cast(regular_result.schema[name].dataType) for name in totals
    }
    return regular_result.unionByName(skewed_result.withColumns(cast_totals))


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    totals: Expressions,
    previous: Expressions,
    following: Expressions,
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    return df.selectExpr(
        "*",
        *(
            f"sum({sql}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, sql in totals.items()
        ),
        *(
            f"lag({sql}) OVER ({window_spec}) AS {name}"
            for name, sql in previous.items()
        ),
        *(
            f"lead({sql}) OVER ({window_spec}) AS {name}"
            for name, sql in following.items()
        ),
    )


def _apply_windows_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    totals: Expressions,
    previous: Expressions,
    following: Expressions,
) -> DataFrame:
    group_col = f"{order}_group"
    block_col = f"{order}_block"
    block_size = max_group_rows(df.sparkSession)
    blocks = df.selectExpr(
        "*",
        f"struct({', '.join(keys)}) AS {group_col}",
        f"{order} DIV {block_size} AS {block_col}",
    )

    # Wrap lag and lead values in a struct to distinguish a null value from having no adjacent row in the block.
    previous = {name: f"struct({sql} AS value)" for name, sql in previous.items()}
    following = {name: f"struct({sql} AS value)" for name, sql in following.items()}
    within_block_df = _apply_windows(
        blocks, [group_col, block_col], order, totals, previous, following
    )

    block_summaries = blocks.groupBy(group_col, block_col).agg(
        *(F.expr(f"sum({sql}) AS {name}_own") for name, sql in totals.items()),
        *(
            F.expr(f"max_by({sql}, {order}) AS {name}_own")
            for name, sql in previous.items()
        ),
        *(
            F.expr(f"min_by({sql}, {order}) AS {name}_own")
            for name, sql in following.items()
        ),
    )
    cross_block_exprs = (
        {f"{name}_across": f"{name}_own" for name in exprs}
        for exprs in (totals, previous, following)
    )
    cross_block_df = with_ordered_windows(
        block_summaries, [group_col], block_col, *cross_block_exprs
    )

    return within_block_df.join(cross_block_df, [group_col, block_col]).selectExpr(
        *df.columns,
        *(f"{name} + ({name}_across - {name}_own) AS {name}" for name in totals),
        *(
            f"coalesce({name}, {name}_across).value AS {name}"
            for name in (*previous, *following)
        ),
    )
