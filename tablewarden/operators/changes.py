"""Updates and deletes on immutable tables, and the change sets that describe them.

A change set has one row per affected row: ``action``, ``old_row`` (null for an insert), ``new_row``
(null for a delete) and, once the changes are ordered, ``seq``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.predicates import as_column, is_true
from tablewarden.model import Table
from tablewarden.operators.joins import union_all
from tablewarden.operators.sieve import KeyPrefilter
from tablewarden.session import checkpoint_and_count

Assignments = Mapping[str, Column | str]

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


class EditResult(NamedTuple):
    """A statement's resulting rows and change set. Both are lazy, so its expressions must be deterministic."""

    rows: DataFrame
    changes: DataFrame


def update(
    df: DataFrame, table: Table, condition: Column | str, assignments: Assignments
) -> EditResult:
    """Set columns where ``condition`` is true. All expressions are evaluated against the pre-update row.

    Values are cast to the declared types and ``EditResult.rows`` gets an ``updated`` flag. A matching row is
    included in the change set even if none of its values change.
    """
    values = cast_assignments(table, assignments)
    flagged_df = df.withColumns({"updated": is_true(condition)})
    conditional_values = {
        name: F.when(F.expr("updated"), value).otherwise(F.expr(name))
        for name, value in values.items()
    }
    matched_df = df.filter(condition).selectExpr("*", f"{image(table)} AS old_row")
    changes = matched_df.withColumns(values).selectExpr(
        "'update' AS action", "old_row", f"{image(table)} AS new_row"
    )
    return EditResult(flagged_df.withColumns(conditional_values), changes)


def cast_assignments(table: Table, assignments: Assignments) -> dict[str, Column]:
    return {
        name: as_column(value).cast(table.types[name])
        for name, value in assignments.items()
    }


def delete(df: DataFrame, table: Table, condition: Column | str) -> EditResult:
    """Delete rows where ``condition`` is true, keeping those where it is false or null."""
    return EditResult(
        df.filter(~is_true(condition)), as_deletes(df.filter(condition), table)
    )


def as_inserts(df: DataFrame, table: Table) -> DataFrame:
    """Build a change set that inserts the rows of ``df``."""
    null_image = f"CAST(NULL AS {table.row_type})"
    return df.selectExpr(
        "'insert' AS action", f"{null_image} AS old_row", f"{image(table)} AS new_row"
    )


def as_deletes(df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Build a change set that deletes the rows of ``df``, adding the SQL expressions ``extra_exprs`` as columns."""
    null_image = f"CAST(NULL AS {table.row_type})"
    return df.selectExpr(
        *extra_exprs,
        "'delete' AS action",
        f"{image(table)} AS old_row",
        f"{null_image} AS new_row",
    )


def image(table: Table) -> str:
    """Return SQL for a row image: a struct of the table's columns."""
    return f"struct({', '.join(table.columns)})"


def flatten_images_sql(table: Table) -> list[str]:
    """Return SQL expressions that flatten both row images into ``old_<field>`` and ``new_<field>`` columns."""
    return [
        f"{prefix}_row.{column} AS {prefix}_{column}"
        for prefix in ("old", "new")
        for column in table.columns
    ]


def union_in_statement_order(statements: Sequence[DataFrame]) -> DataFrame:
    """Union change sets and assign a unique, 0-based ``seq`` that increases in statement order.

    Sequence numbers are interleaved across partitions, which avoids a sort and leaves few gaps. Row positions are
    checkpointed first, so a retried task cannot renumber them.
    """
    indexed_df = union_all(
        changes.selectExpr(
            "*",
            f"{statement_index} AS _statement",
            "spark_partition_id() AS _partition",
            f"monotonically_increasing_id() % {2**_POSITION_BITS} AS _place",
        )
        for statement_index, changes in enumerate(statements)
    )
    indexed_df, n_partitions, n_positions = checkpoint_and_count(
        indexed_df, "max(_partition) + 1", "max(_place) + 1"
    )
    seq_sql = f"(_statement * {n_positions}L + _place) * {n_partitions}L + _partition"
    return indexed_df.selectExpr(
        f"{seq_sql} AS seq", "* EXCEPT (_statement, _partition, _place)"
    )


def deduplicate_by_seq(feed_df: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once feed, in which rows with the same ``seq`` are duplicates."""
    return feed_df.dropDuplicates(["seq"])


def deduplicate_stored_feed(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a stored feed of wide rows by ``seq``. Scans the feed three times, but shuffles only duplicate rows."""
    hashed_df = feed_df.selectExpr("*", "xxhash64(seq) AS _delivery")
    duplicate_filter = KeyPrefilter(
        *checkpoint_and_count(
            hashed_df.groupBy("_delivery").count().filter("count > 1").drop("count")
        )
    )
    return (
        duplicate_filter.rest(hashed_df)
        .unionByName(deduplicate_by_seq(duplicate_filter.passed(hashed_df)))
        .drop("_delivery")
    )
