"""Inserts that skip or upsert on a key conflict. Existing rows take precedence, then rows with a lower ``seq``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.keys import key_text
from tablewarden.model import Table
from tablewarden.operators.changes import image
from tablewarden.operators.joins import (
    first_per_key,
    flag_members,
    last_per_key,
    join_dimension,
)
from tablewarden.operators.replay import Decision, State, replay
from tablewarden.session import checkpoint, checkpoint_and_count


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the first row for each ``key`` value that is not already in ``existing_df``."""
    deduplicated_df = first_per_key(df, key)
    return deduplicated_df.join(
        existing_df.selectExpr(*key), list(key), "anti"
    ).selectExpr(*df.columns)


def mark_conflicts(
    df: DataFrame, existing_df: DataFrame, table: Table, eligible: str = "true"
) -> DataFrame:
    """Flag each row's outcome for an insert that skips conflicts on any unique key of ``table``.

    Adds ``inserted`` and, for each key, ``<key name>_taken``: whether an existing or previously inserted row
    has that key value. Rows that are not ``eligible`` are flagged too but never inserted. Skipped rows do not
    block later ones: if B conflicts with A, and C only with B, then A and C are inserted.
    """
    columns = df.columns
    if len(table.unique) == 1:
        return _mark_single_key_conflicts(checkpoint(df), existing_df, table, eligible)
    for name, key in table.unique.items():
        df = flag_members(
            df, existing_df.selectExpr(*key).distinct(), f"_{name}_stored"
        )
    df = checkpoint(df)

    candidate_condition = " AND ".join(
        [f"({eligible})", *(f"NOT _{name}_stored" for name in table.unique)]
    )
    winners = _select_conflict_winners(
        df.filter(candidate_condition), list(table.unique.values())
    )
    for name, key in table.unique.items():
        df = join_dimension(df, winners.selectExpr(*key, f"seq AS _{name}_holder"), key)
    return df.selectExpr(
        *columns,
        *(
            f"_{name}_stored OR nvl(_{name}_holder < seq, false) AS {name}_taken"
            for name in table.unique
        ),
        f"_{next(iter(table.unique))}_holder <=> seq AS inserted",
    )


def _mark_single_key_conflicts(
    df: DataFrame, existing_df: DataFrame, table: Table, eligible: str
) -> DataFrame:
    """Mark the first eligible row for each new key value as inserted. Conflicts cannot chain with one unique key."""
    [(name, key)] = table.unique.items()
    key_status = df.groupBy(*key).agg(
        F.expr(f"min(IF({eligible}, seq, NULL)) AS _first")
    )
    key_status = key_status.join(
        existing_df.selectExpr(*key, "true AS _stored"), list(key), "left"
    )
    return join_dimension(df, key_status, key).selectExpr(
        *df.columns,
        f"nvl(_stored OR _first < seq, false) AS {name}_taken",
        "_stored IS NULL AND _first <=> seq AS inserted",
    )


def _select_conflict_winners(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return ``seq`` and the key columns of rows that do not conflict with a previously inserted row.

    Aggregations resolve most rows: a row that is first on all its keys is inserted, and rows that conflict with it
    are skipped. Only the remaining rows, which belong to longer conflict chains, are replayed in order.
    """
    columns = ["seq", *dict.fromkeys(column for key in keys for column in key)]
    cells = ", ".join(key_text(str(i), *key) for i, key in enumerate(keys))
    df = df.selectExpr(*columns, f"array({cells}) AS cells")
    row_keys = df.selectExpr("seq", "explode(cells) AS cell")
    first_seq_per_key = row_keys.groupBy("cell").agg(F.expr("min(seq) AS holder"))
    first_on_all_keys = (
        first_seq_per_key.groupBy("holder")
        .agg(F.expr("collect_list(cell) AS held"))
        .filter(f"size(held) = {len(keys)}")
    )
    resolved_keys = join_dimension(
        row_keys,
        first_on_all_keys.selectExpr("explode(held) AS cell", "holder"),
        ["cell"],
        "inner",
    )
    outcomes = resolved_keys.groupBy("seq").agg(
        F.expr("bool_and(holder = seq) AS wins")
    )
    df, n_unresolved = checkpoint_and_count(
        df.join(outcomes, "seq", "left"), "count_if(wins IS NULL)"
    )

    winners = df.filter("wins").selectExpr(*columns)
    if not n_unresolved:
        return winners
    steps = df.filter("wins IS NULL").selectExpr(*columns, "cells", "true AS args")
    empty_state = steps.limit(0).selectExpr("'' AS cell", "true AS value")
    replayed_df = replay(steps, empty_state, _claim_keys, "wins boolean")
    return winners.union(replayed_df.filter("wins").selectExpr(*columns))


def _claim_keys(_args: object, cells: Sequence[str], taken: State) -> Decision:
    if any(taken[cell] for cell in cells):
        return (False,), {}
    return (True,), dict.fromkeys(cells, True)


def build_upsert_changes(
    df: DataFrame, existing_df: DataFrame, table: Table
) -> DataFrame:
    """Build the change set that upserts ``df`` into ``existing_df``, using the row with the highest ``seq`` per key."""
    latest_df = last_per_key(df.selectExpr("seq", *table.columns), table.key)
    joined_df = latest_df.selectExpr(
        "seq", *table.key, f"{image(table)} AS new_row"
    ).join(
        existing_df.selectExpr(*table.key, f"{image(table)} AS old_row"),
        list(table.key),
        "left",
    )
    return joined_df.selectExpr(
        "seq", "IF(old_row IS NULL, 'insert', 'update') AS action", "old_row", "new_row"
    )
