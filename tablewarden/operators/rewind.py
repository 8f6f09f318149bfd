"""Undo audit log entries to reconstruct earlier states of a table from its snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.keys import key_text
from tablewarden.model import Table
from tablewarden.operators.audit import VALUE_SEPARATOR, parse_keys, parse_field_values
from tablewarden.operators.changes import image
from tablewarden.operators.replay import Decision, State, replay
from tablewarden.personnel import WRITE_PRIVILEGES


def build_undo_changes(
    snapshot: DataFrame, audit_log: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the change set that rolls ``snapshot`` back to before ``audit_log``, and the entries that had issues.

    An update entry lists only the changed fields and may change the row's key. Its old row is therefore known
    only after all later entries are undone, so entries are replayed in reverse order.

    The second result has ``id`` and ``reason`` columns. An entry is skipped if it cannot be parsed (``unreadable``),
    if the row it wrote does not exist (``row_missing``), or if another row has the key to restore (``key_taken``).
    An ambiguous entry is undone using its most likely parse and reported as ``guessed``.
    """

    def values_struct_sql(side: str) -> str:
        def column_value_sql(column: str) -> str:
            logged_value = f"try_cast(max(IF(column_name = '{column}', {side}_value, NULL)) AS {table.types[column]})"
            return (
                f"nvl({logged_value}, {column})"
                if column in table.key
                else logged_value
            )

        return (
            "struct("
            + ", ".join(
                f"{column_value_sql(column)} AS {column}" for column in table.columns
            )
            + f") AS {side}_values"
        )

    grouped_fields = parse_field_values(
        audit_log.filter(f"action IN {WRITE_PRIVILEGES}"), table
    ).groupBy("id", "action", *table.key)
    entries = grouped_fields.agg(
        *map(
            F.expr,
            (
                values_struct_sql("old"),
                values_struct_sql("new"),
                "bool_and(is_certain) AS is_certain",
            ),
        )
    )
    old_key, new_key = (
        key_text(*(f"{side}_values.{column}" for column in table.key))
        for side in ("old", "new")
    )
    steps = entries.selectExpr(
        "-id AS seq",
        "new_values",
        "is_certain",
        f"array({old_key}, {new_key}) AS cells",
        "struct(action, old_values, new_values) AS args",
    )
    initial_state = snapshot.selectExpr(
        f"{key_text(*table.key)} AS cell", f"{image(table)} AS value"
    )
    results = replay(
        steps,
        initial_state,
        _undo_entry,
        f"misfit string, restored {table.row_type}",
        shortcut=_undo_last_entry_sql(table),
    )

    # A no-op update has no fields and nothing to undo.
    entries_to_undo = parse_keys(audit_log, table).filter(
        "NOT (action = 'update' AND body <=> '')"
    )
    reasons = results.selectExpr(
        "-seq AS id", "nvl(misfit, IF(is_certain, '', 'guessed')) AS reason"
    )
    issues = (
        entries_to_undo.selectExpr("id")
        .join(reasons, "id", "left")
        .fillna("unreadable")
        .filter("reason <> ''")
    )
    return (
        results.filter("misfit IS NULL").selectExpr(
            "seq", "new_values AS old_row", "restored AS new_row"
        ),
        issues,
    )


def _undo_last_entry_sql(table: Table) -> str:
    """Return the SQL equivalent of ``_undo_entry`` for an unambiguous entry that shares no key with a later entry."""
    restored_fields = ", ".join(
        f"nvl(args.old_values.{column}, state[cells[1]].{column})"
        for column in table.columns
    )
    return f"""CASE
        WHEN NOT is_certain OR arrays_overlap(cells, flatten(earlier.cells)) THEN NULL
        WHEN args.action <> 'delete' AND state[cells[1]] IS NULL THEN struct('row_missing', NULL)
        WHEN args.action = 'insert' THEN struct(NULL, NULL)
        WHEN state[cells[0]] IS NOT NULL AND (args.action = 'delete' OR cells[0] <> cells[1])
            THEN struct('key_taken', NULL)
        ELSE struct(NULL, struct({restored_fields})) END"""


def _undo_entry(entry: dict[str, Any], cells: Sequence[str], rows: State) -> Decision:
    (old_key, new_key), action = cells, entry["action"]
    current_row = {} if action == "delete" else rows[new_key]
    if current_row is None:
        return ("row_missing", None), {}
    if action == "insert":
        return (None, None), {new_key: None}
    if rows[old_key] and (action == "delete" or old_key != new_key):
        return ("key_taken", None), {}
    restored_row = dict(current_row)
    for column, old_value in entry["old_values"].items():
        new_value = entry["new_values"][column]
        current_value = current_row.get(column)
        if (
            isinstance(old_value, str)
            and new_value is not None
            and (text := old_value + VALUE_SEPARATOR + new_value).endswith(
                f"{VALUE_SEPARATOR}{current_value}"
            )
        ):
            # If a value contains the separator, the row's current value determines where to split old from new.
            old_value = text.removesuffix(f"{VALUE_SEPARATOR}{current_value}")
        restored_row[column] = current_value if old_value is None else old_value
    return (None, restored_row), {new_key: None, old_key: restored_row}
