"""Reconstruction of a table's history from a snapshot and the subsequent change set.

Changes apply in ``seq`` order: each deletes the row with the key of ``old_row``, then upserts ``new_row``. A row
image that is null or has a null key field is ignored. The latest change to a key therefore determines its state, so
most operations are aggregations that are unaffected by out-of-order or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.predicates import all_not_null_sql
from tablewarden.model import Table
from tablewarden.operators.changes import deduplicate_by_seq
from tablewarden.operators.joins import last_per_key, join_dimension, union_all
from tablewarden.operators.ordered import with_ordered_windows
from tablewarden.operators.sieve import anti_join_keys
from tablewarden.personnel import SNAPSHOT_TABLE
from tablewarden.session import checkpoint_and_count
from tablewarden.sources.store import Tables

_SNAPSHOT_SEQ = f"{-(2**63)}L"


def get_feed_base_snapshot(tables: Tables) -> DataFrame:
    """Return the assignments that the change feed applies to: the retained snapshot if any, otherwise ``employment``."""
    return tables[SNAPSHOT_TABLE if SNAPSHOT_TABLE in tables else "employment"]


def explode_key_events(
    changes: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return one row per change and affected key, with the key, ``seq``, ``extra_columns``, ``before`` and ``after``.

    ``before`` and ``after`` are structs of the non-key columns, null if the change has no such image for that key.
    """
    old_key, new_key = (
        _image_fields_sql(image, table.key) for image in ("old_row", "new_row")
    )
    old_values, new_values = (
        _values(table, image) for image in ("old_row.", "new_row.")
    )
    same_key = " AND ".join(
        f"old_row.{column} <=> new_row.{column}" for column in table.key
    )
    events = changes.selectExpr(
        "seq",
        *extra_columns,
        f"""inline(array(
            struct({new_key}, IF({same_key}, {old_values}, NULL) AS before, {new_values} AS after),
            IF({same_key}, NULL, struct({old_key}, {old_values} AS before, NULL AS after))))""",
    )
    return events.filter(all_not_null_sql(table.key))


def get_latest_events(changes: DataFrame, table: Table) -> DataFrame:
    """Return the latest ``seq`` and ``after`` values for each affected key. ``after`` is null if the key was deleted."""
    return last_per_key(explode_key_events(changes, table).drop("before"), table.key)


def merge_latest_events(
    snapshot: DataFrame, latest_df: DataFrame, table: Table, n_keys: int | None = None
) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_events`` to ``snapshot``. Pass ``n_keys`` to avoid a full shuffle."""
    keys = latest_df.selectExpr(*table.key)
    unchanged_df = (
        join_dimension(snapshot, keys, table.key, "anti")
        if n_keys is None
        else anti_join_keys(snapshot, keys, n_keys)
    )
    upserts_df = latest_df.filter("after IS NOT NULL")
    return unchanged_df.selectExpr(*table.columns).union(
        upserts_df.selectExpr(*_flatten_values_sql(table, "after"))
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Return the table after applying all ``changes``. Their ``seq`` may be of any orderable type."""
    latest_df, n_keys = checkpoint_and_count(get_latest_events(changes, table))
    return merge_latest_events(snapshot, latest_df, table, n_keys)


def compute_states_at(
    snapshot: DataFrame, changes: DataFrame, table: Table, cutoffs: Sequence[Column]
) -> DataFrame:
    """Compute several states in one pass. ``state_<i>`` holds each key's values after the changes matching cutoff i."""
    flagged_df = changes.withColumns(
        {f"_in_{i}": cutoff for i, cutoff in enumerate(cutoffs)}
    )
    cutoff_indices = range(len(cutoffs))
    events = explode_key_events(
        flagged_df, table, *(f"_in_{i}" for i in cutoff_indices)
    )
    latest_df = events.groupBy(*table.key).agg(
        *(
            F.expr(f"max_by(struct(after), IF(_in_{i}, seq, NULL)) AS _last_{i}")
            for i in cutoff_indices
        )
    )
    joined_df = snapshot.selectExpr(*table.key, f"{_values(table)} AS _stored").join(
        latest_df, list(table.key), "full"
    )
    return joined_df.selectExpr(
        *table.key,
        *(
            f"IF(_last_{i} IS NULL, _stored, _last_{i}.after) AS state_{i}"
            for i in cutoff_indices
        ),
    )


def compute_net_changes(
    snapshot: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Return the keys whose final state differs from ``snapshot``, with ``net_action`` and their old and new values."""
    before_df = snapshot.selectExpr(*table.key, f"{_values(table)} AS before")
    changed_df = (
        get_latest_events(changes, table)
        .join(before_df, list(table.key), "left")
        .filter("NOT before <=> after")
    )
    return changed_df.selectExpr(
        *table.key,
        "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS net_action",
        *(f"before.{column} AS old_{column}" for column in _non_key_columns(table)),
        *(f"after.{column} AS new_{column}" for column in _non_key_columns(table)),
    )


def build_version_history(
    snapshot: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Build an SCD Type 2 history: every version of every row, with its ``seq`` and ``changed_on`` validity ranges."""
    timeline = with_ordered_windows(
        _build_timeline(snapshot, changes, table, "changed_on").drop("before"),
        table.key,
        "seq",
        totals={"version_no": "IF(after IS NULL, 0, 1)"},
        following={"to_seq": "seq", "valid_to": "changed_on"},
        sized_by=explode_key_events(changes, table.only_key()),
    )
    return timeline.filter("after IS NOT NULL").selectExpr(
        *_flatten_values_sql(table, "after"),
        "CAST(version_no AS INT) AS version_no",
        f"nullif(seq, {_SNAPSHOT_SEQ}) AS from_seq",
        "to_seq",
        "changed_on AS valid_from",
        "valid_to",
    )


def find_inconsistent_changes(
    snapshot: DataFrame, changes: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return changes that are inconsistent with the preceding state, with ``seq``, ``extra_columns`` and ``finding``.

    ``missing_row``: the old key does not exist. ``stale_image``: its values differ from ``old_row``.
    ``key_taken``: the old row matches, but another row already has the new key.
    """
    timeline = _build_timeline(snapshot, changes, table, *extra_columns)
    key_events = explode_key_events(changes, table.only_key())
    findings = with_ordered_windows(
        timeline, table.key, "seq", previous={"actual": "after"}, sized_by=key_events
    ).selectExpr(
        "seq",
        *extra_columns,
        "before IS NULL AS on_new_key",
        """CASE WHEN before <=> actual THEN NULL
                WHEN before IS NULL THEN 'key_taken'
                WHEN actual IS NULL THEN 'missing_row'
                ELSE 'stale_image' END AS finding""",
    )
    findings_by_change = findings.filter("finding IS NOT NULL").groupBy(
        "seq", *extra_columns
    )
    return findings_by_change.agg(F.expr("min_by(finding, on_new_key) AS finding"))


def _build_timeline(
    snapshot: DataFrame, changes: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    snapshot_events = snapshot.selectExpr(
        *table.key, f"{_SNAPSHOT_SEQ} AS seq", f"{_values(table)} AS after"
    )
    return union_all(
        [
            explode_key_events(deduplicate_by_seq(changes), table, *extra_columns),
            snapshot_events,
        ]
    )


def _non_key_columns(table: Table) -> list[str]:
    return [column for column in table.columns if column not in table.key]


def _image_fields_sql(image: str, columns: Sequence[str]) -> str:
    return ", ".join(f"{image}.{column} AS {column}" for column in columns)


def _values(table: Table, prefix: str = "") -> str:
    fields = ", ".join(
        f"{prefix}{column} AS {column}" for column in _non_key_columns(table)
    )
    return f"struct({fields or 'true AS present'})"


def _flatten_values_sql(table: Table, struct_column: str) -> list[str]:
    return [
        column if column in table.key else f"{struct_column}.{column}"
        for column in table.columns
    ]
