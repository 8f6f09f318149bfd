"""Resolve write requests against the view that heads use to edit their departments' assignments.

A request has two identities. ``current_login`` determines which rows are visible, and a request for any other
row matches nothing. ``session_login`` must head the target department, or the request is rejected.
An update writes only ``position`` and ``descriptor``, so every request affects exactly one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewarden.operators.joins import add_lookup_columns
from tablewarden.personnel import ASSIGNMENT_KEY, DEPARTMENT_KEY
from tablewarden.sources.store import Tables


def with_person(requests: DataFrame, tables: Tables, prefix: str) -> DataFrame:
    """Add ``<prefix>_person``, the person linked to ``<prefix>_login``."""
    return add_lookup_columns(
        requests,
        tables["auth_user"],
        {"login_name": f"{prefix}_login"},
        f"fio AS {prefix}_person",
    )


def with_department_head(
    df: DataFrame, tables: Tables, struct_column: str
) -> DataFrame:
    """Add ``<struct_column>_head``, the head of the department referenced by ``struct_column``."""
    join_keys = {column: f"{struct_column}.{column}" for column in DEPARTMENT_KEY}
    return add_lookup_columns(
        df, tables["departments"], join_keys, f"head_fio AS {struct_column}_head"
    )


def match_stored_targets(requests: DataFrame, employment: DataFrame) -> DataFrame:
    """Return the requests whose ``old_key`` matches a stored assignment on all four fields.

    The assignment's remaining columns are added as ``old_share`` and ``old_descriptor``.
    """
    join_keys = {
        column: f"old_key.{column}" for column in (*ASSIGNMENT_KEY, "dept_name")
    }
    joined_df = add_lookup_columns(
        requests,
        employment,
        join_keys,
        "share AS old_share",
        "descriptor AS old_descriptor",
    )
    return joined_df.filter("old_share IS NOT NULL")


def match_visible_targets(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return the requests whose target row exists and is visible, adding ``session_person`` and ``old_key_head``."""
    requests = with_person(
        match_stored_targets(requests, tables["employment"]), tables, "current"
    )
    visible_df = with_department_head(requests, tables, "old_key").filter(
        "old_key_head = current_person"
    )
    return with_person(visible_df, tables, "session")
