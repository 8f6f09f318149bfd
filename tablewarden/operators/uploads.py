"""Validate uploaded employment records, which arrive as text, before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewarden.operators.constraints import cast_to_schema, with_first_violation
from tablewarden.personnel import EMPLOYMENT, EMPLOYMENT_FEED
from tablewarden.sources.store import Tables


def validate_uploads(feed: DataFrame, parent_tables: Tables) -> DataFrame:
    """Cast the feed to the employment schema and add ``fault`` and ``is_orphan``. Rows with a null ``fault`` are valid."""
    validated = with_first_violation(
        cast_to_schema(feed, EMPLOYMENT), EMPLOYMENT, parent_tables
    )
    return validated.selectExpr(
        "* EXCEPT (fault, bad_columns)",
        "IF(bad_columns = '', fault, substring_index(bad_columns, ',', 1) || '_unreadable') AS fault",
    )


def to_quarantine_rows(validated: DataFrame, reason_sql: str = "fault") -> DataFrame:
    """Return the rows where ``reason_sql`` is not null, with their raw uploaded values and a ``reason`` column."""
    columns = validated.columns
    raw_exprs = (
        f"raw_{c} AS {c}" if f"raw_{c}" in columns else c
        for c in EMPLOYMENT_FEED.columns
    )
    return validated.selectExpr(*raw_exprs, f"{reason_sql} AS reason").filter(
        "reason IS NOT NULL"
    )
