"""Predicates that account for SQL null semantics."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(expression: Column | str) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def is_true(condition: Column | str) -> Column:
    """Coalesce a null ``condition`` to false, so that negating the result keeps rows where it is null."""
    return F.coalesce(as_column(condition), F.lit(False))


def equals_any(column: str, values: Iterable | None) -> Column:
    """Test whether ``column`` is in ``values``. ``None``, an empty list and null entries match nothing."""
    non_null_values = [value for value in values or () if value is not None]
    return F.col(column).isin(non_null_values) if non_null_values else F.lit(False)


def like(column: str, pattern: str) -> Column:
    """Apply SQL ``LIKE`` with an extra literal-prefix filter that can be pushed down to skip Parquet row groups."""
    prefix = re.split(r"[_%\\]", pattern, maxsplit=1)[0]
    text_col = F.col(column)
    return text_col.startswith(prefix) & text_col.like(pattern)


def rows_differ(left: str, right: str, fields: Sequence[str]) -> Column:
    """Compare two structs with row-value ``<>``: true if any field differs, otherwise null if any field is null.

    Spark's built-in struct comparison treats two nulls as equal.
    """
    return F.expr(" OR ".join(f"{left}.{name} <> {right}.{name}" for name in fields))


def all_not_null_sql(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all ``columns`` are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
