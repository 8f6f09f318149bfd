"""Build audit log entries from change sets and parse their text back into columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.images import (
    format_change_text,
    field_changes,
    get_image_fields,
)
from tablewarden.model import Table
from tablewarden.personnel import ASSIGNMENT_KEY, AUDIT_LOG
from tablewarden.sources.store import Tables

VALUE_SEPARATOR = "' -> '"

# Patterns for opening and closing quotes. An apostrophe inside a word matches neither.
_OPENING_QUOTE = r"(?<![\p{L}\p{N}])'(?=\S)"
_CLOSING_QUOTE = r"(?<=\S)'(?![\p{L}\p{N}])"


def compute_column_diff(changes: DataFrame) -> DataFrame:
    """Return ``(seq, column_name, old_value, new_value)`` for every changed field, with values as strings."""
    fields_df = changes.select(
        "seq", F.inline(field_changes(get_image_fields(changes)))
    )
    return fields_df.filter("differs").drop("differs")


def build_audit_entries(
    changes: DataFrame, key: Sequence[str] = ASSIGNMENT_KEY
) -> DataFrame:
    """Return ``(seq, username, action, change, changed_on)`` for each change, including no-op changes."""
    formatted_df = changes.withColumn(
        "change", format_change_text(key, get_image_fields(changes))
    )
    return formatted_df.selectExpr(
        "seq", "username", "lower(action) AS action", "change", "changed_on"
    )


def assign_log_ids(entries: DataFrame, log: DataFrame | None) -> DataFrame:
    """Assign each entry an ``id`` greater than any in ``log``. Ids are ``seq`` plus an offset, which avoids a sort."""
    max_id = F.lit(0) if log is None else log.selectExpr("nvl(max(id), 0)").scalar()
    min_seq = entries.selectExpr("min(seq)").scalar()
    return entries.withColumn("id", max_id + 1 + (F.col("seq") - min_seq))


def build_audit_log_rows(changes: DataFrame, tables: Tables) -> DataFrame:
    """Build the rows to append to ``audit_log``. ``changes`` must include ``username`` and ``changed_on``."""
    log = tables["audit_log"] if "audit_log" in tables else None
    return assign_log_ids(build_audit_entries(changes), log).selectExpr(
        *AUDIT_LOG.columns
    )


def parse_keys(log: DataFrame, table: Table) -> DataFrame:
    """Parse each audit line into its leading key columns and the remaining ``body``. All are null if parsing fails.

    Values are not escaped, so a line may be ambiguous; earlier key parts take the shortest match.
    """
    key_patterns = [
        "(.*?)" if table.types[column] == "string" else "([0-9]{1,9})"
        for column in table.key
    ]
    # The leading parts never need backtracking, and an atomic group keeps matching linear in the line's length.
    leading_pattern = "".join(f"{pattern}," for pattern in key_patterns[:-1])
    header_pattern = rf"(?s)\A\((?>{leading_pattern}){key_patterns[-1]}\) (?=\z|{_field_start_pattern(table)})"
    with_header_df = log.withColumn(
        "_heading", F.nullif(F.regexp_extract("change", header_pattern, 0), F.lit(""))
    )
    key_columns = {
        column: F.regexp_extract("_heading", header_pattern, group).cast(
            table.types[column]
        )
        for group, column in enumerate(table.key, start=1)
    }
    return with_header_df.withColumns(
        {**key_columns, "body": F.expr("substr(change, length(_heading) + 1)")}
    ).drop("_heading")


def parse_field_values(log: DataFrame, table: Table) -> DataFrame:
    """Return one row per field of each parseable line, with ``column_name``, ``old_value`` and ``new_value``.

    A value may itself contain ``VALUE_SEPARATOR``. An insert has no old value, a delete has no new value
    and a key field's old value is in the key, which resolves most such cases. Otherwise the split that leaves
    the fewest unmatched quotes is used. ``is_certain`` is false for those heuristic splits and for lines that
    appear to name a field twice. ``old_value`` is null for inserts and ``new_value`` is null for deletes.
    """
    field_start = _field_start_pattern(table)

    def build_entry_pattern(
        old_pattern: str, new_pattern: str, lookahead: str
    ) -> Column:
        return F.lit(
            rf"(?s)\G({field_start}{old_pattern}{VALUE_SEPARATOR}{new_pattern})'(?:; (?={field_start}{lookahead})|\z)"
        )

    pattern = (
        F.when(
            F.expr("action = 'insert'"), build_entry_pattern("", ".*?", VALUE_SEPARATOR)
        )
        .when(F.expr("action = 'delete'"), build_entry_pattern(".*?", "", ""))
        .otherwise(
            build_entry_pattern(
                f"(?>.*?(?={VALUE_SEPARATOR}))", ".*?", f".*?{VALUE_SEPARATOR}"
            )
        )
    )
    lines_df = parse_keys(log, table).withColumn(
        "_entries", F.regexp_extract_all("body", pattern, 1)
    )
    passthrough_columns = ["id", "username", "action", "changed_on", *table.key]
    field_names_expr = "transform(_entries, entry -> substring_index(entry, ':', 1))"
    # With a plain explode, Spark would add a non-empty filter on the array and evaluate the regex twice per line.
    entries_df = lines_df.selectExpr(
        *passthrough_columns,
        f"size(array_distinct({field_names_expr})) = size(_entries) AS _tidy",
        "explode_outer(_entries) AS _entry",
    ).filter("_entry IS NOT NULL")
    fields_df = entries_df.selectExpr(
        *passthrough_columns,
        "_tidy",
        "substring_index(_entry, ':', 1) AS column_name",
        "substr(_entry, instr(_entry, ':') + 3) AS _values",
    )
    return _split_values(fields_df, table).selectExpr(
        *passthrough_columns, "column_name", "old_value", "new_value", "is_certain"
    )


def _split_values(fields_df: DataFrame, table: Table) -> DataFrame:
    """Split ``_values``, formatted as ``old' -> 'new``, into the old and new value, resolving ambiguous separators."""
    separator = f'"{VALUE_SEPARATOR}"'
    key_cases = " ".join(
        f"WHEN '{column}' THEN CAST({column} AS STRING)" for column in table.key
    )
    exact_split_expr = f"""CASE
        WHEN action = 'insert' THEN 0
        WHEN action = 'delete' THEN length(_values) - {len(VALUE_SEPARATOR)}
        WHEN startswith(_values, CASE column_name {key_cases} END || {separator}) THEN length(CASE column_name {key_cases} END)
        WHEN locate({separator}, _values, instr(_values, {separator}) + 1) = 0 THEN instr(_values, {separator}) - 1 END"""

    def count_unmatched_quotes(text_expr: str) -> str:
        return f'abs(regexp_count({text_expr}, r"{_OPENING_QUOTE}") - regexp_count({text_expr}, r"{_CLOSING_QUOTE}"))'

    old_expr = "left(_values, cut)"
    new_expr = f"substr(_values, cut + {len(VALUE_SEPARATOR) + 1})"
    heuristic_split_expr = f"""array_min(transform(
        transform(sequence(1, regexp_count(_values, {separator})), n -> length(substring_index(_values, {separator}, n))),
        cut -> struct({count_unmatched_quotes(old_expr)} + {count_unmatched_quotes(new_expr)} AS unmatched, cut AS cut))).cut"""
    with_split_df = fields_df.selectExpr(
        "*", f"{exact_split_expr} AS _known"
    ).selectExpr("*", f"coalesce(_known, {heuristic_split_expr}) AS cut")
    return with_split_df.selectExpr(
        "*",
        f"IF(action = 'insert', NULL, {old_expr}) AS old_value",
        f"IF(action = 'delete', NULL, {new_expr}) AS new_value",
        "_tidy AND _known IS NOT NULL AS is_certain",
    )


def _field_start_pattern(table: Table) -> str:
    return f"(?:{'|'.join(map(re.escape, table.columns))}): '"
