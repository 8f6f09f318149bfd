"""Text and JSON formatting of before and after row images (``old_row``, ``new_row``) with any flat schema.

Fields are cast directly to string to preserve decimal scale; converting via JSON would render 0.60 as 0.6.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_image_fields(changes: DataFrame) -> list[str]:
    """Return the sorted field names of a change set's row images."""
    return sorted(changes.schema["old_row"].dataType.fieldNames())


def field_changes(fields: Sequence[str]) -> Column:
    """Build an array with one ``(column_name, old_value, new_value, differs)`` struct per field."""
    structs = [
        f"struct({_sql_string_literal(name)} AS column_name, {_field_as_string_sql('old_row', name)} AS old_value, "
        f"{_field_as_string_sql('new_row', name)} AS new_value, {_field_differs_sql(name)} AS differs)"
        for name in fields
    ]
    return F.expr(f"array({', '.join(structs)})")


def any_field_differs(fields: Sequence[str]) -> Column:
    return F.expr(" OR ".join(_field_differs_sql(name) for name in fields))


def format_change_text(key: Sequence[str], fields: Sequence[str]) -> Column:
    """Format the audit line ``(key) field: 'old' -> 'new'; ...``. Nulls render as empty; values are not escaped."""
    key_values = [
        f"nvl(IF(action = 'insert', {_field_as_string_sql('new_row', name)}, {_field_as_string_sql('old_row', name)}), '')"
        for name in key
    ]
    field_diffs = [
        f"""CASE WHEN {_field_differs_sql(name)} THEN concat(
            {_sql_string_literal(name + ": '")}, nvl({_field_as_string_sql("old_row", name)}, ''),
            {_sql_string_literal("' -> '")}, nvl({_field_as_string_sql("new_row", name)}, ''), {_sql_string_literal("'")}) END"""
        for name in fields
    ]
    return F.expr(
        f"concat('(', concat_ws(',', {', '.join(key_values)}), ') ', concat_ws('; ', {', '.join(field_diffs)}))"
    )


def image_to_json(image: str) -> Column:
    """Serialize a row image to JSON, including null fields. A null image becomes an empty object."""
    return F.expr(f"nvl(to_json({image}, map('ignoreNullFields', 'false')), '{{}}')")


def _field_sql(image: str, name: str) -> str:
    return f"{image}.`{name.replace('`', '``')}`"


def _field_as_string_sql(image: str, name: str) -> str:
    return f"CAST({_field_sql(image, name)} AS STRING)"


def _field_differs_sql(name: str) -> str:
    return f"({_field_sql('old_row', name)} IS DISTINCT FROM {_field_sql('new_row', name)})"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
