"""Strict conversion of uploaded text to column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for uploaded numbers. Spark's built-in cast would also accept exponents, tabs and '.5'.
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?[0-9]+([.][0-9]+)?"
PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
}


def parse_as_type(text: str, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type``, returning null if it is malformed or out of range.

    Spaces around a number are ignored, and decimals are rounded half away from zero.
    """
    cast_sql = f"try_cast({text} AS {sql_type})"
    pattern = PATTERNS_BY_TYPE.get(sql_type.partition("(")[0])
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A *{pattern} *\z' THEN {cast_sql} END"
        if pattern
        else cast_sql
    )
