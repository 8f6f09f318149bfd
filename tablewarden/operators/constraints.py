"""Constraint checks. Each returns the violating rows so that a job can report, quarantine or reject them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conversion import parse_as_type
from tablewarden.functions.predicates import all_not_null_sql, as_column
from tablewarden.model import ForeignKey, Table
from tablewarden.operators.joins import flag_members, join_dimension, union_all
from tablewarden.sources.store import Tables


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to the types declared by ``table``.

    A value that cannot be cast becomes null and its column is listed in the comma-separated ``bad_columns``.
    The original string of every cast column is kept as ``raw_<column>``.
    """
    target_types = {
        column: sql_type
        for column, sql_type in table.types.items()
        if sql_type != "string"
    }
    df = df.selectExpr("*", *(f"{column} AS raw_{column}" for column in target_types))
    df = df.withColumns(
        {
            column: parse_as_type(column, sql_type)
            for column, sql_type in target_types.items()
        }
    )
    failed_casts_sql = "".join(
        f", IF({c} IS NULL AND raw_{c} IS NOT NULL, '{c}', NULL)" for c in target_types
    )
    return df.selectExpr("*", f"concat_ws(','{failed_casts_sql}) AS bad_columns")


def find_null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return one row per null in ``required_columns``, with the column's name in ``column_name``."""
    null_columns_sql = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in required_columns
    )
    invalid_df = df.filter(f"NOT {all_not_null_sql(required_columns)}")
    return invalid_df.selectExpr(
        "*", f"explode(array({null_columns_sql})) AS column_name"
    ).filter("column_name IS NOT NULL")


def find_check_violations(df: DataFrame, check: Column | str) -> DataFrame:
    """Return the rows where ``check`` is false. As with a SQL CHECK constraint, a null result passes."""
    return df.filter(~as_column(check))


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return duplicate non-null key values, with ``n_rows`` and any SQL aggregates in ``agg_exprs``."""
    key_counts = (
        df.filter(all_not_null_sql(key))
        .groupBy(*key)
        .agg(*map(F.expr, ("count(*) AS n_rows", *agg_exprs)))
    )
    return key_counts.filter("n_rows > 1")


def profile_candidate_key(
    df: DataFrame, key: Sequence[str], subset_filters: Mapping[str, str]
) -> DataFrame:
    """Profile ``key`` as a candidate primary key for each named subset of ``df``, in one pass."""
    key_counts = df.groupBy(*key).agg(
        *(F.expr(f"count_if({sql}) AS {name}") for name, sql in subset_filters.items())
    )
    key_not_null = all_not_null_sql(key)
    profile_exprs = [
        f"""struct(
            '{name}' AS row_set,
            nvl(sum({name}) FILTER (WHERE NOT {key_not_null}), 0) AS n_null_rows,
            count_if({key_not_null} AND {name} > 0) AS n_keys,
            count_if({key_not_null} AND {name} > 1) AS n_duplicate_keys,
            nvl(sum({name} - 1) FILTER (WHERE {key_not_null} AND {name} > 0), 0) AS n_surplus_rows)"""
        for name in subset_filters
    ]
    profiles_df = key_counts.selectExpr(
        f"array({', '.join(profile_exprs)}) AS profiles"
    ).selectExpr("inline(profiles)")
    return profiles_df.selectExpr(
        "*", "n_null_rows = 0 AND n_duplicate_keys = 0 AS is_valid"
    )


def select_parent_keys(parent_df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Select the parent's key columns, aliased to the child table's foreign key column names."""
    return parent_df.selectExpr(
        *(f"{p} AS {c}" for p, c in zip(foreign_key.parent.key, foreign_key.columns))
    )


def find_orphans(
    df: DataFrame, foreign_key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return the rows with no matching parent. Rows with a null in any foreign key column pass."""
    non_null_df = df.filter(all_not_null_sql(foreign_key.columns))
    return join_dimension(
        non_null_df,
        select_parent_keys(parent_df, foreign_key),
        foreign_key.columns,
        "anti",
    )


def with_first_violation(
    df: DataFrame, table: Table, parent_tables: Tables
) -> DataFrame:
    """Add ``fault``, the first constraint the row violates, and ``is_orphan``, whether that is a foreign key.

    NOT NULL constraints (``<column>_required``) are evaluated first, then checks, then foreign keys. Unique keys are
    checked on insert, because which of two rows is in violation depends on how conflicts are handled.
    """
    columns = df.columns
    for name, foreign_key in table.foreign_keys.items():
        df = flag_members(
            df,
            select_parent_keys(parent_tables[foreign_key.parent.name], foreign_key),
            f"_has_{name}",
        )
    row_violation_sql = _first_violated_rule_sql(_get_row_rules(table))
    fk_violation_sql = _first_violated_rule_sql(
        {name: f"_has_{name}" for name in table.foreign_keys}
    )
    return df.selectExpr(
        *columns,
        f"coalesce({row_violation_sql}, {fk_violation_sql}) AS fault",
        f"{row_violation_sql} IS NULL AND {fk_violation_sql} IS NOT NULL AS is_orphan",
    )


def violations(df: DataFrame, table: Table, parent_tables: Tables) -> DataFrame:
    """Return all constraint violations for ``table`` as ``(table_name, rule_name, row_key)``, with the key as JSON."""
    return union_all(
        [find_row_violations(df, table, parent_tables), find_key_violations(df, table)]
    )


def find_row_violations(
    df: DataFrame, table: Table, parent_tables: Tables, key: Sequence[str] | None = None
) -> DataFrame:
    """Return NOT NULL, check and foreign key violations in the ``violations`` schema, identifying rows by ``key``."""
    rules = _get_row_rules(table)
    key = key or table.key
    violated_rules_sql = ", ".join(
        f"IF(NOT ({sql}), '{name}', NULL)" for name, sql in rules.items()
    )
    invalid_df = df.filter(" OR ".join(f"NOT ({sql})" for sql in rules.values()))
    violation_dfs = [
        _format_violations(
            invalid_df,
            table,
            f"explode(array_compact(array({violated_rules_sql})))",
            key,
        )
    ]
    for name, foreign_key in table.foreign_keys.items():
        orphans_df = find_orphans(
            df, foreign_key, parent_tables[foreign_key.parent.name]
        )
        violation_dfs.append(_format_violations(orphans_df, table, f"'{name}'", key))
    return union_all(violation_dfs)


def find_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the duplicate values of each unique key in the ``violations`` schema."""
    return union_all(
        _format_violations(find_duplicate_keys(df, key), table, f"'{name}_key'", key)
        for name, key in table.unique.items()
    )


def _get_row_rules(table: Table) -> dict[str, str]:
    return {
        **{f"{column}_required": f"{column} IS NOT NULL" for column in table.columns},
        **table.checks,
    }


def _first_violated_rule_sql(rules: Mapping[str, str]) -> str:
    cases = " ".join(f"WHEN NOT ({sql}) THEN '{name}'" for name, sql in rules.items())
    return f"CASE {cases} END" if cases else "CAST(NULL AS STRING)"


def row_key(key: Sequence[str]) -> str:
    """Return SQL for the JSON ``row_key`` column that identifies a row in a violation report."""
    return f"to_json(struct({', '.join(key)})) AS row_key"


def _format_violations(
    df: DataFrame, table: Table, rule: str, key: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name", f"{rule} AS rule_name", row_key(key)
    )
