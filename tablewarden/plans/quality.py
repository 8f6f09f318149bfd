"""Data quality checks and filters that identify invalid incoming rows before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.predicates import like, rows_differ
from tablewarden.operators import constraints
from tablewarden.operators.joins import join_dimension, union_all
from tablewarden.operators.people import compute_person_stats
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    DEPARTMENT_KEY,
    DEPARTMENTS,
    EMPLOYMENT,
    TEMP_STAFF_PATTERN,
)
from tablewarden.sources.store import Store

REVIEW_CONDITION = """head_fio IS NULL
    OR dept_no IN (1, 2, 3) AND wage_fund > 2000000 AND positions_occupied <= positions_total"""


def check_not_null(
    spark: SparkSession,
    source: str,
    feeds: Sequence[str] = ("department_feed", "employment_feed"),
) -> DataFrame:
    """Return the table, ``seq`` and column of every null value in the feeds."""
    store = Store(spark, source)
    violations = {
        feed: constraints.find_null_violations(store[feed], store[feed].columns)
        for feed in feeds
    }
    return union_all(
        df.selectExpr(f"'{feed}' AS table_name", "seq", "column_name")
        for feed, df in violations.items()
    )


def check_predicate(spark: SparkSession, source: str) -> DataFrame:
    """Return incoming shares that fall outside (0, 1] after rounding to the column's type."""
    typed_feed = constraints.cast_to_schema(
        Store(spark, source)["employment_feed"], EMPLOYMENT
    )
    return constraints.find_check_violations(
        typed_feed, EMPLOYMENT.checks["share_range"]
    ).selectExpr("seq", "raw_share", "share")


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return primary and alternate key values that would be duplicated if the department feed were appended."""
    all_departments = _union_departments_with_feed(spark, source)
    violations = []
    for key_name, key_columns in DEPARTMENTS.unique.items():
        [text_column] = set(key_columns) - {"dept_no"}
        duplicates = constraints.find_duplicate_keys(
            all_departments,
            key_columns,
            "count_if(seq IS NULL) AS n_stored",
            "min(seq) AS first_seq",
        )
        key_exprs = (
            f"'{key_name}' AS key_name",
            f"{text_column} AS key_text",
            "dept_no",
        )
        violations.append(
            duplicates.selectExpr(*key_exprs, "n_rows", "n_stored", "first_seq")
        )
    return union_all(violations)


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """Return the rule name and ``seq`` for incoming rows that reference a missing employee or department."""
    store = Store(spark, source)
    feeds = (
        (EMPLOYMENT, constraints.cast_to_schema(store["employment_feed"], EMPLOYMENT)),
        (DEPARTMENTS, store["department_feed"]),
    )
    return union_all(
        constraints.find_orphans(
            df, foreign_key, store[foreign_key.parent.name]
        ).selectExpr(f"'{name}' AS rule_name", "seq")
        for table, df in feeds
        for name, foreign_key in table.foreign_keys.items()
    )


def check_parent_in_use(spark: SparkSession, source: str) -> DataFrame:
    """Return delete and rename requests for employees who still have an assignment or head a department."""
    store = Store(spark, source)
    requests = store["person_requests"].filter(
        "action = 'delete' OR action = 'rename' AND NOT new_fio <=> fio"
    )
    blocked = join_dimension(requests, compute_person_stats(store), ["fio"], "inner")
    return blocked.selectExpr("seq", "action", "fio", "n_assignments", "n_headed")


def check_key_migration(
    spark: SparkSession,
    source: str,
    old_key: Sequence[str] = ("dept_name",),
    new_key: Sequence[str] = DEPARTMENT_KEY,
) -> DataFrame:
    """Profile the old and proposed primary keys against stored departments, with and without the feed."""
    all_departments = _union_departments_with_feed(spark, source)
    row_set_filters = {"stored": "seq IS NULL", "with_feed": "true"}
    old_profile, new_profile = (
        constraints.profile_candidate_key(all_departments, key, row_set_filters)
        for key in (old_key, new_key)
    )
    return union_all(
        profile.selectExpr("row_set", f"'{key_name}' AS key_name", "* EXCEPT (row_set)")
        for key_name, profile in (("old", old_profile), ("new", new_profile))
    )


def filter_compare(
    spark: SparkSession, source: str, condition: Column | str = REVIEW_CONDITION
) -> DataFrame:
    """Return incoming departments to review: by default, those with no head and large ones within planned headcount."""
    return Store(spark, source)["department_feed"].filter(condition)


def filter_like(
    spark: SparkSession, source: str, pattern: str = TEMP_STAFF_PATTERN
) -> DataFrame:
    """Preview employees a purge by ``pattern`` would match. ``literal_underscore`` is false if ``_`` acted as a wildcard."""
    matches = Store(spark, source)["employees"].filter(like("fio", pattern))
    return matches.withColumn(
        "literal_underscore", F.col("fio").like(pattern.replace("_", r"\_"))
    )


def filter_row_key(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each update request changes the assignment key, omitting those where the comparison is null."""
    updates = Store(spark, source)["write_requests"].filter("action = 'update'")
    comparisons = updates.select(
        "seq", rows_differ("old_key", "new_row", ASSIGNMENT_KEY).alias("key_changed")
    )
    return comparisons.filter("key_changed IS NOT NULL").distinct()


def _union_departments_with_feed(spark: SparkSession, source: str) -> DataFrame:
    """Union stored and incoming departments. Stored rows have a null ``seq``."""
    store = Store(spark, source)
    return union_all([store["department_feed"], store["departments"]])
