"""Staffing reports for the owner: workloads, share limits, rosters and declared department metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.keys import distinct_sketch
from tablewarden.operators.joins import join_dimension, union_all
from tablewarden.operators.people import compute_person_stats
from tablewarden.operators.regression import fit_least_squares
from tablewarden.personnel import DEPARTMENT_KEY
from tablewarden.sources.store import Store


def person_workload(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee's total workload, department head flag and remaining capacity."""
    employee_stats = compute_person_stats(Store(spark, source), directory=True).filter(
        "is_listed"
    )
    return employee_stats.selectExpr(
        "fio",
        "total_share",
        "n_headed > 0 AS is_head",
        "share_limit - total_share AS spare_share",
    )


def share_limit_report(spark: SparkSession, source: str) -> DataFrame:
    """Return employees whose stored workload exceeds their limit. Promotion lowers the limit without validation."""
    over_limit = compute_person_stats(Store(spark, source)).filter(
        "total_share > share_limit"
    )
    return over_limit.selectExpr("fio", "total_share", "share_limit")


def unassigned_people(spark: SparkSession, source: str) -> DataFrame:
    """Return employees who can be renamed or deleted because no assignment or department references them."""
    store = Store(spark, source)
    unassigned = compute_person_stats(store, directory=True).filter(
        "n_assignments + n_headed = 0"
    )
    login_counts = store["auth_user"].groupBy("fio").count()
    return unassigned.join(login_counts, "fio", "left").selectExpr(
        "fio", "count IS NOT NULL AS has_login"
    )


def staff_roster(spark: SparkSession, source: str) -> DataFrame:
    """Join assignments to their department head and employee login, dropping rows that lack either."""
    store = Store(spark, source)
    assignments_with_login = join_dimension(
        store["employment"], store["auth_user"], ["fio"], "inner"
    )
    roster = join_dimension(
        assignments_with_login, store["departments"], DEPARTMENT_KEY, "inner"
    )
    return roster.selectExpr(
        "fio", *DEPARTMENT_KEY, "share", "position", "head_fio", "login_name"
    )


def staffing_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each department's declared position counts with its actual assignments."""
    store = Store(spark, source)
    # Union each department row under its head's name to avoid a skewed join on very large departments.
    declared_positions = store["departments"].withColumnRenamed("head_fio", "fio")
    employee_totals = (
        union_all([store["employment"], declared_positions])
        .groupBy(*DEPARTMENT_KEY, "fio")
        .agg(
            F.expr("sum(share) AS share"),
            F.expr("max(positions_total) AS planned"),
            F.expr("max(positions_occupied) AS filled"),
        )
    )
    department_totals = employee_totals.groupBy(*DEPARTMENT_KEY).agg(
        F.expr("count(share) AS n_people"),
        F.expr("CAST(nvl(sum(share), 0) AS DECIMAL(16,2)) AS total_share"),
        F.expr("max(planned) AS planned"),
        F.expr("max(filled) AS filled"),
        F.expr("bool_or(share IS NOT NULL AND planned IS NOT NULL) AS head_assigned"),
    )
    return department_totals.filter("planned IS NOT NULL").selectExpr(
        *DEPARTMENT_KEY,
        "n_people",
        "total_share",
        "filled - total_share AS unexplained_posts",
        "planned - total_share AS open_posts",
        "head_assigned",
    )


def approx_headcount(spark: SparkSession, source: str) -> DataFrame:
    """Count assignments and estimate distinct employees per ``dept_name``. Only sketches are shuffled."""
    return (
        Store(spark, source)["employment"]
        .groupBy("dept_name")
        .agg(
            F.expr("count(*) AS n_assignments"),
            F.hll_sketch_estimate(distinct_sketch("fio")).alias("n_people"),
        )
    )


def approx_workload_quantiles(
    spark: SparkSession, source: str, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of total workload per employee for heads and non-heads, with a 0.01% rank error."""
    employee_stats = compute_person_stats(Store(spark, source)).filter(
        "n_assignments > 0"
    )
    percents_expr = f"array({', '.join(str(int(percent)) for percent in percents)})"
    fractions_expr = f"array({', '.join(str(percent / 100) for percent in percents)})"
    quantiles = employee_stats.groupBy(F.expr("n_headed > 0 AS is_head")).agg(
        F.expr("count(*) AS n_people"),
        F.expr(
            f"percentile_approx(CAST(total_share * 100 AS BIGINT), {fractions_expr}, 10000) AS hundredths"
        ),
    )
    return quantiles.selectExpr(
        "*", f"posexplode({percents_expr}) AS (i, percent)"
    ).selectExpr(
        "is_head",
        "percent",
        "n_people",
        "CAST(hundredths[i] * 0.01 AS DECIMAL(16,2)) AS workload",
    )


def wage_fund_model(spark: SparkSession, source: str) -> DataFrame:
    """Return each department's actual wage fund and a least-squares prediction from its position counts."""
    departments = Store(spark, source)["departments"]
    prediction = fit_least_squares(
        departments, "wage_fund", ["positions_total", "positions_occupied"]
    )
    return departments.select(
        *DEPARTMENT_KEY, "wage_fund", prediction.alias("expected_fund")
    )
