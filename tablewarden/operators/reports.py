"""Staffing reports over the rows visible to the caller, exposed as DataFrame and SQL table functions."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.predicates import equals_any
from tablewarden.personnel import DEPARTMENT_KEY

SQL_FUNCTIONS = {}


def position_totals(employment: DataFrame) -> DataFrame:
    """Compute the assignment count ``n`` and ``total_share`` for each position."""
    return employment.groupBy("position").agg(
        F.expr("count(*) AS n"), F.expr("sum(share) AS total_share")
    )


def positions_over_share(employment: DataFrame, min_share: Decimal | None) -> DataFrame:
    """Return positions whose total share is strictly above ``min_share``, or no rows if ``min_share`` is None."""
    totals = position_totals(employment).filter(F.col("total_share") > F.lit(min_share))
    return totals.selectExpr("position AS job_position", "total_share")


def departments_without_positions(
    departments: DataFrame,
    employment: DataFrame,
    positions: Iterable[str | None] | None,
) -> DataFrame:
    """Return department numbers that, in at least one holding, have no employees in any of ``positions``."""
    staffed_departments = (
        employment.filter(equals_any("position", positions))
        .selectExpr(*DEPARTMENT_KEY)
        .distinct()
    )
    return (
        departments.join(staffed_departments, list(DEPARTMENT_KEY), "anti")
        .selectExpr("dept_no")
        .distinct()
    )


def compute_department_coverage(departments: DataFrame) -> DataFrame:
    """Count distinct department numbers per holding (``n``) and overall (``n_all``), setting ``covers_all`` if equal.

    Holding and department number form a unique key, so a plain count per holding equals the distinct count.
    """
    overall_count = departments.selectExpr("count(DISTINCT dept_no)").scalar()
    holding_counts = (
        departments.groupBy("dept_name")
        .agg(F.expr("count(*) AS n"))
        .withColumn("n_all", overall_count)
    )
    return holding_counts.selectExpr("*", "n = n_all AS covers_all")


def holdings_covering_all_without_position(
    departments: DataFrame, employment: DataFrame, position: str | None
) -> DataFrame:
    """Return holdings that have every department number and no employees in ``position``."""
    staffed_holdings = (
        employment.filter(equals_any("position", [position]))
        .selectExpr("dept_name")
        .distinct()
    )
    return (
        compute_department_coverage(departments)
        .filter("covers_all")
        .join(staffed_holdings, "dept_name", "anti")
        .selectExpr("dept_name")
    )
