"""The standard store workload: a bulk load, retagging by a department head, and a contractor insert and delete."""

from __future__ import annotations

import logging
import secrets
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import ConstraintViolation, PermissionDenied
from tablewarden.functions.keys import deterministic_tag
from tablewarden.functions.predicates import like
from tablewarden.operators.audited import AuditedTransaction, publish_with_history
from tablewarden.operators.changes import update
from tablewarden.operators.reports import position_totals
from tablewarden.operators.transactions import StatementResult
from tablewarden.operators.viewer import Viewer
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    CHIEF_LOGIN,
    EMPLOYMENT,
    HEAD_ROLE,
    MAIN_HOLDING,
    OWNER,
    TEMP_STAFF_PATTERN,
)
from tablewarden.session import run_concurrently, create_summary_df
from tablewarden.sources.series import Series
from tablewarden.sources.store import Store

log = logging.getLogger(__name__)

BULK_STAFF = Series(
    "Emp_",
    200_000,
    MAIN_HOLDING,
    (1, 2),
    Decimal("1.00"),
    ("Technician", "Dispatcher", "Storekeeper"),
    "AutoGen",
)
CONTRACTORS = Series(
    "Temp_", 20_000, MAIN_HOLDING, (1,), Decimal("0.25"), ("Technician",), "Contractor"
)
RETAG_CONDITION = "dept_no = 1 AND position = 'Technician'"
TAG_PREFIX = "Updated_"


def bulk_series_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    prefix: str = BULK_STAFF.prefix,
    count: int = BULK_STAFF.count,
    audit_as: str | None = None,
    capped: bool = False,
) -> DataFrame:
    """Insert ``count`` generated employees with one assignment each, skipping existing keys.

    If any referenced department is missing, only the employees are inserted. Returns the resulting assignments table.
    ``audit_as`` audits the new assignments under that login, and ``capped`` rejects a load that puts any employee
    over their share limit.
    """
    series = replace(BULK_STAFF, prefix=prefix, count=count)
    transaction = AuditedTransaction(Store(spark, source), audit_as, capped)
    transaction.insert(
        "employees", series.people(spark), skip_stored=True, n_rows=count
    )
    if series.has_departments(transaction["departments"]):
        transaction.insert(
            "employment", series.assignments(spark), skip_stored=True, n_rows=count
        )
    else:
        log.warning(
            "no assignments added: %s lacks one of the departments %s",
            series.dept_name,
            series.dept_nos,
        )
    return transaction.commit(target)["employment"]


def count_and_retag(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    login: str = CHIEF_LOGIN,
    seed: int | None = None,
    audit_as: str | None = None,
) -> DataFrame:
    """Count the technicians in department number 1 and assign them new random tags, acting as a department head.

    Returns the updated assignments with their old and new descriptors. Pass ``seed`` for reproducible tags, and
    ``audit_as`` to audit the changes under that login. A department head is denied access unless they have
    permission to select assignments and update their descriptors.
    """
    store = Store(spark, source)
    viewer = Viewer(store, login)
    if HEAD_ROLE in viewer.roles:
        viewer.require("select", "employment", EMPLOYMENT.columns)
        viewer.require("update", "employment", ["descriptor"])
    _, changes_df, n_matched = _retag_assignments(
        store,
        viewer.flag_headed(store["employment"], "reached"),
        target,
        seed,
        audit_as,
    )
    return changes_df.selectExpr(
        *(
            f"old_row.{column}"
            for column in EMPLOYMENT.columns
            if column != "descriptor"
        ),
        "old_row.descriptor AS old_descriptor",
        "new_row.descriptor AS new_descriptor",
        f"{n_matched}L AS n_matched",
    )


def contractor_insert_delete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    login: str = OWNER,
    count: int = CONTRACTORS.count,
    audit_as: str | None = None,
    capped: bool = False,
) -> DataFrame:
    """Insert contractors and their assignments, then delete all temporary staff, in one transaction.

    Returns row counts for each of the five steps and whether the transaction was ``committed``. Only the owner may
    run it. ``audit_as`` audits the assignment changes under that login, and ``capped`` rolls back if any employee
    exceeds their share limit.
    """
    if login != OWNER:
        raise PermissionDenied(
            f"{login} may not insert or delete people and assignments"
        )
    store = Store(spark, source)
    row_counts, (committed_store, steps) = run_concurrently(
        spark,
        [
            lambda: _count_table_rows(store),
            lambda: _run_contractor_transaction(store, target, count, audit_as, capped),
        ],
    )
    report_rows = []
    for step_no, step in enumerate(steps, start=1):
        row_counts[step.table] += step.growth
        report_rows.append(
            (
                step_no,
                step.rows_affected,
                row_counts[step.table],
                committed_store is not None,
            )
        )
    return create_summary_df(
        spark,
        report_rows,
        "step int, rows_affected bigint, rows_after bigint, committed boolean",
    )


def mixed_workload_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    login: str = CHIEF_LOGIN,
    runs: int = 5,
    count: int = CONTRACTORS.count,
) -> DataFrame:
    """Run a department head's summary and retag, then the contractor transaction, ``runs`` times in sequence.

    Each run starts from the previous run's state, and each write publishes a separate release. Transaction durations
    in seconds are logged and published as ``transaction_times``. Returns one row of counts per run.
    """
    store = Store(spark, source)
    target = store.at(target).path
    row_counts = _count_table_rows(store)
    report_rows = []
    timings = []

    @contextmanager
    def timed(run_no: int, name: str) -> Iterator[None]:
        start = time.perf_counter()
        yield
        timings.append((run_no, name, time.perf_counter() - start))
        log.info("run %d: %s took %.2f s", *timings[-1])

    # None of these transactions can change department heads, so the caller's access scope is resolved once.
    viewer = Viewer(store, login, acting_as=[HEAD_ROLE])
    for run_no in range(1, runs + 1):
        with timed(run_no, "summary"):
            flagged_df = viewer.flag_headed(store["employment"], "reached")
            [visible_counts] = (
                position_totals(flagged_df.filter("reached"))
                .selectExpr("nvl(sum(n), 0)", "count(*)")
                .collect()
            )
        with timed(run_no, "retag"):
            store, _, n_retagged = _retag_assignments(store, flagged_df, target)
        with timed(run_no, "contractors"):
            committed_store, steps = _run_contractor_transaction(store, target, count)
        if committed_store is not None:
            store = committed_store
            for step in steps:
                row_counts[step.table] += step.growth
        report_rows.append(
            (
                run_no,
                *visible_counts,
                n_retagged,
                row_counts["employees"],
                row_counts["employment"],
            )
        )

    timings_df = create_summary_df(
        spark, timings, "run_no int, transaction string, seconds double"
    )
    store.publish(target, replace={"transaction_times": timings_df.coalesce(1)})
    count_columns = (
        "n_visible",
        "n_positions",
        "n_retagged",
        "n_people",
        "n_assignments",
    )
    return create_summary_df(
        spark,
        report_rows,
        ", ".join(["run_no int", *(f"{name} bigint" for name in count_columns)]),
    )


def _retag_assignments(
    store: Store,
    flagged_df: DataFrame,
    target: str | None,
    seed: int | None = None,
    audit_as: str | None = None,
) -> tuple[Store, DataFrame, int]:
    """Publish the retagged table. Updated rows are counted during the write, so the count matches the output."""
    tag = deterministic_tag(
        TAG_PREFIX, ASSIGNMENT_KEY, secrets.randbits(62) if seed is None else seed
    )
    update_result = update(
        flagged_df, EMPLOYMENT, f"reached AND {RETAG_CONDITION}", {"descriptor": tag}
    )
    observation = Observation()
    employment_df = update_result.rows.observe(
        observation, F.expr("count_if(updated) AS n")
    ).selectExpr(*EMPLOYMENT.columns)
    updated_store = publish_with_history(
        store,
        target,
        [update_result.changes],
        audit_as,
        replace={"employment": employment_df},
    )
    return updated_store, update_result.changes, observation.get["n"]


def _run_contractor_transaction(
    store: Store,
    target: str | None,
    count: int,
    audit_as: str | None = None,
    capped: bool = False,
) -> tuple[Store | None, list[StatementResult]]:
    """Insert and delete contractors. Return the committed store (None on rollback) and the statement results."""
    series = replace(CONTRACTORS, count=count)
    transaction = AuditedTransaction(store, audit_as, capped)
    transaction.insert(
        "employees", series.people(store.spark), skip_stored=True, n_rows=count
    )
    transaction.insert(
        "employment", series.assignments(store.spark), skip_stored=True, n_rows=count
    )
    transaction.delete("employment", F.col("descriptor") == series.descriptor)
    transaction.delete("employees", like("fio", TEMP_STAFF_PATTERN))
    try:
        return transaction.commit(target), transaction.steps
    except ConstraintViolation as violation:
        log.warning("contractor transaction rolled back: %s", violation)
        return None, transaction.steps


def _count_table_rows(store: Store) -> dict[str, int]:
    table_names = ("employees", "employment", "auth_user")
    return dict(
        zip(
            table_names,
            run_concurrently(store.spark, [store[name].count for name in table_names]),
        )
    )
