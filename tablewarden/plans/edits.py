"""Bulk updates and deletes of assignments. Each job publishes a new table version without modifying its input.

If ``audit_as`` is set, the job also records its changes under that login in the audit log and the change feed.
"""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import PermissionDenied
from tablewarden.functions.predicates import all_not_null_sql, is_true
from tablewarden.operators.audited import (
    AuditedTransaction,
    over_cap,
    publish_with_history,
    run_transactions,
)
from tablewarden.operators.changes import (
    Assignments,
    as_deletes,
    delete,
    flatten_images_sql,
    image,
    union_in_statement_order,
    cast_assignments,
    update,
)
from tablewarden.operators.constraints import find_duplicate_keys, find_check_violations
from tablewarden.operators.joins import (
    broadcast_if_small,
    first_per_key,
    flag_members,
    join_dimension,
    union_all,
)
from tablewarden.operators.policies import get_headed_departments
from tablewarden.operators.transactions import Transaction
from tablewarden.operators.viewer import Viewer, apply_security_barrier
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    DEPARTMENT_KEY,
    EMPLOYMENT,
    HEAD_EDITABLE_COLUMNS,
    OWNER,
)
from tablewarden.session import checkpoint, checkpoint_and_count
from tablewarden.sources.store import Store

PART_TIME_DISPATCHERS = "position = 'Dispatcher' AND share > 0 AND share <= 0.50"
RAISE_SHARE_UPDATES = {
    "share": "share * 1.5",
    "descriptor": "concat(IF(descriptor = '', 'none', descriptor), ' (was ', string(share), ')')",
}
REGRADE_UPDATES = {"position": "'Dispatcher'", "descriptor": "'Regraded'"}


def update_where(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    condition: Column | str = PART_TIME_DISPATCHERS,
    assignments: Assignments = RAISE_SHARE_UPDATES,
    audit_as: str | None = None,
    capped: bool = False,
) -> DataFrame:
    """Update matching assignments as the owner, evaluating each expression against the row's old values.

    Returns the resulting table with an ``updated`` flag. Raises ``ConstraintViolation`` and publishes nothing if an
    updated row violates a constraint on an assigned column. If ``capped`` is set, this includes the workload cap.
    """
    store = Store(spark, source)
    transaction = AuditedTransaction(store, audit_as, capped)
    transaction.update("employment", condition, assignments)
    transaction.commit(target)
    untouched = (
        store["employment"]
        .filter(~is_true(condition))
        .selectExpr("*", "false AS updated")
    )
    return untouched.union(
        transaction.touched("employment").selectExpr("new_row.*", "true")
    )


def delete_where(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    descriptor: str = "Seasonal",
    max_occupancy: Decimal = Decimal("0.8"),
    audit_as: str | None = None,
) -> DataFrame:
    """As the owner, delete assignments with ``descriptor`` from departments exceeding ``max_occupancy``.

    Rows are kept if their department is missing or has no planned positions, since its occupancy is undefined.
    """
    store = Store(spark, source)
    # Multiply and compare signs instead of dividing by the planned positions, so the comparison stays exact.
    excess = F.col("positions_occupied") - F.col("positions_total") * F.lit(
        max_occupancy
    )
    over_occupied = store["departments"].filter(
        F.sign(excess) * F.sign("positions_total") > 0
    )
    is_candidate = F.col("descriptor") == descriptor
    candidates = store["employment"].filter(is_candidate)
    deleted, retained = (
        join_dimension(candidates, over_occupied, DEPARTMENT_KEY, how)
        for how in ("semi", "anti")
    )
    outputs = {
        "employment": delete(
            store["employment"], EMPLOYMENT, is_candidate
        ).rows.unionByName(retained)
    }
    return publish_with_history(
        store, target, [as_deletes(deleted, EMPLOYMENT)], audit_as, replace=outputs
    )["employment"]


def rls_update_employment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    condition: Column | str = "position = 'Technician'",
    assignments: Assignments = REGRADE_UPDATES,
    login: str | None = None,
    audit_as: str | None = None,
) -> DataFrame:
    """Run an update as every department head, or only as ``login``, restricted to their own departments.

    Without ``login``, only the position and descriptor may be assigned. With it, that login's grants apply. Any other
    column raises ``PermissionDenied``. A head's whole statement is rolled back if an updated row violates a constraint,
    leaves their departments, or collides with the old or new key of another row, even one hidden by row-level security.
    It is also rolled back if it assigns ``fio`` or ``share`` and leaves the employee above their workload cap.
    Returns the resulting table with each row's ``outcome`` and the ``login_name`` whose update matched it.
    """
    store = Store(spark, source)
    if login is not None:
        viewer = Viewer(store, login)
        viewer.require("update", "employment", assignments)
        viewer.require_readable("employment", [condition, *assignments.values()])
    elif denied_columns := sorted(set(assignments) - set(HEAD_EDITABLE_COLUMNS)):
        raise PermissionDenied(
            f"heads may not update {', '.join(denied_columns)} of employment"
        )
    scopes = get_headed_departments(store).selectExpr("login_name", *DEPARTMENT_KEY)
    candidates, hidden = store["employment"], []
    if login is None:
        # Keep one login per department so a head with several logins runs the statement only once.
        scopes = first_per_key(scopes, DEPARTMENT_KEY, order="login_name")
    else:
        # The expressions are user-supplied, so they must never be evaluated on rows outside this head's scope.
        scopes = broadcast_if_small(
            *checkpoint_and_count(scopes.filter(F.col("login_name") == login))
        )
        hidden.append(join_dimension(candidates, scopes, DEPARTMENT_KEY, "anti"))
        candidates = apply_security_barrier(
            join_dimension(candidates, scopes, DEPARTMENT_KEY, "semi")
        )

    matching = checkpoint(
        join_dimension(candidates.filter(condition), scopes, DEPARTMENT_KEY)
    )
    old_rows = matching.filter("login_name IS NOT NULL").selectExpr(
        "*", f"{image(EMPLOYMENT)} AS old_row"
    )
    new_rows = checkpoint(
        old_rows.withColumns(cast_assignments(EMPLOYMENT, assignments))
    )
    validated = checkpoint(
        flag_members(
            new_rows,
            _find_logins_with_violations(new_rows, set(assignments), scopes, store),
            "failed",
        )
    )
    attempted = validated.selectExpr(
        *(
            f"IF(failed, old_row.{column}, {column}) AS {column}"
            for column in EMPLOYMENT.columns
        ),
        "IF(failed, 'rolled_back', 'updated') AS outcome",
        "login_name",
    )
    untouched = union_all(
        [
            *hidden,
            candidates.filter(~is_true(condition)),
            matching.filter("login_name IS NULL"),
        ]
    )
    result = attempted.unionByName(untouched.selectExpr("*", "'untouched' AS outcome"))
    changes = validated.filter("NOT failed").selectExpr(
        "'update' AS action", "old_row", f"{image(EMPLOYMENT)} AS new_row"
    )
    publish_with_history(
        store,
        target,
        [changes],
        audit_as,
        replace={"employment": result.select(*EMPLOYMENT.columns)},
    )
    return result


def audited_transactions(
    spark: SparkSession, source: str, target: str | None = None, login: str = OWNER
) -> DataFrame:
    """Run three audited maintenance transactions, each atomic and subject to the constraints and the workload cap.

    They delete seasonal assignments and double small workloads, delete on-leave assignments and raise dispatchers'
    shares, and assign unassigned heads. Returns every affected row with its ``violation`` and ``committed`` flag.
    """
    report = run_transactions(
        Store(spark, source), login, [_end_season, _end_leave, _assign_heads], target
    )
    return report.withColumn("share", F.col("share").cast("decimal(8,2)"))


def capture_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Move storekeepers to the day shift, delete shares below 0.25, and return a change record per affected row.

    The change set holds before and after images, includes no-op updates, and uses a single ``changed_on``
    timestamp. It is published as ``captured_changes`` together with the updated table.
    """
    store = Store(spark, source)
    update_result = update(
        store["employment"],
        EMPLOYMENT,
        "position = 'Storekeeper'",
        {"descriptor": "'Day shift'"},
    )
    delete_result = delete(
        update_result.rows.drop("updated"), EMPLOYMENT, "share < 0.25"
    )
    changes = union_in_statement_order(
        [update_result.changes, delete_result.changes]
    ).withColumn("changed_on", F.lit(datetime.now(UTC)))
    published = store.publish(
        target, replace={"employment": delete_result.rows, "captured_changes": changes}
    )
    return published["captured_changes"].selectExpr(
        "seq", "changed_on", "action", *flatten_images_sql(EMPLOYMENT)
    )


def _end_season(transaction: Transaction) -> None:
    transaction.delete("employment", "descriptor = 'Seasonal'")
    totals = transaction["employment"].groupBy("fio").agg(F.expr("sum(share) AS total"))
    transaction.update_keys(
        "employment",
        totals.filter("total <= 0.50").drop("total"),
        {"share": "share * 2"},
    )


def _end_leave(transaction: Transaction) -> None:
    transaction.delete("employment", "descriptor = 'On leave'")
    transaction.update(
        "employment", "position = 'Dispatcher'", {"share": "share + 0.25"}
    )


def _assign_heads(transaction: Transaction) -> None:
    heads = transaction["departments"].selectExpr("head_fio AS fio", *DEPARTMENT_KEY)
    unassigned_heads = join_dimension(
        heads, transaction["employment"].selectExpr("fio").distinct(), ["fio"], "anti"
    )
    new_assignments = unassigned_heads.selectExpr(
        "*", "0.50 AS share", "'Unit lead' AS position", "'Acting' AS descriptor"
    )
    transaction.insert("employment", new_assignments)


def _find_logins_with_violations(
    new_rows: DataFrame, assigned_columns: set[str], scopes: DataFrame, store: Store
) -> DataFrame:
    """Return the logins with an invalid updated row. Only constraints involving an assigned column are checked."""
    key = list(ASSIGNMENT_KEY)
    violations = [new_rows.filter(f"NOT {all_not_null_sql(sorted(assigned_columns))}")]
    if "share" in assigned_columns:
        violations.append(
            find_check_violations(new_rows, EMPLOYMENT.checks["share_range"])
        )
    if assigned_columns.intersection(DEPARTMENT_KEY):
        violations.append(join_dimension(new_rows, scopes, scopes.columns, "anti"))
    if "fio" in assigned_columns:
        violations.append(join_dimension(new_rows, store["employees"], ["fio"], "anti"))
    if assigned_columns.intersection(("fio", "share")):
        negated_old_shares = new_rows.selectExpr(
            "old_row.fio", "-old_row.share AS share"
        )
        people_over_cap = over_cap(
            union_all([store["employment"], negated_old_shares, new_rows]),
            store["departments"],
            new_rows,
            new_rows.count(),
        )
        violations.append(join_dimension(new_rows, people_over_cap, ["fio"], "semi"))
    if assigned_columns.intersection(key):
        rekeyed_rows = new_rows.filter(
            " OR ".join(f"{column} <> old_row.{column}" for column in key)
        )
        conflict_keys = (
            store["employment"]
            .selectExpr(*key)
            .union(find_duplicate_keys(rekeyed_rows, key).selectExpr(*key))
        )
        violations.append(join_dimension(rekeyed_rows, conflict_keys, key, "semi"))
    return union_all(df.selectExpr("login_name") for df in violations).distinct()
