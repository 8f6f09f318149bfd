"""Access reviews: identity resolution, role drift and changes that exceed a department head's privileges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.images import any_field_differs
from tablewarden.operators.changes import deduplicate_by_seq
from tablewarden.operators.joins import add_lookup_columns, union_all
from tablewarden.operators.people import compute_person_stats
from tablewarden.operators.policies import get_all_logins
from tablewarden.operators.writable_view import with_department_head
from tablewarden.personnel import (
    DEPARTMENT_KEY,
    EMPLOYMENT,
    HEAD_SHARE_LIMIT,
    HEAD_EDITABLE_COLUMNS,
    OWNER,
)
from tablewarden.sources.store import Store

ROLE_DRIFT_RULES = {
    "no_person": "(is_head OR is_employee) AND person IS NULL",
    "no_role": "person IS NOT NULL AND NOT (is_head OR is_employee)",
    "both_roles": "is_head AND is_employee",
    "stale_head_role": "is_head AND person IS NOT NULL AND nvl(n_headed, 0) = 0",
    "missing_head_role": "NOT is_head AND n_headed > 0",
    "stale_employee_role": "is_employee AND person IS NOT NULL AND nvl(n_assignments, 0) = 0",
}


def resolve_identity(spark: SparkSession, source: str) -> DataFrame:
    """Map every login in role memberships, write requests or the audit log to its employee, if any."""
    store = Store(spark, source)
    login_sources = [
        store["role_members"].selectExpr("login_name"),
        store["write_requests"].selectExpr(
            "explode(array(session_login, current_login)) AS login_name"
        ),
        store["audit_log"].selectExpr("username AS login_name"),
    ]
    logins = (
        union_all(login_sources)
        .distinct()
        .join(store["auth_user"], "login_name", "left")
    )
    return logins.selectExpr("*", "fio IS NOT NULL AS is_mapped")


def role_drift_review(spark: SparkSession, source: str) -> DataFrame:
    """Return mismatches between granted roles and employee records, one row per login and finding."""
    store = Store(spark, source)
    logins = add_lookup_columns(
        get_all_logins(store),
        compute_person_stats(store),
        {"fio": "person"},
        "n_headed",
        "n_assignments",
    )
    finding_exprs = ", ".join(
        f"IF({condition}, '{finding}', NULL)"
        for finding, condition in ROLE_DRIFT_RULES.items()
    )
    findings = logins.selectExpr(
        "login_name", f"explode(array({finding_exprs})) AS finding", "person AS fio"
    )
    return findings.filter("finding IS NOT NULL")


def head_change_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report the logins and assignments affected when a department's latest head in the feed differs from the stored one.

    ``over_cap`` flags a new head whose current workload already exceeds the limit for heads.
    """
    store = Store(spark, source)
    key_columns = list(DEPARTMENT_KEY)
    feed_with_head = store["department_feed"].filter("head_fio IS NOT NULL")
    proposed_heads = feed_with_head.groupBy(key_columns).agg(
        F.expr("max_by(head_fio, seq) AS new_head")
    )
    assignment_counts = store["employment"].groupBy(key_columns).count()
    workloads = store["employment"].groupBy("fio").agg(F.expr("sum(share) AS workload"))

    head_changes = (
        store["departments"]
        .join(proposed_heads, key_columns)
        .filter("head_fio <> new_head")
        .join(assignment_counts, key_columns, "left")
    )
    head_changes = add_lookup_columns(
        head_changes, store["auth_user"], {"fio": "head_fio"}, "login_name AS old_login"
    )
    head_changes = add_lookup_columns(
        head_changes, store["auth_user"], {"fio": "new_head"}, "login_name AS new_login"
    )
    return add_lookup_columns(
        head_changes, workloads, {"fio": "new_head"}, "workload"
    ).selectExpr(
        *key_columns,
        "head_fio AS old_head",
        "new_head",
        "old_login",
        "new_login",
        "nvl(count, 0) AS n_assignments",
        "nvl(workload, 0.00) AS new_head_share",
        f"nvl(workload > {HEAD_SHARE_LIMIT}, false) AS over_cap",
    )


def out_of_scope_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return committed changes by non-owners that exceed a department head's privileges, each with a reason."""
    store = Store(spark, source)
    protected_columns = [
        column for column in EMPLOYMENT.columns if column not in HEAD_EDITABLE_COLUMNS
    ]
    changes = store["employment_changes"].filter(f"username <> '{OWNER}'")
    changes = changes.withColumn(
        "edits_protected", any_field_differs(protected_columns)
    ).selectExpr(
        "seq",
        "username",
        "changed_on",
        "action",
        "edits_protected",
        *(
            f"IF({image} IS NULL, NULL, struct({image}.dept_name, {image}.dept_no)) AS {image}"
            for image in ("old_row", "new_row")
        ),
    )
    changes = add_lookup_columns(
        changes, store["auth_user"], {"login_name": "username"}, "fio AS person"
    )
    changes = with_department_head(
        with_department_head(changes, store, "old_row"), store, "new_row"
    )
    finding_expr = """CASE
        WHEN person IS NULL THEN 'unknown_user'
        WHEN old_row IS NOT NULL AND NOT old_row_head <=> person
          OR new_row IS NOT NULL AND NOT new_row_head <=> person THEN 'foreign_department'
        WHEN action <> 'update' THEN 'not_an_update'
        WHEN edits_protected THEN 'protected_column' END AS finding"""
    return deduplicate_by_seq(
        changes.selectExpr("seq", "username", "changed_on", finding_expr).filter(
            "finding IS NOT NULL"
        )
    )
