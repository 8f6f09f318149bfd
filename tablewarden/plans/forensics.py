"""Detect anomalous login activity, assess its impact, and plan the rollback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import behaviour
from tablewarden.operators.changes import image
from tablewarden.operators.graphs import compute_dependency_hops
from tablewarden.operators.history import (
    apply_changes,
    get_feed_base_snapshot,
    explode_key_events,
)
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    EMPLOYMENT,
    OFFICE_TIME_ZONE,
    SERVICE_LOGIN,
)
from tablewarden.session import checkpoint
from tablewarden.sources.store import Store

_MAX_SEQ_LITERAL = f"{2**63 - 1}L"


def undo_login_changes(
    spark: SparkSession, source: str, login: str = SERVICE_LOGIN
) -> DataFrame:
    """Return the action (restore or remove) that reverts each key to its state before ``login`` first changed it.

    ``has_conflict`` flags keys that another login changed later, since a rollback would undo those changes too.
    """
    return _build_undo_plan(Store(spark, source), login)


def rollback_login_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    login: str = SERVICE_LOGIN,
) -> DataFrame:
    """Apply the ``undo_login_changes`` plan to the latest assignments, then publish and return the result.

    Keys that other logins changed later are skipped and listed in ``rollback_conflicts``.
    """
    store = Store(spark, source)
    plan = checkpoint(_build_undo_plan(store, login))
    undo_changes = plan.filter("NOT has_conflict").selectExpr(
        f"{_MAX_SEQ_LITERAL} AS seq",
        f"{image(EMPLOYMENT)} AS old_row",
        f"IF(undo_action = 'restore', {image(EMPLOYMENT)}, NULL) AS new_row",
    )
    changes = (
        store["employment_changes"]
        .selectExpr("seq", "old_row", "new_row")
        .union(undo_changes)
    )
    outputs = {
        "employment": apply_changes(get_feed_base_snapshot(store), changes, EMPLOYMENT),
        "rollback_conflicts": plan.filter("has_conflict"),
    }
    return store.publish(target, replace=outputs)["employment"]


def tainted_transactions(
    spark: SparkSession, source: str, login: str = SERVICE_LOGIN
) -> DataFrame:
    """Return the transactions of ``login`` and their transitive dependents, with the shortest distance in ``hops``."""
    changes = Store(spark, source)["employment_changes"].selectExpr(
        "*", "txn_id AS node"
    )
    source_nodes = (
        changes.filter(F.col("username") == login).selectExpr("node").distinct()
    )
    tainted = compute_dependency_hops(
        explode_key_events(changes, EMPLOYMENT.only_key(), "node"),
        ASSIGNMENT_KEY,
        source_nodes,
    )
    change_counts = changes.groupBy("node").agg(
        F.expr("count(DISTINCT seq) AS n_changes")
    )
    return tainted.join(change_counts, "node").toDF("txn_id", "hops", "n_changes")


def login_anomaly_scores(
    spark: SparkSession, source: str, zone: str = OFFICE_TIME_ZONE
) -> DataFrame:
    """Rank each login's daily change feed activity by anomaly score, using its audit log as the baseline.

    ``score`` sums the components for volume, deletes and activity outside office hours. ``reason`` names the
    largest component, and ``review_rank`` 1 is the day to review first.
    """
    store = Store(spark, source)
    recent_changes = (
        store["employment_changes"]
        .selectExpr("seq", "username", "action", "changed_on")
        .distinct()
    )
    baseline_days, recent_days = (
        behaviour.aggregate_daily_activity(entries, zone)
        for entries in (store["audit_log"], recent_changes)
    )
    return behaviour.rank_by_score(
        behaviour.score_daily_anomalies(recent_days, baseline_days)
    )


def _build_undo_plan(store: Store, login: str) -> DataFrame:
    changes = store["employment_changes"].withColumn(
        "suspect", F.col("username") == login
    )
    key_summary = (
        explode_key_events(changes, EMPLOYMENT, "suspect")
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.expr("min(IF(suspect, seq, NULL)) AS first_seq"),
            F.expr("min_by(before, IF(suspect, seq, NULL)) AS before"),
            F.expr("max(IF(suspect, NULL, seq)) AS last_by_others"),
        )
    )
    return key_summary.filter("first_seq IS NOT NULL").selectExpr(
        *ASSIGNMENT_KEY,
        "first_seq",
        "IF(before IS NULL, 'remove', 'restore') AS undo_action",
        "before.*",
        "nvl(last_by_others > first_seq, false) AS has_conflict",
    )
