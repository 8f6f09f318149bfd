"""Reconstruct assignment history from the stored snapshot and the subsequent change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.keys import distinct_sketch
from tablewarden.functions.times import instant, to_local_date, week_start
from tablewarden.operators import history
from tablewarden.operators.constraints import find_row_violations
from tablewarden.operators.people import prune_tables_to_people, compute_person_stats
from tablewarden.operators.rewind import build_undo_changes
from tablewarden.personnel import (
    ARCHIVE_PARTITION_COLUMN,
    ARCHIVE_INTERVAL_SECONDS,
    EMPLOYMENT,
)
from tablewarden.session import checkpoint
from tablewarden.sources.store import Store

RESTORE_POINT = datetime(2025, 2, 15, 12, tzinfo=UTC)
PRE_SNAPSHOT_RESTORE_POINT = datetime(2024, 10, 1, tzinfo=UTC)
MONTH_STARTS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (2, 3, 4))


def table_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    at: datetime = RESTORE_POINT,
) -> DataFrame:
    """Restore the assignments as of event time ``at``, including late-arriving changes."""
    store = Store(spark, source)
    changes = store.partitioned("employment_changes").filter(
        F.col("changed_on") <= instant(at)
    )
    if ARCHIVE_PARTITION_COLUMN in changes.columns:
        changes = changes.filter(
            F.col(ARCHIVE_PARTITION_COLUMN)
            <= (at.astimezone(UTC) if at.tzinfo else at).date()
        )
    restored = history.apply_changes(
        history.get_feed_base_snapshot(store), changes, EMPLOYMENT
    )
    return store.publish(target, replace={"employment": restored})["employment"]


def table_before_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    at: datetime = PRE_SNAPSHOT_RESTORE_POINT,
) -> DataFrame:
    """Restore the assignments to a time before the snapshot by undoing the audit entries after ``at``.

    Entries that were skipped or ambiguous are published as ``restore_misfits``, with a reason.
    """
    store = Store(spark, source)
    later_entries = store["audit_log"].filter(F.col("changed_on") > instant(at))
    undo_changes, unresolved_entries = build_undo_changes(
        store["employment"], later_entries, EMPLOYMENT
    )
    restored = history.apply_changes(store["employment"], undo_changes, EMPLOYMENT)
    return store.publish(
        target, replace={"employment": restored, "restore_misfits": unresolved_entries}
    )["employment"]


def restored_state_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of each assignment constraint, including the workload cap, in the latest state.

    A restore replays the change feed without validation, so this shows the violations it would publish.
    """
    store = Store(spark, source)
    latest = history.apply_changes(
        history.get_feed_base_snapshot(store), store["employment_changes"], EMPLOYMENT
    )
    latest = checkpoint(latest.withColumn("descriptor", F.expr("left(descriptor, 0)")))
    person_stats = compute_person_stats(
        {"employment": latest, "departments": store["departments"]}
    )
    over_cap = person_stats.filter("total_share > share_limit").selectExpr(
        "'share_limit' AS rule_name"
    )
    violations = (
        find_row_violations(latest, EMPLOYMENT, store)
        .selectExpr("rule_name")
        .union(over_cap)
    )
    return violations.groupBy("rule_name").agg(F.expr("count(*) AS n_violations"))


def assignment_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the version history of every assignment, with the changes that opened and closed each version."""
    store = Store(spark, source)
    versions = history.build_version_history(
        history.get_feed_base_snapshot(store), store["employment_changes"], EMPLOYMENT
    )
    return store.publish(target, replace={"assignment_versions": versions})[
        "assignment_versions"
    ]


def change_chain_check(spark: SparkSession, source: str) -> DataFrame:
    """Return changes inconsistent with the preceding state. Use this to detect feed gaps before a restore."""
    store = Store(spark, source)
    return history.find_inconsistent_changes(
        _prune_snapshot_to_changes(store),
        store["employment_changes"],
        EMPLOYMENT,
        "txn_id",
    )


def net_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a differential backup: the minimal set of row changes from the snapshot to the latest state."""
    store = Store(spark, source)
    changes = history.compute_net_changes(
        _prune_snapshot_to_changes(store), store["employment_changes"], EMPLOYMENT
    )
    return store.publish(target, replace={"net_changes": changes})["net_changes"]


def staffing_over_time(
    spark: SparkSession, source: str, instants: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return each holding's assignment count, headcount and total workload at each of ``instants``.

    Each timestamp has its own columns until the final unpivot, so the snapshot is read and shuffled only once.
    """
    store = Store(spark, source)
    indices = range(len(instants))
    cutoffs = [F.col("changed_on") <= instant(at) for at in instants]
    table = EMPLOYMENT.without("descriptor")
    states = history.compute_states_at(
        history.get_feed_base_snapshot(store),
        store["employment_changes"],
        table,
        cutoffs,
    )
    holdings_sql = ", ".join(f"state_{i}.dept_name" for i in indices)
    exploded = states.selectExpr(
        "*", f"explode(array_distinct(array({holdings_sql}))) AS dept_name"
    )
    person_totals = (
        exploded.filter("dept_name IS NOT NULL")
        .groupBy("dept_name", "fio")
        .agg(
            *(
                F.expr(f"count_if(state_{i}.dept_name = dept_name) AS n_{i}")
                for i in indices
            ),
            *(
                F.expr(
                    f"sum(IF(state_{i}.dept_name = dept_name, state_{i}.share, NULL)) AS share_{i}"
                )
                for i in indices
            ),
        )
    )
    metrics = [
        F.struct(
            instant(at).alias("as_of"),
            F.expr(f"sum(n_{i}) AS n_assignments"),
            F.expr(f"count_if(n_{i} > 0) AS n_people"),
            F.expr(f"CAST(nvl(sum(share_{i}), 0) AS DECIMAL(16,2)) AS total_share"),
        )
        for i, at in enumerate(instants)
    ]
    by_holding = person_totals.groupBy("dept_name").agg(
        F.array(*metrics).alias("figures")
    )
    unpivoted = by_holding.selectExpr("dept_name", "inline(figures)")
    return unpivoted.filter("n_assignments > 0").selectExpr("as_of", "* EXCEPT (as_of)")


def archive_lag_report(
    spark: SparkSession, source: str, target_seconds: int = ARCHIVE_INTERVAL_SECONDS
) -> DataFrame:
    """Count late changes (lag above ``target_seconds``) and duplicate deliveries for each UTC day."""
    deliveries = Store(spark, source)["employment_changes"].select(
        "seq",
        to_local_date("changed_on").alias("change_date"),
        F.expr("unix_micros(received_on) - unix_micros(changed_on) AS lag"),
    )
    return (
        deliveries.groupBy("seq", "change_date", "lag")
        .count()
        .groupBy("change_date")
        .agg(
            F.expr("count(*) AS n_changes"),
            F.expr(f"count_if(lag > {target_seconds * 1_000_000}) AS n_late"),
            F.expr("max(lag) AS max_lag_micros"),
            F.expr("sum(count - 1) AS n_redelivered"),
        )
    )


def approx_people_changed(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct people with a changed record."""
    changed_people = Store(spark, source)["employment_changes"].select(
        week_start("changed_on").alias("week_start"),
        F.expr("explode(array(old_row.fio, new_row.fio)) AS fio"),
    )
    weekly_sketches = changed_people.groupBy("week_start").agg(
        distinct_sketch("fio").alias("sketch")
    )
    # The unpartitioned window processes only one sketch per calendar week, regardless of the feed size.
    return weekly_sketches.selectExpr(
        "week_start",
        "hll_sketch_estimate(sketch) AS people_in_week",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY week_start)) AS people_to_date",
    )


def _prune_snapshot_to_changes(store: Store) -> DataFrame:
    """Prune the snapshot for jobs that only report on keys present in the change feed."""
    snapshot = {"employment": history.get_feed_base_snapshot(store)}
    return prune_tables_to_people(
        snapshot, store["employment_changes"], "old_row.fio", "new_row.fio"
    )["employment"]
