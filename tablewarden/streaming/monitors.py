"""Streaming metrics and alerts from the change feed. Each change counts exactly once, however late it arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.changes import deduplicate_by_seq
from tablewarden.operators.history import get_feed_base_snapshot
from tablewarden.operators.joins import last_per_key
from tablewarden.operators.people import compute_person_stats, with_workload
from tablewarden.operators.reports import position_totals
from tablewarden.session import checkpoint
from tablewarden.sources.store import Store
from tablewarden.streaming.lookups import BucketedLookup
from tablewarden.streaming.merged import MergedTable, Outputs
from tablewarden.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    publish_batches,
    read_stream,
)

# An employee's row image count increases monotonically, so the row with the highest count is the latest.
MONITORED_WORKLOADS = MergedTable(
    "watched_workloads",
    "fio string, total_share decimal(16,2), share_limit decimal(8,2), was_over boolean, n_images bigint",
    partial(last_per_key, key=("fio",), order="n_images"),
)

# A window's change count increases monotonically, so the row with the highest count is the latest.
CHANGE_BURSTS = MergedTable(
    "change_bursts",
    "username string, window_start timestamp, n_changes bigint, n_deletes bigint",
    partial(last_per_key, key=("username", "window_start"), order="n_changes"),
)


def stream_position_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally maintain the assignment count and total workload per position in ``position_totals``.

    The assignments snapshot is read once. Each batch then adds its new row images and subtracts its old ones.
    """
    store = Store(spark, source)
    output = store.at(target)
    if "position_totals" not in output:
        output = output.publish(
            output.path,
            replace={"position_totals": position_totals(get_feed_base_snapshot(store))},
        )

    def apply_deltas(batch_df: DataFrame, current_store: Store) -> Outputs:
        totals_df = (
            current_store["position_totals"]
            .union(batch_df)
            .groupBy("position")
            .agg(
                F.expr("sum(n) AS n"),
                F.expr("CAST(sum(total_share) AS DECIMAL(16,2)) AS total_share"),
            )
        )
        return {"position_totals": totals_df.filter("n <> 0 OR total_share <> 0")}

    deltas_df = _read_share_deltas(store, "position", options)
    return publish_batches(deltas_df, output, "position_totals", options, apply_deltas)[
        "position_totals"
    ]


def stream_share_limit_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track employees in the change feed who exceed their share limit, for ``read_share_limit_alerts`` to read.

    Baseline workloads are aggregated once. The stream tracks each employee's net change from the baseline, and each
    batch evaluates and upserts only the employees it contains. An alert clears once the employee is back within the limit.
    """
    store = Store(spark, source)
    output = store.at(target)
    person_stats_df = compute_person_stats(
        {
            "employment": get_feed_base_snapshot(store),
            "departments": store["departments"],
        }
    )
    workload_lookup = BucketedLookup(
        person_stats_df.selectExpr("fio", "total_share", "n_headed"),
        ["fio"],
        f"{output.path}/_lookups/workloads",
    )

    def compute_workloads(batch_df: DataFrame, _current_store: Store) -> Outputs:
        batch_df = checkpoint(batch_df)
        workloads_df = with_workload(
            batch_df, workload_lookup.matching(batch_df)
        ).selectExpr(
            "fio",
            "CAST(stored_share + moved AS DECIMAL(16,2)) AS total_share",
            "share_limit",
            "stored_share > share_limit AS was_over",
            "n_images",
        )
        return {MONITORED_WORKLOADS: workloads_df}

    net_deltas_df = (
        _read_share_deltas(store, "fio", options)
        .groupBy("fio")
        .agg(F.expr("sum(share) AS moved"), F.expr("count(*) AS n_images"))
    )
    return read_share_limit_alerts(
        spark,
        publish_batches(
            net_deltas_df, output, MONITORED_WORKLOADS.name, options, compute_workloads
        ).path,
    )


def read_share_limit_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Read the active alerts from the target of ``stream_share_limit_alerts``, as of its latest batch."""
    return (
        MONITORED_WORKLOADS.read(Store(spark, source))
        .filter("total_share > share_limit")
        .drop("n_images")
    )


def stream_change_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    minutes: int = 10,
    min_changes: int = 5,
) -> DataFrame:
    """Alert on logins with at least ``min_changes`` changes in a tumbling window. Late changes update the alert."""
    store = Store(spark, source)
    changes_df = read_stream(store, "employment_changes", options).selectExpr(
        "seq", "username", "action", "changed_on"
    )
    window_counts_df = (
        deduplicate_by_seq(changes_df)
        .groupBy("username", F.window("changed_on", f"{minutes} minutes"))
        .agg(
            F.expr("count(*) AS n_changes"),
            F.expr("count_if(action = 'delete') AS n_deletes"),
        )
    )
    bursts_df = window_counts_df.filter(F.col("n_changes") >= min_changes).selectExpr(
        "username", "window.start AS window_start", "n_changes", "n_deletes"
    )
    output = publish_batches(
        bursts_df,
        store.at(target),
        "bursts",
        options,
        lambda batch_df, _current_store: {CHANGE_BURSTS: batch_df},
    )
    return CHANGE_BURSTS.read(output)


def _read_share_deltas(store: Store, field: str, options: StreamOptions) -> DataFrame:
    """Stream a ``(field, n, share)`` delta per row image with a non-null ``field``: positive if new, negative if old."""
    image_exprs = (
        f"struct({image}.{field}, nvl({image}.share, 0.00) AS share) AS {image}"
        for image in ("old_row", "new_row")
    )
    changes_df = deduplicate_by_seq(
        read_stream(store, "employment_changes", options).selectExpr(
            "seq", *image_exprs
        )
    )
    deltas_expr = f"""stack(2, new_row.{field}, 1L, new_row.share,
                          old_row.{field}, -1L, -old_row.share) AS ({field}, n, share)"""
    return changes_df.selectExpr(deltas_expr).filter(f"{field} IS NOT NULL")
