"""Audit trail jobs: format changes, append them to the audit log, and parse the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.images import get_image_fields, image_to_json
from tablewarden.functions.times import to_local_date
from tablewarden.operators import audit
from tablewarden.operators.changes import deduplicate_by_seq
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    AUDIT_LOG,
    EMPLOYMENT,
    OFFICE_TIME_ZONE,
    WRITE_PRIVILEGES,
)
from tablewarden.sources.store import Store


def audit_column_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return the fields modified by each change, with their old and new values as strings."""
    return audit.compute_column_diff(
        deduplicate_by_seq(Store(spark, source)["employment_changes"])
    )


def audit_change_text(spark: SparkSession, source: str) -> DataFrame:
    """Format each change as one line: its key, then every modified field with its old and new value."""
    return deduplicate_by_seq(
        audit.build_audit_entries(
            Store(spark, source)["employment_changes"]
        ).selectExpr("seq", "change")
    )


def audit_row_json(spark: SparkSession, source: str) -> DataFrame:
    """Serialize the before and after images of every change as JSON, for audit tools outside Spark."""
    changes = deduplicate_by_seq(Store(spark, source)["employment_changes"])
    field_names = ",".join(get_image_fields(changes))
    return changes.withColumns(
        {"old_json": image_to_json("old_row"), "new_json": image_to_json("new_row")}
    ).selectExpr(
        "seq",
        "old_json",
        "new_json",
        f"IF(old_row IS NULL AND new_row IS NULL, '', '{field_names}') AS field_names",
        "string(old_row.share) AS old_share",
        "string(new_row.share) AS new_share",
    )


def audit_log_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append an entry for every change not yet logged in ``target``, and return the updated log.

    If the target has no log, it is initialized from the source's. The log is append-only, and each new entry
    records its change's ``seq`` in ``source_seq``, which makes reruns idempotent.
    """
    store = Store(spark, source)
    target_store = store.at(target)
    if "audit_log" not in target_store:
        target_store = target_store.publish(
            target_store.path, replace={"audit_log": _read_log_with_source_seq(store)}
        )
    audit_log = _read_log_with_source_seq(target_store)
    logged_seqs = audit_log.filter("source_seq IS NOT NULL").selectExpr(
        "source_seq AS seq"
    )
    entries = deduplicate_by_seq(
        audit.build_audit_entries(store["employment_changes"])
    ).join(logged_seqs, "seq", "anti")
    new_entries = audit.assign_log_ids(entries, audit_log).selectExpr(
        *AUDIT_LOG.columns, "seq AS source_seq"
    )
    return _read_log_with_source_seq(
        target_store.publish(target_store.path, append={"audit_log": new_entries})
    )


def audit_log_parse_keys(spark: SparkSession, source: str) -> DataFrame:
    """Parse the assignment key from each audit log entry, so that the log can be searched by person."""
    parsed_df = audit.parse_keys(Store(spark, source)["audit_log"], EMPLOYMENT)
    return parsed_df.selectExpr("id", *ASSIGNMENT_KEY, "body = '' AS is_noop")


def audit_log_recover_values(spark: SparkSession, source: str) -> DataFrame:
    """Parse audit log entries into old and new field values, one row per entry and field.

    The log format does not escape delimiters, so ``is_certain`` marks whether a value was parsed unambiguously.
    """
    return audit.parse_field_values(Store(spark, source)["audit_log"], EMPLOYMENT)


def audit_activity_daily(
    spark: SparkSession, source: str, zone: str = OFFICE_TIME_ZONE
) -> DataFrame:
    """Count changes per login and local date, across the stored log and the newer change feed."""
    store = Store(spark, source)
    columns = ("username", "action", "changed_on")
    recent_changes = (
        store["employment_changes"].selectExpr("seq", *columns).distinct().drop("seq")
    )
    all_changes = store["audit_log"].selectExpr(*columns).union(recent_changes)
    return all_changes.groupBy(
        "username", to_local_date("changed_on", zone).alias("change_date")
    ).agg(
        F.expr("count(*) AS n_changes"),
        *(
            F.expr(f"count_if(action = '{action}') AS n_{action}s")
            for action in WRITE_PRIVILEGES
        ),
        F.expr("min(changed_on) AS first_on"),
        F.expr("max(changed_on) AS last_on"),
    )


def _read_log_with_source_seq(store: Store) -> DataFrame:
    return store.spark.read.schema(f"{AUDIT_LOG.ddl}, source_seq bigint").parquet(
        *store.parts("audit_log")
    )
