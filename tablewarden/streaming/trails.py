"""Append-only sinks for the change feed: the archive, the audit trail and the department head feeds.

Each change is written exactly once, even if it arrives late or is redelivered. Existing files are never overwritten.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.times import to_local_date
from tablewarden.operators.audit import build_audit_entries
from tablewarden.operators.changes import deduplicate_by_seq, flatten_images_sql
from tablewarden.operators.joins import join_dimension
from tablewarden.operators.policies import get_headed_departments
from tablewarden.personnel import ARCHIVE_PARTITION_COLUMN, DEPARTMENT_KEY, EMPLOYMENT
from tablewarden.session import checkpoint, max_group_rows, generate_output_path
from tablewarden.sources.store import Store
from tablewarden.streaming.lookups import BucketedLookup
from tablewarden.streaming.merged import MergedTable, Outputs
from tablewarden.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    append_to_folder,
    publish_batches,
    read_stream,
)

HEAD_FEED = MergedTable(
    "head_feed", f"login_name string, seq bigint, seen_as string, {EMPLOYMENT.ddl}"
)


def archive_changes_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Archive the change feed and return the archive with its row images flattened.

    The archive is written to the ``employment_changes`` table in ``target`` so the history jobs can read it,
    and is partitioned by change date. When following the feed, the stream triggers every 30 seconds.
    """
    store = Store(spark, source)
    changes = deduplicate_by_seq(read_stream(store, "employment_changes", options))
    # Repartition by date and seq range to limit small files without sending a high-volume day to a single task.
    seq_bucket = F.expr(f"seq DIV {max_group_rows(spark)}")
    partitioned = changes.withColumn(
        ARCHIVE_PARTITION_COLUMN, to_local_date("changed_on")
    ).repartition(ARCHIVE_PARTITION_COLUMN, seq_bucket)
    archive = append_to_folder(
        partitioned,
        store.at(target),
        "employment_changes.parquet",
        options,
        [ARCHIVE_PARTITION_COLUMN],
    )
    return archive.selectExpr(
        f"* EXCEPT (old_row, new_row, {ARCHIVE_PARTITION_COLUMN})",
        *flatten_images_sql(EMPLOYMENT),
    )


def stream_audit_trail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Write exactly one audit entry for each change to ``<target>/audit_trail``."""
    store = Store(spark, source)
    entries = deduplicate_by_seq(
        build_audit_entries(read_stream(store, "employment_changes", options))
    )
    return append_to_folder(entries, store.at(target), "audit_trail", options)


def stream_head_change_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Route each change to the heads of the affected departments by appending to the ``head_feed`` table.

    A transfer appears as a delete to one head and an insert to the other, so neither sees the other department.
    The head-to-department lookup is built at stream start and refreshed whenever ``source`` has a new release.
    """
    store = Store(spark, source)

    @lru_cache(maxsize=1)
    def get_recipient_lookup(release: int) -> BucketedLookup:
        heads = get_headed_departments(
            Store(spark, source, release=release)
        ).selectExpr("login_name", *DEPARTMENT_KEY)
        return BucketedLookup(heads, DEPARTMENT_KEY, generate_output_path(spark))

    def process_batch(batch: DataFrame, _current: Store) -> Outputs:
        return {
            HEAD_FEED: deliveries(
                checkpoint(batch), get_recipient_lookup(store.at(source).release)
            )
        }

    changes = deduplicate_by_seq(
        read_stream(store, "employment_changes", options).selectExpr(
            "seq", "old_row", "new_row"
        )
    )
    return HEAD_FEED.read(
        publish_batches(changes, store.at(target), "head_feed", options, process_batch)
    )


def deliveries(changes: DataFrame, recipients: BucketedLookup) -> DataFrame:
    """Fan out each change to one row per department head login that can see its before or after image."""
    images = changes.selectExpr(
        "seq", "stack(2, 'delete', old_row, 'insert', new_row) AS (side, image)"
    )
    images = images.selectExpr("*", *(f"image.{column}" for column in DEPARTMENT_KEY))
    visible_changes = (
        join_dimension(images, recipients.matching(images), DEPARTMENT_KEY, "inner")
        .groupBy("login_name", "seq")
        .agg(
            F.expr("IF(count(*) = 2, 'update', max(side)) AS seen_as"),
            F.expr("max_by(image, side = 'insert') AS image"),
        )
    )
    return visible_changes.selectExpr("login_name", "seq", "seen_as", "image.*")
