"""Streaming jobs that maintain a standby replica of the assignments and ingest uploads.

Each key stores the ``seq`` of its source record, so late, duplicate and out-of-order rows merge to the same
result and the streams can be stateless.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators.constraints import cast_to_schema
from tablewarden.operators.history import (
    get_feed_base_snapshot,
    explode_key_events,
    merge_latest_events,
)
from tablewarden.operators.joins import first_per_key, last_per_key, join_dimension
from tablewarden.operators.uploads import to_quarantine_rows, validate_uploads
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    DEPARTMENTS,
    EMPLOYEES,
    EMPLOYMENT,
    EMPLOYMENT_FEED,
)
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

# The latest state of every changed key. Deleted keys remain as tombstones so that a late change cannot restore them.
CHANGED_KEYS = MergedTable(
    "replica_changed_keys",
    "seq bigint, fio string, dept_no int, position string, "
    "after struct<dept_name string, share decimal(6,2), descriptor string>",
    partial(last_per_key, key=ASSIGNMENT_KEY),
)

INGESTED_ASSIGNMENTS = MergedTable(
    "ingested_assignments",
    f"{EMPLOYMENT.ddl}, source_seq bigint",
    partial(first_per_key, key=ASSIGNMENT_KEY, order="source_seq"),
)

QUARANTINE = MergedTable("ingest_quarantine", f"{EMPLOYMENT_FEED.ddl}, reason string")


def stream_employment_replica(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a standby replica of the assignments by merging in the change feed.

    The snapshot is copied once. Each batch then writes only changed keys in a single release, so ``read_replica``
    never sees a partial batch.
    """
    store = Store(spark, source)
    replica = store.at(target)
    if "replica_snapshot" not in replica:
        replica = replica.publish(
            replica.path, replace={"replica_snapshot": get_feed_base_snapshot(store)}
        )
    events_df = explode_key_events(
        read_stream(store, "employment_changes", options), EMPLOYMENT
    ).drop("before")
    publish_batches(
        events_df,
        replica,
        "replica",
        options,
        lambda batch_df, _current_store: {CHANGED_KEYS: batch_df},
    )
    return read_replica(spark, replica.path)


def read_replica(spark: SparkSession, source: str) -> DataFrame:
    """Read the replica in ``source`` as of its latest merged batch. Safe to call while the stream is running."""
    replica = Store(spark, source)
    return merge_latest_events(
        replica["replica_snapshot"], CHANGED_KEYS.read(replica), EMPLOYMENT
    )


def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Cast and validate uploads as they arrive, quarantine invalid rows, and insert each new key once.

    Returns the inserted assignments. Deduplication keeps the valid row with the lowest ``seq``, regardless of arrival
    order. The keys of the existing tables are bucketed once, and each batch reads only the buckets matching its keys.
    """
    store = Store(spark, source)
    output = store.at(target)
    key_lookups = {
        table.name: BucketedLookup(
            store[table.name].selectExpr(*table.key),
            table.key,
            f"{output.path}/_lookups/{table.name}",
        )
        for table in (EMPLOYEES, DEPARTMENTS, EMPLOYMENT)
    }

    def ingest_batch(batch_df: DataFrame, _current_store: Store) -> Outputs:
        batch_df = checkpoint(batch_df)
        existing_keys = {
            name: lookup.matching(cast_to_schema(batch_df, EMPLOYMENT))
            for name, lookup in key_lookups.items()
        }
        validated_df = checkpoint(validate_uploads(batch_df, existing_keys))
        inserts_df = join_dimension(
            validated_df.filter("fault IS NULL"),
            existing_keys["employment"],
            ASSIGNMENT_KEY,
            "anti",
        )
        return {
            INGESTED_ASSIGNMENTS: inserts_df.selectExpr(
                *EMPLOYMENT.columns, "seq AS source_seq"
            ),
            QUARANTINE: to_quarantine_rows(validated_df),
        }

    uploads_df = read_stream(store, "employment_feed", options)
    return INGESTED_ASSIGNMENTS.read(
        publish_batches(uploads_df, output, "ingest", options, ingest_batch)
    )
