"""Helpers for reading tables as file streams and running checkpointed streaming queries."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewarden.errors import StoreError
from tablewarden.personnel import ARCHIVE_INTERVAL_SECONDS
from tablewarden.session import is_local, create_summary_df
from tablewarden.sources.folders import Folder
from tablewarden.sources.store import Store
from tablewarden.streaming.merged import Outputs, publish_outputs

# Duplicates can arrive arbitrarily late, so a watermark cannot expire the deduplication state. That state is one
# number per change; RocksDB keeps it off-heap, and changelog checkpointing uploads only what each batch adds.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options. A query stops after the available files, or with ``follow`` runs until stopped."""

    follow: bool = False
    interval_seconds: int = ARCHIVE_INTERVAL_SECONDS
    files_per_batch: int = 1000


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_stream(store: Store, table_name: str, options: StreamOptions) -> DataFrame:
    """Stream existing and newly arriving files from a table's directories, using its declared schema.

    Directories that a job appends to the table are picked up the next time the stream starts.
    """
    parts = store.parts(table_name)
    reader = store.spark.readStream.schema(store.declared[table_name].ddl)
    reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    # By default Spark ignores files more than a week older than the newest one, which could skip restored files.
    reader = reader.option("maxFileAge", "36500d")
    parent_dir = os.path.commonprefix(parts).rpartition("/")[0]
    relative_paths = [part.removeprefix(f"{parent_dir}/") for part in parts]
    source_path = parts[0]
    if not parent_dir:
        raise StoreError(
            f"{table_name} must lie on one file system to be read as a stream"
        )
    if len(parts) > 1 or Folder(store.spark, parent_dir).is_file(relative_paths[0]):
        # The file source accepts only one directory or a glob, so use a glob for multiple parts or a single file.
        reader = reader.option("recursiveFileLookup", True)
        source_path = f"{parent_dir}/{{{','.join(relative_paths)}}}"
    return reader.parquet(source_path).selectExpr(*store.declared[table_name].columns)


def append_to_folder(
    stream_df: DataFrame,
    output: Store,
    name: str,
    options: StreamOptions,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``stream_df`` to ``<output>/<name>`` as Parquet and read the result back.

    Spark's file sink is append-only, and a batch's files become visible to readers once it commits.
    """
    path = f"{output.path}/{name}"
    _run_query(
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        output,
        name,
        options,
    )
    return output.spark.read.schema(stream_df.schema).parquet(path)


def publish_batches(
    stream_df: DataFrame,
    output: Store,
    name: str,
    options: StreamOptions,
    process_batch: Callable[[DataFrame, Store], Outputs],
) -> Store:
    """Publish ``stream_df`` to ``output``, one release per micro-batch, and return the store at its latest release.

    ``process_batch(batch_df, current_store)`` returns the rows to merge into each ``MergedTable`` and the replacement
    for each table given by name. Each release records its batch ID, so replaying a batch after a restart is idempotent.
    """
    spark = output.spark

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_store = output.at(output.path)
        if current_store.notes.get(name) == batch_id:
            # The batch is already published, but must still run to commit the query's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        # Adaptive query execution is disabled in a stateful stream's session. Union the batch onto an empty
        # DataFrame from the job's session so that it is planned there and skewed joins are split as usual.
        adaptive_df = create_summary_df(
            spark, [], batch_df.schema.toNullable().toDDL()
        ).union(batch_df)
        publish_outputs(
            current_store, process_batch(adaptive_df, current_store), {name: batch_id}
        )

    _run_query(
        stream_df.writeStream.outputMode("update").foreachBatch(publish_batch),
        output,
        name,
        options,
    )
    return output.at(output.path)


def _run_query(
    writer: DataStreamWriter, output: Store, name: str, options: StreamOptions
) -> None:
    writer = writer.option("checkpointLocation", f"{output.path}/_progress/{name}")
    trigger = (
        {"processingTime": f"{options.interval_seconds} seconds"}
        if options.follow
        else {"availableNow": True}
    )
    with _query_start_lock, _apply_state_settings(output.spark):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state store settings that a query copies at startup, and restore the session config on exit."""
    overrides = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        # Each state partition is a separate RocksDB instance, and a single machine needs only one per core.
        overrides["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
