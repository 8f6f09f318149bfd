"""Spark session configuration and helpers for materializing intermediate results in a shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.errors import StoreError

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.tablewarden.maxGroupRows"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("tablewarden").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task processes sequentially. Also limits broadcast key counts."""
    return max(2, int(spark.conf.get(MAX_GROUP_ROWS, "250000")))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise StoreError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablewarden-"))
    return spark.sparkContext.getCheckpointDir()


def generate_output_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit target."""
    return f"{get_shared_dir(spark).rstrip('/')}/tablewarden-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_and_count(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint ``rows`` and compute ``aggregates`` (the row count by default) in the same pass."""
    return _save_and_count(checkpoint, rows, aggregates)


def spool(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back.

    The output is much smaller than a ``checkpoint``, supports column pruning and gives the optimizer size statistics.
    """
    path = generate_output_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spool_and_count(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Spool ``rows`` to Parquet and compute ``aggregates`` (the row count by default) in the same pass."""
    return _save_and_count(spool, rows, aggregates)


def _save_and_count(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, aggregates: Sequence[str]
) -> tuple[DataFrame, *tuple[int, ...]]:
    metric_exprs = [
        F.expr(f"coalesce({sql}, 0) AS m{i}")
        for i, sql in enumerate(aggregates or ["count(*)"])
    ]
    observation = Observation()
    saved_df = save(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return saved_df, *(metrics[f"m{i}"] for i in range(len(metric_exprs)))


def submit_in_background(spark: SparkSession, action: Callable[[], T]) -> Future[T]:
    """Start a Spark action on a background thread that inherits the caller's job group."""
    pool = ThreadPoolExecutor(1)
    try:
        return pool.submit(inheritable_thread_target(spark)(action))
    finally:
        pool.shutdown(wait=False)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    futures = [submit_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
