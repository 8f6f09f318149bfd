"""Full store backups and restore verification."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import StoreError
from tablewarden.operators.audited import AuditedTransaction
from tablewarden.operators.changes import deduplicate_stored_feed
from tablewarden.operators.history import apply_changes
from tablewarden.operators.joins import union_all
from tablewarden.personnel import EMPLOYMENT
from tablewarden.session import run_concurrently, create_summary_df
from tablewarden.sources.store import Store, Tables

BACKUP_TABLES = ("employees", "departments", "employment", "auth_user", "audit_log")

# The recovery drill marks technicians as reviewed, then simulates an accidental delete.
_RECOVERY_DRILL_TRANSACTIONS = (
    lambda transaction: transaction.update(
        "employment", "position = 'Technician'", {"descriptor": "'Reviewed'"}
    ),
    lambda transaction: transaction.delete("employment", "dept_no = 1"),
)


def export_backup(
    store: Store, target: str | None = None, tables: Sequence[str] = BACKUP_TABLES
) -> str:
    """Copy ``tables`` into a self-contained backup and return its path. An existing backup is never overwritten."""
    backup = store.at(target)
    if backup.release or len(backup):
        raise StoreError(f"{backup.path} already holds tables")
    return backup.publish(
        backup.path, replace={name: store[name] for name in tables}
    ).path


def restore(spark: SparkSession, path: str) -> Store:
    """Open a backup with the declared schemas. Raise ``StoreError`` if its export is incomplete."""
    backup = Store(spark, path)
    if not backup.release:
        raise StoreError(f"{backup.path} holds no finished backup")
    return backup


def compare_tables(original: Tables, restored: Tables) -> DataFrame:
    """Return ``n_rows``, ``n_chars`` and ``n_differing`` (rows present on only one side) for each restored table.

    Both sides are first reduced to order-independent checksums, which avoids shuffling the rows. Only tables
    with mismatched checksums are compared row by row.
    """
    sides = {"original": original, "restored": restored}
    hashes_df = union_all(
        _compute_row_hashes(tables[name]).selectExpr(
            f"'{name}' AS name", f"'{side}' AS side", "*"
        )
        for side, tables in sides.items()
        for name in restored
    )
    checksums_df = hashes_df.groupBy("name", "side").agg(
        F.count("*"), F.sum("chars"), F.sum("wide"), F.sum("narrow")
    )
    checksums = {
        (name, side): tuple(metrics) for name, side, *metrics in checksums_df.collect()
    }

    report = []
    for name in restored:
        expected, actual = (checksums.get((name, side), (0, 0)) for side in sides)
        report.append(
            (
                name,
                *actual[:2],
                (
                    0
                    if expected == actual
                    else _count_differing_rows(original[name], restored[name])
                ),
            )
        )
    schema = "table_name string, n_rows bigint, n_chars bigint, n_differing bigint"
    return create_summary_df(checksums_df.sparkSession, report, schema)


def snapshot_export_restore(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Back up the stored tables, restore them from the backup alone, and compare them with the originals."""
    store = Store(spark, source)
    return compare_tables(store, restore(spark, export_backup(store, target)))


def read_restore_point(
    spark: SparkSession, source: str, archive: str, last_seq: int | None
) -> DataFrame:
    """Restore assignments from the backup ``source``, replaying the ``archive`` store's changes up to ``last_seq``."""
    changes = Store(spark, archive)["employment_changes"].filter(
        F.col("seq") <= F.lit(last_seq)
    )
    return apply_changes(restore(spark, source)["employment"], changes, EMPLOYMENT)


def recovery_drill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Verify point-in-time recovery of the store's writes: commit an update and an accidental delete, then restore.

    The assignments are backed up to ``<target>/backup``; ``<target>/live`` holds their latest state and the change
    archive. Each transaction appends to that archive in the release that commits it, so a rerun resumes from the
    last release. Returns the states before, between and after the two transactions as ``restore_point`` 0, 1 and 2,
    restored from only the backup and archive. Raises if any differs from the live table at the corresponding release.
    """
    store = Store(spark, source)
    base_path = store.at(target).path
    backup, live_store = store.at(f"{base_path}/backup"), store.at(f"{base_path}/live")
    if not backup.release:
        export_backup(store, backup.path, ["employment"])
    if not live_store.release:
        changes = store["employment_changes"]
        latest_df = apply_changes(store["employment"], changes, EMPLOYMENT)
        archive_df = deduplicate_stored_feed(changes)
        live_store = live_store.publish(
            live_store.path,
            replace={"employment": latest_df, "employment_changes": archive_df},
        )
    for execute_statement in _RECOVERY_DRILL_TRANSACTIONS[live_store.release - 1 :]:
        execute_statement(transaction := AuditedTransaction(live_store))
        live_store = transaction.commit(live_store.path)

    def restore_and_verify(restore_point: int) -> DataFrame:
        snapshot = Store(spark, live_store.path, release=restore_point + 1)
        [last_seq] = snapshot["employment_changes"].selectExpr("max(seq)").first()
        restored_df = read_restore_point(spark, backup.path, live_store.path, last_seq)
        if (
            n_differing := compare_tables(snapshot, {"employment": restored_df})
            .first()
            .n_differing
        ):
            raise StoreError(
                f"restore point {restore_point} differs from the live table in {n_differing} rows"
            )
        return restored_df.selectExpr(f"{restore_point} AS restore_point", "*")

    return union_all(
        run_concurrently(
            spark,
            [
                partial(restore_and_verify, point)
                for point in range(len(_RECOVERY_DRILL_TRANSACTIONS) + 1)
            ],
        )
    )


def _compute_row_hashes(df: DataFrame) -> DataFrame:
    # Spark's hash functions skip nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in df.columns)
    length_terms = "".join(
        f" + nvl(length({column}), 0)"
        for column, dtype in df.dtypes
        if dtype == "string"
    )
    return df.selectExpr(
        f"0L{length_terms} AS chars",
        f"CAST(xxhash64({hash_args}) AS DECIMAL(28,0)) AS wide",
        f"CAST(hash({hash_args}) AS DECIMAL(28,0)) AS narrow",
    )


def _count_differing_rows(left: DataFrame, right: DataFrame) -> int:
    signed_df = left.selectExpr("*", "1 AS _side").union(right.selectExpr("*", "-1"))
    return (
        signed_df.groupBy(*left.columns)
        .agg(F.expr("abs(sum(_side)) AS n"))
        .selectExpr("sum(n)")
        .first()[0]
    )
