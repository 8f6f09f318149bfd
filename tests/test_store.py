"""Tests for publishing, backups and the shared directory."""

import shutil
from types import SimpleNamespace

import pytest

from tablewarden import Store, StoreError
from tablewarden.plans import backups
from tablewarden.session import get_shared_dir
from tests.seeds import OFFICE_TABLES
from tests.support import assert_rows, read_store


def test_failed_write_publishes_no_tables(spark, office, target):
    store = Store(spark, office).publish(target)
    failing_df = store["auth_user"].selectExpr(
        "login_name", "string(raise_error('disk full')) AS fio"
    )
    with pytest.raises(Exception, match="disk full"):
        store.publish(
            target,
            replace={"employees": store["employees"].limit(1), "auth_user": failing_df},
        )
    reopened = Store(spark, target)
    assert reopened.release == 1
    assert_rows(reopened["employees"], OFFICE_TABLES["employees"])


def test_earlier_releases_stay_readable(spark, office, target):
    store = Store(spark, office).publish(target)
    store = store.publish(
        target, replace={"employees": store["employees"].filter("fio = 'Bob'")}
    )
    for release in range(3, 12):
        store = store.publish(target)
        assert Store(spark, target).release == release
    assert_rows(Store(spark, target)["employees"], [("Bob",)])
    assert_rows(
        Store(spark, target, release=1)["employees"], OFFICE_TABLES["employees"]
    )


def test_publish_from_stale_release_is_rejected(spark, office, target):
    first_release = Store(spark, office).publish(target)
    Store(spark, target).publish(target)
    with pytest.raises(StoreError, match="another job"):
        first_release.publish(target)


def test_superseded_parts_are_listed_but_not_removed(spark, office, target):
    store = Store(spark, office)
    first_release = store.publish(
        target, replace={name: store[name] for name in ("employees", "auth_user")}
    )
    second_release = first_release.publish(
        target, replace={"employees": first_release["employees"]}
    )
    assert second_release.superseded_parts() == first_release.parts("employees")
    assert_rows(first_release["employees"], OFFICE_TABLES["employees"])


def test_missing_table_error_includes_table_name(spark, office):
    with pytest.raises(StoreError, match="audit_log"):
        Store(spark, office)["audit_log"]


def test_backup_restores_exactly_from_another_location(
    spark, tangled, tmp_path, target
):
    tables = {
        name: [tuple(row.values()) for row in rows]
        for name, rows in read_store(tangled).items()
    }
    expected = [
        (
            name,
            len(tables[name]),
            sum(len(v) for row in tables[name] for v in row if isinstance(v, str)),
            0,
        )
        for name in backups.BACKUP_TABLES
    ]
    assert_rows(backups.snapshot_export_restore(spark, tangled, target), expected)

    restored_store = backups.restore(
        spark, shutil.copytree(target, str(tmp_path / "off site"))
    )
    for name in backups.BACKUP_TABLES:
        assert all("off site" in part for part in restored_store.parts(name))
        assert_rows(restored_store[name], tables[name])
    with pytest.raises(StoreError, match="already holds"):
        backups.snapshot_export_restore(spark, tangled, target)


def test_empty_tables_are_backed_up(spark, empty):
    assert_rows(
        backups.snapshot_export_restore(spark, empty),
        [(name, 0, 0, 0) for name in backups.BACKUP_TABLES],
    )


def test_restore_rejects_incomplete_backup(spark, office, target):
    Store(spark, office)["employees"].write.parquet(
        f"{target}/data/interrupted/employees"
    )
    with pytest.raises(StoreError, match="no finished backup"):
        backups.restore(spark, target)


def test_compare_tables_detects_corrupted_copy(spark, office, target):
    store = Store(spark, office)
    # Simulate corruption: one name is altered and one row appears three times.
    corrupted_df = (
        store["employees"]
        .replace("Bob", "Bob ")
        .union(spark.sql("VALUES ('Alice'), ('Alice')"))
    )
    corrupted_store = Store(spark, target).publish(
        target, replace={"employees": corrupted_df}
    )
    assert_rows(
        backups.compare_tables(store, corrupted_store).select("n_rows", "n_differing"),
        [(6, 4)],
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
