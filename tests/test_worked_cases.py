"""Tests for statements, permissions, change chains and side outputs against hand-computed results."""

from datetime import timedelta

from tablewarden import Store
from tablewarden.personnel import WRITABLE_VIEW
from tablewarden.plans import forensics, grants, history, loads, people, view_writes
from tests.seeds import (
    E1,
    E2,
    E3,
    E4,
    E5,
    NOON,
    OFFICE_TABLES,
    D,
    change,
    edited,
    request,
)
from tests.support import assert_rows, write_store

EXTRA_ASSIGNMENT = edited(E5, position="Extra", share=D("0.25"))


def write_office_store(tmp_path, **tables) -> str:
    return write_store(tmp_path / "source", OFFICE_TABLES | tables)


def test_view_update_validates_each_statement(spark, tmp_path):
    requests = [
        request(1, "update", E5, edited(E5, position="Lead")),
        request(2, "update", E4, E4, statement=1),
        request(3, "update", E5, edited(E5, dept_name=E2[1], dept_no=2)),
        request(4, "update", E5, edited(E5, position="Extra")),
        request(5, "update", E5, edited(E5, position="Same")),
        request(
            6,
            "update",
            EXTRA_ASSIGNMENT,
            edited(EXTRA_ASSIGNMENT, position="Same"),
            statement=5,
        ),
        request(7, "update", E1, edited(E1, descriptor=None)),
    ]
    source = write_office_store(
        tmp_path,
        write_requests=requests,
        employment=[*OFFICE_TABLES["employment"], EXTRA_ASSIGNMENT],
    )
    expected = [
        (1, 1, 0, 0, True),
        (3, 1, 1, 0, False),
        (4, 1, 0, 1, False),
        (5, 2, 0, 1, False),
        (7, 1, 0, 1, False),
    ]
    assert_rows(view_writes.view_update(spark, source), expected)


def test_view_insert_validates_each_statement(spark, tmp_path):
    requests = [
        request(1, "insert", new=EXTRA_ASSIGNMENT),
        request(2, "insert", new=EXTRA_ASSIGNMENT, session="bob"),
        request(3, "insert", new=edited(EXTRA_ASSIGNMENT, fio="Alice")),
        request(4, "insert", new=edited(EXTRA_ASSIGNMENT, share=D(0))),
        request(5, "insert", new=EXTRA_ASSIGNMENT),
        request(6, "insert", new=EXTRA_ASSIGNMENT, statement=5),
        request(7, "insert", new=edited(EXTRA_ASSIGNMENT, fio="Eve")),
    ]
    rejections = [
        (2, 1, 2, "foreign_department"),
        (3, 1, 3, "over_cap"),
        (4, 1, 4, "invalid"),
        (5, 2, 6, "duplicate"),
    ]
    expected = [(1, 1, None, None), *rejections, (7, 1, 7, "unknown_person")]
    assert_rows(
        view_writes.view_insert(
            spark, write_office_store(tmp_path, write_requests=requests)
        ),
        expected,
    )


def test_view_delete_by_other_department_head_is_rejected_and_reported(
    spark, tmp_path, target
):
    requests = [
        request(1, "delete", E1),
        request(2, "delete", E4),
        request(3, "delete", E5, session="bob"),
    ]
    remaining_df = view_writes.view_delete(
        spark, write_office_store(tmp_path, write_requests=requests), target
    )
    assert_rows(remaining_df, [E2, E3, E4, E5])
    assert_rows(
        Store(spark, target)["refused_statements"], [(3, 3, "foreign_department")]
    )


def test_permissions_are_checked_as_of_request_time_and_unused_grants_are_reported(
    spark, tmp_path
):
    day_before = NOON - timedelta(days=1)
    day_after = NOON + timedelta(days=1)
    statements = [
        (
            1,
            day_before,
            "grant",
            "role_head",
            WRITABLE_VIEW,
            "update",
            ["position", "descriptor"],
        ),
        (2, day_before, "grant", "alice", WRITABLE_VIEW, "delete", None),
        (3, day_after, "revoke", "alice", WRITABLE_VIEW, "all", None),
        (4, day_after, "grant", "alice", WRITABLE_VIEW, "insert", None),
    ]
    requests = [
        request(1, "update", E1, E1, columns=["position"]),
        request(2, "update", E1, E1, columns=["position", "share"]),
        request(3, "delete", E1),
        request(4, "delete", E2, login="bob"),
        request(5, "insert", new=EXTRA_ASSIGNMENT),
    ]
    source = write_office_store(
        tmp_path, write_requests=requests, grant_statements=statements
    )
    checked_df = grants.write_permission_check(spark, source).select("seq", "allowed")
    assert_rows(checked_df, enumerate([True, False, True, False, False], start=1))
    unused_df = (
        grants.unused_write_privileges(spark, source)
        .filter("login_name = 'bob'")
        .drop("login_name")
    )
    assert_rows(
        unused_df,
        [
            ("update", "position", "role_head", False),
            ("update", "descriptor", "role_head", True),
        ],
    )


def test_change_chain_check_detects_inconsistent_changes(spark, tmp_path):
    changes = [
        change(1, E1, edited(E1, descriptor="New")),
        change(2, E1, None),
        change(3, E1, E1),
        change(4, None, E5),
        change(5, None, EXTRA_ASSIGNMENT),
    ]
    findings_df = history.change_chain_check(
        spark, write_office_store(tmp_path, employment_changes=changes * 2)
    )
    assert_rows(
        findings_df.select("seq", "finding"),
        [(2, "stale_image"), (3, "missing_row"), (4, "key_taken")],
    )


def test_rejected_renames_are_reported_with_reasons(spark, tmp_path, target):
    renames = [
        ("Eve", "Eva"),
        ("Eve", "Evie"),
        ("Eve", "Bob"),
        ("Eve", None),
        ("Bob", "Rob"),
        ("Zed", "Ted"),
    ]
    requests = [(seq, "rename", *names, None) for seq, names in enumerate(renames)]
    source = write_office_store(
        tmp_path,
        person_requests=requests,
        employees=[*OFFICE_TABLES["employees"], ("Eve",)],
    )
    people.cascade_update(spark, source, target)
    reasons = ["superseded", "name_taken", "invalid", "in_use", "no_row"]
    assert_rows(
        Store(spark, target)["refused_renames"].select("seq", "reason"),
        enumerate(reasons, start=1),
    )


def test_rollback_reports_conflicts_with_later_changes_by_other_logins(
    spark, tmp_path, target
):
    corrupted_row = edited(E5, descriptor="Spoilt")
    corrected_row = edited(E5, descriptor="Mended")
    changes = [
        change(1, E1, None, login="svc_sync"),
        change(2, E5, corrupted_row, login="svc_sync"),
    ]
    changes.append(change(3, corrupted_row, corrected_row))
    restored_df = forensics.rollback_login_changes(
        spark, write_office_store(tmp_path, employment_changes=changes), target
    )
    assert_rows(restored_df, [E1, E2, E3, E4, corrected_row])
    assert_rows(
        Store(spark, target)["rollback_conflicts"].select("fio", "first_seq"),
        [("Denis", 2)],
    )


def test_feed_loads_record_row_images_and_quarantine_invalid_rows(
    spark, tmp_path, target
):
    # The last two rows are deliberately invalid.
    rows = [
        edited(E1, descriptor="New"),
        EXTRA_ASSIGNMENT,
        edited(E2, share="50%"),
        edited(E2, fio="Eve"),
    ]
    source = write_office_store(
        tmp_path,
        employment_feed=[(seq, 1, *map(str, row)) for seq, row in enumerate(rows)],
    )
    loads.load_typed_feed(spark, source, target)
    assert_rows(
        Store(spark, target)["employment_quarantine"].select("share", "reason"),
        [("50%", "share_unreadable")],
    )

    loads.feed_upsert(spark, source, target)
    published = Store(spark, target)
    assert_rows(
        published["employment_quarantine"].select("reason"),
        [("share_unreadable",), ("assignment_person",)],
    )
    row_images_df = published["merged_changes"].selectExpr(
        "action", "old_row.descriptor AS old", "new_row.*"
    )
    assert_rows(
        row_images_df,
        [("update", "Backend", *rows[0]), ("insert", None, *EXTRA_ASSIGNMENT)],
    )
