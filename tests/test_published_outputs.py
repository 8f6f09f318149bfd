"""Tests for the idempotency of load and edit jobs and the tables they publish alongside their results."""

import re

import pytest

from tablewarden import ConstraintViolation, PermissionDenied, Store
from tablewarden.personnel import EMPLOYMENT
from tablewarden.plans import edits, loads, people, view_writes, workload
from tests.models import (
    ReferenceDatabase,
    format_audit_line,
    get_assignment_key,
    parse_upload,
)
from tests.seeds import D1, E1, E2, E3, E4, E5, NOON, OFFICE_TABLES, D, edited, request
from tests.support import assert_rows, read_store, collect_rows, write_store


@pytest.fixture(scope="module")
def tables(tangled):
    return read_store(tangled)


@pytest.mark.parametrize(
    "job",
    [
        loads.insert_ignore_key,
        loads.insert_ignore_any,
        loads.feed_upsert,
        loads.holdings_expansion_load,
        edits.delete_where,
        view_writes.view_write_replay,
        view_writes.atomic_statement_replay,
        lambda *args: workload.bulk_series_load(*args, count=30),
    ],
)
def test_job_is_idempotent(spark, tangled, target, job):
    def read_state(path):
        store = Store(spark, path)
        return [
            collect_rows(store[name])
            for name in ("employees", "departments", "employment", "audit_log")
        ]

    job(spark, tangled, target)
    first_run_state = read_state(target)
    job(spark, target, target)
    assert read_state(tangled) != first_run_state == read_state(target)


def test_invalid_uploads_are_quarantined_unmodified(spark, tangled, tables, target):
    loads.insert_ignore_key(spark, tangled, target)
    model = ReferenceDatabase(tables)
    quarantine_df = Store(spark, target)["employment_quarantine"]
    invalid = [
        raw
        for raw in tables["employment_feed"]
        if not ((row := parse_upload(raw)) and model.has_parents(row))
    ]
    assert_rows(quarantine_df.drop("reason"), [tuple(raw.values()) for raw in invalid])
    reasons = {reason for (reason,) in collect_rows(quarantine_df.select("reason"))}
    assert {
        "share_unreadable",
        "share_range",
        "assignment_person",
        "assignment_department",
    } <= reasons


def test_all_rows_of_rejected_batches_are_quarantined(spark, tangled, tables, target):
    rejected_ids = {
        row.batch_id
        for row in loads.insert_rows_strict(spark, tangled, target).collect()
        if not row.accepted
    }
    expected = [
        tuple(raw.values())
        for raw in tables["employment_feed"]
        if raw["batch_id"] in rejected_ids
    ]
    assert_rows(Store(spark, target)["employment_quarantine"].drop("reason"), expected)


def test_holdings_load_fails_if_existing_departments_violate_composite_key(
    spark, tmp_path
):
    with pytest.raises(ConstraintViolation):
        loads.holdings_expansion_load(
            spark, write_store(tmp_path, {**OFFICE_TABLES, "departments": [D1, D1]})
        )


@pytest.mark.parametrize("job", [people.cascade_update, people.cascade_delete])
def test_employee_changes_cascade_to_logins(spark, tangled, tables, target, job):
    result = job(spark, tangled, target).collect()
    target_store = Store(spark, target)
    original_names = {row["fio"] for row in tables["employees"]}
    orphans = [
        tuple(row.values())
        for row in tables["auth_user"]
        if row["fio"] not in original_names
    ]
    assert {row.fio for row in result} != original_names
    assert_rows(target_store["employees"], [(row.fio,) for row in result])
    assert_rows(
        target_store["auth_user"],
        orphans + [(row.login_name, row.fio) for row in result if row.login_name],
    )


@pytest.mark.parametrize("job", [people.offboarding_batch, view_writes.view_delete])
def test_every_deleted_assignment_is_audited_once(spark, sample, target, job):
    job(spark, sample, target)
    source_store = Store(spark, sample)
    target_store = Store(spark, target)
    deleted_rows = collect_rows(source_store["employment"]) - collect_rows(
        target_store["employment"]
    )
    new_entries_df = target_store["audit_log"].join(
        source_store["audit_log"], "id", "anti"
    )
    assert deleted_rows
    expected_lines = [
        (format_audit_line("delete", dict(zip(EMPLOYMENT.columns, row)), None),)
        for row in deleted_rows
    ]
    assert_rows(new_entries_df.select("change"), expected_lines)
    assert len(collect_rows(new_entries_df.select("id"))) == len(deleted_rows)
    assert (
        job is view_writes.view_delete
        or len(collect_rows(new_entries_df.select("changed_on"))) == 1
    )


def test_replaying_captured_changes_reproduces_published_table(
    spark, tangled, tables, target
):
    changes = sorted(edits.capture_changes(spark, tangled, target).collect())
    state = {
        get_assignment_key(row): tuple(row.values()) for row in tables["employment"]
    }
    for change in changes:
        assert (
            state.pop((change.old_fio, change.old_dept_no, change.old_position))
            == change[3:9]
        )
        if change.action == "update":
            assert change[9:] == (*change[3:8], "Day shift")
            state[change.new_fio, change.new_dept_no, change.new_position] = change[9:]
    assert_rows(Store(spark, target)["employment"], state.values())

    n_updates = sum(row["position"] == "Storekeeper" for row in tables["employment"])
    n_deletes = sum(row["share"] < D("0.25") for row in tables["employment"])
    assert [change.action for change in changes] == ["update"] * n_updates + [
        "delete"
    ] * n_deletes
    assert changes[0].seq >= 0 and len({change.seq for change in changes}) == len(
        changes
    )
    assert len({change.changed_on for change in changes}) == 1


def test_retagged_table_matches_returned_tags(spark, sample, target):
    result = workload.count_and_retag(spark, sample, target).collect()
    model = ReferenceDatabase(read_store(sample))
    expected_keys = {
        key
        for key, row in model.jobs.items()
        if key[1:] == (1, "Technician") and model.heads("hq_chief", row)
    }
    assert {get_assignment_key(row) for row in result} == expected_keys
    for row in result:
        assert row.n_matched == len(result) == len(expected_keys)
        assert re.fullmatch("Updated_(0|[1-9][0-9]{0,5}|1000000)", row.new_descriptor)
        assert row[:6] == tuple(model.jobs[get_assignment_key(row)].values())
        model.jobs[get_assignment_key(row)]["descriptor"] = row.new_descriptor
    assert len({row.new_descriptor for row in result}) > 0.9 * len(result)
    assert_rows(Store(spark, target)["employment"], model.rows("employment"))


def update_as_alice(spark, source, condition, assignments):
    result_df = edits.rls_update_employment(
        spark, source, None, condition, assignments, "alice"
    )
    rows = result_df.collect()
    outcomes = ("updated", "rolled_back", "untouched")
    return {
        outcome: {row[:6] for row in rows if row.outcome == outcome}
        for outcome in outcomes
    }


def test_department_head_update_evaluates_and_modifies_only_visible_rows(spark, office):
    result = update_as_alice(
        spark,
        office,
        "IF(dept_no = 1, true, raise_error(descriptor))",
        {"descriptor": "'x'"},
    )
    assert result["updated"] == {edited(row, descriptor="x") for row in (E1, E3, E5)}
    assert result["untouched"] == {E2, E4}


def test_department_head_cannot_update_share_column(spark, office):
    with pytest.raises(PermissionDenied, match="share"):
        update_as_alice(spark, office, "true", {"share": "0.5"})


@pytest.mark.parametrize(
    "assignments",
    [
        {"dept_name": "'Отдел 2'", "dept_no": "2"},
        {"share": "share * 1.5"},
        {"fio": "'Bob'"},
        {"descriptor": "NULL"},
    ],
)
def test_one_invalid_row_rolls_back_entire_update(spark, tmp_path, assignments):
    grants = {
        "grant_statements": [(1, NOON, "grant", "role_head", "employment", "all", None)]
    }
    result = update_as_alice(
        spark, write_store(tmp_path, OFFICE_TABLES | grants), "true", assignments
    )
    assert result == {
        "updated": set(),
        "rolled_back": {E1, E3, E5},
        "untouched": {E2, E4},
    }


def test_share_limit_is_checked_after_each_row_of_a_statement(spark, tmp_path):
    def build_assignment(row, share, position="Extra"):
        return edited(row, share=D(share), position=position)

    increased_row = edited(E2, share=D(1))
    decreased_row = edited(E1, share=D("0.10"))
    requests = [
        request(1, "insert", new=build_assignment(E5, "0.50")),
        request(2, "insert", new=build_assignment(E5, "0.51")),
        request(3, "insert", new=build_assignment(E3, "0.01")),
        request(4, "insert", new=build_assignment(E5, "0.30")),
        request(5, "insert", new=build_assignment(E5, "0.30", "Another"), statement=4),
        request(6, "update", E1, edited(E1, share=D(1))),
        request(7, "update", E2, increased_row),
        request(8, "update", E1, decreased_row, statement=7),
        request(9, "update", E1, decreased_row),
        request(10, "update", E2, increased_row, statement=9),
    ]
    violations_df = view_writes.share_limit_guard(
        spark, write_store(tmp_path, {**OFFICE_TABLES, "write_requests": requests})
    )
    assert_rows(
        violations_df.select("seq", "total_share"),
        [(2, D("1.51")), (3, D("1.01")), (5, D("1.60")), (7, D("1.60"))],
    )


def test_view_checks_login_and_session_user_and_writes_only_editable_columns(
    spark, tmp_path, target
):
    requests = [
        request(1, "update", E1, E1, session="hr_owner"),
        request(2, "insert", new=edited(E2, position="Extra")),
        request(3, "update", E4, E4),
        request(4, "delete", E5, login="denis"),
        request(5, "update", E5, edited(E5, share=D("0.10"), descriptor="Mobile")),
    ]
    source = write_store(
        tmp_path / "source", {**OFFICE_TABLES, "write_requests": requests}
    )
    verdicts = ("unknown_user", "foreign_department", "no_row", "denied", "applied")
    assert_rows(
        view_writes.view_write_replay(spark, source, target),
        enumerate(verdicts, start=1),
    )
    assert_rows(
        Store(spark, target)["employment"],
        [E1, E2, E3, E4, edited(E5, descriptor="Mobile")],
    )
    assert_rows(
        Store(spark, target)["refused_requests"].select("seq", "verdict"),
        enumerate(verdicts[:4], start=1),
    )
