"""Writes are validated, audited and archived, so that the states before and after them can be restored."""

from datetime import UTC, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablewarden import (
    AuditedTransaction,
    ConstraintViolation,
    Store,
    StoreError,
    Transaction,
)
from tablewarden.operators.audited import run_transactions
from tablewarden.personnel import EMPLOYMENT, MAIN_HOLDING, STAFF_SHARE_LIMIT
from tablewarden.plans import (
    backups,
    edits,
    history,
    loads,
    people,
    view_writes,
    workload,
)
from tablewarden.streaming import replicas
from tests.seeds import (
    D1,
    D2,
    E1,
    E2,
    E3,
    E4,
    E5,
    ENGINEER,
    NOON,
    OFFICE_TABLES,
    change,
    edited,
)
from tests.support import assert_rows, read_store, collect_rows, write_store


def test_invalid_update_publishes_nothing(spark, office, target):
    with pytest.raises(ConstraintViolation) as exc_info:
        edits.update_where(
            spark, office, target, "true", {"share": "share * 5", "fio": "'Nobody'"}
        )
    expected_counts = {"share_range": 5, "assignment_person": 5, "primary_key": 1}
    assert exc_info.value.counts == {
        f"step 1: employment.{rule}": n for rule, n in expected_counts.items()
    }
    assert Store(spark, target).release == 0


def test_capped_update_enforces_share_limit(spark, office):
    with pytest.raises(ConstraintViolation, match="share_limit"):
        edits.update_where(
            spark, office, None, "fio = 'Cristian'", {"share": "1"}, capped=True
        )


@pytest.fixture(scope="module")
def without_history(tangled, tmp_path_factory) -> str:
    tables = {**read_store(tangled), "employment_changes": [], "audit_log": []}
    return write_store(tmp_path_factory.mktemp("without_history"), tables)


@pytest.mark.parametrize(
    "job",
    [
        edits.update_where,
        edits.delete_where,
        edits.rls_update_employment,
        loads.insert_ignore_key,
        loads.feed_upsert,
        loads.capped_feed_load,
        loads.holdings_expansion_load,
    ],
)
def test_audited_job_preserves_schema_and_writes_replayable_change_feed(
    spark, without_history, target, job
):
    job(spark, without_history, target, audit_as="clerk")
    published = Store(spark, target)
    assert (
        tuple(
            pq.read_table(
                published.parts("employment")[-1].removeprefix("file:")
            ).column_names
        )
        == EMPLOYMENT.columns
    )
    restored_rows = collect_rows(
        history.table_as_of(spark, target, at=datetime.now(UTC))
    )
    assert (
        collect_rows(Store(spark, without_history)["employment"])
        != restored_rows
        == collect_rows(published["employment"])
    )
    audit_trails = [
        collect_rows(published[name].select("username", "action"))
        for name in ("audit_log", "employment_changes")
    ]
    assert audit_trails[0] == audit_trails[1] and {
        login for login, _ in audit_trails[0]
    } == {"clerk"}


@pytest.mark.parametrize(
    "job",
    [
        view_writes.view_delete,
        view_writes.view_write_replay,
        view_writes.atomic_statement_replay,
    ],
)
def test_archived_requests_replay_from_snapshot_to_published_table(
    spark, without_history, target, job
):
    job(spark, without_history, target, archive=True)
    published = Store(spark, target)
    restored_rows = collect_rows(
        history.table_as_of(spark, target, at=datetime.now(UTC))
    )
    assert (
        collect_rows(Store(spark, without_history)["employment"])
        != restored_rows
        == collect_rows(published["employment"])
    )
    assert history.change_chain_check(spark, target).isEmpty()
    log_df, feed_df = (
        published[name].select("username", "action", "changed_on")
        for name in ("audit_log", "employment_changes")
    )
    assert collect_rows(log_df) == collect_rows(feed_df)


@pytest.mark.parametrize("job", [loads.insert_ignore_key, loads.feed_upsert])
def test_capped_load_enforces_share_limit(spark, tmp_path, target, job):
    def write_store_with_feed(share) -> str:
        feed_row = (1, 1, E5[0], E5[1], str(E5[2]), str(share), "Tester", "")
        return write_store(
            tmp_path / str(share), {**OFFICE_TABLES, "employment_feed": [feed_row]}
        )

    remaining_share = STAFF_SHARE_LIMIT - E5[3]
    with pytest.raises(ConstraintViolation, match="share_limit"):
        job(
            spark,
            write_store_with_feed(remaining_share + Decimal("0.01")),
            target,
            capped=True,
        )
    assert Store(spark, target).release == 0
    assert (
        job(spark, write_store_with_feed(remaining_share), target, capped=True).count()
        == len(OFFICE_TABLES["employment"]) + 1
    )


def test_expansion_load_applies_lower_share_limit_to_new_head(spark, tmp_path, target):
    feeds = {
        "person_requests": [],
        "department_feed": [(1, "Annex", 3, "Denis", *D1[3:])],
        "employment_feed": [(1, 1, "Denis", "Annex", "3", "0.25", "Tester", "")],
    }
    source = write_store(tmp_path / "source", {**OFFICE_TABLES, **feeds})
    with pytest.raises(ConstraintViolation, match="share_limit"):
        loads.holdings_expansion_load(spark, source, target, capped=True)
    assert Store(spark, target).release == 0


def write_main_holding_store(path, *assignments) -> str:
    departments = [D1, D2, (MAIN_HOLDING, 1, *D2[2:]), (MAIN_HOLDING, 2, *D1[2:])]
    staff_tables = {
        "employees": OFFICE_TABLES["employees"] + [row[:1] for row in assignments],
        "employment": [E5, *assignments],
    }
    return write_store(
        path, {**OFFICE_TABLES, **staff_tables, "departments": departments}
    )


@pytest.mark.parametrize(
    ("job", "actions"),
    [
        (workload.bulk_series_load, ["insert"] * 3),
        (workload.contractor_insert_delete, ["insert"] * 3 + ["delete"] * 3),
    ],
)
def test_generated_staff_can_be_audited(spark, tmp_path, target, job, actions):
    job(
        spark,
        write_main_holding_store(tmp_path / "source"),
        target,
        count=3,
        audit_as="clerk",
    )
    published = Store(spark, target)
    log = sorted(published["audit_log"].collect())
    assert [(entry.username, entry.action) for entry in log] == [
        ("clerk", action) for action in actions
    ]
    assert collect_rows(
        history.table_as_of(spark, target, at=datetime.now(UTC))
    ) == collect_rows(published["employment"])


def test_capped_staff_generation_enforces_share_limit(spark, tmp_path, target):
    names = (
        series.people(spark).first().fio
        for series in (workload.BULK_STAFF, workload.CONTRACTORS)
    )
    rows_at_limit = [
        edited(
            E5,
            fio=name,
            share=STAFF_SHARE_LIMIT,
            descriptor=workload.CONTRACTORS.descriptor,
        )
        for name in names
    ]
    source = write_main_holding_store(tmp_path / "source", *rows_at_limit)
    with pytest.raises(ConstraintViolation, match="share_limit"):
        workload.bulk_series_load(spark, source, target, count=3, capped=True)
    assert (
        not workload.contractor_insert_delete(
            spark, source, target, count=3, capped=True
        )
        .first()
        .committed
    )
    assert Store(spark, target).release == 0


def test_rls_update_counts_hidden_assignments_toward_share_limit(spark, tmp_path):
    grants = [(1, NOON, "grant", "role_head", "employment", "all", None)]
    remaining_share = Decimal("0.70")
    assignments = [E1, edited(E2, share=STAFF_SHARE_LIMIT - remaining_share)]
    source = write_store(
        tmp_path,
        {**OFFICE_TABLES, "employment": assignments, "grant_statements": grants},
    )
    for share, outcome in (
        (remaining_share, "updated"),
        (remaining_share + Decimal("0.01"), "rolled_back"),
    ):
        result_df = edits.rls_update_employment(
            spark, source, None, "fio = 'Cristian'", {"share": str(share)}, "alice"
        )
        assert_rows(
            result_df.filter("login_name = 'alice'").select("outcome"), [(outcome,)]
        )


def test_rejected_transaction_leaves_table_and_audit_log_unchanged(
    spark, office, target
):
    def exceed_share_limit(transaction):
        transaction.delete("employment", "fio = 'Bob'")
        transaction.update(
            "employment", "fio IN ('Cristian', 'Denis')", {"share": "share + 0.40"}
        )

    transactions = [
        exceed_share_limit,
        lambda transaction: transaction.delete("employment", "fio = 'Denis'"),
    ]
    report_df = run_transactions(Store(spark, office), "clerk", transactions, target)
    rejected_rows = [
        ("Bob", None),
        ("Cristian", "over_cap"),
        ("Cristian", "over_cap"),
        ("Denis", "constraint"),
    ]
    expected = [*((1, *row, False) for row in rejected_rows), (2, "Denis", None, True)]
    assert_rows(report_df.select("txn_no", "fio", "violation", "committed"), expected)
    assert_rows(Store(spark, target)["employment"], [E1, E2, E3, E4])
    assert_rows(
        Store(spark, target)["audit_log"].select("username", "action"),
        [("clerk", "delete")],
    )


def test_view_statement_is_applied_audited_and_archived(spark, tmp_path, target):
    grants = [(1, NOON, "grant", "role_head", "v_employment_head_edit", "all", None)]
    tables = {
        **OFFICE_TABLES,
        "grant_statements": grants,
        "employment_changes": [change(70, E4, E4)],
    }
    source = write_store(tmp_path / "source", tables)
    set_exprs = {"descriptor": "'Backend'", "share": "0.1"}
    result_df = view_writes.view_statement_commit(
        spark, source, target, "alice", None, "fio <> 'Alice'", set_exprs
    )

    updated_row = edited(E5, descriptor="Backend")
    audit_messages = [
        f"(Cristian,1,{ENGINEER}) ",
        f"(Denis,1,{ENGINEER}) descriptor: 'Frontend' -> 'Backend'",
    ]
    assert_rows(
        result_df,
        [(*E1, "alice", audit_messages[0]), (*updated_row, "alice", audit_messages[1])],
    )
    published = Store(spark, target)
    assert published.release == 1
    assert_rows(published["audit_log"].select("change"), zip(audit_messages))
    assert_rows(
        published["employment_changes"]
        .filter("seq > 70")
        .select("txn_id", "old_row.*"),
        [(71, *E1), (71, *E5)],
    )
    assert_rows(
        history.table_as_of(spark, target, at=NOON), OFFICE_TABLES["employment"]
    )
    as_of_now_df = history.table_as_of(spark, target, at=datetime.now(UTC))
    for latest_df in (
        published["employment"],
        as_of_now_df,
        replicas.stream_employment_replica(spark, target),
    ):
        assert_rows(latest_df, [E1, E2, E3, E4, updated_row])


@pytest.mark.parametrize(
    ("session", "current", "assigned", "reason"),
    [
        ("denis", None, {"descriptor": "'x'"}, "may not update"),
        ("alice", None, {"share": "0.5"}, "may not update share"),
        ("bob", "alice", {"descriptor": "'x'"}, "does not head"),
        ("hr_owner", "alice", {"descriptor": "'x'"}, "does not head"),
        ("alice", None, {"descriptor": "NULL"}, "descriptor_required"),
        ("alice", None, {"position": "'Hidden'"}, "primary_key"),
    ],
)
def test_rejected_statement_changes_nothing_and_logs_reason(
    spark, tmp_path, caplog, session, current, assigned, reason
):
    hidden_row = edited(E5, dept_name="Elsewhere", position="Hidden")
    source = write_store(
        tmp_path, {**OFFICE_TABLES, "employment": [E4, E5, hidden_row]}
    )
    malicious_predicate = f"IF(dept_name = '{E5[1]}', true, raise_error(descriptor))"
    assert view_writes.view_statement_commit(
        spark, source, source, session, current, malicious_predicate, assigned
    ).isEmpty()
    assert reason in caplog.text and Store(spark, source).release == 0


def test_rename_cascades_within_transaction_unless_employee_has_assignments(
    spark, office
):
    transaction = Transaction(Store(spark, office))
    transaction.delete("employment", "fio = 'Denis'")
    transaction.update("employees", "fio = 'Denis'", {"fio": "'Dennis'"})
    transaction.update("employees", "true", {"fio": "replace(fio, 'Dennis', 'Dion')"})
    assert_rows(
        transaction["auth_user"], [*OFFICE_TABLES["auth_user"][:3], ("denis", "Dion")]
    )
    assert transaction.violations() == {}
    transaction.update("employees", "fio = 'Cristian'", {"fio": "'Chris'"})
    assert transaction.violations() == {"step 6: employment.assignment_person": 2}


def test_renamed_staff_keep_their_assignments_and_logins(spark, tmp_path, target):
    renames = [
        ("Cristian", "Chris"),
        ("Denis", "Chris"),
        ("Bob", "Rob"),
        ("Denis", "Alice"),
        ("Eve", "Eva"),
    ]
    requests = [(seq, "rename", *names, None) for seq, names in enumerate(renames)]
    source = write_store(
        tmp_path / "source", {**OFFICE_TABLES, "person_requests": requests}
    )
    result_df = people.rename_staff_transaction(spark, source, target)
    assert_rows(
        result_df.select("seq", "outcome"),
        enumerate(["renamed", "superseded", "in_use", "invalid", "invalid"]),
    )

    published = Store(spark, target)
    assert_rows(
        published["employment"],
        [edited(E1, fio="Chris"), edited(E2, fio="Chris"), E3, E4, E5],
    )
    assert ("cristian", "Chris") in collect_rows(published["auth_user"]) and (
        "Chris",
    ) in collect_rows(published["employees"])
    log = sorted(published["audit_log"].collect())
    assert [entry.action for entry in log] == ["delete", "delete", "insert", "insert"]
    assert published.release == len({entry.changed_on for entry in log}) == 1


def test_recovery_drill_resumes_after_failure_and_detects_incorrect_restore(
    spark, tmp_path, target, monkeypatch
):
    technician = edited(E5, position="Technician")
    source = write_store(
        tmp_path / "source",
        {**OFFICE_TABLES, "employment_changes": [change(5, E5, technician)] * 2},
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(AuditedTransaction, "delete", None)
        backups.recovery_drill(spark, source, target)
    archived_parts = Store(spark, f"{target}/live").parts("employment_changes")

    states = [
        [E1, E2, E3, E4, technician],
        [E1, E2, E3, E4, edited(technician, descriptor="Reviewed")],
        [E2, E4],
    ]
    expected = [
        (restore_point, *row)
        for restore_point, rows in enumerate(states)
        for row in rows
    ]
    assert_rows(backups.recovery_drill(spark, source, target), expected)
    live_store = Store(spark, f"{target}/live")
    assert live_store.parts("employment_changes")[:-1] == archived_parts
    assert_rows(
        live_store["employment_changes"].select("action"),
        [("update",)] * 2 + [("delete",)] * 3,
    )

    monkeypatch.setattr(backups, "apply_changes", lambda snapshot, *_: snapshot)
    with pytest.raises(StoreError, match="differs from the live table"):
        backups.recovery_drill(spark, source, target)
