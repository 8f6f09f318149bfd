"""Tests that the results and published tables of order-dependent jobs match a row-by-row reference model."""

import pytest

from tablewarden import Store
from tablewarden.plans import forensics, loads, people, view_writes, workload
from tests.models import ReferenceDatabase
from tests.support import assert_rows, read_store, collect_rows


def assert_published(spark, target, model, *tables):
    store = Store(spark, target)
    for table in tables:
        assert_rows(store[table], model.rows(table))


def assert_audited(spark, target, model):
    log_df = Store(spark, target)["audit_log"]
    existing_ids = [row["id"] for row in model.tables["audit_log"]]
    new_entries = sorted(
        collect_rows(log_df.filter(f"id > {max(existing_ids, default=0)}")).elements()
    )
    assert [entry[1:] for entry in new_entries] == model.audit
    assert len(collect_rows(log_df.select("id"))) == len(existing_ids) + len(
        model.audit
    )


def assert_quarantined(spark, target, table, expected_seqs):
    quarantine_df = Store(spark, target)[f"{table}_quarantine"]
    assert_rows(
        quarantine_df.selectExpr("seq", "reason IS NOT NULL"),
        [(seq, True) for seq in expected_seqs],
    )


def check_insert_ignore_logins(spark, source, target, model):
    verdicts = model.insert_logins()
    assert_rows(loads.insert_ignore_logins(spark, source, target), verdicts)
    assert_rows(
        Store(spark, target)["refused_logins"],
        [row for row in verdicts if row[-1] != "inserted"],
    )
    assert_published(spark, target, model, "auth_user")


def check_insert_ignore_any(spark, source, target, model):
    result_df = loads.insert_ignore_any(spark, source, target)
    existing_rows = [(*row, None) for row in model.rows("departments")]
    verdicts = model.insert_departments()
    feed = (row.values() for row in model.tables["department_feed"])
    assert_rows(
        result_df,
        existing_rows
        + [(*values, seq) for seq, *values in feed if verdicts[seq] == "inserted"],
    )
    assert_published(spark, target, model, "departments")
    feed = model.tables["department_feed"]
    invalid_seqs = [
        row["seq"]
        for row in feed
        if None in row.values() or row["head_fio"] not in model.people
    ]
    assert_quarantined(spark, target, "departments", invalid_seqs)


def check_holdings_expansion_load(spark, source, target, model):
    expected = {
        "employees": model.insert_people(),
        "departments": model.insert_departments(),
        "employment": model.insert_assignments(),
    }
    result_df = loads.holdings_expansion_load(spark, source, target)
    assert_rows(
        result_df,
        [
            (table, *item)
            for table, verdicts in expected.items()
            for item in verdicts.items()
        ],
    )
    assert_published(spark, target, model, *expected)
    for table, verdicts in expected.items():
        assert_quarantined(
            spark,
            target,
            table,
            [seq for seq in verdicts if verdicts[seq] in ("invalid", "orphan")],
        )


def check_capped_feed_load(spark, source, target, model):
    verdicts = model.load_under_cap()
    assert_rows(loads.capped_feed_load(spark, source, target), verdicts)
    valid_seqs = {seq for seq, *_, verdict in verdicts if verdict != "over_cap"}
    assert_quarantined(
        spark,
        target,
        "employment",
        {row["seq"] for row in model.tables["employment_feed"]} - valid_seqs,
    )
    assert_published(spark, target, model, "employment")


def check_person_requests_replay(spark, source, target, model):
    assert_rows(
        people.person_requests_replay(spark, source, target),
        model.replay_person_requests(),
    )
    assert_published(spark, target, model, "employees", "auth_user")


def check_view_write_replay(spark, source, target, model):
    assert_rows(
        view_writes.view_write_replay(spark, source, target),
        model.replay_view_requests(),
    )
    assert_published(spark, target, model, "employment")
    assert_audited(spark, target, model)


def check_atomic_statement_replay(spark, source, target, model):
    assert_rows(
        view_writes.atomic_statement_replay(spark, source, target),
        model.replay_statements(),
    )
    assert_published(spark, target, model, "employment")
    assert_audited(spark, target, model)


def check_tainted_transactions(spark, source, _target, model):
    assert_rows(
        forensics.tainted_transactions(spark, source),
        model.tainted_transactions("svc_sync"),
    )


def check_mixed_workload_runs(spark, source, target, model):
    assert_rows(
        workload.mixed_workload_runs(spark, source, target, runs=2, count=50),
        model.run_workload(2, 50),
    )
    assert_published(spark, target, model, "employees")
    assert Store(spark, target)["transaction_times"].filter("seconds > 0").count() == 6


@pytest.mark.parametrize(
    "check",
    [
        check_insert_ignore_logins,
        check_insert_ignore_any,
        check_holdings_expansion_load,
        check_capped_feed_load,
        check_person_requests_replay,
        check_view_write_replay,
        check_atomic_statement_replay,
        check_tainted_transactions,
        check_mixed_workload_runs,
    ],
)
def test_job_matches_reference_model(on_every_store, check):
    on_every_store(
        lambda spark, source, target: check(
            spark, source, target, ReferenceDatabase(read_store(source))
        )
    )
