"""Statements are validated against the declared constraints and published atomically."""

import pytest

from tablewarden import (
    AuditedTransaction,
    ConstraintViolation,
    ForeignKey,
    PermissionDenied,
    Store,
    Table,
    Transaction,
)
from tablewarden.definitions import definition
from tablewarden.personnel import MAIN_HOLDING
from tablewarden.plans import workload
from tablewarden.session import create_summary_df
from tests.models import ReferenceDatabase
from tests.seeds import D1, E1, E2, E3, E4, E5, OFFICE_TABLES, D, edited
from tests.support import (
    TABLES_BY_NAME,
    assert_rows,
    read_store,
    run_duckdb_query,
    write_store,
)

SECOND_ASSIGNMENT = edited(E5, position="Tester", share=D("0.50"))


@pytest.fixture
def transaction(spark, office):
    return Transaction(Store(spark, office))


def insert(transaction, table, *rows, **options):
    ddl = TABLES_BY_NAME[table].ddl.replace("decimal(6,2)", "decimal(9,3)")
    transaction.insert(
        table, create_summary_df(transaction.store.spark, rows, ddl), **options
    )


@pytest.mark.parametrize(
    ("table", "rows", "rule"),
    [
        ("employment", [edited(SECOND_ASSIGNMENT, share=D("0.004"))], "share_range"),
        ("employment", [edited(SECOND_ASSIGNMENT, share=D("1.01"))], "share_range"),
        (
            "employment",
            [edited(SECOND_ASSIGNMENT, descriptor=None)],
            "descriptor_required",
        ),
        ("employment", [edited(SECOND_ASSIGNMENT, dept_no=2)], "assignment_department"),
        ("employment", [edited(SECOND_ASSIGNMENT, fio="denis")], "assignment_person"),
        ("employment", [E5], "primary_key"),
        ("employment", [SECOND_ASSIGNMENT, SECOND_ASSIGNMENT], "primary_key"),
        ("departments", [("Other", *D1[1:])], "alternate_key"),
    ],
)
def test_constraint_violation_publishes_nothing(
    spark, transaction, target, table, rows, rule
):
    insert(transaction, "employees", ("Eve",))
    insert(transaction, table, *rows)
    with pytest.raises(ConstraintViolation) as exc_info:
        transaction.commit(target)
    assert exc_info.value.counts == {f"step 2: {table}.{rule}": 1}
    assert not list(Store(spark, target))


def test_skip_stored_still_rejects_second_login_for_employee(transaction):
    insert(
        transaction, "auth_user", ("alice", "Alice"), ("bob", "Denis"), skip_stored=True
    )
    assert (transaction.violations(), transaction.steps[0].rows_affected) == ({}, 0)
    insert(transaction, "auth_user", ("alice2", "Alice"), skip_stored=True)
    assert transaction.violations() == {"step 2: auth_user.alternate_key": 1}


def test_each_step_is_validated_against_its_resulting_state(transaction):
    transaction.delete("employees", "fio = 'Denis'")
    transaction.delete("employment", "fio = 'Denis'")
    assert transaction.violations() == {"step 1: employment.assignment_person": 1}


def test_statements_see_earlier_writes_and_deletes_cascade(transaction, target):
    insert(transaction, "employees", ("Eve",))
    insert(transaction, "employment", edited(E5, fio="Eve"), SECOND_ASSIGNMENT)
    transaction.update("employment", "fio IN ('Eve', 'Bob')", {"share": "share / 3"})
    transaction.delete("employment", "fio = 'Denis' OR NULL")
    transaction.delete("employees", "fio = 'Denis'")
    published = transaction.commit(target)

    expected_share = D("0.33")
    assert [step.rows_affected for step in transaction.steps] == [1, 2, 2, 2, 1, 1]
    assert_rows(
        published["employment"],
        [
            E1,
            E2,
            E3,
            edited(E4, share=expected_share),
            edited(E5, fio="Eve", share=expected_share),
        ],
    )
    assert_rows(published["auth_user"], OFFICE_TABLES["auth_user"][:3])


def test_update_to_existing_key_violates_primary_key(transaction):
    transaction.update("employment", "fio = 'Denis'", {"fio": "'Cristian'"})
    assert transaction.violations() == {"step 1: employment.primary_key": 1}


def test_inserts_append_without_rewriting_existing_files(transaction, target):
    insert(transaction, "employment", SECOND_ASSIGNMENT, E1, skip_stored=True)
    published = transaction.commit(target)
    assert published.parts("employment")[:-1] == transaction.store.parts("employment")
    assert_rows(
        published["employment"], [*OFFICE_TABLES["employment"], SECOND_ASSIGNMENT]
    )


@pytest.mark.parametrize(
    ("fio", "shares", "fits"),
    [
        ("Denis", ["0.50"], True),
        ("Denis", ["0.51"], False),
        ("Denis", ["0.30"] * 2, False),
        ("Alice", ["0.01"], False),
    ],
)
def test_audited_inserts_enforce_share_limit(spark, office, fio, shares, fits):
    transaction = AuditedTransaction(Store(spark, office))
    assignments = (
        edited(E5, fio=fio, share=D(share), position=f"Job {i}")
        for i, share in enumerate(shares)
    )
    insert(transaction, "employment", *assignments)
    assert transaction.violations() == (
        {} if fits else {"step 1: employment.share_limit": 1}
    )


def test_lower_share_limit_after_promotion_applies_only_when_share_changes(
    spark, office
):
    transaction = AuditedTransaction(Store(spark, office))
    insert(transaction, "employment", SECOND_ASSIGNMENT)
    transaction.update("departments", "dept_no = 2", {"head_fio": "'Denis'"})
    transaction.update("employment", "fio = 'Denis'", {"descriptor": "'Promoted'"})
    assert transaction.violations() == {}
    transaction.update("employment", "position = 'Tester'", {"share": "0.25"})
    assert transaction.violations() == {"step 4: employment.share_limit": 1}


def test_audited_statements_are_logged_in_order_with_same_timestamp(
    spark, office, target
):
    transaction = AuditedTransaction(Store(spark, office), "alice")
    insert(transaction, "employment", SECOND_ASSIGNMENT, E1, skip_stored=True)
    transaction.update("employment", "position = 'Tester'", {"share": "share"})
    transaction.delete("employment", "position = 'Tester'")
    log = sorted(transaction.commit(target)["audit_log"].collect())
    assert [entry.action for entry in log] == ["insert", "update", "delete"]
    assert log[1].change == "(Denis,1,Tester) "
    assert {(entry.username, entry.changed_on) for entry in log} == {
        ("alice", log[0].changed_on)
    }


def test_nondeterministic_value_matches_in_table_and_audit_log(spark, office, target):
    transaction = AuditedTransaction(Store(spark, office))
    transaction.update(
        "employment", "fio = 'Denis'", {"descriptor": "uuid() || string(now())"}
    )
    published = transaction.commit(target)
    assert (
        published["employment"].filter("fio = 'Denis'").first().descriptor
        in published["audit_log"].first().change
    )


def test_custom_schemas_can_be_declared(spark, target):
    authors = Table("authors", {"id": "int"}, unique={"primary": ("id",)})
    author_fk = ForeignKey(("author",), authors, cascade=True)
    books = Table(
        "books",
        {"title": "string", "author": "int"},
        {"primary": ("title",)},
        {"book_author": author_fk},
    )
    tables = {
        "authors": create_summary_df(spark, [(1,), (2,)], authors.ddl),
        "books": create_summary_df(spark, [("One", 1), ("Two", 2)], books.ddl),
    }
    transaction = Transaction(
        Store(spark, target, [authors, books]).publish(target, replace=tables)
    )
    transaction.delete_keys("authors", spark.range(2))
    assert_rows(transaction.commit(target)["books"], [("Two", 2)])


def test_only_owner_can_run_contractor_workload(spark, office):
    with pytest.raises(PermissionDenied):
        workload.contractor_insert_delete(spark, office, login="alice")


def test_contractor_workload_leaves_tables_unchanged_or_rolls_back(
    spark, office, tmp_path, target
):
    assert not any(
        step.committed
        for step in workload.contractor_insert_delete(spark, office, target).collect()
    )
    assert Store(spark, target).release == 0

    source = write_store(
        tmp_path / "source", {**OFFICE_TABLES, "departments": [(MAIN_HOLDING, *D1[1:])]}
    )
    steps = workload.contractor_insert_delete(spark, source, target, count=7).collect()
    assert [(step.rows_affected, step.committed) for step in steps] == [
        (7, True)
    ] * 4 + [(0, True)]
    for table in ("employees", "employment", "auth_user"):
        assert_rows(Store(spark, target)[table], OFFICE_TABLES[table])


@pytest.mark.parametrize(
    ("fio", "position", "note", "head"),
    [
        ("Temple", "Cook", "Contractor", "Alice"),
        ("Temple", "Cook", "Permanent", "Alice"),
        ("Temp_2", "Technician", "Contractor", "Alice"),
        ("Temple", "Cook", "Contractor", "Temple"),
    ],
    ids=["purged", "still_assigned", "spared_by_a_retag", "heads_a_department"],
)
def test_workloads_agree_with_reference_when_existing_employees_match_purge(
    spark, tmp_path, fio, position, note, head
):
    tables = {
        "employees": [("Alice",), (fio,)],
        "departments": [(MAIN_HOLDING, 1, head, *D1[3:])],
        "employment": [(fio, MAIN_HOLDING, 1, D(1), position, note)],
        "auth_user": [("hq_chief", "Alice"), ("temp", fio)],
    }
    source = write_store(tmp_path, dict.fromkeys(TABLES_BY_NAME, ()) | tables)
    _, expected_steps = run_duckdb_query(source, definition("contractor_insert_delete"))
    assert_rows(workload.contractor_insert_delete(spark, source), expected_steps)
    expected_runs = ReferenceDatabase(read_store(source)).run_workload(1, 5)
    assert_rows(
        workload.mixed_workload_runs(spark, source, runs=1, count=5), expected_runs
    )
