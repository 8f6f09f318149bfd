"""Tests that user-supplied SQL and predicates cannot bypass grants or row-level security (RLS) policies."""

import pytest

from tablewarden import PermissionDenied, SqlSession, Store, Viewer
from tablewarden.operators.joins import MAX_LITERAL_KEYS
from tablewarden.personnel import WRITABLE_VIEW
from tablewarden.plans import access, edits, workload
from tests.seeds import D1, D2, E2, E4, E5, NOON, OFFICE_TABLES, D, edited
from tests.support import assert_rows, write_store


@pytest.mark.parametrize("n_headed", [MAX_LITERAL_KEYS, MAX_LITERAL_KEYS + 1])
def test_rls_applies_before_user_filter_regardless_of_department_count(
    spark, tmp_path, n_headed
):
    visible_row = edited(E5, dept_no=100)
    departments = [D2, *((D1[0], 100 + i, *D1[2:]) for i in range(n_headed))]
    source = write_store(
        tmp_path,
        {
            **OFFICE_TABLES,
            "departments": departments,
            "employment": [E2, E4, visible_row],
        },
    )
    viewer = Viewer(Store(spark, source), "alice")
    malicious_filter = "IF(dept_no >= 100, true, raise_error(descriptor))"
    for df in (
        viewer.read("employment"),
        viewer.view(WRITABLE_VIEW),
        access.read_table(spark, source, "alice", "employment"),
        access.read_sql(
            spark, source, "alice", f"SELECT * FROM employment WHERE {malicious_filter}"
        ),
    ):
        assert_rows(df.filter(malicious_filter), [visible_row])


@pytest.fixture(scope="module")
def denis(spark, office) -> SqlSession:
    return SqlSession(Store(spark, office), "denis")


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM departments",
        "SELECT dept_name FROM departments ORDER BY wage_fund",
        "SELECT fio FROM employment JOIN departments ON share < positions_total",
        "SELECT fio FROM employees WHERE EXISTS (SELECT 1 FROM departments WHERE wage_fund > 0)",
        "SELECT count(*) FROM role_members",
        "SELECT wage_fund FROM parquet.`{office}/departments.parquet`",
        "SELECT (SELECT max(wage_fund) FROM parquet.`{office}/departments.parquet`) FROM employment",
        "SELECT wage_fund FROM IDENTIFIER('depart' || 'ments')",
        "SET spark.sql.runSQLOnFiles = true",
        "CREATE TEMPORARY VIEW raw USING parquet OPTIONS (path '{office}/departments.parquet')",
        "INSERT INTO employees VALUES ('Eve')",
    ],
)
def test_sql_cannot_bypass_grants(office, denis, sql):
    with pytest.raises(PermissionDenied):
        denis.query(sql.format(office=office))


def test_rls_applies_to_every_table_reference(denis):
    sql = """SELECT (SELECT count(*) FROM employees), (SELECT count(*) FROM departments), sum(share)
             FROM employment JOIN departments USING (dept_name, dept_no) WHERE fio IN (SELECT fio FROM employment);"""
    assert_rows(denis.query(sql), [(1, 1, D(1))])
    assert_rows(denis.query("SELECT 1"), [(1,)])


def test_subquery_in_user_predicate_is_rejected(spark, office):
    subquery_predicate = (
        f"share < (SELECT max(wage_fund) FROM parquet.`{office}/departments.parquet`)"
    )
    with pytest.raises(PermissionDenied):
        access.read_table(
            spark, office, "denis", "employment", where=subquery_predicate
        )
    with pytest.raises(PermissionDenied):
        edits.rls_update_employment(
            spark, office, condition=subquery_predicate, login="alice"
        )


@pytest.mark.parametrize(
    ("name", "privilege", "job"),
    [
        (
            WRITABLE_VIEW,
            "select",
            lambda spark, source, _: access.view_employment_head_edit(
                spark, source, "alice"
            ),
        ),
        (
            "employment",
            "update",
            lambda *args: edits.rls_update_employment(*args, login="alice"),
        ),
        (
            "employment",
            "update",
            lambda *args: workload.count_and_retag(*args, login="alice"),
        ),
    ],
)
def test_revoke_denies_access_and_grant_restores_it(
    spark, tmp_path, target, name, privilege, job
):
    grant_history = [
        (1, NOON, "grant", "role_head", "employment", "all", None),
        (2, NOON, "grant", "role_head", name, "all", None),
        (3, NOON, "revoke", "role_head", name, privilege, None),
    ]
    with pytest.raises(PermissionDenied, match=f"{privilege} .* of {name}"):
        job(
            spark,
            write_store(
                tmp_path / "closed",
                {**OFFICE_TABLES, "grant_statements": grant_history},
            ),
            target,
        )
    assert Store(spark, target).release == 0
    grant_history.append((4, NOON, "grant", "alice", name, privilege, None))
    job(
        spark,
        write_store(
            tmp_path / "open", {**OFFICE_TABLES, "grant_statements": grant_history}
        ),
        target,
    ).collect()


def test_public_grant_allows_view_access_without_role_membership(spark, tmp_path):
    grants = [(1, NOON, "grant", "PUBLIC", WRITABLE_VIEW, "select", ["fio"])]
    source = write_store(
        tmp_path, {**OFFICE_TABLES, "role_members": [], "grant_statements": grants}
    )
    assert_rows(
        access.view_employment_head_edit(spark, source, "bob"), [E2[:1], E4[:1]]
    )
