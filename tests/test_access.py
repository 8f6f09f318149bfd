"""Tests for per-login read access control."""

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tablewarden import PermissionDenied, Store, Viewer
from tablewarden.operators import joins
from tablewarden.personnel import DIRECTORY_COLUMNS, OWNER, VIEWS
from tablewarden.plans import access
from tests.seeds import D1, D2, E1, E2, E3, E4, E5, NOON, OFFICE_TABLES, D, edited
from tests.support import assert_rows, collect_rows, write_store

VISIBLE_ROWS_BY_LOGIN = {
    "alice": ([D1], [E1, E3, E5], ["Alice", "Cristian", "Denis"]),
    "bob": ([D2], [E2, E4], ["Bob", "Cristian"]),
    "cristian": ([D1[:3], D2[:3]], [E1, E2], ["Cristian"]),
    "denis": ([D1[:3]], [E5], ["Denis"]),
    "unmapped": ([], [], []),
}
HEAD_VIEWS = (
    "v_departments_for_head",
    "v_employment_head_edit",
    "v_employees_for_head",
)
STAFF_VIEWS = ("v_departments_for_employee", "v_employment_self", "v_employees_self")


@pytest.mark.parametrize("login", VISIBLE_ROWS_BY_LOGIN)
def test_policies_and_views_return_same_rows_per_login(spark, office, login):
    viewer = Viewer(Store(spark, office), login)
    departments, assignments, employees = VISIBLE_ROWS_BY_LOGIN[login]
    expected = {
        "departments": departments,
        "employment": assignments,
        "employees": [(fio,) for fio in employees],
    }
    for (table, rows), view in zip(
        expected.items(), STAFF_VIEWS if login in ("cristian", "denis") else HEAD_VIEWS
    ):
        assert_rows(viewer.read(table), rows)
        assert_rows(viewer.view(view), rows)


def test_owner_bypasses_policies_but_not_view_permissions(spark, office):
    assert_rows(
        access.read_table(spark, office, OWNER, "employment"),
        OFFICE_TABLES["employment"],
    )
    with pytest.raises(PermissionDenied):
        access.view_employment_self(spark, office, OWNER)


def test_login_without_roles_is_denied(spark, office):
    with pytest.raises(PermissionDenied):
        access.read_table(spark, office, "stranger", "employment")


def test_ungranted_column_raises_in_select_and_filter(spark, office):
    with pytest.raises(PermissionDenied, match="wage_fund"):
        access.read_table(
            spark, office, "denis", "departments", ["dept_name", "wage_fund"]
        )
    with pytest.raises(AnalysisException):
        access.read_table(spark, office, "denis", "departments").filter("wage_fund > 0")
    with pytest.raises(AnalysisException):
        access.read_table(spark, office, "denis", "departments", where="wage_fund > 0")


def test_reads_respect_grant_and_revoke_history(spark, tmp_path):
    grants = [
        (1, NOON, "grant", "PUBLIC", "departments", "all", None),
        (
            2,
            NOON,
            "grant",
            "role_head",
            "departments",
            "select",
            ["dept_name", "wage_fund"],
        ),
        (3, NOON, "revoke", "PUBLIC", "departments", "select", None),
        (4, NOON, "revoke", "role_head", "departments", "select", ["wage_fund"]),
        (5, NOON, "grant", "bob", "departments", "select", ["wage_fund"]),
    ]
    source = write_store(tmp_path, {**OFFICE_TABLES, "grant_statements": grants})
    assert_rows(access.read_table(spark, source, "alice", "departments"), [D1[:1]])
    assert_rows(
        access.read_table(spark, source, "bob", "departments"), [(D2[0], D2[4])]
    )
    with pytest.raises(PermissionDenied):
        access.read_table(spark, source, "denis", "departments")


def test_head_with_employee_role_cannot_read_other_department_funds(spark, tmp_path):
    dual_role_tables = {
        "employment": [*OFFICE_TABLES["employment"], edited(E2, fio="Alice")],
        "role_members": [*OFFICE_TABLES["role_members"], ("alice", "role_employee")],
    }
    source = write_store(tmp_path, OFFICE_TABLES | dual_role_tables)
    assert_rows(access.read_table(spark, source, "alice", "departments"), [D1])
    assert_rows(
        access.read_table(spark, source, "alice", "departments", DIRECTORY_COLUMNS),
        [D1[:3], D2[:3]],
    )


@pytest.mark.parametrize("literal_keys", [0, 64])
def test_single_login_rows_match_all_logins_report(
    spark, tangled, monkeypatch, literal_keys
):
    monkeypatch.setattr(joins, "MAX_LITERAL_KEYS", literal_keys)
    directory_df = access.secure_departments(spark, tangled).filter(
        "request = 'directory'"
    )
    reports = {
        "employment": access.secure_employment(spark, tangled).drop("seen_by"),
        "employees": access.secure_employees(spark, tangled),
        "departments": directory_df.select("login_name", *DIRECTORY_COLUMNS),
    }
    viewer = Viewer(Store(spark, tangled), "hq_chief")
    for table, report_df in reports.items():
        expected = [
            row for login, *row in collect_rows(report_df) if login == viewer.login
        ]
        assert expected
        assert_rows(
            viewer.rows(table).select(report_df.columns[1:]), map(tuple, expected)
        )


def test_security_barrier_prevents_leak_from_malicious_filter(
    spark, office, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LITERAL_KEYS", 0)
    malicious_filter = "IF(dept_no = 1, share = 1, raise_error(descriptor))"
    with pytest.raises(SparkRuntimeException, match=E2[5]):
        Viewer(Store(spark, office), "alice").rows("employment").filter(
            malicious_filter
        ).collect()
    assert_rows(
        access.secure_filter_barrier(spark, office, "alice", malicious_filter), [E3, E5]
    )
    assert_rows(
        access.read_table(spark, office, "alice", "employment", where=malicious_filter),
        [E3, E5],
    )


def test_sql_runs_with_caller_privileges(spark, office):
    sql = """WITH mine AS (SELECT * FROM employment JOIN v_departments_for_head USING (dept_name, dept_no))
             SELECT position, count(*), '{}' FROM mine GROUP BY position ORDER BY 2 -- fewest first"""
    assert access.read_sql(spark, office, "alice", sql).collect() == [
        (E3[4], 1, "{}"),
        (E1[4], 2, "{}"),
    ]
    with pytest.raises(PermissionDenied):
        access.read_sql(spark, office, "denis", sql)
    with pytest.raises(PermissionDenied, match="wage_fund"):
        access.read_sql(
            spark,
            office,
            "denis",
            "SELECT dept_name FROM departments WHERE wage_fund > 0",
        )


def test_published_views_are_readable_without_base_tables(spark, office, target):
    access.view_store_publish(spark, office, target)
    published_store = Store(spark, target)
    assert "employment" not in published_store
    assert all(
        published_store[name].columns == ["login_name", *view.columns]
        for name, view in VIEWS.items()
    )
    assert_rows(
        access.read_published_view(spark, target, "v_employment_head_edit", "bob"),
        [E2, E4],
    )
    with pytest.raises(PermissionDenied):
        access.read_published_view(spark, target, "v_departments_for_head", "denis")


def test_build_reports_violations_retains_invalid_rows_and_overwrites_previous_build(
    spark, office, tmp_path, target
):
    access.policy_store_build(spark, office, target)
    assert Store(spark, target)["violations"].isEmpty()

    invalid_rows = [
        edited(E5, fio="Nobody"),
        edited(E5, dept_no=7),
        edited(E5, share=D(0), descriptor=None),
    ]
    source = write_store(
        tmp_path / "faulty",
        {**OFFICE_TABLES, "employment": OFFICE_TABLES["employment"] + invalid_rows},
    )
    access.policy_store_build(spark, source, target)
    rules = (
        "assignment_person",
        "assignment_department",
        "share_range",
        "descriptor_required",
        "primary_key",
    )
    assert_rows(
        Store(spark, target)["violations"].select("rule_name"),
        [(rule,) for rule in rules],
    )
    assert_rows(
        access.read_table(spark, target, "denis", "employment"), [E5, *invalid_rows[1:]]
    )
