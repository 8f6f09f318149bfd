"""Row-level security policies evaluated for all logins at once.

The head role can see the departments headed by the login's person, their assignments and the people who hold
them. The employee role can see the person, their own assignments and the corresponding departments. Policies are
permissive, so a login with both roles sees the union. ``Viewer`` applies the same rules for a single login.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import flag_members, join_dimension, union_all
from tablewarden.operators.people import prune_tables_to_people
from tablewarden.personnel import (
    DEPARTMENT_KEY,
    EMPLOYEE_ROLE,
    EMPLOYMENT,
    HEAD_ROLE,
    View,
)
from tablewarden.session import spool
from tablewarden.sources.store import Tables

_LOGIN_DEPARTMENT_KEY = ("login_name", *DEPARTMENT_KEY)

# Table name under which ``prepare_tables_by_role`` stores the resolved logins, people and policy roles.
_ROLE_HOLDERS_TABLE = "_role_holders"


def get_all_logins(tables: Tables) -> DataFrame:
    """Return ``(login_name, person, is_head, is_employee)`` for every login with a role or a linked person."""
    login_records = union_all([tables["role_members"], tables["auth_user"]])
    return login_records.groupBy("login_name").agg(
        F.expr("max(fio) AS person"),
        F.expr(f"bool_or(role_name <=> '{HEAD_ROLE}') AS is_head"),
        F.expr(f"bool_or(role_name <=> '{EMPLOYEE_ROLE}') AS is_employee"),
    )


def get_role_holders(tables: Tables, *roles: str) -> DataFrame:
    """Return ``(login_name, fio)`` for logins that are linked to a person and hold all of ``roles``."""
    if len(roles) == 1 and _ROLE_HOLDERS_TABLE in tables:
        return (
            tables[_ROLE_HOLDERS_TABLE]
            .filter(f"role_name = '{roles[0]}'")
            .drop("role_name")
        )
    holders = tables["auth_user"]
    for role in roles:
        members = (
            tables["role_members"]
            .filter(f"role_name = '{role}'")
            .selectExpr("login_name")
            .distinct()
        )
        holders = holders.join(members, "login_name", "semi")
    return holders


def prepare_tables_by_role(tables: Tables, members: DataFrame) -> dict[str, Tables]:
    """Prepare ``tables`` for reuse across each policy role's views. ``members`` must be distinct.

    Role membership is resolved once, and the employee role's tables are prefiltered to people with that role.
    """
    resolved_tables = ChainMap(
        {_ROLE_HOLDERS_TABLE: spool(tables["auth_user"].join(members, "login_name"))},
        tables,
    )
    employee_logins = get_role_holders(resolved_tables, EMPLOYEE_ROLE)
    return {
        HEAD_ROLE: resolved_tables,
        EMPLOYEE_ROLE: prune_tables_to_people(resolved_tables, employee_logins, "fio"),
    }


def get_headed_departments(tables: Tables, *additional_roles: str) -> DataFrame:
    """Return the departments visible through the head role, each with its ``login_name``."""
    heads = get_role_holders(tables, HEAD_ROLE, *additional_roles).toDF(
        "login_name", "head_fio"
    )
    return join_dimension(tables["departments"], heads, ["head_fio"], "inner")


def seen_as_head(tables: Tables, rows: DataFrame) -> DataFrame:
    """Filter ``rows`` to departments visible through the head role and add ``login_name``."""
    return join_dimension(
        rows,
        get_headed_departments(tables).selectExpr(*_LOGIN_DEPARTMENT_KEY),
        DEPARTMENT_KEY,
        "inner",
    )


def seen_as_employee(tables: Tables, rows: DataFrame) -> DataFrame:
    """Filter ``rows`` to people who have a login with the employee role and add ``login_name``."""
    return join_dimension(
        rows, get_role_holders(tables, EMPLOYEE_ROLE), ["fio"], "inner"
    )


def apply_row_policy(
    tables: Tables, role: str, table_name: str, assignments: DataFrame | None = None
) -> DataFrame:
    """Apply a role's row policy to a table, returning ``login_name`` and the table's columns.

    Pass the ``employment`` rows visible under the same policy as ``assignments`` to avoid recomputing them.
    """

    def get_assignments() -> DataFrame:
        policy_filter = seen_as_employee if role == EMPLOYEE_ROLE else seen_as_head
        return (
            policy_filter(tables, tables["employment"])
            if assignments is None
            else assignments
        )

    rows = tables[table_name]
    if table_name == "employment":
        visible_df = get_assignments()
    elif role == EMPLOYEE_ROLE and table_name == "departments":
        department_keys = (
            get_assignments().selectExpr(*_LOGIN_DEPARTMENT_KEY).distinct()
        )
        visible_df = join_dimension(department_keys, rows, DEPARTMENT_KEY, "inner")
    elif role == EMPLOYEE_ROLE:
        visible_df = seen_as_employee(tables, rows)
    elif table_name == "departments":
        visible_df = get_headed_departments(tables)
    elif table_name == "employees":
        staff = get_assignments().selectExpr("login_name", "fio").distinct()
        visible_df = join_dimension(staff, rows, ["fio"], "semi")
    else:
        visible_df = seen_as_head(tables, rows)
    return visible_df.selectExpr("login_name", *rows.columns)


def get_view_rows(
    tables: Tables, view: View, assignments: DataFrame | None = None
) -> DataFrame:
    """Return the view's rows visible to each authorized login, as ``login_name`` and the view's columns."""
    rows = apply_row_policy(tables, view.role, view.table, assignments).selectExpr(
        "login_name", *view.columns
    )
    return rows.distinct() if view.distinct else rows


def count_view_rows(tables: Tables) -> DataFrame:
    """Count the rows in each view per ``fio``. ``n_own_and_headed`` counts rows present in both assignment views.

    Assignments are scanned once and pre-aggregated by person and department.
    """
    assignment_counts = (
        tables["employment"]
        .groupBy("fio", *DEPARTMENT_KEY)
        .agg(F.expr("count(*) AS n"))
    )
    assignment_counts = spool(
        join_dimension(
            assignment_counts, tables["departments"], DEPARTMENT_KEY
        ).selectExpr("fio", "head_fio", "n")
    )
    staff_counts = assignment_counts.groupBy("head_fio", "fio").agg(
        F.expr("sum(n) AS n")
    )
    partial_counts = [
        tables["employees"].selectExpr("fio", "1L AS v_employees_self"),
        tables["departments"].selectExpr(
            "head_fio AS fio", "1L AS v_departments_for_head"
        ),
        staff_counts.selectExpr(
            "head_fio AS fio",
            "n AS v_employment_head_edit",
            "1L AS v_employees_for_head",
        ),
        assignment_counts.selectExpr(
            "fio",
            "n AS v_employment_self",
            "bigint(head_fio IS NOT NULL) AS v_departments_for_employee",
            "IF(head_fio = fio, n, 0) AS n_own_and_headed",
        ),
    ]
    counts = union_all(partial_counts)
    return counts.groupBy("fio").agg(
        *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in counts.columns[1:])
    )


def get_visible_assignments(tables: Tables) -> DataFrame:
    """Return one row per login and visible assignment, with ``seen_by`` set to head, employee or both."""
    dual_role_logins = get_role_holders(tables, HEAD_ROLE, EMPLOYEE_ROLE).toDF(
        "login_name", "own_fio"
    )
    head_scopes = join_dimension(
        get_headed_departments(tables).selectExpr(*_LOGIN_DEPARTMENT_KEY),
        dual_role_logins,
        ["login_name"],
    )
    head_assignments = join_dimension(
        tables["employment"], head_scopes, DEPARTMENT_KEY, "inner"
    )
    employee_assignments = _get_employee_only_assignments(tables, tables["employment"])
    columns = ("login_name", *EMPLOYMENT.columns)
    return head_assignments.selectExpr(
        *columns, "IF(fio <=> own_fio, 'both', 'head') AS seen_by"
    ).union(employee_assignments.selectExpr(*columns, "'employee' AS seen_by"))


def aggregate_visible_assignments(
    tables: Tables, assignments: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count ``n`` and ``total_share`` of visible ``assignments`` per login and ``group_by`` columns.

    A head sees whole departments, so these are aggregated before the join, reducing even a large one to a few rows.
    """
    department_totals = assignments.groupBy(*DEPARTMENT_KEY, *group_by).agg(
        F.expr("count(*) AS n"), F.expr("sum(share) AS share")
    )
    columns = ("login_name", *group_by, "share")
    partial_totals = (
        seen_as_head(tables, department_totals)
        .selectExpr(*columns, "n")
        .union(
            _get_employee_only_assignments(tables, assignments).selectExpr(
                *columns, "1 AS n"
            )
        )
    )
    return partial_totals.groupBy("login_name", *group_by).agg(
        F.expr("sum(n) AS n"),
        F.expr("CAST(sum(share) AS DECIMAL(16,2)) AS total_share"),
    )


def get_visible_departments(
    tables: Tables, predicate: Column | None = None
) -> DataFrame:
    """Return each login's visible departments, with ``as_head`` marking those visible through the head role.

    Given a ``predicate`` on assignments, ``has_match`` marks departments where the login can see a matching one.
    """
    employment = tables["employment"].withColumn(
        "own_match", F.lit(False) if predicate is None else predicate
    )
    own_departments = seen_as_employee(tables, employment).selectExpr(
        *_LOGIN_DEPARTMENT_KEY, "false AS as_head", "own_match"
    )
    headed_departments = get_headed_departments(tables).selectExpr(
        *_LOGIN_DEPARTMENT_KEY, "true AS as_head", "false AS own_match"
    )
    visible_df = (
        own_departments.union(headed_departments)
        .groupBy(*_LOGIN_DEPARTMENT_KEY)
        .agg(
            F.expr("bool_or(as_head) AS as_head"),
            F.expr("bool_or(own_match) AS own_match"),
        )
    )
    if predicate is None:
        return join_dimension(
            visible_df.drop("own_match"), tables["departments"], DEPARTMENT_KEY, "inner"
        )
    matched_keys = employment.filter("own_match").selectExpr(*DEPARTMENT_KEY).distinct()
    visible_df = join_dimension(
        visible_df,
        flag_members(tables["departments"], matched_keys, "any_match"),
        DEPARTMENT_KEY,
        "inner",
    )
    return visible_df.selectExpr(
        "* EXCEPT (own_match, any_match)",
        "IF(as_head, any_match, own_match) AS has_match",
    )


def get_visible_people(tables: Tables) -> DataFrame:
    """Return ``(login_name, fio)`` for the ``employees`` rows visible to each login under either policy."""
    staff = seen_as_head(tables, tables["employment"]).selectExpr("login_name", "fio")
    visible_people = staff.union(get_role_holders(tables, EMPLOYEE_ROLE)).distinct()
    return join_dimension(visible_people, tables["employees"], ["fio"], "semi")


def _get_employee_only_assignments(tables: Tables, assignments: DataFrame) -> DataFrame:
    """Return assignments visible only through the employee role, so the union of both roles needs no deduplication."""
    overlap = get_headed_departments(tables, EMPLOYEE_ROLE).selectExpr(
        *_LOGIN_DEPARTMENT_KEY
    )
    return join_dimension(
        seen_as_employee(tables, assignments), overlap, _LOGIN_DEPARTMENT_KEY, "anti"
    )
