"""Read access control jobs: row-level security, per-user views and stores built from them."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import PermissionDenied
from tablewarden.operators import policies
from tablewarden.operators.constraints import violations
from tablewarden.operators.joins import build_membership_flagger, union_all
from tablewarden.operators.sql_session import SqlSession
from tablewarden.operators.viewer import Viewer, apply_security_barrier
from tablewarden.personnel import (
    CHIEF_LOGIN,
    CORE_TABLES,
    DEPARTMENT_KEY,
    DEPARTMENTS,
    DIRECTORY_COLUMNS,
    EMPLOYEE_ROLE,
    EMPLOYMENT,
    HEAD_ROLE,
    OWNER,
    POLICY_ROLES,
    SERVICE_LOGIN,
    VIEWS,
    WRITABLE_VIEW,
)
from tablewarden.session import spool, create_summary_df
from tablewarden.sources.store import Store, Tables

_ASSIGNMENT_VIEWS = {EMPLOYEE_ROLE: "v_employment_self", HEAD_ROLE: WRITABLE_VIEW}

# Range-partition and sort output by the policy filter columns so that a single login's reads skip most files.
_SORT_COLUMNS = {
    "employees": ("fio",),
    "departments": ("head_fio", "dept_name"),
    "employment": (*DEPARTMENT_KEY, "fio"),
    "auth_user": ("login_name",),
    "role_members": ("login_name",),
}

# One query per access path: table scan, join, subquery, column grant and direct file read.
_ACCESS_CHECK_QUERIES = (
    "SELECT sum(wage_fund) FROM departments",
    "SELECT sum(share) FROM employment JOIN departments USING (dept_name, dept_no)",
    """SELECT count(*) FROM employees AS person
       WHERE NOT EXISTS (SELECT 1 FROM employment WHERE fio = person.fio AND position = 'Technician')""",
    "SELECT count(login_name) FROM auth_user",
    "SELECT count(*) FROM parquet.`{files}`",
)


def rls_departments_head(spark: SparkSession, source: str) -> DataFrame:
    """Return the departments managed by each head login, including wage funds and position counts."""
    return policies.apply_row_policy(Store(spark, source), HEAD_ROLE, "departments")


def rls_departments_employee(spark: SparkSession, source: str) -> DataFrame:
    """Return the departments each staff login works in, excluding wage funds and position counts."""
    df = policies.apply_row_policy(Store(spark, source), EMPLOYEE_ROLE, "departments")
    return df.selectExpr("login_name", *DIRECTORY_COLUMNS)


def rls_employment_head(spark: SparkSession, source: str) -> DataFrame:
    """Return the assignments in the departments managed by each head login."""
    return policies.apply_row_policy(Store(spark, source), HEAD_ROLE, "employment")


def rls_employment_employee(spark: SparkSession, source: str) -> DataFrame:
    """Return each staff login's own assignments."""
    return policies.apply_row_policy(Store(spark, source), EMPLOYEE_ROLE, "employment")


def rls_employees_self(spark: SparkSession, source: str) -> DataFrame:
    """Return each staff login's own row in ``employees``."""
    return policies.apply_row_policy(Store(spark, source), EMPLOYEE_ROLE, "employees")


def rls_employees_head(spark: SparkSession, source: str) -> DataFrame:
    """Return the employees assigned to the departments managed by each head login."""
    return policies.apply_row_policy(Store(spark, source), HEAD_ROLE, "employees")


def secure_employment(spark: SparkSession, source: str) -> DataFrame:
    """Return the assignments each login can read, with the source of access: head, employee, both or owner."""
    tables = _exclude_owner(Store(spark, source))
    owner_df = tables["employment"].selectExpr(
        f"'{OWNER}' AS login_name", "*", "'owner' AS seen_by"
    )
    return policies.get_visible_assignments(tables).union(owner_df)


def secure_departments(spark: SparkSession, source: str) -> DataFrame:
    """Return each login's results for a ``directory`` and a ``full`` read of departments.

    Only the head policy applies to the full read, so a head who is staff elsewhere never sees that department's funds.
    """
    tables = _exclude_owner(Store(spark, source))
    owner_df = tables["departments"].selectExpr(
        "*", f"'{OWNER}' AS login_name", "true AS as_head"
    )
    reads = (
        policies.get_visible_departments(tables)
        .unionByName(owner_df)
        .selectExpr(
            "*",
            "explode(IF(as_head, array('directory', 'full'), array('directory'))) AS request",
        )
    )
    masked_columns = (
        c if c in DIRECTORY_COLUMNS else f"IF(request = 'full', {c}, NULL) AS {c}"
        for c in DEPARTMENTS.columns
    )
    return reads.selectExpr("login_name", "request", *masked_columns)


def secure_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return the employees each login can read, with all policies combined."""
    tables = _exclude_owner(Store(spark, source))
    owner_df = tables["employees"].selectExpr(f"'{OWNER}' AS login_name", "fio")
    return owner_df.unionByName(policies.get_visible_people(tables))


def read_table(
    spark: SparkSession,
    source: str,
    login: str,
    table: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read a table as ``login``, under its column grants and row policies.

    Requesting an ungranted column raises ``PermissionDenied``. ``where`` is a caller-supplied filter: it can
    reference only the requested columns and is never evaluated on a hidden row.
    """
    viewer = Viewer(Store(spark, source), login)
    visible_df = viewer.read(table, columns)
    if where is None:
        return visible_df
    filtered_df = visible_df.filter(where)
    viewer.require_readable(table, [where])
    return filtered_df


def read_sql(spark: SparkSession, source: str, login: str, sql: str) -> DataFrame:
    """Run the query ``sql`` as ``login``, in a session that exposes only the data the login may read."""
    return SqlSession(Store(spark, source), login).query(sql)


def login_sql_session(
    spark: SparkSession,
    source: str,
    logins: Sequence[str] = (OWNER, CHIEF_LOGIN, SERVICE_LOGIN),
) -> DataFrame:
    """Run five access check queries as each of ``logins`` and return the results, with null where access is denied.

    The queries compute the total wage fund, the total FTE, the number of non-technicians, the number of logins,
    and the number of departments via a direct file read, which is denied for every login.
    """
    store, results = Store(spark, source), []
    escaped_path = store.parts("departments")[0].replace("`", "``")
    for login in logins:
        session = SqlSession(store, login)
        for statement_no, sql in enumerate(_ACCESS_CHECK_QUERIES, start=1):
            try:
                results.append(
                    (
                        login,
                        statement_no,
                        Decimal(
                            session.query(sql.format(files=escaped_path)).first()[0]
                            or 0
                        ),
                    )
                )
            except PermissionDenied:
                results.append((login, statement_no, None))
    return create_summary_df(
        spark, results, "login_name string, statement_no int, value decimal(24,2)"
    )


def secure_filter_barrier(
    spark: SparkSession,
    source: str,
    login: str = CHIEF_LOGIN,
    condition: Column | str | None = None,
) -> DataFrame:
    """Apply a head's filter to assignments after a security barrier, so that errors cannot leak hidden rows.

    Without ``condition`` this tests the barrier itself: the filter keeps rows with ``share >= 0.50``, but
    raises an error containing the ``descriptor`` of any row from a holding where the caller heads no department.
    """
    store = Store(spark, source)
    viewer = Viewer(store, login, acting_as=[HEAD_ROLE])
    visible_df = apply_security_barrier(
        viewer.for_report("employment", EMPLOYMENT.columns)
    )
    if condition is not None:
        viewer.require_readable("employment", [condition])
        return visible_df.filter(condition)
    managed_departments = store["departments"].filter(
        F.col("head_fio") == F.lit(viewer.person)
    )
    flagged_df = build_membership_flagger(
        managed_departments.selectExpr("dept_name").distinct()
    )(visible_df, "in_own_holding")
    return flagged_df.filter(
        "IF(in_own_holding, share >= 0.50, raise_error(descriptor))"
    ).drop("in_own_holding")


def policy_store_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a protected store and return the visible row count per login and table.

    The four core tables and the role memberships are written as one release, which replaces any earlier build.
    Rows that violate a constraint are kept and listed in ``violations``. Counts are null for a login with no policy
    role. Use ``read_table`` to read the resulting store as a given login.
    """
    store = Store(spark, source)
    # Validation and counts share one copy of the assignments with ``descriptor`` emptied, as it dominates table size.
    assignments = spool(
        store["employment"].withColumn("descriptor", F.expr("left(descriptor, 0)"))
    )
    tables = {**_exclude_owner(store), "employment": assignments}
    violations_df = union_all(
        violations(tables[table.name], table, tables) for table in CORE_TABLES
    )
    sorted_tables = {
        name: store[name].repartitionByRange(*keys).sortWithinPartitions(*keys)
        for name, keys in _SORT_COLUMNS.items()
    }
    published_store = store.publish(
        target, replace={**sorted_tables, "violations": violations_df}
    )
    return _count_visible_rows(
        {**_exclude_owner(published_store), "employment": assignments}
    )


def view_store_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the six per-user views for every login and return the union of their rows.

    Each view is materialized as a table with ``login_name`` and only its own columns. Files are sorted by login,
    so ``read_published_view`` skips most of the data in each. Assignments are joined to logins once per role, and
    the role's other views are derived from that result.
    """
    store = Store(spark, source)
    readers = store["role_members"].filter(f"role_name IN {POLICY_ROLES}").distinct()
    tables_by_role = policies.prepare_tables_by_role(store, readers)

    def build_sorted_view(name: str, assignments: DataFrame | None = None) -> DataFrame:
        return policies.get_view_rows(
            tables_by_role[VIEWS[name].role], VIEWS[name], assignments
        ).sortWithinPartitions("login_name")

    def derive_remaining_views(written_tables: Tables) -> Tables:
        view_roles = {
            name: view.role
            for name, view in VIEWS.items()
            if name not in written_tables
        }
        return {
            name: build_sorted_view(name, written_tables[_ASSIGNMENT_VIEWS[role]])
            for name, role in view_roles.items()
        }

    views = {name: build_sorted_view(name) for name in _ASSIGNMENT_VIEWS.values()}
    target_store = store.at(target)
    published_store = target_store.publish(
        target_store.path,
        replace={**views, "view_readers": readers},
        derive=derive_remaining_views,
    )
    df = union_all(
        published_store[name].selectExpr("*", f"'{name}' AS view_name")
        for name in VIEWS
    )
    return df.selectExpr(
        "login_name",
        "view_name",
        *dict.fromkeys((*EMPLOYMENT.columns, *DEPARTMENTS.columns)),
    )


def read_published_view(
    spark: SparkSession, source: str, view: str, login: str
) -> DataFrame:
    """Read one login's rows from a view written by ``view_store_publish``, without opening any base table."""
    store = Store(spark, source)
    login_filter = F.col("login_name") == login
    if (
        store["view_readers"]
        .filter(login_filter & (F.col("role_name") == VIEWS[view].role))
        .isEmpty()
    ):
        raise PermissionDenied(f"{login} needs {VIEWS[view].role} for {view}")
    return store[view].filter(login_filter).drop("login_name")


def view_employees_self(
    spark: SparkSession, source: str, login: str | None = None
) -> DataFrame:
    """Return an employee's own name, for ``login`` or for all logins if omitted."""
    return _read_view(spark, source, "v_employees_self", login)


def view_employment_self(
    spark: SparkSession, source: str, login: str | None = None
) -> DataFrame:
    """Return an employee's own assignments, for ``login`` or for all logins if omitted."""
    return _read_view(spark, source, "v_employment_self", login)


def view_departments_for_employee(
    spark: SparkSession, source: str, login: str | None = None
) -> DataFrame:
    """Return an employee's departments and their heads, for ``login`` or for all logins if omitted."""
    return _read_view(spark, source, "v_departments_for_employee", login)


def view_departments_for_head(
    spark: SparkSession, source: str, login: str | None = None
) -> DataFrame:
    """Return a head's departments with all columns, for ``login`` or for all logins if omitted."""
    return _read_view(spark, source, "v_departments_for_head", login)


def view_employment_head_edit(
    spark: SparkSession, source: str, login: str | None = None
) -> DataFrame:
    """Return the assignments that a head can edit, for ``login`` or for all logins if omitted."""
    return _read_view(spark, source, WRITABLE_VIEW, login)


def view_employees_for_head(
    spark: SparkSession, source: str, login: str | None = None
) -> DataFrame:
    """Return the distinct names of a head's staff, for ``login`` or for all logins if omitted."""
    return _read_view(spark, source, "v_employees_for_head", login)


def _read_view(
    spark: SparkSession, source: str, name: str, login: str | None
) -> DataFrame:
    store = Store(spark, source)
    return (
        policies.get_view_rows(store, VIEWS[name])
        if login is None
        else Viewer(store, login).view(name)
    )


def _exclude_owner(store: Store) -> Tables:
    """Drop the owner's role memberships. The owner bypasses the policies, so its roles would produce duplicate rows."""
    tables = {
        table.name: store[table.name] for table in CORE_TABLES if table.name in store
    }
    return {
        **tables,
        "role_members": store["role_members"].filter(f"login_name <> '{OWNER}'"),
    }


def _count_visible_rows(tables: Tables) -> DataFrame:
    count_columns = {
        "n_employees": "employees",
        "n_departments": "departments",
        "n_assignments": "employment",
    }
    dfs = [
        tables["auth_user"].selectExpr("login_name"),
        tables["role_members"].selectExpr(
            "login_name", f"role_name IN {POLICY_ROLES} AS admitted"
        ),
        policies.get_visible_people(tables).selectExpr(
            "login_name", "1L AS n_employees"
        ),
        policies.get_visible_departments(tables).selectExpr(
            "login_name", "1L AS n_departments"
        ),
        policies.aggregate_visible_assignments(tables, tables["employment"]).selectExpr(
            "login_name", "n AS n_assignments"
        ),
        *(
            tables[table].selectExpr(
                f"'{OWNER}' AS login_name", "true AS admitted", f"count(*) AS {column}"
            )
            for column, table in count_columns.items()
        ),
    ]
    agg_exprs = (
        F.expr(f"IF(bool_or(admitted), nvl(sum({column}), 0), NULL) AS {column}")
        for column in count_columns
    )
    return union_all(dfs).groupBy("login_name").agg(*agg_exprs)
