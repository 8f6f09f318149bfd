"""Table schemas, roles, views and business limits for the personnel store.

A person is identified by ``fio``, their full name. A department is keyed by ``(dept_name, dept_no)``: a holding
and a number unique only within that holding. A head is anyone listed in ``head_fio``, regardless of job title.
``share`` is the full-time equivalent (FTE) of an assignment and ``descriptor`` is a free-text note.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from tablewarden.model import ForeignKey, Table

OWNER = "hr_owner"
HEAD_ROLE = "role_head"
EMPLOYEE_ROLE = "role_employee"
POLICY_ROLES = (HEAD_ROLE, EMPLOYEE_ROLE)
PUBLIC_GRANTEE = "PUBLIC"
WRITE_PRIVILEGES = ("insert", "update", "delete")

# Maximum total FTE per person across all departments.
HEAD_SHARE_LIMIT = Decimal("1.00")
STAFF_SHARE_LIMIT = Decimal("1.50")

OFFICE_TIME_ZONE = "Europe/Amsterdam"
ARCHIVE_INTERVAL_SECONDS = 30

# The change archive is partitioned by this column, the UTC date of ``changed_on``.
ARCHIVE_PARTITION_COLUMN = "change_date"

# Default job parameters.
CHIEF_LOGIN = "hq_chief"
SERVICE_LOGIN = "svc_sync"
MAIN_HOLDING = "Quorvel Works"
TEMP_STAFF_PATTERN = "Temp_%"

DEPARTMENT_KEY = ("dept_name", "dept_no")
ASSIGNMENT_KEY = ("fio", "dept_no", "position")
DIRECTORY_COLUMNS = ("dept_name", "dept_no", "head_fio")
HEAD_EDITABLE_COLUMNS = ("position", "descriptor")

EMPLOYEES = Table("employees", {"fio": "string"}, unique={"primary": ("fio",)})

DEPARTMENTS = Table(
    "departments",
    {
        "dept_name": "string",
        "dept_no": "int",
        "head_fio": "string",
        "positions_total": "decimal(6,2)",
        "wage_fund": "decimal(14,2)",
        "positions_occupied": "decimal(6,2)",
    },
    unique={"primary": DEPARTMENT_KEY, "alternate": ("dept_no", "head_fio")},
    foreign_keys={"department_head": ForeignKey(("head_fio",), EMPLOYEES)},
)

EMPLOYMENT = Table(
    "employment",
    {
        "fio": "string",
        "dept_name": "string",
        "dept_no": "int",
        "share": "decimal(6,2)",
        "position": "string",
        "descriptor": "string",
    },
    unique={"primary": ASSIGNMENT_KEY},
    foreign_keys={
        "assignment_person": ForeignKey(("fio",), EMPLOYEES),
        "assignment_department": ForeignKey(DEPARTMENT_KEY, DEPARTMENTS),
    },
    checks={"share_range": "share > 0 AND share <= 1"},
)

AUTH_USER = Table(
    "auth_user",
    {"login_name": "string", "fio": "string"},
    unique={"primary": ("login_name",), "alternate": ("fio",)},
    foreign_keys={"login_person": ForeignKey(("fio",), EMPLOYEES, cascade=True)},
)

ROLE_MEMBERS = Table("role_members", {"login_name": "string", "role_name": "string"})

AUDIT_LOG = Table(
    "audit_log",
    {
        "id": "bigint",
        "username": "string",
        "action": "string",
        "change": "string",
        "changed_on": "timestamp",
    },
    unique={"primary": ("id",)},
)

GRANT_STATEMENTS = Table(
    "grant_statements",
    {
        "seq": "bigint",
        "issued_on": "timestamp",
        "effect": "string",
        "grantee": "string",
        "object_name": "string",
        "privilege": "string",
        "column_names": "array<string>",
    },
)

PERSON_REQUESTS = Table(
    "person_requests",
    {
        "seq": "bigint",
        "action": "string",
        "fio": "string",
        "new_fio": "string",
        "login_name": "string",
    },
)

DEPARTMENT_FEED = Table("department_feed", {"seq": "bigint", **DEPARTMENTS.types})

EMPLOYMENT_FEED = Table(
    "employment_feed",
    {
        "seq": "bigint",
        "batch_id": "bigint",
        **dict.fromkeys(EMPLOYMENT.columns, "string"),
    },
)

WRITE_REQUESTS = Table(
    "write_requests",
    {
        "seq": "bigint",
        "statement_id": "bigint",
        "requested_on": "timestamp",
        "session_login": "string",
        "current_login": "string",
        "action": "string",
        "set_columns": "array<string>",
        "old_key": "struct<fio string, dept_name string, dept_no int, position string>",
        "new_row": EMPLOYMENT.row_type,
    },
)

EMPLOYMENT_CHANGES = Table(
    "employment_changes",
    {
        "seq": "bigint",
        "txn_id": "bigint",
        "changed_on": "timestamp",
        "received_on": "timestamp",
        "username": "string",
        "action": "string",
        "old_row": EMPLOYMENT.row_type,
        "new_row": EMPLOYMENT.row_type,
    },
)

CORE_TABLES = (EMPLOYEES, DEPARTMENTS, EMPLOYMENT, AUTH_USER)

TABLES = (
    *CORE_TABLES,
    ROLE_MEMBERS,
    AUDIT_LOG,
    GRANT_STATEMENTS,
    PERSON_REQUESTS,
    DEPARTMENT_FEED,
    EMPLOYMENT_FEED,
    WRITE_REQUESTS,
    EMPLOYMENT_CHANGES,
)

# The columns that each role's row policy may expose. Staff never see wage funds or position counts.
POLICY_COLUMNS = {
    "employees": {HEAD_ROLE: EMPLOYEES.columns, EMPLOYEE_ROLE: EMPLOYEES.columns},
    "departments": {HEAD_ROLE: DEPARTMENTS.columns, EMPLOYEE_ROLE: DIRECTORY_COLUMNS},
    "employment": {HEAD_ROLE: EMPLOYMENT.columns, EMPLOYEE_ROLE: EMPLOYMENT.columns},
}


@dataclass(frozen=True)
class View:
    """A view that selects ``columns`` from ``table``, filtered by the row policy of ``role``."""

    role: str
    table: str
    columns: tuple[str, ...]
    distinct: bool = False


WRITABLE_VIEW = "v_employment_head_edit"

VIEWS = {
    "v_employees_self": View(EMPLOYEE_ROLE, "employees", EMPLOYEES.columns),
    "v_employment_self": View(EMPLOYEE_ROLE, "employment", EMPLOYMENT.columns),
    "v_departments_for_employee": View(EMPLOYEE_ROLE, "departments", DIRECTORY_COLUMNS),
    "v_departments_for_head": View(HEAD_ROLE, "departments", DEPARTMENTS.columns),
    WRITABLE_VIEW: View(HEAD_ROLE, "employment", EMPLOYMENT.columns),
    "v_employees_for_head": View(HEAD_ROLE, "employment", ("fio",), distinct=True),
}

# Snapshot of ``employment`` from before the change feed began, kept once the library's archived writes replace it.
SNAPSHOT_TABLE = "employment_snapshot"

# Grants per role for a store with no grant history: (object, privilege, column or None for all columns).
DEFAULT_GRANTS = {
    role: {
        *(
            (table, "select", column)
            for table, columns_by_role in POLICY_COLUMNS.items()
            for column in columns_by_role[role]
        ),
        *((name, "select", None) for name, view in VIEWS.items() if view.role == role),
    }
    for role in POLICY_ROLES
}
DEFAULT_GRANTS[HEAD_ROLE] |= {
    (name, "update", column)
    for name in ("employment", WRITABLE_VIEW)
    for column in HEAD_EDITABLE_COLUMNS
}
