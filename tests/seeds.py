"""Seed data for two stores, small enough to verify results by hand. All people and logins are fictional."""

from datetime import UTC, datetime
from decimal import Decimal as D

ENGINEER = "Инженер"
HEAD_OF_DEPARTMENT = "Начальник отдела"
NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)

# An office with two department heads, one employee in both departments and one employee in a single department.
E1 = ("Cristian", "Отдел 1", 1, D("0.60"), ENGINEER, "Backend")
E2 = ("Cristian", "Отдел 2", 2, D("0.40"), "QA-аналитик", "Автотесты")
E3 = ("Alice", "Отдел 1", 1, D("1.00"), HEAD_OF_DEPARTMENT, "Руководство")
E4 = ("Bob", "Отдел 2", 2, D("1.00"), HEAD_OF_DEPARTMENT, "Руководство")
E5 = ("Denis", "Отдел 1", 1, D("1.00"), ENGINEER, "Frontend")
D1 = ("Отдел 1", 1, "Alice", D(5), D(1_000_000), D(4))
D2 = ("Отдел 2", 2, "Bob", D(7), D(2_500_000), D(6))

OFFICE_TABLES = {
    "employees": [("Alice",), ("Bob",), ("Cristian",), ("Denis",)],
    "departments": [D1, D2],
    "employment": [E1, E2, E3, E4, E5],
    "auth_user": [
        ("alice", "Alice"),
        ("bob", "Bob"),
        ("cristian", "Cristian"),
        ("denis", "Denis"),
    ],
    "role_members": [
        ("alice", "role_head"),
        ("bob", "role_head"),
        ("cristian", "role_employee"),
        ("denis", "role_employee"),
        ("unmapped", "role_head"),
    ],
}

# The office data, plus six single-department holdings and one holding that has all eight department numbers
# but nobody with the head-of-department position.
_SMALL_HOLDING_SPECS = [
    (f"Холдинг {dept_no}", dept_no, HEAD_OF_DEPARTMENT) for dept_no in range(3, 9)
]
_COMPLETE_HOLDING_SPECS = [
    ("Холдинг 9", dept_no, "Бизнес-аналитик" if dept_no == 3 else ENGINEER)
    for dept_no in range(1, 9)
]
_HEAD_ASSIGNMENTS = [
    (f"Head {i}", name, dept_no, D(1), position, "")
    for i, (name, dept_no, position) in enumerate(
        _SMALL_HOLDING_SPECS + _COMPLETE_HOLDING_SPECS
    )
]
_STAFF_ASSIGNMENTS = [
    (f"Engineer {dept_no}", f"Холдинг {dept_no}", dept_no, D(1), ENGINEER, "")
    for dept_no in (3, 4)
]

HOLDING_TABLES = {
    **OFFICE_TABLES,
    "employees": OFFICE_TABLES["employees"]
    + [row[:1] for row in _HEAD_ASSIGNMENTS + _STAFF_ASSIGNMENTS],
    "departments": [D1, D2]
    + [
        (name, dept_no, fio, D(3), D(800_000), D(2))
        for fio, name, dept_no, *_ in _HEAD_ASSIGNMENTS
    ],
    "employment": OFFICE_TABLES["employment"] + _HEAD_ASSIGNMENTS + _STAFF_ASSIGNMENTS,
}


def request(
    seq,
    action,
    old=None,
    new=None,
    statement=None,
    login="alice",
    session=None,
    columns=("share",),
):
    """Build a ``write_requests`` row, deriving ``old_key`` from the full assignment row ``old``."""
    old_key = old and (*old[:3], old[4])
    return (
        seq,
        statement or seq,
        NOON,
        session or login,
        login,
        action,
        list(columns),
        old_key,
        new,
    )


def change(seq, old, new, timestamp=NOON, login="alice", txn_id=None):
    """Build an ``employment_changes`` row."""
    action = "update" if old and new else "insert" if new else "delete"
    return seq, txn_id or seq, timestamp, timestamp, login, action, old, new


def edited(row, **overrides):
    columns = ("fio", "dept_name", "dept_no", "share", "position", "descriptor")
    return tuple(overrides.get(name, value) for name, value in zip(columns, row))
