"""Generate a small random store with frequent key collisions and other edge cases.

All names, logins and corrupt values are synthetic. Low-cardinality names and keys produce long chains of
dependent rows. The data is skewed toward one person, one department and one statement. Stored rows violate
foreign keys and the share range, and every nullable field is sometimes null.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tablewarden.personnel import EMPLOYMENT

NAMES = [
    "Chief",
    "Hot",
    "hot",
    "Hot ",
    "Zo\u00e9",
    "Zoe\u0301",
    "O'Neil, 3,Jr",
    "Жанна",
    "",
]
NAMES += [f"P{i}" for i in range(31)]
SPARE_NAMES = [
    "Temp",
    "Temple",
    "Temp_7",
    "Temp\n",
    "temp_1",
    "Emp_3",
    *(f"Spare{i}" for i in range(14)),
]
HOLDINGS = ["Quorvel Works", "quorvel works", "Верфь", *(f"H{i}" for i in range(3))]
POSITIONS = [
    "Technician",
    "Technician",
    "Dispatcher",
    "Storekeeper",
    "Inspector",
    "technician",
    "Cook (night), 2",
]
DESCRIPTORS = [
    "Seasonal",
    "Seasonal",
    "Contractor",
    "Day shift",
    "",
    " ",
    "a' -> 'b",
    "x; y\n\t\\z",
    'say "😀"',
    "NULL",
]
SHARES = [
    Decimal(text)
    for text in ("0.01", "0.05", "0.10", "0.10", "0.25", "0.25", "0.33", "0.50", "1.00")
]
INVALID_SHARES = [Decimal(text) for text in ("0.00", "-0.25", "1.01")]
RAW_DEPT_NUMBERS = [
    " 1",
    "01",
    "+2",
    "1.0",
    "",
    "x",
    "1\n",
    "\t1",
    "2147483648",
    "-1",
    "٣",
    "0" * 30 + "2",
]
RAW_SHARES = [
    "0.005",
    "0.004",
    "1.004",
    "1.005",
    "-0.004",
    ".5",
    "1.",
    "1e-1",
    "0,5",
    "",
    " +0.335 ",
    "9999.995",
]
RAW_SHARES += ["9999.994", "9" * 45, "0." + "3" * 50, "0" * 45 + ".25", "0.5\n"]
START_TIME = datetime(2025, 1, 25, tzinfo=UTC)


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.logins = {
            "hq_chief": "Chief",
            **{f"u{i}": name for i, name in enumerate(NAMES[1:25] + SPARE_NAMES[:9])},
        }
        self.heads = {("Quorvel Works", 1): "Chief", ("Quorvel Works", 2): "Chief"}
        for holding in HOLDINGS:
            for dept_no in self.random.sample((1, 2, 3), self.pick((2, 3, 3))):
                self.heads.setdefault((holding, dept_no), self.pick(NAMES[2:9]))
        self.heads.update({("Empty", dept_no): "Nobody" for dept_no in (1, 2, 3)})
        self.stored = {
            self.key(row): row for row in (self.assignment() for _ in range(110))
        }
        self.stored = {
            key: row
            for key, row in self.stored.items()
            if row["fio"] != "Hot" or self.chance(0.2)
        }
        self.known = list(self.stored.values())

    def tables(self) -> dict[str, list]:
        return {
            "employees": [
                (name,) for name in NAMES[:-2] + SPARE_NAMES[:8] + SPARE_NAMES[9:13]
            ],
            "departments": [
                (*key, head, *self.figures()) for key, head in self.heads.items()
            ],
            "employment": list(self.stored.values()),
            "auth_user": list(self.logins.items()),
            "role_members": self.role_members(),
            "audit_log": self.audit_log(),
            "grant_statements": self.grant_statements(),
            "person_requests": self.person_requests(),
            "department_feed": self.department_feed(),
            "employment_feed": self.employment_feed(),
            "write_requests": self.redelivered(self.write_requests()),
            "employment_changes": self.redelivered(self.employment_changes()),
        }

    def pick(self, values):
        return self.random.choice(list(values))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value, probability: float = 0.03):
        return None if self.chance(probability) else value

    def holed(self, row: dict | None) -> dict | None:
        return self.or_null(
            row and {name: self.or_null(value, 0.015) for name, value in row.items()},
            0.02,
        )

    def seqs(self, count: int) -> list[int]:
        base = self.pick((-count, 2**33))
        return sorted(self.random.sample(range(base, base + 3 * count), count))

    def instant(self) -> datetime:
        return START_TIME + timedelta(
            days=self.pick((0, 7, 21, 35, 64, 66)),
            minutes=self.pick((0, 3, 10, 720, 1350)),
        )

    def redelivered(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def login(self) -> str:
        return self.pick([*self.logins, "hr_owner", "svc_sync", "ghost"])

    def login_of_head(self, department: tuple) -> str:
        return next(
            (
                login
                for login, fio in self.logins.items()
                if fio == self.heads.get(department)
            ),
            "ghost",
        )

    def department(self) -> tuple[str, int]:
        return (
            ("Quorvel Works", 1)
            if self.chance(0.33)
            else (self.pick(HOLDINGS), self.pick((1, 2, 3)))
        )

    def figures(self) -> list[Decimal]:
        choices = (
            ("0", "5", "5", "-5", "7.5"),
            ("0", "2000000", "2000000.01", "3100000"),
            ("0", "4", "4.01", "-4.5"),
        )
        return [Decimal(self.pick(values)) for values in choices]

    def assignment(self, department: tuple | None = None) -> dict:
        share = self.pick(INVALID_SHARES if self.chance(0.04) else SHARES)
        fio = "Hot" if self.chance(0.33) else self.pick(NAMES)
        values = (
            fio,
            *(department or self.department()),
            share,
            self.pick(POSITIONS),
            self.pick(DESCRIPTORS),
        )
        return dict(zip(EMPLOYMENT.columns, values))

    def edited(self, row: dict, columns: list[str]) -> dict:
        random_row = self.assignment()
        row = {
            name: random_row[name] if name in columns else value
            for name, value in row.items()
        }
        self.known.append(row)
        return row

    @staticmethod
    def key(row: dict) -> tuple:
        return row["fio"], row["dept_no"], row["position"]

    def role_members(self) -> list[tuple]:
        roles = (
            "role_head",
            "role_head",
            "role_employee",
            "role_employee",
            "role_staffing",
            "role_payroll",
        )
        fixed_members = [
            ("hq_chief", "role_head"),
            ("hq_chief", "role_employee"),
            ("hr_owner", "role_head"),
        ]
        head_members = [(f"u{i}", "role_head") for i in range(1, 7)]
        return (
            fixed_members
            + head_members
            + [(self.login(), self.pick(roles)) for _ in range(70)]
        )

    def grant_statements(self) -> list[tuple]:
        view = "v_employment_head_edit"
        initial_grant_time = START_TIME - timedelta(days=9)
        column_lists = {
            "departments": (
                None,
                [],
                ["wage_fund", None],
                ["dept_name", "dept_no", "head_fio"],
                ["dept_name"],
            ),
            view: (
                None,
                [],
                ["position"],
                ["descriptor", "share", "share"],
                ["fio", None],
            ),
        }
        rows = []
        for seq, name in enumerate(self.pick(column_lists) for _ in range(70)):
            grantee = self.pick(
                (
                    "PUBLIC",
                    "role_head",
                    "role_employee",
                    "role_staffing",
                    "role_payroll",
                    "u2",
                    "u3",
                )
            )
            privilege = self.pick(
                ("select", "insert", "update", "update", "delete", "all")
            )
            effect = self.pick(("grant", "grant", "grant", "revoke", "revoke", "deny"))
            rows.append(
                (
                    seq,
                    self.instant(),
                    effect,
                    grantee,
                    name,
                    privilege,
                    self.pick(column_lists[name]),
                )
            )
        return [
            *rows,
            (100, initial_grant_time, "grant", "hq_chief", view, "all", None),
            (
                101,
                initial_grant_time,
                "grant",
                "role_head",
                "employment",
                "select",
                None,
            ),
        ]

    def audit_log(self) -> list[tuple]:
        diffs = (
            "",
            "share: '0.10' -> '0.25'",
            "descriptor: 'a) b' -> ''",
            "Share: '1' -> '2'",
            "junk",
            "\n",
        )
        templates = (
            "({fio},{dept_no},{position}) ",
            "({fio},1234567890,{position}) ",
            "({fio},007,a) b\n) ",
            "{fio}",
        )
        rows = []
        for audit_id in self.seqs(80):
            change = self.pick(templates[:1] * 5 + templates).format(
                **self.assignment()
            ) + self.pick(diffs)
            rows.append(
                (
                    audit_id,
                    self.login(),
                    self.pick(("update", "delete", "merge")),
                    change,
                    self.instant(),
                )
            )
        return rows

    def person_requests(self) -> list[tuple]:
        def pick_name() -> str | None:
            return self.or_null(
                self.pick(
                    NAMES if self.chance(0.15) else SPARE_NAMES + ["New1", "New2"]
                )
            )

        actions = ("insert", "insert", "rename", "rename", "rename", "delete", "fire")
        logins = ["u1", None, *(f"new{i}" for i in range(14))]
        return [
            (seq, self.pick(actions), pick_name(), pick_name(), self.pick(logins))
            for seq in self.seqs(160)
        ]

    def department_feed(self) -> list[tuple]:
        holdings = HOLDINGS + [f"New{i}" for i in range(22)]
        heads = [*NAMES, "New1"]
        rows = [
            (
                self.pick(holdings),
                self.pick((1, 1, 2, 4)),
                self.pick(heads),
                *self.figures(),
            )
            for _ in range(200)
        ]
        return [
            (seq, *(self.or_null(value, 0.02) for value in row))
            for seq, row in zip(self.seqs(200), rows)
        ]

    def employment_feed(self) -> list[tuple]:
        rows = []
        for seq in self.seqs(300):
            row = {name: str(value) for name, value in self.assignment().items()}
            edge_cases = {
                "dept_no": RAW_DEPT_NUMBERS,
                "share": RAW_SHARES,
                "fio": SPARE_NAMES,
                "dept_name": ["New1", "New2"],
            }
            row.update(
                {
                    name: self.pick(values)
                    for name, values in edge_cases.items()
                    if self.chance(0.14)
                }
            )
            batch_id = 0 if self.chance(0.33) else self.random.randrange(120)
            rows.append(
                (seq, batch_id, *(self.or_null(value, 0.01) for value in row.values()))
            )
        return rows

    def write_requests(self) -> list[tuple]:
        column_lists = (["position"], ["descriptor"], ["position", "descriptor"])
        column_lists += (["share"], ["fio"], ["dept_no"], [], [None])
        requests = []
        for statement_id, row_count in enumerate(
            [self.pick((1, 1, 1, 2, 3, 6)) for _ in range(170)]
        ):
            is_bulk = statement_id in (60, 120)
            department = (
                ("Quorvel Works", 1)
                if is_bulk or self.chance(0.3)
                else self.department()
            )
            current_login = (
                self.login_of_head(department)
                if is_bulk or self.chance(0.9)
                else self.login()
            )
            session_login = (
                current_login if is_bulk or self.chance(0.85) else self.login()
            )
            action = (
                "update"
                if is_bulk
                else self.pick(("insert", "update", "delete") * 6 + ("merge",))
            )
            columns = (
                column_lists[1 if statement_id == 60 else 2]
                if is_bulk
                else self.pick(column_lists)
            )
            requested_on = self.instant()
            for _ in range(45 if is_bulk else row_count):
                dept_rows = [
                    row
                    for row in self.known
                    if (row["dept_name"], row["dept_no"]) == department
                ]
                old = (
                    self.pick(dept_rows)
                    if dept_rows and action != "insert"
                    else self.assignment(department)
                )
                old_key = {
                    name: old[name]
                    for name in ("fio", "dept_name", "dept_no", "position")
                }
                new_row = None if action == "delete" else self.edited(old, columns)
                row_images = (None if action == "insert" else old_key, new_row)
                metadata = (
                    statement_id,
                    requested_on,
                    session_login,
                    current_login,
                    action,
                    columns if action == "update" else None,
                )
                requests.append(
                    (
                        *metadata,
                        *(row_images if is_bulk else map(self.holed, row_images)),
                    )
                )
        for i in self.random.sample(range(len(requests) - 3), 25):
            requests[i], requests[i + 3] = requests[i + 3], requests[i]
        return [
            (seq, *request) for seq, request in zip(self.seqs(len(requests)), requests)
        ]

    def employment_changes(self) -> list[tuple]:
        current_rows, rows = dict(self.stored), []
        for i, seq in enumerate(self.seqs(300)):
            action = self.pick(
                ("insert", "update", "update", "update", "delete", "UPDATE")
            )
            hot_row = next(iter(current_rows.values()))
            old = (
                None
                if action == "insert"
                else hot_row if self.chance(0.33) else self.pick(current_rows.values())
            )
            columns = self.random.sample(EMPLOYMENT.columns, self.pick((0, 1, 1, 2)))
            if old is hot_row:
                action, columns = "update", ["descriptor"]
            new = (
                None
                if action == "delete"
                else self.edited(old or self.assignment(), columns)
            )
            if old and old is not hot_row and self.chance(0.9):
                del current_rows[self.key(old)]
            if new and self.chance(0.95):
                current_rows[self.key(new)] = new
            affected_row = old or new
            username = self.pick(
                (
                    self.login_of_head(
                        (affected_row["dept_name"], affected_row["dept_no"])
                    ),
                )
                * 3
                + (self.login(),)
            )
            event_time = self.instant()
            received_time = event_time + timedelta(
                microseconds=self.pick((-5, 0, 30_000_000, 30_000_001, 10**11))
            )
            txn_id = i // 2 + self.pick((0, 0, 0, 3))
            username = "svc_sync" if i == 9 else username
            rows.append(
                (
                    seq,
                    txn_id,
                    event_time,
                    received_time,
                    username,
                    action,
                    self.holed(old),
                    self.holed(new),
                )
            )
        return rows
