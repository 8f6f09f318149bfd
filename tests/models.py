"""Simple row-by-row reference implementations of the order-dependent jobs, sharing no code with those jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

EMPLOYMENT_COLUMNS = ("fio", "dept_name", "dept_no", "share", "position", "descriptor")


def deduplicate_and_sort_by_seq(rows: list[dict]) -> list[dict]:
    return [row for _, row in sorted({row["seq"]: row for row in rows}.items())]


def get_assignment_key(row: dict) -> tuple:
    return row["fio"], row["dept_no"], row["position"]


def get_department_key(row: dict) -> tuple:
    return row["dept_name"], row["dept_no"]


def parse_upload(raw_row: dict) -> dict | None:
    """Parse an uploaded row into an assignment. Return None if a value is missing, malformed or out of range."""
    if any(raw_row[name] is None for name in EMPLOYMENT_COLUMNS):
        return None
    dept_no = raw_row["dept_no"].strip(" ")
    share = raw_row["share"].strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", dept_no) or not re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?", share
    ):
        return None
    share = Decimal(share).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    if not (-(2**31) <= int(dept_no) < 2**31 and 0 < share <= 1):
        return None
    return {
        **{name: raw_row[name] for name in EMPLOYMENT_COLUMNS},
        "dept_no": int(dept_no),
        "share": share,
    }


def format_audit_line(action: str, old: dict | None, new: dict | None) -> str:
    def format_value(row: dict | None, name: str) -> str:
        return "" if row is None else str(row[name])

    key = ",".join(map(str, get_assignment_key(new if action == "insert" else old)))
    changed_cols = [
        name
        for name in sorted(EMPLOYMENT_COLUMNS)
        if (old or {}).get(name) != (new or {}).get(name)
    ]
    return f"({key}) " + "; ".join(
        f"{name}: '{format_value(old, name)}' -> '{format_value(new, name)}'"
        for name in changed_cols
    )


class ReferenceDatabase:
    """In-memory model of the store. Each job method applies one job to it and returns that job's result rows."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        self.people = {row["fio"] for row in tables["employees"]}
        self.departments = {
            get_department_key(row): row for row in tables["departments"]
        }
        self.jobs = {get_assignment_key(row): row for row in tables["employment"]}
        self.logins = {row["login_name"]: row["fio"] for row in tables["auth_user"]}
        self.roles = {
            (row["login_name"], row["role_name"]) for row in tables["role_members"]
        }
        self.audit: list[tuple] = []

    def rows(self, table_name: str) -> list[tuple]:
        return {
            "employees": [(fio,) for fio in self.people],
            "departments": [tuple(row.values()) for row in self.departments.values()],
            "employment": [
                tuple(row[name] for name in EMPLOYMENT_COLUMNS)
                for row in self.jobs.values()
            ],
            "auth_user": list(self.logins.items()),
        }[table_name]

    def total(self, fio: str | None) -> Decimal:
        return sum(row["share"] for row in self.jobs.values() if row["fio"] == fio)

    def cap(self, fio: str | None) -> Decimal:
        return Decimal(
            "1.00"
            if any(row["head_fio"] == fio for row in self.departments.values())
            else "1.50"
        )

    def heads(self, login: str, row: dict) -> bool:
        department = self.departments.get(get_department_key(row))
        return department is not None and department["head_fio"] == self.logins.get(
            login
        )

    def has_parents(self, row: dict) -> bool:
        return row["fio"] in self.people and get_department_key(row) in self.departments

    def insert_logins(self) -> list[tuple]:
        outcomes = []
        for row in deduplicate_and_sort_by_seq(self.tables["person_requests"]):
            login, fio = row["login_name"], row["fio"]
            if row["action"] != "insert" or login is None:
                continue
            if fio is None:
                outcome = "null_fio"
            elif login in self.logins:
                outcome = "skipped"
            elif fio in self.logins.values():
                outcome = "fio_taken"
            else:
                outcome, self.logins[login] = "inserted", fio
            outcomes.append((row["seq"], login, fio, outcome))
        return outcomes

    def insert_people(self) -> dict[int, str]:
        outcomes = {}
        for row in deduplicate_and_sort_by_seq(self.tables["person_requests"]):
            if row["action"] == "insert" and row["fio"] is None:
                outcomes[row["seq"]] = "invalid"
            elif row["action"] == "insert":
                outcomes[row["seq"]] = (
                    "skipped" if row["fio"] in self.people else "inserted"
                )
                self.people.add(row["fio"])
        return outcomes

    def insert_departments(self) -> dict[int, str]:
        outcomes = {}
        for row in map(
            dict, deduplicate_and_sort_by_seq(self.tables["department_feed"])
        ):
            seq = row.pop("seq")
            dept_head_keys = {
                (dept["dept_no"], dept["head_fio"])
                for dept in self.departments.values()
            }
            if None in row.values():
                outcomes[seq] = "invalid"
            elif (
                get_department_key(row) in self.departments
                or (row["dept_no"], row["head_fio"]) in dept_head_keys
            ):
                outcomes[seq] = "skipped"
            elif row["head_fio"] not in self.people:
                outcomes[seq] = "orphan"
            else:
                outcomes[seq], self.departments[get_department_key(row)] = (
                    "inserted",
                    row,
                )
        return outcomes

    def insert_assignments(self) -> dict[int, str]:
        outcomes = {}
        for raw_row in deduplicate_and_sort_by_seq(self.tables["employment_feed"]):
            row = parse_upload(raw_row)
            if row is None:
                outcomes[raw_row["seq"]] = "invalid"
            elif get_assignment_key(row) in self.jobs:
                outcomes[raw_row["seq"]] = "skipped"
            elif not self.has_parents(row):
                outcomes[raw_row["seq"]] = "orphan"
            else:
                outcomes[raw_row["seq"]], self.jobs[get_assignment_key(row)] = (
                    "inserted",
                    row,
                )
        return outcomes

    def load_under_cap(self) -> list[tuple]:
        outcomes = []
        for raw_row in deduplicate_and_sort_by_seq(self.tables["employment_feed"]):
            row = parse_upload(raw_row)
            if row is None or not self.has_parents(row):
                continue
            total_share = self.total(row["fio"]) + row["share"]
            if total_share > self.cap(row["fio"]):
                outcome = "over_cap"
            elif get_assignment_key(row) in self.jobs:
                outcome = "skipped"
            else:
                outcome, self.jobs[get_assignment_key(row)] = "inserted", row
            outcomes.append((raw_row["seq"], row["fio"], total_share, outcome))
        return outcomes

    def replay_person_requests(self) -> list[tuple]:
        referenced_fios = {fio for fio, _, _ in self.jobs} | {
            row["head_fio"] for row in self.departments.values()
        }
        login_by_fio = {
            fio: login for login, fio in self.logins.items() if fio in self.people
        }
        outcomes = []
        for row in deduplicate_and_sort_by_seq(self.tables["person_requests"]):
            action, fio, new_fio, login = (
                row["action"],
                row["fio"],
                row["new_fio"],
                None,
            )
            if (
                fio is None
                or action not in ("insert", "rename", "delete")
                or (action == "rename" and new_fio is None)
            ):
                outcome = "invalid"
            elif action == "insert":
                outcome = "skipped" if fio in self.people else "applied"
                self.people.add(fio)
            elif fio not in self.people:
                outcome = "no_row"
            elif action == "rename" and new_fio == fio:
                outcome = "skipped"
            elif action == "rename" and new_fio in self.people:
                outcome = "name_taken"
            elif fio in referenced_fios:
                outcome = "in_use"
            else:
                outcome, login = "applied", login_by_fio.pop(fio, None)
                self.people.remove(fio)
                self.logins.pop(login, None)
                if action == "rename":
                    self.people.add(new_fio)
                if action == "rename" and login is not None:
                    login_by_fio[new_fio], self.logins[login] = login, new_fio
            outcomes.append((row["seq"], outcome, login))
        return outcomes

    def write_through_view(
        self, request: dict, set_columns=("position", "descriptor")
    ) -> str:
        action = request["action"]
        session_login = request["session_login"]
        old_key, new = (
            request[image] or dict.fromkeys(EMPLOYMENT_COLUMNS)
            for image in ("old_key", "new_row")
        )
        old = None if action == "insert" else self.jobs.get(get_assignment_key(old_key))
        is_visible = (
            old
            and old["dept_name"] == old_key["dept_name"]
            and self.heads(request["current_login"], old)
        )
        if action != "insert" and not is_visible:
            return "no_row"
        if session_login not in self.logins:
            return "unknown_user"
        if not self.heads(session_login, old if action == "delete" else new):
            return "foreign_department"
        if action == "insert" and self.total(new["fio"]) + (
            new["share"] or 0
        ) > self.cap(new["fio"]):
            return "over_cap"
        if action != "insert":
            new = (
                {**old, **{name: new[name] for name in set_columns}}
                if action == "update"
                else None
            )
        if new and (
            None in new.values()
            or self.jobs.get(get_assignment_key(new), old) is not old
        ):
            return "constraint"
        if action == "insert" and not (
            0 < new["share"] <= 1 and new["fio"] in self.people
        ):
            return "constraint"
        if old:
            del self.jobs[get_assignment_key(old)]
        if new:
            self.jobs[get_assignment_key(new)] = new
        self.audit.append(
            (
                session_login,
                action,
                format_audit_line(action, old, new),
                request["requested_on"],
            )
        )
        return "applied"

    def replay_view_requests(self) -> list[tuple]:
        outcomes = []
        for row in deduplicate_and_sort_by_seq(self.tables["write_requests"]):
            is_valid_action = row["action"] in ("insert", "update", "delete")
            is_allowed = (
                is_valid_action and (row["current_login"], "role_head") in self.roles
            )
            outcomes.append(
                (row["seq"], self.write_through_view(row) if is_allowed else "denied")
            )
        return outcomes

    def is_granted(self, request: dict) -> bool:
        login = request["current_login"]
        action = request["action"]
        grants = defaultdict(set)
        for row in deduplicate_and_sort_by_seq(self.tables["grant_statements"]):
            matches_grantee = (
                row["grantee"] in (login, "PUBLIC")
                or (login, row["grantee"]) in self.roles
            )
            matches_privilege = row["object_name"] == "v_employment_head_edit" and row[
                "privilege"
            ] in (action, "all")
            if not (
                matches_grantee
                and matches_privilege
                and row["issued_on"] <= request["requested_on"]
            ):
                continue
            columns = (
                {"*"}
                if row["column_names"] is None
                else set(row["column_names"]) - {None}
            )
            if row["effect"] == "grant":
                grants[row["grantee"]] |= columns
            elif row["effect"] == "revoke":
                grants[row["grantee"]] = (
                    set() if "*" in columns else grants[row["grantee"]] - columns
                )
        granted_cols = set().union(*grants.values())
        requested_cols = set(request["set_columns"] or ())
        has_column_grants = (
            action == "update"
            and bool(requested_cols)
            and requested_cols <= granted_cols
        )
        return action in ("insert", "update", "delete") and (
            "*" in granted_cols or has_column_grants
        )

    def replay_statements(self) -> list[tuple]:
        statements, results = defaultdict(list), []
        for row in deduplicate_and_sort_by_seq(self.tables["write_requests"]):
            statements[row["statement_id"]].append(row)
        for statement_id, rows in statements.items():
            savepoint, outcomes = (dict(self.jobs), list(self.audit)), {}
            for row in rows:
                set_columns = {"position", "descriptor"}.intersection(
                    row["set_columns"] or ()
                )
                outcomes[row["seq"]] = (
                    self.write_through_view(row, set_columns)
                    if self.is_granted(row)
                    else "denied"
                )
            failures = [
                item
                for item in outcomes.items()
                if item[1] not in ("applied", "no_row")
            ]
            if failures:
                self.jobs, self.audit = savepoint
                result = (
                    0,
                    "denied" if "denied" in outcomes.values() else "rolled_back",
                    *failures[0],
                )
            else:
                result = (
                    list(outcomes.values()).count("applied"),
                    "committed",
                    None,
                    None,
                )
            results.append(
                (
                    statement_id,
                    rows[0]["seq"],
                    rows[0]["session_login"],
                    len(rows),
                    *result,
                )
            )
        return results

    def tainted_transactions(self, login: str) -> list[tuple]:
        prior_txns_by_key = defaultdict(set)
        dependencies = defaultdict(set)
        change_counts = defaultdict(int)
        hops = {}
        for change in deduplicate_and_sort_by_seq(self.tables["employment_changes"]):
            txn_id = change["txn_id"]
            change_counts[txn_id] += 1
            if change["username"] == login:
                hops[txn_id] = 0
            for key in {
                get_assignment_key(image)
                for image in (change["old_row"], change["new_row"])
                if image
            }:
                if None not in key:
                    dependencies[txn_id] |= prior_txns_by_key[key]
                    prior_txns_by_key[key].add(txn_id)
        while frontier := [
            t
            for t, upstream in dependencies.items()
            if t not in hops and upstream & hops.keys()
        ]:
            hops.update(dict.fromkeys(frontier, max(hops.values()) + 1))
        return [
            (txn_id, distance, change_counts[txn_id])
            for txn_id, distance in hops.items()
        ]

    def run_workload(self, num_runs: int, num_contractors: int) -> list[tuple]:
        results = []
        for run_no in range(1, num_runs + 1):
            visible_rows = [
                row for row in self.jobs.values() if self.heads("hq_chief", row)
            ]
            to_update = [
                row
                for row in visible_rows
                if (row["dept_no"], row["position"]) == (1, "Technician")
            ]
            self.jobs.update(
                {
                    get_assignment_key(row): {**row, "descriptor": "Updated"}
                    for row in to_update
                }
            )

            names = [f"Temp_{i}" for i in range(1, num_contractors + 1)]
            contractor_jobs = {
                (name, 1, "Technician"): {"descriptor": "Contractor"} for name in names
            }
            jobs = {
                key: row
                for key, row in (contractor_jobs | self.jobs).items()
                if row["descriptor"] != "Contractor"
            }
            fios_to_delete = {
                fio
                for fio in self.people.union(names)
                if fio.startswith("Temp") and len(fio) > 4
            }
            referenced_fios = {fio for fio, _, _ in jobs} | {
                row["head_fio"] for row in self.departments.values()
            }
            if (
                "Quorvel Works",
                1,
            ) in self.departments and not fios_to_delete & referenced_fios:
                self.jobs, self.people = jobs, self.people - fios_to_delete
            positions = {row["position"] for row in visible_rows}
            results.append(
                (
                    run_no,
                    len(visible_rows),
                    len(positions),
                    len(to_update),
                    len(self.people),
                    len(self.jobs),
                )
            )
        return results
