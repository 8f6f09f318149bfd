"""Jobs that insert, rename and delete employees.

Renames and deletes cascade to logins. Foreign keys from assignments and departments are restrictive: an
employee referenced by either cannot be renamed or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.audited import AuditedTransaction, publish_with_history
from tablewarden.operators.changes import as_deletes
from tablewarden.operators.history import apply_changes
from tablewarden.operators.joins import (
    add_lookup_columns,
    broadcast_if_small,
    flag_members,
    join_dimension,
    union_all,
)
from tablewarden.operators.people import prune_tables_to_people, compute_person_stats
from tablewarden.operators.replay import Decision, State, replay
from tablewarden.operators.transactions import Transaction
from tablewarden.personnel import (
    AUTH_USER,
    DEPARTMENT_KEY,
    EMPLOYEES,
    EMPLOYMENT,
    OWNER,
    STAFF_SHARE_LIMIT,
)
from tablewarden.session import checkpoint, checkpoint_and_count
from tablewarden.sources.store import Store, Tables

_IN_USE_EXPR = "n_assignments + n_headed > 0 AS in_use"

# SQL equivalent of ``_apply_person_request`` for requests that share no name with an earlier request.
_INDEPENDENT_REQUEST_SQL = """CASE
    WHEN arrays_overlap(cells, flatten(earlier.cells)) THEN NULL
    WHEN args.action = 'insert' THEN struct(IF(state[cells[0]] IS NULL, 'applied', 'skipped'), NULL)
    WHEN state[cells[0]] IS NULL THEN struct('no_row', NULL)
    WHEN state[get(cells, 1)] IS NOT NULL THEN struct(IF(cells[0] = cells[1], 'skipped', 'name_taken'), NULL)
    WHEN args.in_use THEN struct('in_use', NULL)
    ELSE struct('applied', state[cells[0]].login_name AS col2) END"""


def cascade_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rename employees in bulk and return every employee's current name, ``former_fio`` and ``login_name``.

    Requests are validated against the stored tables, so renames never chain. If eligible requests share an
    old or new name, only the first is applied. Rejected requests go to ``refused_renames`` with a ``reason``.
    """
    store = Store(spark, source)
    requests = (
        store["person_requests"]
        .filter("action = 'rename'")
        .selectExpr("seq", "fio", "new_fio")
    )
    pruned_tables = prune_tables_to_people(store, requests, "fio", "new_fio")
    requests = add_lookup_columns(
        requests,
        compute_person_stats(pruned_tables, directory=True),
        {"fio": "fio"},
        "is_listed",
        _IN_USE_EXPR,
    )
    requests = flag_members(
        requests, pruned_tables["employees"].toDF("new_fio"), "name_taken"
    )
    reason_expr = """CASE WHEN is_listed IS NOT TRUE THEN 'no_row' WHEN in_use THEN 'in_use'
                     WHEN new_fio IS NULL THEN 'invalid' WHEN name_taken THEN 'name_taken' END AS reason"""
    validated, n_renames = _mark_superseded_renames(
        requests.selectExpr("seq", "fio", "new_fio", reason_expr)
    )

    renames = broadcast_if_small(
        validated.filter("reason IS NULL").selectExpr("fio", "new_fio"), n_renames
    )
    employees, logins = (
        store[name].join(renames, "fio", "left") for name in ("employees", "auth_user")
    )
    current_name_expr = "nvl(new_fio, fio) AS fio"
    outputs = {
        "employees": employees.selectExpr(current_name_expr),
        "auth_user": logins.selectExpr("login_name", current_name_expr),
        "refused_renames": validated.filter("reason IS NOT NULL"),
    }
    store.publish(target, replace=outputs)
    employees = employees.join(store["auth_user"], "fio", "left")
    return employees.selectExpr(
        current_name_expr, "IF(new_fio IS NULL, NULL, fio) AS former_fio", "login_name"
    )


def rename_staff_transaction(
    spark: SparkSession, source: str, target: str | None = None, login: str = OWNER
) -> DataFrame:
    """Rename employees, even those with assignments, in one audited transaction and return each request's outcome.

    Deletes the assignments, renames the employees (cascading to their logins), then reinserts the assignments.
    The outcome is ``invalid`` for an unknown employee or a null or existing new name, ``in_use`` for a department head,
    ``refused`` if reinsertion would fail, and ``superseded`` if an earlier eligible request has the same old or new name.
    """
    store = Store(spark, source)
    requests = (
        store["person_requests"]
        .filter("action = 'rename'")
        .selectExpr("seq", "fio", "new_fio")
    )
    name_stats = checkpoint(
        _summarize_name_references(
            prune_tables_to_people(store, requests, "fio", "new_fio")
        )
    )
    requests = flag_members(
        join_dimension(requests, name_stats, ["fio"]),
        name_stats.selectExpr("fio AS new_fio"),
        "name_taken",
    )
    reason_expr = f"""CASE WHEN is_listed IS NOT TRUE OR new_fio IS NULL OR name_taken THEN 'invalid'
                      WHEN is_head THEN 'in_use' WHEN total_share > {STAFF_SHARE_LIMIT} OR has_bad_share THEN 'refused' END"""
    validated, n_renames = _mark_superseded_renames(
        requests.selectExpr("seq", "fio", "new_fio", f"{reason_expr} AS reason")
    )
    renames = validated.filter("reason IS NULL").selectExpr("fio", "new_fio")

    transaction = AuditedTransaction(store, login)
    affected_assignments = join_dimension(
        store["employment"], broadcast_if_small(renames, n_renames), ["fio"], "inner"
    )
    transaction.delete_keys("employment", renames.drop("new_fio"))
    transaction.update_keys("employees", renames, {"fio": "new_fio"})
    transaction.insert(
        "employment",
        affected_assignments.withColumn("fio", F.col("new_fio")),
        waived=["assignment_department"],
    )
    updated_stats = _summarize_name_references(
        prune_tables_to_people(transaction.commit(target), renames, "new_fio")
    )

    metric_columns = ("n_assignments", "total_share", "n_logins")
    report = add_lookup_columns(
        validated,
        updated_stats,
        {"fio": "IF(reason IS NULL, new_fio, NULL)"},
        *metric_columns,
    )
    return report.selectExpr(
        "seq", "fio", "new_fio", "nvl(reason, 'renamed') AS outcome", *metric_columns
    )


def cascade_delete(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested employees and their logins. Return the remaining employees, flagging rejected deletes."""
    store = Store(spark, source)
    candidates = broadcast_if_small(
        *checkpoint_and_count(
            _get_deletion_candidates(store).selectExpr("fio", _IN_USE_EXPR)
        )
    )
    to_delete = candidates.filter("NOT in_use")
    updated_tables = store.publish(
        target, replace=_exclude_people(store, to_delete, "employees", "auth_user")
    )
    remaining = (
        updated_tables["employees"]
        .join(updated_tables["auth_user"], "fio", "left")
        .join(candidates, "fio", "left")
    )
    return remaining.selectExpr(
        "fio", "login_name", "in_use IS NOT NULL AS delete_refused"
    )


def offboarding_batch(
    spark: SparkSession, source: str, target: str | None = None, login: str = OWNER
) -> DataFrame:
    """Delete departing employees with their assignments and logins in one release, rejecting department heads.

    Returns the outcome per employee. All deleted assignments are audited under ``login`` with the same timestamp.
    """
    store = Store(spark, source)
    outcomes = (
        _get_deletion_candidates(store)
        .join(store["auth_user"], "fio", "left")
        .selectExpr(
            "fio",
            "IF(n_headed > 0, 'refused', 'removed') AS outcome",
            "IF(n_headed > 0, 0, n_assignments) AS n_assignments",
            "IF(n_headed > 0, 0.00, total_share) AS share_freed",
            "IF(n_headed > 0, NULL, login_name) AS login_name",
        )
    )
    outcomes, n_candidates = checkpoint_and_count(outcomes)
    to_delete = broadcast_if_small(
        outcomes.filter("outcome = 'removed'").selectExpr("fio"), n_candidates
    )
    delete_changes = as_deletes(
        join_dimension(store["employment"], to_delete, ["fio"], "semi"), EMPLOYMENT
    )
    outputs = _exclude_people(store, to_delete, "employment", "employees", "auth_user")
    publish_with_history(store, target, [delete_changes], login, replace=outputs)
    return outcomes


def close_empty_departments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """In one transaction, delete departments with no assignments, then any of their heads left unreferenced.

    Returns the deleted departments. ``head_removed`` is true if the head and their login were also deleted.
    """
    store = Store(spark, source)
    key_columns = list(DEPARTMENT_KEY)
    staffed_keys = store["employment"].selectExpr(*key_columns).distinct()
    empty_departments = checkpoint(
        store["departments"]
        .join(staffed_keys, key_columns, "anti")
        .selectExpr(*key_columns, "head_fio")
    )
    closures_per_head = empty_departments.groupBy(F.expr("head_fio AS fio")).agg(
        F.expr("count(*) AS n_headed")
    )
    heads_to_delete = (
        compute_person_stats(store)
        .filter("n_assignments = 0")
        .join(closures_per_head, ["fio", "n_headed"], "semi")
    )
    heads_to_delete = checkpoint(heads_to_delete.selectExpr("fio"))

    transaction = Transaction(store)
    transaction.delete_keys("departments", empty_departments.selectExpr(*key_columns))
    transaction.delete_keys("employees", heads_to_delete)
    transaction.commit(target)
    return flag_members(
        empty_departments, heads_to_delete.toDF("head_fio"), "head_removed"
    )


def person_requests_replay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay employee inserts, renames and deletes sequentially and return each request's verdict.

    Each request sees earlier changes, so freed names can be reused and ``affected_login`` is tracked across renames.
    """
    store = Store(spark, source)
    pruned_tables = prune_tables_to_people(
        store, store["person_requests"], "fio", "new_fio"
    )
    requests = flag_members(
        store["person_requests"],
        compute_person_stats(pruned_tables).selectExpr("fio"),
        "in_use",
    )
    employee_logins = pruned_tables["employees"].join(store["auth_user"], "fio", "left")
    initial_state = employee_logins.selectExpr(
        "fio AS cell", "struct(login_name) AS value"
    )
    steps = requests.selectExpr(
        "seq",
        "action",
        "fio",
        "new_fio",
        """CASE WHEN fio IS NULL THEN NULL
                WHEN action IN ('insert', 'delete') THEN array(fio)
                WHEN action = 'rename' AND new_fio IS NOT NULL THEN array(fio, new_fio) END AS cells""",
        "struct(action, in_use) AS args",
    )
    outcome_schema = "verdict string, affected_login string"
    replayed = replay(
        steps,
        initial_state,
        _apply_person_request,
        outcome_schema,
        shortcut=_INDEPENDENT_REQUEST_SQL,
    )

    applied = replayed.filter("verdict = 'applied'")
    person_changes = applied.selectExpr(
        "seq",
        "struct(fio) AS old_row",
        "struct(CASE action WHEN 'insert' THEN fio WHEN 'rename' THEN new_fio END AS fio) AS new_row",
    )
    login_changes = applied.selectExpr(
        "seq",
        "struct(affected_login AS login_name, fio) AS old_row",
        "IF(action = 'rename', struct(affected_login AS login_name, new_fio AS fio), NULL) AS new_row",
    )
    outputs = {
        "employees": apply_changes(store["employees"], person_changes, EMPLOYEES),
        "auth_user": apply_changes(store["auth_user"], login_changes, AUTH_USER),
    }
    store.publish(target, replace=outputs)
    return replayed.selectExpr(
        "seq", "nvl(verdict, 'invalid') AS verdict", "affected_login"
    )


def _apply_person_request(
    request: dict[str, Any], names: Sequence[str], holders: State
) -> Decision:
    name, new_name = names[0], names[-1]
    person = holders[name]
    if request["action"] == "insert":
        return (
            (("skipped", None), {})
            if person
            else (("applied", None), {name: {"login_name": None}})
        )
    if not person:
        return ("no_row", None), {}
    if request["action"] == "rename" and holders[new_name]:
        return ("skipped" if new_name == name else "name_taken", None), {}
    if request["in_use"]:
        return ("in_use", None), {}
    return ("applied", person["login_name"]), {new_name: person, name: None}


def _mark_superseded_renames(requests: DataFrame) -> tuple[DataFrame, int]:
    """Mark eligible requests as ``superseded`` if an earlier eligible request has the same old or new name.

    A request is eligible if its ``reason`` is null. Returns all requests and the number still eligible.
    """
    requests = result = checkpoint(requests)
    for column in ("fio", "new_fio"):
        first_seqs = (
            requests.filter("reason IS NULL")
            .groupBy(column)
            .agg(F.expr(f"min(seq) AS first_of_{column}"))
        )
        result = join_dimension(result, first_seqs, [column])
    superseded_expr = (
        "IF(seq = first_of_fio AND seq = first_of_new_fio, NULL, 'superseded')"
    )
    result = result.selectExpr(
        "seq", "fio", "new_fio", f"nvl(reason, {superseded_expr}) AS reason"
    )
    return checkpoint_and_count(result, "count_if(reason IS NULL)")


def _summarize_name_references(tables: Tables) -> DataFrame:
    """Aggregate the four core tables into one row of flags, counts and total share per ``fio``."""
    references = [
        tables["employees"].selectExpr("fio", "true AS is_listed"),
        tables["departments"].selectExpr("head_fio AS fio", "true AS is_head"),
        tables["employment"].selectExpr("fio", "share"),
        tables["auth_user"],
    ]
    return (
        union_all(references)
        .groupBy("fio")
        .agg(
            F.expr("bool_or(is_listed) AS is_listed"),
            F.expr("bool_or(is_head) AS is_head"),
            F.expr(
                f"NOT bool_and({EMPLOYMENT.checks['share_range']}) AS has_bad_share"
            ),
            F.expr("count(share) AS n_assignments"),
            F.expr("nvl(sum(share), 0.00) AS total_share"),
            F.expr("count(login_name) AS n_logins"),
        )
    )


def _get_deletion_candidates(store: Store) -> DataFrame:
    delete_requests = (
        store["person_requests"].filter("action = 'delete'").selectExpr("fio")
    )
    employee_stats = compute_person_stats(
        prune_tables_to_people(store, delete_requests, "fio"), directory=True
    ).filter("is_listed")
    return employee_stats.join(delete_requests.distinct(), "fio", "semi")


def _exclude_people(
    store: Store, people: DataFrame, *names: str
) -> dict[str, DataFrame]:
    return {
        name: join_dimension(store[name], people, ["fio"], "anti").selectExpr(
            *store[name].columns
        )
        for name in names
    }
