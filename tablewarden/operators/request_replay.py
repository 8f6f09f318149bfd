"""Apply write requests to the department heads' view in order, so each sees the effects of earlier ones.

Checks that do not depend on earlier requests (identity, ownership and malformed values) are resolved with joins.
The sequential replay only checks row existence, key uniqueness and the share limit. No verdict depends on the
text of a note (the ``descriptor`` column), so notes are replaced with references during the replay.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.keys import key_text
from tablewarden.functions.predicates import all_not_null_sql
from tablewarden.operators.changes import deduplicate_by_seq, image
from tablewarden.operators.joins import add_lookup_columns, union_all
from tablewarden.operators.people import compute_person_stats
from tablewarden.operators.replay import Decision, State, replay
from tablewarden.operators.sieve import KeyPrefilter
from tablewarden.operators.writable_view import with_department_head, with_person
from tablewarden.personnel import (
    EMPLOYMENT,
    STAFF_SHARE_LIMIT,
    WRITE_REQUESTS,
    WRITE_PRIVILEGES,
)
from tablewarden.session import checkpoint
from tablewarden.sources.store import Tables

# Adds ``allowed`` to requests, based on their ``current_login``, ``requested_on``, ``action`` and ``set_columns``.
PermissionCheck = Callable[[DataFrame], DataFrame]

OUTCOME_SCHEMA = (
    f"verdict string, old_image {EMPLOYMENT.row_type}, new_image {EMPLOYMENT.row_type}"
)

_REJECTION_REASON_SQL = """CASE
    WHEN session_person IS NULL THEN 'unknown_user'
    WHEN NOT session_person <=> written_head THEN 'foreign_department' END"""

_EARLY_VERDICT_SQL = f"""CASE
    WHEN NOT allowed OR action NOT IN {WRITE_PRIVILEGES} THEN 'denied'
    WHEN action = 'insert' AND new_row.fio IS NULL
        THEN nvl(refusal, IF(new_row.share > {STAFF_SHARE_LIMIT}, 'over_cap', 'constraint'))
    WHEN action = 'insert' THEN refusal
    WHEN old_key.fio IS NULL OR NOT is_shown THEN 'no_row' END"""

_IS_MALFORMED_SQL = f"""IF(action = 'insert',
    NOT ({all_not_null_sql(f"new_row.{c}" for c in EMPLOYMENT.columns)} AND new_row.share > 0 AND new_row.share <= 1),
    sets_position AND new_row.position IS NULL OR sets_descriptor AND new_row.descriptor IS NULL)"""

_WRITTEN_ROW_SQL = """IF(action = 'insert', new_row, struct(
    old_key.fio, old_key.dept_name, old_key.dept_no, NULL AS share,
    IF(action = 'update' AND sets_position, new_row.position, old_key.position) AS position,
    IF(sets_descriptor, new_row.descriptor, NULL) AS descriptor))"""


def prevalidate_requests(
    requests: DataFrame, tables: Tables, check_permissions: PermissionCheck
) -> DataFrame:
    """Deduplicate requests and run the order-independent checks. Requires ``sets_position`` and ``sets_descriptor``.

    Adds ``settled``, a verdict that does not depend on the employment rows; ``refusal``, the verdict if the target
    row exists; ``malformed``; and ``written``, the row to store, where null means the value is unchanged.
    """
    return (
        deduplicate_by_seq(requests)
        .join(
            deduplicate_by_seq(
                _resolve_permissions(requests, tables, check_permissions)
            ),
            "seq",
        )
        .selectExpr(
            *WRITE_REQUESTS.columns,
            f"{_EARLY_VERDICT_SQL} AS settled",
            "refusal",
            f"{_IS_MALFORMED_SQL} AS malformed",
            f"{_WRITTEN_ROW_SQL} AS written",
        )
    )


def _resolve_permissions(
    requests: DataFrame, tables: Tables, check_permissions: PermissionCheck
) -> DataFrame:
    """Return ``(seq, allowed, is_shown, refusal)``. Row images are pruned first because each lookup shuffles."""
    department_exprs = (
        f"struct({name}.dept_name, {name}.dept_no) AS {name}"
        for name in ("old_key", "new_row")
    )
    callers = check_permissions(
        requests.selectExpr("* EXCEPT (old_key, new_row)", *department_exprs)
    )
    callers = with_department_head(
        with_person(callers, tables, "current"), tables, "old_key"
    )
    callers = callers.selectExpr(
        "*", "(old_key_head = current_person) IS TRUE AS is_shown"
    )
    callers = with_department_head(callers, tables, "new_row")
    callers = callers.selectExpr(
        "*", "IF(action = 'delete', old_key_head, new_row_head) AS written_head"
    )
    return with_person(callers, tables, "session").selectExpr(
        "seq", "allowed", "is_shown", f"{_REJECTION_REASON_SQL} AS refusal"
    )


def replay_requests(screened: DataFrame, tables: Tables) -> DataFrame:
    """Apply prevalidated requests in order. Adds ``verdict`` and, for applied requests, the old and new row images."""
    return run_with_note_references(replay_by_person, screened, tables)


def replay_by_person(screened: DataFrame, tables: Tables) -> DataFrame:
    """Replay requests grouped by person. Unlike ``replay_requests``, this uses the note values as given."""
    has_dependency_sql = """exists(earlier, other -> arrays_overlap(slice(other.cells, 2, 2), cells)
                                        OR args.action = 'insert' AND other.args.action <> 'update')"""
    fast_path_sql = f"IF({has_dependency_sql}, NULL, {apply_independent_request_sql('args', 'cells')})"
    results = replay(
        to_replay_steps(screened),
        build_initial_state(tables),
        apply_request,
        OUTCOME_SCHEMA,
        "cells[0]",
        fast_path_sql,
    )
    return with_final_verdict(results)


def run_with_note_references(
    replay_func: Callable[[DataFrame, Tables], DataFrame],
    screened: DataFrame,
    tables: Tables,
) -> DataFrame:
    """Call ``replay_func`` with each note replaced by its row key or ``seq``, then restore the notes in the row images."""
    stored_ref_sql = key_text(*EMPLOYMENT.key)
    request_ref_sql = "IF(written.descriptor IS NULL, NULL, string(seq))"
    results = replay_func(
        screened.withColumn(
            "written", F.col("written").withField("descriptor", F.expr(request_ref_sql))
        ),
        ChainMap(
            {
                "employment": tables["employment"].withColumn(
                    "descriptor", F.expr(stored_ref_sql)
                )
            },
            tables,
        ),
    )
    applied = results.filter("verdict = 'applied'")
    notes = tables["employment"].selectExpr(f"{stored_ref_sql} AS holder", "descriptor")
    notes = notes.union(applied.selectExpr("string(seq)", "new_row.descriptor"))
    inserts = applied.filter("old_image IS NULL")
    modifications = applied.filter("old_image IS NOT NULL")
    prefilter = KeyPrefilter(
        modifications.selectExpr("old_image.descriptor AS holder"),
        modifications.count(),
    )
    modifications = add_lookup_columns(
        modifications,
        prefilter.passed(notes),
        {"holder": "old_image.descriptor"},
        "descriptor AS _note",
    )
    # The new image uses either the request's note or the old note, so it needs no lookup of its own.
    note_exprs = {
        "old_image": "_note",
        "new_image": "IF(new_image.descriptor = string(seq), new_row.descriptor, _note)",
    }
    images = {
        name: F.col(name).withField("descriptor", F.expr(note_sql))
        for name, note_sql in note_exprs.items()
    }
    applied = union_all([modifications, inserts]).withColumns(images).drop("_note")
    return checkpoint(applied).unionByName(results.filter("verdict <> 'applied'"))


def to_replay_steps(screened: DataFrame) -> DataFrame:
    """Build replay steps. Each request without a verdict gets three state cells: the person, old key and new key."""
    old_position = "IF(action = 'insert', written.position, old_key.position)"
    key_exprs = (
        key_text("written.fio", "written.dept_no", position)
        for position in (old_position, "written.position")
    )
    return screened.selectExpr(
        *WRITE_REQUESTS.columns,
        "settled",
        f"IF(settled IS NULL, array({key_text('written.fio')}, {', '.join(key_exprs)}), NULL) AS cells",
        "struct(action, refusal, malformed, written) AS args",
    )


def build_initial_state(tables: Tables) -> DataFrame:
    """Build the replay state: ``row`` per employment key, and ``spare`` (remaining share) and ``is_listed`` per person."""
    person_cells = compute_person_stats(tables, directory=True).selectExpr(
        f"{key_text('fio')} AS cell", "share_limit - total_share AS spare", "is_listed"
    )
    row_cells = tables["employment"].selectExpr(
        f"{key_text(*EMPLOYMENT.key)} AS cell", f"{image(EMPLOYMENT)} AS row"
    )
    return union_all([person_cells, row_cells]).selectExpr(
        "cell", "struct(spare, is_listed, row) AS value"
    )


def apply_independent_request_sql(request: str, cells: str) -> str:
    """Return the SQL equivalent of ``apply_request`` for a request that does not depend on earlier ones."""
    person = f"state[{cells}[0]]"
    old_row = f"state[{cells}[1]].row"
    key_exists = f"state[{cells}[2]] IS NOT NULL"
    written = f"{request}.written"
    action = f"{request}.action"
    verdict = f"""CASE
        WHEN {action} = 'insert' AND nvl({written}.share, 0) > nvl({person}.spare, {STAFF_SHARE_LIMIT}) THEN 'over_cap'
        WHEN {action} = 'insert'
            THEN IF({request}.malformed OR {person}.is_listed IS NOT TRUE OR {key_exists}, 'constraint', 'applied')
        WHEN ({old_row}.dept_name = {written}.dept_name) IS NOT TRUE THEN 'no_row'
        WHEN {request}.refusal IS NOT NULL THEN {request}.refusal
        WHEN {action} = 'update' AND ({request}.malformed OR {cells}[1] <> {cells}[2] AND {key_exists}) THEN 'constraint'
        ELSE 'applied' END"""
    merged_fields = ", ".join(
        f"nvl({written}.{column}, {old_row}.{column}) AS {column}"
        for column in EMPLOYMENT.columns
    )
    new_row = f"IF({verdict} = 'applied' AND {action} <> 'delete', struct({merged_fields}), NULL)"
    return f"struct({verdict}, IF({verdict} = 'applied', {old_row}, NULL), {new_row})"


def apply_request(
    request: dict[str, Any], cells: Sequence[str], state: State
) -> Decision:
    person_key, old_key, new_key = cells
    written = request["written"]
    person = state[person_key] or {"spare": STAFF_SHARE_LIMIT, "is_listed": False}
    if request["action"] == "insert":
        remaining_share = person["spare"] - (written["share"] or 0)
        if remaining_share < 0:
            return reject_request("over_cap")
        if request["malformed"] or not person["is_listed"] or state[new_key]:
            return reject_request("constraint")
        return ("applied", None, written), {
            new_key: {"row": written},
            person_key: {**person, "spare": remaining_share},
        }

    old_row = state[old_key] and state[old_key]["row"]
    if not old_row or old_row["dept_name"] != written["dept_name"]:
        return reject_request("no_row")
    if request["refusal"]:
        return reject_request(request["refusal"])
    if request["action"] == "delete":
        return ("applied", old_row, None), {
            old_key: None,
            person_key: {**person, "spare": person["spare"] + old_row["share"]},
        }
    if request["malformed"] or (new_key != old_key and state[new_key]):
        return reject_request("constraint")
    new_row = {
        column: old_row[column] if value is None else value
        for column, value in written.items()
    }
    return ("applied", old_row, new_row), {old_key: None, new_key: {"row": new_row}}


def reject_request(verdict: str) -> Decision:
    return (verdict, None, None), {}


def with_final_verdict(results: DataFrame) -> DataFrame:
    return results.selectExpr(
        "* EXCEPT (settled, verdict)", "nvl(settled, verdict) AS verdict"
    )


def get_applied_changes(
    results: DataFrame, order: str = "seq", transaction: str = "seq"
) -> DataFrame:
    """Return the change set of applied requests, with the audit columns ``txn_id``, ``username`` and ``changed_on``."""
    return results.filter("verdict = 'applied'").selectExpr(
        f"{transaction} AS txn_id",
        f"{order} AS seq",
        "session_login AS username",
        "requested_on AS changed_on",
        "action",
        "old_image AS old_row",
        "new_image AS new_row",
    )
