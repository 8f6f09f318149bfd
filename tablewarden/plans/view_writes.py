"""Per-statement validation and sequential replay of write requests sent through the department heads' view.

Applied requests are always audited. With ``archive`` set, they are also appended to the change feed with their own
login and timestamp, so the history jobs can restore the table to any point between requests.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import ConstraintViolation, PermissionDenied
from tablewarden.functions.images import format_change_text
from tablewarden.functions.predicates import all_not_null_sql
from tablewarden.operators import writable_view as view
from tablewarden.operators.audited import AuditedTransaction, publish_audited
from tablewarden.operators.changes import Assignments, as_deletes, deduplicate_by_seq
from tablewarden.operators.history import apply_changes
from tablewarden.operators.joins import (
    first_per_key,
    flag_members,
    join_dimension,
    union_all,
)
from tablewarden.operators.ordered import with_ordered_windows
from tablewarden.operators.people import (
    prune_tables_to_people,
    compute_person_stats,
    with_workload,
)
from tablewarden.operators.privileges import with_permission
from tablewarden.operators.request_replay import (
    get_applied_changes,
    replay_requests,
    prevalidate_requests,
)
from tablewarden.operators.sieve import KeyPrefilter, anti_join_keys
from tablewarden.operators.statement_replay import (
    NON_ERROR_VERDICTS,
    get_committed_changes,
    replay_statements,
)
from tablewarden.operators.view_statement import update_through_view
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    CHIEF_LOGIN,
    DEPARTMENT_KEY,
    EMPLOYMENT,
    HEAD_EDITABLE_COLUMNS,
    HEAD_ROLE,
    WRITABLE_VIEW,
)
from tablewarden.session import checkpoint, checkpoint_and_count
from tablewarden.sources.store import Store, Tables

log = logging.getLogger(__name__)

PROMOTION_UPDATES = {
    "position": "'Senior technician'",
    "descriptor": "descriptor || ' (promoted)'",
}

_STATEMENT_ROW_KEY = ("statement_id", *ASSIGNMENT_KEY)


def view_statement_commit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    session_login: str = CHIEF_LOGIN,
    current_login: str | None = None,
    condition: Column | str = "position = 'Technician'",
    assignments: Assignments = PROMOTION_UPDATES,
) -> DataFrame:
    """Run one update through the view as ``session_login``, optionally impersonating ``current_login``.

    The updated table, audit entries and change records are published in one release. Returns the updated assignments
    with their audit entries. A rejected statement publishes nothing, returns no rows and logs the reason.
    """
    transaction = AuditedTransaction(Store(spark, source), session_login)
    try:
        update_through_view(
            transaction, current_login or session_login, condition, assignments
        )
        transaction.commit(target)
        changes = transaction.touched("employment")
    except (ConstraintViolation, PermissionDenied) as error:
        log.warning("statement refused: %s", error)
        changes = transaction.touched("employment").limit(0)
    change_text = format_change_text(ASSIGNMENT_KEY, sorted(EMPLOYMENT.columns))
    return changes.select(
        "new_row.*", F.lit(session_login).alias("username"), change_text.alias("change")
    )


def view_update(spark: SparkSession, source: str) -> DataFrame:
    """Validate each update statement independently against the stored table and report whether it would be accepted.

    ``n_reached`` counts requests that match a row, ``n_foreign`` those that write to a department the caller does
    not head, and ``n_broken`` the remaining ones that write a null or produce a duplicate key.
    """
    updates, tables = _load_requests_and_tables(
        Store(spark, source), "action = 'update'"
    )
    matched = first_per_key(
        view.match_visible_targets(updates, tables), ["statement_id", "old_key"]
    )
    results = view.with_department_head(matched, tables, "new_row").selectExpr(
        "statement_id",
        "seq",
        "old_key.fio",
        "old_key.dept_no",
        "new_row.position",
        "new_row.position <> old_key.position AS moves",
        "new_row.position IS NULL OR new_row.descriptor IS NULL AS writes_null",
        "(session_person = new_row_head) IS NOT TRUE AS is_foreign",
    )
    results = flag_members(
        results, tables["employment"].selectExpr(*ASSIGNMENT_KEY), "is_stored"
    )
    # When several requests produce the same key, only the first can be valid.
    key_counts = results.groupBy(*_STATEMENT_ROW_KEY).agg(
        F.expr("count(*) AS n_reached"),
        F.expr("count_if(is_foreign) AS n_foreign"),
        F.expr(
            "min_by(IF(is_foreign OR writes_null OR moves AND is_stored, 0, 1), seq) AS n_sound"
        ),
    )
    statement_counts = (
        union_all([key_counts, updates.selectExpr("statement_id")])
        .groupBy("statement_id")
        .agg(
            F.expr("nvl(sum(n_reached), 0) AS n_reached"),
            F.expr("nvl(sum(n_foreign), 0) AS n_foreign"),
            F.expr("nvl(sum(n_reached - n_foreign - n_sound), 0) AS n_broken"),
        )
    )
    return statement_counts.selectExpr("*", "n_foreign + n_broken = 0 AS accepted")


def view_insert(spark: SparkSession, source: str) -> DataFrame:
    """Validate each insert statement independently and report its first failing row and the reason.

    All rows before the first failure would be inserted, so running totals over preceding rows are enough to find it.
    """
    inserts, tables = _load_requests_and_tables(
        Store(spark, source), "action = 'insert'"
    )
    inserts = inserts.selectExpr("seq", "statement_id", "session_login", "new_row.*")
    df = inserts.distinct()
    first_seqs = df.groupBy(*_STATEMENT_ROW_KEY).agg(F.expr("min(seq) AS first_seq"))
    df = with_ordered_windows(
        df,
        ["statement_id", "fio"],
        "seq",
        {"added": "nvl(share, 0.00)"},
        sized_by=inserts,
    )
    df = join_dimension(
        view.with_person(df, tables, "session"), tables["departments"], DEPARTMENT_KEY
    )
    df = with_workload(df, compute_person_stats(tables, directory=True))
    df = join_dimension(df, first_seqs, _STATEMENT_ROW_KEY)
    df = flag_members(df, tables["employment"].selectExpr(*ASSIGNMENT_KEY), "is_stored")
    fault_expr = f"""CASE
        WHEN (session_person = head_fio) IS NOT TRUE THEN 'foreign_department'
        WHEN stored_share + added > share_limit THEN 'over_cap'
        WHEN NOT ({all_not_null_sql(EMPLOYMENT.columns)} AND {EMPLOYMENT.checks["share_range"]}) THEN 'invalid'
        WHEN is_stored OR first_seq < seq THEN 'duplicate'
        WHEN NOT is_listed THEN 'unknown_person' END AS fault"""
    validated = df.selectExpr("statement_id", "seq", fault_expr).selectExpr(
        "*", "IF(fault IS NULL, NULL, seq) AS at"
    )
    return validated.groupBy("statement_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(at) AS failed_seq"),
        F.expr("min_by(fault, at) AS fault"),
    )


def view_delete(
    spark: SparkSession, source: str, target: str | None = None, archive: bool = False
) -> DataFrame:
    """Apply delete statements, rejecting an entire statement if it targets a department the caller does not head.

    Returns the remaining assignments, published with ``refused_statements`` and one audit row per deletion.
    """
    store = Store(spark, source)
    key_columns = list(ASSIGNMENT_KEY)
    deletes, tables = _load_requests_and_tables(store, "action = 'delete'")
    matched = view.match_visible_targets(
        deletes, _prune_auth_user_to_callers(tables, deletes)
    ).selectExpr(
        "seq",
        "statement_id",
        "session_login AS username",
        "requested_on AS changed_on",
        "old_key.*",
        "old_share AS share",
        "old_descriptor AS descriptor",
        "NOT session_person <=> old_key_head AS is_foreign",
    )
    matched = checkpoint(matched)
    rejected = (
        matched.filter("is_foreign")
        .groupBy("statement_id")
        .agg(F.expr("min(seq) AS failed_seq"))
    )
    accepted = join_dimension(matched, rejected, ["statement_id"], "anti")
    deleted, n_deleted = checkpoint_and_count(first_per_key(accepted, key_columns))
    changes = as_deletes(
        deleted, EMPLOYMENT, "seq", "statement_id AS txn_id", "username", "changed_on"
    )
    remaining = anti_join_keys(
        store["employment"], deleted.selectExpr(*key_columns), n_deleted
    )
    outputs = {
        "employment": remaining.selectExpr(*EMPLOYMENT.columns),
        "refused_statements": rejected.selectExpr("*", "'foreign_department' AS fault"),
    }
    return publish_audited(store, target, changes, archive=archive, replace=outputs)[
        "employment"
    ]


def share_limit_guard(spark: SparkSession, source: str) -> DataFrame:
    """Return requests that put an employee over their share limit at any point within a statement.

    Increasing one share before decreasing another can fail even if the final state is valid.
    """
    affects_workload = "action = 'insert' OR action = 'update' AND arrays_overlap(set_columns, array('fio', 'share'))"
    requests, tables = _load_requests_and_tables(
        Store(spark, source), f"new_row.fio IS NOT NULL AND ({affects_workload})"
    )
    columns = (
        "seq",
        "statement_id",
        "new_row.fio",
        "nvl(new_row.share, 0.00) AS delta",
    )
    updates = requests.filter("action = 'update'").selectExpr(*columns, "old_key")
    updates = first_per_key(updates, ["statement_id", "old_key"])
    # Emit one net delta if the employee is unchanged, or one delta per employee if the share is reassigned.
    update_deltas = view.match_stored_targets(updates, tables["employment"]).selectExpr(
        "seq",
        "statement_id",
        """inline(IF(
            old_key.fio = fio,
            array(struct(fio, delta - old_share AS delta, true AS tested)),
            array(struct(fio, delta, true AS tested), struct(old_key.fio, -old_share AS delta, false AS tested))))""",
    )
    insert_deltas = (
        requests.filter("action = 'insert'")
        .selectExpr(*columns, "true AS tested")
        .distinct()
    )
    partition_keys = requests.selectExpr(
        "statement_id",
        "explode(array_distinct(array(old_key.fio, new_row.fio))) AS fio",
    )
    running_totals = with_ordered_windows(
        update_deltas.unionByName(insert_deltas),
        ["statement_id", "fio"],
        "seq",
        totals={"moved": "delta"},
        sized_by=partition_keys,
    )
    workloads = with_workload(
        running_totals.filter("tested"), compute_person_stats(tables)
    ).selectExpr(
        "seq",
        "statement_id",
        "fio",
        "CAST(stored_share + moved AS DECIMAL(16,2)) AS total_share",
        "share_limit",
    )
    return workloads.filter("total_share > share_limit")


def view_write_replay(
    spark: SparkSession, source: str, target: str | None = None, archive: bool = False
) -> DataFrame:
    """Replay requests sequentially through the view, each against the updated state, and return their verdicts.

    Checks cover the head role, row visibility, identity, ownership, the share limit and constraints. The updated
    table, audit rows, ``refused_requests`` and ``request_verdicts`` are published in one release. Requests that
    already have a verdict in ``source`` are skipped, so reruns are idempotent.
    """
    store = Store(spark, source)
    head_logins = (
        store["role_members"]
        .filter(f"role_name = '{HEAD_ROLE}'")
        .selectExpr("login_name AS current_login")
    )
    authorize = partial(flag_members, members=head_logins.distinct(), flag="allowed")
    requests = _get_unprocessed_requests(store, "request_verdicts", "seq")
    requests = requests.selectExpr(
        "*", *(f"true AS sets_{column}" for column in HEAD_EDITABLE_COLUMNS)
    )
    replayed = replay_requests(
        prevalidate_requests(requests, store, authorize),
        _prune_tables_to_requests(store, store["write_requests"]),
    )

    changes = get_applied_changes(replayed)
    logs = {
        "refused_requests": replayed.filter("verdict <> 'applied'").drop(
            "old_image", "new_image"
        ),
        "request_verdicts": replayed.selectExpr("seq", "verdict"),
    }
    outputs = {"employment": apply_changes(store["employment"], changes, EMPLOYMENT)}
    return publish_audited(
        store, target, changes, archive=archive, replace=outputs, append=logs
    )["request_verdicts"]


def atomic_statement_replay(
    spark: SparkSession, source: str, target: str | None = None, archive: bool = False
) -> DataFrame:
    """Replay statements in order, applying each atomically under the grants in effect at the time.

    Rows are validated as in ``view_write_replay``, but an update writes only the columns it sets. A row with
    no matching target is skipped; any other rejection rolls back its statement. Returns one row per
    statement with its ``outcome`` (committed, rolled_back or denied), its first ``fault`` and ``n_applied``.
    The updated table, audit rows and ``statement_outcomes`` are published in one release; reruns are idempotent.
    Late-arriving rows for an already processed statement are recorded in ``late_requests`` and not applied.
    """
    store = Store(spark, source)
    requests = _get_unprocessed_requests(store, "statement_outcomes", "statement_id")
    grants = store["grant_statements"]
    memberships = store["role_members"]
    authorize = partial(
        with_permission,
        statements=grants,
        memberships=memberships,
        object_name=WRITABLE_VIEW,
    )
    set_flag_exprs = (
        f"nvl(array_contains(set_columns, '{c}'), false) AS sets_{c}"
        for c in HEAD_EDITABLE_COLUMNS
    )
    prevalidated = prevalidate_requests(
        requests.selectExpr("*", *set_flag_exprs), store, authorize
    )
    replayed = replay_statements(
        prevalidated, _prune_tables_to_requests(store, store["write_requests"])
    )

    failed_seq_expr = f"IF(verdict IN {NON_ERROR_VERDICTS}, NULL, seq)"
    outcomes = replayed.groupBy("statement_id").agg(
        F.expr("min(seq) AS first_seq"),
        F.expr("min_by(session_login, seq) AS session_login"),
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(committed AND verdict = 'applied') AS n_applied"),
        F.expr(
            """CASE WHEN bool_or(verdict = 'denied') THEN 'denied'
                       WHEN bool_and(committed) THEN 'committed' ELSE 'rolled_back' END AS outcome"""
        ),
        F.expr(f"min({failed_seq_expr}) AS failed_seq"),
        F.expr(f"min_by(verdict, {failed_seq_expr}) AS fault"),
    )
    changes = get_committed_changes(replayed)
    logs = {
        "statement_outcomes": outcomes,
        "statement_rows": replayed.selectExpr("seq", "statement_id", "verdict"),
    }
    outputs = {"employment": apply_changes(store["employment"], changes, EMPLOYMENT)}
    if "statement_rows" in store:
        late_requests = join_dimension(
            _get_unprocessed_requests(store, "statement_rows", "seq"),
            store["statement_outcomes"],
            ["statement_id"],
            "semi",
        )
        outputs["late_requests"] = deduplicate_by_seq(late_requests).selectExpr(
            "*", "'statement_decided' AS reason"
        )
    return publish_audited(
        store, target, changes, archive=archive, replace=outputs, append=logs
    )["statement_outcomes"]


def _load_requests_and_tables(store: Store, condition: str) -> tuple[DataFrame, Tables]:
    """Return the requests matching ``condition`` and the pruned tables needed to validate them."""
    requests = store["write_requests"].filter(condition)
    return requests, _prune_tables_to_requests(store, requests)


def _prune_auth_user_to_callers(tables: Tables, requests: DataFrame) -> Tables:
    """Return ``tables`` with ``auth_user`` prefiltered at scan time to the logins in ``requests``; extra rows may remain."""
    logins = requests.selectExpr(
        "explode(array_distinct(array(current_login, session_login))) AS login_name"
    )
    return ChainMap(
        {
            "auth_user": KeyPrefilter(logins, requests.count()).passed(
                tables["auth_user"]
            )
        },
        tables,
    )


def _prune_tables_to_requests(store: Store, requests: DataFrame) -> Tables:
    return prune_tables_to_people(store, requests, "old_key.fio", "new_row.fio")


def _get_unprocessed_requests(
    store: Store, processed_table: str, key: str
) -> DataFrame:
    """Return requests whose ``key`` is not yet in ``processed_table``, including duplicate deliveries."""
    requests = store["write_requests"]
    return (
        join_dimension(requests, store[processed_table], [key], "anti")
        if processed_table in store
        else requests
    )
