"""Load feeds into the store by strict insert, insert-ignore, upsert, or insert under the workload cap.

Rejected rows are written to a ``<table>_quarantine`` table in the same release, with a ``reason``.
Insert-only loads append, so the stored table is not rewritten. If ``audit_as`` is set, an assignment load also
records its changes under that login in the audit log and the change feed. If ``capped`` is set, it raises
``ConstraintViolation`` and publishes nothing when any person it writes a row for would exceed their workload cap.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import ConstraintViolation
from tablewarden.functions.keys import key_text
from tablewarden.model import Table
from tablewarden.operators.audited import publish_with_history, enforce_share_limit
from tablewarden.operators.changes import as_inserts
from tablewarden.operators.conflicts import (
    mark_conflicts,
    filter_new_rows,
    build_upsert_changes,
)
from tablewarden.operators.constraints import (
    cast_to_schema,
    profile_candidate_key,
    with_first_violation,
)
from tablewarden.operators.joins import (
    broadcast_if_small,
    flag_members,
    join_dimension,
    union_all,
)
from tablewarden.operators.people import prune_tables_to_people, compute_person_stats
from tablewarden.operators.replay import Decision, State, replay
from tablewarden.operators.uploads import to_quarantine_rows, validate_uploads
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    AUTH_USER,
    DEPARTMENT_KEY,
    DEPARTMENTS,
    EMPLOYEES,
    EMPLOYMENT,
    STAFF_SHARE_LIMIT,
)
from tablewarden.session import checkpoint, checkpoint_and_count
from tablewarden.sources.store import Store, Tables

# SQL version of ``_insert_within_share_limit`` for people with few uploads: accumulate the total and keys over earlier rows.
_SHARE_LIMIT_CHECK_SQL = f"""aggregate(
    earlier,
    struct(CAST(nvl(state[cells[0]][0], 0) AS DECIMAL(16,2)) AS total, nvl(state[cells[0]][1], {STAFF_SHARE_LIMIT}) AS cap,
           map_keys(state) AS taken),
    (now, step) -> IF(
        now.total + step.args > now.cap OR array_contains(now.taken, step.cells[1]),
        now,
        struct(CAST(now.total + step.args AS DECIMAL(16,2)) AS total, now.cap AS cap,
               concat(now.taken, step.cells) AS taken)),
    now -> struct(now.total + args, CASE
        WHEN now.total + args > now.cap THEN 'over_cap'
        WHEN array_contains(now.taken, cells[1]) THEN 'skipped' ELSE 'inserted' END))"""


def load_typed_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cast uploaded assignments to the table schema, listing columns that fail to cast in ``bad_columns``."""
    store = Store(spark, source)
    typed_rows = cast_to_schema(store["employment_feed"], EMPLOYMENT)
    outputs = {
        "employment_typed": typed_rows.selectExpr(
            "seq", "batch_id", *EMPLOYMENT.columns, "bad_columns"
        ),
        "employment_quarantine": to_quarantine_rows(
            typed_rows, "nullif(bad_columns, '') || '_unreadable'"
        ),
    }
    return store.publish(target, replace=outputs)["employment_typed"]


def insert_rows_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report whether each uploaded batch would succeed as an independent atomic insert, with its error counts.

    Only a row's first error is counted: invalid, duplicate, then orphan. Rejected batches are quarantined in full.
    """
    store = Store(spark, source)
    pruned_tables = _prune_tables_to_uploads(store)
    rows = checkpoint(validate_uploads(store["employment_feed"], pruned_tables))
    classified = _classify_strict_insert_errors(rows, pruned_tables["employment"])
    batches = classified.groupBy("batch_id").agg(
        F.expr("count(*) AS n_rows"),
        *(
            F.expr(f"count_if(kind = '{kind}') AS n_{kind}")
            for kind in ("invalid", "duplicate", "orphan")
        ),
        F.expr("count(kind) = 0 AS accepted"),
    )
    batches = checkpoint(batches)
    rejected = join_dimension(
        rows, batches.filter("NOT accepted"), ["batch_id"], "semi"
    )
    store.publish(
        target,
        replace={
            "employment_quarantine": to_quarantine_rows(
                rejected, "nvl(fault, 'batch_refused')"
            )
        },
    )
    return batches


def insert_ignore_key(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    audit_as: str | None = None,
    capped: bool = False,
) -> DataFrame:
    """Append the valid uploads whose primary key is new. Returns assignments with their ``source_seq``."""
    store = Store(spark, source)
    pruned_tables = _prune_tables_to_uploads(store)
    rows = checkpoint(validate_uploads(store["employment_feed"], pruned_tables))
    valid = rows.filter("fault IS NULL").selectExpr("seq", *EMPLOYMENT.columns)
    inserted, n_inserted = checkpoint_and_count(
        filter_new_rows(valid, pruned_tables["employment"], ASSIGNMENT_KEY)
    )
    if capped:
        enforce_share_limit(
            union_all([store["employment"], inserted]),
            store["departments"],
            inserted,
            n_inserted,
        )
    return _publish_load(
        store, target, EMPLOYMENT, inserted, to_quarantine_rows(rows), audit_as
    )


def insert_ignore_any(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append incoming departments in order, skipping rows that conflict on either unique key."""
    store = Store(spark, source)
    rows = with_first_violation(
        store["department_feed"],
        DEPARTMENTS,
        prune_tables_to_people(store, store["department_feed"], "head_fio"),
    )
    classified = checkpoint(
        mark_conflicts(
            rows, store["departments"], DEPARTMENTS, eligible="fault IS NULL"
        )
    )
    return _publish_load(
        store,
        target,
        DEPARTMENTS,
        classified.filter("inserted"),
        _select_rejected_rows(classified, DEPARTMENTS),
    )


def insert_ignore_logins(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert new hires' requested logins in order, skipping existing logins and rejecting a person's second login."""
    store = Store(spark, source)
    requests = store["person_requests"].filter(
        "action = 'insert' AND login_name IS NOT NULL"
    )
    requests = requests.selectExpr("seq", *AUTH_USER.columns)
    verdict_sql = """CASE WHEN fio IS NULL THEN 'null_fio' WHEN primary_taken THEN 'skipped'
                      WHEN alternate_taken THEN 'fio_taken' ELSE 'inserted' END AS verdict"""
    classified = mark_conflicts(
        requests, store["auth_user"], AUTH_USER, eligible="fio IS NOT NULL"
    )
    classified = checkpoint(classified.selectExpr(*requests.columns, verdict_sql))
    store.publish(
        target,
        append={
            "auth_user": classified.filter("verdict = 'inserted'").selectExpr(
                *AUTH_USER.columns
            )
        },
        replace={"refused_logins": classified.filter("verdict <> 'inserted'")},
    )
    return classified


def feed_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    audit_as: str | None = None,
    capped: bool = False,
) -> DataFrame:
    """Upsert valid uploads into the assignments, keeping the latest row for each key.

    Returns the resulting table with each row's ``outcome``. Before and after images are written to ``merged_changes``.
    """
    store = Store(spark, source)
    pruned_tables = _prune_tables_to_uploads(store)
    rows = checkpoint(validate_uploads(store["employment_feed"], pruned_tables))
    valid = rows.filter("fault IS NULL")
    changes, n_changes = checkpoint_and_count(
        build_upsert_changes(valid, pruned_tables["employment"], EMPLOYMENT)
    )
    upserted = changes.selectExpr(
        "new_row.*",
        "CASE WHEN old_row IS NULL THEN 'inserted' WHEN old_row = new_row THEN 'same' ELSE 'updated' END AS outcome",
    )
    keys = broadcast_if_small(upserted.selectExpr(*ASSIGNMENT_KEY), n_changes)
    untouched = join_dimension(
        store["employment"], keys, ASSIGNMENT_KEY, "anti"
    ).selectExpr("*", "'untouched' AS outcome")
    result = upserted.unionByName(untouched)
    if capped:
        enforce_share_limit(result, store["departments"], upserted, n_changes)
    outputs = {
        "employment": result.drop("outcome"),
        "merged_changes": changes,
        "employment_quarantine": to_quarantine_rows(rows),
    }
    publish_with_history(
        store, target, [changes.drop("seq")], audit_as, replace=outputs
    )
    return result


def capped_feed_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    audit_as: str | None = None,
) -> DataFrame:
    """Load valid uploads sequentially under the workload cap and return a ``verdict`` for each.

    Only inserted rows count towards a person's total, so a small share may still fit after a larger one is rejected.
    """
    store = Store(spark, source)
    pruned_tables = _prune_tables_to_uploads(store)
    person_key = key_text("fio")
    assignment_key = key_text(*ASSIGNMENT_KEY)
    steps = validate_uploads(store["employment_feed"], pruned_tables).selectExpr(
        "*",
        f"IF(fault IS NULL, array({person_key}, {assignment_key}), NULL) AS cells",
        "share AS args",
    )
    workloads = compute_person_stats(pruned_tables).selectExpr(
        f"{person_key} AS cell", "array(total_share, share_limit) AS value"
    )
    initial_state = workloads.union(
        pruned_tables["employment"].selectExpr(
            f"{assignment_key} AS cell", "array(share) AS value"
        )
    )
    outcome_schema = "total_share decimal(16,2), verdict string"
    classified = replay(
        steps,
        initial_state,
        _insert_within_share_limit,
        outcome_schema,
        group="fio",
        shortcut=_SHARE_LIMIT_CHECK_SQL,
    )
    inserted = classified.filter("verdict = 'inserted'").selectExpr(*EMPLOYMENT.columns)
    quarantine = {
        "employment_quarantine": to_quarantine_rows(
            classified, "IF(verdict = 'over_cap', verdict, fault)"
        )
    }
    changes = [as_inserts(inserted, EMPLOYMENT)]
    publish_with_history(
        store,
        target,
        changes,
        audit_as,
        append={"employment": inserted},
        replace=quarantine,
    )
    return classified.filter("fault IS NULL").selectExpr(
        "seq", "fio", "total_share", "verdict"
    )


def holdings_expansion_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    audit_as: str | None = None,
    capped: bool = False,
) -> DataFrame:
    """Migrate to the composite department key, then load employees, departments and assignments in that order.

    Each load sees the rows inserted by earlier loads. Every source row gets a ``verdict``: invalid, skipped, orphan or
    inserted. The three tables are published together, and rerunning on the result inserts nothing.
    """
    store = Store(spark, source)
    [profile] = profile_candidate_key(
        store["departments"], DEPARTMENT_KEY, {"stored": "true"}
    ).collect()
    if not profile.is_valid:
        raise ConstraintViolation(
            {"departments.primary_key": profile.n_null_rows + profile.n_surplus_rows}
        )

    hires = (
        store["person_requests"].filter("action = 'insert'").selectExpr("seq", "fio")
    )
    referenced_people = union_all(
        [
            hires,
            store["department_feed"].selectExpr("head_fio AS fio"),
            store["employment_feed"],
        ]
    )
    pruned_tables = prune_tables_to_people(store, referenced_people, "fio")
    tables = {
        name: pruned_tables[name] for name in ("employees", "departments", "employment")
    }
    inserted, quarantine, verdicts = {}, {}, []

    def load_table(table: Table, rows: DataFrame) -> DataFrame:
        conflict_sql = " OR ".join(f"{name}_taken" for name in table.unique)
        verdict_sql = f"""CASE WHEN fault IS NOT NULL AND NOT is_orphan THEN 'invalid' WHEN {conflict_sql} THEN 'skipped'
                           WHEN is_orphan THEN 'orphan' ELSE 'inserted' END AS verdict"""
        with_conflicts = mark_conflicts(
            rows, tables[table.name], table, eligible="fault IS NULL"
        )
        classified = checkpoint(with_conflicts.selectExpr(*rows.columns, verdict_sql))
        inserted[table.name] = classified.filter("verdict = 'inserted'").selectExpr(
            *table.columns
        )
        tables[table.name] = tables[table.name].union(inserted[table.name])
        verdicts.append(
            classified.selectExpr(f"'{table.name}' AS target_table", "seq", "verdict")
        )
        return classified.filter("verdict IN ('invalid', 'orphan')")

    for table, rows in ((EMPLOYEES, hires), (DEPARTMENTS, store["department_feed"])):
        quarantine[f"{table.name}_quarantine"] = _select_rejected_rows(
            load_table(table, with_first_violation(rows, table, tables)), table
        )
    uploads = validate_uploads(store["employment_feed"], tables)
    quarantine["employment_quarantine"] = to_quarantine_rows(
        load_table(EMPLOYMENT, uploads)
    )
    new_assignments = inserted["employment"]
    if capped:
        updated_tables = (
            union_all([store[name], inserted[name]])
            for name in ("employment", "departments")
        )
        enforce_share_limit(*updated_tables, new_assignments, new_assignments.count())
    publish_with_history(
        store,
        target,
        [as_inserts(new_assignments, EMPLOYMENT)],
        audit_as,
        append=inserted,
        replace=quarantine,
    )
    return union_all(verdicts)


def _prune_tables_to_uploads(store: Store) -> Tables:
    return prune_tables_to_people(store, store["employment_feed"], "fio")


def _classify_strict_insert_errors(rows: DataFrame, employment: DataFrame) -> DataFrame:
    """Add ``kind``, each validated row's first error when its batch is run as an independent strict insert."""
    batch_key = ["batch_id", *ASSIGNMENT_KEY]
    first_seq_by_key = (
        rows.filter("fault IS NULL OR is_orphan")
        .groupBy(batch_key)
        .agg(F.expr("min(seq) AS first_seq"))
    )
    rows = flag_members(
        join_dimension(rows, first_seq_by_key, batch_key),
        employment.selectExpr(*ASSIGNMENT_KEY),
        "is_stored",
    )
    return rows.selectExpr(
        "*",
        """CASE WHEN fault IS NOT NULL AND NOT is_orphan THEN 'invalid'
                WHEN is_stored OR first_seq < seq THEN 'duplicate'
                WHEN is_orphan THEN 'orphan' END AS kind""",
    )


def _insert_within_share_limit(
    share: Decimal, cells: Sequence[str], state: State
) -> Decision:
    person_key, assignment_key = cells
    current_total, limit = state[person_key] or (0, STAFF_SHARE_LIMIT)
    new_total = current_total + share
    if new_total > limit:
        return (new_total, "over_cap"), {}
    if state[assignment_key]:
        return (new_total, "skipped"), {}
    return (new_total, "inserted"), {
        person_key: [new_total, limit],
        assignment_key: [share],
    }


def _select_rejected_rows(classified: DataFrame, table: Table) -> DataFrame:
    return classified.filter("fault IS NOT NULL").selectExpr(
        "seq", *table.columns, "fault AS reason"
    )


def _publish_load(
    store: Store,
    target: str | None,
    table: Table,
    inserted: DataFrame,
    rejected: DataFrame,
    audit_as: str | None = None,
) -> DataFrame:
    """Publish a load. Returns the resulting table with ``source_seq``, which is null for existing rows."""
    appended = {table.name: inserted.selectExpr(*table.columns)}
    quarantine = {f"{table.name}_quarantine": rejected}
    publish_with_history(
        store,
        target,
        [as_inserts(inserted, table)],
        audit_as,
        append=appended,
        replace=quarantine,
    )
    return union_all(
        [store[table.name], inserted.selectExpr(*table.columns, "seq AS source_seq")]
    )
