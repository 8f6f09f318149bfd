"""Writes to the assignments table that enforce the workload cap and record changes in the audit log and change feed."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.errors import ConstraintViolation
from tablewarden.operators.audit import build_audit_log_rows
from tablewarden.operators.changes import union_in_statement_order
from tablewarden.operators.constraints import row_key
from tablewarden.operators.joins import broadcast_if_small, join_dimension, union_all
from tablewarden.operators.people import compute_person_stats
from tablewarden.operators.transactions import Transaction
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    EMPLOYMENT,
    EMPLOYMENT_CHANGES,
    OWNER,
    SNAPSHOT_TABLE,
)
from tablewarden.sources.store import Store, Tables

_SHARE_LIMIT_RULE = "employment.share_limit"


def publish_with_history(
    store: Store,
    target: str | None,
    statements: Sequence[DataFrame],
    login: str | None,
    *,
    replace: Tables | None = None,
    append: Tables | None = None,
) -> Store:
    """Publish tables and record the assignment change sets in ``statements`` in the same release.

    Each change is appended to ``audit_log`` and, with its before and after images, to ``employment_changes``. The
    changes form one transaction by ``login`` with one timestamp. The feed's base snapshot is retained so that history
    jobs can reconstruct the states before and after. No history is recorded if ``login`` is None.
    """
    if login is None or not statements:
        return store.publish(target, replace=replace, append=append)
    audit_columns = {
        "txn_id": F.expr("0L"),
        "changed_on": F.lit(datetime.now(UTC)),
        "username": F.lit(login),
    }
    changes = union_in_statement_order(statements).withColumns(audit_columns)
    return publish_audited(
        store, target, changes, archive=True, replace=replace, append=append
    )


def publish_audited(
    store: Store,
    target: str | None,
    changes: DataFrame,
    *,
    archive: bool,
    replace: Tables | None = None,
    append: Tables | None = None,
) -> Store:
    """Like ``publish_with_history``, for changes that already have ``seq``, ``txn_id``, ``username`` and ``changed_on``.

    Changes are always appended to the audit log, and also to the change feed if ``archive`` is set.
    """
    history_tables = {"audit_log": build_audit_log_rows(changes, store)}
    keep_as = {}
    if archive:
        history_tables["employment_changes"] = _feed_rows(changes, store)
        keep_as = {} if SNAPSHOT_TABLE in store else {"employment": SNAPSHOT_TABLE}
    return store.publish(
        target,
        replace=replace,
        append={**(append or {}), **history_tables},
        keep_as=keep_as,
    )


def _feed_rows(changes: DataFrame, store: Store) -> DataFrame:
    """Build change feed rows, offsetting ``seq`` and ``txn_id`` past existing values and setting ``received_on`` to now."""
    max_ids = {"seq": 0, "txn_id": 0}
    if "employment_changes" in store:
        max_ids = (
            store["employment_changes"]
            .selectExpr(*(f"nvl(max({c}), 0) AS {c}" for c in max_ids))
            .first()
            .asDict()
        )
    new_ids = {
        c: F.col(c) - changes.selectExpr(f"min({c})").scalar() + (max_ids[c] + 1)
        for c in max_ids
    }
    return changes.withColumns(
        {**new_ids, "received_on": F.lit(datetime.now(UTC))}
    ).select(*EMPLOYMENT_CHANGES.columns)


def over_cap(
    assignments: DataFrame,
    departments: DataFrame,
    written_df: DataFrame,
    n_written: int,
) -> DataFrame:
    """Return the ``fio`` of each person in ``written_df`` whose total share in ``assignments`` exceeds their cap."""
    people = broadcast_if_small(written_df.selectExpr("fio").distinct(), n_written)
    tables = {
        "employment": join_dimension(assignments, people, ["fio"], "semi"),
        "departments": departments,
    }
    return (
        compute_person_stats(tables)
        .filter("total_share > share_limit")
        .selectExpr("fio")
    )


def enforce_share_limit(
    assignments: DataFrame,
    departments: DataFrame,
    written_df: DataFrame,
    n_written: int,
) -> None:
    """Raise ``ConstraintViolation`` if anyone in ``written_df`` exceeds their workload cap."""
    if n_over_cap := over_cap(assignments, departments, written_df, n_written).count():
        raise ConstraintViolation({_SHARE_LIMIT_RULE: n_over_cap})


class AuditedTransaction(Transaction):
    """A ``Transaction`` that enforces the workload cap and records each assignment change under ``login``.

    Unless ``capped`` is false, the cap is checked for people affected by an insert or by an update that sets ``fio``
    or ``share``. No history is recorded if ``login`` is None.
    """

    def __init__(self, store: Store, login: str | None = OWNER, capped: bool = True):
        super().__init__(store)
        self.login, self._capped = login, capped

    def further_breaches(
        self, name: str, df: DataFrame, n_rows: int, assigned_columns: Collection[str]
    ) -> DataFrame | None:
        if (
            not self._capped
            or name != "employment"
            or not {"fio", "share"}.intersection(assigned_columns)
        ):
            return None
        over_cap_df = over_cap(self[name], self["departments"], df, n_rows)
        return over_cap_df.selectExpr(
            f"'{_SHARE_LIMIT_RULE}' AS rule", "fio AS row_key"
        )

    def publish(self, target: str | None, **tables: Tables) -> Store:
        return publish_with_history(
            self.store,
            target,
            self._changes.get("employment", []),
            self.login,
            **tables,
        )

    def verdicts(self) -> DataFrame:
        """Return each affected assignment with its ``action`` and ``violation`` (over_cap, constraint or null)."""
        df = self.touched("employment").selectExpr(
            "action", "inline(array(nvl(new_row, old_row)))"
        )
        if not (violation_dfs := self.offenders()):
            return df.selectExpr("*", "string(NULL) AS violation")
        violations_df = (
            union_all(violation_dfs)
            .selectExpr("row_key", f"rule = '{_SHARE_LIMIT_RULE}' AS is_cap")
            .distinct()
        )
        df = join_dimension(
            df, violations_df.filter("is_cap").toDF("fio", "over_cap"), ["fio"]
        )
        df = join_dimension(
            df.selectExpr("*", row_key(ASSIGNMENT_KEY)),
            violations_df.filter("NOT is_cap"),
            ["row_key"],
        )
        violation_sql = "IF(action = 'delete', NULL, CASE WHEN over_cap THEN 'over_cap' WHEN NOT is_cap THEN 'constraint' END)"
        return df.selectExpr(
            "action", *EMPLOYMENT.columns, f"{violation_sql} AS violation"
        )


def run_transactions(
    store: Store,
    login: str,
    transactions: Sequence[Callable[[Transaction], None]],
    target: str | None = None,
) -> DataFrame:
    """Run ``transactions`` sequentially as ``login``. Each is a callable that issues one transaction's statements.

    A transaction sees earlier commits and is published as a release of ``target``, or rolled back on a constraint
    violation. Returns the combined ``verdicts`` with a 1-based ``txn_no`` and a ``committed`` flag.
    """
    target, reports = store.at(target).path, []
    for txn_no, issue_statements in enumerate(transactions, start=1):
        issue_statements(transaction := AuditedTransaction(store, login))
        with suppress(ConstraintViolation):
            store = transaction.commit(target)
        committed = not transaction.violations()
        reports.append(
            transaction.verdicts().selectExpr(
                f"{txn_no} AS txn_no", "*", f"{committed} AS committed"
            )
        )
    return union_all(reports)
