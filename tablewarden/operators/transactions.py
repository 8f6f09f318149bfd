"""Multi-table transactions whose statements are published atomically."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from tablewarden.errors import ConstraintViolation
from tablewarden.functions.predicates import is_true
from tablewarden.model import ForeignKey, Table
from tablewarden.operators.changes import (
    Assignments,
    as_deletes,
    as_inserts,
    union_in_statement_order,
    update,
)
from tablewarden.operators.constraints import (
    find_duplicate_keys,
    select_parent_keys,
    row_key,
    find_row_violations,
)
from tablewarden.operators.joins import (
    filter_to_keys,
    broadcast_if_small,
    join_dimension,
    union_all,
)
from tablewarden.session import checkpoint, checkpoint_and_count, submit_in_background
from tablewarden.sources.store import Store, Tables

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StatementResult:
    """The result of one statement, or of a cascade that it triggered."""

    table: str
    action: str
    rows_affected: int

    @property
    def growth(self) -> int:
        return {"insert": 1, "update": 0, "delete": -1}[
            self.action
        ] * self.rows_affected


@dataclass(frozen=True)
class _StagedTable:
    """A table's uncommitted state: its remaining stored rows (``kept``) and its newly written rows (``added``)."""

    kept: DataFrame
    is_rewritten: bool = False
    added: DataFrame | None = None
    n_added: int = 0

    @property
    def rows(self) -> DataFrame:
        return self.kept.unionByName(self.added) if self.n_added else self.kept

    def plus(self, df: DataFrame, n_rows: int) -> _StagedTable:
        added = self.added.unionByName(df) if self.n_added else df
        return replace(self, added=added, n_added=self.n_added + n_rows)

    def split(
        self, filter_matched: RowFilter, filter_unmatched: RowFilter
    ) -> tuple[_StagedTable, DataFrame, int]:
        """Return the staged table without the matched rows, the checkpointed matched rows, and their count."""
        parts = [self.kept, self.added] if self.n_added else [self.kept]
        tagged = union_all(
            part.selectExpr("*", f"{i} AS _part") for i, part in enumerate(parts)
        )
        matched, n_matched_stored, n_matched_added = checkpoint_and_count(
            filter_matched(tagged), "count_if(_part = 0)", "count_if(_part = 1)"
        )
        remaining = self
        if n_matched_stored:
            remaining = replace(
                remaining, kept=filter_unmatched(self.kept), is_rewritten=True
            )
        if n_matched_added:
            remaining = replace(
                remaining,
                added=filter_unmatched(self.added),
                n_added=self.n_added - n_matched_added,
            )
        return remaining, matched.drop("_part"), n_matched_stored + n_matched_added


class Transaction:
    """Runs inserts, updates and deletes under the store's declared constraints. Each statement sees earlier writes.

    Each statement's rows are validated against the resulting state in the background while the next statement runs.
    An update is validated only against the constraints on the columns it assigns.
    Validation starts from the affected rows, so a small statement scans the other tables without shuffling them.
    ``commit`` rewrites a table only if its stored rows changed; otherwise new rows are appended. Assigned values may
    be nondeterministic, but conditions are evaluated more than once and must be deterministic.
    """

    def __init__(self, store: Store):
        self.store = store
        self.steps: list[StatementResult] = []
        self._drafts: dict[str, _StagedTable] = {}
        self._changes: dict[str, list[DataFrame]] = {}
        self._checks: list[Future[tuple[dict[str, int], DataFrame]]] = []

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table's current rows, including uncommitted changes."""
        return self._draft(name).rows

    def insert(
        self,
        name: str,
        df: DataFrame,
        skip_stored: bool = False,
        n_rows: int | None = None,
        waived: Collection[str] = (),
    ) -> None:
        """Insert rows. With ``skip_stored``, rows whose primary key already exists are skipped but still validated.

        ``df`` is checkpointed and counted unless ``n_rows`` is given, which is intended for simple generated rows.
        The constraints named in ``waived`` are not checked, so rows can be restored exactly as they were.
        """
        table = self.store.declared[name]
        staged = self._draft(name)
        df = df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in table.types.items()
            )
        )
        if n_rows is None:
            df, n_rows = checkpoint_and_count(df)
        new_rows, n_existing = df, 0
        if skip_stored:
            existing_keys, n_existing = checkpoint_and_count(
                filter_to_keys(staged.rows, df.selectExpr(*table.key), n_rows)
            )
            new_rows = (
                _make_join_filter(
                    broadcast_if_small(existing_keys, n_existing), "anti"
                )(df)
                if n_existing
                else df
            )
        constraints = table.rules_on(table.columns, waived)
        self._check_written(
            constraints,
            df,
            new_rows,
            n_rows,
            staged.rows,
            free_key=table.key if skip_stored else None,
        )
        self._drafts[name] = staged.plus(new_rows, n_rows - n_existing)
        self._finish(
            StatementResult(name, "insert", n_rows - n_existing),
            as_inserts(new_rows, table),
            assigned=table.columns,
        )

    def update(
        self, name: str, condition: Column | str, assignments: Assignments
    ) -> None:
        """Update rows where ``condition`` is true. Key changes cascade where declared; no other references may remain."""
        self._update(name, *_split_by_condition(condition), assignments)

    def update_keys(self, name: str, keys: DataFrame, assignments: Assignments) -> None:
        """Like ``update``, but match rows by joining to ``keys`` on their common columns.

        ``assignments`` can reference any additional columns of ``keys``.
        """
        join_columns = [
            column
            for column in keys.columns
            if column in self.store.declared[name].columns
        ]
        self._update(
            name,
            *_split_by_keys(
                *checkpoint_and_count(keys.dropDuplicates(join_columns)), join_columns
            ),
            assignments,
        )

    def delete(self, name: str, condition: Column | str) -> None:
        """Delete rows where ``condition`` is true. Deletes cascade where declared; no other references may remain."""
        self._delete(name, *_split_by_condition(condition))

    def delete_keys(self, name: str, keys: DataFrame) -> None:
        """Like ``delete``, but match rows by joining to ``keys`` on all of its columns."""
        keys, n_keys = checkpoint_and_count(keys.distinct())
        keys = broadcast_if_small(keys, n_keys)
        self._delete(
            name, _make_join_filter(keys, "semi"), _make_join_filter(keys, "anti")
        )

    def changes(self, name: str) -> DataFrame | None:
        """Return a table's change set so far in statement order, or None if no rows were affected."""
        return (
            union_in_statement_order(self._changes[name])
            if name in self._changes
            else None
        )

    def touched(self, name: str) -> DataFrame:
        """Return the unordered change set, which is cheaper than ``changes``. It is empty if no rows were affected."""
        return union_all(
            self._changes.get(name)
            or [as_inserts(self.store[name].limit(0), self.store.declared[name])]
        )

    def further_breaches(
        self, name: str, df: DataFrame, n_rows: int, assigned: Collection[str]
    ) -> DataFrame | None:
        """Subclass hook: return ``rule`` and ``row_key`` for each custom constraint violation in the written rows."""
        return None

    def publish(self, target: str | None, **tables: Tables) -> Store:
        """Subclass hook: publish the ``replace`` and ``append`` tables, along with any related outputs."""
        return self.store.publish(target, **tables)

    def violations(self) -> dict[str, int]:
        """Return the violation count for each failed constraint, keyed by ``step <n>: <table>.<rule>``."""
        return {
            rule: n for check in self._checks for rule, n in check.result()[0].items()
        }

    def offenders(self) -> list[DataFrame]:
        """Return a DataFrame of violations (``rule``, ``row_key``) for each failed check."""
        return [
            violations
            for counts, violations in (check.result() for check in self._checks)
            if counts
        ]

    def commit(self, target: str | None = None) -> Store:
        """Publish all changed tables as one release, or raise ``ConstraintViolation`` and publish nothing."""
        if violation_counts := self.violations():
            raise ConstraintViolation(violation_counts)
        staged_tables = self._drafts.items()
        rewritten = {
            name: staged.rows for name, staged in staged_tables if staged.is_rewritten
        }
        appended = {
            name: staged.added
            for name, staged in staged_tables
            if staged.n_added and not staged.is_rewritten
        }
        return self.publish(target, replace=rewritten, append=appended)

    def _finish(
        self,
        result: StatementResult,
        changes: DataFrame,
        assigned: Collection[str] = (),
    ) -> None:
        if result.rows_affected:
            self._changes.setdefault(result.table, []).append(changes)
        if result.rows_affected and assigned:
            violations = self.further_breaches(
                result.table,
                changes.selectExpr("new_row.*"),
                result.rows_affected,
                assigned,
            )
            if violations is not None:
                self._check(lambda: violations)
        self.steps.append(result)

    def _draft(self, name: str) -> _StagedTable:
        return self._drafts.get(name) or _StagedTable(self.store[name])

    def _children(self, name: str) -> Iterator[tuple[str, str, ForeignKey]]:
        for child in self.store.declared.values():
            for rule, foreign_key in child.foreign_keys.items():
                if foreign_key.parent.name == name and child.name in self.store:
                    yield child.name, rule, foreign_key

    def _update(
        self,
        name: str,
        filter_matched: RowFilter,
        filter_unmatched: RowFilter,
        assignments: Assignments,
        is_cascade: bool = False,
    ) -> None:
        table = self.store.declared[name]
        remaining, matched, n_matched = self._draft(name).split(
            filter_matched, filter_unmatched
        )
        changes = checkpoint(update(matched, table, "true", assignments).changes)
        new_rows = changes.selectExpr("new_row.*")
        self._drafts[name] = remaining.plus(new_rows, n_matched)
        if not is_cascade:
            self._check_written(
                table.rules_on(assignments),
                new_rows,
                new_rows,
                n_matched,
                remaining.rows,
            )
        key_changes = changes.filter(
            " OR ".join(
                f"NOT old_row.{column} <=> new_row.{column}" for column in table.key
            )
        )
        updates_key = not set(assignments).isdisjoint(table.key)
        cascades = (
            self._release_keys(name, key_changes.selectExpr("old_row.*"), n_matched)
            if updates_key
            else []
        )
        self._finish(
            StatementResult(name, "update", n_matched),
            changes,
            assigned=() if is_cascade else assignments,
        )
        for child, foreign_key in cascades:
            column_pairs = list(zip(table.key, foreign_key.columns))
            key_mapping = key_changes.selectExpr(
                *(
                    f"old_row.{parent_col} AS {child_col}"
                    for parent_col, child_col in column_pairs
                ),
                "new_row AS _parent",
            )
            child_assignments = {
                child_col: f"_parent.{parent_col}"
                for parent_col, child_col in column_pairs
            }
            self._update(
                child,
                *_split_by_keys(key_mapping, n_matched, foreign_key.columns),
                child_assignments,
                is_cascade=True,
            )

    def _delete(
        self, name: str, filter_matched: RowFilter, filter_unmatched: RowFilter
    ) -> None:
        self._drafts[name], deleted, n_deleted = self._draft(name).split(
            filter_matched, filter_unmatched
        )
        cascades = self._release_keys(name, deleted, n_deleted)
        self._finish(
            StatementResult(name, "delete", n_deleted),
            as_deletes(deleted, self.store.declared[name]),
        )
        for child, foreign_key in cascades:
            deleted_keys = broadcast_if_small(
                select_parent_keys(deleted, foreign_key), n_deleted
            )
            self._delete(
                child,
                _make_join_filter(deleted_keys, "semi"),
                _make_join_filter(deleted_keys, "anti"),
            )

    def _release_keys(
        self, name: str, parent_rows: DataFrame, n_parents: int
    ) -> list[tuple[str, ForeignKey]]:
        """Check that no non-cascading foreign key still references ``parent_rows``, and return the cascading ones."""
        violations, cascades = [], []
        for child, rule, foreign_key in self._children(name):
            if foreign_key.cascade:
                cascades.append((child, foreign_key))
            elif n_parents:
                referencing_rows = _make_join_filter(
                    broadcast_if_small(
                        select_parent_keys(parent_rows, foreign_key), n_parents
                    ),
                    "semi",
                )(self[child])
                violations.append(
                    referencing_rows.selectExpr(
                        f"'{child}.{rule}' AS rule", row_key(foreign_key.columns)
                    )
                )
        if violations:
            self._check(lambda: union_all(violations))
        return cascades

    def _check_written(
        self,
        constraints: Table,
        df: DataFrame,
        written_rows: DataFrame,
        n_rows: int,
        existing_rows: DataFrame,
        free_key: tuple[str, ...] | None = None,
    ) -> None:
        """Validate a statement's rows (``df``), and check the unique keys of ``written_rows`` against ``existing_rows``."""
        parents = {
            foreign_key.parent.name: self[foreign_key.parent.name]
            for foreign_key in constraints.foreign_keys.values()
        }

        def find_violations() -> DataFrame:
            referenced_keys = {name: [] for name in parents}
            for foreign_key in constraints.foreign_keys.values():
                referenced_keys[foreign_key.parent.name].append(
                    df.selectExpr(*foreign_key.columns).toDF(*foreign_key.parent.key)
                )
            filtered_parents = {
                name: filter_to_keys(parents[name], union_all(keys), n_rows * len(keys))
                for name, keys in referenced_keys.items()
            }
            violations = [
                find_row_violations(
                    df,
                    constraints,
                    filtered_parents,
                    self.store.declared[constraints.name].key,
                )
            ]
            for name, key in constraints.unique.items():
                keys = (df if key == free_key else written_rows).selectExpr(*key)
                combined_keys = (
                    keys
                    if key == free_key
                    else keys.unionByName(filter_to_keys(existing_rows, keys, n_rows))
                )
                violations.append(
                    find_duplicate_keys(combined_keys, key).selectExpr(
                        f"'{name}_key' AS rule_name", row_key(key)
                    )
                )
            return union_all(violations).selectExpr(
                f"'{constraints.name}.' || rule_name AS rule", "row_key"
            )

        if n_rows:
            self._check(find_violations)

    def _check(self, find_violations: Callable[[], DataFrame]) -> None:
        """Count violations in the background for the statement that is about to be added to ``steps``."""
        step_number = len(self.steps) + 1

        def count_violations() -> tuple[dict[str, int], DataFrame]:
            violations = find_violations()
            return {
                f"step {step_number}: {rule}": n
                for rule, n in violations.groupBy("rule").count().collect()
            }, violations

        self._checks.append(submit_in_background(self.store.spark, count_violations))


def _split_by_condition(condition: Column | str) -> tuple[RowFilter, RowFilter]:
    return (lambda df: df.filter(condition)), (
        lambda df: df.filter(~is_true(condition))
    )


def _make_join_filter(keys: DataFrame, how: str) -> RowFilter:
    return lambda df: join_dimension(df, keys, keys.columns, how).selectExpr(
        *df.columns
    )


def _split_by_keys(
    keys: DataFrame, n_keys: int, join_columns: Sequence[str]
) -> tuple[RowFilter, RowFilter]:
    """Return filters for the rows that match ``keys`` (joined with its additional columns) and for unmatched rows."""
    join_keys = broadcast_if_small(keys.selectExpr(*join_columns), n_keys)
    filter_matched = _make_join_filter(join_keys, "semi")
    return (
        lambda df: join_dimension(filter_matched(df), keys, join_columns, "inner")
    ), _make_join_filter(join_keys, "anti")
