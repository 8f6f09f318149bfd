"""Apply multi-row statements to the department heads' view in order, each one atomically.

A statement is ordered by its first request. It creates a dependency between all the people it affects, so
a whole statement is one replay step and independent groups are found as connected components.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators import request_replay
from tablewarden.operators.components import with_component_id
from tablewarden.operators.history import apply_changes
from tablewarden.operators.joins import join_dimension, union_all
from tablewarden.operators.ordered import with_ordered_windows, split_skewed_groups
from tablewarden.operators.replay import Decision, State, replay
from tablewarden.personnel import EMPLOYMENT
from tablewarden.session import checkpoint, checkpoint_and_count
from tablewarden.sources.store import Tables

# The verdicts that do not abort a statement.
NON_ERROR_VERDICTS = ("applied", "no_row")

CELLS_PER_REQUEST = 3

# The request columns that audit records need besides the outcome. No others are carried through the replay.
_RECORDED_COLUMNS = (
    "seq",
    "statement_id",
    "requested_on",
    "session_login",
    "action",
    "struct(new_row.descriptor) AS new_row",
)

# SQL equivalent of ``_apply_statement`` for a statement whose people are distinct and appear in no earlier statement.
_PERSON_CELLS_SQL = "transform(array_compact(args.cells), own -> own[0])"
_FIRST_STATEMENT_SQL = f"""IF(
    arrays_overlap(cells, flatten(earlier.cells)) OR size(array_distinct({_PERSON_CELLS_SQL})) < size({_PERSON_CELLS_SQL}),
    NULL,
    struct(transform(args, step -> IF(
        step.settled IS NULL, {request_replay.apply_independent_request_sql("step.args", "step.cells")},
        struct(step.settled AS col1, NULL, NULL)))))"""


def replay_statements(screened: DataFrame, tables: Tables) -> DataFrame:
    """Replay like ``replay_requests``, but atomically per statement. Also adds ``first_seq`` and ``committed``.

    The only request fields returned are ``seq``, the statement ID, request time, session login, action and note.
    """
    return request_replay.run_with_note_references(_replay_by_size, screened, tables)


def get_committed_changes(results: DataFrame) -> DataFrame:
    """Return the change set of committed statements, with ``seq`` increasing in the order they were applied.

    Rows from different statements may interleave, so each statement's ``seq`` range is offset past earlier ranges.
    """
    applied = results.filter("committed AND verdict = 'applied'")
    seq_ranges = applied.groupBy("first_seq").agg(
        F.expr("max(seq) - first_seq + 1 AS width"), F.expr("true AS everything")
    )
    seq_ranges = with_ordered_windows(
        checkpoint(seq_ranges), ["everything"], "first_seq", totals={"reach": "width"}
    )
    with_offsets = join_dimension(applied, seq_ranges, ["first_seq"], "inner")
    order_sql = "reach - width + (seq - first_seq)"
    return checkpoint(
        request_replay.get_applied_changes(
            with_offsets, order_sql, transaction="first_seq"
        )
    )


def _replay_by_size(screened: DataFrame, tables: Tables) -> DataFrame:
    regular, oversized = split_skewed_groups(
        checkpoint(screened), ["statement_id"], weight=str(CELLS_PER_REQUEST)
    )
    return (
        _replay_as_steps(regular, tables)
        if oversized is None
        else _replay_with_oversized(oversized, regular, tables)
    )


def _replay_with_oversized(
    oversized: DataFrame, regular: DataFrame, tables: Tables
) -> DataFrame:
    """For each statement too large for one task, apply its predecessors, then replay its requests per person.

    Oversized statements are processed in the same wave unless they are transitively linked by shared people.
    Only the written keys are carried between passes, as an overlay on the stored table.
    """
    tables = {name: tables[name] for name in ("employees", "departments", "employment")}
    base_employment = tables["employment"]
    results = []

    def commit(requests: DataFrame) -> None:
        results.append(requests)
        changes = request_replay.get_applied_changes(
            union_all(results).filter("committed"), order="struct(first_seq, seq)"
        )
        tables["employment"] = apply_changes(base_employment, changes, EMPLOYMENT)

    waves, last_wave = checkpoint_and_count(
        _assign_waves(oversized, regular), "max(wave * is_oversized)"
    )
    oversized, regular = (
        checkpoint(join_dimension(df, waves, ["statement_id"]))
        for df in (oversized, regular)
    )
    statement_aggs = F.expr("min(seq) AS first_seq"), F.expr(
        f"bool_and(verdict IN {NON_ERROR_VERDICTS}) AS committed"
    )
    for wave in range(last_wave + 1):
        commit(_replay_as_steps(regular.filter(f"wave = {wave}"), tables))
        oversized_results = request_replay.replay_by_person(
            oversized.filter(f"wave = {wave}"), tables
        )
        oversized_results = oversized_results.selectExpr(
            *_RECORDED_COLUMNS, "old_image", "new_image", "verdict"
        )
        commit(
            checkpoint(
                join_dimension(
                    oversized_results,
                    oversized_results.groupBy("statement_id").agg(*statement_aggs),
                    ["statement_id"],
                )
            )
        )
    return union_all(
        [*results, _replay_as_steps(regular.filter(f"wave > {last_wave}"), tables)]
    )


def _assign_waves(oversized: DataFrame, regular: DataFrame) -> DataFrame:
    """Assign each statement a ``wave``: the number of earlier oversized statements in its connected component."""
    requests = oversized.selectExpr("*", "1 AS is_oversized").unionByName(
        regular.selectExpr("*", "0 AS is_oversized")
    )
    nodes_sql = "array_compact(array(xxhash64(statement_id), IF(settled IS NULL, xxhash64(written.fio), NULL)))"
    statements = with_component_id(requests, nodes_sql, "component").groupBy(
        "component", "statement_id", "is_oversized"
    )
    statement_starts = checkpoint(statements.agg(F.expr("min(seq) AS start")))
    running_counts = with_ordered_windows(
        statement_starts, ["component"], "start", totals={"n_oversized": "is_oversized"}
    )
    return running_counts.selectExpr(
        "statement_id", "is_oversized", "n_oversized - is_oversized AS wave"
    )


def _replay_as_steps(screened: DataFrame, tables: Tables) -> DataFrame:
    """Replay statements that are known to have at most ``max_group_rows`` state cells each."""
    request_sql = f"struct({', '.join(_RECORDED_COLUMNS)}, settled)"
    row_sql = (
        f"struct(seq, struct(settled, cells, args) AS step, {request_sql} AS request)"
    )
    by_statement = request_replay.to_replay_steps(screened).groupBy("statement_id")
    statements = by_statement.agg(
        F.expr(f"sort_array(collect_list({row_sql})) AS rows")
    ).selectExpr(
        "rows[0].seq AS seq",
        "rows.request AS request",
        "nullif(flatten(array_compact(rows.step.cells)), array()) AS cells",
        "rows.step AS args",
    )
    outcome_schema = f"outcome array<struct<{request_replay.OUTCOME_SCHEMA}>>"
    initial_state = request_replay.build_initial_state(tables)
    results = replay(
        statements,
        initial_state,
        _apply_statement,
        outcome_schema,
        shortcut=_FIRST_STATEMENT_SQL,
    ).selectExpr(
        "seq AS first_seq",
        f"forall(nvl(outcome.verdict, request.settled), verdict -> verdict IN {NON_ERROR_VERDICTS}) AS committed",
        "arrays_zip(request, nvl(outcome, array())) AS pairs",
    )
    exploded = results.selectExpr(
        "first_seq", "committed", "inline(pairs) AS (request, outcome)"
    )
    return request_replay.with_final_verdict(
        exploded.selectExpr("first_seq", "committed", "request.*", "outcome.*")
    )


def _apply_statement(
    steps: list[dict[str, Any]], cells: Sequence[str], state: State
) -> Decision:
    staged_state = {cell: state[cell] for cell in cells}
    writes = {}
    outcomes = []
    for step in steps:
        if step["settled"]:
            outcome, step_writes = request_replay.reject_request(step["settled"])
        else:
            outcome, step_writes = request_replay.apply_request(
                step["args"], step["cells"], staged_state
            )
        outcomes.append(outcome)
        staged_state.update(step_writes)
        writes.update(step_writes)
    should_commit = all(verdict in NON_ERROR_VERDICTS for verdict, *_ in outcomes)
    return (outcomes,), writes if should_commit else {}
