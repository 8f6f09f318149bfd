"""Stateful, ordered evaluation of rows whose outcomes depend on earlier outcomes.

A rejected row leaves its key, or its share of a limit, available to a later row, so no window or aggregation can
compute the result. Each step therefore declares the *cells* (state entries) that it reads or writes, such as a key
or a person's total. Steps that share no cell are independent: Spark shuffles them into groups, together with the
stored values of their cells, and sorts each group by ``seq``. Most groups have only a few steps and are evaluated
by a SQL fast path. The rest are evaluated row by row with a Python rule.

A group larger than ``max_group_rows`` is split into slices of consecutive steps. All slices run speculatively in
parallel from the stored values, and a slice is rerun if earlier slices change its input state. Each iteration
finalizes at least one more slice, so the result is identical to a single sequential run. An iteration looks ahead
only twice as far as the previous one advanced, so a slice runs a few times on average regardless of the length of
the dependency chain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import MapType, StringType, StructType

from tablewarden.operators.components import with_component_id
from tablewarden.operators.joins import broadcast_if_small, union_all
from tablewarden.operators.ordered import with_ordered_windows, split_skewed_groups
from tablewarden.operators.sieve import KeyPrefilter
from tablewarden.operators.tasks import Batches, map_batches, iter_tuples
from tablewarden.session import (
    checkpoint,
    checkpoint_and_count,
    max_group_rows,
    spool_and_count,
)

State = Mapping[str, Any]
Decision = tuple[tuple, State]
Rule = Callable[[Any, Sequence[str], State], Decision]

MIN_TASK_CELLS = 10_000

# The fast path reads all earlier steps in a group, so it is only attempted on groups up to this many rows.
MAX_SHORTCUT_ROWS = 64

_SLICE_KEY = ["_group", "_slice"]
_RULE_INPUT_COLUMNS = ["args", "cells", "cell", "value"]


def replay(
    steps: DataFrame,
    stored: DataFrame,
    rule: Rule,
    outcome_ddl: str,
    group: str | None = None,
    shortcut: str | None = None,
) -> DataFrame:
    """Apply ``rule`` to every step in ``seq`` order and return the checkpointed steps with their outcomes.

    ``steps`` requires a unique ``seq``, ``cells`` (an array of names) and ``args``; other columns are passed
    through. ``stored`` holds the ``value`` of each ``cell`` before the first step; missing cells default to None.
    ``rule(args, cells, state)`` returns values for the columns declared in ``outcome_ddl``, along with its state
    updates. A step with null ``cells`` is treated as already resolved and gets a null outcome.

    ``group`` is a SQL expression that must have the same value for all steps sharing a cell. If omitted, groups are
    the connected components of the cells. ``shortcut`` is a fast-path SQL expression that returns a step's outcome
    struct, or null if it cannot be determined. It may reference ``args``, ``cells``, ``state`` (a map of stored
    values) and ``earlier`` (an array of preceding steps). ``rule`` is skipped for groups that it fully resolves.
    """
    max_rows = max_group_rows(steps.sparkSession)
    parallelism = steps.sparkSession.sparkContext.defaultParallelism
    steps, n_cells = checkpoint_and_count(steps, "sum(array_size(cells))")
    # Size partitions by cell count, not bytes: use every core, but avoid starting a Python worker for a few cells.
    n_partitions = 1 + max(
        n_cells // max_rows, min(n_cells // MIN_TASK_CELLS, parallelism - 1)
    )
    outcome_schema = StructType.fromDDL(outcome_ddl)

    def partition_with_state(df: DataFrame, input_state: DataFrame) -> DataFrame:
        return union_all([df, input_state]).repartition(n_partitions, *_SLICE_KEY)

    def compute_output_state(df: DataFrame, input_state: DataFrame) -> DataFrame:
        rule_inputs = partition_with_state(
            df.selectExpr(*_SLICE_KEY, "seq", "args", "cells"), input_state
        )
        evaluated_df = _run_slices(
            rule_inputs, rule, outcome_schema, report_writes=True
        )
        writes = evaluated_df.selectExpr(
            *_SLICE_KEY, "seq", "explode(_writes) AS (cell, value)"
        )
        return writes.groupBy(*_SLICE_KEY, "cell").agg(
            F.expr("max_by(struct(value), seq) AS closing")
        )

    regular_df = _with_group_hash(steps.filter("cells IS NOT NULL"), group)
    skewed_df = None
    if n_cells > max_rows:
        stored = KeyPrefilter(
            steps.selectExpr("explode(cells) AS cell"), n_cells
        ).passed(stored)
        regular_df, skewed_df = split_skewed_groups(
            regular_df, ["_group"], "size(cells)"
        )
    regular_df = regular_df.selectExpr("*", "0L AS _slice")
    results = [steps.filter("cells IS NULL").drop(*_RULE_INPUT_COLUMNS)]
    if skewed_df is None:
        regular_df = partition_with_state(
            regular_df,
            stored.join(
                broadcast_if_small(_get_used_cells(regular_df), n_cells), "cell"
            ),
        )
    else:
        skewed_df = checkpoint(_assign_slices(skewed_df, max_rows))
        initial = checkpoint(
            _get_used_cells(regular_df.unionByName(skewed_df)).join(
                stored, "cell", "left"
            )
        )
        input_state = _resolve_slice_initial_state(
            skewed_df, initial.filter("_slice > 0"), compute_output_state
        )
        results.append(
            _run_slices(
                partition_with_state(skewed_df, input_state), rule, outcome_schema
            )
        )
        regular_df = partition_with_state(
            regular_df, initial.filter("_slice = 0 AND value IS NOT NULL")
        )
    if shortcut:
        fast_path_df, n_unresolved = checkpoint_and_count(
            _try_fast_path(regular_df, shortcut, outcome_ddl), "count_if(_is_open)"
        )
        results.append(fast_path_df.filter("NOT _is_open").drop(*_RULE_INPUT_COLUMNS))
        regular_df = (
            fast_path_df.filter("_is_open").drop("_outcome", "_is_open")
            if n_unresolved
            else None
        )
    if regular_df is not None:
        results.append(_run_slices(regular_df, rule, outcome_schema))

    passthrough_columns = [
        column for column in steps.columns if column not in _RULE_INPUT_COLUMNS
    ]
    return checkpoint(union_all(results).selectExpr(*passthrough_columns, "_outcome.*"))


def _with_group_hash(steps: DataFrame, group: str | None) -> DataFrame:
    """Add a ``_group`` hash identifying each group. A collision only puts two independent groups in one task."""
    if group:
        return steps.selectExpr("*", f"xxhash64({group}) AS _group")
    return checkpoint(
        with_component_id(
            steps, "array_distinct(transform(cells, cell -> xxhash64(cell)))", "_group"
        )
    )


def _assign_slices(steps: DataFrame, width: int) -> DataFrame:
    """Split each group into consecutive slices of about ``width`` cells, numbered from 1 in ``_slice``."""
    cumulative_df = with_ordered_windows(
        steps, ["_group"], "seq", totals={"_load": "size(cells)"}
    )
    return cumulative_df.selectExpr(
        "* EXCEPT (_load)", f"1 + (_load - 1) DIV {width} AS _slice"
    )


def _get_used_cells(steps: DataFrame) -> DataFrame:
    return steps.selectExpr(*_SLICE_KEY, "explode(cells) AS cell").distinct()


def _try_fast_path(df: DataFrame, shortcut: str, outcome_ddl: str) -> DataFrame:
    """Evaluate ``shortcut`` as ``_outcome`` and flag groups that still need the rule with ``_is_open``.

    Initial state rows are kept only for the flagged groups.
    """
    window_prefix = f"PARTITION BY {', '.join(_SLICE_KEY)} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING"
    full_window = f"OVER ({window_prefix} AND UNBOUNDED FOLLOWING)"
    preceding_window = f"OVER ({window_prefix} AND 1 PRECEDING)"
    context_df = df.selectExpr(
        "*", f"count(*) {full_window} <= {MAX_SHORTCUT_ROWS} AS _is_small"
    ).selectExpr(
        "*",
        f"map_from_entries(collect_list(IF(_is_small AND seq IS NULL, struct(cell, value), NULL)) {full_window}) AS state",
        f"collect_list(IF(_is_small AND seq IS NOT NULL, struct(args, cells), NULL)) {preceding_window} AS earlier",
    )
    outcome_expr = f"IF(_is_small AND seq IS NOT NULL, CAST({shortcut} AS STRUCT<{outcome_ddl}>), NULL) AS _outcome"
    unresolved_expr = (
        f"bool_or(seq IS NOT NULL AND _outcome IS NULL) {full_window} AS _is_open"
    )
    return (
        context_df.selectExpr(*df.columns, outcome_expr)
        .selectExpr("*", unresolved_expr)
        .filter("_is_open OR seq IS NOT NULL")
    )


def _run_slices(
    df: DataFrame, rule: Rule, outcome_schema: StructType, report_writes: bool = False
) -> DataFrame:
    """Apply ``rule`` to each slice independently. Rows with a null ``seq`` sort first and only initialize state."""
    writes_type = MapType(StringType(), df.schema.toNullable()["value"].dataType)
    output_schema = (
        df.drop(*_RULE_INPUT_COLUMNS)
        .schema.toNullable()
        .add("_outcome", outcome_schema)
        .add("_writes", writes_type)
    )
    arrow_outcome_type = to_arrow_type(outcome_schema)
    arrow_writes_type = to_arrow_type(writes_type)

    def evaluate_partition(batches: Batches) -> Batches:
        current_slice_key, state = None, {}
        for batch in batches:
            outcomes, batch_writes = [], []
            for *slice_key, seq, args, cells, cell, value in iter_tuples(
                batch, *_SLICE_KEY, "seq", *_RULE_INPUT_COLUMNS
            ):
                if slice_key != current_slice_key:
                    current_slice_key = slice_key
                    state = defaultdict(lambda: None)
                result, writes = (
                    (None, {cell: value}) if seq is None else rule(args, cells, state)
                )
                state.update(writes)
                outcomes.append(result)
                batch_writes.append(list(writes.items()) if report_writes else None)
            batch = batch.drop_columns(_RULE_INPUT_COLUMNS).append_column(
                "_outcome", pa.array(outcomes, arrow_outcome_type)
            )
            yield batch.append_column(
                "_writes", pa.array(batch_writes, arrow_writes_type)
            )

    return map_batches(
        df.sortWithinPartitions(*_SLICE_KEY, "seq"), evaluate_partition, output_schema
    ).filter("seq IS NOT NULL")


def _resolve_slice_initial_state(
    steps: DataFrame,
    initial: DataFrame,
    compute_output_state: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Compute each slice's actual input state by iterating from the stored values in ``initial`` until convergence.

    Only per-cell state is carried between iterations: a slice's assumed input ``value`` and its ``closing`` output.
    """

    def with_output_state(slice_steps: DataFrame, input_state: DataFrame) -> DataFrame:
        return input_state.join(
            compute_output_state(slice_steps, input_state),
            [*_SLICE_KEY, "cell"],
            "left",
        )

    # If no earlier slice wrote a cell, fall back to its stored value, which is the input of the first slice to use it.
    preceding_window = "OVER (PARTITION BY cell ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    propagated_expr = f"coalesce(last(closing, true) {preceding_window}, first(struct(value)) {preceding_window}, struct(value)).value AS handed"
    state_df = with_output_state(steps, initial)
    prev_first_stale = None
    while True:
        state_df, first_stale = spool_and_count(
            state_df.selectExpr("*", propagated_expr),
            "min(IF(handed <=> value, NULL, _slice))",
        )
        if not first_stale:
            return state_df.selectExpr(*initial.columns)
        lookahead_filter = (
            "true"
            if prev_first_stale is None
            else f"_slice < {first_stale + 2 * (first_stale - prev_first_stale)}"
        )
        stale_slices = (
            state_df.filter(f"NOT handed <=> value AND {lookahead_filter}")
            .selectExpr(*_SLICE_KEY)
            .distinct()
        )
        prev_first_stale = first_stale
        stale_slices = broadcast_if_small(*checkpoint_and_count(stale_slices))
        input_state = state_df.join(stale_slices, _SLICE_KEY, "semi").selectExpr(
            *_SLICE_KEY, "cell", "handed AS value"
        )
        recomputed_state = with_output_state(
            steps.join(stale_slices, _SLICE_KEY, "semi"), input_state
        )
        state_df = (
            state_df.join(stale_slices, _SLICE_KEY, "anti")
            .drop("handed")
            .unionByName(recomputed_state)
        )
