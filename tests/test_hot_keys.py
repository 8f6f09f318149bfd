"""Tests that skew-handling operators split hot key groups and match the results of sequential execution."""

import random
from itertools import accumulate, groupby
from unittest.mock import patch

import pyarrow as pa
import pytest

from tablewarden import Store
from tablewarden.operators import request_replay
from tablewarden.operators.components import connected_components
from tablewarden.operators.joins import join_dimension
from tablewarden.operators.ordered import with_ordered_windows
from tablewarden.operators.replay import replay
from tablewarden.operators.tasks import python_values
from tablewarden.plans import forensics, loads, people, view_writes
from tablewarden.session import max_group_rows, create_summary_df
from tests.seeds import E1, E5, NOON, OFFICE_TABLES, D, change, edited, request
from tests.support import assert_rows, write_store


@pytest.fixture(params=["spark", "large"])
def session(request):
    return request.getfixturevalue(request.param)


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("gap", [1, 1000], ids=["dense", "sparse"])
def test_running_sum_lag_and_lead_span_block_boundaries(large, gap):
    rng = random.Random(gap)
    keys = ["hot"] * 200 + [None] * 90 + [f"cold{i % 30}" for i in range(90)]
    seqs = rng.sample(range(-300 * gap, 300 * gap), len(keys))
    rows = [
        (key, seq, rng.randrange(-5, 9), rng.choice([None, "a", "b"]))
        for key, seq in zip(keys, seqs)
    ]
    df = create_summary_df(
        large, rows, "key string, seq bigint, amount int, note string"
    )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        notes = [None, *(row[3] for row in group), None]
        running_totals = accumulate(row[2] for row in group)
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(group, running_totals, notes, notes[2:])
        ]
    assert_rows(
        with_ordered_windows(
            df, ["key"], "seq", {"sum": "amount"}, {"last": "note"}, {"next": "note"}
        ),
        expected,
    )


def test_hot_group_is_replayed_in_chunks_and_matches_sequential_result(large):
    def apply_transaction(amount, cells, balances):
        balance = balances[cells[0]] + amount
        n_cells = len(balances)
        return (
            ((None, n_cells), {})
            if balance < 0
            else ((balance, n_cells), {cells[0]: balance, cells[1]: 0})
        )

    amounts = random.Random(5).choices(range(-9, 9), k=120)
    expected, balance = [], 10
    for seq, amount in enumerate(amounts):
        expected.append((seq, balance + amount if balance + amount >= 0 else None))
        balance += amount if balance + amount >= 0 else 0

    rows = [
        (seq, ["account", f"receipt{seq}"], amount)
        for seq, amount in enumerate(amounts)
    ]
    steps_df = create_summary_df(
        large, rows, "seq bigint, cells array<string>, args int"
    )
    state_df = create_summary_df(large, [("account", 10)], "cell string, value int")
    result_df = replay(
        steps_df,
        state_df,
        apply_transaction,
        "balance int, cells_seen int",
        group="cells[0]",
    )
    assert_rows(result_df.select("seq", "balance"), expected)
    assert max(row.cells_seen for row in result_df.collect()) <= max_group_rows(large)


def test_hot_group_replay_scales_linearly(large):
    call_count = large.sparkContext.accumulator(0)

    def increment(_args, cells, state):
        call_count.add(1)
        return (state[cells[0]],), {cells[0]: state[cells[0]] + 1}

    n_steps = 12 * max_group_rows(large)
    steps_df = large.range(n_steps).selectExpr(
        "id AS seq", "array('counter') AS cells", "0 AS args"
    )
    state_df = create_summary_df(large, [("counter", 0)], "cell string, value int")
    assert_rows(
        replay(steps_df, state_df, increment, "seen int", group="cells[0]"),
        [(i, i) for i in range(n_steps)],
    )
    assert call_count.value <= 5 * n_steps


def test_groups_resolved_by_sql_fast_path_skip_python_rule(spark):
    def apply_rule(_args, cells, state):
        return (f"rule {state[cells[0]]}",), {}

    rows = [(1, ["a"], 0), (2, ["b"], 0), (3, ["b"], 0)]
    steps_df = create_summary_df(spark, rows, "seq int, cells array<string>, args int")
    state_df = create_summary_df(spark, [("a", 7), ("b", 8)], "cell string, value int")
    fast_path_expr = "IF(size(earlier) = 0, struct('sql ' || state[cells[0]]), NULL)"
    result_df = replay(
        steps_df, state_df, apply_rule, "way string", "cells[0]", fast_path_expr
    )
    assert_rows(result_df, [(1, "sql 7"), (2, "rule 8"), (3, "rule 8")])


def test_connected_components_of_chain_star_and_pairs(session):
    expected = [
        set(range(150)),
        set(range(200, 300)),
        *({i, i + 1} for i in range(400, 420, 2)),
    ]
    edges = (
        [(i, i + 1) for i in range(149)]
        + [(200, i) for i in range(200, 300)]
        + [tuple(g) for g in expected[2:]]
    )
    labels = dict(
        connected_components(
            create_summary_df(session, edges * 2, "a bigint, b bigint")
        ).collect()
    )
    components = [
        {node for node in labels if labels[node] == label}
        for label in set(labels.values())
    ]
    assert sorted(components, key=min) == expected


def test_long_chain_of_key_conflicts_inserts_alternate_rows(session, tmp_path):
    feed = [
        (i, f"Holding {i // 2}", 1, f"Head {(i + 1) // 2}", D(1), D(1), D(1))
        for i in range(131)
    ]
    tables = {
        "employees": [(f"Head {i}",) for i in range(70)],
        "departments": [],
        "department_feed": feed,
    }
    loaded_df = loads.insert_ignore_any(session, write_store(tmp_path, tables))
    assert_rows(loaded_df.select("source_seq"), [(seq,) for seq in range(0, 131, 2)])


def test_long_rename_chain_cascades_to_login(session, tmp_path, target):
    renames = [(i, "rename", f"Name {i}", f"Name {i + 1}", None) for i in range(70)]
    tables = {
        **OFFICE_TABLES,
        "employees": [("Name 0",)],
        "auth_user": [("drifter", "Name 0")],
        "person_requests": renames,
    }
    result_df = people.person_requests_replay(
        session, write_store(tmp_path / "source", tables), target
    )
    assert_rows(result_df, [(i, "applied", "drifter") for i in range(70)])
    assert_rows(Store(session, target)["auth_user"], [("drifter", "Name 70")])


@pytest.mark.parametrize("last_note", ["Fine", None])
def test_statement_too_large_for_one_task_is_atomic(large, tmp_path, target, last_note):
    def build_update(seq, descriptor, statement_id, row=E5):
        return request(
            seq,
            "update",
            row,
            edited(row, descriptor=descriptor),
            statement_id,
            columns=["descriptor"],
        )

    bulk_updates = [build_update(seq, f"Draft {seq}", 2) for seq in range(2, 60)] + [
        build_update(60, last_note, 2, E1)
    ]
    tables = {
        "write_requests": [
            build_update(1, "First", 1),
            *bulk_updates,
            request(61, "delete", E5),
        ],
        "grant_statements": [
            (1, NOON, "grant", "role_head", "v_employment_head_edit", "all", None)
        ],
    }
    outcomes_df = view_writes.atomic_statement_replay(
        large, write_store(tmp_path / "source", OFFICE_TABLES | tables), target
    )

    bulk_outcome, deleted_note = (
        ((2, "committed", 59), "Draft 59")
        if last_note
        else ((2, "rolled_back", 0), "First")
    )
    expected = [(1, "committed", 1), bulk_outcome, (61, "committed", 1)]
    assert_rows(outcomes_df.select("statement_id", "outcome", "n_applied"), expected)
    assert (
        f"'{deleted_note}' -> ''"
        in Store(large, target)["audit_log"].filter("action = 'delete'").first().change
    )


def test_oversized_statements_for_different_people_are_evaluated_in_one_pass(
    large, tmp_path, target
):
    def build_update(seq, descriptor, statement_id, row):
        return request(
            seq,
            "update",
            row,
            edited(row, descriptor=descriptor),
            statement_id,
            columns=["descriptor"],
        )

    # Pad each statement with updates to nonexistent rows to make it oversized.
    requests = [
        build_update(100 * n + i, "Lost", n, edited(E5, fio=f"{n} {i}"))
        for n in (1, 2, 3)
        for i in range(14)
    ]
    requests += [
        build_update(150, "Kept", 1, E5),
        build_update(250, "Undone", 2, E1),
        build_update(251, None, 2, E1),
    ]
    requests += [
        request(260, "delete", E5),
        build_update(350, "Too late", 3, E5),
        request(400, "delete", E1),
    ]
    tables = {
        "write_requests": requests,
        "grant_statements": [
            (1, NOON, "grant", "role_head", "v_employment_head_edit", "all", None)
        ],
    }
    with patch.object(
        request_replay, "replay_by_person", wraps=request_replay.replay_by_person
    ) as replay_spy:
        outcomes_df = view_writes.atomic_statement_replay(
            large, write_store(tmp_path / "source", OFFICE_TABLES | tables), target
        )

    expected = [
        (1, "committed", 1),
        (2, "rolled_back", 0),
        (260, "committed", 1),
        (3, "committed", 0),
    ]
    assert_rows(
        outcomes_df.select("statement_id", "outcome", "n_applied"),
        [*expected, (400, "committed", 1)],
    )
    delete_log = " ".join(
        row.change
        for row in Store(large, target)["audit_log"]
        .filter("action = 'delete'")
        .collect()
    )
    assert "'Kept' -> ''" in delete_log and "'Backend' -> ''" in delete_log
    assert replay_spy.call_count == 2


def test_taint_propagates_through_long_chains(session, tmp_path):
    changes, expected = [], []
    for chain_id, length in enumerate((15, 20, 36)):
        rows = [
            edited(E5, dept_no=chain_id, position=f"Grade {i}")
            for i in range(length + 1)
        ]
        for i in range(length):
            changes.append(
                change(
                    len(changes) + 1,
                    rows[i],
                    rows[i + 1],
                    login="alice" if i else "svc_sync",
                )
            )
            expected.append((len(changes), i, 1))
    source = write_store(tmp_path, {"employment_changes": changes})
    assert_rows(forensics.tainted_transactions(session, source), expected)


def test_join_dimension_on_aggregate_uses_aqe_skew_join_unlike_plain_join(
    large, capsys
):
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    large.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    large.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = large.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(counts_df, "key", "left"), capsys
    )
    assert "skew=true" in get_executed_plan(
        join_dimension(skewed_df, counts_df, ["key"]), capsys
    )


def test_python_values_matches_pyarrow_to_pylist():
    values = [
        [{"a": "x", "b": D("0.10"), "c": 2**62}, None],
        None,
        [],
        [{"a": None, "b": None, "c": None}],
    ] * 3
    for array in (
        pa.array(values),
        pa.array(values)[2:9],
        pa.array([True, None, False]),
        pa.array(["", None]),
    ):
        assert python_values(array) == array.to_pylist()
