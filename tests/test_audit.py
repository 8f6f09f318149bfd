"""Tests for audit message formatting, audit log appends, value recovery and point-in-time restore."""

import json
from datetime import timedelta

import pytest

from tablewarden import Store
from tablewarden.operators import replay
from tablewarden.operators.audit import compute_column_diff
from tablewarden.plans import audit, history, view_writes
from tests.models import (
    EMPLOYMENT_COLUMNS,
    ReferenceDatabase,
    format_audit_line,
    deduplicate_and_sort_by_seq,
)
from tests.seeds import E1, E3, E5, NOON, OFFICE_TABLES, D, change, edited, request
from tests.support import assert_rows, read_store, collect_rows, write_store


def test_audit_line_format(spark, tmp_path):
    changes = [
        change(1, E5, edited(E5, descriptor="Mobile")),
        change(2, E5, edited(E5, position="Аналитик")),
        change(3, E5, E5),
        change(4, E1, None),
        change(5, edited(E5, descriptor=""), edited(E5, descriptor=None)),
    ]
    expected_lines = [
        "(Denis,1,Инженер) descriptor: 'Frontend' -> 'Mobile'",
        "(Denis,1,Инженер) position: 'Инженер' -> 'Аналитик'",
        "(Denis,1,Инженер) ",
        "(Cristian,1,Инженер) dept_name: 'Отдел 1' -> ''; dept_no: '1' -> ''; descriptor: 'Backend' -> ''; "
        "fio: 'Cristian' -> ''; position: 'Инженер' -> ''; share: '0.60' -> ''",
        "(Denis,1,Инженер) descriptor: '' -> ''",
    ]
    source = write_store(tmp_path, {"employment_changes": changes})
    assert_rows(
        audit.audit_change_text(spark, source), enumerate(expected_lines, start=1)
    )


def test_column_diff_supports_any_flat_schema(spark):
    changes_df = spark.sql(
        """SELECT 1 AS seq,
                  named_struct("owner's name", 'a', 'due', DATE '2025-01-01', 'paid', false) AS old_row,
                  named_struct("owner's name", 'b', 'due', date(NULL), 'paid', false) AS new_row"""
    )
    assert_rows(
        compute_column_diff(changes_df),
        [(1, "owner's name", "a", "b"), (1, "due", "2025-01-01", None)],
    )


def test_json_row_images_round_trip(spark, tangled):
    exported = sorted(audit.audit_row_json(spark, tangled).collect())
    for row, expected in zip(
        exported,
        deduplicate_and_sort_by_seq(read_store(tangled)["employment_changes"]),
        strict=True,
    ):
        images = {
            side: json.loads(row[f"{side}_json"], parse_float=D)
            for side in ("old", "new")
        }
        assert row.field_names == ",".join(sorted(images["old"] | images["new"]))
        for side, image in images.items():
            assert image == (expected[f"{side}_row"] or {})
            share = image.get("share")
            assert row[f"{side}_share"] == (None if share is None else str(share))
            assert share is None or share.as_tuple().exponent == -2


def test_append_assigns_ordered_ids_and_is_idempotent(spark, tangled, tmp_path, target):
    tables = read_store(tangled)
    changes = deduplicate_and_sort_by_seq(tables["employment_changes"])
    initial_source = write_store(
        tmp_path / "earlier",
        {"audit_log": tables["audit_log"], "employment_changes": changes[:100]},
    )
    initial_log = collect_rows(audit.audit_log_append(spark, initial_source, target))
    initial_parts = Store(spark, target).parts("audit_log")
    full_log = collect_rows(audit.audit_log_append(spark, tangled, target))

    assert (
        initial_log
        <= full_log
        == collect_rows(audit.audit_log_append(spark, tangled, target))
    )
    assert Store(spark, target).parts("audit_log")[:2] == initial_parts
    existing_entries = sorted((*row.values(), None) for row in tables["audit_log"])
    lines = dict(audit.audit_change_text(spark, tangled).collect())
    new_entries = [
        (c["username"], c["action"].lower(), lines[c["seq"]], c["changed_on"], c["seq"])
        for c in changes
    ]
    sorted_entries = sorted(full_log.elements())
    assert sorted_entries[: len(existing_entries)] == existing_entries
    assert [row[1:] for row in sorted_entries[len(existing_entries) :]] == new_entries
    assert len({row[0] for row in sorted_entries}) == len(sorted_entries)


def test_values_recovered_from_audit_text_match_column_diff(spark, sample, target):
    entries_df = (
        audit.audit_log_append(spark, sample, target)
        .selectExpr("id", "source_seq")
        .dropna()
    )
    recovered_df = audit.audit_log_recover_values(spark, target).join(entries_df, "id")
    assert_rows(
        recovered_df.select("source_seq", "column_name", "old_value", "new_value"),
        collect_rows(audit.audit_column_diff(spark, sample)),
    )


def test_values_containing_delimiters_are_recovered_or_flagged_ambiguous(
    spark, tmp_path
):
    # Synthetic descriptors that contain audit line delimiters.
    arrow_text = "moved 'a' -> 'b'"
    field_text = "x'; share: 'y"
    key_text = "a) fio: b\n"
    changes = [
        change(1, None, edited(E5, descriptor=arrow_text)),
        change(2, edited(E5, descriptor=arrow_text), None),
        change(3, edited(E5, descriptor=arrow_text), edited(E5, descriptor="it's")),
        change(4, edited(E5, descriptor=field_text), edited(E5, descriptor=key_text)),
        change(5, edited(E5, descriptor=key_text), edited(E5, descriptor=field_text)),
    ]
    source = write_store(tmp_path, {"employment_changes": changes, "audit_log": []})
    audit.audit_log_append(spark, source, source)
    descriptors_df = audit.audit_log_recover_values(spark, source).filter(
        "column_name = 'descriptor'"
    )
    unambiguous = [
        (None, arrow_text),
        (arrow_text, None),
        (field_text, key_text),
        (key_text, field_text),
    ]
    expected = [(*values, True) for values in unambiguous] + [
        (arrow_text, "it's", False)
    ]
    assert_rows(descriptors_df.select("old_value", "new_value", "is_certain"), expected)


@pytest.mark.parametrize("session", ["spark", "large"])
def test_reverting_audit_log_restores_original_table(
    request, session, tangled, tmp_path
):
    model = ReferenceDatabase(read_store(tangled))
    original_rows = model.rows("employment")
    model.replay_view_requests()
    log = [(entry_id, *entry[:3], NOON) for entry_id, entry in enumerate(model.audit)]
    source = write_store(
        tmp_path, {"employment": model.rows("employment"), "audit_log": log}
    )
    spark = request.getfixturevalue(session)
    assert set(original_rows) != set(model.rows("employment"))
    assert_rows(
        history.table_before_snapshot(spark, source, at=NOON - timedelta(seconds=1)),
        original_rows,
    )
    assert_rows(
        history.table_before_snapshot(spark, source, at=NOON), model.rows("employment")
    )


def test_interleaved_statements_can_be_reverted_from_audit_log(spark, tmp_path, target):
    def build_update(seq, row, statement_id):
        return request(
            seq,
            "update",
            row,
            edited(row, descriptor=f"Note {seq}"),
            statement_id,
            columns=["descriptor"],
        )

    requests = [build_update(1, E1, 1), build_update(2, E5, 2), build_update(3, E5, 1)]
    grants = [(1, NOON, "grant", "role_head", "v_employment_head_edit", "all", None)]
    source = write_store(
        tmp_path / "source",
        {**OFFICE_TABLES, "write_requests": requests, "grant_statements": grants},
    )
    view_writes.atomic_statement_replay(spark, source, target)
    assert_rows(
        history.table_before_snapshot(spark, target, at=NOON - timedelta(days=1)),
        OFFICE_TABLES["employment"],
    )

    write_store(
        tmp_path / "source", {"write_requests": [*requests, build_update(4, E5, 1)]}
    )
    view_writes.atomic_statement_replay(spark, target, target)
    assert_rows(
        Store(spark, target)["late_requests"].select("seq", "reason"),
        [(4, "statement_decided")],
    )
    assert edited(E5, descriptor="Note 2") in collect_rows(
        Store(spark, target)["employment"]
    )


@pytest.mark.parametrize("shortcut_rows", [0, 64])
def test_restore_reports_inconsistent_entries_without_overwriting(
    spark, tmp_path, target, monkeypatch, shortcut_rows
):
    monkeypatch.setattr(replay, "MAX_SHORTCUT_ROWS", shortcut_rows)

    def build_entry(entry_id, action, old_row, new_row):
        line = format_audit_line(
            action,
            *(row and dict(zip(EMPLOYMENT_COLUMNS, row)) for row in (old_row, new_row)),
        )
        return entry_id, "alice", action, line, NOON

    # This synthetic descriptor contains the "->" delimiter, so its audit entry can be parsed in two ways.
    ambiguous_row = edited(E3, descriptor="moved 'a' -> 'b'")
    log = [
        build_entry(1, "delete", edited(E5, descriptor="Older"), None),
        build_entry(
            2, "update", edited(E1, position="Cook"), edited(E1, position="Baker")
        ),
        build_entry(3, "update", ambiguous_row, E3),
        build_entry(4, "update", E1, E1),
        (5, "alice", "update", "torn line", NOON),
    ]
    source = write_store(
        tmp_path / "source", {"employment": [E1, E3, E5], "audit_log": log}
    )
    assert_rows(
        history.table_before_snapshot(spark, source, target), [E1, ambiguous_row, E5]
    )
    expected_reasons = [
        (1, "key_taken"),
        (2, "row_missing"),
        (3, "guessed"),
        (5, "unreadable"),
    ]
    assert_rows(Store(spark, target)["restore_misfits"], expected_reasons)
