"""Test branch selection against a reference tree traversal, and chat format round trips. All turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby
from statistics import mean

from tablewarden.llm.chat import (
    CONTROL_STRINGS,
    compute_conversation_digests,
    format_reply_trees,
    formatted_conversations,
    parse_formatted_conversations,
)
from tablewarden.llm.reply_trees import turns_to_messages
from tablewarden.session import create_summary_df
from tests.llm.corpora import assert_native_plan, read_sample_rows
from tests.support import assert_rows

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_df_with_conflicting_columns(spark, rows, schema):
    return create_summary_df(spark, rows, schema).selectExpr(
        "*", "1 AS tree", "2 AS leaf_id", "3 AS block", "4 AS n"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows) -> list[tuple]:
    expected = []
    for conv_id, turns in groupby(sorted(rows), key=lambda row: row[0]):
        turns = [(role, text) for *_, role, text in turns]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return expected


def test_sample_conversations_round_trip(spark, sample):
    actual = compute_conversation_digests(formatted_conversations(spark, sample))
    assert_rows(
        actual.drop("formatted_chars"),
        expected_digests(read_sample_rows(sample, "conversations")),
    )
    assert_native_plan(actual)


def test_top_branches_match_reference_traversal(large):
    rng, rows, expected = random.Random(8), [], {}
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (2, 1), (17, 1), (45, 3), (60, 60), (30, 5)]
    ):
        paths, scores = {}, [
            rng.choice([0.0, 1.0, 2.0, None]) if i else 1.0 for i in range(size)
        ]
        for i in range(size):
            parent = rng.randrange(max(i - max_lookback, 0), i) if i else None
            paths[i] = [*paths.get(parent, ()), i]
            rows.append((conv_id, i, parent, "user", f"message {i}", scores[i]))
        leaf_paths = [
            path
            for i, path in paths.items()
            if not any(other[-2:-1] == [i] for other in paths.values())
        ]
        leaf_paths.sort(
            key=lambda path: (
                -mean(scores[i] for i in path if scores[i] is not None),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): [f"message {i}" for i in path]
            for rank, path in enumerate(leaf_paths[:3], 1)
        }
    rng.shuffle(rows)
    actual = parse_formatted_conversations(
        format_reply_trees(
            create_df_with_conflicting_columns(large, rows, MESSAGES_SCHEMA), per_tree=3
        )
    ).collect()
    assert {
        (row.conv_id, row.branch_rank): [turn.text for turn in row.turns]
        for row in actual
    } == expected


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        *[(1, 1, None, "user", "Hi", None)] * 2,
        (1, 2, 1, "assistant", "Hello é", 1.0),
        (1, 2, 1, "assistant", "Sent twice", 1.0),
        (1, 3, 1, "assistant", "Unrated", None),
        (1, None, 2, "user", "No id", 9.0),
        (2, 1, 99, None, None, None),
        (3, 1, 2, "user", "Circle", 5.0),
        (3, 2, 1, "user", "Circle", 5.0),
        (3, 3, 2, "user", "Below the circle", 5.0),
        (3, 4, 4, "user", "Own parent", 0.0),
        (None, 1, None, "user", "No tree", None),
        (None, 2, 1, "assistant", None, None),
    ]

    def format_turn(role: str, text: str) -> str:
        return f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>\n"

    actual = format_reply_trees(
        create_df_with_conflicting_columns(spark, rows, MESSAGES_SCHEMA)
    ).collect()
    assert {row.conv_id: (row.formatted, row.loss_spans) for row in actual} == {
        1: (format_turn("user", "Hi") + format_turn("assistant", "Hello é"), [(70, 8)]),
        2: (format_turn("", ""), []),
        3: (format_turn("user", "Own parent"), []),
        None: (
            format_turn("user", "No tree") + format_turn("assistant", ""),
            [(75, 0)],
        ),
    }
    assert (
        format_reply_trees(
            create_df_with_conflicting_columns(spark, [], MESSAGES_SCHEMA)
        ).collect()
        == []
    )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(9)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<<[[\\\\\\|>$1\n é😀",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    rows = [
        (
            i // 4,
            i % 4,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(1200)
    ]
    rows.append((-1, 0, "assistant", "long " * 200_000))
    for row in parse_formatted_conversations(
        format_reply_trees(
            turns_to_messages(
                create_df_with_conflicting_columns(spark, rows, TURNS_SCHEMA)
            )
        )
    ).collect():
        turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        assert row.turns == turns and row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert sum(map(row.formatted.count, CONTROL_STRINGS)) == 3 * len(turns)


def test_preserves_turns_with_null_duplicate_or_negative_numbers(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        *[(1, -3, None, None)] * 2,
    ]
    [actual] = parse_formatted_conversations(
        format_reply_trees(
            turns_to_messages(
                create_df_with_conflicting_columns(spark, rows, TURNS_SCHEMA)
            )
        )
    ).collect()
    assert actual.turns == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_orders_turns_in_mixed_regular_and_irregular_conversations(large):
    rows = [(1, turn, "user", str(turn)) for turn in (90, -4, 7)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (None, None, "user", "late"),
        (None, 5, "user", "early"),
    ]
    rows += [(3, 1, "user", "again")] * 50
    actual = parse_formatted_conversations(
        format_reply_trees(
            turns_to_messages(
                create_df_with_conflicting_columns(large, rows, TURNS_SCHEMA)
            )
        )
    ).collect()
    expected = {
        1: ["-4", "7", "90"],
        2: ["a", "b"],
        None: ["early", "late"],
        3: ["again"] * 50,
    }
    assert {
        row.conv_id: [turn.text for turn in row.turns] for row in actual
    } == expected


def test_text_is_shuffled_once_with_broadcast_disabled(large, tmp_path, capsys):
    turns = large.range(400).selectExpr(
        "id DIV 2 AS conv_id", "id % 2 AS turn", "'user' AS role", "string(id) AS text"
    )
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    formatted_conversations(large, str(tmp_path)).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search(r"\b(text|said|body|block|buf)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )
