"""Test that sequence packing preserves every token, adds little padding and uses first-fit decreasing."""

import random
import zlib
from collections import Counter
from itertools import accumulate

from tablewarden.llm.packing import first_fit, pack, packed_pieces, unpack_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    read_sample_rows,
    encode_token_bytes,
)
from tests.support import assert_rows


def expected_chunks(rows, capacity: int) -> list[tuple]:
    """Return ``(doc_id, start, doc_tokens, ids)`` for each document chunk of at most ``capacity`` tokens."""
    encoded = [(row[0], encode_token_bytes(row[1], 1)) for row in rows]
    return [
        (doc_id, start, len(ids) // 4, ids[4 * start : 4 * (start + capacity)])
        for doc_id, ids in encoded
        for start in range(0, len(ids) // 4, capacity)
    ]


def test_first_fit_tournament_tree_matches_linear_scan():
    rng = random.Random(6)
    for n_items in (0, 1, 2, 3, 64, 65, 500):
        lengths, remaining_capacity, expected = (
            [rng.randint(1, 20) for _ in range(n_items)],
            [20] * n_items,
            [],
        )
        for length in lengths:
            expected.append(
                next(i for i, free in enumerate(remaining_capacity) if free >= length)
            )
            remaining_capacity[expected[-1]] -= length
        assert first_fit(lengths, 20) == expected


def test_sample_packs_losslessly_with_little_padding(spark, sample):
    chunks = packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    reference_chunks = expected_chunks(read_sample_rows(sample), 2048)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), n)
        for doc_id, start, n, ids in reference_chunks
    ]
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)

    sequence_lengths = Counter()
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.995 * 2048 * len(sequence_lengths)


def test_sequences_contain_chunks_followed_by_padding(large):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, generate_text(i, 1 + i % 5)) for i in range(200)),
    ]
    packed = pack(corpus(large, rows), capacity=100, pad_id=9, group_pieces=60)
    sequences = packed.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences}) > 50
    for _, n_tokens, ids, chunks in sequences:
        lengths = [chunk.length for chunk in chunks]
        assert [*(chunk.offset for chunk in chunks), n_tokens] == list(
            accumulate(lengths, initial=0)
        )
        assert lengths == sorted(lengths, reverse=True) and n_tokens <= 100
        assert ids[4 * n_tokens :] == b"\x09\0\0\0" * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
    assert_rows(
        unpack_pieces(packed).select("doc_id", "start", "doc_tokens", "ids"),
        expected_chunks(rows, 100),
    )


def test_packing_is_independent_of_row_order(spark):
    rows = [(i // 2, f"tie {i % 10}") for i in range(60)]
    assert (
        pack(corpus(spark, rows), capacity=16).collect()
        == pack(corpus(spark, rows[::-1]), capacity=16).collect()
    )


def test_power_of_two_length_is_not_padded_and_empty_input_yields_no_sequences(spark):
    assert_rows(
        pack(corpus(spark, [(1, None), (2, "")])).select("n_tokens", "ids"),
        [(2, b"\1\0\0\0" * 2)],
    )
    assert pack(corpus(spark, [])).collect() == []
