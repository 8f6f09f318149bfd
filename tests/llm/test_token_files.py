"""Test that tokens round-trip losslessly through PFOR block encoding and token files."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tablewarden.llm import pfor
from tablewarden.llm.token_files import TokenFiles, token_export, write_token_files
from tablewarden.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    read_sample_rows,
    encode_token_bytes,
)
from tests.support import assert_rows


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 3000])
def test_pfor_blocks_round_trip(size, percentile):
    rng = np.random.default_rng(size)
    random_values = rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)
    for values in (
        random_values,
        random_values % 50_000,
        np.full(size, 2**32 - 1),
        rng.choice([0, 2**32 - 1], size),
    ):
        data, block_offsets = pfor.encode(values, percentile)
        assert np.array_equal(pfor.decode(data, block_offsets)[:size], values)
        assert np.array_equal(
            pfor.decode(data, block_offsets[1:2])[: max(size - 128, 0)], values[128:256]
        )


def test_pfor_patches_outliers_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 8
    values[[5, 77]] = 1000 + (300 << 3) + 1, 1000 + (2 << 3)
    data = pfor.encode(values)[0].tobytes()
    assert data[:7] == (1000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert data[7 + 3 * 16 :] == bytes([5, 77]) + (300).to_bytes(2, "little") + (
        2
    ).to_bytes(2, "little")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r  \u0085　.,'!-_@19éßЖ語😀\x00\x1c",
        " ",
        "  ",
        "'s",
        "ll",
        "the",
        "Z",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    encoder = Encoder(spark, 7, str(Path(os.environ["TOKENIZER_DIR"], name)))
    for batch in (texts[:2500], texts[2000:], ["", ""]):
        ids, offsets = encoder.encode(pa.array(["sliced off", *batch])[1:])
        actual = [
            ids[start:stop].astype("<u4").tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ]
        assert actual == [encode_token_bytes(text, 7, name) for text in batch]


def test_sample_export_is_ordered_and_round_trips(large, sample, target):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    encoded = {
        doc_id: encode_token_bytes(text, 2)
        for doc_id, text, *_ in sorted(read_sample_rows(sample))
    }
    offsets = accumulate((len(ids) // 4 for ids in encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), offsets)
    ]
    assert_rows(token_export(large, sample, target), expected)

    shards = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted(Path(target, "pages").glob("part-*"))
    ]
    assert len(shards) > 1 and [
        doc_id for shard in shards for page in shard for doc_id in page
    ] == list(encoded)

    files = TokenFiles(large, target)
    stream = b"".join(encoded.values())
    for start, stop in [
        (-5, 1),
        (100_001, 400_000),
        (files.n_tokens - 3, files.n_tokens + 9),
        (7, 7),
    ]:
        actual = b"".join(
            ids for _, ids in sorted(files.stretch(start, stop).collect())
        )
        assert actual == stream[4 * max(start, 0) : 4 * stop]


def test_writes_all_edge_case_rows(spark, target):
    actual = (
        write_token_files(corpus(spark, EDGE_CASE_ROWS), target, end_id=70_000)
        .documents()
        .orderBy("start")
        .collect()
    )
    expected = [
        (doc_id, encode_token_bytes(text, 70_000))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )


def test_empty_input_yields_empty_stream_and_overwrite_is_rejected(spark, target):
    files = write_token_files(corpus(spark, []), target)
    assert files.n_tokens == 0 and files.documents().collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(corpus(spark, []), target)
