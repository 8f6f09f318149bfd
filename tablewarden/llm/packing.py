"""Pack documents into training sequences using first-fit decreasing bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of a few thousand, and
each group is packed independently. Each group approximates the corpus's length distribution, so padding is barely
higher than with global packing, and no task holds more than one group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm.documents import split_batches, read_table, prepare_texts
from tablewarden.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    to_binary_array,
    flatten_to_bytes,
)
from tablewarden.operators.tasks import Batches, map_batches, map_groups

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint"
_SEQUENCE_SCHEMA = f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{_PIECE_SCHEMA}, offset bigint>>"

# Number of low bits in a sequence id that hold its index within the group. The high bits hold the group number.
_POSITION_BITS = 32


def packed_pieces(
    spark: SparkSession,
    source: str,
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pack documents into sequences and return the location of each document piece."""
    return unpack_pieces(
        pack(read_table(spark, source), tokenizer, capacity, end_id)
    ).drop("ids")


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    group_pieces: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, unpadded ``n_tokens``, ``ids`` and its ordered ``pieces``.

    Each document is encoded as its tokens followed by ``end_id``, so a null or empty text yields only that id. All rows
    are packed, including duplicates and null ids. ``ids`` are little-endian unsigned 32-bit integers, padded to
    ``capacity`` with ``pad_id`` unless ``n_tokens`` is a power of two. Sequence ids are unique but not consecutive.

    Groups average at most ``group_pieces`` pieces and are assigned by a hash seeded with ``seed``. Ties in length are
    broken by ``doc_id``, so the result is deterministic regardless of partitioning or retries.
    """
    [(max_pieces,)] = docs.selectExpr(
        f"sum(nvl(octet_length(text), 0) DIV {capacity} + 1)"
    ).collect()
    n_groups = (max_pieces or 0) // group_pieces + 1
    encoder = Encoder(docs.sparkSession, end_id, tokenizer)
    pieces = map_batches(
        prepare_texts(docs),
        partial(_tokenize_into_pieces, encoder=encoder, capacity=capacity),
        f"{_PIECE_SCHEMA}, ids binary",
    )
    pieces_with_group = pieces.selectExpr(
        "*", f"pmod(xxhash64({int(seed)}, doc_id, start, ids), {n_groups}) AS batch"
    )
    return map_groups(
        pieces_with_group,
        "batch",
        lambda group: _pack_group(group, encoder.dtype, capacity, pad_id),
        _SEQUENCE_SCHEMA,
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's ``ids`` and their checksum."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    pieces = sequences.selectExpr(
        "sequence_id", "ids AS packed", "inline(pieces)"
    ).selectExpr(
        "*",
        f"substring(packed, int({bytes_per_token} * offset + 1), int({bytes_per_token} * length)) AS ids",
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length, in order, to the first bin with enough free space and return the bin indices.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so lookups
    and updates take logarithmic time (Johnson, "Fast Algorithms for Bin Packing", 1974).
    """
    first_leaf = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * first_leaf)
    bins = []
    for length in lengths:
        node = 1
        while node < first_leaf:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins.append(node - first_leaf)
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def _tokenize_into_pieces(batches: Batches, encoder: Encoder, capacity: int) -> Batches:
    for batch in split_batches(batches):
        ids, doc_bounds = encoder.encode(batch["text"])
        doc_tokens = np.diff(doc_bounds)
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = (
            np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
        ) * capacity
        token_bounds = np.append(doc_bounds[doc_indices] + starts, len(ids))
        pieces = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(token_bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, token_bounds),
        }
        yield pa.record_batch(pieces)


def _pack_group(
    pieces: pa.Table, dtype: np.dtype, capacity: int, pad_id: int
) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "ids")),
        ]
    )
    bins = np.array(first_fit(pieces["length"].to_pylist(), capacity))
    [pieces] = (
        pieces.take(np.argsort(bins, kind="stable")).combine_chunks().to_batches()
    )

    piece_bounds = np.append(0, np.cumsum(np.bincount(bins)))
    token_bounds = np.append(0, np.cumsum(pieces["length"].to_numpy()))
    n_tokens = np.diff(token_bounds[piece_bounds])
    offsets = token_bounds[:-1] - token_bounds[piece_bounds][np.sort(bins)]
    padded_lengths = np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    tokens = flatten_to_bytes(pieces["ids"])[0].view(dtype).astype(TOKEN_ID_DTYPE)
    ids = np.insert(
        tokens,
        np.repeat(token_bounds[piece_bounds[1:]], padded_lengths - n_tokens),
        pad_id,
    )

    piece_metadata = pieces.drop_columns(["ids", "batch"]).append_column(
        "offset", pa.array(offsets)
    )
    sequences = {
        "sequence_id": (pieces["batch"][0].as_py() << _POSITION_BITS)
        + np.arange(len(n_tokens)),
        "n_tokens": n_tokens,
        "ids": to_binary_array(ids, np.append(0, np.cumsum(padded_lengths))),
        "pieces": pa.ListArray.from_arrays(
            pa.array(piece_bounds, pa.int32()), piece_metadata.to_struct_array()
        ),
    }
    return pa.table(sequences)
