"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing for candidate generation.

Fingerprints are deduplicated first, so exact duplicates add no further cost. Distinct fingerprints are bucketed by
``golay.bucket_keys``, and Hamming distances are verified within each bucket. Each task emits a spanning forest of the
edges it finds instead of all matching pairs, and a connected components pass merges the forests.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.documents import (
    TEXT_HASH_SQL,
    split_batches,
    read_table,
    prepare_texts,
)
from tablewarden.llm.golay import MAX_DISTANCE, bucket_keys
from tablewarden.operators.components import connected_components, find_component_roots
from tablewarden.operators.joins import broadcast_if_small, join_dimension
from tablewarden.operators.tasks import Batches, map_batches
from tablewarden.session import checkpoint, checkpoint_and_count, spool

SEED = 42

_ROWS_AT_ONCE = 200_000
_LINKS_AT_ONCE = 500_000


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents whose SimHash fingerprints are transitively connected by small Hamming distances."""
    return group_near_duplicates(
        read_table(spark, source), shingle_words, max_distance
    ).drop("text_hash")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Return one row per document with its hex ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints that differ in at most ``max_distance`` bits are connected, with no false negatives. ``component_id``
    is the smallest id in the component, and that document is kept; a null id is kept only if the component has no other
    id. Texts with no words, including nulls, have fingerprint zero and are matched like any other.
    """
    texts = prepare_texts(docs).selectExpr("doc_id", TEXT_HASH_SQL, "text")
    schema = "doc_id bigint, text_hash bigint, node bigint"
    fingerprints = spool(
        map_batches(
            texts, partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )
    distinct_nodes = checkpoint(
        fingerprints.groupBy("node").agg(F.expr("min(doc_id) AS first_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_nodes.selectExpr("node"), max_distance, block_rows
        )
    )
    members = join_dimension(distinct_nodes, components, ["node"]).selectExpr(
        "node", "first_id", "nvl(component, node) AS component"
    )
    members = checkpoint(members)
    representatives = members.groupBy("component").agg(
        F.expr("min(first_id) AS component_id")
    )
    return join_dimension(
        fingerprints, join_dimension(members, representatives, ["component"]), ["node"]
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "component_id",
        "doc_id <=> component_id AS kept",
        "text_hash",
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with too few words yields one shorter shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4, block_rows: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all near-duplicate pairs of the distinct ``node`` values.

    Buckets larger than ``block_rows`` are hash-partitioned into blocks of about that size, and each pair of blocks
    forms a comparison cell. This distributes skewed buckets across the cluster without skipping any comparison.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find every pair up to {MAX_DISTANCE} bits apart, not {max_distance}"
        )
    bucketed = map_batches(fingerprints, _assign_bucket_keys, "key int, node bigint")
    skewed_buckets = (
        bucketed.groupBy("key")
        .agg(F.expr(f"int(ceil(count(*) / {block_rows})) AS n_blocks"))
        .filter("n_blocks > 1")
    )
    blocks = join_dimension(
        bucketed, broadcast_if_small(*checkpoint_and_count(skewed_buckets)), ["key"]
    ).selectExpr("*", "int(pmod(xxhash64(node), n_blocks)) AS block")
    other_blocks_sql = (
        "explode_outer(array_remove(sequence(0, n_blocks - 1), block)) AS partner"
    )
    cell_sql = "IF(partner IS NULL, key, xxhash64(key, least(block, partner), greatest(block, partner))) AS cell"
    cells = (
        blocks.selectExpr("*", other_blocks_sql)
        .selectExpr(cell_sql, "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_batches(
        cells,
        partial(_find_edges_by_cell, max_distance=max_distance),
        "b bigint, a bigint",
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches(batches):
        fingerprints = [
            compute_simhash(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "node", pa.array(fingerprints, pa.int64())
        )


def _assign_bucket_keys(batches: Batches) -> Batches:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        row_indices, keys = bucket_keys(nodes)
        yield pa.record_batch({"key": keys, "node": nodes[row_indices]})


def _find_edges_by_cell(batches: Batches, max_distance: int) -> Batches:
    """Yield edges from rows sorted by cell, buffering the last cell until it is known to be complete."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["node"].to_numpy()]]
        )
        if buffer.shape[1] >= _ROWS_AT_ONCE:
            last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield _find_spanning_edges(*buffer[:, :last_cell_start], max_distance)
            buffer = buffer[:, last_cell_start:]
    yield _find_spanning_edges(*buffer, max_distance)


def _find_spanning_edges(
    cells: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches by comparing rows at increasing offsets, vectorized across all cells."""
    n_following = (
        np.searchsorted(cells, cells, side="right") - np.arange(len(cells)) - 1
    )
    row_indices = np.argsort(-n_following, kind="stable")
    ordered_nodes = nodes[row_indices]
    n_rows_by_offset = len(row_indices) - np.cumsum(np.bincount(n_following))
    edges, n_edges = [np.empty((2, 0), np.int64)], 0
    for offset, n_rows in enumerate(n_rows_by_offset[:-1].tolist(), 1):
        left = ordered_nodes[:n_rows]
        right = nodes[offset:][row_indices[:n_rows]]
        match_indices = np.flatnonzero(
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        edges.append(np.array([left[match_indices], right[match_indices]]))
        if (n_edges := n_edges + len(match_indices)) > _LINKS_AT_ONCE:
            edges = [np.array(find_component_roots(*np.hstack(edges)))]
            n_edges = 0
    return pa.record_batch(
        list(find_component_roots(*np.hstack(edges))), names=["b", "a"]
    )
