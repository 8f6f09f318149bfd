"""Test SimHash clusters against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tablewarden.llm import golay, simhash
from tablewarden.operators.components import connected_components
from tablewarden.session import create_summary_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, read_sample_rows
from tests.support import assert_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance: int = 4) -> set[frozenset]:
    clusters = set()
    for value in set(fingerprints):
        neighbors = {
            cluster
            for cluster in clusters
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance
                for other in cluster
            )
        }
        clusters = clusters - neighbors | {frozenset({value}).union(*neighbors)}
    return clusters


def reference_simhash_dedup(rows) -> list[tuple]:
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    expected = []
    for cluster in cluster_fingerprints(value for _, value in fingerprints):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in cluster
        ]
        keep_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{value:016x}", keep_id, doc_id == keep_id)
            for doc_id, value in members
        ]
    return expected


def test_fingerprints_within_hamming_distance_four_share_bucket_key():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(5)
        for bits in combinations(range(64), n)
    ]
    for masks in np.array_split(np.array(flip_masks, np.uint64).view(np.int64), 20):
        values = np.random.default_rng(masks[0] % 1000).integers(
            -(2**63), 2**63, len(masks)
        )
        original_keys, flipped_keys = (
            rows << 32 | keys
            for rows, keys in map(golay.bucket_keys, (values, values ^ masks))
        )
        matched_rows = (
            np.intersect1d(original_keys, flipped_keys, assume_unique=True) >> 32
        )
        assert np.bincount(matched_rows, minlength=len(masks)).all()


def test_unrelated_fingerprints_rarely_share_bucket_key():
    _, keys = golay.bucket_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert (
        len(keys) < 36 * 20_000
        and (bucket_sizes * (bucket_sizes - 1)).sum() < 5e-5 * 20_000**2
    )


def test_sample_matches_brute_force(spark, sample):
    assert_rows(
        simhash.near_duplicates(spark, sample),
        reference_simhash_dedup(read_sample_rows(sample)),
    )


def test_handles_edge_cases_duplicates_and_near_duplicates(spark):
    original = generate_text("original", 60)
    rows = [
        *EDGE_CASE_ROWS,
        (9, "a b"),
        (10, "A  B"),
        (11, "a b c d e"),
        *((100 + i, original) for i in range(50)),
    ]
    rows += [(200 + i, f"{original} {generate_text(i, 1)}") for i in range(50)]
    actual = simhash.group_near_duplicates(corpus(spark, rows), block_rows=8)
    assert_rows(actual.drop("text_hash"), reference_simhash_dedup(rows))
    assert simhash.group_near_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("max_distance", [2, 4])
def test_preserves_connectivity_with_skewed_buckets_and_long_chains(
    large, monkeypatch, max_distance
):
    large.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    monkeypatch.setattr(simhash, "_ROWS_AT_ONCE", 500)
    monkeypatch.setattr(simhash, "_LINKS_AT_ONCE", 50)
    rng = random.Random(4)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.choice([1, 2, 3, 4, 4, 4, 4, 5])))
    values = (
        np.array(
            list({*chain, *(flip_random_bits(center, 3) for _ in range(60))}), np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    edges = simhash.find_near_duplicate_edges(
        create_summary_df(large, list(zip(values)), "node bigint"),
        max_distance,
        block_rows=5,
    )
    labels = dict(connected_components(edges).collect())
    actual = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert actual == {
        cluster
        for cluster in cluster_fingerprints(values, max_distance)
        if len(cluster) > 1
    }


def test_rejects_distance_beyond_bucket_key_guarantee(spark):
    with pytest.raises(ValueError):
        simhash.find_near_duplicate_edges(spark.range(1).toDF("node"), 5)
