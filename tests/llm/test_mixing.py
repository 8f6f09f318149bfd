"""Test that raking meets all marginal targets and matches a NumPy reference, and that sampling follows the result."""

import random
from collections import Counter

import numpy as np
import pytest

from tablewarden.llm.mixing import (
    DIMENSIONS,
    sample_mixture,
    rake_probabilities,
    source_mixture,
)
from tablewarden.session import create_summary_df
from tests.llm.corpora import EDGE_CASE_ROWS, assert_native_plan, corpus


def sum_by_dimension(rows, dimension: str, weight_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * weight_fn(row)
    return dict(totals)


def test_raking_matches_numpy_reference(large):
    tokens = np.random.default_rng(1).integers(100, 400, (6, 4, 2))
    shares = [
        np.array([3, 2, 2, 2, 2, 1]) / 12,
        np.array([2, 2, 1, 1]) / 6,
        np.array([1, 1]) / 2,
    ]
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 50:
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            0.2 * tokens.sum() * shares[axis] / fitted.sum(other_axes), other_axes
        )

    rows = [(*map(str, cell), int(n)) for cell, n in np.ndenumerate(tokens)]
    cells = create_summary_df(
        large, rows, "source string, lang string, topic string, tokens bigint"
    )
    targets = {
        name: {str(i): 7 * share for i, share in enumerate(marginal)}
        for name, marginal in zip(DIMENSIONS, shares)
    }
    actual = sorted(
        rake_probabilities(cells, DIMENSIONS, targets, 0.2, 1, tolerance=1e-5).collect()
    )
    assert [row.probability for row in actual] == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-4
    )


def test_sample_meets_smoothed_targets(spark, sample):
    mixture = source_mixture(spark, sample)
    rows = mixture.collect()
    assert len(rows) == len({row.doc_id for row in rows}) == 1000 and all(
        0 < row.probability <= 1 for row in rows
    )
    for dimension in DIMENSIONS:
        available = sum_by_dimension(rows, dimension, lambda row: 1)
        scale = 0.5 * sum(available.values()) / sum(n**0.7 for n in available.values())
        target_tokens = {value: scale * n**0.7 for value, n in available.items()}
        weighted_tokens = sum_by_dimension(rows, dimension, lambda row: row.probability)
        assert weighted_tokens == pytest.approx(
            {value: min(n, available[value]) for value, n in target_tokens.items()},
            rel=0.02,
        )
    assert_native_plan(mixture)


def test_sampling_meets_explicit_targets(spark):
    rng = random.Random(2)
    sources = rng.choices(["web", "books", "spam"], [6, 3, 1], k=9000)
    rows = [
        (i, "word " * rng.randint(5, 15), rng.choice(["en", "en", "de"]), name)
        for i, name in enumerate(sources)
    ]
    targets = {
        "source": {"web": 1, "books": 1, "absent": 5},
        "lang": {"en": 3, "de": 2},
        "topic": {"0": 1, "1": 2},
    }
    actual = sample_mixture(
        corpus(spark, rows), targets, budget=0.3, topic="doc_id % 2"
    ).collect()
    budget = 0.3 * sum(row.n_tokens for row in actual)
    expected_shares = [
        {"web": 0.5, "books": 0.5, "spam": 0},
        {"en": 0.6, "de": 0.4},
        {"0": 1 / 3, "1": 2 / 3},
    ]
    for dimension, shares in zip(DIMENSIONS, expected_shares):
        assert sum_by_dimension(
            actual, dimension, lambda row: row.kept / budget
        ) == pytest.approx(shares, abs=0.03)


def test_undersized_source_is_fully_sampled(spark):
    rows = [(i, "word", "en", "rare" if i < 5 else "web") for i in range(100)]
    actual = (
        sample_mixture(corpus(spark, rows), {"source": {"rare": 1, "web": 1}})
        .select("source", "probability")
        .distinct()
    )
    assert dict(actual.collect()) == pytest.approx(
        {"rare": 1, "web": 45 / 95}, abs=0.01
    )


def test_handles_edge_cases_and_empty_input(spark):
    actual = sample_mixture(corpus(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 < row.probability <= 1 and row.n_tokens >= 1 and row.kept is not None
        for row in actual
    )
    assert len({row for row in actual if row.doc_id == 6}) == 1
    assert [row[1:3] for row in actual if row.doc_id == 4] == [("", "")]
    assert sample_mixture(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        sample_mixture(corpus(spark, []), {"language": {"en": 1}})
