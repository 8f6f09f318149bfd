"""Test that quality metrics match a pure Python reference and that thresholds adapt to each group."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewarden.llm import sketches
from tablewarden.llm.quality import (
    evaluate_quality,
    compute_text_stats,
    quality_verdicts,
)
from tablewarden.session import create_summary_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    corpus,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, collect_rows

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id: int | None, text: str | None, *_unused) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def insert_symbols(text: str) -> str:
    return text.replace(" ", "| ")


def test_sample_metrics_match_reference_and_clean_documents_pass(spark, sample):
    evaluated = quality_verdicts(spark, sample)
    assert_rows(
        evaluated.select(BASE_METRIC_COLUMNS),
        [reference_quality_metrics(*row) for row in read_sample_rows(sample)],
    )
    assert_native_plan(evaluated)

    keep_flags = dict(
        evaluated.filter("n_words >= 20").select("doc_id", "kept").collect()
    )
    labels = [
        (quality, keep_flags[doc_id])
        for doc_id, quality, _ in read_sample_rows(sample, "labels")
        if doc_id in keep_flags
    ]
    assert np.mean([is_kept for quality, is_kept in labels if quality]) > 0.97
    assert np.mean([is_kept for quality, is_kept in labels if not quality]) < 0.05


def test_metrics_match_reference_for_edge_cases_and_repetitive_text(large):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "b\r\n", "\n"]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n))) for n in range(90)),
        (99, "x " * 30_000),
    ]
    docs = corpus(large, rows)
    evaluated = evaluate_quality(docs)
    assert_rows(
        evaluated.select(BASE_METRIC_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert evaluated.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert_native_plan(compute_text_stats(docs))
    assert evaluate_quality(corpus(large, [])).collect() == []


def test_thresholds_adapt_per_source_with_fallback_for_small_groups(spark):
    rows = [(i, generate_text(i), "en", "books") for i in range(130)]
    rows += [
        (200 + i, insert_symbols(generate_text(-i)), "en", "forum") for i in range(60)
    ]
    rows += [
        (300 + i, insert_symbols(generate_text("copied junk")), "en", "books")
        for i in range(65)
    ]
    rows += [
        (400, insert_symbols(generate_text(400)), "en", "tiny"),
        (401, generate_text(401), "en", "tiny"),
    ]
    rows += [
        (402, generate_text(402).upper(), None, None),
        (403, generate_text(403), "xx", None),
    ]
    rejected = (
        evaluate_quality(corpus(spark, rows))
        .filter("NOT kept")
        .selectExpr("doc_id", "array_join(outliers, ',')")
    )
    assert_rows(
        rejected,
        [
            *((300 + i, "symbols") for i in range(65)),
            (400, "symbols"),
            (402, "capitals"),
        ],
    )


def test_sketches_merge_exactly_and_meet_relative_error_bound(spark):
    values = np.append(np.random.default_rng(3).lognormal(0, 2, 3000), np.zeros(500))
    rows = [("all", i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    rows = create_summary_df(spark, rows, "name string, part int, value double")
    partial_sketches = sketches.sketch(rows, ["name", "part"], "value")
    assert collect_rows(sketches.merge(partial_sketches, ["name"])) == collect_rows(
        sketches.sketch(rows, ["name"], "value")
    )

    quantiles = {"tenth": 0.1, "median": 0.5, "top": 0.99}
    [(_, n, *estimates)] = sketches.estimate_quantiles(
        partial_sketches, ["name"], quantiles
    ).collect()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert n == 3500 and estimates == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)
