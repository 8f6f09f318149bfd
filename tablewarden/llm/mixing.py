"""Sample a corpus to match target source, language and topic shares jointly, using iterative proportional fitting.

Reweighting sources alone would shift the language distribution, and vice versa. Tokens are therefore aggregated per
cell (a combination of dimension values), and the cell weights are raked: scaled to each dimension's targets in turn
until they converge (Deming and Stephan, 1940). Documents are then sampled with their cell's probability.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.documents import (
    TEXT_HASH_SQL,
    WORDS_SQL,
    read_table,
    prepare_texts,
    uniform,
)
from tablewarden.operators.joins import broadcast_if_small, join_dimension
from tablewarden.session import max_group_rows, spool, spool_and_count

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")

TargetShares = Mapping[str, Mapping[str, float]]

# A weight of 1 samples every document in a cell. Weights may exceed 1, so cap them to prevent unbounded growth.
_MAX_WEIGHT = 1e6


def source_mixture(
    spark: SparkSession,
    source: str,
    targets: Mapping[str, Mapping] | None = None,
    budget: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to match target token shares by source, language and topic."""
    return sample_mixture(read_table(spark, source), targets, budget, seed=seed).drop(
        "text_hash"
    )


def vocabulary_topic_sql(n_topics: int = 8) -> str:
    """Build SQL for a fallback topic for unlabeled corpora: the MinHash of a text's long words, modulo ``n_topics``.

    Documents with more shared vocabulary are more likely to share a topic. No model is needed, and the labels have no
    semantic meaning.
    """
    long_words_sql = r"regexp_extract_all(text, r'\p{L}{6,}', 0)"
    return f"'topic_' || pmod(array_min(transform({long_words_sql}, word -> xxhash64(word))), {int(n_topics)})"


def sample_mixture(
    docs: DataFrame,
    targets: TargetShares | None = None,
    budget: float = 0.5,
    smoothing: float = 0.7,
    topic: str = vocabulary_topic_sql(),
    token_count_sql: str = f"size({WORDS_SQL})",
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with its cell, ``n_tokens``, calibrated ``probability`` and ``kept`` flag.

    ``budget`` is the fraction of all tokens to sample. ``targets`` assigns relative weights to the values of selected
    dimensions; values omitted from those dimensions get zero weight. In other dimensions, a value's weight is its
    token count raised to ``smoothing``, which downweights the largest ones. ``topic`` and ``token_count_sql`` are SQL
    expressions over ``docs``; the token count defaults to the word count.

    A null source, language or topic is treated as "". An empty or null text counts as one token. Sampling hashes
    ``seed``, the id and the text, so the result is the same for duplicate rows and across retries.
    """
    if unknown := set(targets or ()) - set(DIMENSIONS):
        raise ValueError(
            f"targets name {sorted(unknown)}, but the dimensions are {DIMENSIONS}"
        )
    extra_columns = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in ("doc_id", "text")
    ]
    dimension_exprs = (
        f"nvl(string({sql}), '') AS {name}"
        for name, sql in zip(DIMENSIONS, ("source", "lang", topic))
    )
    n_tokens_sql = f"greatest(bigint({token_count_sql}), 1) AS n_tokens"
    doc_stats = spool(
        prepare_texts(docs, *extra_columns).selectExpr(
            "doc_id", TEXT_HASH_SQL, *dimension_exprs, n_tokens_sql
        )
    )
    cells = doc_stats.groupBy(*DIMENSIONS).agg(F.expr("sum(n_tokens) AS tokens"))
    probabilities = rake_probabilities(
        cells, DIMENSIONS, targets or {}, budget, smoothing
    ).drop("tokens")
    is_sampled_sql = f"{uniform(seed, 'doc_id', 'text_hash')} < probability AS kept"
    docs_with_probability = join_dimension(
        doc_stats, broadcast_if_small(probabilities, probabilities.count()), DIMENSIONS
    )
    return docs_with_probability.selectExpr(
        "doc_id", *DIMENSIONS, "n_tokens", "probability", is_sampled_sql, "text_hash"
    )


def rake_probabilities(
    cells: DataFrame,
    dimensions: Sequence[str],
    targets: TargetShares,
    budget: float,
    smoothing: float,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Add a sampling ``probability`` to ``cells`` so that the expected sums of ``tokens`` match every target.

    Documents are never upsampled, so a value with too few tokens is fully included and stays below its target. Fitting
    stops once an iteration reallocates at most the fraction ``tolerance`` of the token budget.
    """
    cells, n_cells, total_tokens = spool_and_count(cells, "count(*)", "sum(tokens)")
    n_partitions = n_cells // max_group_rows(cells.sparkSession) + 1

    def join_marginals(
        df: DataFrame, dimension: str, marginals: DataFrame
    ) -> DataFrame:
        return join_dimension(df, broadcast_if_small(marginals, n_cells), [dimension])

    fitted = cells.selectExpr("*", f"{float(budget)}D AS weight")
    for dimension in dimensions:
        available_tokens = cells.groupBy(dimension).agg(F.expr("sum(tokens) AS tokens"))
        shares = available_tokens.select(
            dimension, _share(dimension, targets, smoothing).alias("share")
        )
        target_tokens = F.try_divide(
            F.col("share") * (budget * total_tokens),
            shares.selectExpr("sum(share)").scalar(),
        )
        fitted = join_marginals(
            fitted,
            dimension,
            shares.select(dimension, target_tokens.alias(f"{dimension}_target")),
        )
    fitted = spool(fitted.coalesce(n_partitions))

    for _ in range(max_iterations):
        fitted = fitted.withColumn("previous", F.expr("least(weight, 1)"))
        for dimension in dimensions:
            marginals = fitted.groupBy(dimension).agg(
                F.expr("sum(tokens * least(weight, 1)) AS expected")
            )
            scaled_weight = F.expr(
                f"least(nvl(weight * try_divide({dimension}_target, expected), 0), {_MAX_WEIGHT}D)"
            )
            fitted = (
                join_marginals(fitted, dimension, marginals)
                .withColumn("weight", scaled_weight)
                .drop("expected")
            )
        fitted, token_delta = spool_and_count(
            fitted.coalesce(n_partitions),
            "sum(tokens * abs(least(weight, 1) - previous))",
        )
        if token_delta <= tolerance * budget * total_tokens:
            break
    else:
        log.warning(
            "raking still moved %.0f of %d tokens in sweep %d",
            token_delta,
            total_tokens,
            max_iterations,
        )
    # Round away floating-point differences caused by the order in which partial sums are added.
    return fitted.selectExpr(
        *cells.columns, "round(least(weight, 1), 9) AS probability"
    )


def _share(dimension: str, targets: TargetShares, smoothing: float) -> Column:
    if dimension not in targets:
        return F.pow("tokens", smoothing)
    entries = (
        (F.lit(value), F.lit(float(weight)))
        for value, weight in targets[dimension].items()
    )
    return F.nvl(
        F.try_element_at(F.create_map(*chain.from_iterable(entries)), F.col(dimension)),
        F.lit(0.0),
    )
