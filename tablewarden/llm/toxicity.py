"""Toxicity classification using multiple-instance learning.

Labels are per document, although only a sentence or two may be toxic. Each sentence gets a logistic score from its
words and their stems, and a document is toxic unless all its sentences are non-toxic (a noisy-or).
Fitting this model to the document labels yields sentence scores, which identify the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.documents import (
    split_batches,
    read_table,
    sentences,
    prepare_texts,
    uniform,
)
from tablewarden.operators.joins import broadcast_if_small
from tablewarden.operators.tasks import Batches, map_batches, iter_tuples
from tablewarden.session import spool_and_count

IS_HELD_OUT_SQL = "nvl(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"

_WORD_PATTERN = re.compile(r"[^\W_]+")
_STEM_LENGTHS = range(4, 9)
_WORD_CACHE_SIZE = 1 << 18
_TOXIC_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's log-odds are ``bias`` plus the ``weights`` of each word's features."""

    bias: float
    weights: Mapping[str, float]


def toxicity_scores(
    spark: SparkSession, source: str, max_documents: int = 20_000
) -> DataFrame:
    """Train on an 80% split of ``labels``, then score every document and flag the held-out 20%."""
    docs = read_table(spark, source)
    model = train_toxicity_model(
        docs,
        read_table(spark, source, "labels").filter(f"NOT {IS_HELD_OUT_SQL}"),
        max_documents,
    )
    prediction_expr = "int(score >= 0.5) AS predicted"
    return score(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT_SQL} AS held_out",
        "score",
        prediction_expr,
        "offending",
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 200_000_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` is 0 or 1 in ``labels``. Null ids and null labels are ignored.

    Sampling is hash-based: at most ``max_documents`` labelled ids, downsampled to about ``max_bytes`` of text.
    Texts are deduplicated and count as toxic if any copy is. Spark selects the ``max_features`` features most
    associated with toxic documents and maps each sentence to their indices. Only these index lists are collected for
    the optimiser. With no toxic examples, the model scores everything near zero.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = (
        doc_labels.agg(F.expr("bool_or(boolean(toxic)) AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts_df = docs.selectExpr("doc_id", "nvl(CAST(text AS STRING), '') AS text")
    labels_by_text = texts_df.join(
        broadcast_if_small(doc_labels, max_documents), "doc_id"
    ).groupBy("text")
    deduplicated_df = labels_by_text.agg(F.expr("bool_or(toxic) AS toxic"))
    sample_df, total_bytes, n_toxic, n_docs = spool_and_count(
        deduplicated_df, "sum(octet_length(text))", "count_if(toxic)", "count(*)"
    )
    sample_df = sample_df.filter(f"{uniform(0, 'text')} * {total_bytes} <= {max_bytes}")

    vocabulary = _select_toxic_features(
        sample_df, (n_toxic + 1) / (n_docs + 2), max_features
    )
    featurize = partial(
        _featurize_sentences,
        numbers={feature: index for index, feature in enumerate(vocabulary)},
    )
    schema = "toxic boolean, place bigint, n_plain int, sentences array<array<int>>"
    bags = map_batches(
        sample_df.selectExpr("toxic", "xxhash64(text) AS place", "text"),
        featurize,
        schema,
    ).toArrow()
    bias, weights = _maximise_likelihood(bags.sort_by("place"), len(vocabulary))
    return ToxicityModel(
        bias,
        {
            feature: weight
            for feature, weight in zip(vocabulary, weights.tolist())
            if weight
        },
    )


def score(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Return each document's ``score`` from 0 to 1 and its ``offending`` sentences as character ranges.

    Offending sentences are those that reach ``min_sentence_score``, or the highest-scoring one if only the whole
    document does. A text with no words, including a null or empty one, scores 0.
    """
    schema = "doc_id bigint, score double, offending array<struct<start int, stop int, score double>>"
    return map_batches(
        prepare_texts(docs),
        partial(_score_batches, model=model, threshold=min_sentence_score),
        schema,
    )


def features(word: str) -> list[str]:
    """Return the word, marked by a trailing space, and its prefix stems, which generalise to unseen inflections."""
    return [
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _select_toxic_features(
    sample_df: DataFrame, toxic_rate: float, max_features: int
) -> list[str]:
    """Select features found in two or more toxic documents that at least triple the odds, most significant first."""
    counts_by_feature = map_batches(
        sample_df, _count_features, "feature string, toxic boolean, n bigint"
    ).groupBy("feature")
    totals_df = counts_by_feature.agg(
        F.expr("sum(IF(toxic, n, 0)) AS n_toxic"), F.expr("sum(n) AS n")
    )
    prior_odds = toxic_rate / (1 - toxic_rate)
    candidates_df = totals_df.filter(
        f"n_toxic >= 2 AND n_toxic >= 3 * {prior_odds}D * (n - n_toxic)"
    )
    ranked_df = candidates_df.orderBy(
        F.expr(f"({toxic_rate}D * n - n_toxic) / sqrt(n)"), "feature"
    )
    return [row.feature for row in ranked_df.limit(max_features).collect()]


def _count_features(batches: Batches) -> Batches:
    get_features = lru_cache(_WORD_CACHE_SIZE // 4)(features)
    for batch in split_batches(batches):
        counts_by_label = {True: Counter(), False: Counter()}
        for text, is_toxic in iter_tuples(batch, "text", "toxic"):
            counts_by_label[is_toxic].update(
                set(chain.from_iterable(map(get_features, set(_tokenize(text)))))
            )
        for is_toxic, counts in counts_by_label.items():
            if counts:
                yield pa.record_batch(
                    {
                        "feature": list(counts),
                        "toxic": [is_toxic] * len(counts),
                        "n": [*counts.values()],
                    }
                )


def _featurize_sentences(batches: Batches, numbers: Mapping[str, int]) -> Batches:
    """Convert each document's sentences to lists of feature indices. Those with words but no features are only counted."""
    get_feature_indices = lru_cache(_WORD_CACHE_SIZE)(
        lambda word: [numbers[f] for f in features(word) if f in numbers]
    )
    for batch in split_batches(batches):
        n_featureless, doc_features = [], []
        for (text,) in iter_tuples(batch, "text"):
            sentence_words = filter(None, map(_tokenize, sentences(text)))
            sentence_features = [
                list(chain.from_iterable(map(get_feature_indices, words)))
                for words in sentence_words
            ]
            doc_features.append([indices for indices in sentence_features if indices])
            n_featureless.append(len(sentence_features) - len(doc_features[-1]))
        bags = batch.drop_columns("text").append_column(
            "n_plain", pa.array(n_featureless, pa.int32())
        )
        yield bags.append_column(
            "sentences", pa.array(doc_features, pa.list_(pa.list_(pa.int32())))
        )


def _maximise_likelihood(
    bags: pa.Table,
    n_features: int,
    l1_penalty: float = 0.5,
    n_steps: int = 400,
    learning_rate: float = 0.1,
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights by maximum likelihood, using Adam with L1 regularisation.

    Weights are constrained to be non-negative so that no word can cancel out a toxic one. The penalty is ramped up
    gradually, since the evidence for a feature is diluted across all sentences until the offending ones stand out.
    """
    is_toxic, n_featureless = (bags[name].to_numpy() for name in ("toxic", "n_plain"))
    doc_features = bags["sentences"].combine_chunks()
    doc_indices = pc.list_parent_indices(doc_features).to_numpy()
    sentence_features = doc_features.flatten()
    sentence_indices = pc.list_parent_indices(sentence_features).to_numpy()
    feature_indices = sentence_features.flatten().to_numpy()

    theta = np.append(np.zeros(n_features), -6.0 if is_toxic.any() else -30.0)
    momentum = np.zeros_like(theta)
    variance = np.zeros_like(theta)
    for step in range(1, n_steps + 1):
        bias = theta[-1]
        logits = bias + np.bincount(
            sentence_indices, theta[feature_indices], len(sentence_features)
        )
        hazard = n_featureless * _logits_to_hazard(bias) + np.bincount(
            doc_indices, _logits_to_hazard(logits), len(bags)
        )
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.clip(hazard, 1e-9, 50)), 1.0)
        logit_grad = hazard_grad[doc_indices] * _hazard_to_probability(
            _logits_to_hazard(logits)
        )
        weight_grad = np.bincount(
            feature_indices, logit_grad[sentence_indices], n_features
        ) + l1_penalty * min(1, 4 * step / n_steps)
        gradient = np.append(
            weight_grad,
            logit_grad.sum()
            + hazard_grad
            @ n_featureless
            * _hazard_to_probability(_logits_to_hazard(bias)),
        )

        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        theta -= (
            learning_rate
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        theta[:-1] = np.maximum(theta[:-1], 0)
    return float(theta[-1]), theta[:-1]


def _logits_to_hazard(logits: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for ``p = sigmoid(logits)``. These values are additive under a noisy-or."""
    return np.logaddexp(0, logits)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _score_batches(batches: Batches, model: ToxicityModel, threshold: float) -> Batches:
    get_word_weight = lru_cache(_WORD_CACHE_SIZE)(
        lambda word: sum(model.weights.get(f, 0.0) for f in features(word))
    )
    for batch in split_batches(batches):
        scores, toxic_spans = zip(
            *(
                _score_text(text, model.bias, get_word_weight, threshold)
                for (text,) in iter_tuples(batch, "text")
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": scores,
                "offending": pa.array(toxic_spans, _TOXIC_SPANS_TYPE),
            }
        )


def _score_text(
    text: str, bias: float, get_word_weight: Callable[[str], float], threshold: float
) -> tuple[float, list[tuple]]:
    doc_sentences = sentences(text)
    logits = [
        bias + sum(map(get_word_weight, words)) if words else -np.inf
        for words in map(_tokenize, doc_sentences)
    ]
    hazards = _logits_to_hazard(np.array(logits))
    doc_score = float(_hazard_to_probability(hazards.sum()))
    if not doc_sentences or doc_score < threshold:
        return doc_score, []
    sentence_scores = _hazard_to_probability(hazards)
    offsets = list(accumulate(map(len, doc_sentences), initial=0))
    toxic_indices = np.flatnonzero(
        sentence_scores >= min(threshold, sentence_scores.max())
    ).tolist()
    return doc_score, [
        (offsets[i], offsets[i + 1], sentence_scores[i]) for i in toxic_indices
    ]
