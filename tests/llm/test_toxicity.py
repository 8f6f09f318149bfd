"""Tests for the toxicity model's accuracy on held-out labels and its detection of toxic sentences."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewarden.llm.toxicity import (
    ToxicityModel,
    train_toxicity_model,
    score,
    toxicity_scores,
)
from tablewarden.session import create_summary_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, read_sample_rows

# Synthetic insults that share a word stem.
INSULTS = [
    "You are a zorblax.",
    "What zorblaxing nonsense!",
    "Such zorblaxes everywhere.",
]


def create_labels_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id bigint, toxic int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_label_leakage(spark, sample, tmp_path):
    scores_by_id = {row.doc_id: row for row in toxicity_scores(spark, sample).collect()}
    assert sorted(scores_by_id) == sorted(row[0] for row in read_sample_rows(sample))
    for doc_id, row in scores_by_id.items():
        assert (
            row.held_out == is_held_out(doc_id)
            and 0 <= row.score <= 1
            and row.predicted == (row.score >= 0.5)
        )
    labels = {doc_id: toxic for doc_id, _, toxic in read_sample_rows(sample, "labels")}
    holdout = [
        (toxic, scores_by_id[doc_id].predicted)
        for doc_id, toxic in labels.items()
        if is_held_out(doc_id)
    ]
    assert np.mean([toxic == predicted for toxic, predicted in holdout]) > 0.9
    assert np.mean([predicted for toxic, predicted in holdout if toxic]) > 0.6

    flipped_labels = [toxic ^ is_held_out(doc_id) for doc_id, toxic in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert {
        row.doc_id: row for row in toxicity_scores(spark, str(tmp_path)).collect()
    } == scores_by_id


def test_locates_toxic_sentences_using_only_document_labels(large):
    rows = [
        (
            i,
            f"{generate_text(i, 4)} {INSULTS[i % 3] * (i % 4 == 0)} {generate_text(-i, 4)}",
        )
        for i in range(1, 240)
    ]
    labels = [(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (1, None), (4, 1)]
    model = train_toxicity_model(
        corpus(large, [*rows, *rows[:9], (None, None)]),
        create_labels_df(large, labels),
        max_documents=200,
    )

    text = f"{generate_text('before', 30)}\nSheer ZORBLAXERY, that. {generate_text('after', 30)}"
    scores_by_id = {
        row.doc_id: row
        for row in score(
            corpus(large, [(1, text), (2, generate_text("clean", 300))]), model
        ).collect()
    }
    assert [text[start:stop] for start, stop, _ in scores_by_id[1].offending] == [
        "Sheer ZORBLAXERY, that. "
    ]
    assert (
        scores_by_id[1].score > 0.5 > scores_by_id[2].score
        and scores_by_id[2].offending == []
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel(-2.0, {"bad ": 1.5, "awfu": 3.0})
    rows = [(1, "Fine. Bad, bad! ... Awfully so"), (2, "Bad. Fine. Bad.")]
    first, second = score(corpus(spark, rows), model).orderBy("doc_id").collect()
    sentence_scores = 1 / (1 + np.exp([2.0, -1.0, -1.0]))
    assert first.score == pytest.approx(1 - np.prod(1 - sentence_scores))
    assert first.offending == [
        (6, 16, pytest.approx(sentence_scores[1])),
        (20, 30, pytest.approx(sentence_scores[2])),
    ]
    assert [(start, stop) for start, stop, _ in second.offending] == [(0, 5), (11, 15)]


@pytest.mark.parametrize(
    "labels", [[], [(6, 0)], [(1, 1), (2, 1), (6, 0), (7, 0), (8, 0)]]
)
def test_handles_edge_case_rows_and_uninformative_labels(spark, labels):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    scored_rows = score(
        docs_df, train_toxicity_model(docs_df, create_labels_df(spark, labels))
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (1, 2, 3)} == {0}


def test_empty_corpus_returns_no_scores(spark):
    assert (
        score(
            corpus(spark, []),
            train_toxicity_model(corpus(spark, []), create_labels_df(spark, [(1, 1)])),
        ).collect()
        == []
    )
