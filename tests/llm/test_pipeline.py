"""Test that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from tablewarden.llm.documents import filter_kept_documents
from tablewarden.session import spool
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, read_sample_rows
from tests.llm.test_packing import expected_chunks
from tests.support import assert_rows, collect_rows


def collect_doc_ids(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())


def test_each_stage_produces_expected_output(spark):
    original = generate_text("original", 400)
    rows = [*EDGE_CASE_ROWS, *((100 + i, generate_text(i, 40)) for i in range(60))]
    rows += [
        (20, generate_text(20).replace(" ", "### ")),
        (21, generate_text(1, 40).lower()),
    ]
    rows += [(22, original), (23, f"{original} More.")]
    docs = corpus(spark, rows)
    *filter_stages, (_, mix_sources), (_, pack_sequences) = corpus_pipeline.STAGES

    for (_, stage), dropped_ids in zip(
        filter_stages, [(1, 2, 3, 4, 5, None, 20), (6, 21), (23,)], strict=True
    ):
        filtered = spool(stage(spark, docs, ""))
        assert filtered.columns == docs.columns and not collect_rows(
            filtered
        ) - collect_rows(docs)
        assert collect_doc_ids(docs) - collect_doc_ids(filtered) == Counter(dropped_ids)
        docs = filtered

    sampled = spool(mix_sources(spark, docs, ""))
    assert sampled.columns == docs.columns and 0 < sampled.count() < docs.count()
    packed = pack_sequences(spark, sampled, "").select(
        "doc_id", "start", "doc_tokens", "ids"
    )
    assert_rows(packed, expected_chunks(sampled.collect(), 2048))


def test_each_stage_handles_edge_cases_and_empty_input(spark):
    expected_counts = {
        "exact_dedup": len(EDGE_CASE_ROWS) - 3,
        "simhash_near_dedup": len(EDGE_CASE_ROWS) - 4,
    }
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus(spark, []), "").collect() == []
        n_rows = stage(spark, corpus(spark, EDGE_CASE_ROWS), "").count()
        assert (
            n_rows == expected_counts[name] if name in expected_counts else n_rows > 0
        )


def test_filter_keeps_correct_rows_with_broadcast_disabled(large):
    docs = corpus(
        large, [(i // 2 or None, f"text {i}") for i in range(200)]
    ).selectExpr("*", "1 AS doc", "2 AS listed")
    keep_flags = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "text LIKE '%1' AS kept"
    )
    assert collect_rows(filter_kept_documents(docs, keep_flags)) == collect_rows(
        docs.filter("text LIKE '%1'")
    )


def test_sample_yields_complete_deduplicated_documents(spark, sample):
    chunks = corpus_pipeline.run(spark, sample)
    packed_doc_ids = collect_doc_ids(chunks)
    retained_rows = [
        row for row in read_sample_rows(sample) if row[0] in packed_doc_ids
    ]
    assert (
        300
        < len(retained_rows)
        == len({text.lower() for _, text, *_ in retained_rows})
        < 500
    )
    assert_rows(
        chunks.select("doc_id", "start", "doc_tokens", "ids"),
        expected_chunks(retained_rows, 2048),
    )
