"""Test that exact deduplication matches its SQL definition and that its index persists across runs."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewarden.definitions import definition
from tablewarden.llm.exact_dedup import DigestIndex, deduplicate, exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, corpus
from tests.support import assert_rows, run_duckdb_query

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_sample_matches_sql_definition(spark, sample):
    columns, expected = run_duckdb_query(
        sample, definition("exact_duplicates", ["tablewarden.llm"]), ["documents"]
    )
    actual = exact_duplicates(spark, sample)
    assert actual.columns == columns and not all(is_kept for *_, is_kept, _ in expected)
    assert_rows(actual, expected)


@pytest.mark.parametrize("deliveries", [1, 3])
def test_handles_edge_cases_and_large_duplicate_group(large, deliveries):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "WORD"),
        (21, "É"),
        (22, "é"),
        (23, "word "),
        *((100 + i, "Copy") for i in range(300)),
    ]
    digests = [
        (row[0], hashlib.sha256((row[1] or "").encode().lower()).hexdigest())
        for row in rows
    ]
    expected = []
    for doc_id, digest in digests:
        group_ids = [
            other_id for other_id, other_digest in digests if other_digest == digest
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    assert_rows(
        deduplicate(corpus(large, rows), deliveries=deliveries).select(
            *DEDUP_RESULT_COLUMNS, "text_sha256"
        ),
        expected,
    )


def test_index_persists_across_runs_and_reruns_are_idempotent(spark, large, target):
    assert deduplicate(corpus(spark, []), target).collect() == []
    deduplicate(
        corpus(
            spark,
            [(1, "Old"), (2, "old"), *((100 + i, f"text {i}") for i in range(80))],
        ),
        target,
    )
    large.conf.set("spark.sql.shuffle.partitions", "3")
    for _ in range(2):
        actual = deduplicate(
            corpus(large, [(7, "OLD"), (8, "New"), (9, "new")]), target
        )
        assert_rows(
            actual.select(DEDUP_RESULT_COLUMNS),
            [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)],
        )

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(target).glob("part-*")
    ]
    assert sum(map(len, digests_per_file)) == 82 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]


def test_sort_merge_join_does_not_shuffle_index(large, target):
    digests = large.range(50).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id), 256)) AS digest"
    )
    with DigestIndex(large, target, buckets=5) as index:
        index.add(digests.filter("doc_id < 30"))
        unseen = index.unseen(digests)
        plan = unseen._jdf.queryExecution().executedPlan().toString()
        assert sorted(row.keep_id for row in unseen.collect()) == list(range(30, 50))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "FileScan"
    )
