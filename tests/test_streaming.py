"""Streaming output is independent of batch boundaries, arrival order, duplicates and restarts."""

import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tablewarden.streaming.lookups import BucketedLookup
from tablewarden.streaming.runner import StreamOptions
from tests.seeds import OFFICE_TABLES, change, edited
from tests.support import assert_rows

FEED_TABLES = ("employment_changes", "employment_feed")
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def test_lookup_reads_only_buckets_matching_batch_keys(large, target):
    lookup = BucketedLookup(
        large.range(1000).selectExpr("id", "-id AS value"), ["id"], target
    )
    files = list(Path(target).glob("*/bucket=*/*.parquet"))
    assert len(files) == 26
    for file in files:
        if not {5, 77}.intersection(pq.read_table(file)["id"].to_pylist()):
            # Corrupt the file so that the lookup fails if this bucket is not pruned.
            file.write_bytes(b"?" * file.stat().st_size)
    assert_rows(
        lookup.matching(large.sql("VALUES (5L), (5L), (77L) AS keys(id)")),
        [(5, -5), (77, -77)],
    )
