"""Large batches shuffle only the affected rows, not the rest of the store."""

import random
import threading
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest

from tablewarden import Store
from tablewarden.operators.changes import deduplicate_stored_feed
from tablewarden.operators.sieve import KeyPrefilter, anti_join_keys
from tablewarden.plans import access, backups, view_writes
from tablewarden.session import create_summary_df
from tests.seeds import E5, NOON, OFFICE_TABLES, change, edited, request
from tests.support import assert_rows, write_store


def random_hex(seed) -> str:
    return random.Random(seed).randbytes(1000).hex()


# Synthetic names and descriptors that do not compress, so shuffling these rows shows up in the shuffle size.
UNRELATED_ASSIGNMENTS = [
    edited(E5, fio=random_hex(f"name {i}"), descriptor=random_hex(i))
    for i in range(1500)
]
UNRELATED_BYTES = sum(len(row[0]) + len(row[-1]) for row in UNRELATED_ASSIGNMENTS)
WORKER_ASSIGNMENTS = [edited(E5, fio=f"Worker {i}") for i in range(60)]


def write_padded_store(base_dir: Path, **tables) -> str:
    padded_tables = {
        "employment": WORKER_ASSIGNMENTS + UNRELATED_ASSIGNMENTS,
        "employees": OFFICE_TABLES["employees"]
        + [row[:1] for row in WORKER_ASSIGNMENTS + UNRELATED_ASSIGNMENTS],
        "grant_statements": [
            (1, NOON, "grant", "role_head", "v_employment_head_edit", "all", None)
        ],
    }
    return write_store(base_dir / "source", OFFICE_TABLES | padded_tables | tables)


@contextmanager
def shuffling_at_most(spark, n_bytes: float):
    """Assert that the block shuffles at most `n_bytes`. Polls the shuffle files, as Spark may delete them at any time."""
    local_dirs = [
        Path(name)
        for name in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]
    file_sizes, stop_event = {}, threading.Event()

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def poll_file_sizes(existing_files: set[Path]) -> None:
        finished = False
        while not finished:
            finished = stop_event.wait(0.2)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size

    poll_thread = threading.Thread(target=poll_file_sizes, args=[list_shuffle_files()])
    poll_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        poll_thread.join()
    shuffle_bytes = sum(file_sizes.values())
    assert shuffle_bytes <= n_bytes


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(large):
    prefilter = KeyPrefilter(
        large.range(0, 30_000, 10).selectExpr("int(id) AS id"), 3000
    )
    candidate_ids = {row.id for row in prefilter.passed(large.range(30_000)).collect()}
    assert candidate_ids >= set(range(0, 30_000, 10)) and len(candidate_ids) < 4000
    assert_rows(
        prefilter.rest(large.range(30_000)),
        [(i,) for i in range(30_000) if i not in candidate_ids],
    )


@pytest.mark.parametrize(
    "n_keys", [10, 1000, 30_000], ids=["broadcast", "filtered", "overfull"]
)
def test_anti_join_is_exact_and_preserves_duplicates_and_nulls(large, n_keys):
    keys = [(f"k{i}", i) for i in range(0, 2 * n_keys, 2)] + [(None, 1), ("k1", None)]
    rows = [("note", f"k{i}", i) for i in range(3000)] * 2 + [
        ("note", None, 1),
        ("note", "k1", None),
    ]
    df = create_summary_df(large, rows, "note string, name string, number int")
    remaining_df = anti_join_keys(
        df, create_summary_df(large, keys, "name string, number int"), len(keys)
    )
    removed_keys = set(keys[:n_keys])
    assert_rows(remaining_df, [row for row in rows if row[1:] not in removed_keys])


def test_statement_replay_does_not_shuffle_unrelated_employees(large, tmp_path, target):
    updated_rows = [edited(row, position="Fitter") for row in WORKER_ASSIGNMENTS]
    requests = [
        request(i, "update", row, updated_rows[i], 1 + i // 2, columns=["position"])
        for i, row in enumerate(WORKER_ASSIGNMENTS)
    ]
    source = write_padded_store(tmp_path, write_requests=requests)
    with shuffling_at_most(large, UNRELATED_BYTES / 4):
        outcomes_df = view_writes.atomic_statement_replay(large, source, target)
    assert_rows(outcomes_df.select("outcome", "n_applied"), [("committed", 2)] * 30)
    assert_rows(
        Store(large, target)["employment"], updated_rows + UNRELATED_ASSIGNMENTS
    )


@pytest.mark.parametrize("n_repeated", [0, 5, 200])
def test_feed_deduplication_removes_only_duplicates(large, n_repeated):
    rows = [(seq, f"Note {seq}") for seq in (None, *range(500))]
    feed_df = create_summary_df(
        large, rows + rows[:n_repeated] * 2, "seq bigint, note string"
    )
    assert_rows(deduplicate_stored_feed(feed_df), rows)


def test_recovery_drill_does_not_shuffle_unchanged_rows_and_restores_each_state_once(
    large, tmp_path, target
):
    updated_rows = [
        edited(row, position="Technician", dept_no=1 + i % 2)
        for i, row in enumerate(WORKER_ASSIGNMENTS)
    ]
    changes = [
        change(1 + i, row, updated_rows[i]) for i, row in enumerate(WORKER_ASSIGNMENTS)
    ]
    unchanged_rows = [edited(row, dept_no=2) for row in UNRELATED_ASSIGNMENTS]
    source = write_padded_store(
        tmp_path,
        employment=WORKER_ASSIGNMENTS + unchanged_rows,
        employment_changes=changes + changes[:3],
    )
    with shuffling_at_most(large, UNRELATED_BYTES / 4):
        restored_df = backups.recovery_drill(large, source, target)

    reviewed_rows = [edited(row, descriptor="Reviewed") for row in updated_rows]
    states = enumerate([updated_rows, reviewed_rows, reviewed_rows[1::2]])
    with shuffling_at_most(large, 0):
        assert_rows(
            restored_df,
            [
                (restore_point, *row)
                for restore_point, rows in states
                for row in rows + unchanged_rows
            ],
        )


def test_request_replay_shuffles_only_descriptors_of_changed_rows(
    large, tmp_path, target
):
    extra_assignments = [
        edited(
            WORKER_ASSIGNMENTS[i % len(WORKER_ASSIGNMENTS)],
            position=f"Post {i}",
            descriptor=random_hex(i),
        )
        for i in range(1500)
    ]
    updated_rows = [
        edited(row, descriptor=f"Note {i}") for i, row in enumerate(WORKER_ASSIGNMENTS)
    ]
    requests = [
        request(1 + i, "update", row, updated_rows[i])
        for i, row in enumerate(WORKER_ASSIGNMENTS)
    ]
    requests += [
        request(101 + i, "delete", row) for i, row in enumerate(WORKER_ASSIGNMENTS)
    ]
    source = write_padded_store(
        tmp_path,
        employment=WORKER_ASSIGNMENTS + extra_assignments,
        write_requests=requests,
    )
    with shuffling_at_most(large, sum(len(row[-1]) for row in extra_assignments) / 2):
        verdicts_df = view_writes.view_write_replay(large, source, target, archive=True)
    assert_rows(verdicts_df.select("verdict"), [("applied",)] * 120)
    changes_df = Store(large, target)["employment_changes"].select(
        "old_row.descriptor", "new_row.descriptor"
    )
    assert_rows(
        changes_df.toDF("old", "new"),
        [
            pair
            for *_, descriptor in updated_rows
            for pair in ((E5[-1], descriptor), (descriptor, None))
        ],
    )


def test_publishing_views_shuffles_assignments_of_employees_without_login_once(
    large, tmp_path, target
):
    source = write_padded_store(tmp_path, employment=[E5, *UNRELATED_ASSIGNMENTS])
    # Full rows are shuffled once to join to the department head, and names once more for deduplication.
    with shuffling_at_most(large, UNRELATED_BYTES * 1.75):
        access.view_store_publish(large, source, target)
    published = Store(large, target)
    assert published.release == 1
    assert_rows(
        published["v_employees_for_head"],
        [("alice", row[0]) for row in (E5, *UNRELATED_ASSIGNMENTS)],
    )
    assert_rows(published["v_departments_for_employee"], [("denis", *E5[1:3], "Alice")])


def test_deletes_do_not_shuffle_remaining_assignments_or_unused_logins(
    large, tmp_path, target
):
    requests = [
        request(1 + i, "delete", row, statement=1 + i // 2)
        for i, row in enumerate(WORKER_ASSIGNMENTS)
    ]
    requests.append(
        request(99, "delete", WORKER_ASSIGNMENTS[0], statement=1, session="bob")
    )
    logins = OFFICE_TABLES["auth_user"] + [
        (f"idle_{i}", row[0]) for i, row in enumerate(UNRELATED_ASSIGNMENTS)
    ]
    source = write_padded_store(tmp_path, write_requests=requests, auth_user=logins)
    with shuffling_at_most(large, UNRELATED_BYTES / 4):
        remaining_df = view_writes.view_delete(large, source, target)
    assert_rows(remaining_df, WORKER_ASSIGNMENTS[:2] + UNRELATED_ASSIGNMENTS)
    assert_rows(
        Store(large, target)["refused_statements"], [(1, 99, "foreign_department")]
    )
