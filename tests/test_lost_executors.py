"""Tests that jobs produce the same results, counts and tables despite repeated loss of shuffle output."""

import threading

import pytest

from tests import test_order_dependent_jobs as jobs
from tests.models import ReferenceDatabase
from tests.support import read_store


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by repeatedly unregistering the only executor's shuffle output."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = threading.Event()

    def remove_shuffle_outputs() -> None:
        for _ in range(8):
            if not stop_event.wait(1.5):
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    "check",
    [
        jobs.check_view_write_replay,
        jobs.check_insert_ignore_any,
        jobs.check_mixed_workload_runs,
    ],
)
def test_job_recovers_from_executor_loss(large, tangled, target, check):
    check(large, tangled, target, ReferenceDatabase(read_store(tangled)))
