from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewarden import build_session
from tablewarden.session import MAX_GROUP_ROWS, run_concurrently
from tests import seeds
from tests.support import TABLES_BY_NAME, write_store
from tests.tangled import EdgeCaseDataGenerator


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.crossJoin.enabled": "false",
            "spark.stage.maxConsecutiveAttempts": "50",
            # Results must not depend on the session time zone, so the tests run in an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tangled(spark, tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("tangled"),
        EdgeCaseDataGenerator(int(os.environ.get("TEST_SEED", "1"))).tables(),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES_BY_NAME, ())
    )


@pytest.fixture(scope="session")
def office(spark, tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("office"), seeds.OFFICE_TABLES)


def large_input_spark(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-input code paths by disabling auto-broadcast and splitting groups."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def large(spark) -> SparkSession:
    return large_input_spark(spark)


@pytest.fixture
def on_every_store(spark, sample, tangled, empty, tmp_path):
    """Return a function that runs ``check(session, source, target)`` on each kind of store, concurrently for speed."""
    cases = {
        "sample": (spark.newSession(), sample),
        "tangled": (spark.newSession(), tangled),
        "tangled_as_if_large": (large_input_spark(spark), tangled),
        "empty": (spark.newSession(), empty),
    }

    def run_case(check, name: str) -> None:
        try:
            check(*cases[name], str(tmp_path / name))
        except Exception as exc:
            exc.add_note(f"on the {name} store")
            raise

    return lambda check: run_concurrently(
        spark, [partial(run_case, check, name) for name in cases]
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
