"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_graph import write_edge_case_graph
from triplemill.session import (
    BROADCAST_BYTES_CONF,
    MIN_HOT_KEY_ROWS_CONF,
    create_session,
)

DISALLOWED_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Directory for the Spark event log, which records every executed plan."""
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def scalable_plans(spark: SparkSession, event_folder: Path) -> Iterator[None]:
    """Fail if any intermediate or final plan in a module uses a Cartesian or nested loop join, or a row-wise UDF."""

    def flush_event_log() -> Path:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return next(event_folder.glob("local-*"))

    start_offset = flush_event_log().stat().st_size
    yield
    plan_count = 0
    with flush_event_log().open(errors="replace") as events:
        events.seek(start_offset)
        for event in events:
            if '"sparkPlanInfo"' in event:
                plan_count += 1
                assert not [
                    node
                    for node in DISALLOWED_PLAN_NODES
                    if f'"nodeName":"{node}"' in event
                ], event[:3000]
    assert plan_count


@pytest.fixture(scope="session")
def spark(event_folder: Path) -> SparkSession:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": event_folder.as_uri(),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd,SparkListenerJobStart,"
            "SparkListenerStageSubmitted,SparkListenerStageCompleted",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample data at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of a small edge-case dataset with nulls, duplicates, loops, hot keys and malformed lines."""
    return write_edge_case_graph(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def huge(spark: SparkSession) -> SparkSession:
    """Session that forces large-table code paths on small data: no broadcasts and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(MIN_HOT_KEY_ROWS_CONF, "12")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
