"""Shared fixtures for the Spark session and test data directories."""

import json
import os
from pathlib import Path

import pytest

from portcullis.operators.lookups import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from portcullis.session import build_session
from tests.awkward import build_edge_case_tables
from tests.builders import configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with cross joins disabled, set far from UTC to expose time zone dependence."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The JVM's optimizing JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def events(spark):
    """Return a function that reads the Spark events of a given type logged since the test began."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def get_flushed_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    def read_events(event_type: str) -> list[dict]:
        with log_path.open("rb") as stream:
            stream.seek(start_offset)
            lines = stream.read(get_flushed_log_size() - start_offset).splitlines()
        return [json.loads(line) for line in lines if event_type.encode() in line[:100]]

    start_offset = get_flushed_log_size()
    return read_events


@pytest.fixture
def plans_run(events):
    """Return a function that collects the physical plans the test has executed so far."""
    return lambda: "\n".join(
        event["physicalPlanDescription"] for event in events("SQLExecutionStart")
    )


@pytest.fixture
def rows_scanned(events):
    """Return a function that counts the rows the test has read from files so far."""
    return lambda: sum(
        accumulator["Value"]
        for stage in events("StageCompleted")
        for accumulator in stage["Stage Info"]["Accumulables"]
        if accumulator["Name"] == "internal.metrics.input.recordsRead"
    )


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths on small inputs: salting, many slices and no broadcast joins."""
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        ROWS_PER_TASK_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def shop_dir():
    """Return the directory containing two weeks of sample shop logs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small tables with many nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture
def out_dir(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "out")
