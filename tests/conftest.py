from __future__ import annotations

import os
import uuid

import pytest

from ledgertrail import scratch
from ledgertrail.session import session_builder
from tests.support.ledgers import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session. A DST time zone and disabled cross joins expose time zone bugs and cartesian products."""
    session = (
        session_builder("ledgertrail-tests")
        .master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data stays partitioned, as large data would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins to force the join strategies used for a large ledger."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr("ledgertrail.scratch.BROADCAST_BYTES", 0)
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def stored_sizes(monkeypatch):
    """Provide a function that returns the row counts of all intermediate results materialized since its last call."""
    observations = []
    original_observe = scratch.observe

    def observe_spy(df, **metrics):
        observed_df, observation = original_observe(df, **metrics)
        observations.append(observation)
        return observed_df, observation

    monkeypatch.setattr(scratch, "observe", observe_spy)
    return lambda: [observations.pop(0).get["rows"] for _ in range(len(observations))]


@pytest.fixture
def shuffled_rows(spark):
    """Provide a function that counts the rows shuffled since its last call. Only hinted joins are broadcast."""
    yield from _collect_stage_metric_totals(
        spark, lambda stage: stage.shuffleWriteRecords()
    )


@pytest.fixture
def scanned_rows(spark):
    """Like `shuffled_rows`, but count the input rows read from tables."""
    yield from _collect_stage_metric_totals(spark, lambda stage: stage.inputRecords())


def _collect_stage_metric_totals(spark, get_metric):
    sc = spark.sparkContext
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    def get_total_and_reset():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids = tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id"))
        sc.setLocalProperty("spark.jobGroup.id", uuid.uuid4().hex)
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            get_metric(status_store.lastStageAttempt(stage_id))
            for stage_id in stage_ids
        )

    spark.conf.set(config_key, "-1")
    sc.setLocalProperty("spark.jobGroup.id", uuid.uuid4().hex)
    yield get_total_and_reset
    sc.setLocalProperty("spark.jobGroup.id", None)
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to two weeks of synthetic payments, including hub accounts and dirty rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_folder(tmp_path_factory):
    """Write a dataset with few accounts and many cycles, ties and values exactly at the thresholds."""
    return write_tables(
        tmp_path_factory.mktemp("tangled"), generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
