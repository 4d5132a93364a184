import os
from pathlib import Path

import pytest

from stocklight.clock import LAST_RUN_ENV_VAR, TODAY_ENV_VAR
from stocklight.session import build_session, get_local_mode_settings
from stocklight.sinks.warehouse import Warehouse
from tests.awkward import write_edge_case_extract
from tests.worked import write_extract

REPO_ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session", autouse=True)
def extract_dates():
    """Pin the job run dates to match the sample extracts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_ENV_VAR, "2025-10-01")
        patch.setenv(LAST_RUN_ENV_VAR, "2025-10-03")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.executorEnv.PYTHONPATH": str(REPO_ROOT),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    session = build_session(
        "local[*]", get_local_mode_settings(memory_gb=6, partitions=8) | spark_conf
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample extracts sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def extract(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    extract_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_extract(extract_dir, seed=1)
    return str(extract_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Run a query on an extract containing only the given rows and return the result as sorted tuples, nulls first."""

    def run_query(query, *rows, **options):
        result_df = query(
            spark, write_extract(tmp_path_factory.mktemp("worked"), *rows), **options
        )
        return sorted(
            map(tuple, result_df.collect()),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_query


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def shuffled_rows(spark, settings):
    """Count the shuffle records written by an action, with automatic broadcast joins disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def count_shuffle_records(action):
        first_job_id = context.dagScheduler().numTotalJobs()
        action()
        context.listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo,
            range(first_job_id, context.dagScheduler().numTotalJobs()),
        )
        # In long sessions the status store evicts skipped stages first. They wrote no records, so ignore them.
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    return count_shuffle_records
