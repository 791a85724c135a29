import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from siteloom.session import (
    HOT_KEY_ROWS,
    MAX_LISTED_RANGES,
    LOCAL_SETTINGS,
    MAX_SCAN_BYTES,
    SLICE_ROWS,
    MAX_TASK_ROWS,
    local_session,
)

# Thresholds low enough for small tables to trigger the skew-handling code paths.
LOW_THRESHOLD_CONF = {
    HOT_KEY_ROWS: "7",
    SLICE_ROWS: "7",
    MAX_TASK_ROWS: "40",
    MAX_LISTED_RANGES: "0",
    MAX_SCAN_BYTES: "0",
}
JAVA_OPTIONS = "spark.driver.extraJavaOptions"


def get_shared_session() -> SparkSession:
    """Return the SparkSession shared by all tests."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "4",
        # No test runs long enough to benefit from the optimizing (C2) JIT compiler.
        JAVA_OPTIONS: f"{LOCAL_SETTINGS[JAVA_OPTIONS]} -XX:TieredStopAtLevel=1",
        # The logs span a DST transition in this time zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = local_session(8, settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_for_selected_tests(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``func`` concurrently with the ``name`` parameter of each selected test that uses the fixture.

    Jobs on small tables are mostly idle, so this is much faster than running them sequentially.
    Any exception is raised in the test it belongs to.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(func, name)
            for name in sorted({test.callspec.params["name"] for test in tests})
        }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    tracked_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    ]
    return [store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]
