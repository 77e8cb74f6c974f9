"""Capture the Spark SQL executions in a block of code, including a job's eager actions."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Execution(NamedTuple):
    plan: str
    shuffled_rows: int


@contextmanager
def executions(spark: SparkSession) -> Iterator[list[Execution]]:
    """Yield a list that is populated with the block's SQL executions on exit."""
    sc = spark.sparkContext
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    sql_store = spark._jsparkSession.sharedState().statusStore()
    app_store = sc._jsc.sc().statusStore()

    def run_marker_query() -> int:
        spark.sql("SELECT 1").collect()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sql_store.executionsList().last().executionId()

    captured, start_id = [], run_marker_query()
    yield captured
    for execution_id in range(start_id + 1, run_marker_query()):
        execution = sql_store.execution(execution_id).get()
        # Spark evicts skipped stages from the status store early, so ignore missing stages.
        stage_ids = filter(
            sc.statusTracker().getStageInfo, as_java(execution.stages().toSeq())
        )
        shuffle_records = sum(
            app_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )
        captured.append(Execution(execution.physicalPlanDescription(), shuffle_records))
