"""Helpers for reading catalog tables as streams and writing streams to a store.

A store is a directory holding a stream's checkpoint and tables. Tables use the batch ID as their
commit step, so replaying a batch after a restart is idempotent.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiletotals.sources import schemas
from tiletotals.sources.storage import RecordStore
from tiletotals.workspace import is_local_mode, checkpoint

# Duplicates can arrive arbitrarily late, so state cannot expire and must be kept off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files over a week older than the newest, such as restored backups.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without an `interval`, such as '1 minute', the query processes the available files and stops.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession,
    catalog: str,
    table: str,
    trigger_config: Pace,
    schema: str | None = None,
) -> DataFrame:
    """Read a plain catalog table as a file stream, optionally pruned to the fields in `schema`."""
    path = schemas.table_path(catalog, table)
    basename = path.rsplit("/", 1)[-1]
    if RecordStore(spark, catalog).holds_file(basename):
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        path = f"{catalog}/{{{basename}}}"
    reader = spark.readStream.schema(schema or schemas.SCHEMAS[table])
    options = {
        "maxFileAge": UNLIMITED_FILE_AGE,
        "maxFilesPerTrigger": trigger_config.files_per_batch,
    }
    return reader.options(**options).parquet(path)


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate by `key_cols`. Rows sharing a key must be identical, and the schema must be flat.

    Streaming `dropDuplicates` has no partial aggregation, so each Arrow batch is deduplicated
    before the shuffle. Otherwise every duplicate of a hot key would go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def run_stream(
    stream: DataFrame,
    store: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Call `on_batch` with each micro-batch and its ID, resuming after the last committed batch."""
    spark = stream.sparkSession
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Checkpointing updates the streaming state exactly once, however often the batch is read.
        # The view moves the batch out of the stream's own session, where AQE is disabled.
        view_name = f"batch_{uuid.uuid4().hex}"
        checkpoint(batch).createGlobalTempView(view_name)
        try:
            on_batch(spark.table(f"{global_temp_db}.{view_name}"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and by default opens 200 state stores per operator.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_conf_defaults(spark, settings):
        query = writer.option("checkpointLocation", f"{store}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
