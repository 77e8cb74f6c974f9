"""An output catalog in which each version stores one total, in kilometres, as plain text."""

from dataclasses import astuple
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.totals import format_kilometres
from tiletotals.settings import EMPTY_CATALOG
from tiletotals.sources import schemas
from tiletotals.sources.catalog import Catalog, Layer
from tiletotals.sources.catalog_writer import write_version
from tiletotals.sources.commits import CommitConflict, CommitLog
from tiletotals.sources.literal import literal_table

TOTAL_LAYER = Layer("road-length-km", schemas.GENERIC, schemas.PLAIN_TEXT)
TOTAL_PARTITION = "total"

PUBLISHED_SCHEMA = (
    "version bigint, layer string, partition_id string, partitioning string,"
    " content_type string, value string"
)


def check_base_version(spark: SparkSession, output: str, base_version: int) -> None:
    """Raise `CommitConflict` unless `base_version` is the latest version of `output`."""
    latest_version = CommitLog(spark, output).next_number() - 1
    if latest_version != base_version:
        raise CommitConflict(
            f"{output} is at version {latest_version}, not at base version {base_version}"
        )


def publish_total(
    spark: SparkSession,
    metres: float,
    output: str,
    base_version: int = EMPTY_CATALOG,
    **notes: Any,
) -> int:
    """Publish a total as the version after `base_version`, and return that version."""
    check_base_version(spark, output, base_version)
    payload_col = format_kilometres(F.lit(float(metres))).cast("binary")
    tile_df = spark.range(1, numPartitions=1).select(
        F.lit(TOTAL_PARTITION).alias("partition_id"), payload_col.alias("payload")
    )
    write_version(tile_df, output, TOTAL_LAYER, base_version + 1, **notes)
    return base_version + 1


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read every partition in `output`, with its layer metadata and payload text as `value`."""
    catalog = Catalog(spark, output)
    empty_df = literal_table(spark, [], PUBLISHED_SCHEMA)
    if not catalog.commits:
        return empty_df
    layers_df = literal_table(
        spark, map(astuple, catalog.layers), schemas.SCHEMAS[schemas.LAYERS]
    )
    values_df = (
        catalog.payloads().rows().selectExpr("payload_ref", "string(payload) AS value")
    )
    manifest_df = catalog.manifest().join(layers_df, "layer")
    return manifest_df.join(values_df, "payload_ref").select(empty_df.columns)
