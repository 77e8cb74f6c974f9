"""Jobs over the pending edits feed, which stores tiles as unencoded nested rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions import nested
from tiletotals.operators.codec import encode_segments
from tiletotals.operators.edits import latest_edits
from tiletotals.operators.payloads import measure_tiles
from tiletotals.settings import EMPTY_CATALOG, ROAD_LAYER
from tiletotals.sources import schemas
from tiletotals.sources.catalog import Catalog, Layer, read_table, read_update_lengths
from tiletotals.sources.catalog_writer import write_version
from tiletotals.workspace import new_scratch_path


def project_nested_lengths(spark: SparkSession, catalog: str) -> DataFrame:
    """List the segment lengths of each upsert in their stored order.

    Null elements and null, NaN or infinite lengths become 0. A null array becomes an empty array.
    """
    lengths = nested.project_nested("segment", "length").alias("lengths")
    upserts = _read_upserts(spark, catalog).select("update_id", "partition_id", lengths)
    return upserts.dropDuplicates(["update_id"])


def sum_nested_tiles(spark: SparkSession, catalog: str) -> DataFrame:
    """Compute the segment count and total length of each upsert. The metrics are never null.

    `n_unmeasured` counts the segments excluded from `length_m` for a null, NaN or infinite length.
    """
    n_segments = nested.count_elements("segment")
    metrics = _read_upserts(spark, catalog).select(
        "update_id",
        "partition_id",
        n_segments.alias("n_segments"),
        (n_segments - nested.count_finite("segment", "length")).alias("n_unmeasured"),
        nested.sum_nested("segment", "length").alias("length_m"),
    )
    return metrics.distinct()


def commit_tile_updates(
    spark: SparkSession,
    catalog: str,
    output: str | None = None,
    layer: str = ROAD_LAYER,
) -> DataFrame:
    """Apply pending edits to the latest committed version and commit the next version to `output`.

    Only edited tiles are encoded; the others keep their `payload_ref`. Reads back and returns the
    new version, with each tile's `origin` ('kept', 'replaced' or 'added'), `n_segments` and
    `length_m`. A second commit from the same base version raises `CommitConflict`.
    """
    source = Catalog(spark, catalog)
    output = output or new_scratch_path(spark, "next-version")
    version = max(source.committed_versions, default=EMPTY_CATALOG) + 1
    edits = read_table(spark, catalog, schemas.UPDATES).drop("received_at")

    upserts = latest_edits(edits).filter("NOT deleted")
    encoded = encode_segments(
        upserts.select("partition_id", "source_id", _sanitised_segments())
    )
    base = source.newest_tiles(layer, "data_size", "crc")
    unchanged = base.join(
        edits.select("partition_id").distinct(), "partition_id", "left_anti"
    )
    layer_metadata = Layer(layer, schemas.QUADTREE, schemas.PROTOBUF)
    write_version(encoded, output, layer_metadata, version, kept=(source, unchanged))

    target = Catalog(spark, output)
    tiles = target.manifest(layer, version).select(
        "partition_id", "version", "payload_ref"
    )
    previous_tiles = source.newest_tiles(layer).withColumnRenamed(
        "payload_ref", "old_ref"
    )
    origin = F.expr(
        "CASE WHEN old_ref IS NULL THEN 'added' WHEN old_ref = payload_ref THEN 'kept'"
        " ELSE 'replaced' END AS origin"
    )
    return (
        measure_tiles(tiles, target.payloads())
        .join(previous_tiles, "partition_id", "left")
        .select("partition_id", "version", origin, "n_segments", "length_m")
    )


def _read_upserts(spark: SparkSession, catalog: str) -> DataFrame:
    return read_update_lengths(spark, catalog).filter("NOT deleted")


def _sanitised_segments() -> Column:
    """Drop null elements from `segment` and replace values that cannot be encoded with 0."""

    def sanitise_segment(segment: Column) -> Column:
        length = nested.finite_or_zero(segment["length"])
        shape = F.transform(segment["shape"], lambda value: F.coalesce(value, F.lit(0)))
        return segment.withField("length", length).withField("shape", shape)

    return F.transform(F.array_compact("segment"), sanitise_segment).alias("segment")
