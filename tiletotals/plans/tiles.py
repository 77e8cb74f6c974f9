"""Pipeline stages exposed as separate tables: scan, sample, fetch, decode and sum per tile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.draws import uniform
from tiletotals.operators import payloads
from tiletotals.operators.codec import decode_segments
from tiletotals.operators.sampling import poisson_sample
from tiletotals.settings import ROAD_LAYER, SEED, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.workspace import new_scratch_path


def scan_layer(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """List the distinct tiles of one layer and version, without reading any payloads.

    Layer names must match exactly. An unknown layer or version returns no rows.
    """
    return Catalog(spark, catalog).tiles(layer, version, "data_size", "crc")


def sample_partitions(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    one_in: Sequence[int] = (1000, 10, 1),
    seed: int = SEED,
) -> DataFrame:
    """Sample a layer's tiles with replacement, independently at each rate 1/`one_in`.

    Returns one row per rate and sampled tile, with its `payload_ref` and number of `draws`.
    """
    if min(one_in) < 1:
        raise ValueError(f"one_in must be at least 1, not {min(one_in)}")
    tiles = Catalog(spark, catalog).tiles(layer, version)
    candidates = tiles.select(F.explode(F.lit(list(one_in))).alias("one_in"), "*")
    return poisson_sample(
        candidates, 1 / F.col("one_in"), uniform(seed, "one_in", "partition_id")
    )


def fetch_payloads(
    spark: SparkSession, catalog: str, version: int = VERSION
) -> DataFrame:
    """Fetch the raw bytes of every tile in a version, across all layers.

    `payload` and `n_bytes` are null for a missing payload. A zero-byte payload counts as present.
    """
    source = Catalog(spark, catalog)
    fetched = payloads.fetch_payloads(source.tiles(None, version), source.payloads())
    return fetched.select("layer", "partition_id", "payload_ref", "payload", "n_bytes")


def decode_payloads(
    spark: SparkSession, catalog: str, output: str | None = None, version: int = VERSION
) -> DataFrame:
    """Decode the geometry layers of a version into a Parquet table with one row per segment.

    A single pass writes the segments to `output/outcome=decoded`, and each missing or corrupt tile,
    with its `reason`, to `output/outcome=quarantined`. Returns the segments read back from `output`.
    """
    source = Catalog(spark, catalog)
    output = output or new_scratch_path(spark, "segments")
    fetched = payloads.fetch_payloads(source.geometry_tiles(version), source.payloads())
    error_reason = payloads.decode_error_reason("segment").alias("reason")
    records = (
        decode_segments(fetched.drop("payload_ref"))
        .select("layer", "partition_id", error_reason, "segment")
        .select("layer", "partition_id", "reason", F.posexplode_outer("segment"))
        .filter("pos IS NOT NULL OR reason IS NOT NULL")
        .select("layer", "partition_id", "pos", "col.*", "reason")
        .withColumn("outcome", F.expr("IF(reason IS NULL, 'decoded', 'quarantined')"))
    )
    records.write.partitionBy("outcome").parquet(output)
    written = spark.read.schema(records.schema).parquet(output)
    return written.filter("outcome = 'decoded'").drop("reason", "outcome")


def tile_lengths(
    spark: SparkSession, catalog: str, version: int = VERSION
) -> DataFrame:
    """Compute the segment count and total length of each tile in a version's geometry layers.

    `n_segments` and `length_m` are 0 for an empty tile, and null for a missing or corrupt one.
    """
    source = Catalog(spark, catalog)
    measured = payloads.measure_tiles(source.geometry_tiles(version), source.payloads())
    return measured.select("layer", "partition_id", "n_segments", "length_m")
