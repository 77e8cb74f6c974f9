"""Road length totals for pending tiles, which the edit feed has yet to write.

These tiles are nested Parquet rows, so the totals need no decoding and are computed in the JVM.
Each stage of the estimate is exposed as a DataFrame for manual verification.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.draws import portable_uniform
from tiletotals.functions.nested import project_nested
from tiletotals.operators.edits import latest_edits
from tiletotals.operators.totals import estimate_total, exact_total, partition_sum
from tiletotals.settings import EMPTY_CATALOG, SEED
from tiletotals.sources.catalog import read_update_lengths
from tiletotals.sources.published import publish_total, read_published
from tiletotals.workspace import new_scratch_path

# A feed is much smaller than a layer, so it is sampled at a higher rate.
FEED_SAMPLE_RATE = 0.1

EDIT_COLUMNS = ["partition_id", "edited_at", "update_id", "deleted"]


def pending_segment_lengths(spark: SparkSession, catalog: str) -> DataFrame:
    """List the segment `length` at each `pos` of every pending tile. Invalid lengths become 0."""
    lengths = project_nested("segment", "length").alias("lengths")
    tiles = _latest_upserts(
        read_update_lengths(spark, catalog).select(*EDIT_COLUMNS, lengths)
    )
    return tiles.select("partition_id", F.posexplode("lengths").alias("pos", "length"))


def pending_tile_sums(spark: SparkSession, catalog: str) -> DataFrame:
    """Return the segment count and total length of each pending tile as of its latest edit."""
    edits = read_update_lengths(spark, catalog).select(*EDIT_COLUMNS, "segment")
    return _latest_upserts(partition_sum(edits))


def pending_sample_sum(
    spark: SparkSession, catalog: str, rate: float = FEED_SAMPLE_RATE, seed: int = SEED
) -> DataFrame:
    """Sum a sample of pending tiles, counting every draw. Any SQL engine can reproduce it."""
    return estimate_pending_length(spark, catalog, rate, seed).select(
        "n_draws", "sample_sum_m"
    )


def pending_scaled_sum(
    spark: SparkSession, catalog: str, rate: float = FEED_SAMPLE_RATE, seed: int = SEED
) -> DataFrame:
    """Extrapolate `pending_sample_sum` to all pending tiles."""
    return estimate_pending_length(spark, catalog, rate, seed).select(
        "sample_sum_m", "estimate_m"
    )


def pending_report(
    spark: SparkSession, catalog: str, rate: float = FEED_SAMPLE_RATE, seed: int = SEED
) -> DataFrame:
    """Format `pending_scaled_sum` as text, in whole metres."""
    return estimate_pending_length(spark, catalog, rate, seed).select("report")


def estimate_pending_length(
    spark: SparkSession, catalog: str, rate: float = FEED_SAMPLE_RATE, seed: int = SEED
) -> DataFrame:
    """Estimate the road length of the pending tiles. Only edits to sampled tiles are shuffled."""
    tiles = pending_tile_sums(spark, catalog)
    return estimate_total(tiles, _identity_measure, rate, seed, chance=portable_uniform)


def exact_pending_length(spark: SparkSession, catalog: str) -> DataFrame:
    """Sum the road length of all pending tiles."""
    return exact_total(pending_tile_sums(spark, catalog), _identity_measure).drop(
        "n_bad"
    )


def publish_pending_length(
    spark: SparkSession,
    catalog: str,
    output: str | None = None,
    base_version: int = EMPTY_CATALOG,
) -> DataFrame:
    """Publish `exact_pending_length` in kilometres, and read back the new version's `value`."""
    output = output or new_scratch_path(spark, "published")
    total = exact_pending_length(spark, catalog).first()
    if total.status == "ok":
        publish_total(spark, total.total_m, output, base_version)
    published = read_published(spark, output).filter(
        F.col("version") == base_version + 1
    )
    return published.select("version", "value")


def _latest_upserts(edits: DataFrame) -> DataFrame:
    return (
        latest_edits(edits)
        .filter("NOT deleted")
        .drop("edited_at", "update_id", "deleted")
    )


def _identity_measure(tiles: DataFrame) -> DataFrame:
    return tiles
