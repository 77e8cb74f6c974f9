"""Road length breakdowns and statistics. These jobs skip tiles with missing or corrupt payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiletotals.operators.payloads import (
    count_tiles_by_ref,
    decode_tiles,
    measure_handles,
    measure_tiles,
    readable,
    read_segments,
)
from tiletotals.operators.percentiles import weighted_percentiles
from tiletotals.operators.spans import SPAN_COLUMNS, versions_to_spans, explode_spans
from tiletotals.operators.totals import aggregate_tiles
from tiletotals.settings import ROAD_LAYER, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.workspace import checkpoint

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14


def length_by_source(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """Aggregate a version's road length by upload source, with each one's `share` of the total."""
    source = Catalog(spark, catalog)
    ref_counts = count_tiles_by_ref(source.tiles(layer, version))
    measured = readable(measure_handles(ref_counts, source.payloads(), "source_id"))
    totals = aggregate_tiles(
        measured, F.count("*").alias("n_payloads"), by=["source_id"]
    )
    totals = checkpoint(
        totals.selectExpr(
            "source_id", "n_tiles", "n_payloads", "readable_m AS length_m"
        )
    )
    return totals.withColumn("share", F.try_divide("length_m", _total_length(totals)))


def longest_tiles(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    top: int = 100,
) -> DataFrame:
    """Rank the `top` tiles by road length. These tiles dominate the sampling error of an estimate.

    Lengths are compared to the millimetre, with ties broken by id. `cumulative_share` is relative
    to the whole layer.
    """
    source = Catalog(spark, catalog)
    measured = readable(measure_tiles(source.tiles(layer, version), source.payloads()))
    tiles = checkpoint(measured.drop("payload_ref"))
    sort_keys = [F.round("length_m", 3).desc(), "partition_id"]
    # This unpartitioned window runs after the limit, so it processes at most `top` rows.
    rank_window = Window.orderBy(*sort_keys)
    running_length = F.sum("length_m").over(rank_window)
    return (
        tiles.orderBy(*sort_keys)
        .limit(top)
        .select(
            "partition_id",
            F.row_number().over(rank_window).alias("place"),
            "n_segments",
            "length_m",
            F.try_divide(running_length, _total_length(tiles)).alias(
                "cumulative_share"
            ),
        )
    )


def segment_length_histogram(
    spark: SparkSession, catalog: str, version: int = VERSION
) -> DataFrame:
    """Build a log2 histogram of segment lengths for each geometry layer.

    Bucket k covers [2^(k-1), 2^k) metres, and bucket 0 covers all lengths below 1 metre.
    """
    source = Catalog(spark, catalog)
    ref_counts = count_tiles_by_ref(source.geometry_tiles(version), "layer")
    buckets = (
        read_segments(ref_counts, source.payloads(), ["length"])
        .groupBy("layer", _log2_bucket(F.col("length")).alias("bucket"))
        .agg(
            F.sum("n_tiles").alias("n_segments"),
            F.expr("sum(n_tiles * length) AS length_m"),
        )
    )
    layer_window = Window.partitionBy("layer")
    running_count = F.sum("n_segments").over(layer_window.orderBy("bucket"))
    return buckets.withColumn(
        "cumulative_share", running_count / F.sum("n_segments").over(layer_window)
    )


def segment_length_quantiles(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate segment length percentiles per version, decoding each payload only once.

    Each result is an observed length, with a relative rank error of at most `rank_error`.
    """
    decoded = checkpoint(
        _decode_all_versions(Catalog(spark, catalog), layer, ["length"])
    )
    lengths = explode_spans(decoded).selectExpr(
        "version", "n_tiles AS weight", "explode(segment.length) AS value"
    )
    quantiles = weighted_percentiles(lengths, "version", percentiles, rank_error)
    return quantiles.selectExpr(
        "version", "percentile", "n AS n_segments", "value AS length_m"
    )


def distinct_segments_and_nodes(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER
) -> DataFrame:
    """Estimate distinct segment and node counts per version, plus cumulative distinct segments.

    HyperLogLog sketches are built once per version span and then merged per version. An id of 0
    means unknown and is excluded.
    """
    source = Catalog(spark, catalog)
    decoded = _decode_all_versions(
        source, layer, ["segment_id", "start_node", "end_node"]
    )

    def build_sketch(field: str) -> Column:
        return F.hll_sketch_agg(F.nullif(F.col("col")[field], F.lit(0)), SKETCH_BITS)

    def estimate_distinct(sketch: str | Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))

    by_span = (
        decoded.select(*SPAN_COLUMNS, "n_tiles", F.posexplode_outer("segment"))
        .groupBy(*SPAN_COLUMNS)
        .agg(
            F.expr("sum(n_tiles) FILTER (WHERE pos IS NULL OR pos = 0) AS n_readable"),
            build_sketch("segment_id").alias("segments"),
            F.hll_union(build_sketch("start_node"), build_sketch("end_node")).alias(
                "nodes"
            ),
        )
    )
    by_version = (
        explode_spans(by_span)
        .groupBy("version")
        .agg(
            F.sum("n_readable").alias("n_readable"),
            F.hll_union_agg("segments").alias("segments"),
            F.hll_union_agg("nodes").alias("nodes"),
        )
    )
    versions = source.manifest(layer).select("version").distinct()
    # This unpartitioned window processes only one row per version.
    cumulative_sketch = F.hll_union_agg("segments").over(Window.orderBy("version"))
    return versions.join(by_version, "version", "left").select(
        "version",
        F.coalesce("n_readable", F.lit(0)).alias("n_readable"),
        estimate_distinct("segments").alias("n_segments"),
        estimate_distinct("nodes").alias("n_nodes"),
        estimate_distinct(cumulative_sketch).alias("n_segments_ever"),
    )


def _total_length(df: DataFrame) -> Column:
    return df.agg(F.sum("length_m")).scalar()


def _decode_all_versions(source: Catalog, layer: str, fields: list[str]) -> DataFrame:
    """Return the `segment` array and `n_tiles` count for each readable payload and version span."""
    ref_counts = checkpoint(
        count_tiles_by_ref(versions_to_spans(source.manifest(layer)), *SPAN_COLUMNS)
    )
    return decode_tiles(ref_counts, source.payloads(), fields).filter(
        "segment IS NOT NULL"
    )


def _log2_bucket(length: Column) -> Column:
    """Return a length's bucket. log2 is inexact, so it is only used to find the nearest exponent."""
    exponent = F.rint(F.log2(length))
    bucket = exponent.cast("int") + (length >= F.pow(F.lit(2.0), exponent)).cast("int")
    return F.when(length < 1, 0).otherwise(bucket)
