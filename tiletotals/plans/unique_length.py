"""Road length deduplicated by segment id or geometry. These jobs skip missing and corrupt tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.geodesy import great_circle_m
from tiletotals.functions.nested import finite_or_zero
from tiletotals.functions.totals import sum_or_zero
from tiletotals.operators.carriageways import compute_parallel_overlap
from tiletotals.operators.legs import explode_legs
from tiletotals.operators.payloads import count_tiles_by_ref, read_segments
from tiletotals.settings import ROAD_LAYER, VERSION
from tiletotals.sources.catalog import Catalog, read_table
from tiletotals.sources.schemas import HIGHWAYS
from tiletotals.workspace import checkpoint


def length_without_double_counts(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """Sum a layer's length both as stored and deduplicated by segment id, keeping the longest copy.

    Segments without an id cannot be deduplicated, so each counts as a distinct road.
    """
    source = Catalog(spark, catalog)
    ref_counts = count_tiles_by_ref(source.tiles(layer, version))
    by_id = (
        read_segments(ref_counts, source.payloads(), ["segment_id", "length"])
        .groupBy("segment_id")
        .agg(
            F.sum("n_tiles").alias("n_copies"),
            F.expr("sum(n_tiles * length) AS copies_m"),
            F.max("length").alias("longest_m"),
        )
    )
    return by_id.agg(
        sum_or_zero("n_copies").alias("n_stored"),
        sum_or_zero("copies_m").alias("stored_m"),
        sum_or_zero(F.expr("IF(segment_id = 0, n_copies, 1)")).alias("n_distinct"),
        sum_or_zero(F.expr("IF(segment_id = 0, copies_m, longest_m)")).alias(
            "distinct_m"
        ),
    )


def centre_line_length(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    max_gap_m: float = 30.0,
    max_angle_degrees: float = 20.0,
) -> DataFrame:
    """Compute centre-line length as used in road statistics, counting parallel carriageways once.

    Returns one row. `carriageway_m` sums the shape lengths of the `n_roads` distinct segments,
    falling back to the stored length if there is no usable shape. `overlap_m` is exactly duplicated
    geometry, and `parallel_m` is road within `max_gap_m` and `max_angle_degrees` of another road.
    `centre_line_m` is `carriageway_m - overlap_m - parallel_m`.
    """
    source = Catalog(spark, catalog)
    payload_refs = source.manifest(layer, version).select("payload_ref").distinct()
    fallback_key = F.expr(
        "IF(segment_id = 0, struct(payload_ref, pos), NULL) AS unnamed"
    )
    roads = (
        read_segments(
            payload_refs, source.payloads(), ["segment_id", "length", "shape"]
        )
        .groupBy("segment_id", fallback_key)
        .agg(F.expr("max(struct(size(shape), length, shape)) AS fullest"))
        .selectExpr(
            "xxhash64(segment_id, unnamed) AS road", "fullest.length", "fullest.shape"
        )
    )
    return _centre_line_length(roads, max_gap_m, max_angle_degrees)


def highway_centre_line_length(
    spark: SparkSession,
    catalog: str,
    max_gap_m: float = 30.0,
    max_angle_degrees: float = 20.0,
) -> DataFrame:
    """Compute `centre_line_length` for the highways table, which stores segments as plain rows.

    A shape that is null or contains a null is unusable, and a non-finite length is treated as 0.
    """
    usable_shape = F.expr(
        "IF(forall(shape, value -> value IS NOT NULL), shape, array()) AS shape"
    )
    length = finite_or_zero(F.col("length")).alias("length")
    segments = read_table(spark, catalog, HIGHWAYS)
    roads = segments.select(
        F.col("segment_id").alias("road"), length, usable_shape
    ).distinct()
    return _centre_line_length(roads, max_gap_m, max_angle_degrees)


def _centre_line_length(
    roads: DataFrame, max_gap_m: float, max_angle_degrees: float
) -> DataFrame:
    # Roads without a usable shape have null coordinates, so they all fall into a single group.
    geometry_cols = ["latitude", "longitude", "north", "east"]
    legs = checkpoint(
        explode_legs(roads)
        .groupBy(*geometry_cols)
        .agg(
            F.count("*").alias("n_copies"),
            F.min("road").alias("road"),
            F.count_if("is_first").alias("n_roads"),
            F.expr("sum(IF(latitude IS NULL, greatest(length, 0), 0)) AS unshaped_m"),
        )
        .withColumn(
            "metres", great_circle_m(F.col("latitude"), F.col("north"), F.col("east"))
        )
    )
    parallel_overlap = compute_parallel_overlap(
        legs.filter("metres > 0"), max_gap_m, max_angle_degrees
    )
    totals = legs.agg(
        sum_or_zero("n_roads").alias("n_roads"),
        sum_or_zero(F.expr("coalesce(n_copies * metres, unshaped_m)")).alias(
            "carriageway_m"
        ),
        sum_or_zero(F.expr("(n_copies - 1) * metres")).alias("overlap_m"),
    )
    return totals.withColumn("parallel_m", parallel_overlap.scalar()).selectExpr(
        "*", "carriageway_m - overlap_m - parallel_m AS centre_line_m"
    )
