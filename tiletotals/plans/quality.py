"""Data quality checks that catch bad input before it affects the totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiletotals.functions import quadtree
from tiletotals.functions.geodesy import has_line, shape_endpoints, shape_length_m
from tiletotals.operators.changes import measure_pairs
from tiletotals.operators.codec import SHAPE_SIZE
from tiletotals.operators.joins import lookup_join
from tiletotals.operators.payloads import (
    count_tiles_by_ref,
    decode_tiles,
    join_on_payload_ref,
    explode_segments,
    read_segments,
)
from tiletotals.operators.spans import measure_spans, explode_spans
from tiletotals.settings import ROAD_LAYER, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.workspace import checkpoint


def audit_payloads(spark: SparkSession, catalog: str) -> DataFrame:
    """Return the tiles whose payload does not match the manifest, across all layers and versions.

    `problem` is the first failed check: 'missing', 'corrupt' (geometry layers only), 'wrong_size'
    or 'wrong_crc'. A size or checksum that is null in the manifest is not checked.
    """
    source = Catalog(spark, catalog)
    manifest_cols = ["layer", "data_size", "crc"]
    payload_cols = ["n_bytes", "actual_crc"]
    measured = measure_spans(
        source.manifest(), source.payloads(), *manifest_cols, facts=payload_cols
    )
    problem = (
        F.when(F.isnull("n_bytes"), "missing")
        .when(
            F.col("layer").isin(source.geometry_layers) & F.isnull("length_m"),
            "corrupt",
        )
        .when(F.col("data_size") != F.col("n_bytes"), "wrong_size")
        .when(F.col("crc") != F.col("actual_crc"), "wrong_crc")
    )
    invalid = explode_spans(
        measured.withColumn("problem", problem).filter("problem IS NOT NULL")
    )
    return invalid.select(
        "layer", "version", "partition_id", "payload_ref", "problem", "n_bytes"
    )


def check_segments(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """Validate the segments of readable tiles and return one row per violation.

    `problem` is 'bad_length' (not positive), 'no_id', 'no_node', 'short_shape' (fewer than two
    points) or 'repeated_id', which is reported for every occurrence of a duplicate id.
    """
    source = Catalog(spark, catalog)
    tiles = checkpoint(source.tiles(layer, version))
    rules = {
        "bad_length": F.expr("length <= 0"),
        "no_id": F.expr("segment_id = 0"),
        "no_node": F.expr("start_node = 0 OR end_node = 0"),
        "short_shape": ~has_line(F.col(SHAPE_SIZE)),
    }
    failed_rules = F.array_compact(
        F.array(*[F.when(rule, name) for name, rule in rules.items()])
    )
    key_cols = ["payload_ref", "pos", "segment_id"]
    fields = ["length", "segment_id", "start_node", "end_node", SHAPE_SIZE]
    raw_segments = read_segments(count_tiles_by_ref(tiles), source.payloads(), fields)
    segments = checkpoint(
        raw_segments.select(*key_cols, "n_tiles", failed_rules.alias("problems"))
    )

    with_id = segments.filter("segment_id <> 0")
    id_counts = with_id.groupBy("segment_id").agg(F.sum("n_tiles").alias("n_copies"))
    duplicate_ids = checkpoint(id_counts.filter("n_copies > 1").select("segment_id"))
    duplicates = lookup_join(
        with_id.select(key_cols), duplicate_ids, ["segment_id"], key_cols
    )
    violations = segments.select(
        *key_cols, F.explode("problems").alias("problem")
    ).unionByName(duplicates.withColumn("problem", F.lit("repeated_id")))
    by_tile = join_on_payload_ref(tiles, violations, "inner")
    return by_tile.select("partition_id", "pos", "problem", "segment_id")


def check_lengths_against_shapes(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    tolerance_m: float = 1.0,
    tolerance_share: float = 0.02,
) -> DataFrame:
    """Compare stored lengths with the great-circle length along each segment's shape.

    Returns one row per readable tile with at least one measurable shape. `n_off` counts the
    segments whose difference exceeds both the absolute and the relative tolerance.
    """
    source = Catalog(spark, catalog)
    tiles = checkpoint(source.tiles(layer, version))
    segments = read_segments(
        count_tiles_by_ref(tiles), source.payloads(), ["length", "shape"]
    )
    measured = segments.filter(has_line(F.size("shape"))).select(
        "payload_ref", "length", shape_length_m(F.col("shape")).alias("measured")
    )
    max_diff = F.greatest(F.lit(tolerance_m), tolerance_share * F.col("measured"))
    by_payload = measured.groupBy("payload_ref").agg(
        F.count("*").alias("n_checked"),
        F.sum("length").alias("stored_m"),
        F.sum("measured").alias("measured_m"),
        F.count_if(F.abs(F.col("length") - F.col("measured")) > max_diff).alias(
            "n_off"
        ),
    )
    return join_on_payload_ref(tiles, by_payload, "inner").drop("payload_ref")


def misplaced_segments(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    margin_tiles: float = 0.1,
) -> DataFrame:
    """Return the segments with both endpoints outside the tile that stores them.

    Regional totals aggregate by tile, so they attribute these segments to the wrong region.
    `tiles_away` is the distance from the tile's edge to the nearer endpoint, in tile widths or
    heights. Only rows where it exceeds `margin_tiles` are returned. Unreadable tiles, tiles with
    malformed ids and segments without a shape are skipped.
    """
    source = Catalog(spark, catalog)
    centre_cols = {
        "latitude": quadtree.centre_latitude("partition_id"),
        "longitude": quadtree.centre_longitude("partition_id"),
    }
    tiles = source.tiles(layer, version).filter(quadtree.is_well_formed())
    decoded = decode_tiles(tiles, source.payloads(), ["segment_id", "length", "shape"])

    def edge_distance(latitude: Column, longitude: Column) -> Column:
        lat_offset = F.abs(latitude - F.col("latitude")) / 180
        lon_offset = (
            F.abs(F.pmod(longitude - F.col("longitude") + 180, 360) - 180) / 360
        )
        return F.greatest(lat_offset, lon_offset) * 2**quadtree.TILE_LEVEL - 0.5

    min_distance = F.least(
        *[edge_distance(*point) for point in shape_endpoints(F.col("shape"))]
    ).alias("tiles_away")
    return (
        explode_segments(decoded.withColumns(centre_cols))
        .filter(has_line(F.size("shape")))
        .select(
            "partition_id",
            "pos",
            "segment_id",
            F.col("length").alias("length_m"),
            min_distance,
        )
        .filter(F.col("tiles_away") > margin_tiles)
    )


def sudden_length_changes(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    tolerance_m: float = 1000.0,
    tolerance_share: float = 0.4,
) -> DataFrame:
    """Flag tiles whose road length changed by more than both tolerances since the previous version.

    Only tiles whose `payload_ref` changed are fetched. A pair of versions is skipped if either
    payload is missing or corrupt.
    """
    source = Catalog(spark, catalog)
    tile_window = Window.partitionBy("partition_id").orderBy("version")
    is_consecutive = F.lag("version").over(tile_window) + 1 == F.col("version")
    ref_pairs = source.tiles(layer).select(
        "version",
        "partition_id",
        F.when(is_consecutive, F.lag("payload_ref").over(tile_window)).alias("old_ref"),
        F.col("payload_ref").alias("new_ref"),
    )
    delta_m = F.col("new_m") - F.col("old_m")
    return (
        measure_pairs(ref_pairs.filter("old_ref <> new_ref"), source.payloads())
        .filter(
            F.abs(delta_m)
            > F.greatest(F.lit(tolerance_m), tolerance_share * F.abs("old_m"))
        )
        .withColumn("direction", F.when(delta_m > 0, "gain").otherwise("loss"))
    )
