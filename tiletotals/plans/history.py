"""Totals, diffs and change history across catalog versions."""

from itertools import product, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiletotals.functions.quadtree import REGION_LEVEL, cell_at
from tiletotals.functions.totals import sum_or_zero
from tiletotals.operators.changes import (
    unpivot_sides,
    measure_pairs,
    filter_changed,
    pair_versions,
)
from tiletotals.operators.codec import SEGMENT_FIELDS, make_decode_conversion
from tiletotals.operators.joins import fits_broadcast, lookup_join
from tiletotals.operators.payloads import read_segments
from tiletotals.operators.spans import measure_spans, explode_spans
from tiletotals.operators.totals import aggregate_tiles
from tiletotals.settings import ROAD_LAYER, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.literal import literal_table
from tiletotals.workspace import checkpoint


def totals_by_version(spark: SparkSession, catalog: str) -> DataFrame:
    """Compute totals per geometry layer and committed version, decoding each payload once.

    `readable_m` is the full total only when `n_bad` is 0. `previous_m` is the `readable_m` of the
    previous committed version. A layer with no tiles at a version gets a row of zeros.
    """
    source = Catalog(spark, catalog)
    committed = source.committed_versions
    in_scope = F.col("layer").isin(source.geometry_layers) & F.col("version").isin(
        committed
    )
    spans = measure_spans(
        source.manifest().filter(in_scope), source.payloads(), "layer"
    )
    tiles = explode_spans(spans)
    all_keys = literal_table(
        spark,
        product(source.geometry_layers, committed),
        "layer string, version bigint",
    )
    previous_total = F.lag("readable_m").over(
        Window.partitionBy("layer").orderBy("version")
    )
    return (
        all_keys.join(
            aggregate_tiles(tiles, by=all_keys.columns), all_keys.columns, "left"
        )
        .fillna(0)
        .withColumn("previous_m", previous_total)
    )


def totals_with_gaps_filled(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER
) -> DataFrame:
    """Compute totals per version, forward-filling bad tiles with their last readable length.

    `n_filled` counts the filled tiles. `n_unfilled` counts bad tiles with no earlier readable
    length, which do not contribute to the total.
    """
    source = Catalog(spark, catalog)
    spans = measure_spans(source.manifest(layer), source.payloads())
    tile_window = Window.partitionBy("partition_id").orderBy("version")
    return (
        explode_spans(spans.repartition("partition_id"))
        .withColumn("known_m", F.last("length_m", ignorenulls=True).over(tile_window))
        .groupBy("version")
        .agg(
            F.count("*").alias("n_tiles"),
            (F.count("known_m") - F.count("length_m")).alias("n_filled"),
            F.count_if(F.isnull("known_m")).alias("n_unfilled"),
            sum_or_zero("known_m").alias("total_m"),
        )
    )


def changed_tiles(
    spark: SparkSession, catalog: str, old: int = VERSION, new: int = VERSION + 1
) -> DataFrame:
    """List the tiles of any layer that were 'added', 'removed' or 'replaced' between two versions.

    Only payload refs are compared, so no payload is read.
    """
    pairs = pair_versions(
        Catalog(spark, catalog).manifest(), old, new, "layer", "partition_id"
    )
    change = _change_type("old_ref", "new_ref").otherwise("replaced").alias("change")
    return filter_changed(pairs).select(
        "layer", "partition_id", change, "old_ref", "new_ref"
    )


def length_change_by_cell(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    old: int = VERSION,
    new: int = VERSION + 1,
    level: int = REGION_LEVEL,
) -> DataFrame:
    """Sum per-tile road length gains and losses between two versions, by quadtree cell.

    The sums are exact even though only changed tiles are fetched. Changed tiles that are
    unreadable in either version are excluded and counted in `n_bad`.
    """
    source = Catalog(spark, catalog)
    changed = filter_changed(
        pair_versions(source.manifest(layer), old, new, "partition_id")
    )
    delta = F.col("new_m") - F.col("old_m")
    return (
        measure_pairs(changed, source.payloads())
        .groupBy(cell_at(level).alias("cell"))
        .agg(
            F.count("*").alias("n_changed"),
            F.count_if(delta.isNull()).alias("n_bad"),
            sum_or_zero(F.when(delta > 0, delta)).alias("gained_m"),
            sum_or_zero(F.when(delta < 0, -delta)).alias("lost_m"),
        )
    )


def changed_segments(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    old: int = VERSION,
    new: int = VERSION + 1,
) -> DataFrame:
    """List the segments that were 'added', 'removed', 'modified' or 'moved' between two versions.

    Segments are deduplicated by id, keeping the first by tile and position. A tile that is bad in
    either version is excluded from both, so that unreadable data is not reported as a change.
    """
    source = Catalog(spark, catalog)
    payloads = source.payloads()
    pairs = checkpoint(pair_versions(source.manifest(layer), old, new, "partition_id"))

    changed = unpivot_sides(filter_changed(pairs))
    decoded = payloads.attach(
        changed.select("payload_ref").distinct(), make_decode_conversion(["segment_id"])
    )
    changed_payloads = checkpoint(decoded.filter("segment IS NOT NULL"))
    valid_refs = changed_payloads.select("payload_ref", F.lit(True).alias("sound"))
    flagged_tiles = lookup_join(
        changed, valid_refs, ["payload_ref"], ["partition_id"], "left"
    )
    valid_pairs = pairs.join(
        flagged_tiles.filter("sound IS NULL"), "partition_id", "left_anti"
    )

    refs = (
        unpivot_sides(valid_pairs)
        .groupBy("payload_ref")
        .agg(
            F.expr("min(partition_id) FILTER (WHERE NOT is_new) AS old_tile"),
            F.expr("min(partition_id) FILTER (WHERE is_new) AS new_tile"),
        )
    )
    # Only ids found in a changed tile can differ, but their first occurrence may be in any tile.
    candidate_ids = checkpoint(changed_payloads.select(F.inline("segment")).distinct())
    candidates = read_segments(refs, payloads, list(SEGMENT_FIELDS)).filter(
        "segment_id <> 0"
    )
    if fits_broadcast(candidate_ids):
        candidates = candidates.join(F.broadcast(candidate_ids), "segment_id", "semi")
    change = (
        _change_type("old", "new")
        .when(F.col("old.content") != F.col("new.content"), "modified")
        .when(F.col("old.tile") != F.col("new.tile"), "moved")
    )
    return (
        candidates.groupBy("segment_id")
        .agg(_first_copy("old_tile").alias("old"), _first_copy("new_tile").alias("new"))
        .withColumn("change", change)
        .filter("change IS NOT NULL")
        .selectExpr(
            "segment_id",
            "change",
            "old.tile AS old_partition_id",
            "new.tile AS new_partition_id",
            "old.content.length AS old_length_m",
            "new.content.length AS new_length_m",
        )
    )


def tile_history(spark: SparkSession, catalog: str) -> DataFrame:
    """Build an SCD Type 2 history of each tile's payload ref across committed versions.

    Each row covers the interval [`valid_from`, `valid_to`). `valid_to` is null for current rows.
    """
    source = Catalog(spark, catalog)
    committed = source.committed_versions
    commit_times = [source.versions[version] for version in committed]
    # One row per version; the number of versions in a catalog is bounded.
    timeline = literal_table(
        spark,
        zip_longest(committed, range(len(committed)), commit_times, commit_times[1:]),
        "version bigint, step int, began bigint, ended bigint",
    )
    # Gaps and islands: find runs of consecutive steps. A tile has at most one step per version.
    runs = F.arrays_zip(
        F.expr(
            "filter(steps, (step, i) -> NOT get(steps, i - 1) <=> step - 1) AS first_step"
        ),
        F.expr(
            "filter(steps, (step, i) -> NOT get(steps, i + 1) <=> step + 1) AS last_step"
        ),
    )
    start_lookup = timeline.selectExpr(
        "step AS first_step", "version AS first_version", "began"
    )
    end_lookup = timeline.selectExpr(
        "step AS last_step", "version AS last_version", "ended"
    )
    return (
        source.manifest()
        .join(F.broadcast(timeline), "version")
        .groupBy("layer", "partition_id", "payload_ref")
        .agg(F.sort_array(F.collect_set("step")).alias("steps"))
        .select("layer", "partition_id", "payload_ref", F.inline(runs))
        .join(F.broadcast(start_lookup), "first_step")
        .join(F.broadcast(end_lookup), "last_step")
        .selectExpr(
            "layer",
            "partition_id",
            "first_version",
            "last_version",
            "payload_ref",
            "timestamp_micros(began) AS valid_from",
            "timestamp_micros(ended) AS valid_to",
        )
    )


def _change_type(old: str, new: str) -> Column:
    return F.when(F.isnull(old), "added").when(F.isnull(new), "removed")


def _first_copy(tile: str) -> Column:
    content = F.struct("length", "start_node", "end_node", "shape").alias("content")
    return F.min(
        F.when(F.isnotnull(tile), F.struct(F.col(tile).alias("tile"), "pos", content))
    )
