"""Streaming tables built from the edit feed. Each edit's lengths are summed before any shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.nested import sum_nested
from tiletotals.functions.quadtree import REGION_LEVEL, cell_at
from tiletotals.functions.totals import sum_or_zero
from tiletotals.operators.edits import latest_edits
from tiletotals.operators.payloads import measure_tiles
from tiletotals.operators.totals import partition_sum
from tiletotals.settings import ROAD_LAYER
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.commits import open_state_store
from tiletotals.sources.keyed_table import KeyedTable
from tiletotals.sources.schemas import UPDATE_LENGTHS_SCHEMA, UPDATES
from tiletotals.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    read_stream,
    run_stream,
)

EDITED_TILES_SCHEMA = "partition_id string, update_id bigint, edited_at timestamp, n_segments bigint, length_m double"
LIVE_TILES_SCHEMA = "partition_id string, edited boolean, length_m double"
# Adding and retracting doubles would accumulate rounding error that depends on batch boundaries,
# so lengths are summed as decimals, in units of 2^(40 * scale) metres. Every realistic length has
# scale 0; the higher scales cover the rest of the double range.
FIXED_POINT_TYPE = "decimal(38, 12)"
BITS_PER_SCALE = 40
LIVE_TOTALS_SCHEMA = f"cell string, scale int, n_tiles bigint, n_edited bigint, n_bad bigint, units {FIXED_POINT_TYPE}"
DAILY_REPORT_SCHEMA = (
    "edit_day date, source_id bigint, n_updates bigint, n_deletes bigint, n_tiles bigint,"
    " n_late bigint, submitted_m double"
)

# Commit step for a table's initial load. Batch IDs start at 0.
BASE_STEP = -1


def stream_tile_length_upserts(
    spark: SparkSession,
    catalog: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each edited tile's latest road length into a table and return the table.

    Tombstones stay in the streaming state, so an out-of-order edit never restores a deleted tile.
    """
    store = open_state_store(spark, store, "edited-tiles", catalog)
    table = KeyedTable(spark, f"{store}/tiles", EDITED_TILES_SCHEMA, ["partition_id"])
    run_stream(
        _stream_latest_edits(spark, catalog, pace), store, table.merge, pace, "update"
    )
    return table.read()


def stream_live_road_length(
    spark: SparkSession,
    catalog: str,
    store: str | None = None,
    layer: str = ROAD_LAYER,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return regional totals for the latest committed version with edits applied.

    The version is measured once, on the first run. Each batch then retracts the old values of its
    tiles from the totals and adds the new ones. The `n_bad` unreadable tiles contribute no length.
    """
    store = open_state_store(spark, store, "live-totals", catalog, layer=layer)
    tiles = KeyedTable(spark, f"{store}/tiles", LIVE_TILES_SCHEMA, ["partition_id"])
    totals = KeyedTable(spark, f"{store}/totals", LIVE_TOTALS_SCHEMA, ["cell", "scale"])
    if not totals.log.has_reached(BASE_STEP):
        source = Catalog(spark, catalog)
        base_tiles = measure_tiles(source.newest_tiles(layer), source.payloads())
        tiles.replace(base_tiles.withColumn("edited", F.lit(False)), BASE_STEP)
        totals.replace(
            _sum_contributions(_cell_contributions(tiles.read(), 1)), BASE_STEP
        )

    def process_batch(edits: DataFrame, batch_id: int) -> None:
        changes = edits.withColumn("edited", F.lit(True))
        retractions = _cell_contributions(tiles.look_up(changes), -1)
        additions = _cell_contributions(changes.filter("NOT deleted"), 1)
        # Update the totals first, because the retractions read the tile state from before this batch.
        totals.replace(
            _sum_contributions(
                totals.read().unionByName(retractions).unionByName(additions)
            ),
            batch_id,
        )
        tiles.merge(changes, batch_id)

    run_stream(
        _stream_latest_edits(spark, catalog, pace), store, process_batch, pace, "update"
    )
    count_aggs = [F.sum(name).alias(name) for name in ("n_tiles", "n_edited", "n_bad")]
    subtotals_sql = (
        f"sort_array(collect_list(double(units) * pow(2, {BITS_PER_SCALE} * scale)))"
    )
    length_agg = F.expr(
        f"aggregate({subtotals_sql}, 0D, (total, part) -> total + part) AS length_m"
    )
    return totals.read().groupBy("cell").agg(*count_aggs, length_agg)


def stream_daily_updates(
    spark: SparkSession,
    catalog: str,
    store: str | None = None,
    late_after_s: int = 3600,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a report of the edit feed by UTC day and source.

    Edits are grouped by event time, falling back to the time received, so a late-arriving edit
    updates an earlier day's row. `n_tiles` is an exact distinct count.
    """
    store = open_state_store(
        spark, store, "daily-updates", catalog, late_after_s=late_after_s
    )
    group_cols = ["edit_day", "source_id"]
    report = KeyedTable(spark, f"{store}/report", DAILY_REPORT_SCHEMA, group_cols)
    edited_us = F.unix_micros("edited_at")
    received_us = F.unix_micros("received_at")
    epoch_day = F.floor(
        F.unix_seconds(F.coalesce("edited_at", "received_at")) / (24 * 3600)
    )
    feed = read_stream(spark, catalog, UPDATES, pace, UPDATE_LENGTHS_SCHEMA).withColumn(
        "edit_day", F.date_from_unix_date(epoch_day.cast("int"))
    )
    edits = feed.select(
        *group_cols,
        "update_id",
        "deleted",
        (received_us - edited_us > late_after_s * 1_000_000).alias("late"),
        F.when(~F.col("deleted"), sum_nested("segment", "length")).alias("length_m"),
    )
    edited_tiles = feed.select(*group_cols, "partition_id")
    deduplicated = deduplicate_stream(edits, "update_id").unionByName(
        deduplicate_stream(edited_tiles, *edited_tiles.columns),
        allowMissingColumns=True,
    )
    daily_totals = deduplicated.groupBy(*group_cols).agg(
        F.count("update_id").alias("n_updates"),
        F.count_if("deleted").alias("n_deletes"),
        F.count("partition_id").alias("n_tiles"),
        F.count_if("late").alias("n_late"),
        sum_or_zero("length_m").alias("submitted_m"),
    )
    run_stream(daily_totals, store, report.merge, pace, "update")
    return report.read()


def _stream_latest_edits(spark: SparkSession, catalog: str, pace: Pace) -> DataFrame:
    feed = read_stream(spark, catalog, UPDATES, pace, UPDATE_LENGTHS_SCHEMA)
    return latest_edits(partition_sum(feed.drop("source_id", "received_at")))


def _cell_contributions(tiles: DataFrame, sign: int) -> DataFrame:
    """Return each tile's contribution to its cell, in `LIVE_TOTALS_SCHEMA`. A `sign` of -1 retracts it."""
    signed_length = sign * F.col("length_m")
    # A length that overflowed to infinity is stored as one unit with an infinite scale factor.
    bits = F.least(
        F.log2(F.greatest(F.abs(signed_length), F.lit(1.0))),
        F.lit(1024 + BITS_PER_SCALE),
    )
    scale = F.floor(bits / BITS_PER_SCALE).cast("int")
    units = F.nanvl(
        signed_length / F.pow(2, BITS_PER_SCALE * scale), F.signum(signed_length)
    )
    return tiles.select(
        cell_at(REGION_LEVEL).alias("cell"),
        scale.alias("scale"),
        F.lit(sign).alias("n_tiles"),
        (sign * F.col("edited").cast("int")).alias("n_edited"),
        (sign * F.isnull("length_m").cast("int")).alias("n_bad"),
        units.cast(FIXED_POINT_TYPE).alias("units"),
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sum_aggs = [
        sum_or_zero(name).alias(name)
        for name in contributions.drop("cell", "scale").columns
    ]
    return contributions.groupBy("cell", "scale").agg(*sum_aggs).filter("n_tiles > 0")
