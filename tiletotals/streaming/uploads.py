"""Streaming reconciliation of manifest entries with their payload uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.operators.joins import salted_join
from tiletotals.sources.commits import open_state_store
from tiletotals.sources.keyed_table import KeyedTable
from tiletotals.sources.schemas import MANIFEST, PAYLOADS
from tiletotals.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream
from tiletotals.workspace import checkpoint

UPLOADS_SCHEMA = "payload_ref string, stored_at timestamp"
OVERDUE_SCHEMA = (
    "layer string, version bigint, partition_id string, payload_ref string, listed_at timestamp,"
    " reason string, delay_s bigint"
)
TILE_KEY_COLUMNS = ["layer", "version", "partition_id"]
LISTING_COLUMNS = [*TILE_KEY_COLUMNS, "payload_ref", "listed_at"]


def stream_overdue_payloads(
    spark: SparkSession,
    catalog: str,
    store: str | None = None,
    late_after_s: int = 3600,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of tiles with no payload `late_after_s` seconds after listing.

    A tile is 'absent' until its upload arrives, then either marked 'late' by `delay_s` or removed.
    Listings and uploads can arrive in either order, arbitrarily far apart. A stream-stream join
    would keep every tile in state indefinitely, with all tiles sharing a `payload_ref` in one task.
    This job stores only upload times and overdue tiles, and each batch looks up only its own keys.
    """
    store = open_state_store(
        spark, store, "overdue-payloads", catalog, late_after_s=late_after_s
    )
    uploads = KeyedTable(spark, f"{store}/uploads", UPLOADS_SCHEMA, ["payload_ref"])
    overdue = KeyedTable(
        spark, f"{store}/overdue", OVERDUE_SCHEMA, ["payload_ref", *TILE_KEY_COLUMNS]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_uploads = batch.filter("listed_at IS NULL")
        uploads.merge(new_uploads, batch_id)
        new_tiles = batch.filter("listed_at IS NOT NULL").selectExpr(
            *LISTING_COLUMNS, "false AS flagged"
        )
        matched_overdue = overdue.look_up(new_uploads).selectExpr(
            *LISTING_COLUMNS, "true AS flagged"
        )
        combined = new_tiles.unionByName(matched_overdue)
        tiles = checkpoint(
            combined.groupBy(*LISTING_COLUMNS).agg(F.max("flagged").alias("flagged"))
        )
        tiles_with_status = _add_upload_status(
            tiles, uploads.look_up(tiles), late_after_s
        )
        overdue.merge(tiles_with_status.filter("flagged OR NOT deleted"), batch_id)

    listing_events = read_stream(spark, catalog, MANIFEST, pace).filter(
        "listed_at IS NOT NULL"
    )
    upload_events = read_stream(spark, catalog, PAYLOADS, pace).filter(
        "payload IS NOT NULL"
    )
    events = listing_events.select(LISTING_COLUMNS).unionByName(
        upload_events.select(uploads.columns), allowMissingColumns=True
    )
    run_stream(events, store, process_batch, pace)
    return overdue.read().drop("listed_at")


def _add_upload_status(
    tiles: DataFrame, uploads: DataFrame, late_after_s: int
) -> DataFrame:
    """Add `uploaded`, `reason` and `delay_s` to tiles, and set `deleted` on those not overdue."""
    uploaded = uploads.withColumn("uploaded", F.lit(True))
    joined = salted_join(
        tiles, uploaded, ["payload_ref"], TILE_KEY_COLUMNS, "left"
    ).withColumn("delay_us", F.unix_micros("stored_at") - F.unix_micros("listed_at"))
    is_late = F.col("delay_us") > late_after_s * 1_000_000
    reason = F.when(F.isnull("uploaded"), "absent").when(is_late, "late")
    return joined.withColumns(
        {
            "reason": reason,
            "delay_s": F.expr("delay_us DIV 1000000"),
            "deleted": reason.isNull(),
        }
    )
