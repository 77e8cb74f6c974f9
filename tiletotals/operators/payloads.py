"""Fetch, measure and decode the payloads of listed tiles.

Payloads account for nearly all of a catalog's size, so only the referenced ones are read, once
each. They are aggregated or decoded in the task that reads them, unless the raw bytes are requested
or are smaller than the requested fields. Tiles with a missing or corrupt payload get nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiletotals.functions.draws import uniform
from tiletotals.operators import codec
from tiletotals.operators.codec import ROAD_TILE_FORMAT, TileFormat
from tiletotals.operators.joins import salted_join
from tiletotals.sources.payload_files import PayloadFiles
from tiletotals.sources.payload_table import PayloadTable
from tiletotals.workspace import checkpoint

Payloads = PayloadTable | PayloadFiles


def payload_size() -> Column:
    """Return the actual size of `payload` as `n_bytes`."""
    return F.octet_length("payload").cast("bigint").alias("n_bytes")


def decode_error_reason(decoded_col: str = "length_m") -> Column:
    """Return 'missing' if `n_bytes` is null, 'corrupt' if only `decoded_col` is, otherwise null."""
    return F.when(F.isnull("n_bytes"), "missing").when(F.isnull(decoded_col), "corrupt")


def readable(measured: DataFrame) -> DataFrame:
    """Filter out measured rows whose payload is missing or corrupt."""
    return measured.filter("length_m IS NOT NULL")


def count_tiles_by_ref(tiles: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count tiles as `n_tiles`, with one row per group and `payload_ref`."""
    return tiles.groupBy(*group_cols, "payload_ref").agg(F.count("*").alias("n_tiles"))


def join_on_payload_ref(
    tiles: DataFrame, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on `payload_ref`, salting to handle skew when many tiles share a payload."""
    return salted_join(tiles, table, ["payload_ref"], tiles.columns, how)


def fetch_payloads(tiles: DataFrame, payloads: Payloads) -> DataFrame:
    """Add each tile's `payload` and `n_bytes`. The join shuffles the payload bytes."""
    fetched = payloads.attach(_distinct_payload_refs(tiles), codec.PASSTHROUGH)
    return join_on_payload_ref(tiles, fetched).select("*", payload_size())


def measure_handles(
    handles: DataFrame,
    payloads: Payloads,
    *facts: str,
    tile_format: TileFormat = ROAD_TILE_FORMAT
) -> DataFrame:
    """Add `n_segments` and `length_m` to rows that are already grouped by `payload_ref`.

    `facts` names extra columns to add, from `codec.PAYLOAD_METRICS` or from the payload table.
    """
    metric_cols = [name for name in facts if name in codec.PAYLOAD_METRICS]
    stored_cols = [name for name in facts if name not in metric_cols]
    return payloads.attach(
        handles, codec.make_measure_conversion(tile_format, metric_cols), *stored_cols
    )


def measure_tiles(
    tiles: DataFrame,
    payloads: Payloads,
    *facts: str,
    tile_format: TileFormat = ROAD_TILE_FORMAT
) -> DataFrame:
    """Apply `measure_handles` per distinct `payload_ref` and join back. Re-evaluates `tiles`."""
    metrics = measure_handles(
        _distinct_payload_refs(tiles), payloads, *facts, tile_format=tile_format
    )
    return join_on_payload_ref(tiles, metrics)


def measure_selected(
    tiles: DataFrame,
    payloads: Payloads,
    *facts: str,
    tile_format: TileFormat = ROAD_TILE_FORMAT
) -> DataFrame:
    """Checkpoint and measure a sample or change set that is cheaper to store than to recompute."""
    return measure_tiles(checkpoint(tiles), payloads, *facts, tile_format=tile_format)


def decode_tiles(
    tiles: DataFrame, payloads: Payloads, fields: Sequence[str]
) -> DataFrame:
    """Add each tile's `segment` array, with the given fields."""
    if "shape" in fields:
        # Join before decoding, because shapes make up most of a payload and expand when decoded.
        return codec.decode_segments(
            fetch_payloads(tiles, payloads).drop("n_bytes"), fields
        )
    return join_on_payload_ref(
        tiles,
        payloads.attach(
            _distinct_payload_refs(tiles), codec.make_decode_conversion(fields)
        ),
    )


def read_segments(
    handles: DataFrame, payloads: Payloads, fields: Sequence[str]
) -> DataFrame:
    """Return one row per input row and readable segment, with `pos` and `fields`.

    `handles` must already be grouped by `payload_ref`.
    """
    return explode_segments(
        payloads.attach(handles, codec.make_decode_conversion(fields))
    )


def explode_segments(decoded: DataFrame) -> DataFrame:
    """Explode the `segment` array into one row per element, with `pos` and the element's fields."""
    other_cols = decoded.drop("segment").columns
    exploded = decoded.select(
        *other_cols, F.posexplode("segment").alias("pos", "segment")
    )
    return exploded.select(*other_cols, "pos", "segment.*")


def add_storage_position(tiles: DataFrame, payloads: PayloadTable) -> DataFrame:
    """Add a `place` sort key that clusters tiles stored in the same part of the payload table."""
    locations = payloads.places().select(
        "payload_ref", F.hash("_file", "_part").alias("place")
    )
    sort_key = F.coalesce("place", F.lit(0)) + uniform(0, "partition_id")
    return join_on_payload_ref(checkpoint(tiles), locations).withColumn(
        "place", sort_key
    )


def _distinct_payload_refs(tiles: DataFrame) -> DataFrame:
    return tiles.select("payload_ref").distinct()
