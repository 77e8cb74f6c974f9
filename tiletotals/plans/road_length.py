"""Estimated and exact total road length for one catalog version.

Payloads are read from the catalog's table, or from `store`, a directory with one file per payload.
They can be of any message type described by `tile_format`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.draws import collect_sampled_ids
from tiletotals.functions.totals import scale_estimate
from tiletotals.operators.codec import ROAD_TILE_FORMAT, TileFormat
from tiletotals.operators.payloads import (
    count_tiles_by_ref,
    measure_handles,
    measure_selected,
)
from tiletotals.operators.sampling import check_rate, sample_partitions
from tiletotals.operators.totals import (
    estimate_columns,
    estimate_total,
    exact_total,
    aggregate_sample,
)
from tiletotals.settings import ROAD_LAYER, SAMPLE_RATE, SEED, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.workspace import checkpoint


def estimate_road_length(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    tile_format: TileFormat = ROAD_TILE_FORMAT,
    store: str | None = None,
) -> DataFrame:
    """Estimate a layer's road length by sampling its tiles with replacement.

    Returns one row: `n_draws`, `status` ('ok', 'empty' or 'bad_tile') and, if the status is 'ok',
    `estimate_m` and a text `report`. Only sampled tiles are decoded.
    """
    check_rate(rate)
    source = Catalog(spark, catalog, store)

    def measure_sample(sample: DataFrame) -> DataFrame:
        draws_by_ref = sample.groupBy("payload_ref").agg(F.sum("draws").alias("draws"))
        return measure_handles(draws_by_ref, source.payloads(), tile_format=tile_format)

    return estimate_total(
        source.tiles(layer, version), measure_sample, rate, seed
    ).drop("sample_sum_m")


def estimate_with_evidence(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    tile_format: TileFormat = ROAD_TILE_FORMAT,
    store: str | None = None,
) -> DataFrame:
    """Return the `estimate_road_length` result with audit columns: `n_tiles` and the `drawn` ids.

    Counting tiles shuffles the full tile listing, and the sampled ids must fit in a single row.
    """
    check_rate(rate)
    source = Catalog(spark, catalog, store)
    sample = sample_partitions(source.manifest(layer, version), rate, seed)
    ids_by_ref = sample.groupBy("payload_ref").agg(
        collect_sampled_ids(distinct_rows=True)
    )
    draws_by_ref = ids_by_ref.withColumn("draws", F.size("drawn"))
    measured = measure_handles(draws_by_ref, source.payloads(), tile_format=tile_format)
    # Union the tile count as a zero-draw row so it is computed in parallel with the payload fetch.
    count_exprs = ["count(*) AS n_tiles", "0 AS draws", "0D AS length_m"]
    tile_count = source.tiles(layer, version).selectExpr(*count_exprs)
    totals = aggregate_sample(
        measured.unionByName(tile_count, allowMissingColumns=True),
        F.max("n_tiles").alias("n_tiles"),
        F.sort_array(F.flatten(F.collect_list("drawn"))).alias("drawn"),
    )
    return totals.select("n_tiles", "drawn", *estimate_columns(rate)).drop(
        "sample_sum_m"
    )


def exact_road_length(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    tile_format: TileFormat = ROAD_TILE_FORMAT,
    store: str | None = None,
) -> DataFrame:
    """Sum the stored length of every segment in a layer.

    Returns one row: `n_tiles`, `n_bad`, `status` and, if the status is 'ok', `n_segments`,
    `total_m` and `report`. Any missing or corrupt payload fails the run, since skipping it would
    silently produce an incomplete total.
    """
    source = Catalog(spark, catalog, store)
    measure = partial(
        measure_handles, payloads=source.payloads(), tile_format=tile_format
    )
    return exact_total(count_tiles_by_ref(source.tiles(layer, version)), measure)


def estimate_from_files(
    spark: SparkSession,
    catalog: str,
    store: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    tile_format: TileFormat = ROAD_TILE_FORMAT,
) -> DataFrame:
    """Estimate road length from a store of payload files, and list the sampled tiles.

    Returns one row per sampled tile with its `draws`, `n_bytes` and `length_m`, plus the layer's
    `estimate_m`, which is null if any sampled file is missing or corrupt. Only sampled files are
    opened.
    """
    check_rate(rate)
    source = Catalog(spark, catalog, store)
    sample = sample_partitions(source.tiles(layer, version), rate, seed)
    measured = checkpoint(
        measure_selected(sample, source.payloads(), "n_bytes", tile_format=tile_format)
    )
    estimate = aggregate_sample(measured).select(
        scale_estimate(F.col("sample_sum_m"), rate)
    )
    return measured.select(
        "partition_id",
        "draws",
        "n_bytes",
        "length_m",
        estimate.scalar().alias("estimate_m"),
    )
