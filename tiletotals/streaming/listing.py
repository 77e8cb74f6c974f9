"""Streaming totals, updated incrementally as tiles are added to the manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.totals import sum_or_zero
from tiletotals.operators.payloads import measure_selected
from tiletotals.operators.sampling import fixed_size_sample
from tiletotals.operators.spans import versions_to_spans, explode_spans
from tiletotals.operators.totals import aggregate_tiles
from tiletotals.settings import ROAD_LAYER, SEED
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.commits import open_state_store
from tiletotals.sources.keyed_table import KeyedTable
from tiletotals.sources.schemas import MANIFEST
from tiletotals.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    read_stream,
    run_stream,
)

VERSION_TOTALS_SCHEMA = "version bigint, n_tiles bigint, n_bad bigint, readable_m double, last_listed_at timestamp"
TILE_COUNTS_SCHEMA = "version bigint, n_tiles bigint"
SAMPLE_SCHEMA = "version bigint, partition_id string, length_m double"


def stream_version_totals(
    spark: SparkSession,
    catalog: str,
    store: str | None = None,
    layer: str = ROAD_LAYER,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each version's road length as its tiles are listed, and return the totals.

    Each batch decodes only the payloads of its new tiles. `readable_m` excludes the `n_bad` tiles,
    whose payload was missing or corrupt when their batch ran.
    """
    store = open_state_store(spark, store, "version-totals", catalog, layer=layer)
    totals = KeyedTable(spark, f"{store}/totals", VERSION_TOTALS_SCHEMA, ["version"])

    def process_batch(tiles: DataFrame, batch_id: int) -> None:
        measured = measure_selected(
            versions_to_spans(tiles), Catalog(spark, catalog).payloads()
        )
        batch_totals = aggregate_tiles(explode_spans(measured), by=["version"]).join(
            tiles.groupBy("version").agg(F.max("listed_at").alias("last_listed_at")),
            "version",
        )
        combined = totals.read().unionByName(batch_totals.select(totals.columns))
        sum_aggs = [
            F.sum(name).alias(name) for name in ("n_tiles", "n_bad", "readable_m")
        ]
        last_listed = F.max("last_listed_at").alias("last_listed_at")
        totals.replace(
            combined.groupBy("version").agg(*sum_aggs, last_listed), batch_id
        )

    run_stream(
        _stream_new_tiles(spark, catalog, layer, pace, "listed_at"),
        store,
        process_batch,
        pace,
    )
    return totals.read()


def stream_sampled_estimates(
    spark: SparkSession,
    catalog: str,
    store: str | None = None,
    layer: str = ROAD_LAYER,
    size: int = 200,
    seed: int = SEED,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Estimate each version's road length from a running uniform sample of `size` tiles.

    The sample holds the tiles with the lowest hashes, so it is independent of arrival order. A
    payload is fetched only when its tile enters the sample. The `n_bad` sampled tiles count as 0.
    """
    store = open_state_store(
        spark, store, "version-samples", catalog, layer=layer, size=size, seed=seed
    )
    counts = KeyedTable(spark, f"{store}/counts", TILE_COUNTS_SCHEMA, ["version"])
    sample = KeyedTable(
        spark, f"{store}/sample", SAMPLE_SCHEMA, ["version", "partition_id"]
    )

    def process_batch(tiles: DataFrame, batch_id: int) -> None:
        # Stored sample rows have `length_m` but no `payload_ref`; new rows have the opposite.
        candidates = sample.read().unionByName(tiles, allowMissingColumns=True)
        sampled = fixed_size_sample(candidates, "version", size, seed)
        measured = measure_selected(
            sampled.withColumnRenamed("length_m", "stored_m"),
            Catalog(spark, catalog).payloads(),
        )
        sample.replace(
            measured.withColumn("length_m", F.coalesce("stored_m", "length_m")),
            batch_id,
        )
        combined = counts.read().unionByName(
            tiles.select("version", F.lit(1).alias("n_tiles"))
        )
        counts.replace(
            combined.groupBy("version").agg(F.sum("n_tiles").alias("n_tiles")), batch_id
        )

    run_stream(
        _stream_new_tiles(spark, catalog, layer, pace), store, process_batch, pace
    )
    sample_stats = (
        sample.read()
        .groupBy("version")
        .agg(
            F.sort_array(F.collect_list("partition_id")).alias("drawn"),
            F.count_if(F.isnull("length_m")).alias("n_bad"),
            sum_or_zero("length_m").alias("sum_m"),
        )
    )
    return sample_stats.join(counts.read(), "version").selectExpr(
        "version",
        "n_tiles",
        "drawn",
        "n_bad",
        "n_tiles / size(drawn) * sum_m AS estimate_m",
    )


def _stream_new_tiles(
    spark: SparkSession, catalog: str, layer: str, pace: Pace, *more: str
) -> DataFrame:
    manifest = read_stream(spark, catalog, MANIFEST, pace).filter(
        F.col("layer") == layer
    )
    tiles = manifest.select("version", "partition_id", "payload_ref", *more)
    return deduplicate_stream(tiles, "version", "partition_id")
