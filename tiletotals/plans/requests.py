"""Batch computation of requested road length totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.draws import poisson_quantile, uniform
from tiletotals.functions.totals import run_status, scale_estimate
from tiletotals.operators.joins import lookup_join
from tiletotals.operators.payloads import join_on_payload_ref, measure_handles
from tiletotals.operators.spans import versions_to_spans, explode_spans
from tiletotals.settings import SEED
from tiletotals.sources.catalog import Catalog, read_table
from tiletotals.sources.schemas import RUN_REQUESTS
from tiletotals.workspace import checkpoint


def run_requested_totals(
    spark: SparkSession, catalog: str, seed: int = SEED
) -> DataFrame:
    """Execute every run in the catalog's `run_requests`, decoding each sampled payload once.

    A run without a `sample_fraction` is exact. Returns one row per run: `n_tiles`, `status`,
    `n_draws` and `total_m`. A run with a null layer or version, or a rate outside (0, 1], is
    'invalid' and samples nothing. Runs are sampled independently, and their failures are isolated.
    """
    source = Catalog(spark, catalog)
    runs = _validate_requests(read_table(spark, catalog, RUN_REQUESTS))
    layer_versions = runs.select("layer", "version").distinct()
    requested = lookup_join(
        source.manifest(), layer_versions, layer_versions.columns, ["partition_id"]
    )
    spans = checkpoint(versions_to_spans(requested, "layer"))

    # Computing the draws twice is cheaper than shuffling one row per run and tile.
    sampled_refs = (
        _draws_per_run(spans, runs, seed)
        .filter("draws > 0")
        .select("payload_ref")
        .distinct()
    )
    measured = join_on_payload_ref(
        spans, measure_handles(sampled_refs, source.payloads())
    )
    run_totals = (
        _draws_per_run(measured, runs, seed)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_tiles"),
            F.sum("draws").alias("n_draws"),
            F.expr("count_if(draws > 0 AND length_m IS NULL) AS n_bad"),
            F.expr("sum(draws * length_m) FILTER (WHERE draws > 0) AS sum_m"),
        )
    )
    is_valid = F.col("valid")
    status = F.when(is_valid, run_status(F.col("n_draws"), F.col("n_bad"))).otherwise(
        "invalid"
    )
    total = scale_estimate(F.col("sum_m"), F.coalesce("rate", F.lit(1.0)))
    return (
        runs.join(run_totals, "run_id", "left")
        .fillna(0, ["n_tiles", "n_draws"])
        .select(
            "run_id",
            "n_tiles",
            status.alias("status"),
            F.when(is_valid, F.col("n_draws")).alias("n_draws"),
            F.when(status == "ok", total).alias("total_m"),
        )
    )


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Add a `valid` flag and, for valid sampled runs, `rate`. Spark treats NaN as greater than 1."""
    is_valid = F.expr(
        "layer IS NOT NULL AND version IS NOT NULL"
        " AND (sample_fraction IS NULL OR sample_fraction > 0 AND sample_fraction <= 1)"
    )
    return requests.withColumns(
        {"valid": is_valid, "rate": F.when(is_valid, F.col("sample_fraction"))}
    )


def _draws_per_run(spans: DataFrame, runs: DataFrame, seed: int) -> DataFrame:
    """Return one row per run and tile, where `draws` is the number of times the tile is sampled."""
    tiles = lookup_join(
        explode_spans(spans), runs, ["layer", "version"], ["partition_id"]
    )
    poisson_draws = poisson_quantile("chance", "rate")
    draws = F.when(F.isnull("rate"), F.col("valid").cast("bigint")).otherwise(
        poisson_draws
    )
    random_value = uniform(seed, "run_id", "partition_id")
    return tiles.withColumn("chance", random_value).withColumn("draws", draws)
