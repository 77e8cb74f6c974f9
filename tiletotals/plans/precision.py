"""Sampling error of estimated totals. Both jobs make one full pass and skip bad tiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.draws import poisson_quantile, uniform
from tiletotals.functions.totals import Z_95, scale_estimate, sum_or_zero
from tiletotals.operators.payloads import (
    count_tiles_by_ref,
    measure_handles,
    measure_tiles,
    readable,
)
from tiletotals.operators.sampling import check_rate
from tiletotals.operators.totals import aggregate_tiles
from tiletotals.settings import ROAD_LAYER, SAMPLE_RATE, SEED, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.workspace import checkpoint


def plan_sampling_rate(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    one_in: Sequence[int] = (10000, 1000, 100, 10, 1),
    margin: float = 0.05,
) -> DataFrame:
    """Compute the cost and error of each candidate rate 1/`one_in`, to choose one for later runs.

    A rate is `good_enough` if its 95% margin of error, relative to the total, is at most `margin`.
    """
    source = Catalog(spark, catalog)
    ref_counts = count_tiles_by_ref(source.tiles(layer, version))
    moments = aggregate_tiles(
        readable(measure_handles(ref_counts, source.payloads(), "n_bytes")),
        sum_or_zero(F.expr("n_tiles * length_m * length_m")).alias("squares"),
        sum_or_zero(F.expr("double(n_tiles) * n_bytes")).alias("n_bytes"),
    )
    rate = 1 / F.col("one_in")
    std_error = F.sqrt(F.col("squares") / rate)
    relative_margin = F.when(
        F.col("readable_m") > 0, Z_95 * std_error / F.col("readable_m")
    )
    return moments.withColumn("one_in", F.explode(F.lit(list(one_in)))).select(
        "one_in",
        (F.col("n_tiles") * rate).alias("expected_draws"),
        (F.col("n_bytes") * -F.expm1(-rate)).alias("expected_bytes"),
        std_error.alias("std_error_m"),
        relative_margin.alias("relative_margin"),
        F.coalesce(relative_margin <= margin, F.lit(False)).alias("good_enough"),
    )


def replicated_estimates(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    rate: float = SAMPLE_RATE,
    replicates: int = 400,
    seed: int = SEED,
) -> DataFrame:
    """Return `replicates` independent sample estimates, each alongside the true total.

    Each tile is sampled once at `rate * replicates`, and each draw is assigned to a random
    replicate. This gives independent Poisson samples without a row per tile and replicate.
    """
    source = Catalog(spark, catalog)
    tiles = readable(measure_tiles(source.tiles(layer, version), source.payloads()))
    sampling_cols = {
        "chance": uniform(seed, "partition_id"),
        "rate": F.lit(check_rate(rate) * replicates),
    }
    replicate_id = (
        F.floor(uniform(seed, "partition_id", "draw") * replicates).cast("int") + 1
    )
    # Assign draw 0 of every tile to replicate 0 to compute the true total in the same pass.
    sums = checkpoint(
        tiles.withColumns(sampling_cols)
        .withColumn(
            "draw", F.explode(F.sequence(F.lit(0), poisson_quantile("chance", "rate")))
        )
        .groupBy(
            F.when(F.col("draw") > 0, replicate_id).otherwise(0).alias("replicate")
        )
        .agg(F.count("*").alias("n_draws"), F.sum("length_m").alias("sum_m"))
    )
    true_total = sums.filter("replicate = 0").agg(sum_or_zero("sum_m")).scalar()
    return (
        spark.range(1, replicates + 1, numPartitions=1)
        .selectExpr("int(id) AS replicate")
        .join(sums, "replicate", "left")
        .fillna(0)
        .select(
            "replicate",
            "n_draws",
            scale_estimate(F.col("sum_m"), rate).alias("estimate_m"),
            true_total.alias("true_m"),
        )
    )
