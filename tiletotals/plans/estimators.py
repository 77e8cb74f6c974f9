"""Estimators that use each fetched tile more efficiently than simple random sampling.

All of them sample the listing and decode only the sampled tiles. Unless documented otherwise, the
estimate is null if any sampled payload is missing or corrupt. `drawn` lists the sampled tile IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.draws import collect_sampled_ids, portable_uniform, uniform
from tiletotals.functions.quadtree import REGION_LEVEL, cell_at
from tiletotals.functions.totals import (
    Z_95,
    format_total,
    scale_estimate,
    strict_sum,
    sum_or_zero,
)
from tiletotals.operators.changes import measure_pairs, filter_changed, pair_versions
from tiletotals.operators.payloads import measure_selected
from tiletotals.operators.sampling import (
    check_rate,
    fixed_size_sample,
    poisson_sample,
    sampling_rate_for,
    sample_partitions,
)
from tiletotals.operators.totals import aggregate_sample
from tiletotals.settings import ROAD_LAYER, SEED, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.workspace import checkpoint


def estimate_with_interval(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    n_draws: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate road length from about `n_draws` draws.

    The result includes the standard error and a 95% confidence interval.
    """
    source = Catalog(spark, catalog)
    tiles = source.tiles(layer, version)
    n_tiles = tiles.count()
    rate = sampling_rate_for(n_draws, n_tiles)
    sample = measure_selected(sample_partitions(tiles, rate, seed), source.payloads())
    estimate = _estimate(rate)
    std_error = _standard_error(rate)
    return aggregate_sample(sample, collect_sampled_ids()).select(
        _bigint_literal(n_tiles).alias("n_tiles"),
        F.lit(rate).alias("rate"),
        "drawn",
        estimate.alias("estimate_m"),
        std_error.alias("std_error_m"),
        (estimate - Z_95 * std_error).alias("low_m"),
        (estimate + Z_95 * std_error).alias("high_m"),
    )


def estimate_size_weighted(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    n_draws: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate road length by sampling tiles in proportion to the square root of their size.

    Each draw is weighted by the inverse of its tile's sampling rate. Sizes are clamped to at least
    1 so that every tile can be sampled, and null sizes are imputed with the mean.
    """
    source = Catalog(spark, catalog)
    tiles = source.tiles(layer, version, "data_size")
    size = F.expr("IF(data_size < 1, 1, data_size)")
    stats = tiles.agg(
        F.count("*").alias("n_tiles"),
        F.count_if(size.isNull()).alias("n_unsized"),
        F.sqrt(F.coalesce(F.avg(size), F.lit(1.0))).alias("usual_weight"),
        sum_or_zero(F.sqrt(size)).alias("declared_weight"),
    ).first()
    total_weight = stats.declared_weight + stats.n_unsized * stats.usual_weight
    rate = (
        n_draws
        * F.coalesce(F.sqrt(size), F.lit(stats.usual_weight))
        / (total_weight or 1.0)
    )
    sample = poisson_sample(tiles, rate, uniform(seed, "partition_id"))
    return measure_selected(sample, source.payloads()).agg(
        _bigint_literal(stats.n_tiles).alias("n_tiles"),
        F.lit(total_weight).alias("total_weight"),
        collect_sampled_ids(),
        strict_sum(F.col("draws") * F.col("length_m") / rate).alias("estimate_m"),
    )


def estimate_stratified(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    per_class: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Estimate road length per size class from a stratified sample of `per_class` tiles each.

    Stratifying ensures that very large tiles are represented. `size_class` is the number of digits
    in the declared size, 0 if the size is not positive, or -1 if it is null. Classes with at most
    `per_class` tiles are measured exactly. The rows sum to the estimate for the whole layer.
    """
    source = Catalog(spark, catalog)
    size_class = F.expr(
        "CASE WHEN data_size > 0 THEN length(string(data_size))"
        " WHEN data_size <= 0 THEN 0 ELSE -1 END AS size_class"
    )
    tiles = source.tiles(layer, version, "data_size").select(
        size_class, "partition_id", "payload_ref"
    )
    sample = fixed_size_sample(tiles, "size_class", per_class, seed).withColumn(
        "draws", F.lit(1)
    )
    sums = aggregate_sample(
        measure_selected(sample, source.payloads()),
        collect_sampled_ids(),
        by=["size_class"],
    )
    return (
        _count_tiles(tiles, "size_class")
        .join(sums, "size_class")
        .withColumn("estimate_m", F.expr("n_tiles / n_draws * sample_sum_m"))
        .select("size_class", "n_tiles", "drawn", "estimate_m")
    )


def estimate_by_cell(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    n_draws: int = 4000,
    level: int = REGION_LEVEL,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each region's road length, with its standard error, from one sample of the layer.

    Regions with no sampled tiles are included with an estimate and standard error of 0.
    """
    source = Catalog(spark, catalog)
    tiles = source.tiles(layer, version).withColumn("cell", cell_at(level))
    cells = checkpoint(_count_tiles(tiles, "cell"))
    rate = sampling_rate_for(n_draws, cells.agg(sum_or_zero("n_tiles")).first()[0])
    sample = measure_selected(sample_partitions(tiles, rate, seed), source.payloads())
    is_unsampled = F.isnull("n_draws")
    return cells.join(
        aggregate_sample(sample, collect_sampled_ids(), by=["cell"]), "cell", "left"
    ).select(
        "cell",
        "n_tiles",
        F.coalesce("drawn", F.array()).alias("drawn"),
        F.when(is_unsampled, 0.0).otherwise(_estimate(rate)).alias("estimate_m"),
        F.when(is_unsampled, 0.0).otherwise(_standard_error(rate)).alias("std_error_m"),
    )


def estimate_version_change(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    old: int = VERSION - 1,
    new: int = VERSION,
    n_draws: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the net change in road length between two versions by sampling the changed tiles.

    Unchanged tiles contribute to neither the difference nor its sampling error.
    """
    source = Catalog(spark, catalog)
    changed = filter_changed(
        pair_versions(source.manifest(layer), old, new, "partition_id")
    )
    n_changed = changed.count()
    rate = sampling_rate_for(n_draws, n_changed)
    sample = measure_pairs(sample_partitions(changed, rate, seed), source.payloads())
    deltas = sample.withColumn("length_m", F.col("new_m") - F.col("old_m"))
    return aggregate_sample(deltas, collect_sampled_ids()).select(
        _bigint_literal(n_changed).alias("n_changed"),
        F.lit(rate).alias("rate"),
        "drawn",
        F.when(F.col("n_draws") == 0, 0.0).otherwise(_estimate(rate)).alias("change_m"),
    )


def repeatable_estimates(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    rate: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Estimate every version's road length from a reproducible, MD5-based sample.

    A tile has the same draw count in every version, so estimates change only when the roads do.
    """
    source = Catalog(spark, catalog)
    tiles = source.tiles(layer)
    sample = poisson_sample(
        tiles, F.lit(check_rate(rate)), portable_uniform(seed, "partition_id")
    )
    n_drawn = F.count("*").alias("n_drawn")
    sums = aggregate_sample(
        measure_selected(sample, source.payloads()), n_drawn, by=["version"]
    )
    count_cols = ["n_drawn", "n_draws", "n_bad"]
    return (
        _count_tiles(tiles, "version")
        .join(sums, "version", "left")
        .fillna(0, count_cols)
        .select(
            "version",
            "n_tiles",
            *count_cols,
            "sample_sum_m",
            _estimate(rate).alias("estimate_m"),
            format_total(_estimate(rate)).alias("report"),
        )
    )


def estimate_despite_bad_tiles(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    rate: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Estimate every version's road length, imputing lengths for missing or corrupt payloads.

    `readable_m` is the estimate from the readable draws. `imputed_m` covers the `n_bad` unreadable
    tiles, using the readable draws' ratio of length to square root of declared size. `estimate_m`
    is the sum of the two, or null if no readable tile was sampled.
    """
    source = Catalog(spark, catalog)
    sample = sample_partitions(source.tiles(layer, None, "data_size"), rate, seed)
    is_bad = F.isnull("length_m")
    draws = F.col("draws")
    sqrt_size = F.sqrt(F.expr("IF(data_size < 1, 1, data_size)"))

    def sum_weights(condition: Column) -> Column:
        """Sum `sqrt_size` over the draws matching `condition`, imputing nulls with the mean."""
        n_unsized = sum_or_zero(F.when(condition & sqrt_size.isNull(), draws))
        mean_weight = F.coalesce(F.avg(sqrt_size), F.lit(1.0))
        return (
            sum_or_zero(F.when(condition, draws * sqrt_size)) + n_unsized * mean_weight
        )

    readable_m = scale_estimate(F.sum(draws * F.col("length_m")), rate)
    sums = (
        measure_selected(sample, source.payloads())
        .groupBy("version")
        .agg(
            F.sum(draws).alias("n_draws"),
            F.count_if(is_bad).alias("n_bad"),
            readable_m.alias("readable_m"),
            (
                readable_m * F.try_divide(sum_weights(is_bad), sum_weights(~is_bad))
            ).alias("imputed_m"),
        )
    )
    versions = source.manifest(layer).select("version").distinct()
    return (
        versions.join(sums, "version", "left")
        .fillna(0, ["n_draws", "n_bad"])
        .withColumn("estimate_m", F.col("readable_m") + F.col("imputed_m"))
    )


def regression_estimate(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    n_draws: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Fit a linear regression on a sample and sum the predicted lengths over all tiles.

    The predictor x is the square root of declared size. The listing provides x for every tile, so
    only the residuals contribute to the sampling error.
    """
    source = Catalog(spark, catalog)
    x = F.sqrt(F.greatest("data_size", F.lit(0)))
    tiles = source.tiles(layer, version, "data_size").withColumn("x", x)
    n_tiles, sum_x = tiles.agg(F.count("*"), sum_or_zero("x")).first()
    sample = sample_partitions(tiles, sampling_rate_for(n_draws, n_tiles), seed)
    exploded_draws = measure_selected(sample, source.payloads()).withColumn(
        "draws", F.expr("explode(array_repeat(1, int(draws)))")
    )
    fit = exploded_draws.agg(
        collect_sampled_ids(),
        F.try_divide(strict_sum("length_m"), F.count("*")).alias("mean_m"),
        F.avg("x").alias("mean_x"),
        F.expr("IF(min(x) < max(x), regr_slope(length_m, x), 0) AS slope"),
    )
    slope = F.when(F.isnotnull("mean_m"), F.col("slope"))
    intercept = F.col("mean_m") - slope * F.col("mean_x")
    return fit.select(
        _bigint_literal(n_tiles).alias("n_tiles"),
        F.lit(sum_x).alias("sum_x"),
        "drawn",
        intercept.alias("intercept"),
        slope.alias("slope"),
        (n_tiles * intercept + sum_x * slope).alias("estimate_m"),
    )


def _estimate(rate: float) -> Column:
    return scale_estimate(F.col("sample_sum_m"), rate)


def _standard_error(rate: float) -> Column:
    return scale_estimate(F.sqrt("sample_squares"), rate)


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _count_tiles(tiles: DataFrame, group_col: str) -> DataFrame:
    return tiles.groupBy(group_col).agg(F.count("*").alias("n_tiles"))
