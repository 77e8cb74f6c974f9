"""Exact and estimated totals over a tile listing, independent of how the contents are stored."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiletotals.functions.draws import uniform
from tiletotals.functions.nested import count_elements, sum_nested
from tiletotals.functions.totals import (
    format_total,
    run_status,
    scale_estimate,
    strict_sum,
    sum_or_zero,
)
from tiletotals.operators.sampling import UniformGenerator, sample_partitions
from tiletotals.settings import SAMPLE_RATE, SEED

# Adds `n_segments` and `length_m` to a listing, with nulls for an unreadable tile.
Measure = Callable[[DataFrame], DataFrame]


def partition_sum(
    tiles: DataFrame, array: str = "segment", field: str = "length"
) -> DataFrame:
    """Replace an array of structs with `n_segments` and `length_m`. A `Measure` for nested rows."""
    metrics = {
        "n_segments": count_elements(array),
        "length_m": sum_nested(array, field),
    }
    return tiles.withColumns(metrics).drop(array)


def aggregate_sample(
    sample: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a measured sample, weighting each row by its draw count.

    Returns `n_draws`, `n_bad` (unreadable sampled tiles), `sample_sum_m`, `sample_squares` and
    `extra_aggs`. The sums are null if the sample is empty or contains an unreadable tile.
    """
    draws, length = F.col("draws"), F.col("length_m")
    return sample.groupBy(*by).agg(
        sum_or_zero(draws).alias("n_draws"),
        F.count_if(length.isNull()).alias("n_bad"),
        strict_sum(draws * length).alias("sample_sum_m"),
        strict_sum(draws * length * length).alias("sample_squares"),
        *extra_aggs,
    )


def aggregate_tiles(
    tiles: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate measured tiles, weighting each row by `n_tiles` if that column exists.

    Returns `n_tiles`, `n_bad`, the `n_segments` and `readable_m` totals of the readable tiles, and
    `extra_aggs`.
    """
    n_tiles = F.col("n_tiles") if "n_tiles" in tiles.columns else F.lit(1)
    return tiles.groupBy(*by).agg(
        sum_or_zero(n_tiles).alias("n_tiles"),
        sum_or_zero(F.when(F.isnull("length_m"), n_tiles)).alias("n_bad"),
        sum_or_zero(n_tiles * F.col("n_segments")).alias("n_segments"),
        sum_or_zero(n_tiles * F.col("length_m")).alias("readable_m"),
        *extra_aggs,
    )


def estimate_total(
    tiles: DataFrame,
    measure: Measure,
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    empty_is_zero: bool = False,
    chance: UniformGenerator = uniform,
) -> DataFrame:
    """Estimate the total by measuring only a sample of tiles and dividing its sum by `rate`.

    Returns one row with `n_draws`, `status`, `sample_sum_m`, `estimate_m` and `report`. An empty
    sample counts as a failed run unless `empty_is_zero` is set. The estimator is exactly unbiased
    only with that option.
    """
    sums = aggregate_sample(
        measure(sample_partitions(tiles, rate, seed, chance=chance))
    )
    return sums.select("n_draws", *estimate_columns(rate, empty_is_zero))


def estimate_columns(rate: float, empty_is_zero: bool = False) -> list[Column]:
    """Build `status`, `sample_sum_m`, `estimate_m` and `report` from `aggregate_sample` output."""
    status = run_status(F.col("n_draws"), F.col("n_bad"))
    if empty_is_zero:
        status = F.when(status == "empty", "ok").otherwise(status)
    sample_sum = F.when(status == "ok", F.coalesce("sample_sum_m", F.lit(0.0)))
    estimate = scale_estimate(sample_sum, rate)
    return [
        status.alias("status"),
        sample_sum.alias("sample_sum_m"),
        estimate.alias("estimate_m"),
        format_total(estimate).alias("report"),
    ]


def exact_total(tiles: DataFrame, measure: Measure) -> DataFrame:
    """Compute the exact total by measuring every tile once.

    This differs from sampling at rate 1, which would miss about a third of the tiles. Returns one
    row with `n_tiles`, `n_bad`, `status`, `n_segments`, `total_m` and `report`. The last three are
    populated only if `status` is 'ok'.
    """
    status = run_status(F.col("n_tiles"), F.col("n_bad"))
    total = F.when(status == "ok", F.col("readable_m"))
    return aggregate_tiles(measure(tiles)).select(
        "n_tiles",
        "n_bad",
        status.alias("status"),
        F.when(status == "ok", F.col("n_segments")).alias("n_segments"),
        total.alias("total_m"),
        format_total(total).alias("report"),
    )
