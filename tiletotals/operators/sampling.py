"""Sample tiles from a listing before reading any payloads."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiletotals.functions.draws import poisson_quantile, uniform
from tiletotals.settings import SAMPLE_RATE, SEED
from tiletotals.workspace import checkpoint

RANKING_BUCKETS = 64

# Generates a uniform value in [0, 1) from a seed and a key column name.
UniformGenerator = Callable[[int, str], Column]


def check_rate(rate: float) -> float:
    """Return a sampling rate, or raise `ValueError` unless it is finite and positive."""
    if not 0 < rate < math.inf:
        raise ValueError(f"the sampling rate must be finite and positive, not {rate}")
    return float(rate)


def sampling_rate_for(n_draws: int, n_tiles: int) -> float:
    """Return the rate that yields an expected `n_draws` draws from `n_tiles` tiles, capped at 1."""
    return n_draws / max(n_tiles, n_draws)


def sample_partitions(
    tiles: DataFrame,
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    key: str | None = "partition_id",
    chance: UniformGenerator = uniform,
) -> DataFrame:
    """Sample with replacement, drawing each row an independent Poisson(rate) number of times.

    With a `key`, each sampled row appears once with its count in `draws`, and the sample is
    deterministic for a given seed. With `key=None`, Spark's sampler emits one row per draw. That
    sample depends on the partitioning, so it is checkpointed.
    """
    rate = check_rate(rate)
    if key is None:
        return checkpoint(tiles.sample(True, rate, seed)).withColumn(
            "draws", F.lit(1).cast("bigint")
        )
    return poisson_sample(tiles, F.lit(rate), chance(seed, key))


def poisson_sample(df: DataFrame, rate: Column, chance: Column) -> DataFrame:
    """Return sampled rows with their `draws`, given a per-row `rate` and uniform value `chance`."""
    sampled = df.withColumns({"_chance": chance, "_rate": rate}).filter(
        "_chance >= exp(-_rate)"
    )
    return sampled.select(
        *df.columns, poisson_quantile("_chance", "_rate").alias("draws")
    )


def fixed_size_sample(
    df: DataFrame,
    group_col: str,
    size: int,
    seed: int = SEED,
    key: str = "partition_id",
) -> DataFrame:
    """Sample `size` rows per group uniformly without replacement, keeping smaller groups in full.

    The rows with the lowest hashes are selected, so samples of subsets can be merged into a sample
    of their union. Large groups rely on this: rows are ranked within hash buckets first, then the
    top rows of each bucket are ranked together.
    """
    sort_cols = [F.xxhash64(F.lit(seed), group_col, key), key]
    for partition_cols in (
        [group_col, F.pmod(F.hash(key), RANKING_BUCKETS)],
        [group_col],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        df = (
            df.withColumn("_place", rank).filter(F.col("_place") <= size).drop("_place")
        )
    return df
