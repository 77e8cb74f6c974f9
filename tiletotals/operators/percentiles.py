"""Weighted percentiles with a bounded rank error.

`percentile_approx` does not support weights, so each value would have to be repeated once per unit
of weight. This module builds a fine-grained histogram instead. If the bucket containing a
percentile holds too much weight to meet the error bound, another pass refines only that bucket.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiletotals.operators.joins import lookup_join
from tiletotals.workspace import checkpoint

# Number of buckets per factor of e in the first pass, and per refined bucket in later passes.
HISTOGRAM_BUCKETS = 1024


def weighted_percentiles(
    df: DataFrame, group_col: str, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Compute per-group percentiles of `value`, which must be finite, weighted by `weight`.

    Returns one row per group and `percentile`, with the group's total weight `n` and a `value` from
    the group within `rank_error * n` ranks of the exact percentile. `rank_error` may be 0.
    """
    value = F.col("value")
    coarse_histogram = _histogram(
        df, [group_col], F.signum(value) * F.log1p(F.abs(value))
    )
    buckets = coarse_histogram.withColumn(
        "n", F.sum("weight").over(Window.partitionBy(group_col))
    ).select("*", F.explode(F.lit(list(percentiles))).alias("percentile"))
    results = []
    while True:
        candidates = checkpoint(_find_percentile_buckets(buckets, rank_error))
        results.append(
            candidates.filter("settled").select(group_col, "percentile", "n", "value")
        )
        unresolved = candidates.filter("NOT settled").selectExpr(
            group_col,
            "percentile",
            "n",
            "below AS skipped",
            "low AS start",
            "high AS stop",
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, results)
        start, stop = F.col("start"), F.col("stop")
        bucket_rows = lookup_join(df, unresolved, [group_col], ["value"]).filter(
            value.between(start, stop)
        )
        keys = [group_col, "percentile", "n", "skipped"]
        fine_histogram = _histogram(bucket_rows, keys, (value - start) / (stop - start))
        buckets = fine_histogram.withColumn("below", F.col("below") + F.col("skipped"))


def _histogram(df: DataFrame, keys: list[str], scaled_value: Column) -> DataFrame:
    """Compute each bucket's `weight`, `low` and `high` values, and cumulative weight `below` it."""
    buckets = df.groupBy(
        *keys, F.floor(scaled_value * HISTOGRAM_BUCKETS).alias("bucket")
    ).agg(
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys).orderBy("bucket")
    )
    return buckets.withColumn("below", cumulative_weight - F.col("weight"))


def _find_percentile_buckets(buckets: DataFrame, rank_error: float) -> DataFrame:
    """Select the bucket containing each percentile.

    `value` is the bucket endpoint nearest in rank, and `settled` is true if it meets `rank_error`.
    """
    rank = F.expr("greatest(1, (n * percentile + 99) DIV 100)")
    low_error = rank - F.col("below") - 1
    high_error = F.col("below") + F.col("weight") - rank
    within_tolerance = F.least(low_error, high_error) <= F.col("n") * rank_error
    return buckets.filter((low_error >= 0) & (high_error >= 0)).withColumns(
        {
            "value": F.when(low_error <= high_error, F.col("low")).otherwise(
                F.col("high")
            ),
            "settled": within_tolerance | (F.col("low") == F.col("high")),
        }
    )
