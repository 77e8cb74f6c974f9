import math
import random
import statistics
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_plausible_count,
    assert_rows,
    get_executed_plan,
    collect_rows,
    settings,
)
from tests.support.graphs import find_connected_groups
from tests.support.tables import group_by_key
from tiletotals.functions.draws import poisson_quantile, uniform
from tiletotals.functions.totals import format_kilometres, format_total, scale_estimate
from tiletotals.operators.components import connected_components
from tiletotals.operators.joins import fits_broadcast, lookup_join, salted_join
from tiletotals.operators.percentiles import weighted_percentiles
from tiletotals.operators.sampling import (
    fixed_size_sample,
    poisson_sample,
    sample_partitions,
)
from tiletotals.operators.totals import estimate_total, aggregate_sample, partition_sum
from tiletotals.settings import BROADCAST_BYTES, EDGES_PER_TASK, HOT_KEY_ROWS
from tiletotals.sources.literal import literal_table

NESTED_SCHEMA = "partition_id string, segment array<struct<length: double>>"


@pytest.mark.parametrize(
    "metres, report, kilometres",
    [
        (0.5, "1m", "0.001"),
        (2.5, "3m", "0.003"),
        (1400.5, "1401m", "1.401"),
        (math.nextafter(1400.5, 0), "1400m", "1.400"),
        (-0.4, "0m", "0.000"),
        (-2.5, "-3m", "-0.003"),
        (5.9e10, "59000000000m", "59000000.000"),
        (None, None, None),
    ],
)
def test_formats_total_in_metres_and_kilometres(spark, metres, report, kilometres):
    total = F.lit(metres).cast("double")
    result_df = spark.range(1).select(format_total(total), format_kilometres(total))
    assert tuple(result_df.first()) == (report, kilometres)


def test_tile_sampled_twice_is_counted_twice(spark):
    lengths = {"t1": [100.0, 250.5], "t3": [], "t4": [0.0, None, 50.0]}
    rows = [
        (tile_id, [{"length": length} for length in tile])
        for tile_id, tile in lengths.items()
    ]
    draws = F.expr("IF(partition_id = 't1', 2, 1)")
    sums_df = aggregate_sample(
        partition_sum(
            literal_table(spark, rows, NESTED_SCHEMA).withColumn("draws", draws)
        )
    )
    result_df = sums_df.select(
        "n_draws", "sample_sum_m", scale_estimate(F.col("sample_sum_m"), 0.5)
    )
    assert tuple(result_df.first()) == (4, 751.0, 1502.0)


@pytest.mark.parametrize(
    "empty_is_zero, expected", [(False, ("empty", None)), (True, ("ok", "0m"))]
)
def test_empty_sample(spark, empty_is_zero, expected):
    tiles_df = literal_table(spark, [("t1", None)], NESTED_SCHEMA)
    estimate_df = estimate_total(
        tiles_df, partition_sum, 1e-9, empty_is_zero=empty_is_zero
    )
    assert_rows(estimate_df.select("status", "report"), [expected])


@pytest.mark.parametrize("mean", [0.001, 1.0, 7.5, 1000.0])
def test_poisson_quantile(spark, mean):
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(1500)
    )
    cdf = list(accumulate(pmf))
    probabilities = [1e-12, *(step / 97 for step in range(1, 97)), 1 - 1e-9]
    expected = [(p, sum(p >= cdf_value for cdf_value in cdf)) for p in probabilities]
    df = literal_table(
        spark, [(p, mean) for p in probabilities], "u double, mean double"
    )
    assert_rows(df.select("u", poisson_quantile("u", "mean")), expected)


@pytest.mark.parametrize("key", ["id", None])
def test_both_samplers_draw_poisson_counts(spark, key):
    sample_df = sample_partitions(spark.range(50_000), 0.7, key=key)
    counts = Counter(
        draws for _, draws in collect_rows(sample_df.groupBy("id").sum("draws"))
    )
    for k in range(1, 8):
        assert_plausible_count(
            counts[k], 50_000 * math.exp(-0.7) * 0.7**k / math.factorial(k)
        )


def test_samples_depend_on_the_seed_and_not_on_partitioning(spark):
    input_df = spark.range(2000).selectExpr(
        "string(id) AS partition_id", "id < 5 AS kind"
    )
    for sampler in (
        sample_partitions,
        lambda df, _, seed: fixed_size_sample(df, "kind", 9, seed),
    ):
        baseline = collect_rows(sampler(input_df, 0.1, 1))
        assert_rows(sampler(input_df.repartition(5), 0.1, 1), baseline)
        assert set(collect_rows(sampler(input_df, 0.1, 2))) != set(baseline)


def test_estimates_are_unbiased_with_nominal_confidence_interval_coverage(spark):
    trials_df = spark.range(400 * 2000).selectExpr(
        "id DIV 2000 AS trial", "double(id % 2000) AS length_m"
    )
    sample_df = poisson_sample(trials_df, F.lit(0.1), uniform(7, "trial", "length_m"))
    rows = aggregate_sample(sample_df, by=["trial"]).collect()
    true_total = sum(range(2000))
    estimates = [row.sample_sum_m / 0.1 for row in rows]
    std_error = math.hypot(*range(2000)) / math.sqrt(0.1)
    assert abs(statistics.fmean(estimates) - true_total) < 4 * std_error / math.sqrt(
        400
    )
    assert statistics.stdev(estimates) == pytest.approx(std_error, rel=0.15)
    covered = [
        abs(row.sample_sum_m - 0.1 * true_total) < 1.96 * row.sample_squares**0.5
        for row in rows
    ]
    assert statistics.fmean(covered) == pytest.approx(0.95, abs=0.04)


def test_fixed_size_sample_is_uniform(spark):
    df = spark.range(20_000).selectExpr(
        "id DIV 10 AS trial", "string(id % 10) AS partition_id"
    )
    counts = collect_rows(
        fixed_size_sample(df, "trial", 3).groupBy("partition_id").count()
    )
    assert sum(count for _, count in counts) == 6000
    for _, count in counts:
        assert_plausible_count(count, 600)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, as_if_huge, how):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "IF(id < 30000, 2, nullif(id, 59999)) AS key"
    )
    lookup_df = spark.range(0, 60_000, 2).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS.key: 500,
    }
    with settings(spark, no_coalesce_conf):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
        actual = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert Counter(row[:-1] for row in actual) == Counter(
        collect_rows(skewed_df.join(lookup_df, "key", how))
    )
    assert max(Counter(row[-1] for row in actual).values()) < 0.22 * len(actual)


def test_broadcast_depends_on_measured_bytes(spark, as_if_huge):
    df = spark.range(100).selectExpr("id", "id AS key")
    narrow_df, wide_df = (
        df.selectExpr("key", f"repeat('x', {width}) AS text") for width in (1, 1000)
    )
    with settings(spark, {BROADCAST_BYTES.key: 10_000}):
        assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
        assert "SortMergeJoin" not in get_executed_plan(
            lookup_join(df, narrow_df, ["key"], ["id"])
        )
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(df, wide_df, ["key"], ["id"])
        )


def test_connected_components_on_random_path_star_and_self_loops(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-5000, 5000), 3000)
    edges = [
        *pairwise(nodes[:2000]),
        *((nodes[2000], leaf) for leaf in nodes[2001:2900]),
    ]
    edges += [(node, node) for node in nodes[2900:]] * 2
    edge_rows = [(*edge, rng.random()) for edge in edges]
    edges_df = literal_table(spark, edge_rows, "a long, b long, near double")
    small_batch_conf = {
        EDGES_PER_TASK.key: 200,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
    }
    with settings(spark, small_batch_conf):
        labelled_edges = collect_rows(connected_components(edges_df, "near"))
    rows_by_label = group_by_key(labelled_edges, lambda row: row[2])
    assert all(
        any(label in row[:2] for row in rows) for label, rows in rows_by_label.items()
    )
    components = [sorted(row[:2] for row in rows) for rows in rows_by_label.values()]
    assert sorted(components) == sorted(
        map(sorted, find_connected_groups(edges, lambda edge: edge))
    )


def test_exact_percentiles_on_tightly_clustered_values(spark):
    rng = random.Random(5)
    values = [100 + rng.random() * 10 ** -rng.randint(0, 6) for _ in range(300)] + [
        -3.0,
        1e300,
    ]
    rows = [(rng.choice("ab"), value, rng.choice([1, 1, 40])) for value in values]
    expected = []
    for group, group_rows in group_by_key(rows, lambda row: row[0]).items():
        sorted_values = sorted(
            value for _, value, weight in group_rows for _ in range(weight)
        )
        ranks = {
            p: max(1, math.ceil(len(sorted_values) * p / 100)) for p in (0, 10, 50, 100)
        }
        expected += [
            (group, p, len(sorted_values), sorted_values[rank - 1])
            for p, rank in ranks.items()
        ]
    df = literal_table(spark, rows, "kind string, value double, weight long")
    result_df = weighted_percentiles(df, "kind", (0, 10, 50, 100), rank_error=0)
    assert sorted(collect_rows(result_df)) == sorted(expected)
