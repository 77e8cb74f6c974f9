import math
import statistics

import pytest

from tests.support.compare import (
    assert_plausible_count,
    assert_rows,
    close_to,
    collect_rows,
)
from tests.support.tables import write_road_catalog
from tests.support.wire import encode_tile_from_lengths
from tiletotals.plans import sequential
from tiletotals.plans.precision import plan_sampling_rate, replicated_estimates
from tiletotals.plans.sequential import estimate_until_precise


def get_readable_lengths(tables):
    return [length for length in tables.lengths().values() if length is not None]


def assert_near_total(estimate, lengths, rate):
    std_error = math.hypot(*lengths) / math.sqrt(rate)
    max_contribution = max(map(abs, lengths), default=0) / rate
    assert abs(estimate - sum(lengths)) <= 4 * (std_error + max_contribution)


def test_plan_sampling_rate(spark, tables):
    lengths = get_readable_lengths(tables)
    handles = tables.handles()
    n_bytes = sum(
        len(tables.payloads[handles[tile_id]]) for tile_id in tables.readable()
    )
    expected = []
    for inverse_rate in (10000, 1000, 100, 10, 1):
        std_error = math.hypot(*lengths) * math.sqrt(inverse_rate)
        margin = 1.96 * std_error / sum(lengths) if sum(lengths) > 0 else None
        cost = len(lengths) / inverse_rate, n_bytes * (1 - math.exp(-1 / inverse_rate))
        expected.append(
            (
                inverse_rate,
                *cost,
                std_error,
                margin,
                margin is not None and margin <= 0.05,
            )
        )
    assert_rows(plan_sampling_rate(spark, tables.folder), expected)


def test_replicated_estimates(spark, tables):
    lengths = get_readable_lengths(tables)
    rows = sorted(collect_rows(replicated_estimates(spark, tables.folder)))
    replicate_ids, counts, estimates, true_totals = zip(*rows)
    assert replicate_ids == tuple(range(1, 401))
    assert list(set(true_totals)) == [close_to(math.fsum(lengths))]
    assert all(
        estimate == 0 for count, estimate in zip(counts, estimates) if count == 0
    )
    assert_plausible_count(sum(counts), 0.4 * len(lengths))
    assert_near_total(statistics.mean(estimates), lengths, 0.4)


def test_replicates_match_theoretical_variance(spark, large_map):
    lengths = get_readable_lengths(large_map)
    rows = collect_rows(replicated_estimates(spark, large_map.folder, rate=0.01))
    _, counts, estimates, _ = zip(*rows)
    assert statistics.variance(counts) == pytest.approx(0.01 * len(lengths), rel=0.25)
    assert statistics.stdev(estimates) == pytest.approx(
        10 * math.hypot(*lengths), rel=0.2
    )


def check_progress(rows, tables, margin):
    def meets_stopping_rule(row):
        return row.n_draws >= 100 and 1.96 * row.std_error_m <= margin * row.estimate_m

    lengths = get_readable_lengths(tables)
    n_tiles = len(tables.handles())
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert not any(map(meets_stopping_rule, rows[:-1]))
    sampling_steps = rows[:10]
    assert [row.n_draws for row in sampling_steps] == sorted(
        row.n_draws for row in sampling_steps
    )
    for n_doublings, row in enumerate(sampling_steps):
        assert_plausible_count(row.n_draws, n_tiles * 0.001 * 2**n_doublings)
        assert_plausible_count(
            row.n_bad, (n_tiles - len(lengths)) * 0.001 * 2**n_doublings
        )
        assert_near_total(row.estimate_m, lengths, 0.001 * 2**n_doublings)
    if len(rows) == 11:
        assert_rows(
            rows[10:], [(11, n_tiles, n_tiles - len(lengths), math.fsum(lengths), 0.0)]
        )
    else:
        assert meets_stopping_rule(rows[-1])


def test_small_layer_falls_back_to_exact_total(spark, tables):
    rows = sorted(estimate_until_precise(spark, tables.folder).collect())
    assert len(rows) == 11
    check_progress(rows, tables, 0.05)


def test_sequential_sampling_stops_early_without_refetching_tiles(
    spark, large_map, fetches
):
    fetched_batches = fetches(sequential)
    rows = sorted(
        estimate_until_precise(spark, large_map.folder, margin=0.12).collect()
    )
    check_progress(rows, large_map, 0.12)
    tile_ids = [tile_id for batch in fetched_batches for tile_id in batch]
    assert len(fetched_batches) < len(rows) < 11
    assert len(tile_ids) == len(set(tile_ids)) <= rows[-1].n_draws


@pytest.mark.parametrize("length, n_steps", [(0.0, 6), (2.0, 10)])
def test_equal_length_tiles_match_closed_form_estimates(
    spark, tmp_path, length, n_steps
):
    catalog = write_road_catalog(
        tmp_path, {f"t{i}": encode_tile_from_lengths(length) for i in range(4400)}
    )
    rows = sorted(collect_rows(estimate_until_precise(spark, catalog.folder)))
    assert len(rows) == n_steps
    for step, n_draws, _, estimate, std_error in rows:
        scale = length / (0.001 * 2 ** (step - 1))
        assert (estimate, std_error) == (
            close_to(scale * n_draws),
            close_to(scale * n_draws**0.5),
        )
