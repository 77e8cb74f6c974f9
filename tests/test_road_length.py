import math

import pytest

from tests.support.compare import (
    assert_plausible_count,
    assert_rows,
    close_to,
    collect_rows,
    round_metres,
)
from tests.support.tables import ROADS, write_road_catalog
from tests.support.wire import encode, encode_tile_from_lengths
from tiletotals.operators.totals import estimate_total
from tiletotals.plans.pending import (
    estimate_pending_length,
    pending_report,
    pending_tile_sums,
)
from tiletotals.plans.requests import run_requested_totals
from tiletotals.plans.road_length import (
    estimate_road_length,
    estimate_with_evidence,
    exact_road_length,
)


def expected_status(lengths):
    return "empty" if not lengths else "bad_tile" if None in lengths else "ok"


@pytest.mark.parametrize("version", [3, 4])
def test_exact_total(spark, tables, version):
    lengths = list(tables.lengths(version).values())
    totals = (None, None, None)
    if expected_status(lengths) == "ok":
        n_segments = sum(map(len, tables.tiles(version).values()))
        totals = (n_segments, sum(lengths), f"{round_metres(sum(lengths))}m")
    assert_rows(
        exact_road_length(spark, tables.folder, version=version),
        [(len(lengths), lengths.count(None), expected_status(lengths), *totals)],
    )


@pytest.mark.parametrize(
    "layer, version, expected",
    [
        (ROADS, 4, (4, 0, "ok", 6, 1400.5, "1401m")),
        (ROADS, 5, (3, 0, "ok", 6, 100.0, "100m")),
        (ROADS, 6, (2, 1, "bad_tile", None, None, None)),
        ("other", 4, (1, 0, "ok", 1, 1000.0, "1000m")),
        ("Other", 4, (0, 0, "empty", None, None, None)),
    ],
)
def test_exact_total_filters_by_layer_and_version(
    spark, four_tiles, layer, version, expected
):
    assert collect_rows(
        exact_road_length(spark, four_tiles.folder, layer, version)
    ) == [expected]


@pytest.mark.parametrize("version, rate", [(3, 0.3), (4, 2.5)])
def test_estimate_matches_sampled_tiles(spark, tables, version, rate):
    lengths = tables.lengths(version)
    [row] = estimate_with_evidence(
        spark, tables.folder, version=version, rate=rate
    ).collect()
    sampled_lengths = [lengths[tile_id] for tile_id in row.drawn]
    assert (row.n_tiles, row.status) == (len(lengths), expected_status(sampled_lengths))
    assert row.drawn == sorted(row.drawn)
    assert_plausible_count(len(sampled_lengths), len(lengths) * rate)
    if row.status == "ok":
        assert row.estimate_m == close_to(sum(sampled_lengths) / rate)
        assert row.report == f"{round_metres(row.estimate_m)}m"
    else:
        assert row.estimate_m is None and row.report is None


@pytest.mark.parametrize("version", [3, 4])
def test_evidence_does_not_change_estimate_for_dirty_manifest(spark, odd, version):
    expected = estimate_road_length(
        spark, odd.folder, version=version, rate=2.5
    ).first()
    evidence_df = estimate_with_evidence(spark, odd.folder, version=version, rate=2.5)
    assert_rows(
        evidence_df.selectExpr("size(drawn)", "status", "estimate_m", "report"),
        [tuple(expected)],
    )


def test_default_estimate_samples_one_tile_in_a_thousand(spark, large_map):
    [row] = estimate_with_evidence(spark, large_map.folder).collect()
    lengths = large_map.lengths()
    assert_plausible_count(len(row.drawn), len(lengths) / 1000)
    assert row.estimate_m == close_to(
        sum(lengths[tile_id] for tile_id in row.drawn) / 0.001
    )


def test_unsampled_corrupt_tiles_do_not_affect_estimate(spark, tmp_path):
    valid_tiles = {f"t{i}": encode_tile_from_lengths(i) for i in range(40)}
    valid_catalog = write_road_catalog(tmp_path / "a", valid_tiles)
    before = estimate_with_evidence(spark, valid_catalog.folder, rate=0.2).first()
    corrupted = {
        tile_id: data if tile_id in before.drawn else data[:-1]
        for tile_id, data in valid_tiles.items()
    }
    after = estimate_with_evidence(
        spark, write_road_catalog(tmp_path / "b", corrupted).folder, rate=0.2
    )
    assert before.status == "ok" and after.first() == before


@pytest.mark.parametrize("rate", [0, -0.1, math.nan, math.inf])
def test_invalid_rate_is_rejected_before_reading(spark, rate):
    with pytest.raises(ValueError, match="finite and positive"):
        estimate_with_evidence(spark, "no such folder", rate=rate)


def test_nested_and_encoded_tiles_give_same_estimate(spark, tables, tmp_path):
    edited = tables.edited_tiles()
    pending = {
        tile_id: encode(*tile) for tile_id, tile in edited.items() if tile is not None
    }
    encoded_df = estimate_with_evidence(
        spark, write_road_catalog(tmp_path, pending).folder, rate=0.1
    )
    expected = collect_rows(
        encoded_df.selectExpr("size(drawn)", "status", "estimate_m", "report")
    )
    nested_df = estimate_total(
        pending_tile_sums(spark, tables.folder), lambda df: df, 0.1
    )
    assert_rows(nested_df.drop("sample_sum_m"), expected)


def test_pending_report_matches_full_estimate(spark, sample_map):
    [report] = pending_report(spark, sample_map.folder).first()
    assert (
        report
        and report == estimate_pending_length(spark, sample_map.folder).first().report
    )


def test_requested_runs(spark, tables):
    results = {
        row.run_id: row for row in run_requested_totals(spark, tables.folder).collect()
    }
    requests = tables.rows("run_requests")
    assert sorted(results) == sorted(row[0] for row in requests)
    for run_id, layer, version, rate in requests:
        row, lengths = results[run_id], list(tables.lengths(version, layer).values())
        assert row.n_tiles == len(lengths)
        assert (row.total_m is None) == (row.status != "ok")
        if layer is None or version is None or not (rate is None or 0 < rate <= 1):
            assert (row.status, row.n_draws) == ("invalid", None)
        elif rate is None:
            assert (row.status, row.n_draws) == (expected_status(lengths), len(lengths))
            assert row.status != "ok" or row.total_m == close_to(sum(lengths))
        else:
            assert_plausible_count(row.n_draws, len(lengths) * rate)
            assert row.status in (
                ["ok", expected_status(lengths)] if row.n_draws else ["empty"]
            )
            valid_lengths = [length for length in lengths if length is not None]
            std_error = math.sqrt(sum(length**2 for length in valid_lengths) / rate)
            assert (
                row.status != "ok"
                or abs(row.total_m - sum(valid_lengths)) <= 5 * std_error
            )


def test_identical_requests_are_sampled_independently(spark, tmp_path):
    catalog = write_road_catalog(
        tmp_path,
        {f"t{i}": encode_tile_from_lengths(10.0) for i in range(400)},
        run_requests=[(run_id, ROADS, 4, 0.5) for run_id in range(20)],
    )
    runs = run_requested_totals(spark, catalog.folder).collect()
    assert len({run.n_draws for run in runs}) > 10
    assert all(run.total_m == run.n_draws * 10.0 / 0.5 for run in runs)
