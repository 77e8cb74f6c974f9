import math
import random
from itertools import pairwise

import pytest

from tests.support.compare import assert_rows, close_to, settings, shuffled_rows
from tests.support.tables import (
    group_by_key,
    sum_lengths,
    write_road_catalog,
    write_catalog,
)
from tests.support.wire import Segment, encode
from tiletotals.operators import carriageways
from tiletotals.plans.unique_length import (
    centre_line_length,
    highway_centre_line_length,
    length_without_double_counts,
)

METRES_PER_UNIT = 6371008.8 * math.pi / 180e6


def road(start, bearing, length_m, aside=0.0, ahead=0.0, n_legs=1, segment_id=0):
    """Build a straight segment offset from `start` by `ahead` metres forward and `aside` right."""
    north = math.cos(math.radians(bearing))
    east = math.sin(math.radians(bearing))
    points = []
    for leg in range(n_legs + 1):
        distance_m = ahead + length_m * leg / n_legs
        latitude = (
            start[0] * 1e6 + (distance_m * north - aside * east) / METRES_PER_UNIT
        )
        east_offset = (distance_m * east + aside * north) / math.cos(
            math.radians(start[0])
        )
        longitude = (
            start[1] * 1e6 + east_offset / METRES_PER_UNIT + 180e6
        ) % 360e6 - 180e6
        points.append((round(latitude), round(longitude)))
    deltas = [(b[0] - a[0], b[1] - a[1]) for a, b in pairwise([(0, 0), *points])]
    return Segment(length_m, segment_id, shape=sum(deltas, ()))


@pytest.fixture
def measure(spark, tmp_path):
    def measure_roads(*roads):
        tiles = {str(i): encode(segment) for i, segment in enumerate(roads)}
        return centre_line_length(
            spark, write_road_catalog(tmp_path, tiles).folder
        ).first()

    return measure_roads


def test_deduplicates_segments_by_id(spark, tables):
    segments = [segment for tile in tables.readable().values() for segment in tile]
    segments_by_id = group_by_key(segments, lambda segment: segment.segment_id)
    deduplicated = segments_by_id.pop(0, []) + [
        max(group) for group in segments_by_id.values()
    ]
    expected = (
        len(segments),
        sum_lengths(segments),
        len(deduplicated),
        sum_lengths(deduplicated),
    )
    assert_rows(length_without_double_counts(spark, tables.folder), [expected])


def test_length_components_sum_to_carriageway_length(spark, tables):
    handles = tables.handles()
    road_keys = {
        segment.segment_id or (handles[tile_id], pos)
        for tile_id, tile in tables.readable().items()
        for pos, segment in enumerate(tile)
    }
    [row] = centre_line_length(spark, tables.folder).collect()
    assert row.n_roads == len(road_keys) and min(row) >= 0
    assert row.centre_line_m + row.parallel_m + row.overlap_m == close_to(
        row.carriageway_m
    )
    assert row.centre_line_m >= 0.95 * row.carriageway_m


def test_dual_carriageways_count_once_at_any_bearing_and_location(measure):
    starts = [(-70 + 4 * index, -175 + 10 * index) for index in range(36)]
    roads = []
    for index, start in enumerate(starts):
        roads.append(road(start, 5 * index, 3000, n_legs=4))
        roads.append(
            road(start, 5 * index + 180, 3000, aside=18, ahead=-3000, n_legs=70)
        )
    row = measure(*roads)
    assert row.carriageway_m == pytest.approx(72 * 3000, rel=0.001)
    assert row.centre_line_m == pytest.approx(36 * 3000, rel=0.01)


def test_separate_crossing_and_consecutive_roads_are_not_merged(measure):
    start = (48.0, 11.0)
    row = measure(
        road(start, 90, 1000),
        road(start, 90, 1000, aside=60),
        road(start, 90, 1000, ahead=-1000),
        road(start, 50, 1000, ahead=-500),
        road(start, 0, 1000, ahead=-500),
    )
    assert (row.overlap_m, row.parallel_m) == (0, 0)
    assert row.centre_line_m == pytest.approx(5000, rel=0.001)


def test_only_parallel_section_of_three_roads_is_merged(measure):
    start = (-33.0, 179.98)
    side_roads = [
        road(start, 80, 2000, aside=offset, ahead=1000) for offset in (-10, 10)
    ]
    assert measure(road(start, 80, 5000), *side_roads).centre_line_m == pytest.approx(
        5000, rel=0.02
    )


def test_duplicates_count_once_and_roads_without_shapes_use_stored_length(measure):
    start = (10.0, 20.0)
    forward_road = road(start, 30, 40, n_legs=2, segment_id=1)
    reversed_road = road(start, 210, 40, ahead=-40, n_legs=2, segment_id=2)
    out_of_bounds = Segment(7.0, 3, shape=(2**31 - 1, 0, 2**31 - 1, 0))
    row = measure(
        forward_road,
        forward_road,
        reversed_road,
        out_of_bounds,
        Segment(100.0),
        Segment(-1.0),
    )
    assert tuple(row) == pytest.approx((5, 187, 40, 0, 147), abs=0.3)


@pytest.mark.parametrize(
    "start, bearing",
    [
        ((48.0, 11.0), 90),
        ((48.0003, 11.0004), 0),
        ((-33.3, 179.9998), 45),
        ((78.2, -15.6), 152.5),
    ],
)
def test_short_dual_carriageway_counts_once_at_any_location(measure, start, bearing):
    row = measure(
        road(start, bearing, 50), road(start, bearing, 50, aside=10, n_legs=3)
    )
    assert row.centre_line_m == pytest.approx(50, rel=0.02)


def test_hairpin_is_not_merged_with_itself(measure):
    row = measure(
        Segment(2020.0, 1, shape=(46_000_000, 8_000_000, 0, 12_946, 180, 0, 0, -12_946))
    )
    assert row.parallel_m == 0 and row.centre_line_m == pytest.approx(2020, abs=1)


def test_dense_area_avoids_pairwise_comparison(spark, tmp_path):
    rng = random.Random(0)
    road_params = [
        (60 + rng.random(), 100, 12 * rng.random(), rng.random()) for _ in range(60_000)
    ]
    rows = [
        (n, 100.0, 1, 2, road((5.0, 5.0), *params).shape)
        for n, params in enumerate(road_params)
    ]
    catalog = write_catalog(tmp_path, highway_segments=rows)
    [row] = highway_centre_line_length(spark, catalog.folder).collect()
    assert (
        row.carriageway_m == pytest.approx(6e6, rel=0.01)
        and 95 < row.centre_line_m < 110
    )


def test_highways_with_duplicate_rows_and_invalid_shapes(spark, tmp_path):
    left_shape, right_shape = (
        road((1.0, 2.0), 30, 500, aside=offset).shape for offset in (0, 15)
    )
    shapes = [
        left_shape,
        (*right_shape, 7),
        None,
        [],
        [5, 5],
        [5, 5, None, 9],
        [5, 5, 0, 0],
    ]
    lengths = [math.nan, -1.0, 20.0, math.inf, None, 3.0, 99.0]
    rows = [
        (n, length, None, None, shape)
        for n, (length, shape) in enumerate(zip(lengths, shapes))
    ]
    catalog = write_catalog(tmp_path, highway_segments=rows * 2)
    [row] = highway_centre_line_length(spark, catalog.folder).collect()
    assert tuple(row) == pytest.approx((7, 1023, 0, 500, 523), abs=1)


def test_legs_are_shuffled_before_splitting_into_pieces(spark):
    n_legs, length_m = 400, 6000 * METRES_PER_UNIT
    legs_df = spark.range(n_legs).selectExpr(
        "id AS road",
        "id div 2 * 10000 AS latitude",
        "id div 2 * 10000 + id % 2 * 150 AS longitude",
        "6000L AS north",
        "0L AS east",
        f"{length_m}D AS metres",
    )
    overlap_df = carriageways.compute_parallel_overlap(legs_df, 30.0, 20.0)
    assert n_legs <= shuffled_rows(overlap_df) < 3 * n_legs
    assert overlap_df.first().parallel_m == pytest.approx(
        n_legs / 2 * length_m, rel=0.001
    )


@pytest.mark.parametrize("max_gap_m", [30.0, 200.0])
def test_result_is_unaffected_by_region_boundaries_and_skew(
    spark, tmp_path, monkeypatch, max_gap_m
):
    rng, rows = random.Random(1), []
    for _ in range(150):
        start = (-33 + 0.08 * rng.random(), 179.96 + 0.08 * rng.random())
        bearing = 360 * rng.random()
        length_m = 3000 * rng.random()
        for offset in (0, 2, 0.9 * max_gap_m):
            segment = road(
                start, bearing, length_m, offset, 50 * rng.random(), rng.randint(1, 4)
            )
            rows.append((len(rows), length_m, 1, 2, segment.shape))
    catalog_dir = write_catalog(tmp_path, highway_segments=rows).folder

    def run_with_partitioning(region_m, pieces_per_task):
        monkeypatch.setattr(carriageways, "REGION_M", region_m)
        monkeypatch.setattr(carriageways, "PIECES_PER_TASK", pieces_per_task)
        return highway_centre_line_length(spark, catalog_dir, max_gap_m)

    [single_region_row] = run_with_partitioning(2**24, 10**6).collect()
    assert single_region_row.parallel_m > 0.5 * single_region_row.carriageway_m
    assert_rows(
        run_with_partitioning(2 * carriageways.CELL_M, 10**6), [single_region_row]
    )
    with settings(spark, {"spark.sql.requireAllClusterKeysForDistribution": True}):
        assert_rows(
            run_with_partitioning(2 * carriageways.CELL_M, 10**6), [single_region_row]
        )
    assert_rows(
        run_with_partitioning(2 * carriageways.CELL_M, 1500), [single_region_row]
    )
