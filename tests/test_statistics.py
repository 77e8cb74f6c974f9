import math
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import group_by_key, sum_lengths, write_road_catalog
from tests.support.wire import encode_tile_from_lengths
from tiletotals.plans.statistics import (
    distinct_segments_and_nodes,
    length_by_source,
    longest_tiles,
    segment_length_histogram,
    segment_length_quantiles,
)


def get_readable_segments(tables, *version_and_layer):
    return [
        segment
        for tile in tables.readable(*version_and_layer).values()
        for segment in tile
    ]


def test_length_by_source(spark, tables):
    tiles = tables.readable()
    handles = tables.handles()
    total = sum_lengths(get_readable_segments(tables))
    sources = {handle: source for handle, _, source, _ in tables.rows("tile_payloads")}
    expected = []
    for source, tile_ids in group_by_key(
        tiles, lambda tile_id: sources[handles[tile_id]]
    ).items():
        length = math.fsum(sum_lengths(tiles[tile_id]) for tile_id in tile_ids)
        n_payloads = len({handles[tile_id] for tile_id in tile_ids})
        expected.append((source, len(tile_ids), n_payloads, length, length / total))
    assert_rows(length_by_source(spark, tables.folder), expected)


def test_longest_tiles(spark, tables):
    tiles = tables.readable()
    lengths = tables.lengths()
    top_ids = sorted(tiles, key=lambda tile_id: (-round(lengths[tile_id], 3), tile_id))[
        :100
    ]
    running_totals = accumulate(lengths[tile_id] for tile_id in top_ids)
    total = sum_lengths(get_readable_segments(tables))
    expected = [
        (tile_id, rank, len(tiles[tile_id]), lengths[tile_id], running_total / total)
        for rank, (tile_id, running_total) in enumerate(
            zip(top_ids, running_totals), start=1
        )
    ]
    assert_rows(longest_tiles(spark, tables.folder), expected)


def test_shares_are_null_when_total_is_zero(spark, tmp_path):
    catalog = write_road_catalog(
        tmp_path,
        {"a": encode_tile_from_lengths(5.0), "b": encode_tile_from_lengths(-5.0)},
    )
    assert_rows(length_by_source(spark, catalog.folder), [(None, 2, 2, 0.0, None)])
    expected = [("a", 1, 1, 5.0, None), ("b", 2, 1, -5.0, None)]
    assert_rows(longest_tiles(spark, catalog.folder), expected)


def test_histogram(spark, tables):
    expected = []
    for layer in tables.geometry_layers:
        segments = get_readable_segments(tables, 4, layer)
        running_count = 0
        buckets = group_by_key(
            segments, lambda segment: int(max(segment.length, 0)).bit_length()
        )
        for bucket, group in sorted(buckets.items()):
            running_count += len(group)
            expected.append(
                (
                    layer,
                    bucket,
                    len(group),
                    sum_lengths(group),
                    running_count / len(segments),
                )
            )
    assert_rows(segment_length_histogram(spark, tables.folder), expected)


def test_histogram_is_exact_at_powers_of_two(spark, tmp_path):
    powers = [2.0**exponent for exponent in range(1024)]
    lengths = powers + [math.nextafter(power, 0) for power in powers] + [1.7e308]
    catalog = write_road_catalog(tmp_path, {"a": encode_tile_from_lengths(*lengths)})
    counts_df = segment_length_histogram(spark, catalog.folder).select(
        "bucket", "n_segments"
    )
    assert_rows(counts_df, [(0, 1), *((bucket, 2) for bucket in range(1, 1025))])


def test_quantiles(spark, tables):
    rows_by_version = group_by_key(
        collect_rows(segment_length_quantiles(spark, tables.folder)), lambda row: row[0]
    )
    assert sorted(rows_by_version) == [
        v for v in tables.road_versions if get_readable_segments(tables, v)
    ]
    for version, rows in rows_by_version.items():
        lengths = sorted(
            segment.length for segment in get_readable_segments(tables, version)
        )
        _, percentiles, counts, values = zip(*sorted(rows))
        assert percentiles == (1, 25, 50, 75, 95, 99) and set(counts) == {len(lengths)}
        assert list(values) == sorted(values) and set(values) <= set(lengths)
        tolerance = 0.001 * len(lengths) + 1
        for percentile, value in zip(percentiles, values):
            min_rank = bisect_left(lengths, value) + 1
            max_rank = bisect_right(lengths, value)
            assert (
                min_rank - tolerance
                <= len(lengths) * percentile / 100
                <= max_rank + tolerance
            )


def test_distinct_counts(spark, tables):
    expected, seen_ids = [], set()
    for version in tables.road_versions:
        segments = get_readable_segments(tables, version)
        segment_ids = {segment.segment_id for segment in segments} - {0}
        node_ids = {node for segment in segments for node in segment[2:4]} - {0}
        seen_ids |= segment_ids
        counts = [
            pytest.approx(len(ids), rel=0.03)
            for ids in (segment_ids, node_ids, seen_ids)
        ]
        expected.append((version, len(tables.readable(version)), *counts))
    assert (
        sorted(collect_rows(distinct_segments_and_nodes(spark, tables.folder)))
        == expected
    )


@pytest.mark.parametrize(
    "payload, n_readable", [(None, 0), (b"", 1), (encode_tile_from_lengths(3.0), 1)]
)
def test_distinct_counts_are_zero_for_version_without_ids(
    spark, tmp_path, payload, n_readable
):
    catalog = write_road_catalog(tmp_path, {"a": payload})
    assert_rows(
        distinct_segments_and_nodes(spark, catalog.folder), [(4, n_readable, 0, 0, 0)]
    )
