import math
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.odd_catalog import get_bounding_box
from tests.support.tables import sum_lengths
from tiletotals.plans.quality import (
    audit_payloads,
    check_lengths_against_shapes,
    check_segments,
    misplaced_segments,
    sudden_length_changes,
)


def reference_shape_length(shape):
    """Return the great-circle length of a shape in metres, computed from 3D chord distances."""
    angles = [math.radians(value / 1e6) for value in shape]
    points = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in zip(accumulate(angles[::2]), accumulate(angles[1::2]))
    ]
    return sum(
        2 * 6371008.8 * math.asin(math.dist(a, b) / 2) for a, b in pairwise(points)
    )


def test_audit_payloads(spark, tables):
    expected = []
    for layer, version, tile_id, handle, size, crc, _ in tables.manifest:
        payload = tables.payloads.get(handle)
        if payload is None:
            problem = "missing"
        elif layer in tables.geometry_layers and tables.decoded[handle] is None:
            problem = "corrupt"
        elif size not in (None, len(payload)):
            problem = "wrong_size"
        elif crc not in (None, zlib.crc32(payload)):
            problem = "wrong_crc"
        else:
            continue
        n_bytes = None if payload is None else len(payload)
        expected.append((layer, version, tile_id, handle, problem, n_bytes))
    assert_rows(audit_payloads(spark, tables.folder), expected)


def test_reports_invalid_segments(spark, tables):
    tiles = tables.readable()
    id_counts = Counter(
        segment.segment_id for tile in tiles.values() for segment in tile
    )
    expected = [
        (tile_id, pos, problem, segment.segment_id)
        for tile_id, tile in tiles.items()
        for pos, segment in enumerate(tile)
        for problem, has_problem in {
            "bad_length": segment.length <= 0,
            "no_id": segment.segment_id == 0,
            "no_node": 0 in (segment.start_node, segment.end_node),
            "short_shape": len(segment.shape) // 2 < 2,
            "repeated_id": segment.segment_id != 0
            and id_counts[segment.segment_id] > 1,
        }.items()
        if has_problem
    ]
    assert_rows(check_segments(spark, tables.folder), expected)


def test_lengths_against_shapes(spark, tables):
    expected = []
    for tile_id, tile in tables.readable().items():
        segments_with_shape = [segment for segment in tile if len(segment.shape) >= 4]
        pairs = [
            (segment.length, reference_shape_length(segment.shape))
            for segment in segments_with_shape
        ]
        n_mismatched = sum(
            abs(stored - computed) > max(1, 0.02 * computed)
            for stored, computed in pairs
        )
        if segments_with_shape:
            sums = sum_lengths(segments_with_shape), sum(
                computed for _, computed in pairs
            )
            expected.append(
                (
                    tile_id,
                    len(segments_with_shape),
                    *map(pytest.approx, sums),
                    n_mismatched,
                )
            )
    assert (
        sorted(collect_rows(check_lengths_against_shapes(spark, tables.folder)))
        == expected
    )


def test_misplaced_segments(spark, tables):
    def compute_distance_in_tiles(tile_id, latitude, longitude):
        south, west, north, east = get_bounding_box(tile_id)
        lon_offset = min(
            max(west - x, x - east)
            for x in (longitude - 360, longitude, longitude + 360)
        )
        lat_offset = max(south - latitude, latitude - north)
        return max(lat_offset / (north - south), lon_offset / (east - west))

    expected = []
    for tile_id, tile in tables.located().items():
        for pos, segment in enumerate(tile):
            points = list(
                zip(accumulate(segment.shape[::2]), accumulate(segment.shape[1::2]))
            )
            if len(points) >= 2:
                distance = min(
                    compute_distance_in_tiles(tile_id, y / 1e6, x / 1e6)
                    for y, x in (points[0], points[-1])
                )
                if distance > 0.1:
                    expected.append(
                        (tile_id, pos, segment.segment_id, segment.length, distance)
                    )
    assert_rows(misplaced_segments(spark, tables.folder), expected)


def test_sudden_length_changes(spark, tables):
    expected = []
    for version in tables.road_versions:
        previous_lengths = tables.lengths(version - 1)
        for tile_id, new in tables.lengths(version).items():
            old = previous_lengths.get(tile_id)
            if None not in (old, new) and abs(new - old) > max(1000, 0.4 * abs(old)):
                expected.append(
                    (version, tile_id, old, new, "gain" if new > old else "loss")
                )
    assert_rows(sudden_length_changes(spark, tables.folder), expected)
