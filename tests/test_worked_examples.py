"""Hand-computed examples on a small catalog for jobs that are otherwise checked against SQL."""

import math

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import timestamp_at, write_catalog
from tiletotals.plans.edits import sum_nested_tiles
from tiletotals.plans.history import changed_tiles, tile_history
from tiletotals.plans.maintenance import layer_inventory
from tiletotals.plans.tiles import fetch_payloads


@pytest.fixture(scope="module")
def catalog(tmp_path_factory):
    segments = [
        {"length": 1.5},
        None,
        {"length": None},
        {"length": math.inf},
        {"length": -0.5},
    ]
    return write_catalog(
        tmp_path_factory.mktemp("worked"),
        tile_manifest=[
            ("roads", 3, "back", "a", 1),
            ("roads", 4, "back", "a", 1),
            ("roads", 4, "back", "a", 1),
            ("roads", 4, "gone", "a", None),
            ("roads", 5, "back", "b", 20),
            ("roads", 5, "new", "c", 300),
            ("roads", 6, "back", "a", 1),
            ("roads", 7, "back", "a", 1),
            ("rails", 4, "empty", "b", 0),
            ("rails", 4, "lost", "c", 5),
            ("rails", 5, "lost", "c", 5),
        ],
        tile_payloads=[("a", b"x"), ("b", b"")],
        catalog_versions=[
            (3, timestamp_at(3)),
            (4, timestamp_at(4)),
            (5, timestamp_at(5)),
            (6, timestamp_at(6)),
            (7, None),
        ],
        tile_updates=[
            *[(1, "t", False, segments)] * 2,
            (2, "t", False, None),
            (3, "t", True, segments),
        ],
    ).folder


def test_tile_history(spark, catalog):
    expected = [
        ("roads", "back", 3, 4, "a", timestamp_at(3), timestamp_at(5)),
        ("roads", "back", 5, 5, "b", timestamp_at(5), timestamp_at(6)),
        ("roads", "back", 6, 6, "a", timestamp_at(6), None),
        ("roads", "gone", 4, 4, "a", timestamp_at(4), timestamp_at(5)),
        ("roads", "new", 5, 5, "c", timestamp_at(5), timestamp_at(6)),
        ("rails", "empty", 4, 4, "b", timestamp_at(4), timestamp_at(5)),
        ("rails", "lost", 4, 5, "c", timestamp_at(4), timestamp_at(6)),
    ]
    assert_rows(tile_history(spark, catalog), expected)


def test_changed_tiles(spark, catalog):
    expected = [
        ("roads", "back", "replaced", "a", "b"),
        ("roads", "gone", "removed", "a", None),
        ("roads", "new", "added", None, "c"),
        ("rails", "empty", "removed", "b", None),
    ]
    assert_rows(changed_tiles(spark, catalog), expected)


def test_layer_inventory(spark, catalog):
    expected = [
        ("roads", 3, 1, 1, 1, 0, 1),
        ("roads", 4, 2, 1, 0, 1, 1),
        ("roads", 5, 2, 2, 2, 0, 320),
        ("roads", 6, 1, 1, 0, 0, 1),
        ("roads", 7, 1, 1, 0, 0, 1),
        ("rails", 4, 2, 2, 2, 0, 5),
        ("rails", 5, 1, 1, 0, 0, 5),
    ]
    assert_rows(layer_inventory(spark, catalog), expected)


def test_fetch_payloads(spark, catalog):
    expected = [
        ("roads", "back", "a", b"x", 1),
        ("roads", "gone", "a", b"x", 1),
        ("rails", "empty", "b", b"", 0),
        ("rails", "lost", "c", None, None),
    ]
    assert_rows(fetch_payloads(spark, catalog), expected)


def test_sum_nested_tiles(spark, catalog):
    assert_rows(
        sum_nested_tiles(spark, catalog), [(1, "t", 4, 2, 1.0), (2, "t", 0, 0, 0.0)]
    )
