import math

from tests.support.compare import assert_rows
from tests.support.odd_catalog import get_bounding_box, centre_of
from tests.support.tables import group_by_key, summarize_segments, write_road_catalog
from tests.support.wire import encode_tile_from_lengths
from tiletotals.plans.regions import (
    balanced_length_cells,
    length_by_area,
    length_pyramid,
)


def compute_totals(tiles, tile_ids):
    return len(tile_ids), *summarize_segments(
        [segment for tile_id in tile_ids for segment in tiles[tile_id]]
    )


def split(tiles, tile_ids, level=0):
    for cell, cell_tile_ids in group_by_key(
        tile_ids, lambda tile_id: tile_id[:level]
    ).items():
        n_tiles, _, length = compute_totals(tiles, cell_tile_ids)
        if length > 100_000 and level < 14:
            yield from split(tiles, cell_tile_ids, level + 1)
        else:
            yield cell, n_tiles, length


def reference_area_km2(cell):
    """Return the cell area as a difference of spherical caps, using the nearer pole for precision."""
    south, west, north, east = get_bounding_box(cell)
    pole = math.copysign(90, south + north)
    caps = [
        math.sin(math.radians(pole - latitude) / 2) ** 2 for latitude in (south, north)
    ]
    return 4 * math.pi * 6371.0088**2 * abs(caps[0] - caps[1]) * (east - west) / 360


def test_length_pyramid(spark, tables):
    tiles, expected = tables.located(), []
    for level in range(14):
        for cell, tile_ids in group_by_key(
            tiles, lambda tile_id: tile_id[:level]
        ).items():
            totals = compute_totals(tiles, tile_ids)
            expected.append(
                (level, cell, *totals, totals[-1] / reference_area_km2(cell))
            )
    assert_rows(length_pyramid(spark, tables.folder), expected)


def test_length_by_area(spark, tables):
    def contains_point(bbox, latitude, longitude):
        if any(bound is None or math.isnan(bound) for bound in bbox):
            return False
        south, west, north, east = bbox
        lon_checks = longitude >= west, longitude < east
        return south <= latitude < north and (
            any(lon_checks) if west > east else all(lon_checks)
        )

    tiles = tables.located()
    centres = {tile_id: centre_of(tile_id) for tile_id in tiles}
    expected = [
        (
            area,
            label,
            *compute_totals(
                tiles,
                [
                    tile_id
                    for tile_id in tiles
                    if contains_point(bbox, *centres[tile_id])
                ],
            ),
        )
        for area, label, *bbox in tables.rows("map_areas")
    ]
    assert_rows(length_by_area(spark, tables.folder), expected)


def test_balanced_cells(spark, tables):
    tiles = tables.located()
    assert_rows(balanced_length_cells(spark, tables.folder), split(tiles, tiles))


def test_cell_below_threshold_is_not_split_even_if_child_exceeds_it(spark, tmp_path):
    lengths = {"0" * 14: 500_000, "01" + "0" * 12: -450_000, "3" * 14: 300_000}
    catalog = write_road_catalog(
        tmp_path,
        {
            tile_id: encode_tile_from_lengths(length)
            for tile_id, length in lengths.items()
        },
    )
    expected = [("0", 2, 50_000.0), ("3" * 14, 1, 300_000.0)]
    assert_rows(balanced_length_cells(spark, catalog.folder), expected)
