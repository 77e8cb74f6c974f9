import math

from tests.support.compare import assert_rows
from tests.support.tables import ROADS, group_by_key, sum_lengths, write_catalog
from tests.support.wire import Segment, encode
from tiletotals.plans.history import (
    changed_segments,
    length_change_by_cell,
    totals_by_version,
    totals_with_gaps_filled,
)


def test_totals_by_version(spark, tables):
    expected = []
    for layer in tables.geometry_layers:
        previous_total = None
        for version in tables.committed:
            tiles = list(tables.tiles(version, layer).values())
            segments = [segment for tile in tiles for segment in tile or []]
            counts = len(tiles), tiles.count(None), len(segments)
            expected.append(
                (layer, version, *counts, sum_lengths(segments), previous_total)
            )
            previous_total = sum_lengths(segments)
    assert_rows(totals_by_version(spark, tables.folder), expected)


def test_gaps_are_forward_filled_from_last_readable_version(spark, tables):
    expected, last_known = [], {}
    for version in tables.road_versions:
        lengths = tables.lengths(version)
        unreadable_ids = {
            tile_id for tile_id, length in lengths.items() if length is None
        }
        last_known |= {
            tile_id: lengths[tile_id] for tile_id in lengths.keys() - unreadable_ids
        }
        total = math.fsum(last_known.get(tile_id, 0) for tile_id in lengths)
        n_filled = len(unreadable_ids & last_known.keys())
        expected.append(
            (version, len(lengths), n_filled, len(unreadable_ids) - n_filled, total)
        )
    assert_rows(totals_with_gaps_filled(spark, tables.folder), expected)


def test_length_change_by_cell(spark, tables):
    old_lengths = tables.lengths(4)
    new_lengths = tables.lengths(5)
    changed_ids = {
        tile_id for tile_id, _ in tables.handles(4).items() ^ tables.handles(5).items()
    }
    expected = []
    for cell, tile_ids in group_by_key(
        changed_ids, lambda tile_id: tile_id[:2]
    ).items():
        pairs = [
            (old_lengths.get(tile_id, 0.0), new_lengths.get(tile_id, 0.0))
            for tile_id in tile_ids
        ]
        deltas = [
            after - before for before, after in pairs if None not in (before, after)
        ]
        sums = [math.fsum(max(sign * delta, 0) for delta in deltas) for sign in (1, -1)]
        expected.append((cell, len(tile_ids), len(tile_ids) - len(deltas), *sums))
    assert_rows(length_change_by_cell(spark, tables.folder), expected)


def test_changed_segments(spark, tables):
    unreadable_ids = {
        tile_id
        for v in (4, 5)
        for tile_id, tile in tables.tiles(v).items()
        if tile is None
    }
    old, new = {}, {}
    for version, segments_by_id in [(4, old), (5, new)]:
        for tile_id, tile in tables.readable(version).items():
            for segment in tile:
                if segment.segment_id and tile_id not in unreadable_ids:
                    segments_by_id.setdefault(segment.segment_id, (tile_id, segment))
    expected = []
    for segment_id in old.keys() | new.keys():
        (old_tile, before), (new_tile, after) = (
            snapshot.get(segment_id, (None, None)) for snapshot in (old, new)
        )
        change_flags = [not before, not after, before != after, old_tile != new_tile]
        if any(change_flags):
            change_type = ["added", "removed", "modified", "moved"][
                change_flags.index(True)
            ]
            lengths = before and before.length, after and after.length
            expected.append((segment_id, change_type, old_tile, new_tile, *lengths))
    assert_rows(changed_segments(spark, tables.folder), expected)


def test_removed_segment_with_duplicate_in_unchanged_tile_is_marked_moved(
    spark, tmp_path
):
    road = Segment(5.0, 1, 10, 11)
    catalog = write_catalog(
        tmp_path,
        tile_manifest=[
            (ROADS, 4, "a", "gone"),
            (ROADS, 4, "b", "same"),
            (ROADS, 5, "b", "same"),
        ],
        tile_payloads=[("gone", encode(road)), ("same", encode(Segment(), road))],
    )
    assert_rows(
        changed_segments(spark, catalog.folder), [(1, "moved", "a", "b", 5.0, 5.0)]
    )
