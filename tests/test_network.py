import math
from collections import Counter, namedtuple

from tests.support.compare import assert_rows
from tests.support.graphs import find_connected_groups
from tests.support.tables import group_by_key, write_road_catalog
from tests.support.wire import Segment, encode
from tiletotals.plans.network import (
    connected_road_networks,
    continuous_road_stretches,
    junction_degrees,
)

Road = namedtuple("Road", "id tile nodes length")


def get_unique_roads(tables):
    roads_by_id = {}
    for tile_id, tile in tables.readable().items():
        for length, segment_id, start, end, _ in tile:
            if segment_id and start and end:
                roads_by_id.setdefault(
                    segment_id, Road(segment_id, tile_id, (start, end), length)
                )
    return list(roads_by_id.values())


def compute_totals(roads):
    return (
        len(roads),
        len({road.tile for road in roads}),
        math.fsum(road.length for road in roads),
    )


def test_junction_degrees(spark, tables):
    endpoints = [
        (node, road.tile) for road in get_unique_roads(tables) for node in road.nodes
    ]
    by_degree = group_by_key(
        group_by_key(endpoints, lambda endpoint: endpoint[0]).values(), len
    )
    expected = [
        (
            degree,
            len(nodes),
            sum(len(set(node_endpoints)) > 1 for node_endpoints in nodes),
        )
        for degree, nodes in by_degree.items()
    ]
    assert_rows(junction_degrees(spark, tables.folder), expected)


def test_connected_road_networks(spark, tables):
    expected = []
    for roads in find_connected_groups(
        get_unique_roads(tables), lambda road: road.nodes
    ):
        nodes = {node for road in roads for node in road.nodes}
        expected.append((min(nodes), len(nodes), *compute_totals(roads)))
    assert_rows(connected_road_networks(spark, tables.folder), expected)


def test_continuous_road_stretches(spark, tables):
    all_roads = get_unique_roads(tables)
    degrees = Counter(node for road in all_roads for node in road.nodes)
    degree_two_nodes = {node for node, degree in degrees.items() if degree == 2}
    expected = [
        (
            min(roads).id,
            *compute_totals(roads),
            all(degree_two_nodes.issuperset(road.nodes) for road in roads),
        )
        for roads in find_connected_groups(
            all_roads, lambda road: degree_two_nodes.intersection(road.nodes)
        )
    ]
    assert_rows(continuous_road_stretches(spark, tables.folder), expected)


def test_stretches_handle_self_loop_cycle_and_cycle_with_tail(spark, tmp_path):
    self_loop = Segment(1.0, 1, 5, 5)
    cycle = [Segment(2.0, 2, 10, 11), Segment(2.0, 3, 10, 11)]
    cycle_with_tail = [
        Segment(4.0, 4, 20, 21),
        Segment(4.0, 5, 21, 22),
        Segment(4.0, 6, 22, 21),
    ]
    tiles = {"a": encode(self_loop, cycle[0], *cycle_with_tail), "b": encode(cycle[1])}
    catalog = write_road_catalog(tmp_path, tiles)
    assert_rows(
        continuous_road_stretches(spark, catalog.folder),
        [
            (1, 1, 1, 1.0, True),
            (2, 2, 2, 4.0, True),
            (4, 1, 1, 4.0, False),
            (5, 2, 1, 8.0, False),
        ],
    )
