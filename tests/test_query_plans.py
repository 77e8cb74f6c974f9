"""Test predicate pushdown and column pruning in the jobs' query plans."""

import re

import pytest

from tests.support.compare import get_executed_plan
from tests.support.history import executions
from tests.support.tables import ROADS
from tiletotals.operators import sampling
from tiletotals.plans import pending
from tiletotals.plans.edits import project_nested_lengths, sum_nested_tiles
from tiletotals.plans.history import changed_tiles
from tiletotals.plans.maintenance import layer_inventory
from tiletotals.plans.road_length import estimate_road_length
from tiletotals.plans.tiles import sample_partitions, scan_layer
from tiletotals.sources.catalog import Catalog
from tiletotals.streaming.edits import (
    stream_live_road_length,
    stream_tile_length_upserts,
)


def test_layer_and_version_filters_are_pushed_down(spark, sample_map):
    plan = get_executed_plan(scan_layer(spark, sample_map.folder))
    assert "EqualTo(layer,topology-geometry)" in plan and "EqualTo(version,4)" in plan
    assert "listed_at" not in plan


@pytest.mark.parametrize(
    "job", [scan_layer, sample_partitions, changed_tiles, layer_inventory]
)
def test_manifest_jobs_do_not_read_payloads(spark, sample_map, job):
    assert "tile_payloads" not in get_executed_plan(job(spark, sample_map.folder))


@pytest.mark.parametrize(
    "job",
    [
        project_nested_lengths,
        sum_nested_tiles,
        pending.pending_tile_sums,
        pending.pending_sample_sum,
        pending.pending_scaled_sum,
        pending.pending_report,
        pending.estimate_pending_length,
        pending.exact_pending_length,
        pending.publish_pending_length,
        stream_tile_length_upserts,
        stream_live_road_length,
    ],
)
def test_feed_nested_schema_is_pruned_to_length_field(spark, odd, job):
    with executions(spark) as queries:
        job(spark, odd.folder).collect()
    scanned_fields = re.findall(
        r"ReadSchema: .*segment:array<struct<(.*?)>",
        "".join(query.plan for query in queries),
    )
    assert set(scanned_fields) == {"length:double"}


def test_estimate_does_not_collect_ids_or_scan_payload_column(spark, huge_odd):
    plan = get_executed_plan(estimate_road_length(spark, huge_odd.folder, rate=0.1))
    assert "collect_list" not in plan and "payload:binary" not in plan


def test_tiles_are_sampled_before_manifest_shuffle(spark, sample_map):
    tiles_df = Catalog(spark, sample_map.folder).tiles(ROADS, 4)
    [_, pre_shuffle_plan] = get_executed_plan(
        sampling.sample_partitions(tiles_df, 0.1)
    ).split("Exchange")
    assert "xxhash64" in pre_shuffle_plan
