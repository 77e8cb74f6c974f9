"""Tests for jobs that write a new catalog, covering both returned results and written data."""

from pathlib import Path

import pytest

from tests.support import wire
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import (
    ROADS,
    add_rows,
    timestamp_at,
    group_by_key,
    is_well_formed,
    summarize_segments,
    write_catalog,
)
from tiletotals.plans.edits import commit_tile_updates
from tiletotals.plans.maintenance import (
    expire_old_versions,
    ingest_manifest,
    merge_identical_payloads,
    retile_layer,
)
from tiletotals.plans.quality import audit_payloads
from tiletotals.plans.tiles import scan_layer
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.catalog_writer import read_quarantine
from tiletotals.sources.commits import CommitConflict


def read_tile_payloads(spark, folder):
    """Return every tile's payload, keyed by (layer, version, tile id)."""
    catalog = Catalog(spark, folder)
    payloads = dict(
        collect_rows(catalog.payloads().rows().select("payload_ref", "payload"))
    )
    return {row[:3]: payloads.get(row[3]) for row in collect_rows(catalog.tiles())}


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_ingest_deduplicates_tiles_and_is_idempotent(spark, odd, output):
    reports = [
        collect_rows(ingest_manifest(spark, odd.folder, output)) for _ in range(2)
    ]
    assert_rows(*reports)
    ingested = Catalog(spark, output)
    columns = Catalog(spark, odd.folder).manifest().columns
    accepted_df = ingested.manifest().select(columns)
    rejected_df = read_quarantine(ingested).select(columns)
    assert_rows(accepted_df.union(rejected_df), odd.manifest)
    assert (
        read_tile_payloads(spark, output).items()
        <= read_tile_payloads(spark, odd.folder).items()
    )

    layer_df = scan_layer(spark, output)
    assert {row[0] for row in collect_rows(layer_df)} == set(
        filter(is_well_formed, odd.handles())
    )


def test_scan_prunes_partitions_of_ingested_manifest(spark, odd, output):
    ingest_manifest(spark, odd.folder, output)
    expected = collect_rows(scan_layer(spark, output))
    for path in Path(output).glob("data/*/tile_manifest.parquet/*/*/*.parquet"):
        if (path.parent.parent.name, path.parent.name) != (
            f"layer={ROADS}",
            "version=4",
        ):
            path.write_text("damage made up for the test")
    assert_rows(scan_layer(spark, output), expected)


def test_expiry_preserves_retained_versions(spark, odd, output):
    original_files = read_file_contents(odd.folder)
    expired_refs = {
        row[0] for row in collect_rows(expire_old_versions(spark, odd.folder, output))
    }
    retained = {
        key: data
        for key, data in read_tile_payloads(spark, odd.folder).items()
        if key[1] >= 4
    }
    compacted = Catalog(spark, output)
    assert read_tile_payloads(spark, output) == retained
    assert {
        row[0] for row in collect_rows(compacted.payloads().rows())
    } == odd.payloads.keys() - expired_refs
    assert compacted.committed_versions == [4, 5, 6]
    assert read_file_contents(odd.folder) == original_files


def test_only_orphaned_payloads_expire_when_all_versions_are_retained(spark, odd):
    orphaned_refs = odd.payloads.keys() - {row[3] for row in odd.manifest}
    expired_df = expire_old_versions(spark, odd.folder, keep=50)
    assert_rows(expired_df.drop("n_bytes"), [(ref, None) for ref in orphaned_refs])


def test_merge_deduplicates_payloads_and_preserves_tile_contents(
    spark, huge_odd, output
):
    merge_identical_payloads(spark, huge_odd.folder, output)
    assert read_tile_payloads(spark, output) == read_tile_payloads(
        spark, huge_odd.folder
    )
    stored_payloads = [
        row[1]
        for row in collect_rows(Catalog(spark, output).payloads().rows())
        if row[1] is not None
    ]
    assert sorted(stored_payloads) == sorted(set(huge_odd.payloads.values()) - {None})


def test_merge_does_not_require_layer_or_version_tables(spark, tmp_path, output):
    add_rows(tmp_path, "tile_manifest", [(ROADS, 1, "t", "b")])
    add_rows(tmp_path, "tile_payloads", [("a", b""), ("b", b"")])
    assert_rows(
        merge_identical_payloads(spark, str(tmp_path), output), [("b", "a", 0, 1)]
    )
    assert_rows(Catalog(spark, output).tiles(), [(ROADS, 1, "t", "a")])


def test_retile_merges_valid_tiles_and_quarantines_invalid_tiles(spark, tables, output):
    tiles = tables.located()
    merged = {
        cell: (
            len(tile_ids),
            [segment for tile_id in tile_ids for segment in tiles[tile_id]],
        )
        for cell, tile_ids in group_by_key(tiles, lambda tile_id: tile_id[:12]).items()
    }
    expected = [
        (cell, count, *summarize_segments(segments))
        for cell, (count, segments) in merged.items()
    ]
    assert_rows(retile_layer(spark, tables.folder, output), expected)
    written_tiles = {
        key[2]: wire.decode(data)
        for key, data in read_tile_payloads(spark, output).items()
    }
    assert written_tiles == {cell: segments for cell, (_, segments) in merged.items()}
    quarantined_df = read_quarantine(Catalog(spark, output)).select("partition_id")
    assert_rows(
        quarantined_df,
        [(tile_id,) for tile_id in tables.handles().keys() - tiles.keys()],
    )


def test_written_sizes_and_checksums_pass_audit(spark, odd, output):
    assert not retile_layer(spark, odd.folder, output, level=10).isEmpty()
    assert audit_payloads(spark, output).isEmpty()


def test_commit_applies_updates_as_new_version(spark, tables, output):
    base_version = max(tables.committed, default=-1)
    base = tables.tiles(base_version)
    updates = tables.edited_tiles()
    tiles = {
        tile_id: ("kept", tile)
        for tile_id, tile in base.items()
        if tile_id not in updates
    }
    for tile_id, tile in updates.items():
        if tile is not None:
            tiles[tile_id] = ("replaced" if tile_id in base else "added", tile)
    expected = [
        (tile_id, base_version + 1, status, *summarize_segments(tile))
        for tile_id, (status, tile) in tiles.items()
    ]
    assert_rows(commit_tile_updates(spark, tables.folder, output), expected)

    written_tiles = {
        key[2]: wire.decode(data)
        for key, data in read_tile_payloads(spark, output).items()
    }
    assert written_tiles == {tile_id: tile for tile_id, (_, tile) in tiles.items()}
    refs = dict(collect_rows(Catalog(spark, output).tiles(ROADS, base_version + 1)))
    assert all(
        refs[tile_id] == tables.handles(base_version)[tile_id]
        for tile_id in base.keys() - updates.keys()
    )


def test_commit_is_atomic_and_rejects_duplicate_commit(
    spark, tmp_path, output, stop_at_commit
):
    catalog = write_catalog(
        tmp_path / "input",
        tile_manifest=[(ROADS, 0, "listed in an open version", "a")],
        catalog_versions=[(0, None)],
        tile_updates=[
            (1, "new", False, [{"length": 3.0}], None, None, timestamp_at(0))
        ],
    )
    stop_at_commit(output, 0)
    with pytest.raises(InterruptedError):
        commit_tile_updates(spark, catalog.folder, output)
    assert Catalog(spark, output).commits == []
    assert_rows(
        commit_tile_updates(spark, catalog.folder, output),
        [("new", 0, "added", 1, 3.0)],
    )
    with pytest.raises(CommitConflict):
        commit_tile_updates(spark, catalog.folder, output)


@pytest.mark.parametrize(
    "job", [commit_tile_updates, ingest_manifest, expire_old_versions]
)
def test_rejects_plain_catalog_as_output(spark, four_tiles, job):
    original_files = read_file_contents(four_tiles.folder)
    with pytest.raises(ValueError, match="plain tables"):
        job(spark, four_tiles.folder, four_tiles.folder)
    assert read_file_contents(four_tiles.folder) == original_files
