import pytest

from tests.support.compare import assert_rows, format_expected_km, collect_rows
from tests.support.tables import ROADS, add_rows, timestamp_at, write_catalog
from tests.support.wire import encode_tile_from_lengths
from tiletotals.plans.publishing import (
    backfill_published_totals,
    publish_road_length_km,
)
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.commits import CommitConflict, StoreMismatch
from tiletotals.sources.published import read_published

EXPECTED_BACKFILL_ROWS = [
    (2, "empty", None, None),
    (3, "published", 0, "1.351"),
    (4, "published", 1, "1.401"),
    (5, "published", 2, "0.100"),
    (6, "bad_tile", None, None),
]


def read_published_values(spark, output):
    return sorted(
        collect_rows(read_published(spark, output).select("version", "value"))
    )


def test_total_is_published_only_if_complete(spark, tables):
    lengths = list(tables.lengths().values())
    expected = []
    if lengths and None not in lengths:
        value = format_expected_km(sum(lengths))
        expected = [(0, "road-length-km", "total", "generic", "text/plain", value)]
    assert_rows(publish_road_length_km(spark, tables.folder), expected)


def test_publish_requires_latest_base_version(spark, four_tiles, output):
    publish_road_length_km(spark, four_tiles.folder, output)
    for invalid_version in (-1, 3):
        with pytest.raises(CommitConflict):
            publish_road_length_km(
                spark, four_tiles.folder, output, base_version=invalid_version
            )
    published_df = publish_road_length_km(
        spark, four_tiles.folder, output, version=5, base_version=0
    )
    assert_rows(published_df.select("version", "value"), [(1, "0.100")])
    assert read_published_values(spark, output) == [(0, "1.401"), (1, "0.100")]
    assert Catalog(spark, output).committed_versions == [0, 1]


def test_interruption_before_commit_publishes_nothing(
    spark, four_tiles, output, stop_at_commit
):
    stop_at_commit(output, 0)
    with pytest.raises(InterruptedError):
        publish_road_length_km(spark, four_tiles.folder, output, version=3)
    assert read_published_values(spark, output) == []
    publish_road_length_km(spark, four_tiles.folder, output)
    assert read_published_values(spark, output) == [(0, "1.401")]


def test_backfill(spark, tables):
    expected, output_version = [], 0
    for version in tables.committed:
        lengths = list(tables.lengths(version).values())
        if not lengths or None in lengths:
            expected.append((version, "bad_tile" if lengths else "empty", None, None))
        else:
            expected.append(
                (version, "published", output_version, format_expected_km(sum(lengths)))
            )
            output_version += 1
    assert_rows(backfill_published_totals(spark, tables.folder), expected)


def test_backfill_is_resumable_and_idempotent(
    spark, four_tiles, output, stop_at_commit
):
    stop_at_commit(output, 1)
    with pytest.raises(InterruptedError):
        backfill_published_totals(spark, four_tiles.folder, output)
    assert read_published_values(spark, output) == [(0, "1.351")]
    for _ in range(2):
        assert_rows(
            backfill_published_totals(spark, four_tiles.folder, output),
            EXPECTED_BACKFILL_ROWS,
        )
    assert len(read_published_values(spark, output)) == 3


def test_backfill_spans_multiple_version_blocks(spark, tmp_path):
    versions = [-65, -1, 63, 64, 2**40]
    catalog = write_catalog(
        tmp_path,
        tile_manifest=[(ROADS, v, str(n), "a") for n in range(5) for v in versions[n:]],
        tile_payloads=[("a", encode_tile_from_lengths(1000.0))],
        catalog_versions=[(version, timestamp_at(0)) for version in versions],
    )
    expected = [(v, "published", n, f"{n + 1}.000") for n, v in enumerate(versions)]
    assert_rows(backfill_published_totals(spark, catalog.folder), expected)


def test_backfill_rejects_mismatched_layer_or_catalog(spark, four_tiles, odd, output):
    publish_road_length_km(spark, four_tiles.folder, output)
    for catalog, layer in [(four_tiles, "other"), (odd, ROADS)]:
        with pytest.raises(StoreMismatch):
            backfill_published_totals(spark, catalog.folder, output, layer)


def test_late_payload_does_not_publish_totals_out_of_order(spark, tmp_path, output):
    catalog = write_catalog(
        tmp_path / "input",
        tile_manifest=[(ROADS, version, "tile", str(version)) for version in (1, 2, 3)],
        tile_payloads=[("2", encode_tile_from_lengths(2000.0))],
        catalog_versions=[(version, timestamp_at(version)) for version in (1, 2, 3)],
    )
    backfill_published_totals(spark, catalog.folder, output)
    add_rows(
        catalog.folder,
        "tile_payloads",
        [
            ("1", encode_tile_from_lengths(1000.0)),
            ("3", encode_tile_from_lengths(3000.0)),
        ],
    )
    with pytest.raises(CommitConflict, match=r"versions \[1\] cannot follow 3"):
        backfill_published_totals(spark, catalog.folder, output)
    assert read_published_values(spark, output) == [(0, "2.000"), (1, "3.000")]
