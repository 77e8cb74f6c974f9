from pathlib import Path

import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import write_road_catalog
from tests.support.wire import encode_tile_from_lengths
from tiletotals.plans.maintenance import export_payload_files
from tiletotals.plans.road_length import estimate_from_files, estimate_with_evidence
from tiletotals.sources.payload_files import file_name


@pytest.mark.parametrize("version", [3, 4])
def test_file_estimate_matches_table_estimate(spark, odd, output, version):
    payloads = {
        handle: data for handle, data in odd.payloads.items() if data is not None
    }
    assert_rows(export_payload_files(spark, odd.folder, output), [(len(payloads),)])
    files = {path: path.read_bytes() for path in Path(output).glob("*/*")}
    assert files == {
        Path(output, file_name(handle)): data for handle, data in payloads.items()
    }

    table_estimate = estimate_with_evidence(
        spark, odd.folder, version=version, rate=3
    ).first()
    handles = odd.handles(version)
    lengths = odd.lengths(version)
    sizes = {handle: len(data) for handle, data in payloads.items()}
    expected = [
        (
            tile_id,
            table_estimate.drawn.count(tile_id),
            sizes.get(handles[tile_id]),
            lengths[tile_id],
            table_estimate[3],
        )
        for tile_id in set(table_estimate.drawn)
    ]
    file_estimate_df = estimate_from_files(
        spark, odd.folder, f"file:{output}", version=version, rate=3
    )
    assert_rows(file_estimate_df, expected)


def test_unsampled_tile_files_are_not_opened(spark, tmp_path, output):
    tiles = {f"t{i}": encode_tile_from_lengths(i) for i in range(30)}
    catalog = write_road_catalog(tmp_path / "input", tiles)
    export_payload_files(spark, catalog.folder, output)
    expected = collect_rows(
        estimate_from_files(spark, catalog.folder, output, rate=0.3)
    )
    unsampled_ids = tiles.keys() - {row[0] for row in expected}
    # Replace the files with directories: opening a directory raises, but a missing file is tolerated.
    for tile_id in unsampled_ids:
        Path(output, file_name(tile_id)).unlink()
        Path(output, file_name(tile_id)).mkdir()
    assert expected and unsampled_ids
    assert_rows(estimate_from_files(spark, catalog.folder, output, rate=0.3), expected)
