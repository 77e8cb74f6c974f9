import math
import os
import random
import statistics
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows, close_to, collect_rows, settings
from tests.support.history import executions
from tests.support.tables import (
    COLUMNS,
    ROADS,
    add_rows,
    timestamp_at,
    group_by_key,
    sum_lengths,
    write_catalog,
)
from tiletotals.sources.commits import CommitLog, StoreMismatch
from tiletotals.sources.storage import RecordStore
from tiletotals.streaming import edits as edit_stream
from tiletotals.streaming import listing, uploads
from tiletotals.streaming.edits import (
    stream_daily_updates,
    stream_live_road_length,
    stream_tile_length_upserts,
)
from tiletotals.streaming.listing import stream_sampled_estimates, stream_version_totals
from tiletotals.streaming.runner import STATE_SETTINGS, Pace, run_stream
from tiletotals.streaming.uploads import stream_overdue_payloads


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def test_version_totals(spark, tables):
    expected = []
    for version in tables.road_versions:
        lengths = list(tables.lengths(version).values())
        timestamps = [
            row[-1]
            for row in tables.manifest
            if row[:2] == (ROADS, version) and row[-1]
        ]
        total = math.fsum(filter(None, lengths))
        latest_timestamp = max(timestamps, default=None)
        expected.append(
            (version, len(lengths), lengths.count(None), total, latest_timestamp)
        )
    assert_rows(stream_version_totals(spark, tables.folder), expected)


def test_sampled_estimates(spark, tables):
    rows = stream_sampled_estimates(spark, tables.folder).collect()
    assert sorted(row.version for row in rows) == tables.road_versions
    for row in rows:
        lengths = tables.lengths(row.version)
        sampled_lengths = [lengths[tile_id] for tile_id in row.drawn]
        assert row.drawn == sorted(set(row.drawn)) and len(sampled_lengths) == min(
            len(lengths), 200
        )
        assert (row.n_tiles, row.n_bad) == (len(lengths), sampled_lengths.count(None))
        mean = statistics.fmean(length or 0 for length in sampled_lengths)
        assert row.estimate_m == close_to(len(lengths) * mean)


def test_live_road_length(spark, tables):
    edits = tables.edited_tiles()
    tiles = tables.tiles(max(tables.committed, default=None)) | edits
    active_ids = [tile_id for tile_id in tiles if edits.get(tile_id, []) is not None]
    expected = []
    for cell, tile_ids in group_by_key(active_ids, lambda tile_id: tile_id[:2]).items():
        lengths = [sum_lengths(tiles[tile_id]) for tile_id in tile_ids]
        counts = len(tile_ids), len(edits.keys() & tile_ids), lengths.count(None)
        expected.append((cell, *counts, math.fsum(filter(None, lengths))))
    assert_rows(stream_live_road_length(spark, tables.folder), expected)


@pytest.mark.parametrize(
    "job, streamed, last_table",
    [
        (stream_version_totals, ["tile_manifest"], "totals"),
        (stream_sampled_estimates, ["tile_manifest"], "counts"),
        (stream_tile_length_upserts, ["tile_updates"], "tiles"),
        (stream_live_road_length, ["tile_updates"], "tiles"),
        (stream_daily_updates, ["tile_updates"], "report"),
        (stream_overdue_payloads, ["tile_manifest", "tile_payloads"], "overdue"),
    ],
)
def test_result_is_unaffected_by_row_order_batching_and_restart(
    spark, odd, tmp_path, output, stop_at_commit, job, streamed, last_table
):
    """Stream randomly ordered rows in three files, failing the second batch at its last commit."""
    options = {"size": 20} if job is stream_sampled_estimates else {}
    input_dir = tmp_path / "input"
    rng = random.Random(0)
    rows = {table: sorted(odd.rows(table), key=repr) for table in COLUMNS}
    for table in COLUMNS.keys() - streamed:
        add_rows(input_dir, table, rows[table])
    for table in streamed:
        rng.shuffle(rows[table])

    def write_input_batch(batch_id):
        for table in streamed:
            add_rows(input_dir, table, rows[table][batch_id::3])

    write_input_batch(0)
    write_input_batch(1)
    stop_at_commit(f"{output}/{last_table}", 1)
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        job(spark, str(input_dir), output, pace=Pace(files_per_batch=1), **options)
    write_input_batch(2)
    restarted_df = job(
        spark, str(input_dir), output, pace=Pace(files_per_batch=1), **options
    )
    assert_rows(restarted_df, collect_rows(job(spark, odd.folder, **options)))


def test_replaying_committed_batch_is_idempotent(spark, four_tiles, tmp_path):
    expected = collect_rows(
        stream_version_totals(spark, four_tiles.folder, str(tmp_path))
    )
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert_rows(
        stream_version_totals(spark, four_tiles.folder, str(tmp_path)), expected
    )


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path, output):
    catalog = write_catalog(tmp_path / "input")
    log = CommitLog(spark, f"{output}/tiles")
    trigger = Pace(interval="100 milliseconds")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not log.has_reached(batch_id):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_tile_length_upserts, spark, catalog.folder, output, trigger
        )
        try:
            wait_for_batch(0)
            add_rows(
                catalog.folder,
                "tile_updates",
                [(1, "a", False, [], 1, None, timestamp_at(0))],
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(future.result(), [("a", 1, None, 0, 0.0)])


def test_new_file_with_old_modification_time_is_read(spark, tmp_path, output):
    catalog = write_catalog(tmp_path / "input")
    existing_files = set(tmp_path.glob("input/*/*"))
    stream_tile_length_upserts(spark, catalog.folder, output)
    add_rows(
        catalog.folder, "tile_updates", [(1, "a", False, [], 1, None, timestamp_at(0))]
    )
    [new_file] = set(tmp_path.glob("input/*/*")) - existing_files
    os.utime(new_file, (1e9, 1e9))
    assert stream_tile_length_upserts(spark, catalog.folder, output).count() == 1


def test_late_stale_edit_does_not_restore_deleted_tile(spark, tmp_path, output):
    deletion = (2, "a", True, None, 1, timestamp_at(5), timestamp_at(5))
    stale_edit = (3, "a", False, [], 1, timestamp_at(4), timestamp_at(900))
    catalog = write_catalog(tmp_path / "input", tile_updates=[deletion])
    stream_tile_length_upserts(spark, catalog.folder, output)
    add_rows(catalog.folder, "tile_updates", [stale_edit])
    assert stream_tile_length_upserts(spark, catalog.folder, output).isEmpty()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_superseded_lengths_leave_no_rounding_error_in_live_totals(
    spark, tmp_path, output
):
    catalog = write_catalog(tmp_path / "input")
    batches = [
        [0.1, 1e9 + 0.7, 1e300, 3e13 + 1],
        [1.7e308, -7e40, 0.0],
        [0.25, 0.0, 0.0, 0.0],
    ]
    for hour, lengths in enumerate(batches):
        edits = [
            (
                10 * hour + n,
                f"00{n}",
                False,
                [{"length": length}],
                1,
                timestamp_at(hour),
                timestamp_at(hour),
            )
            for n, length in enumerate(lengths)
        ]
        add_rows(catalog.folder, "tile_updates", edits)
        totals_df = stream_live_road_length(spark, catalog.folder, output)
        assert totals_df.first().length_m == close_to(max(lengths))
    assert collect_rows(totals_df) == [("00", 4, 4, 0, 0.25)]


def test_only_newly_sampled_tiles_are_fetched(spark, tmp_path, output, fetches):
    catalog = write_catalog(tmp_path / "input")
    fetched = fetches(listing)
    samples = []
    for n_tiles in (50, 100):
        add_rows(
            catalog.folder,
            "tile_manifest",
            [(ROADS, 0, str(n), "a") for n in range(n_tiles)],
        )
        estimate = stream_sampled_estimates(
            spark, catalog.folder, output, size=10
        ).first()
        samples.append(set(estimate.drawn))
    assert list(map(set, fetched)) == [samples[0], samples[1] - samples[0]]
    assert 0 < len(fetched[1]) < 10


def test_store_with_mismatched_settings_is_rejected(spark, four_tiles, odd, output):
    stream_sampled_estimates(spark, four_tiles.folder, output)
    for name, value in {
        "catalog": odd.folder,
        "layer": "other",
        "seed": 1,
        "size": 2,
    }.items():
        with pytest.raises(StoreMismatch, match=f"another {name}"):
            stream_sampled_estimates(
                spark, store=output, **{"catalog": four_tiles.folder, name: value}
            )
    with pytest.raises(StoreMismatch, match="another job"):
        stream_version_totals(spark, four_tiles.folder, output)


@pytest.mark.parametrize(
    "module, job",
    [(uploads, stream_overdue_payloads), (edit_stream, stream_live_road_length)],
)
def test_batch_cost_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, module, job
):
    for table in ("catalog_layers", "catalog_versions"):
        add_rows(tmp_path, table, [])
    for batch_index in range(6):
        tile_ids = {n: f"00{n}" for n in range(50 * batch_index, 50 * batch_index + 50)}
        listed = [
            (ROADS, 0, tile_id, tile_id, None, None, timestamp_at(0))
            for tile_id in tile_ids.values()
        ]
        add_rows(tmp_path, "tile_manifest", listed)
        add_rows(tmp_path, "tile_payloads", [(f"unlisted {n}", b"") for n in tile_ids])
        edits = [
            (n, tile_id, False, [], 1, timestamp_at(0), timestamp_at(0))
            for n, tile_id in tile_ids.items()
        ]
        add_rows(tmp_path, "tile_updates", edits)
    batch_costs = []
    list_calls = []
    original_names = RecordStore.names

    def instrumented_run_stream(stream, store, on_batch, *args):
        def instrumented_on_batch(batch_df, batch_id):
            list_calls.clear()
            with executions(spark) as captured:
                on_batch(batch_df, batch_id)
            batch_costs.append(
                (
                    sum(execution.shuffled_rows for execution in captured),
                    len(list_calls),
                )
            )

        run_stream(stream, store, instrumented_on_batch, *args)

    monkeypatch.setattr(module, "run_stream", instrumented_run_stream)
    monkeypatch.setattr(
        RecordStore,
        "names",
        lambda *args: list_calls.append(args) or original_names(*args),
    )
    job(spark, str(tmp_path), pace=Pace(files_per_batch=1))
    shuffled, listed = zip(*batch_costs)
    assert listed == (0,) * 6 and 0 < shuffled[5] <= shuffled[2]
