"""Test that fetches read only the requested payloads and do not shuffle payload bytes."""

import re
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows, collect_rows, settings
from tests.support.history import executions
from tests.support.tables import (
    COLUMNS,
    ROADS,
    timestamp_at,
    write_road_catalog,
    write_catalog,
)
from tests.support.wire import encode_tile_from_lengths
from tiletotals.operators import codec
from tiletotals.plans import estimators, history, incremental, maintenance, quality
from tiletotals.plans.models import predict_version_totals
from tiletotals.plans.requests import run_requested_totals
from tiletotals.plans.road_length import estimate_with_evidence, exact_road_length
from tiletotals.plans.sequential import estimate_until_precise
from tiletotals.plans.statistics import segment_length_quantiles
from tiletotals.plans.tiles import fetch_payloads, tile_lengths
from tiletotals.sources import payload_table
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.literal import literal_table
from tiletotals.streaming.listing import stream_version_totals

PAYLOAD_SHUFFLE_PATTERN = re.compile(r"Exchange\nInput \[\d+\]: .*\bpayload#")


@pytest.fixture
def decoded(monkeypatch, tmp_path):
    """Return a callable that counts how often each payload reached the parser across all tasks."""
    original_parse = codec._well_formed
    log_dir = tmp_path / "decoded"
    log_dir.mkdir()

    def record_and_parse(tile_class, payloads):
        lines = [f"{payload.hex()}\n" for payload in payloads.drop_null().to_pylist()]
        (log_dir / uuid.uuid4().hex).write_text("".join(lines))
        return original_parse(tile_class, payloads)

    monkeypatch.setattr(codec, "_well_formed", record_and_parse)
    return lambda: Counter(
        bytes.fromhex(line)
        for path in log_dir.iterdir()
        for line in path.read_text().splitlines()
    )


def count_stored_payloads(tables, handles):
    payloads = map(tables.payloads.get, set(handles))
    return Counter(payload for payload in payloads if payload is not None)


def fetch(spark, catalog_dir, handles, *columns):
    refs_df = literal_table(
        spark, [(handle,) for handle in handles], "payload_ref string"
    )
    return (
        Catalog(spark, catalog_dir)
        .payloads()
        .attach(refs_df, codec.PASSTHROUGH, *columns)
    )


@pytest.mark.parametrize(
    "job",
    [
        estimate_with_evidence,
        exact_road_length,
        tile_lengths,
        run_requested_totals,
        incremental.resume_exact_total,
        incremental.merge_tile_lengths,
        stream_version_totals,
        estimators.repeatable_estimates,
        estimators.estimate_despite_bad_tiles,
        estimate_until_precise,
        quality.sudden_length_changes,
        history.length_change_by_cell,
        history.changed_segments,
        maintenance.expire_old_versions,
        maintenance.merge_identical_payloads,
        segment_length_quantiles,
        fetch_payloads,
    ],
)
def test_payloads_are_shuffled_only_when_included_in_output(spark, huge_odd, job):
    with executions(spark) as queries:
        job(spark, huge_odd.folder).collect()
    assert any("MapInArrow" in query.plan for query in queries)
    assert any(PAYLOAD_SHUFFLE_PATTERN.search(query.plan) for query in queries) == (
        job is fetch_payloads
    )


def test_exact_total_decodes_each_manifest_payload_once(spark, odd, decoded):
    exact_road_length(spark, odd.folder).collect()
    assert decoded() == count_stored_payloads(odd, odd.handles().values())


def test_estimate_decodes_only_sampled_payloads(spark, huge_odd, decoded):
    sampled_ids = estimate_with_evidence(spark, huge_odd.folder, rate=0.3).first().drawn
    assert sampled_ids and decoded() == count_stored_payloads(
        huge_odd, map(huge_odd.handles().get, sampled_ids)
    )


def test_initial_merge_decodes_only_requested_version(spark, odd, decoded):
    incremental.merge_tile_lengths(spark, odd.folder, versions=[5]).collect()
    assert decoded() == count_stored_payloads(odd, odd.handles(5).values())


def test_model_decodes_only_the_oldest_version(spark, odd, decoded):
    predict_version_totals(spark, odd.folder).collect()
    assert decoded() == count_stored_payloads(
        odd, odd.handles(odd.road_versions[0]).values()
    )


def test_multi_pass_percentiles_on_clustered_values_decode_once(
    spark, tmp_path, decoded
):
    tiles = {
        str(n): encode_tile_from_lengths(100 + n * 1e-6, 100 + n * 1e-10)
        for n in range(200)
    }
    catalog = write_road_catalog(tmp_path / "input", tiles)
    [row] = segment_length_quantiles(
        spark, catalog.folder, percentiles=[75], rank_error=0
    ).collect()
    assert row.length_m == 100 + 99 * 1e-6 and decoded() == Counter(tiles.values())


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_fetch_reads_across_files_row_groups_and_chunks(
    spark, tmp_path, monkeypatch, arrow_can_open
):
    monkeypatch.setattr(payload_table, "CHUNK_BYTES", 500)
    monkeypatch.setattr(payload_table, "MIN_TASK_BYTES", 5000)
    monkeypatch.setattr(payload_table, "_is_open_to_arrow", lambda uri: arrow_can_open)
    table_dir = tmp_path / "a b%20é+" / "tile_payloads.parquet"
    table_dir.mkdir(parents=True)
    rows = [
        (f"h{n}", str(n).encode() * 20 if n % 7 else None, n, timestamp_at(n))
        for n in range(900)
    ]
    table = pa.table(list(zip(*rows)), schema=pa.schema(COLUMNS["tile_payloads"]))
    pq.write_table(table[:400], table_dir / "one.parquet", row_group_size=90)
    pq.write_table(
        table[400:800], table_dir / "two.parquet", use_deprecated_int96_timestamps=True
    )
    pq.write_table(table[800:].select([1, 0]), table_dir / "narrow.parquet")
    expected = rows[:800:3] + rows[:5] + [(*row[:2], None, None) for row in rows[890:]]
    expected += [("nowhere", None, None, None), (None, None, None, None)]
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": 4000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, small_batch_conf):
        handles = [row[0] for row in expected]
        fetched_df = fetch(spark, table_dir.parent, handles, "source_id", "stored_at")
        actual = collect_rows(fetched_df.select(table.column_names))
    assert Counter(actual) == Counter(expected)


def test_skips_row_groups_without_requested_rows(spark, tmp_path):
    write_catalog(tmp_path, tile_manifest=[(ROADS, 4, "tile", "b")])
    path = tmp_path / "tile_payloads.parquet" / "damaged.parquet"
    table = pa.table(
        {
            "payload_ref": ["a", "b"],
            "payload": [encode_tile_from_lengths(1.0), encode_tile_from_lengths(2.0)],
        }
    )
    pq.write_table(table, path, row_group_size=1, use_dictionary=False)
    # Deliberately corrupt the data page that holds the first payload.
    column_chunk = pq.read_metadata(path).row_group(0).column(1)
    data = bytearray(path.read_bytes())
    data[column_chunk.data_page_offset : column_chunk.data_page_offset + 12] = (
        b"\xff" * 12
    )
    path.write_bytes(data)
    assert_rows(exact_road_length(spark, str(tmp_path)).select("total_m"), [(2.0,)])
