import os
from pathlib import Path

import pytest

from tests.support.compare import settings
from tests.support.odd_catalog import write_edge_case_catalog
from tests.support.tables import PROTOBUF, ROADS, Tables, timestamp_at, write_catalog
from tests.support.wire import encode_tile_from_lengths
from tiletotals.session import build_session
from tiletotals.settings import BROADCAST_BYTES, EDGES_PER_TASK, HOT_KEY_ROWS
from tiletotals.sources.storage import RecordStore

# Low thresholds force large-scale query plans on a tiny catalog, in a time zone far from UTC.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: 0,
    HOT_KEY_ROWS.key: 3,
    EDGES_PER_TASK.key: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

# Tests run many code paths only a few times each, so the optimising JIT would only add overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedJobs": "300",
            "spark.ui.retainedStages": "2000",
            "spark.sql.ui.retainedExecutions": "100",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_map():
    """A road map of about a thousand tiles per version."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_map():
    """A road map of about ten thousand tiles per version."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_edge_case_catalog(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def four_tiles(tmp_path_factory):
    """A catalog with road totals of 1350.5, 1400.5 and 100 m in v3 to v5, and a bad tile in v6."""
    handles_by_version = {3: "ab", 4: "abcd", 5: "d cd", 6: "ax"}
    return write_catalog(
        tmp_path_factory.mktemp("four"),
        tile_manifest=[
            (ROADS, version, f"t{tile_number}", handle)
            for version, handles in handles_by_version.items()
            for tile_number, handle in enumerate(handles, start=1)
            if handle != " "
        ]
        + [("other", 4, "t1", "b")],
        tile_payloads=[
            ("a", encode_tile_from_lengths(100.0, 250.5)),
            ("b", encode_tile_from_lengths(1000.0)),
            ("c", b""),
            ("d", encode_tile_from_lengths(0.0, 0.25, 49.75)),
        ],
        catalog_layers=[(ROADS, "quadtree", PROTOBUF)],
        catalog_versions=[(version, timestamp_at(version)) for version in range(2, 7)],
    )


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def huge_odd(as_if_huge, odd):
    return odd


@pytest.fixture(params=["sample_map", "odd", "huge_odd", "empty"])
def tables(request):
    """Parametrize a test over the catalogs that every job must handle correctly."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def fetches(monkeypatch):
    """Return a function that patches a module to record the tile ids fetched in each call."""

    def install_spy(module):
        calls = []
        original_measure = module.measure_selected

        def measure_spy(tiles, *args, **kwargs):
            fetched_tiles = tiles.filter("payload_ref IS NOT NULL").collect()
            calls.append([tile.partition_id for tile in fetched_tiles])
            return original_measure(tiles, *args, **kwargs)

        monkeypatch.setattr(module, "measure_selected", measure_spy)
        return calls

    return install_spy


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Simulate a crash by failing a given commit once, after its data has been written."""

    def inject_failure(folder, commit_number):
        original_create = RecordStore.create
        pending_failure = [True]

        def failing_create(self, name, text):
            is_target = name == str(commit_number) and self.address().endswith(
                f"{folder}/commits"
            )
            if is_target and pending_failure:
                pending_failure.clear()
                raise InterruptedError("stopped before the commit")
            original_create(self, name, text)

        monkeypatch.setattr(RecordStore, "create", failing_create)

    return inject_failure


@pytest.fixture
def output(tmp_path):
    """An output path that does not exist yet."""
    return str(tmp_path / "output")
