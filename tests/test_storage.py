from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows
from tiletotals.sources import keyed_table
from tiletotals.sources.commits import CommitConflict, CommitLog
from tiletotals.sources.keyed_table import KeyedTable
from tiletotals.sources.literal import literal_table
from tiletotals.workspace import new_scratch_path, get_checkpoint_dir


def test_exactly_one_concurrent_writer_commits(spark, output):
    barrier = Barrier(6)

    def try_commit(commit_number):
        try:
            with CommitLog(spark, output).writing(commit_number) as commit_dir:
                barrier.wait()
        except CommitConflict:
            return None
        return commit_dir

    with ThreadPoolExecutor(barrier.parties) as pool:
        for commit_number in range(10):
            committed = list(
                filter(None, pool.map(try_commit, [commit_number] * barrier.parties))
            )
            assert committed == [CommitLog(spark, output).live()[-1].folder]


def test_replaced_commits_are_hidden(spark, output):
    log = CommitLog(spark, output)
    for commit_number, n_retained in [
        (-1, 0),
        (2, 1),
        (3, 2),
        (9, 1),
        (10, 1),
        (11, 2),
    ]:
        with log.writing(
            commit_number, replacing=log.live()[n_retained:], label=f"é{commit_number}"
        ):
            pass
    assert [commit.notes["label"] for commit in log.live()] == ["é-1", "é10", "é11"]
    with pytest.raises(CommitConflict), log.writing(5):
        pass


@pytest.mark.parametrize("n_untouched, live", [(0, [3, 4]), (2000, [0, 3, 4])])
def test_keyed_table_merge_replay_and_compaction(
    spark, output, monkeypatch, n_untouched, live
):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", 3)
    table, expected = KeyedTable(spark, output, "name string, value int", ["name"]), {}
    initial_batch = {"a": 1, "c": 1, None: 2, "x": None} | {
        str(n): n for n in range(n_untouched)
    }
    batches = [
        initial_batch,
        {"a": None, "b": 3, "c": None},
        {None: 4},
        {"b": None},
        {"a": 5},
    ]
    for batch_id, changes in enumerate(batches):
        rows = [(name, value, value is None) for name, value in changes.items()]
        changes_df = literal_table(
            spark, rows, "name string, value int, deleted boolean"
        ).coalesce(1)
        table.merge(changes_df, batch_id)
        table.merge(changes_df.selectExpr("name", "0 AS value"), batch_id)
        expected |= changes
        assert_rows(
            table.read(), [item for item in expected.items() if item[1] is not None]
        )
    keys_df = literal_table(spark, [("a",), ("a",), ("b",), ("y",)], "name string")
    assert_rows(table.look_up(keys_df), [("a", 5)])
    assert table.log.live() == CommitLog(spark, output).live()
    assert [commit.number for commit in table.log.live()] == live


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
