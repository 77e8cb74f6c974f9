"""Incremental totals that persist per-tile sums, so later runs fetch only unprocessed tiles."""

import math
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.totals import strict_sum
from tiletotals.operators.changes import filter_changed
from tiletotals.operators.payloads import add_storage_position, measure_selected
from tiletotals.settings import ROAD_LAYER, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.commits import Commit, CommitLog, open_state_store
from tiletotals.sources.keyed_table import KeyedTable
from tiletotals.sources.literal import literal_table
from tiletotals.workspace import new_scratch_path, checkpoint

CHECKPOINT_SCHEMA = "partition_id string, length_m double, attempt int"
TILE_LENGTHS_SCHEMA = (
    "partition_id string, payload_ref string, length_m double, since_version bigint"
)


def resume_exact_total(
    spark: SparkSession,
    catalog: str,
    store: str | None = None,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
) -> DataFrame:
    """Compute a layer's total in two attempts: stop halfway, then resume from `store`.

    Returns one row per tile with its `length_m`, the `attempt` that saved it, and the layer's
    `total_m`, which is null if any tile is bad.
    """
    store = store or new_scratch_path(spark, "tile-sums")
    save_tile_sums(spark, catalog, store, layer, version, n_slices=2, stop_after=1)
    sums = save_tile_sums(spark, catalog, store, layer, version, n_slices=1)
    return sums.withColumn("total_m", sums.agg(strict_sum("length_m")).scalar())


def save_tile_sums(
    spark: SparkSession,
    catalog: str,
    store: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    n_slices: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Run one attempt at an exact total: sum the tiles not yet in `store`, committing each slice.

    If the run crashes or stops after `stop_after` slices, at most the slice in progress is lost.
    Returns all sums committed so far.
    """
    if n_slices < 1:
        raise ValueError(f"n_slices must be at least 1, not {n_slices}")
    open_state_store(spark, store, "tile-sums", catalog, layer=layer, version=version)
    source = Catalog(spark, catalog)
    log = CommitLog(spark, store)
    commits = log.live()
    attempt = commits[-1].notes["attempt"] + 1 if commits else 1

    remaining = source.tiles(layer, version).join(
        _read_checkpoints(spark, commits), "partition_id", "left_anti"
    )
    payloads = source.payloads()
    slices = _split_by_storage_position(
        checkpoint(add_storage_position(remaining, payloads)), n_slices
    )
    for commit_number, tiles in enumerate(
        islice(slices, stop_after), start=len(commits)
    ):
        sums = measure_selected(tiles, payloads).withColumn("attempt", F.lit(attempt))
        with log.writing(commit_number, attempt=attempt) as commit_dir:
            sums.select("partition_id", "length_m", "attempt").write.parquet(commit_dir)
    return _read_checkpoints(spark, log.live())


def merge_tile_lengths(
    spark: SparkSession,
    catalog: str,
    store: str | None = None,
    layer: str = ROAD_LAYER,
    versions: Sequence[int] = (4, 5, 6),
) -> DataFrame:
    """Merge each of `versions` into a stored table of tile lengths, fetching only changed tiles.

    The table tracks the last merged version and skips versions up to it, so reruns and restarts
    are idempotent. Returns the table; `since_version` is the version that last wrote each row.
    """
    source = Catalog(spark, catalog)
    store = open_state_store(spark, store, "tile-lengths", catalog, layer=layer)
    table = KeyedTable(spark, store, TILE_LENGTHS_SCHEMA, ["partition_id"])
    for version in sorted(versions):
        if table.log.has_reached(version):
            continue
        tiles = source.tiles(layer, version)
        changed_tiles = (
            tiles if table.log.is_empty() else _diff_tiles(table.read(), tiles)
        )
        changes = measure_selected(changed_tiles, source.payloads())
        table.merge(changes.withColumn("since_version", F.lit(version)), version)
    return table.read()


def _split_by_storage_position(tiles: DataFrame, n_slices: int) -> Iterator[DataFrame]:
    """Yield roughly equal-sized slices by `place` range, or nothing if there are no tiles."""
    probabilities = [index / n_slices for index in range(1, n_slices + 1)]
    upper_bounds = sorted(set(tiles.approxQuantile("place", probabilities, 0.001)))
    for low, high in pairwise(
        [-math.inf, *upper_bounds[:-1], math.inf] if upper_bounds else []
    ):
        yield tiles.filter((F.col("place") > low) & (F.col("place") <= high))


def _read_checkpoints(spark: SparkSession, commits: list[Commit]) -> DataFrame:
    if not commits:
        return literal_table(spark, [], CHECKPOINT_SCHEMA)
    return spark.read.schema(CHECKPOINT_SCHEMA).parquet(
        *[commit.folder for commit in commits]
    )


def _diff_tiles(stored: DataFrame, tiles: DataFrame) -> DataFrame:
    old = stored.selectExpr("partition_id", "payload_ref AS old_ref")
    new = tiles.selectExpr("partition_id", "payload_ref AS new_ref")
    changed = filter_changed(old.join(new, "partition_id", "full"))
    return changed.selectExpr(
        "partition_id", "new_ref AS payload_ref", "new_ref IS NULL AS deleted"
    )
