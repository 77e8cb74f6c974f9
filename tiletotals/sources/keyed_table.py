"""A Parquet table that applies upserts and deletes in numbered steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiletotals.operators.joins import fits_broadcast
from tiletotals.sources.commits import Commit, CommitLog
from tiletotals.sources.literal import literal_table
from tiletotals.workspace import estimate_input_bytes

MAX_LIVE_COMMITS = 16
N_KEY_RANGES = 4096


class KeyedTable:
    """A merge-on-read table. Each step writes a delta, and reads return the latest row per key.

    At `MAX_LIVE_COMMITS`, the deltas are compacted into one commit. The whole table is rewritten
    only once they are at least as large as the base, so small changes never force a full rewrite.
    Files are clustered by a hash of the first key column, so lookups can skip most of them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: list[str]):
        self.spark = spark
        self.key = key
        self.columns = StructType.fromDDL(schema).names
        self.log = CommitLog(spark, root, sole_writer=True)
        self._stored_schema = f"{schema}, deleted boolean, step bigint, key_range int"

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self._stored(self.log.live()))

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match `lookup_df` on the first key column."""
        keys_df = lookup_df.select(self.key[0]).distinct()
        stored_df = self._stored(self.log.live())
        if not self.log.is_empty():
            [key_ranges] = (
                lookup_df.select(self._key_range())
                .agg(F.collect_set("key_range"))
                .first()
            )
            stored_df = stored_df.filter(
                f"key_range IN ({', '.join(map(str, key_ranges or [-1]))})"
            )
            keys_df = F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
        return self._current(stored_df.join(keys_df, self.key[0], "semi"))

    def merge(self, changes_df: DataFrame, step: int) -> None:
        """Apply changes, at most one per key, unless the table has already reached `step`.

        Each row is upserted, or deletes its key if the optional `deleted` column is true.
        """
        commits = self.log.live()
        if commits and commits[-1].number >= step:
            return
        df = self._stamped(changes_df, step)
        commits_to_compact = self._due_for_folding(commits)
        if commits_to_compact:
            df = self._newest(self._stored(commits_to_compact).unionByName(df))
        if commits_to_compact == commits:
            df = df.filter("NOT deleted")
        self._commit(df, step, commits_to_compact)

    def replace(self, df: DataFrame, step: int) -> None:
        """Overwrite the table with `df`, unless the table has already reached `step`."""
        if not self.log.has_reached(step):
            self._commit(self._stamped(df, step), step, self.log.live())

    def _current(self, stored_df: DataFrame) -> DataFrame:
        latest_df = self._newest(stored_df) if len(self.log.live()) > 1 else stored_df
        return latest_df.filter("NOT deleted").select(*self.columns)

    def _key_range(self) -> Column:
        return F.pmod(F.hash(self.key[0]), N_KEY_RANGES).alias("key_range")

    def _due_for_folding(self, commits: list[Commit]) -> list[Commit]:
        if len(commits) < MAX_LIVE_COMMITS:
            return []
        base, deltas = commits[:1], commits[1:]
        needs_full_compaction = estimate_input_bytes(
            self._stored(deltas)
        ) >= estimate_input_bytes(self._stored(base))
        return commits if needs_full_compaction else deltas

    def _commit(self, df: DataFrame, step: int, replacing: list[Commit]) -> None:
        clustered_df = df.hint("rebalance", "key_range").sortWithinPartitions(
            "key_range"
        )
        with self.log.writing(step, replacing) as data_dir:
            clustered_df.write.parquet(data_dir)

    def _stamped(self, df: DataFrame, step: int) -> DataFrame:
        deleted_col = (
            "deleted" if "deleted" in df.columns else F.lit(False).alias("deleted")
        )
        versioned_df = df.select(
            *self.columns, deleted_col, F.lit(step).alias("step"), self._key_range()
        )
        return versioned_df.to(StructType.fromDDL(self._stored_schema))

    def _stored(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return literal_table(self.spark, [], self._stored_schema)
        data_dirs = [commit.folder for commit in commits]
        return self.spark.read.schema(self._stored_schema).parquet(*data_dirs)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_struct = F.struct(*[name for name in df.columns if name not in self.key])
        latest_df = df.groupBy(*self.key).agg(
            F.max_by(value_struct, "step").alias("newest")
        )
        return latest_df.select(*self.key, "newest.*")
