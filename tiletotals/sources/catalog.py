"""Reader for versioned tile catalogs."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tiletotals.sources import schemas
from tiletotals.sources.commits import Commit, CommitLog
from tiletotals.sources.payload_files import PayloadFiles
from tiletotals.sources.payload_table import PayloadTable
from tiletotals.sources.storage import RecordStore

# Layer and version metadata is used to build query predicates, so it must stay small.
MAX_METADATA_ROWS = 100_000


@dataclass(frozen=True)
class Layer:
    """Metadata for a catalog layer."""

    name: str
    partitioning: str
    content_type: str


def read_table(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Read one of the tables defined in `schemas` with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[table_name]).parquet(
        schemas.table_path(directory, table_name)
    )


def read_update_lengths(spark: SparkSession, directory: str) -> DataFrame:
    """Read the update feed with each segment pruned to its `length` field."""
    path = schemas.table_path(directory, schemas.UPDATES)
    return spark.read.schema(schemas.UPDATE_LENGTHS_SCHEMA).parquet(path)


class Catalog:
    """A manifest of every tile in every version, and the payloads that it references.

    `root` contains either plain Parquet tables or commits from `catalog_writer`. Both are read
    through the same API, so one job's output catalog can be the next job's input. If `store` is
    set, payloads are read from the files in that directory.
    """

    def __init__(self, spark: SparkSession, root: str, store: str | None = None):
        self.spark = spark
        self.store = store
        self.root = str(root).rstrip("/")

    @cached_property
    def commits(self) -> list[Commit]:
        """The commits visible to this reader, cached on first access. Empty for plain tables."""
        return CommitLog(self.spark, self.root).live()

    def manifest(
        self, layer: str | None = None, version: int | None = None
    ) -> DataFrame:
        """Return manifest rows, including duplicates, optionally filtered by layer and version."""
        directories = [commit.folder for commit in self.commits] or [self.root]
        manifest_dfs = [
            read_table(self.spark, directory, schemas.MANIFEST)
            for directory in directories
        ]
        manifest_df = reduce(DataFrame.unionByName, manifest_dfs)
        if layer is not None:
            manifest_df = manifest_df.filter(F.col("layer") == layer)
        if version is not None:
            manifest_df = manifest_df.filter(F.col("version") == version)
        return manifest_df

    def tiles(
        self, layer: str | None = None, version: int | None = None, *extra_cols: str
    ) -> DataFrame:
        """Return deduplicated tiles: `partition_id`, `payload_ref` and the manifest's `extra_cols`.

        `layer` and `version` are also included as columns unless they are used as filters.
        """
        unfiltered_cols = [
            name
            for name, value in [("layer", layer), ("version", version)]
            if value is None
        ]
        tiles_df = self.manifest(layer, version).select(
            *unfiltered_cols, "partition_id", "payload_ref", *extra_cols
        )
        return tiles_df.distinct()

    def geometry_tiles(self, version: int | None = None) -> DataFrame:
        """Return `tiles` for all layers that contain encoded segments."""
        return self.tiles(None, version).filter(
            F.col("layer").isin(self.geometry_layers)
        )

    def payloads(self) -> PayloadTable | PayloadFiles:
        """Return the file store if set, else the payload tables of this and referenced catalogs."""
        if self.store:
            return PayloadFiles(self.spark, self.store)
        return PayloadTable(self.spark, self._payload_folders())

    @property
    def address(self) -> str:
        """The catalog's fully qualified path, which outputs record as their source."""
        return RecordStore(self.spark, self.root).address()

    def has(self, table_name: str) -> bool:
        """Return whether the layer or version table exists. Always true if there are commits."""
        return bool(
            self.commits
            or RecordStore(self.spark, self.root).names(f"{table_name}.parquet")
        )

    @cached_property
    def layers(self) -> list[Layer]:
        """The declared layers."""
        if not self.commits:
            rows = _collect_metadata(read_table(self.spark, self.root, schemas.LAYERS))
            return [Layer(*row) for row in rows]
        committed_layers = [
            Layer(**layer)
            for commit in self.commits
            for layer in commit.notes["layers"]
        ]
        return list({layer.name: layer for layer in committed_layers}.values())

    @property
    def geometry_layers(self) -> list[str]:
        """The names of the layers whose payloads are encoded segments."""
        return [
            layer.name
            for layer in self.layers
            if layer.content_type == schemas.PROTOBUF
        ]

    @cached_property
    def versions(self) -> dict[int, int | None]:
        """The commit time of each version in epoch microseconds, or None if uncommitted."""
        if not self.commits:
            versions_df = read_table(self.spark, self.root, schemas.VERSIONS)
            return dict(
                _collect_metadata(
                    versions_df.select("version", F.unix_micros("committed_at"))
                )
            )
        commit_times: dict[int, int | None] = {}
        for commit in self.commits:
            commit_times.update(
                commit.notes.get("versions", {commit.number: commit.committed_micros})
            )
        return commit_times

    @property
    def committed_versions(self) -> list[int]:
        """The committed versions in ascending order."""
        return sorted(
            version
            for version, commit_time in self.versions.items()
            if commit_time is not None
        )

    def newest_tiles(self, layer: str, *extra_cols: str) -> DataFrame:
        """Return `tiles` at the latest committed version, or no rows if nothing is committed."""
        if not self.committed_versions:
            return self.tiles(layer, 0, *extra_cols).filter(F.lit(False))
        return self.tiles(layer, self.committed_versions[-1], *extra_cols)

    def _payload_folders(self) -> list[str]:
        directories = {
            commit.folder for commit in self.commits if commit.notes["has_payloads"]
        }
        for external_root in {
            commit.notes["borrows_from"] for commit in self.commits
        } - {None}:
            directories.update(Catalog(self.spark, external_root)._payload_folders())
        return sorted(directories) or [self.root]


def _collect_metadata(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_METADATA_ROWS + 1)
    if len(rows) > MAX_METADATA_ROWS:
        raise ValueError(
            f"a catalog may declare at most {MAX_METADATA_ROWS} layers or versions"
        )
    return rows
