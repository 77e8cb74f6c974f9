"""Writers for catalogs that `Catalog` can read."""

import math
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.sources import schemas
from tiletotals.sources.catalog import Catalog, Layer
from tiletotals.sources.commits import CommitLog
from tiletotals.sources.storage import RecordStore

QUARANTINE = "quarantine"


def write_version(
    new_tiles_df: DataFrame,
    output: str,
    layer: Layer,
    version: int,
    kept: tuple[Catalog, DataFrame] | None = None,
    quarantine: DataFrame | None = None,
    **notes: Any,
) -> None:
    """Commit one version of a layer, or raise `CommitConflict` if the output is at or past it.

    `new_tiles_df` has `partition_id`, `payload` and optionally `source_id`; it is evaluated once.
    `kept` is a source catalog and its manifest rows to carry over unchanged. Their payloads are
    referenced rather than copied, so that catalog must not be moved or deleted. `notes` are saved
    as commit metadata.
    """
    spark = new_tiles_df.sparkSession
    notes |= {
        "layers": [asdict(layer)],
        "has_payloads": True,
        "borrows_from": _external_payload_root(kept[0], output) if kept else None,
    }
    with _open_commit_log(spark, output).writing(version, **notes) as data_dir:
        manifest_df = _write_payloads(new_tiles_df, data_dir)
        if kept:
            manifest_df = manifest_df.unionByName(kept[1])
        manifest_df.select(
            F.lit(layer.name).alias("layer"),
            F.lit(version).cast("bigint").alias("version"),
            "*",
            F.current_timestamp().alias("listed_at"),
        ).write.parquet(schemas.table_path(data_dir, schemas.MANIFEST))
        if quarantine is not None:
            quarantine.write.parquet(schemas.table_path(data_dir, QUARANTINE))


def write_snapshot(
    source: Catalog,
    output: str,
    manifest: DataFrame,
    payloads: DataFrame | None = None,
    quarantine: DataFrame | None = None,
    stored_by: tuple[str, ...] = ("version",),
    from_version: float = -math.inf,
) -> str:
    """Commit a full catalog snapshot that replaces the current contents of `output`.

    The snapshot has the layers of `source` and its versions from `from_version` on. It references
    the source payloads unless `payloads` is given. Returns the directory of the written tables.
    """
    commit_log = _open_commit_log(source.spark, output)
    external_root = _external_payload_root(source, output) if payloads is None else None
    if payloads is None and external_root is None:
        raise ValueError(
            f"{output} cannot borrow payloads from the commits that it replaces"
        )
    layers = source.layers if source.has(schemas.LAYERS) else []
    versions = source.versions if source.has(schemas.VERSIONS) else {}
    metadata = {
        "layers": [asdict(layer) for layer in layers],
        "versions": [item for item in versions.items() if item[0] >= from_version],
        "has_payloads": payloads is not None,
        "borrows_from": external_root,
    }
    with commit_log.writing(
        commit_log.next_number(), replacing=commit_log.live(), **metadata
    ) as data_dir:
        # Range partitioning gives even tasks, few files per directory and file skipping by layer.
        sort_cols = ["version", "layer", "partition_id"]
        sorted_df = manifest.repartitionByRange(*sort_cols).sortWithinPartitions(
            *stored_by, *sort_cols
        )
        sorted_df.write.partitionBy(*stored_by).parquet(
            schemas.table_path(data_dir, schemas.MANIFEST)
        )
        for table_name, df in [(schemas.PAYLOADS, payloads), (QUARANTINE, quarantine)]:
            if df is not None:
                df.write.parquet(schemas.table_path(data_dir, table_name))
    return data_dir


def read_quarantine(catalog: Catalog) -> DataFrame:
    """Read the tiles quarantined by the catalog's latest commit."""
    return catalog.spark.read.parquet(
        schemas.table_path(catalog.commits[-1].folder, QUARANTINE)
    )


def _open_commit_log(spark: SparkSession, output: str) -> CommitLog:
    if RecordStore(spark, output).names(f"{schemas.MANIFEST}.*"):
        raise ValueError(
            f"{output} holds plain tables, which a commit would hide from readers"
        )
    return CommitLog(spark, output)


def _write_payloads(tiles_df: DataFrame, data_dir: str) -> DataFrame:
    """Write the payloads and return their manifest columns without rereading the payload bytes."""
    source_id: Column = (
        F.col("source_id") if "source_id" in tiles_df.columns else F.lit(None)
    )
    unique_prefix = data_dir.rsplit("/", 1)[-1]
    payloads_df = tiles_df.select(
        F.concat_ws("-", F.lit(unique_prefix), "partition_id").alias("payload_ref"),
        "payload",
        source_id.cast("bigint").alias("source_id"),
        F.current_timestamp().alias("stored_at"),
        "partition_id",
        F.octet_length("payload").cast("bigint").alias("data_size"),
        F.crc32("payload").alias("crc"),
    )
    path = schemas.table_path(data_dir, schemas.PAYLOADS)
    payloads_df.write.parquet(path)
    written_df = tiles_df.sparkSession.read.schema(payloads_df.schema).parquet(path)
    return written_df.select("partition_id", "payload_ref", "data_size", "crc")


def _external_payload_root(catalog: Catalog, output: str) -> str | None:
    """Return the catalog path to reference payloads from, or None if it is the output itself."""
    return (
        None
        if catalog.address == RecordStore(catalog.spark, output).address()
        else catalog.address
    )
