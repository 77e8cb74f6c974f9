"""Catalog maintenance jobs. Output is written to a new location; the input is never modified."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiletotals.functions.quadtree import TILE_LEVEL, cell_at, is_well_formed
from tiletotals.functions.totals import sum_or_zero
from tiletotals.operators.codec import PASSTHROUGH
from tiletotals.operators.joins import lookup_join
from tiletotals.operators.payloads import (
    count_tiles_by_ref,
    decode_error_reason,
    fetch_payloads,
    measure_handles,
    measure_tiles,
    payload_size,
)
from tiletotals.operators.spans import versions_to_spans, merge_spans, explode_spans
from tiletotals.settings import ROAD_LAYER, VERSION
from tiletotals.sources import schemas
from tiletotals.sources.catalog import Catalog, Layer
from tiletotals.sources.catalog_writer import QUARANTINE, write_snapshot, write_version
from tiletotals.sources.literal import literal_table
from tiletotals.sources.payload_files import write_payload_files
from tiletotals.sources.payload_table import PayloadTable
from tiletotals.workspace import new_scratch_path, checkpoint

# One run merges at most 4^4 tiles into one, which bounds the size of a merged payload.
MAX_RETILE_LEVELS = 4

MIN_VERSION = -(2**63)


def layer_inventory(spark: SparkSession, catalog: str) -> DataFrame:
    """Compute counts and sizes per layer and version using only the manifest.

    `n_payloads` counts the payloads a full run would fetch, and `n_new_payloads` those that no
    earlier version of the layer references. `declared_bytes` excludes the `n_unsized` tiles that
    have no declared size.
    """
    spans = versions_to_spans(Catalog(spark, catalog).manifest(), "layer", "data_size")
    tile_stats = (
        explode_spans(spans)
        .groupBy("layer", "version")
        .agg(
            F.count("*").alias("n_tiles"),
            F.count_if(F.isnull("data_size")).alias("n_unsized"),
            sum_or_zero("data_size").alias("declared_bytes"),
        )
    )
    payload_key = ["layer", "payload_ref"]
    first_seen_version = F.min("first_version").over(Window.partitionBy(*payload_key))
    payload_stats = (
        explode_spans(
            merge_spans(spans, *payload_key).withColumn("debut", first_seen_version)
        )
        .groupBy("layer", "version")
        .agg(
            F.count("*").alias("n_payloads"),
            F.count_if(F.col("version") == F.col("debut")).alias("n_new_payloads"),
        )
    )
    return tile_stats.join(payload_stats, ["layer", "version"]).select(
        "layer",
        "version",
        "n_tiles",
        "n_payloads",
        "n_new_payloads",
        "n_unsized",
        "declared_bytes",
    )


def ingest_manifest(
    spark: SparkSession, catalog: str, output: str | None = None
) -> DataFrame:
    """Validate and deduplicate the raw manifest, and write it partitioned by layer and version.

    Tiles with an 'unknown_layer', 'uncommitted_version' or 'bad_partition_id' are quarantined.
    A rerun replaces the previous output. Returns the number of tiles written and duplicate rows
    dropped per layer, version and outcome.
    """
    source = Catalog(spark, catalog)
    layer = F.col("layer")
    quadtree_layers = [
        spec.name for spec in source.layers if spec.partitioning == schemas.QUADTREE
    ]
    outcome = (
        F.when(~layer.isin([spec.name for spec in source.layers]), "unknown_layer")
        .when(~F.col("version").isin(source.committed_versions), "uncommitted_version")
        .when(layer.isin(quadtree_layers) & ~is_well_formed(), "bad_partition_id")
        .otherwise("accepted")
    )
    raw = source.manifest()
    tiles = raw.groupBy(*raw.columns).agg((F.count("*") - 1).alias("n_repeats"))
    tiles = tiles.withColumn("outcome", outcome)
    snapshot_dir = write_snapshot(
        source,
        output or new_scratch_path(spark, "clean-catalog"),
        manifest=tiles.filter("outcome = 'accepted'"),
        quarantine=tiles.filter("outcome <> 'accepted'"),
        stored_by=("layer", "version"),
    )
    accepted, rejected = (
        spark.read.schema(tiles.schema).parquet(schemas.table_path(snapshot_dir, table))
        for table in (schemas.MANIFEST, QUARANTINE)
    )
    return (
        accepted.unionByName(rejected)
        .groupBy("layer", "version", "outcome")
        .agg(F.count("*").alias("n_tiles"), F.sum("n_repeats").alias("n_repeats"))
    )


def expire_old_versions(
    spark: SparkSession, catalog: str, output: str | None = None, keep: int = 3
) -> DataFrame:
    """Write a catalog retaining the latest `keep` committed versions and newer uncommitted ones.

    Returns the payloads that are no longer referenced, with their size and the `last_version`
    that referenced them.
    """
    if keep < 1:
        raise ValueError(f"at least one version must be kept, not {keep}")
    source = Catalog(spark, catalog)
    committed = source.committed_versions
    cutoff = committed[-keep] if len(committed) >= keep else MIN_VERSION
    manifest = source.manifest()
    payloads = source.payloads()
    last_versions = manifest.groupBy("payload_ref").agg(
        F.max("version").alias("last_version")
    )
    sizes = payloads.rows().select("payload_ref", payload_size())
    is_expired = F.isnull("last_version") | (F.col("last_version") < cutoff)
    expired = checkpoint(
        sizes.join(last_versions, "payload_ref", "left").filter(is_expired)
    )
    write_snapshot(
        source,
        output or new_scratch_path(spark, "compacted-catalog"),
        manifest=manifest.filter(F.col("version") >= cutoff).distinct(),
        payloads=_exclude_payloads(payloads, expired),
        from_version=cutoff,
    )
    return expired


def merge_identical_payloads(
    spark: SparkSession, catalog: str, output: str | None = None
) -> DataFrame:
    """Write a catalog with payloads deduplicated by content, keeping the smallest ref of each.

    Payloads are grouped by SHA-256 digest to avoid shuffling their bytes. Returns each replaced
    ref with its `kept_ref`, `n_bytes` and the `n_tiles` that referenced it.
    """
    source = Catalog(spark, catalog)
    payloads = source.payloads()
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    non_null_payloads = payloads.rows().filter("payload IS NOT NULL")
    digests = checkpoint(
        non_null_payloads.select("payload_ref", digest, payload_size())
    )
    groups = digests.groupBy("digest").agg(
        F.min("payload_ref").alias("kept_ref"), F.count("*").alias("n_copies")
    )
    duplicate_groups = checkpoint(groups.filter("n_copies > 1"))
    members = lookup_join(digests, duplicate_groups, ["digest"], ["payload_ref"])
    ref_map = members.filter("payload_ref <> kept_ref").select(
        "payload_ref", "kept_ref", "n_bytes"
    )
    ref_map = checkpoint(ref_map)

    tiles = source.manifest().distinct()
    joined = lookup_join(
        tiles, ref_map, ["payload_ref"], ["version", "partition_id"], "left"
    )
    remapped = joined.withColumn("payload_ref", F.coalesce("kept_ref", "payload_ref"))
    write_snapshot(
        source,
        output or new_scratch_path(spark, "merged-catalog"),
        manifest=remapped.select(tiles.columns),
        payloads=_exclude_payloads(payloads, ref_map),
    )
    ref_counts = count_tiles_by_ref(source.tiles())
    return ref_map.join(ref_counts, "payload_ref", "left").fillna(0, ["n_tiles"])


def retile_layer(
    spark: SparkSession,
    catalog: str,
    output: str | None = None,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    level: int = 12,
) -> DataFrame:
    """Compact a layer's tiles into coarser cells at `level`, so readers need fewer fetches.

    Tiles that are missing, corrupt or have a malformed id are quarantined. Returns each new tile,
    read back from the output, with its `n_source_tiles`, `n_segments` and `length_m`.
    """
    if not TILE_LEVEL - MAX_RETILE_LEVELS <= level <= TILE_LEVEL:
        raise ValueError(
            f"level must be from {TILE_LEVEL - MAX_RETILE_LEVELS} to {TILE_LEVEL}"
        )
    source = Catalog(spark, catalog)
    output = output or new_scratch_path(spark, "retiled-catalog")
    reason = F.coalesce(
        decode_error_reason(), F.when(~is_well_formed(), "bad_partition_id")
    ).alias("reason")
    measured = measure_tiles(source.tiles(layer, version), source.payloads(), "n_bytes")
    checked = checkpoint(measured.select("partition_id", "payload_ref", reason))
    valid_tiles = checked.filter("reason IS NULL").select(
        cell_at(level).alias("partition_id"),
        F.col("partition_id").alias("part"),
        "payload_ref",
    )

    # Concatenated Protobuf messages parse as one message with their repeated fields appended.
    concat_bytes = F.expr("listagg(payload) WITHIN GROUP (ORDER BY part) AS payload")
    merged = (
        fetch_payloads(valid_tiles, source.payloads())
        .groupBy("partition_id")
        .agg(concat_bytes)
    )
    new_layer = Layer(f"{layer}-level-{level}", schemas.QUADTREE, schemas.PROTOBUF)
    write_version(
        merged,
        output,
        new_layer,
        version,
        quarantine=checked.filter("reason IS NOT NULL"),
    )

    target = Catalog(spark, output)
    new_tiles = target.manifest(new_layer.name, version).select(
        "partition_id", "payload_ref"
    )
    source_counts = valid_tiles.groupBy("partition_id").agg(
        F.count("*").alias("n_source_tiles")
    )
    return (
        measure_handles(new_tiles, target.payloads())
        .join(source_counts, "partition_id")
        .select("partition_id", "n_source_tiles", "n_segments", "length_m")
    )


def export_payload_files(spark: SparkSession, catalog: str, store: str) -> DataFrame:
    """Export the payload table as one file per payload, which makes samples cheaper to read.

    Returns one row with the number of files written.
    """
    n_files = write_payload_files(Catalog(spark, catalog).payloads().rows(), store)
    return literal_table(spark, [(n_files,)], "n_files bigint")


def _exclude_payloads(payloads: PayloadTable, excluded: DataFrame) -> DataFrame:
    """Return the payload rows whose ref is not in `excluded`. The anti join shuffles only refs."""
    stored = payloads.rows()
    retained = stored.select("payload_ref").join(excluded, "payload_ref", "left_anti")
    return payloads.attach(retained, PASSTHROUGH, "source_id", "stored_at").select(
        stored.columns
    )
