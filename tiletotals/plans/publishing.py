"""Publishing road lengths to an output catalog."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.totals import run_status
from tiletotals.operators.codec import ROAD_TILE_FORMAT, TileFormat
from tiletotals.operators.spans import measure_spans, explode_spans
from tiletotals.operators.totals import aggregate_tiles
from tiletotals.plans.road_length import exact_road_length
from tiletotals.settings import EMPTY_CATALOG, ROAD_LAYER, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.commits import CommitConflict, StoreMismatch
from tiletotals.sources.literal import literal_table
from tiletotals.sources.published import (
    check_base_version,
    publish_total,
    read_published,
)
from tiletotals.workspace import new_scratch_path


def publish_road_length_km(
    spark: SparkSession,
    catalog: str,
    output: str | None = None,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    base_version: int = EMPTY_CATALOG,
    tile_format: TileFormat = ROAD_TILE_FORMAT,
    store: str | None = None,
) -> DataFrame:
    """Publish the exact road length, in kilometres, as a new version with a single text partition.

    Returns that version as read from the output catalog, or no rows if the total failed and
    nothing was published. Raises `CommitConflict` if the output is not at `base_version`.
    """
    output = output or new_scratch_path(spark, "published")
    _, published = total_and_publish(
        spark, catalog, output, layer, version, base_version, tile_format, store
    )
    return published


def total_and_publish(
    spark: SparkSession,
    catalog: str,
    output: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    base_version: int = EMPTY_CATALOG,
    tile_format: TileFormat = ROAD_TILE_FORMAT,
    store: str | None = None,
) -> tuple[Row, DataFrame]:
    """Publish as in `publish_road_length_km`, and also return the `exact_road_length` row."""
    check_base_version(spark, output, base_version)
    total = exact_road_length(
        spark, catalog, layer, version, tile_format, store
    ).first()
    if total.status == "ok":
        metadata = {
            "input": [Catalog(spark, catalog).address, layer],
            "input_version": version,
        }
        publish_total(spark, total.total_m, output, base_version, **metadata)
    return total, read_published(spark, output).filter(
        F.col("version") == base_version + 1
    )


def backfill_published_totals(
    spark: SparkSession,
    catalog: str,
    output: str | None = None,
    layer: str = ROAD_LAYER,
) -> DataFrame:
    """Publish each committed version's road length as a separate output version, oldest first.

    Each commit records its input version, so a restart publishes only the missing versions.
    Returns one row per committed version with its `status` ('published', 'empty' or 'bad_tile'),
    and the `output_version` and `value` read back from the output.

    Raises `StoreMismatch` if the output contains totals for another catalog or layer. Output
    versions always follow input order: a version that becomes complete only after a later one was
    published is skipped, and `CommitConflict` is raised once all other versions are processed.
    """
    source = Catalog(spark, catalog)
    output = output or new_scratch_path(spark, "published")
    commits = Catalog(spark, output).commits
    input_id = [source.address, layer]
    if any(commit.notes.get("input") != input_id for commit in commits):
        raise StoreMismatch(f"{output} holds totals of another catalog or layer")
    published = {commit.notes["input_version"]: commit.number for commit in commits}
    latest_output_version = commits[-1].number if commits else EMPTY_CATALOG

    statuses = dict.fromkeys(published, "published")
    late = []
    unpublished = [
        version for version in source.committed_versions if version not in published
    ]
    for version, status, total_m in sorted(
        _version_totals(source, layer, unpublished).collect()
    ):
        statuses[version] = status
        if status == "published" and version < max(published, default=version):
            late.append(version)
        elif status == "published":
            metadata = {"input": input_id, "input_version": version}
            latest_output_version = publish_total(
                spark, total_m, output, latest_output_version, **metadata
            )
            published[version] = latest_output_version
    if late:
        raise CommitConflict(
            f"input versions {late} cannot follow {max(published)} in {output}; use a new output"
        )

    outcomes = literal_table(
        spark,
        [
            (v, statuses.get(v, "empty"), published.get(v))
            for v in source.committed_versions
        ],
        "version bigint, status string, output_version bigint",
    )
    values = read_published(spark, output).selectExpr(
        "version AS output_version", "value"
    )
    return outcomes.join(values, "output_version", "left").select(
        *outcomes.columns, "value"
    )


def _version_totals(source: Catalog, layer: str, versions: list[int]) -> DataFrame:
    """Return the total and status of each non-empty version, decoding each payload only once."""
    manifest = source.manifest(layer).filter(F.col("version").isin(versions))
    tiles = explode_spans(measure_spans(manifest, source.payloads()))
    status = run_status(F.col("n_tiles"), F.col("n_bad"), "published")
    return aggregate_tiles(tiles, by=["version"]).select(
        "version", status, "readable_m"
    )
