"""Models trained on measured tiles. These jobs skip missing and corrupt tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.operators.kmeans import fit_centres, nearest_centre
from tiletotals.operators.length_model import (
    fit_length_model,
    predict_lengths,
    read_length_model,
)
from tiletotals.operators.payloads import measure_tiles, readable
from tiletotals.operators.spans import versions_to_spans, explode_spans
from tiletotals.settings import ROAD_LAYER, SEED, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.workspace import new_scratch_path, checkpoint


def predict_tile_lengths(
    spark: SparkSession,
    catalog: str,
    model: str | None = None,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    held_out_suffix: str = "3",
) -> DataFrame:
    """Train and save a model that predicts road length from manifest rows, and score a holdout set.

    Tiles whose id ends in `held_out_suffix` are excluded from training. Returns those tiles with
    their `actual_m` and `predicted_m`.
    """
    source = Catalog(spark, catalog)
    model = model or new_scratch_path(spark, "length-model")
    measured = readable(
        measure_tiles(source.tiles(layer, version, "data_size"), source.payloads())
    )
    tiles = checkpoint(measured.select("partition_id", "data_size", "length_m"))
    is_holdout = F.col("partition_id").endswith(held_out_suffix)
    fit_length_model(tiles.filter(~is_holdout)).write.parquet(model)
    scored = predict_lengths(tiles.filter(is_holdout), read_length_model(spark, model))
    return scored.selectExpr("partition_id", "length_m AS actual_m", "predicted_m")


def predict_version_totals(
    spark: SparkSession,
    catalog: str,
    saved_model: str | None = None,
    layer: str = ROAD_LAYER,
) -> DataFrame:
    """Predict each version's total road length from its manifest, without fetching its payloads.

    Uses a model saved by `predict_tile_lengths` if given, otherwise trains one on the oldest
    version. The predictions are a sanity check for a release and have no error bound.
    """
    source = Catalog(spark, catalog)
    if saved_model:
        model = read_length_model(spark, saved_model)
    else:
        min_version = source.manifest(layer).agg(F.min("version")).first()[0] or 0
        train_set = measure_tiles(
            source.tiles(layer, min_version, "data_size"), source.payloads()
        )
        model = checkpoint(fit_length_model(readable(train_set)))
    spans = predict_lengths(
        versions_to_spans(source.manifest(layer), "data_size"), model
    )
    return (
        explode_spans(spans)
        .groupBy("version")
        .agg(F.count("*").alias("n_tiles"), F.sum("predicted_m").alias("predicted_m"))
    )


def cluster_tiles(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    n_strata: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Cluster tiles into strata (empty to urban) using k-means on segment count and road length.

    Both features are log-transformed. `stratum` is numbered from 0 by ascending mean length.
    """
    source = Catalog(spark, catalog)
    measured = readable(measure_tiles(source.tiles(layer, version), source.payloads()))
    columns = ["partition_id", "n_segments", "length_m"]
    feature_exprs = ["ln(1 + n_segments) AS x", "ln(1 + greatest(length_m, 0)) AS y"]
    points = checkpoint(measured.selectExpr(*columns, *feature_exprs))
    centres = fit_centres(points, n_strata, seed)
    if not centres:
        return points.select(*columns, F.lit(0).alias("stratum"))
    cluster_id = nearest_centre(centres)
    means = (
        points.groupBy(cluster_id).agg(F.avg("length_m"), F.avg("n_segments")).collect()
    )
    sorted_cluster_ids = [index for index, *_ in sorted(means, key=lambda row: row[1:])]
    stratum = F.array_position(F.lit(sorted_cluster_ids), cluster_id).cast("int") - 1
    return points.select(*columns, stratum.alias("stratum"))
