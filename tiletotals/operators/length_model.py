"""Predict a tile's road length from its listing metadata.

Denser tiles have shorter roads, so total length scales roughly with the square root of data size.
The model stores the median ratio of the two for each group of similar tiles. Medians suit an
absolute error metric and are robust to outliers such as incorrect sizes or lengths in the wrong
unit. With 64 log2 size buckets and 10 latitude bands, a model has fewer than a thousand rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.nested import is_finite
from tiletotals.functions.quadtree import centre_latitude, is_well_formed

MODEL_SCHEMA = "tile_group string, metres_per_root_byte double"
LATITUDE_BAND_DEGREES = 10
MIN_GROUP_TILES = 8
MEDIAN_ACCURACY = 1000


def fit_length_model(tiles: DataFrame) -> DataFrame:
    """Fit a model on tiles with `partition_id`, `data_size` and `length_m`."""
    # Also use every tile as a training example for tiles with a null `data_size`.
    sizes = F.array_distinct(F.array("data_size", F.lit(None)))
    examples = tiles.withColumn("data_size", F.explode(sizes)).select(
        (F.col("length_m") / _sqrt_data_size()).alias("ratio"),
        F.posexplode(F.array(*_groups())).alias("depth", "tile_group"),
    )
    median = F.percentile_approx("ratio", 0.5, MEDIAN_ACCURACY).alias(
        "metres_per_root_byte"
    )
    return (
        examples.filter(is_finite(F.col("ratio")))
        .groupBy("depth", "tile_group")
        .agg(median, F.count("*").alias("n_tiles"))
        .filter(f"depth = 0 OR n_tiles >= {MIN_GROUP_TILES}")
        .select("tile_group", "metres_per_root_byte")
    )


def read_length_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model from Parquet."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def predict_lengths(tiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_m` using each tile's most specific group in the model, or 0 if none match."""
    scored, candidate_ratios = tiles, [F.lit(0.0)]
    for depth, group in enumerate(_groups()):
        join_key = f"group_{depth}"
        median_col = f"median_{depth}"
        scored = scored.withColumn(join_key, group)
        scored = scored.join(
            F.broadcast(model.toDF(join_key, median_col)), join_key, "left"
        )
        candidate_ratios.insert(0, F.col(median_col))
    predicted = F.greatest(
        F.coalesce(*candidate_ratios) * _sqrt_data_size(), F.lit(0.0)
    )
    return scored.select(*tiles.columns, predicted.alias("predicted_m"))


def _groups() -> list[Column]:
    """Return a tile's group keys, from least to most specific."""
    latitude = F.when(is_well_formed(), centre_latitude("partition_id"))
    features = [
        F.when(F.isnull("data_size"), "unsized").otherwise("sized"),
        F.floor(F.log2(F.greatest("data_size", F.lit(1)))),
        F.coalesce(F.floor(F.abs(latitude) / LATITUDE_BAND_DEGREES), F.lit(-1)),
    ]
    return [F.concat_ws("/", *features[:depth]) for depth in (1, 2, 3)]


def _sqrt_data_size() -> Column:
    return F.sqrt(F.greatest("data_size", F.lit(1)))
