"""Change detection between two manifest versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiletotals.functions.totals import strict_sum
from tiletotals.operators.payloads import Payloads, measure_selected


def pair_versions(
    manifest_df: DataFrame, old: int, new: int, *key_cols: str
) -> DataFrame:
    """Return `old_ref` and `new_ref` per key, null if absent. Deduplicates in the same shuffle."""

    def get_ref(version: int) -> Column:
        return F.max(F.when(F.col("version") == version, F.col("payload_ref")))

    versions_df = manifest_df.filter(F.col("version").isin(old, new))
    return versions_df.groupBy(*key_cols).agg(
        get_ref(old).alias("old_ref"), get_ref(new).alias("new_ref")
    )


def filter_changed(pairs_df: DataFrame) -> DataFrame:
    """Keep the pairs whose payload reference was added, removed or changed."""
    return pairs_df.filter("old_ref IS DISTINCT FROM new_ref")


def unpivot_sides(pairs_df: DataFrame) -> DataFrame:
    """Unpivot each pair into one row per non-null reference, with `is_new` and `payload_ref`."""
    key_cols = pairs_df.drop("old_ref", "new_ref").columns
    sides = F.expr("stack(2, false, old_ref, true, new_ref)").alias(
        "is_new", "payload_ref"
    )
    return pairs_df.select(*key_cols, sides).filter("payload_ref IS NOT NULL")


def measure_pairs(pairs_df: DataFrame, payloads: Payloads) -> DataFrame:
    """Replace the references with lengths `old_m` and `new_m`: 0 if absent, null if unreadable."""
    key_cols = pairs_df.drop("old_ref", "new_ref").columns
    is_new = F.col("is_new")
    length = F.col("length_m")
    return (
        measure_selected(unpivot_sides(pairs_df), payloads)
        .groupBy(*key_cols)
        .agg(
            strict_sum(F.when(is_new, 0.0).otherwise(length)).alias("old_m"),
            strict_sum(F.when(is_new, length).otherwise(0.0)).alias("new_m"),
        )
    )
