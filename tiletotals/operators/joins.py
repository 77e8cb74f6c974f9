"""Joins that stay even under hot keys, and that broadcast only what is known to be small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tiletotals.functions.draws import uniform
from tiletotals.settings import BROADCAST_BYTES, HOT_KEY_ROWS

# A key outside the 4096 most frequent has under 1/4096 of the rows, as has a slice of any other.
MAX_HOT_KEYS = 4096
MAX_SALT_BUCKETS = 4096
SAMPLES_PER_SALT_BUCKET = 20


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a flat table, with a job, and say whether it may be sent to every executor."""
    row_bytes = F.lit(16 + 8 * len(table.columns))
    for field in table.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    size = table.agg(F.sum(row_bytes)).first()[0] or 0
    return size <= BROADCAST_BYTES.of(table.sparkSession)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """An inner or left join in which a key may hold any share of `rows`.

    The rows of a hot key are spread over slices by a hash of `spread_by`, and its rows in `table`
    are copied to each slice. All other keys have one slice, so nothing else is copied. `rows` is
    read twice, so it should be cheap to scan or pinned.
    """
    hot_keys = F.broadcast(_find_hot_keys(rows, keys, spread_by))
    slices = F.coalesce("_slices", F.lit(1))
    one_slice = F.pmod(F.xxhash64(*spread_by), slices).alias("_slice")
    every_slice = F.explode(F.sequence(F.lit(0), slices - 1)).alias("_slice")
    spread = rows.join(hot_keys, keys, "left").select(*rows.columns, one_slice)
    copied = table.join(hot_keys, keys, "left").select(*table.columns, every_slice)
    return spread.join(copied.hint("merge"), [*keys, "_slice"], how).drop("_slice")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast `table` if it measures small, else use `salted_join`. `table` is read twice."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, spread_by, how)


def _find_hot_keys(rows: DataFrame, keys: list[str], spread_by: list[str]) -> DataFrame:
    """The most frequent keys, and the `_slices` that each needs.

    A small probe tells the frequencies well enough, since they decide only where rows are joined
    and never whether. It is deterministic, so both sides of the join see the same slices.
    """
    rows_per_slice = HOT_KEY_ROWS.of(rows.sparkSession)
    probes = min(SAMPLES_PER_SALT_BUCKET, rows_per_slice)
    slices = F.least(F.ceil(F.col("count") / probes), F.lit(MAX_SALT_BUCKETS))
    return (
        rows.filter(uniform(0, F.lit("probe"), *spread_by) < probes / rows_per_slice)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > probes)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, slices.alias("_slices"))
    )
