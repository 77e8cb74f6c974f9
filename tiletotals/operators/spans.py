"""A compact representation of the manifest for jobs that read many versions.

Most tiles keep the same `payload_ref` between versions. Merging those rows into a span needs the
same shuffle as deduplication, and every later shuffle then scales with the number of changes
instead of the number of versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiletotals.operators.payloads import Payloads, measure_tiles
from tiletotals.workspace import checkpoint

SPAN_COLUMNS = ["first_version", "last_version", "version_bits"]


def versions_to_spans(manifest: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute `SPAN_COLUMNS` by `partition_id`, `payload_ref`, `extra_keys` and 64-version block."""
    single_version_spans = manifest.selectExpr(
        "*",
        "version AS first_version",
        "version AS last_version",
        "1L << int(version & 63) AS version_bits",
    )
    return merge_spans(single_version_spans, "partition_id", "payload_ref", *extra_keys)


def measure_spans(
    manifest: DataFrame, payloads: Payloads, *extra_keys: str, facts: Sequence[str] = ()
) -> DataFrame:
    """Compact the manifest with `versions_to_spans`, then apply `measure_tiles`."""
    return measure_tiles(
        checkpoint(versions_to_spans(manifest, *extra_keys)), payloads, *facts
    )


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans that share `keys` within each 64-version block."""
    merged = spans.groupBy(*keys, F.expr("first_version >> 6")).agg(
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
        F.bit_or("version_bits").alias("version_bits"),
    )
    return merged.select(*keys, *SPAN_COLUMNS)


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `version` and drop `SPAN_COLUMNS`, without a shuffle."""
    versions = spans.withColumn(
        "version", F.expr("explode(sequence(first_version, last_version))")
    )
    return versions.filter("getbit(version_bits, int(version & 63)) = 1").drop(
        *SPAN_COLUMNS
    )
