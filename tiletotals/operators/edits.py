"""Last-write-wins deduplication of tile edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_edits(edits_df: DataFrame) -> DataFrame:
    """Return each tile's latest edit by `edited_at`, breaking ties by the highest `update_id`.

    Null timestamps sort earliest. Using an aggregation reduces a hot tile's edits before the
    shuffle, and also works on streaming DataFrames.
    """
    edit = F.struct(*[name for name in edits_df.columns if name != "partition_id"])
    latest = F.max_by(edit, F.struct("edited_at", "update_id")).alias("edit")
    return edits_df.groupBy("partition_id").agg(latest).select("partition_id", "edit.*")
