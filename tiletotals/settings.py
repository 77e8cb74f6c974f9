"""Default job arguments and size thresholds that can be tuned through the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Default job input: the road layer at catalog version 4, sampling one tile in 1000.
ROAD_LAYER = "topology-geometry"
VERSION = 4
SAMPLE_RATE = 0.001

# The base version of a catalog with no published versions.
EMPTY_CATALOG = -1

SEED = 42


@dataclass(frozen=True)
class Limit:
    """An integer Spark setting. Limits affect the execution strategy, never the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast. Building the broadcast takes several times as much
# memory.
BROADCAST_BYTES = Limit("spark.tiletotals.broadcastBytes", 16 * 1024**2)

# A join key with more rows than this is skewed, and is split into buckets of about this many rows.
HOT_KEY_ROWS = Limit("spark.tiletotals.hotKeyRows", 2_000)

# Maximum number of graph edges that a task holds in memory at once.
EDGES_PER_TASK = Limit("spark.tiletotals.edgesPerTask", 1_000_000)
