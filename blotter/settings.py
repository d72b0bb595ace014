"""Size thresholds for selecting execution strategies. They do not affect exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer setting that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast only if its measured size is below this threshold.
BROADCAST_BYTES = Limit("spark.blotter.broadcastBytes", 64 * 1024 * 1024)

# Approximate row count at which a key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Limit("spark.blotter.hotKeyRows", 200_000)

# Number of graph edges held in memory per task.
EDGES_PER_TASK = Limit("spark.blotter.edgesPerTask", 1_000_000)

# Maximum number of sites to inline in one search expression; larger sets use a join.
INLINE_SITES = Limit("spark.blotter.inlineSites", 64)

# Maximum number of k-means centroids passed as expression parameters; larger sets use a table.
INLINE_CENTROIDS = Limit("spark.blotter.inlineCentres", 256)

# Maximum number of precincts balanced in a single task.
REGION_PRECINCTS = Limit("spark.blotter.regionPrecincts", 64)

SHUFFLE_PARTITIONS = Limit("spark.sql.shuffle.partitions", 200)
