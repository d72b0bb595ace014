"""A merge-on-read table whose write cost scales with the update size, whichever rows it touches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.snapshots import Batch, SnapshotTable

# Partition column of a layered table.
LAYER_COLUMN = "layer_no"


class LayeredTable:
    """A table that appends each update as a new layer and merges the layers on read.

    ``merge_fn`` reduces any set of rows to the current records. Merging a subset first must not
    change its result. The newest layers are compacted with the preceding layer once their combined
    size reaches its size. This keeps the layer count and write amplification logarithmic, and the
    table needs no layout tuned to its future size.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self._stored = SnapshotTable(spark, path, LAYER_COLUMN)
        self._fold = merge_fn

    def exists(self) -> bool:
        return self._stored.exists()

    def read(self) -> DataFrame:
        """Return the current rows, merged across layers."""
        df = self._stored.read().drop(LAYER_COLUMN)
        return self._fold(df) if len(self._stored.partitions) > 1 else df

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Write an update in one atomic commit, compacting layers as needed."""
        layers = sorted(self._stored.partitions)
        to_compact = []
        newer_bytes = 0
        for index in reversed(range(len(layers))):
            layer_bytes = self._stored.size_of(layers[index])
            if layer_bytes <= newer_bytes:
                to_compact = layers[index:]
            newer_bytes += layer_bytes
        if to_compact:
            df = self._stored.read(to_compact).drop(LAYER_COLUMN).unionByName(df)
        new_layer = self._fold(df).withColumn(LAYER_COLUMN, F.lit(self._stored.version))
        self._stored.replace_partitions(new_layer, to_compact, batch)
