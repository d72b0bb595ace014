"""Exactly-once sinks for streaming micro-batches.

Spark replays the last batch after a restart. A ``SnapshotTable`` records each batch ID in the
same commit as its rows, so a replayed batch is detected and skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.rows import sum_by
from blotter.settings import SHUFFLE_PARTITIONS
from blotter.sources.files import Location
from blotter.sources.snapshots import Batch, SnapshotTable
from blotter.streaming.arrivals import deduplicate_new_rows
from blotter.workspace import cached

UpdateFn = Callable[[SnapshotTable, DataFrame, Batch], None]


def append_files(stream: DataFrame, path: str, checkpoint_dir: str) -> DataStreamWriter:
    """Append to a Parquet directory. The sink's metadata log hides uncommitted batches' files."""
    writer = stream.writeStream.format("parquet")
    return writer.options(path=str(path), checkpointLocation=str(checkpoint_dir))


def append_missing(
    df: DataFrame, path: str, prune: Callable[[DataFrame], DataFrame]
) -> None:
    """Idempotently append the distinct rows that are not already in a Parquet directory.

    ``prune`` may filter out existing rows that cannot match any row of ``df``.
    """
    spark, columns = df.sparkSession, df.columns
    combined = df.selectExpr("*", "true AS is_new")
    if Location(spark, path).exists():
        existing = prune(spark.read.schema(df.schema).parquet(str(path)))
        combined = combined.unionByName(existing.selectExpr("*", "false AS is_new"))
    missing = deduplicate_new_rows(
        combined.repartition(SHUFFLE_PARTITIONS.value(spark), *columns)
    )
    # With committer v1, the next write would also publish completed task output from a killed job.
    writer = missing.write.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    writer.mode("append").parquet(str(path))


def update_table(
    stream: DataFrame,
    path: str,
    checkpoint_dir: str,
    update_fn: UpdateFn,
    partition_by: str | None = None,
) -> DataStreamWriter:
    """Call ``update_fn(table, df, batch)`` once per batch. It must commit once, with ``batch``."""
    checkpoint_dir = str(checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Spark stores the query ID in the checkpoint, so it is stable across restarts.
        batch = (spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id)
        table = SnapshotTable(spark, path, partition_by)
        if table.has_batch(batch):
            # Stateful operators only commit their state once all their output has been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            update_fn(table, batch_df, batch)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def publish_result(
    aggregation: DataFrame,
    path: str,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Apply ``transform`` to a small streaming aggregation and overwrite the table each batch."""

    def overwrite_table(
        table: SnapshotTable, batch_df: DataFrame, batch: Batch
    ) -> None:
        table.overwrite(transform(batch_df), batch)

    return update_table(aggregation, path, checkpoint_dir, overwrite_table).outputMode(
        "complete"
    )


def merge_into(
    table: SnapshotTable,
    df: DataFrame,
    batch: Batch,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions ``df`` affects, applying ``merge_fn`` to existing and new rows."""
    if len(table.partitions) <= 1:
        combined = table.read().unionByName(df) if table.exists() else df
        table.overwrite(merge_fn(combined), batch, gather=True)
        return
    with cached(df):
        partitions = table.partitions_of(df)
        merged = merge_fn(table.read(partitions).unionByName(df))
        table.replace_partitions(merged, partitions, batch, gather=True)


def add_counts(
    table: SnapshotTable, df: DataFrame, batch: Batch, keys: Sequence[str]
) -> None:
    """Add the non-key columns of ``df`` to the stored totals with the same ``keys``."""
    value_columns = [name for name in df.columns if name not in keys]
    merge_into(
        table, df, batch, lambda combined: sum_by(combined, keys, *value_columns)
    )
