"""Streaming Parquet file sources and micro-batch helpers."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.joins import fits_broadcast
from blotter.schemas import Schema, to_ddl
from blotter.sources.tables import load_incidents

# A batch's keys are broadcast once for each table they filter.
_KEY_BROADCASTS = 4


def read_file_stream(
    spark: SparkSession, source_dir: str, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(source_dir))


def replay_as_stream(
    df: DataFrame, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table as a stream of about ``num_batches`` batches, for backfills or testing.

    Rows are written unchanged to a new ``staging_dir``, where more files can be added later.
    """
    spark = df.sparkSession
    # Each task writes one file per batch, so a batch has the same read parallelism as the table.
    task_numbers = df.selectExpr("spark_partition_id() + 1 AS task_no")
    [(rows_per_task,)] = task_numbers.selectExpr(
        "coalesce(count(*) / max(task_no), 0)"
    ).collect()
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_task / num_batches)
    ).parquet(staging_dir)
    num_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    files_per_batch = min(
        math.ceil(num_files / num_batches), (num_files - 1) // max(num_batches - 1, 1)
    )
    return read_file_stream(
        spark, staging_dir, dict(df.dtypes), max(files_per_batch, 1)
    )


def replay_incidents(
    spark: SparkSession, data_dir: str, columns: Sequence[str], scratch_dir: str
) -> DataFrame:
    """Replay the given columns of the incidents in ``data_dir`` as a stream."""
    return replay_as_stream(
        load_incidents(spark, data_dir).select(*columns), f"{scratch_dir}/arrivals"
    )


def record_batch(batch_df: DataFrame, batch_id: int, checkpoint_dir: str) -> DataFrame:
    """Store a batch's distinct rows and return the full history, flagging this batch as ``is_new``.

    Without a watermark, state can never be evicted, so it is stored as Parquet in the checkpoint
    directory rather than in executor memory. A row that appears in several batches, or whose batch
    is retried after a restart, is returned once per occurrence.
    """
    state_dir = f"{checkpoint_dir}/seen"
    tagged_df = batch_df.distinct().selectExpr("*", f"{batch_id}L AS batch_no")
    tagged_df.write.mode("append").parquet(state_dir)
    history = batch_df.sparkSession.read.schema(tagged_df.schema).parquet(state_dir)
    return history.selectExpr(*batch_df.columns, f"batch_no = {batch_id} AS is_new")


def make_batch_key_filter(
    history: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows whose ``key`` appears in the current batch.

    This avoids shuffling the full history for a small batch. The filter is a no-op if the batch's
    keys are too large to broadcast.
    """
    batch_keys = history.filter("is_new").select(key)
    if not fits_broadcast(batch_keys, _KEY_BROADCASTS):
        return lambda df: df
    return lambda df: df.join(F.broadcast(batch_keys), key, "left_semi").select(
        *df.columns
    )


def deduplicate_new_rows(history: DataFrame) -> DataFrame:
    """Return distinct new rows, excluding any that also appear with ``is_new`` set to false."""
    distinct_df = history.groupBy(*history.drop("is_new").columns).agg(
        F.expr("bool_and(is_new) AS is_new")
    )
    return distinct_df.filter("is_new").drop("is_new")


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all available data is processed.

    A query keeps the ``spark.sql.shuffle.partitions`` value it was first started with.
    """
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
