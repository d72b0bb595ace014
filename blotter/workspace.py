"""Storage for intermediate results that survives executor loss.

Everything is written under the shared directory configured in ``spark.checkpoint.dir``, in the
subdirectory that Spark creates for the running application.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import Schema, to_ddl


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="blotter-")
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` in the shared directory and truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and clean up its shuffle files.

    Spark otherwise keeps them until the next driver GC, so files from large stages accumulate.
    """
    result = checkpoint(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return result


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that needs no Python worker."""
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
