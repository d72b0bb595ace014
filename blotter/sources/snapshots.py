"""A versioned Parquet table with atomic commits.

Spark's ``overwrite`` mode deletes the old files before the new ones are complete, so a failure
mid-write loses the table. Here each write goes to a new directory under ``data/`` and becomes
visible only once a manifest in ``commits/`` lists the directories of the new snapshot. Nothing is
deleted: earlier versions stay readable, and the output of an interrupted write is ignored.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.sources.files import Location

_PARTITION_COLUMN = "partition_key"

# A (stream name, batch ID) pair.
Batch = tuple[str, int]


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class SnapshotTable:
    """A table at ``path`` that supports a single writer and any number of concurrent readers.

    ``partition_by`` is a SQL expression with integer or null values, such as a year or a hash
    bucket. Partitions can be read and replaced independently. An existing table keeps the
    expression that it was created with.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path)
        names = Location(spark, f"{self.path}/commits").names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._current = (
            self._load(max(versions))
            if versions
            else _Commit(partition_by=partition_by)
        )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._current.version

    @property
    def partitions(self) -> list[int | None]:
        """The non-empty partitions."""
        return [
            None if key == _format_partition_key(None) else int(key)
            for key in self._current.folders
        ]

    def exists(self) -> bool:
        return self.version > 0

    def has_batch(self, batch: Batch) -> bool:
        """Return whether this streaming batch has already been committed."""
        stream, batch_id = batch
        return batch_id <= self._current.last_batches.get(stream, -1)

    def read(self, partitions: Iterable[int | None] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not self.exists():
            raise FileNotFoundError(f"no completed table at {self.path}")
        commit = self._current
        keys = (
            commit.folders.keys()
            if partitions is None
            else set(map(_format_partition_key, partitions))
        )
        paths = [
            f"{self.path}/{folder}"
            for key, folder in commit.folders.items()
            if key in keys
        ]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def size_of(self, partition: int | None) -> int:
        """Return the size of a partition in bytes."""
        return Location(
            self.spark,
            f"{self.path}/{self._current.folders[_format_partition_key(partition)]}",
        ).size()

    def partitions_of(self, df: DataFrame) -> list[int | None]:
        """Return the distinct partition values in ``df``."""
        if self._current.partition_by is None:
            return [None]
        return [
            row[0]
            for row in df.selectExpr(self._current.partition_by).distinct().collect()
        ]

    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, gather: bool = False
    ) -> None:
        """Replace the whole table with ``df``.

        With ``gather``, rows are first rebalanced to produce evenly sized files. Use it to avoid
        small files when every task holds a few rows of every partition.
        """
        self._commit(df, self._write(df, gather), batch)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[int | None] = (),
        batch: Batch | None = None,
        gather: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``; drop any others listed in ``partitions``."""
        replaced = set(map(_format_partition_key, partitions))
        retained = {
            key: folder
            for key, folder in self._current.folders.items()
            if key not in replaced
        }
        self._commit(df, retained | self._write(df, gather), batch)

    def unused_folders(self, versions_to_keep: int = 2) -> list[str]:
        """Return the data directories not referenced by the last ``versions_to_keep`` versions.

        Deletion is left to the storage retention policy. A write in progress is never listed.
        """
        retained_versions = range(
            max(self.version - versions_to_keep, 0) + 1, self.version
        )
        commits = [self._current, *map(self._load, retained_versions)]
        referenced = {
            folder.split("/")[1]
            for commit in commits
            for folder in commit.folders.values()
        }
        return [
            f"{self.path}/data/{name}"
            for name in Location(self.spark, f"{self.path}/data").names()
            if name not in referenced and name < f"{self.version + 1:08d}"
        ]

    def _write(self, df: DataFrame, gather: bool) -> dict[str, str]:
        folder = f"data/{self.version + 1:08d}-{uuid.uuid4().hex}"
        output_path = f"{self.path}/{folder}"
        if self._current.partition_by is None:
            df.write.parquet(output_path)
            return {_format_partition_key(None): folder}
        key_expr = f"coalesce(CAST(CAST({self._current.partition_by} AS bigint) AS string), 'none')"
        df = df.withColumn(_PARTITION_COLUMN, F.expr(key_expr))
        if gather:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(output_path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in Location(self.spark, output_path).names()
            if name.startswith(_PARTITION_COLUMN)
        }

    def _commit(
        self, df: DataFrame, folders: dict[str, str], batch: Batch | None
    ) -> None:
        commit = _Commit(
            version=self.version + 1,
            schema=df.schema.jsonValue(),
            partition_by=self._current.partition_by,
            folders=folders,
            last_batches=self._current.last_batches | dict([batch] if batch else []),
        )
        self._commit_file(commit.version).publish_text(json.dumps(asdict(commit)))
        self._current = commit

    def _load(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._commit_file(version).read_text()))

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:08d}.json")


def _format_partition_key(partition: int | None) -> str:
    return "none" if partition is None else str(partition)
