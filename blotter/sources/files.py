"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from blotter.concurrency import run_concurrently

_FILES_PER_THREAD = 16
_MAX_THREADS = 64


class Location:
    """A file or directory, accessed through the same Hadoop file system that Spark uses."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with ``text``. It must not exist yet."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._take_over(temp_path)

    def publish(self, staged: "Location") -> None:
        """Rename a fully written file or directory to this path, which must not exist yet."""
        self._take_over(staged._path)

    def _take_over(self, source_path) -> None:
        if self.exists() or not self._file_system.rename(source_path, self._path):
            raise FileExistsError(self.uri)


def read_first_lines(spark: SparkSession, files: Sequence[str]) -> dict[str, bytes]:
    """Return the first line of each of a table's ``inputFiles``, keyed by ``_metadata.file_path``.

    Only a few kilobytes of each file are fetched, which costs about as much as listing it.
    """
    path_cls, codec_factory_cls, line_reader_cls, text_cls = (
        getattr(spark._jvm, f"org.apache.hadoop.{name}")
        for name in (
            "fs.Path",
            "io.compress.CompressionCodecFactory",
            "util.LineReader",
            "io.Text",
        )
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = codec_factory_cls(hadoop_conf)

    def read_first_line(file: str) -> tuple[str, bytes]:
        path, line = path_cls(unquote(file)), text_cls()
        stream = path.getFileSystem(hadoop_conf).open(path)
        try:
            if (codec := codec_factory.getCodec(path)) is not None:
                stream = codec.createInputStream(stream)
            line_reader_cls(stream, 4096, b"\n").readLine(line)
        finally:
            stream.close()
        return path.toUri().toString(), bytes(line.copyBytes())

    num_threads = min(len(files) // _FILES_PER_THREAD + 1, _MAX_THREADS)
    batches = [files[i::num_threads] for i in range(num_threads)]
    results = run_concurrently(
        spark, lambda batch: list(map(read_first_line, batch)), batches, num_threads
    )
    return {
        file.replace(":///", ":/", 1): line for batch in results for file, line in batch
    }
