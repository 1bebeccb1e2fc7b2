"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial

from pyspark.sql import SparkSession


def count_parquet_rows(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total row count from the Parquet file footers, without running a Spark job."""
    get_jvm_class = partial(getattr, spark._jvm)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_cls = get_jvm_class("org.apache.hadoop.fs.Path")
    uri_cls = get_jvm_class("java.net.URI")
    input_file_cls = get_jvm_class("org.apache.parquet.hadoop.util.HadoopInputFile")
    reader_cls = get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader")
    options = (
        get_jvm_class("org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )

    def read_row_count(uri: str) -> int:
        with closing(
            reader_cls.open(
                input_file_cls.fromPath(path_cls(uri_cls(uri)), hadoop_conf), options
            )
        ) as reader:
            return reader.getRecordCount()

    return sum(map(read_row_count, uris))


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of `location`, for path operations and small text files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return `path` as a fully qualified URI, so that every process resolves it the same way."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> Iterator[str]:
        """List the entry names in `folder`, unordered, skipping hidden entries as Spark does."""
        path = self._path(folder)
        entries = self._system.listStatus(path) if self._system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, content: str) -> None:
        """Write a new file. An existing file is never overwritten."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content.encode())

    def move(self, source: str, target: str) -> None:
        """Rename `source` atomically, so that readers never see a partial `target`."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            error_type = (
                FileExistsError if self._system.exists(target_path) else OSError
            )
            raise error_type(f"Cannot move {source} to {target}")

    def remove_own(self, folder: str) -> None:
        """Recursively delete `folder`. Use only on a unique temporary folder the caller created."""
        self._system.delete(self._path(folder), True)
