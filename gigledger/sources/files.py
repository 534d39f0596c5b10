"""Hadoop FileSystem helpers that work on any storage Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_count_and_size(spark: SparkSession, pattern: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes for a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    summaries = [
        fs.getContentSummary(status.getPath()) for status in fs.globStatus(hadoop_path)
    ]
    return sum(s.getFileCount() for s in summaries), sum(
        s.getLength() for s in summaries
    )


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def mark(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it can't be partially written."""
    write_text(spark, path, "")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


class TempFolder:
    """A uniquely named temporary folder that this application owns and can safely delete.

    It is deleted by ``remove``, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/gigledger-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
