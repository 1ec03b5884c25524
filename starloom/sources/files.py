"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

PARQUET_CODEC = "zstd"


def write_folder(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet and read them back. The folder must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(folder, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class VersionedDocument:
    """A JSON document stored as one immutable, numbered file per version.

    Only the first load lists the folder. Later loads probe for the next version number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._file_system, self._location = _get_fs_and_path(spark, folder)
        self._newest: tuple[int, bytes] | None = None

    def load(self) -> tuple[int, dict]:
        """Return the latest version number and content, or ``(0, {})`` if no version exists."""
        cached_version, content = self._newest or (0, b"{}")
        version = cached_version if self._newest else self._highest_listed()
        while self._file_system.exists(self._file(version + 1)):
            version += 1
        if version > cached_version:
            stream = self._file_system.open(self._file(version))
            try:
                content = stream.readAllBytes()
            finally:
                stream.close()
        self._newest = version, content
        return version, json.loads(content)

    def save(self, version: int, content: dict) -> None:
        """Write a new version atomically, failing if another writer has already committed it."""
        target_path = self._file(version)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        write_bytes(self.spark, temp_path.toString(), json.dumps(content).encode())
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer changed {self.folder}")

    def _file(self, version: int):
        return self._location.suffix(f"/{version:012d}.json")

    def _highest_listed(self) -> int:
        files = self._file_system.globStatus(self._location.suffix("/*.json"))
        return (
            int(files[len(files) - 1].getPath().getName().removesuffix(".json"))
            if files
            else 0
        )
