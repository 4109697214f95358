"""File operations that Spark readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a regular file."""
    file_system, path = _resolve_path(spark, location)
    return file_system.isFile(path)


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or ``None`` if none match."""
    file_system, path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    with drafted(spark, location) as staging_location:
        file_system, path = _resolve_path(spark, staging_location)
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@contextmanager
def drafted(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path and, on success, rename it to ``location``, which must not exist."""
    file_system, path = _resolve_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    staging_location = f"{location}.{uuid.uuid4().hex}.draft"
    yield staging_location
    if file_system.exists(path) or not file_system.rename(
        _resolve_path(spark, staging_location)[1], path
    ):
        raise FileExistsError(location)


class TemporaryFolder:
    """A uniquely named temporary folder, deleted on leaving a ``with`` block or at JVM exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()
