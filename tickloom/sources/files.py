"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    @property
    def qualified(self) -> str:
        """The fully qualified path as Spark readers expect it: with the scheme, but without percent-encoding."""
        return self._system.makeQualified(self._path).toString()

    @property
    def folder_mode(self) -> int:
        """The permission bits for a new directory under Hadoop's umask."""
        fs_permission = getattr(
            self._spark._jvm, "org.apache.hadoop.fs.permission.FsPermission"
        )
        return (
            0o777
            & ~fs_permission.getUMask(self._spark._jsc.hadoopConfiguration()).toShort()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the whole file as UTF-8 text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_path = StoragePath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.draft"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._location)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory, creating any missing parents. The target must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self._location} to {target._location}.")

    def discard(self) -> None:
        """Recursively delete this working directory. Use only if this process created it and everything in it."""
        self._system.delete(self._path, True)


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()`` in one JVM fetch instead of one per file. Relies on URIs containing no newlines."""
    joined_uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).mkString("\n")
    return joined_uris.split("\n") if joined_uris else []
