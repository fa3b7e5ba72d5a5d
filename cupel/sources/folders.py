"""Directory and metadata file operations on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import SparkSession

_VERSION = re.compile(r"v[0-9]{8}")


class Folder:
    """A path in a Hadoop-compatible file system. Publishing relies on atomic renames, as stream checkpoints do."""

    def __init__(self, spark: SparkSession, path: str | PathLike[str]):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, normalized so that equivalent paths compare equal."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        """Read the small file at this path into memory."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the small file at this path as UTF-8 text."""
        return self.read_bytes().decode()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file in this directory."""
        return json.loads((self / name).read_text())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path. The file must not already exist."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file in this directory. The file must not already exist."""
        (self / name).write_bytes(json.dumps(content).encode())

    def versions(self) -> list[Folder]:
        """Return the version directories published by :meth:`next_version`, oldest first."""
        return [self / name for name in self.names() if _VERSION.fullmatch(name)]

    def latest_version(self) -> Folder | None:
        """Return the latest version directory published by :meth:`next_version`, if any."""
        versions = self.versions()
        return versions[-1] if versions else None

    def has_all_versions(self) -> bool:
        """Return whether version numbers are contiguous from 1, meaning none has been expired."""
        return all(
            int(version.name[1:]) == number
            for number, version in enumerate(self.versions(), start=1)
        )

    @contextmanager
    def next_version(self) -> Iterator[Folder]:
        """Yield a staging directory and publish it as the next version if the block succeeds."""
        with self.staging() as staging_dir:
            yield staging_dir
            latest = self.latest_version()
            staging_dir.move_to(
                self / f"v{int(latest.name[1:]) + 1 if latest else 1:08d}"
            )

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique hidden staging path. Anything left there is deleted on exit."""
        staging_dir = self / f"_staged-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)

    def temporary(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
