"""Utilities for small files and directories on any file system that Spark supports."""

import json
import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from hearthbook.errors import ConcurrentWriteError, NotFoundError


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory and default file system."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def required(self) -> "Location":
        """Return this location, or raise `NotFoundError` if it does not exist."""
        if not self.exists():
            raise NotFoundError(f"there is nothing at {self.path}")
        return self

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid one Py4J round trip per file.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.uri()}/")[1:])

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Never overwrites an existing target."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write `content` to a new JSON file. Never overwrites an existing file."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()


class ScratchDirectory(Location):
    """A uniquely named temporary directory under `parent`, deleted by `discard` or when the application exits."""

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, (parent / f"hearthbook-{uuid.uuid4().hex}").path)
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


@dataclass(frozen=True)
class VersionLog:
    """A commit log of JSON entries in `<folder>/_versions`, numbered from 1. Each entry is published atomically."""

    folder: Location

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty. Unrelated files are ignored."""
        matches = (
            re.fullmatch(r"(\d{8,})\.json", name)
            for name in (self.folder / "_versions").child_names()
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def read(self, version_number: int) -> dict[str, Any]:
        return self._entry(version_number).read_json()

    def publish(self, version_number: int, content: dict[str, Any]) -> None:
        temp_file = self.folder / f"_draft-{uuid.uuid4().hex}.json"
        temp_file.write_json(content)
        if version_number == 1:
            (self.folder / "_versions").make_folder()
        try:
            temp_file.move_to(self._entry(version_number))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {version_number} of {self.folder.path} exists already"
            ) from error

    def _entry(self, version_number: int) -> Location:
        return self.folder / "_versions" / f"{version_number:08d}.json"
