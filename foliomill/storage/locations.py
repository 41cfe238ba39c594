"""Paths on any Hadoop-compatible file system, for listings and small marker files."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from copy import copy
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as globs."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(self._as_path(path))
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Location) and self._text == other._text

    def __hash__(self) -> int:
        return hash(self._text)

    def __truediv__(self, name: str) -> Location:
        # Reuse the parent's FileSystem, since looking it up takes many JVM calls.
        child = copy(self)
        child._path = self._as_path(f"{self}/{name}")
        child._text = child._path.toString()
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The glob-escaped path, for Spark's readers."""
        return escape_glob(self._text)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._files.isDirectory(self._path)

    def names_descending(self, prefix: str) -> Iterator[str]:
        """Yield the names in this folder that start with ``prefix``, in descending order."""
        entries = (
            self._files.globStatus(self._as_path(f"{self.pattern}/{prefix}*")) or []
        )
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def change_extensions(self, pattern: str, old: str, new: str) -> None:
        """Change the extension of matching files. Only use on files that this job just wrote."""
        for entry in (
            self._files.globStatus(self._as_path(f"{self.pattern}/{pattern}{old}"))
            or []
        ):
            path = entry.getPath()
            if not self._files.rename(
                path, self._as_path(path.toString().removesuffix(old) + new)
            ):
                raise OSError(f"Could not rename {path.toString()}")

    def size(self) -> int:
        """Return the size of this file or folder in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> list[int]:
        """Return the size and modification time, for detecting rewritten content."""
        return [
            self.size(),
            self._files.getFileStatus(self._path).getModificationTime(),
        ]

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._files.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has created {self}")

    def remove(self) -> None:
        """Delete this folder. Only use on intermediate tables that this application created."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
