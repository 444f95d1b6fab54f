"""Utilities for folders and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

Document = dict[str, Any]


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return dataclasses.replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for programs that do not know the session's default file system."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted file and subfolder names matching a glob pattern, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        matches = self._files.listStatus(
            self._location, self._hadoop("GlobFilter")(pattern)
        )
        return sorted(status.getPath().getName() for status in matches)

    def byte_count(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        """Create the folder and its parents."""
        self._files.mkdirs(self._location)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named temporary subfolder and delete it on exit."""
        temp_folder = self / unique_name(prefix)
        temp_folder.create()
        try:
            yield temp_folder
        finally:
            temp_folder._files.delete(temp_folder._location, True)

    def move_to(self, target: Folder) -> None:
        """Rename the file or folder at this path. The target's parent must exist."""
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self, name: str) -> Document:
        """Read a small JSON file from this folder."""
        return json.loads(self.read_text(name))

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._plain_files.open(self._location.suffix(f"/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_json(
        self, name: str, document: Document, *, replace: bool = False
    ) -> None:
        """Write a small JSON file to this folder."""
        self.write_text(
            name, json.dumps(document, separators=(",", ":")), replace=replace
        )

    def write_text(self, name: str, text: str, *, replace: bool = False) -> None:
        """Write a small text file to this folder atomically, by renaming a completed temporary file."""
        if not replace and self.holds(name):
            raise FileExistsError(f"{(self / name).path} was written by another run")
        temp_path = self._location.suffix(f"/{unique_name('draft')}")
        stream = self._plain_files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename_over(temp_path, self._location.suffix(f"/{name}"))

    def _rename_over(self, source: Any, target: Any) -> None:
        """Rename `source`, atomically overwriting `target`. Local renames do this by default; HDFS needs FileContext."""
        if not self._plain_files.rename(source, target):
            options = self.spark.sparkContext._gateway.new_array(
                self._hadoop("Options$Rename"), 1
            )
            options[0] = self._hadoop("Options$Rename").OVERWRITE
            context = self._hadoop("FileContext").getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(source, target, options)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _location(self) -> Any:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _plain_files(self) -> Any:
        """The file system without Hadoop's local checksum files, which cannot be renamed atomically with the data."""
        return (
            self._files.getRawFileSystem()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )


@dataclass(frozen=True)
class Journal:
    """A folder of small, atomically written JSON entries. Supports only one writer at a time.

    Entries are either named explicitly (`add`) or numbered consecutively without gaps (`append`).
    """

    folder: Folder

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern."""
        return [
            name.removesuffix(".json") for name in self.folder.names(f"{pattern}.json")
        ]

    def read(self, name: str) -> Document:
        """Read the entry with the given name."""
        return self.folder.read_json(f"{name}.json")

    def latest(self) -> Document | None:
        """Return the most recently appended entry, or None if there is none."""
        last_number = self._last_number()
        return self.read(_format_sequence_number(last_number)) if last_number else None

    def add(self, name: str, entry: Document) -> None:
        """Write an entry under the given name, which must not already exist."""
        self.folder.write_json(f"{name}.json", entry)

    def append(self, entry: Document) -> None:
        """Write an entry under the next sequence number."""
        self.add(_format_sequence_number(self._last_number() + 1), entry)

    def _last_number(self) -> int:
        """Return the latest sequence number, or 0 if there is none.

        Uses binary search because streams append an entry per batch, so listing the folder would keep getting slower.
        """

        def is_unused(number: int) -> bool:
            return not self.folder.holds(f"{_format_sequence_number(number)}.json")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                hi=upper_bound,
                key=is_unused,
            )
            - 1
        )


def _format_sequence_number(number: int) -> str:
    return f"{number:010d}"
