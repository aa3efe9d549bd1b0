"""A commit log of numbered records that tracks the files in a flat folder.

A writer puts new files in place, then commits them by appending one record. Readers use the log,
so they never list the folder or see files from a failed write. Each record is a JSON Lines file
with a header followed by one entry per data file.

Files are opened through PyArrow, since Spark's readers skip names that start with "_" or ".".
"""

import json
import time
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from tickscope.sources import folders

_COMMITS_FOLDER = "_commits"


@dataclass(frozen=True)
class Manifest:
    """The commit log of the folder `root`, usable on both the driver and executors."""

    store: fs.FileSystem
    root: str

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Self:
        """Return the manifest for a Spark-style folder path. Neither has to exist yet."""
        file_system, hadoop_path = folders.resolve(spark, folder)
        uri = file_system.makeQualified(hadoop_path).toUri()
        if uri.getScheme() == "file":
            return cls(fs.LocalFileSystem(), uri.getPath())
        scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
        arrow_uri = f"{scheme}://{uri.getAuthority()}{quote(uri.getPath())}"
        return cls(*fs.FileSystem.from_uri(arrow_uri))

    def record_count(self) -> int:
        """Count the records using binary search, avoiding a directory listing."""

        def is_missing(index: int) -> bool:
            return not self.store.get_file_info(self._record(index)).is_file

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_right(range(upper_bound), False, upper_bound // 2, key=is_missing)

    def position(self) -> int:
        """Return the writer-defined position of the last commit, or -1 if there is none."""
        count = self.record_count()
        return next(self._lines(count - 1))["position"] if count else -1

    def records_since(self, epoch_micros: int) -> range:
        """Return the indices of the records written after `epoch_micros`.

        Earlier records reference no files newer than that timestamp.
        """

        def get_written_at(index: int) -> int:
            return next(self._lines(index))["written_at"]

        indices = range(self.record_count())
        return indices[bisect_right(indices, epoch_micros, key=get_written_at) :]

    def entries(self, index: int) -> list[dict]:
        """Return a record's file entries.

        Each has `file_name`, `modified_at` (epoch microseconds) and `is_committed`.
        """
        return list(self._lines(index))[1:]

    def append(self, position: int, file_names: Iterable[str] = ()) -> None:
        """Commit files that are already in the folder. Concurrent writers are not supported."""
        now = time.time_ns() // 1000
        entries = (
            {"file_name": n, "modified_at": now, "is_committed": True}
            for n in file_names
        )
        self.write_record(self.record_count(), position, now, entries)

    def write_record(
        self, index: int, position: int, written_at: int, entries: Iterable[Mapping]
    ) -> None:
        """Write a record atomically by renaming a hidden temporary file."""
        lines = [{"position": position, "written_at": written_at}, *entries]
        self.store.create_dir(f"{self.root}/{_COMMITS_FOLDER}")
        temp_path = f"{_COMMITS_FOLDER}/.{uuid4().hex}"
        self.write_file(temp_path, "\n".join(map(json.dumps, lines)).encode())
        self.store.move(f"{self.root}/{temp_path}", self._record(index))

    def write_file(self, name: str, content: bytes) -> None:
        """Write a file to the folder without committing it."""
        with self.store.open_output_stream(
            f"{self.root}/{name}", compression=None
        ) as file:
            file.write(content)

    def read_text(self, name: str) -> str | None:
        """Return a file's text, or None if it is missing, access is denied or it is not UTF-8.

        Other storage errors propagate.
        """
        try:
            with self.store.open_input_stream(
                f"{self.root}/{name}", compression=None
            ) as file:
                return file.read().decode()
        except (FileNotFoundError, PermissionError, UnicodeDecodeError):
            return None

    def listing(self, subfolder: str = "") -> list[fs.FileInfo]:
        """List the files in the folder or the given subfolder, non-recursively."""
        selector = fs.FileSelector(f"{self.root}/{subfolder}", allow_not_found=True)
        return [info for info in self.store.get_file_info(selector) if info.is_file]

    def _record(self, index: int) -> str:
        return f"{self.root}/{_COMMITS_FOLDER}/{index:012d}.json"

    def _lines(self, index: int) -> Iterator[dict]:
        with self.store.open_input_stream(self._record(index)) as file:
            return map(json.loads, file.read().splitlines())
