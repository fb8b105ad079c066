"""A sequentially numbered commit log. Appending an entry is the atomic step that commits a write."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from marketlake.catalog import files
from marketlake.session import unique_name


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is rejected because another writer committed first. Retry the write."""


@dataclass(frozen=True)
class CommitLog:
    """A directory of small JSON files, numbered consecutively from 1. Each is created atomically by a rename."""

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if there is none. Uses binary search to avoid listing the directory."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def entry(self, commit_number: int) -> dict[str, Any]:
        """Read the log entry for a commit."""
        return json.loads(files.read_text(self.spark, self._path(commit_number)))

    def add(self, commit_number: int, entry: Mapping[str, Any]) -> None:
        """Append an entry. ``commit_number`` must directly follow the latest commit that the caller has seen."""
        temp_path = f"{self.folder}/{unique_name('draft')}"
        files.write_text(self.spark, temp_path, json.dumps(entry))
        try:
            files.move(self.spark, temp_path, self._path(commit_number))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"another writer has added entry {commit_number} to {self.folder}"
            ) from exc

    def _lacks(self, commit_number: int) -> bool:
        return not files.exists(self.spark, self._path(commit_number))

    def _path(self, commit_number: int) -> str:
        return f"{self.folder}/{commit_number:010d}.json"
