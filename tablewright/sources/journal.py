"""A durable commit log that makes multi-file writes atomic."""

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tablewright.sources import files


@dataclass(frozen=True)
class Journal:
    """A folder of small, immutable JSON entries, numbered consecutively from 1."""

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses binary search because listing a long journal is slow."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, number: int) -> dict:
        """Read the entry with the given number."""
        return json.loads(files.read_file(self.spark, self._path(number)))

    def write(self, number: int, entry: dict) -> None:
        """Write an entry. Raise `FileExistsError` if another writer has already committed that number."""
        files.create_file(self.spark, self._path(number), json.dumps(entry))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"
