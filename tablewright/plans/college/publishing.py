"""Publish versions of the college dataset atomically, without disrupting concurrent readers."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from tablewright.errors import PublicationError
from tablewright.plans.college.refresh import refresh
from tablewright.sources.dataset import Dataset
from tablewright.sources.journal import Journal
from tablewright.sources.run_folder import RunFolder


@dataclass(frozen=True)
class PublishedCollege:
    """A versioned college dataset stored in a folder, with one current version.

    Publishing follows write-audit-publish: build a separate dataset, validate it, then commit it in one journal entry.
    Published tables are immutable, so a reader that gets all its tables from a single `current` call sees a
    consistent snapshot, whether later refreshes succeed or fail.
    """

    spark: SparkSession
    name: str
    folder: str

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return self._journal().last_number()

    def current(self) -> Dataset:
        """Return the current dataset. Reuse it for all reads that must be consistent across tables."""
        return Dataset.open(
            self.spark, self._entry(self.version())["dataset"], self.folder
        )

    def publish(
        self, raw: Dataset, run: RunFolder, *, max_shrinkage: float = 1.0
    ) -> Dataset:
        """Build a new version from the raw tables and make it current.

        By default every version is published. To guard against incomplete raw tables, lower
        ``max_shrinkage``: a version is rejected if any table lost more than that fraction of its rows.
        """
        previous_version = self.version()
        candidate = Dataset(
            self.spark,
            f"{self.name}_v{previous_version + 1}_{uuid4().hex[:8]}",
            self.folder,
        )
        refresh(raw, candidate, run)

        row_counts = dict(candidate.row_counts().collect())
        previous_counts = (
            self._entry(previous_version)["row_counts"] if previous_version else {}
        )
        shrunk_tables = [
            table
            for table, count in previous_counts.items()
            if row_counts[table] < (1 - max_shrinkage) * count
        ]
        if shrunk_tables:
            raise PublicationError(
                f"{candidate.name} is held back: too many rows are gone from {sorted(shrunk_tables)}"
            )
        self._journal().write(
            previous_version + 1, {"dataset": candidate.name, "row_counts": row_counts}
        )
        return candidate

    def roll_back_to(self, version: int) -> None:
        """Make an earlier version current again."""
        self._journal().write(self.version() + 1, self._entry(version))

    def _entry(self, version: int) -> dict:
        if not 1 <= version <= self.version():
            raise PublicationError(f"{self.name} has no published version {version}")
        return self._journal().read(version)

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/{self.name}.versions")
