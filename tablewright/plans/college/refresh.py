"""Rebuild the normalized college dataset from the raw dataset, or resume an interrupted refresh."""

from collections.abc import Iterable, Mapping
from functools import partial
from threading import Lock

from tablewright.plans.college import staging
from tablewright.plans.college.cleaning import CLEANERS
from tablewright.plans.college.records import RAW_TABLES
from tablewright.session import Step, run_concurrently
from tablewright.sources.dataset import Dataset
from tablewright.sources.journal import Journal
from tablewright.sources.run_folder import RunFolder

STAGING_TABLES = ("student_temp", "teacher_temp", "class", "teaches", "takes_temp")
FINAL_TABLES = ("student", "teacher", "class", "teaches", "takes")


def rebuild_staging(
    raw: Dataset,
    output: Dataset,
    run: RunFolder,
    *,
    reset: bool = True,
    strict: bool = False,
) -> None:
    """Write the five staging tables to the output dataset.

    With ``reset``, the dataset and its contents are dropped first; otherwise an existing staging table is an error.
    With ``strict``, non-integer credits fail the job instead of being reported.
    """
    raw.require_present(*RAW_TABLES)
    if reset:
        output.reset(protect=raw)
    else:
        output.create().require_absent(*STAGING_TABLES)
    checkpoint = _RefreshCheckpoint(output)
    checkpoint.record([])
    checkpoint.complete(_staging_steps(raw, output, run, strict))


def refresh(
    raw: Dataset, output: Dataset, run: RunFolder, *, strict: bool = False
) -> None:
    """Drop the output dataset and rebuild all its tables. Cleaning starts once staging is complete."""
    rebuild_staging(raw, output, run, strict=strict)
    _RefreshCheckpoint(output).complete(_cleaning_steps(output, run))


def resume_refresh(
    raw: Dataset, output: Dataset, run: RunFolder, *, strict: bool = False
) -> set[str]:
    """Resume an interrupted refresh, and return the names of the tables that were reused.

    A table is reused only if the checkpoint marks its step complete; a partially written table is overwritten.
    """
    output.require_apart_from(raw)
    checkpoint = _RefreshCheckpoint(output.create())
    reused_tables = {table for table in checkpoint.completed() if output.has(table)}
    if not reused_tables.issuperset(STAGING_TABLES):
        reused_tables -= CLEANERS.keys()
    checkpoint.record(reused_tables)
    checkpoint.complete(_staging_steps(raw, output, run, strict))
    checkpoint.complete(_cleaning_steps(output, run))
    return reused_tables


def _staging_steps(
    raw: Dataset, output: Dataset, run: RunFolder, strict: bool
) -> dict[str, Step]:
    return {
        "student_temp": partial(staging.stage_students, raw, output, overwrite=True),
        "teacher_temp": partial(staging.stage_teachers, raw, output, overwrite=True),
        "class": partial(
            staging.stage_classes, raw, output, run, overwrite=True, strict=strict
        ),
        "teaches": partial(staging.stage_teaches, raw, output, overwrite=True),
        "takes_temp": partial(staging.stage_takes, raw, output, overwrite=True),
    }


def _cleaning_steps(output: Dataset, run: RunFolder) -> dict[str, Step]:
    return {table: partial(cleaner, output, run) for table, cleaner in CLEANERS.items()}


class _RefreshCheckpoint:
    """Tracks completed tables. The checkpoint is stored in the dataset's folder, so a reset clears it too."""

    def __init__(self, dataset: Dataset) -> None:
        self._journal = Journal(dataset.spark, f"{dataset.location()}/_progress")
        self._lock = Lock()

    def completed(self) -> list[str]:
        entry_number = self._journal.last_number()
        return self._journal.read(entry_number)["completed"] if entry_number else []

    def record(self, completed: Iterable[str]) -> None:
        self._journal.write(
            self._journal.last_number() + 1, {"completed": sorted(completed)}
        )

    def complete(self, steps: Mapping[str, Step]) -> None:
        """Run the steps for pending tables concurrently, checkpointing each as it finishes."""

        def run_and_checkpoint(table: str) -> None:
            steps[table]()
            with self._lock:
                self.record([*self.completed(), table])

        completed = self.completed()
        pending = [table for table in steps if table not in completed]
        run_concurrently(
            self._journal.spark,
            *(partial(run_and_checkpoint, table) for table in pending),
        )
