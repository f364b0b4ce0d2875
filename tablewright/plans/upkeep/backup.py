"""Back up tables to a separate dataset and restore them from it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tablewright.errors import require_no_rows
from tablewright.operators.compare import checksum, count_differences
from tablewright.operators.dedup import union_with_source
from tablewright.operators.profiling import summarize_table
from tablewright.scratch import materialize
from tablewright.session import run_concurrently
from tablewright.sources.dataset import Dataset


def back_up(
    source: Dataset, backup: Dataset, tables: Sequence[str], *, overwrite: bool = False
) -> DataFrame:
    """Copy tables into the backup dataset and return a summary of each copy.

    Unless ``overwrite`` is set, an existing copy fails the job before anything is written.
    """
    backup.require_apart_from(source)
    source.require_present(*tables)
    if not overwrite:
        backup.require_absent(*tables)
    backup.create()
    copy_steps = (
        partial(backup.create_table, table, source.read(table), overwrite=overwrite)
        for table in tables
    )
    run_concurrently(backup.spark, *copy_steps)
    return union_with_source(
        {table: summarize_table(backup.read(table)) for table in tables}, "table_name"
    )


def diff_against_backup(live: Dataset, backup: Dataset, table: str) -> DataFrame:
    """Return the records whose ``backup_copies`` and ``live_copies`` counts differ."""
    return count_differences(
        {"backup_copies": backup.read(table), "live_copies": live.read(table)}
    )


def verify(live: Dataset, backup: Dataset, table: str) -> None:
    """Raise `BadRowsError` if a table differs from its backup. Rows are compared only if checksums differ."""
    checksums = run_concurrently(
        live.spark,
        *(partial(checksum, dataset.read(table)) for dataset in (live, backup)),
    )
    if len(set(checksums)) > 1:
        require_no_rows(
            diff_against_backup(live, backup, table), f"{table} differs from its backup"
        )


def restore(live: Dataset, backup: Dataset, table: str) -> DataFrame:
    """Restore and verify a corrupt or missing table, and return its pre-restore `diff_against_backup` result."""
    live.require_apart_from(backup)
    if not live.create().has(table):
        live.create_table(table, backup.read(table).limit(0))
    diff_df = materialize(diff_against_backup(live, backup, table))
    live.create_table(table, backup.read(table), overwrite=True)
    verify(live, backup, table)
    return diff_df
