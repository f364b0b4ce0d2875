"""CLI subcommands. Each function defines one command, and its parameters become the command's options."""

import inspect
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.awards import loading, nominations
from tablewright.plans.awards import queries as award_queries
from tablewright.plans.awards.reports import create_leaderboard
from tablewright.plans.college import accounting, cleaning, refresh, rosters
from tablewright.plans.college import queries as college_queries
from tablewright.plans.college.constraints import check_constraints
from tablewright.plans.college.history import StudentHistory
from tablewright.plans.college.merges import EnrollmentTable, StudentTable
from tablewright.plans.college.publishing import PublishedCollege
from tablewright.plans.college.records import RAW_TABLES
from tablewright.plans.restaurants import menus, pay
from tablewright.plans.restaurants import queries as restaurant_queries
from tablewright.plans.upkeep import backup as backups
from tablewright.plans.upkeep import queries as upkeep_queries
from tablewright.plans.upkeep import tables as upkeep
from tablewright.sources import files
from tablewright.sources.dataset import Dataset
from tablewright.sources.raw import RAW_SCHEMAS
from tablewright.sources.run_folder import RunFolder
from tablewright.streaming import queries as stream_queries
from tablewright.streaming.awards import NominationsByRole, RoleNominationCounts
from tablewright.streaming.college import (
    CleanTakes,
    DailyEnrollment,
    OrphanClassNumbers,
    QuickDrops,
    StudentUpsert,
)
from tablewright.streaming.restaurants import AverageSalary

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        award_queries,
        college_queries,
        restaurant_queries,
        upkeep_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_FILE_JOBS = {
    "pairs": nominations.extract_acting,
    "groups": nominations.group_acting,
    "counts": nominations.count_from_file,
    "roles": nominations.split_by_role,
}
# Merge targets, each paired with the raw table that defines the schema of its batches.
_MERGED_TABLES = {
    "nomination-counts": (nominations.RunningCounts, "academy_award"),
    "students": (StudentTable, "new_student"),
    "student-history": (StudentHistory, "student_updates"),
    "enrollments": (EnrollmentTable, "enrollment_updates"),
}
_STREAMS = {
    "nominations-by-role": NominationsByRole,
    "role-counts": RoleNominationCounts,
    "student-upsert": StudentUpsert,
    "daily-enrollment": DailyEnrollment,
    "quick-drops": QuickDrops,
    "average-salary": AverageSalary,
}


def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    data_dir: str,
    save_to: str | None = None,
) -> None:
    """Run a job or report on a folder of raw tables; show the first rows, or save the full result as Parquet."""
    result = QUERIES[name](spark, data_dir)
    if save_to is None:
        result.show()
    else:
        result.write.parquet(save_to)


def award_text(
    spark: SparkSession, write: Literal[*_FILE_JOBS], input_path: str, output: RunFolder
) -> None:
    """Write the acting nominations of an award file as text: as pairs, groups, counts or by role."""
    _FILE_JOBS[write](spark, input_path, output)


def award_load(input_path: str, dataset: Dataset) -> None:
    """Load an award file into a typed table and quarantine invalid rows."""
    loading.load_award_file(input_path, dataset)


def nomination_count(dataset: Dataset, output: RunFolder) -> None:
    """Count the acting nominations in the dataset's award table."""
    nominations.count_from_table(dataset.read(loading.AWARD_TABLE), dataset, output)


def role_counts(
    input_path: str, dataset: Dataset, output: RunFolder, merge_case: bool = False
) -> None:
    """Count the nominations in an award file and write one table per role."""
    nominations.count_by_role(input_path, dataset, output, merge_case=merge_case)


def leaderboard(dataset: Dataset) -> None:
    """Create the view that ranks the nominees in the dataset's award table, and show its top rows."""
    create_leaderboard(dataset).show()


def college_stage(
    raw: Dataset,
    dataset: Dataset,
    output: RunFolder,
    reset: bool = True,
    strict: bool = False,
) -> None:
    """Reset a dataset and load the five staging tables."""
    refresh.rebuild_staging(raw, dataset, output, reset=reset, strict=strict)


def college_clean(
    dataset: Dataset,
    output: RunFolder,
    table: Literal["all", *cleaning.CLEANERS] = "all",
) -> None:
    """Build the cleaned student, teacher and takes tables, or just one of them, from a dataset's staging tables."""
    cleaning.CLEANERS.get(table, cleaning.run_cleaners)(dataset, output)


def college_refresh(
    raw: Dataset,
    dataset: Dataset,
    output: RunFolder,
    resume: bool = False,
    strict: bool = False,
) -> None:
    """Run a full refresh of the normalized dataset, or resume an interrupted one."""
    job = refresh.resume_refresh if resume else refresh.refresh
    job(raw, dataset, output, strict=strict)


def college_check(dataset: Dataset) -> None:
    """Show how many rows in the normalized dataset violate each primary and foreign key constraint."""
    check_constraints(dataset).show(truncate=False)


def college_account(raw: Dataset, dataset: Dataset, save_to: str | None = None) -> None:
    """Reconcile raw row counts with each final table and show a summary; fail if a stored table does not match."""
    reconciliation = accounting.reconcile_row_counts(raw, dataset)
    accounting.summarize_reconciliation(reconciliation, dataset).show()
    if save_to is not None:
        reconciliation.write.parquet(save_to)


def college_rosters(dataset: Dataset, output: RunFolder) -> None:
    """Store the roster of teachers and students for each class in the normalized dataset."""
    rosters.store_rosters(dataset, output)


def college_publish(
    spark: SparkSession,
    raw: Dataset,
    name: str,
    folder: str,
    output: RunFolder,
    max_shrinkage: float = 1.0,
) -> None:
    """Publish a new version of the normalized dataset without affecting active readers, and print its name."""
    print(
        PublishedCollege(spark, name, folder)
        .publish(raw, output, max_shrinkage=max_shrinkage)
        .name
    )


def class_count(dataset: Dataset, overwrite: bool = False) -> None:
    """Create a working copy of the raw class table and store its row count."""
    upkeep.copy_and_count_classes(dataset, overwrite=overwrite)


def dept_count_log(
    dataset: Dataset, dept: str = "CS", table: str = upkeep.COPY_TABLE
) -> None:
    """Append one department's class row count to the log."""
    upkeep.log_department_count(dataset.read(table), dataset, dept)


def backup(
    source: Dataset,
    to: Dataset,
    tables: tuple[str, ...] = RAW_TABLES,
    overwrite: bool = False,
) -> None:
    """Copy tables into a backup dataset, and show a summary of the copies."""
    backups.back_up(source, to, tables, overwrite=overwrite).show()


def restore(dataset: Dataset, table: str, from_backup: Dataset) -> None:
    """Restore a table from its backup, and show how the two differed."""
    backups.restore(dataset, from_backup, table).show()


def restaurant_foods(dataset: Dataset) -> None:
    """Store one row per food item on each menu in the dataset's restaurant table."""
    menus.store_foods(dataset.read("restaurant"), dataset)


def average_salary(dataset: Dataset) -> None:
    """Store the mean salary per employer from the dataset's employee table."""
    pay.store_average_salary(dataset.read("employee"), dataset)


def merge(
    spark: SparkSession,
    into: Literal[*_MERGED_TABLES],
    folder: str,
    batch: str,
    batch_id: str | None = None,
    save_to: str | None = None,
) -> None:
    """Merge a Parquet batch into the table in a folder. Idempotent per batch id, which defaults to the batch path."""
    table_cls, raw_table = _MERGED_TABLES[into]
    table = table_cls(spark, folder)
    table.merge(
        batch_id or files.qualified(spark, batch),
        spark.read.schema(RAW_SCHEMAS[raw_table]).parquet(batch),
    )
    if save_to is not None:
        table.read().write.parquet(save_to)


def load_enrollments(spark: SparkSession, raw: Dataset, folder: str) -> None:
    """Load the raw enrollments into a folder as the initial snapshot for later merges."""
    EnrollmentTable(spark, folder).load(raw.read("current_student"))


def stream(
    spark: SparkSession,
    job: Literal[*_STREAMS],
    inbox: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Run a streaming job on the data available in its inbox, or keep it running at a trigger interval."""
    _STREAMS[job](spark, inbox, folder).run(every)


def stream_takes(
    spark: SparkSession,
    inbox: str,
    folder: str,
    class_table: str,
    every: str | None = None,
) -> None:
    """Clean incoming enrollments against a class table, specified as dataset.table."""
    CleanTakes(spark, inbox, folder, spark.table(class_table)).run(every)


def stream_orphans(
    spark: SparkSession,
    inbox: str,
    folder: str,
    class_inbox: str,
    every: str | None = None,
) -> None:
    """Track the class numbers in incoming enrollments that have no matching class yet."""
    OrphanClassNumbers(spark, inbox, folder, class_inbox).run(every)


COMMANDS = (
    query,
    award_text,
    award_load,
    nomination_count,
    role_counts,
    leaderboard,
    college_stage,
    college_clean,
    college_refresh,
    college_check,
    college_account,
    college_rosters,
    college_publish,
    class_count,
    dept_count_log,
    backup,
    restore,
    restaurant_foods,
    average_salary,
    merge,
    load_enrollments,
    stream,
    stream_takes,
    stream_orphans,
)
