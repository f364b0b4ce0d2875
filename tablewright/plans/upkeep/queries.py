"""End-to-end maintenance jobs that run on a folder of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.awards import nominations
from tablewright.plans.college import cleaning, staging
from tablewright.plans.college.records import RAW_TABLES, with_formatted_dob
from tablewright.plans.upkeep import backup, tables
from tablewright.plans.upkeep.dumps import list_grouped_members
from tablewright.plans.workspace import Workspace
from tablewright.session import run_concurrently
from tablewright.sources.raw import RAW_SCHEMAS
from tablewright.sources.text import read_records, write_records


def class_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a working copy of the raw class table."""
    return tables.copy_classes(Workspace(spark, data_dir).raw_dataset("raw_class"))


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw class table and store the copy's row count."""
    return tables.copy_and_count_classes(
        Workspace(spark, data_dir).raw_dataset("raw_class")
    )


def dept_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of CS class row counts after two daily runs: the first creates it and the second appends."""
    workspace = Workspace(spark, data_dir)
    college = workspace.dataset("college")
    tables.log_department_count(workspace.raw("raw_class"), college)
    return tables.log_department_count(workspace.raw("raw_class"), college)


def college_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the three raw college tables and summarize the copies."""
    workspace = Workspace(spark, data_dir)
    return backup.back_up(
        workspace.raw_dataset(*RAW_TABLES), workspace.dataset("backup"), RAW_TABLES
    )


def append_new_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new students to a working copy of the current student table, matching columns by name."""
    workspace = Workspace(spark, data_dir)
    college = workspace.dataset("college")
    college.create_table("all_students", workspace.raw("current_student"))
    return college.insert(
        "all_students", with_formatted_dob(workspace.raw("new_student"))
    )


def record_dump_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the raw student table as text and read it back losslessly."""
    workspace = Workspace(spark, data_dir)
    write_records(workspace.raw("current_student"), workspace.path("dump"))
    return read_records(spark, workspace.path("dump"), RAW_SCHEMAS["current_student"])


def grouped_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the student, teacher and award jobs, and list every member of every group from their dumps."""
    workspace = Workspace(spark, data_dir)
    raw = workspace.raw_dataset(*RAW_TABLES)
    output = workspace.dataset("audited")
    run = workspace.start_run()
    run_concurrently(
        spark,
        partial(staging.stage_students, raw, output),
        partial(staging.stage_teachers, raw, output),
    )
    run_concurrently(
        spark,
        partial(cleaning.clean_students, output, run),
        partial(cleaning.clean_teachers, output, run),
        partial(
            nominations.count_from_table,
            workspace.raw("academy_award"),
            output,
            run / "counts",
        ),
        partial(
            nominations.count_by_role,
            workspace.raw_text("award_lines"),
            output,
            run / "roles",
            merge_case=True,
        ),
    )
    return list_grouped_members(spark, run, run / "counts", run / "roles")
