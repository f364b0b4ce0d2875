"""Entry points that backfill each streaming job from a directory of raw tables.

Each table is delivered to the job's input directory in several batches. The job stops after each batch and
resumes from its checkpoint, as it would under a scheduler.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.workspace import Workspace
from tablewright.sources import files
from tablewright.sources.raw import raw_path
from tablewright.sources.replay import deliver
from tablewright.streaming.awards import NominationsByRole, RoleNominationCounts
from tablewright.streaming.college import (
    CleanTakes,
    DailyEnrollment,
    OrphanClassNumbers,
    QuickDrops,
    StudentUpsert,
)
from tablewright.streaming.job import StreamJob
from tablewright.streaming.restaurants import AverageSalary

INPUT_BYTES_PER_STATE_PARTITION = 4 * 1024**3


def _new_job(
    workspace: Workspace, job_type: type[StreamJob], table: str, *job_args: object
) -> StreamJob:
    """Create a job with one state partition per core, or more if the source table's size requires it."""
    table_bytes = files.size_in_bytes(
        workspace.spark, raw_path(workspace.data_dir, table)
    )
    partitions = max(
        workspace.spark.sparkContext.defaultParallelism,
        table_bytes // INPUT_BYTES_PER_STATE_PARTITION,
    )
    return job_type(
        workspace.spark,
        workspace.path("inbox"),
        workspace.path("job"),
        *job_args,
        state_partitions=partitions
    )


def _run_over_feeds(job: StreamJob, *feeds: Iterator[str]) -> DataFrame:
    """Run the job each time the feeds deliver a batch, and return its final result."""
    for _ in zip(*feeds, strict=True):
        job.run()
    return job.result()


def _backfill(
    workspace: Workspace,
    job_type: type[StreamJob],
    table: str,
    file_format: str = "parquet",
) -> DataFrame:
    job = _new_job(workspace, job_type, table)
    return _run_over_feeds(job, deliver(workspace.raw(table), job.inbox, file_format))


def stream_nominations_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route award lines to the actor and actress outputs as their files arrive."""
    return _backfill(
        Workspace(spark, data_dir), NominationsByRole, "award_lines", "text"
    )


def stream_role_nomination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the nomination counts per role and name as award files arrive."""
    return _backfill(
        Workspace(spark, data_dir), RoleNominationCounts, "award_lines", "text"
    )


def stream_average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the average salary per employer as employee rows arrive."""
    return _backfill(Workspace(spark, data_dir), AverageSalary, "employee")


def stream_student_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each student's latest record, handling late, out-of-order and duplicate updates."""
    return _backfill(Workspace(spark, data_dir), StudentUpsert, "student_updates")


def stream_daily_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds and drops per class and day, tracking late updates separately."""
    return _backfill(Workspace(spark, data_dir), DailyEnrollment, "enrollment_updates")


def stream_quick_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who drop a class within a day of adding it."""
    return _backfill(Workspace(spark, data_dir), QuickDrops, "enrollment_updates")


def stream_clean_takes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming enrollments and repair their class numbers."""
    workspace = Workspace(spark, data_dir)
    job = _new_job(workspace, CleanTakes, "current_student", workspace.raw("raw_class"))
    return _run_over_feeds(job, deliver(workspace.raw("current_student"), job.inbox))


def stream_orphan_class_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track unmatched class numbers as both enrollments and classes arrive."""
    workspace = Workspace(spark, data_dir)
    job = _new_job(
        workspace, OrphanClassNumbers, "current_student", workspace.path("class_inbox")
    )
    enrollment_feed = deliver(workspace.raw("current_student"), job.inbox)
    return _run_over_feeds(
        job, enrollment_feed, deliver(workspace.raw("raw_class"), job.class_inbox)
    )
