"""SCD Type 2 student history: every version of each record, with its validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordered import MAX_WINDOW_ROWS, OrderedGroups, as_of_join
from tablewright.plans.college.records import (
    STUDENT_COLUMNS,
    STUDENT_SCHEMA,
    UPDATE_ORDER,
    keep_most_complete,
    with_parsed_dob,
)
from tablewright.sources.merged_table import COMMIT, MergedTable

UPDATE_SCHEMA = f"{STUDENT_SCHEMA}, updated_at timestamp_ntz, update_id bigint"
HISTORY_SCHEMA = (
    "sid string, version_number int, fname string, lname string, dob date, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def clean_updates(student_updates: DataFrame) -> DataFrame:
    """Drop updates with a null ``sid`` and parse the date of birth."""
    return with_parsed_dob(
        student_updates.where(F.isnotnull("sid")).select(
            *STUDENT_COLUMNS, *UPDATE_ORDER
        )
    )


def versions(updates: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS) -> DataFrame:
    """Build one version per update that changes a student's record.

    ``updates`` must hold the complete set of cleaned, deduplicated updates for each student it includes.
    """
    tracked_fields = F.struct("fname", "lname", "dob")
    return (
        OrderedGroups.of(updates, ["sid"], UPDATE_ORDER, max_window_rows)
        .with_previous("record_before", tracked_fields)
        .where(~tracked_fields.eqNullSafe(F.col("record_before")))
        .with_running_sum("version_number", F.lit(1))
        .with_next("valid_to", F.col("updated_at"))
        .rows.withColumnRenamed("updated_at", "valid_from")
        .select(
            "sid",
            F.col("version_number").cast("int"),
            "fname",
            "lname",
            "dob",
            "valid_from",
            "valid_to",
        )
    )


def join_student_as_of(
    enrollment_updates: DataFrame, student_updates: DataFrame, students: DataFrame
) -> DataFrame:
    """Each enrollment update once, with the student's name and birth date as they were when it was made.

    That is what the student feed had last sent by then, or else the most complete of the records in ``students``.
    """
    initial_snapshot = keep_most_complete(students.where(F.isnotnull("sid")), "sid")
    student_states = (
        clean_updates(student_updates)
        .distinct()
        .unionByName(initial_snapshot, allowMissingColumns=True)
    )
    return as_of_join(
        enrollment_updates.distinct(), student_states, ["sid"], UPDATE_ORDER
    )


class StudentHistory:
    """An SCD Type 2 table, stored in a folder, that accepts update batches in any order.

    A late-arriving update can turn a previous no-op update into a new version, so all updates are retained
    and the history is recomputed for each student in a batch. Additional updates never reduce the
    number of versions, so upserting by version number leaves no stale rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._updates = MergedTable(
            spark,
            f"{folder}/updates",
            UPDATE_SCHEMA,
            ["sid"],
            lambda df: df.drop(COMMIT).distinct(),
        )
        self._versions = MergedTable.upserted(
            spark, f"{folder}/versions", HISTORY_SCHEMA, ["sid", "version_number"]
        )

    def merge(self, batch_id: str, student_updates: DataFrame) -> None:
        """Merge a batch idempotently. After a failure, retry with the same batch."""
        batch = clean_updates(student_updates)
        self._updates.merge(batch_id, batch.distinct())
        self._versions.merge(batch_id, versions(self._updates.read_keys(batch)))

    def read(self) -> DataFrame:
        """Return all versions. Each student's current version has a null ``valid_to``."""
        return self._versions.read()
