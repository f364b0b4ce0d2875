"""Student and enrollment tables that are merged incrementally instead of being rebuilt."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.operators.dedup import dedup_by_key, newest_by_key
from tablewright.operators.joins import lookup
from tablewright.plans.college.records import (
    STUDENT_COLUMNS,
    STUDENT_SCHEMA,
    TAKES_SCHEMA,
    UPDATE_ORDER,
    extract_enrollments,
)
from tablewright.scratch import materialize
from tablewright.session import run_concurrently
from tablewright.sources.merged_table import COMMIT, MergedTable
from tablewright.sources.raw import RAW_SCHEMAS

UPDATE_KINDS = ("add", "drop", "grade")


class StudentTable:
    """A folder-backed table with one record per student. An upsert replaces the entire stored record."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergedTable.upserted(spark, folder, STUDENT_SCHEMA, ["sid"])

    def merge(
        self, batch_id: str, students: DataFrame, order_by: Sequence[Column] = ()
    ) -> DataFrame:
        """Upsert students and return each sid's ``outcome``: inserted, updated or unchanged.

        The batch is deduplicated on sid, keeping the first record by ``order_by`` (default: ascending name and date).
        Only new or changed records are written, and replaying an already merged batch is a no-op.
        """
        incoming = dedup_by_key(
            students.select(*STUDENT_COLUMNS).where(F.isnotnull("sid")),
            ["sid"],
            order_by,
        )
        record = F.struct(*STUDENT_COLUMNS)
        stored = self._table.read_keys(students).select("sid", record.alias("stored"))
        is_unchanged = F.lit(self._table.has_merged(batch_id)) | (
            F.col("stored") == record
        )
        outcome = (
            F.when(is_unchanged, "unchanged")
            .when(F.isnull("stored"), "inserted")
            .otherwise("updated")
        )
        classified = materialize(
            lookup(incoming, stored, ["sid"]).select(
                *STUDENT_COLUMNS, outcome.alias("outcome")
            )
        )
        self._table.merge(batch_id, classified.where(F.col("outcome") != "unchanged"))
        return classified.select("sid", "outcome")

    def read(self) -> DataFrame:
        """Return the stored student records."""
        return self._table.read()


class EnrollmentTable:
    """A folder-backed enrollment table that keeps the latest update per student and class.

    A drop is stored as a tombstone, so an older, late-arriving update cannot undo it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            f"{TAKES_SCHEMA}, update_id bigint, updated_at timestamp_ntz, kind string"
        )
        self._table = MergedTable(
            spark, f"{folder}/takes", schema, ["sid", "cno"], _keep_latest_update_rows
        )
        self._quarantine = MergedTable.upserted(
            spark,
            f"{folder}/quarantine",
            RAW_SCHEMAS["enrollment_updates"],
            ["update_id"],
        )

    def load(self, current_student: DataFrame) -> None:
        """Load the initial enrollment snapshot, unless it has already been loaded."""
        null_update_columns = dict.fromkeys(
            ["update_id", "updated_at", "kind"], F.lit(None)
        )
        self._table.merge(
            "initial load",
            extract_enrollments(current_student)
            .distinct()
            .withColumns(null_update_columns),
        )

    def merge(self, batch_id: str, updates: DataFrame) -> None:
        """Apply a batch idempotently. Updates that lack a student, a class or a known kind are quarantined."""
        is_valid = all_not_null("sid", "cno", "kind") & F.col("kind").isin(
            *UPDATE_KINDS
        )
        latest_updates = newest_by_key(
            updates.where(is_valid), ["sid", "cno"], UPDATE_ORDER
        )
        run_concurrently(
            updates.sparkSession,
            partial(self._table.merge, batch_id, latest_updates),
            partial(
                self._quarantine.merge, batch_id, updates.where(~is_valid).distinct()
            ),
        )

    def read(self) -> DataFrame:
        """Return the active enrollments, each with the ``update_id`` that last wrote it, if any."""
        return (
            self._table.read()
            .where(~F.col("kind").eqNullSafe("drop"))
            .select("sid", "cno", "grade", "update_id")
        )

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined updates, deduplicated."""
        return self._quarantine.read()


def _keep_latest_update_rows(rows: DataFrame) -> DataFrame:
    """Keep the latest rows per (sid, cno). Initial rows tie on null update columns, so all stay until an update arrives."""
    newest_first = Window.partitionBy("sid", "cno").orderBy(
        *(F.desc(col_name) for col_name in UPDATE_ORDER)
    )
    return (
        rows.withColumn("rank", F.rank().over(newest_first))
        .where("rank = 1")
        .drop("rank", COMMIT)
        .distinct()
    )
