"""Streaming jobs that process incoming enrollments, classes and update feeds."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.columns import all_not_null
from tablewright.functions.dates import interval
from tablewright.operators.dedup import newest_by_key, union_with_source
from tablewright.operators.grouping import sum_by
from tablewright.operators.integrity import repair_foreign_key
from tablewright.operators.pairs import salted_join
from tablewright.plans.college.feeds import MAX_DELAY, is_late
from tablewright.plans.college.history import UPDATE_SCHEMA, clean_updates
from tablewright.plans.college.records import (
    TAKES_SCHEMA,
    UPDATE_ORDER,
    extract_enrollments,
    without_section,
)
from tablewright.schemas import as_struct
from tablewright.scratch import materialize
from tablewright.session import run_concurrently
from tablewright.sources.merged_table import COMMIT, MergedTable
from tablewright.sources.raw import RAW_SCHEMAS
from tablewright.streaming.job import StreamJob, build_dedup_writer, build_merge_writer

QUICK_DROP_SCHEMA = "add_id bigint, drop_id bigint, sid string, cno string, added_at timestamp_ntz, dropped_at timestamp_ntz"

# Updates are bucketed by event date, so a batch of any size touches few buckets.
_DAY_NUMBER = "unix_date(update_day)"


@dataclass(frozen=True)
class CleanTakes(StreamJob):
    """Appends deduplicated enrollments, with their class numbers repaired against ``classes``."""

    classes: DataFrame

    def writers(self) -> dict[str, DataStreamWriter]:
        enrollments = extract_enrollments(
            self._arriving_rows("current_student")
        ).withColumnRenamed("cno", "raw_cno")
        return {"takes": build_dedup_writer(enrollments, self._takes, self._repair)}

    def result(self) -> DataFrame:
        """Return the cleaned enrollments."""
        return self._takes.read().drop("raw_cno")

    def _repair(self, _: str, enrollments: DataFrame) -> DataFrame:
        return repair_foreign_key(
            enrollments.withColumn("cno", F.col("raw_cno")),
            self.classes,
            "cno",
            without_section,
        )

    @property
    def _takes(self) -> MergedTable:
        schema = f"{TAKES_SCHEMA}, raw_cno string"
        return MergedTable.appended(
            self.spark, f"{self.folder}/takes", schema, ["sid", "raw_cno", "grade"]
        )


@dataclass(frozen=True)
class OrphanClassNumbers(StreamJob):
    """Tracks class numbers that enrollments reference but that have not yet arrived in ``class_inbox``.

    The two streams are unioned and aggregated rather than joined, so the state is one row per class number
    regardless of how many enrollments are unmatched.
    """

    class_inbox: str

    def writers(self) -> dict[str, DataStreamWriter]:
        streams = {
            "enrollment": self._arriving_rows("current_student").select("cno"),
            "class": self._arriving_rows("raw_class", self.class_inbox).select("cno"),
        }
        is_class = F.col("source") == "class"
        orphan_count = (
            F.when(F.bool_or(is_class), 0)
            .otherwise(F.count_if(~is_class))
            .alias("waiting_rows")
        )
        counts = (
            union_with_source(streams, "source")
            .where(F.isnotnull("cno"))
            .groupBy("cno")
            .agg(orphan_count)
        )
        return {"orphans": build_merge_writer(counts, self._orphans)}

    def result(self) -> DataFrame:
        """Return each unmatched ``cno`` with its ``waiting_rows`` count."""
        return _filter_unresolved_orphans(self._orphans.read())

    @property
    def _orphans(self) -> MergedTable:
        def combine(df: DataFrame) -> DataFrame:
            return _filter_unresolved_orphans(newest_by_key(df, ["cno"], [COMMIT]))

        return MergedTable(
            self.spark,
            f"{self.folder}/orphans",
            "cno string, waiting_rows bigint",
            ["cno"],
            combine,
        )


def _filter_unresolved_orphans(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("waiting_rows") > 0)


class StudentUpsert(StreamJob):
    """Upserts each student's latest record. The target table is the only state; updates may arrive out of order."""

    def writers(self) -> dict[str, DataStreamWriter]:
        updates = self._arriving_rows("student_updates")
        return {
            "students": build_merge_writer(
                clean_updates(updates), self._students, self._students.combine
            ),
            "quarantine": self._appending(updates.where(F.isnull("sid")), "quarantine"),
        }

    def result(self) -> DataFrame:
        """Return the latest record for each student, with the metadata of its source update."""
        return self._students.read()

    def quarantine(self) -> DataFrame:
        """Return the updates with a null ``sid``."""
        return self._appended("quarantine", RAW_SCHEMAS["student_updates"])

    @property
    def _students(self) -> MergedTable:
        return MergedTable.upserted(
            self.spark, f"{self.folder}/students", UPDATE_SCHEMA, ["sid"], UPDATE_ORDER
        )


@dataclass(frozen=True)
class DailyEnrollment(StreamJob):
    """Counts adds and drops per day and class. Updates later than ``max_delay`` are counted and stored separately."""

    max_delay: timedelta = MAX_DELAY

    def writers(self) -> dict[str, DataStreamWriter]:
        updates = self._arriving_rows("enrollment_updates").withColumn(
            "update_day", F.to_date("updated_at")
        )
        adds_and_drops = updates.where(
            F.isnotnull("cno") & F.col("kind").isin("add", "drop")
        )
        return {
            "counts": build_dedup_writer(adds_and_drops, self._counted, self._count)
        }

    def result(self) -> DataFrame:
        """Return the ``adds``, ``drops`` and ``late_updates`` counts per ``update_day`` and class."""
        return self._counts.read()

    def late_updates(self) -> DataFrame:
        """Return the deduplicated late-arriving updates."""
        return self._late.read()

    def _count(self, batch_id: str, updates: DataFrame) -> DataFrame:
        is_late_update = is_late(self.max_delay)
        counts = updates.groupBy("update_day", "cno").agg(
            F.count_if(~is_late_update & (F.col("kind") == "add")).alias("adds"),
            F.count_if(~is_late_update & (F.col("kind") == "drop")).alias("drops"),
            F.count_if(is_late_update).alias("late_updates"),
        )
        run_concurrently(
            self.spark,
            partial(self._counts.merge, batch_id, counts),
            partial(self._late.merge, batch_id, updates.where(is_late_update)),
        )
        return updates

    @property
    def _counts(self) -> MergedTable:
        schema = "update_day date, cno string, adds bigint, drops bigint, late_updates bigint"
        keys = ["update_day", "cno"]
        sum_counts = partial(
            sum_by, keys=keys, values=["adds", "drops", "late_updates"]
        )
        return MergedTable(
            self.spark,
            f"{self.folder}/counts",
            schema,
            keys,
            sum_counts,
            bucket_by=_DAY_NUMBER,
        )

    @property
    def _late(self) -> MergedTable:
        return MergedTable.appended(
            self.spark,
            f"{self.folder}/late",
            RAW_SCHEMAS["enrollment_updates"],
            ["update_id"],
        )

    @property
    def _counted(self) -> MergedTable:
        schema = "update_day date, update_id bigint"
        return MergedTable.appended(
            self.spark,
            f"{self.folder}/counted",
            schema,
            as_struct(schema).names,
            _DAY_NUMBER,
        )


class QuickDrops(StreamJob):
    """Appends each add/drop pair where a student drops a class within one day of adding it.

    A pair is emitted once both updates have arrived, in either order. Each update is joined only to stored updates
    from the same or the adjacent day, and the join is salted to spread skewed student/class keys across tasks.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        updates = self._arriving_rows("enrollment_updates").withColumn(
            "update_day", F.to_date("updated_at")
        )
        adds_and_drops = updates.where(
            all_not_null("sid", "cno") & F.col("kind").isin("add", "drop")
        ).drop("grade", "received_at")
        return {
            "pairs": build_dedup_writer(
                adds_and_drops, self._updates("update_id"), self._pair
            )
        }

    def result(self) -> DataFrame:
        """Return the add/drop pairs found so far."""
        return self._pairs.read()

    def _pair(self, batch_id: str, new_updates: DataFrame) -> DataFrame:
        day = F.col("update_day")
        is_add = F.col("kind") == "add"
        lookup_days = F.explode(
            F.array(day, F.date_add(day, F.when(is_add, 1).otherwise(-1)))
        )
        stored_updates = self._updates("sid", "cno").read_keys(
            new_updates.withColumn("update_day", lookup_days)
        )
        updates = materialize(
            union_with_source({"new": new_updates, "stored": stored_updates}, "age")
        )

        # Join stored adds only to new drops to avoid emitting duplicate pairs.
        drop_sources = F.explode(
            F.when(F.col("age") == "new", F.lit(["new", "stored"])).otherwise(
                F.lit(["new"])
            )
        )
        join_key = F.struct("sid", "cno", "update_day", "age")
        adds = (
            updates.where(is_add)
            .withColumn("age", drop_sources)
            .select(join_key, "update_id", "updated_at")
        )
        drops = (
            updates.where(~is_add)
            .withColumn("update_day", lookup_days)
            .select(join_key, "update_id", "updated_at")
        )
        joined = salted_join(
            adds.toDF("key", "add_id", "added_at"),
            drops.toDF("key", "drop_id", "dropped_at"),
            "key",
        )
        is_quick_drop = F.col("dropped_at").between(
            F.col("added_at"), F.col("added_at") + interval(timedelta(days=1))
        )
        self._pairs.merge(
            batch_id, joined.where(is_quick_drop).select("*", "key.sid", "key.cno")
        )
        return new_updates

    def _updates(self, *keys: str) -> MergedTable:
        """Return the table of all adds and drops so far, keyed by ``update_day`` and ``keys``."""
        schema = "update_id bigint, sid string, cno string, kind string, updated_at timestamp_ntz, update_day date"
        return MergedTable.appended(
            self.spark,
            f"{self.folder}/updates",
            schema,
            ["update_day", *keys],
            _DAY_NUMBER,
        )

    @property
    def _pairs(self) -> MergedTable:
        return MergedTable.appended(
            self.spark, f"{self.folder}/pairs", QUICK_DROP_SCHEMA, ["add_id", "drop_id"]
        )
