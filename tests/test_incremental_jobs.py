"""Test that incremental jobs give the same result regardless of batch boundaries, order and replays."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tablewright.plans.awards.nominations import RunningCounts
from tablewright.plans.awards.sql import NOMINATION_COUNTS
from tablewright.plans.college import history
from tablewright.plans.college.merges import EnrollmentTable, StudentTable
from tablewright.plans.college.sql import STUDENT_VERSIONS
from tablewright.sources.raw import read_raw
from tests.odd_rows import (
    ACADEMY_AWARD,
    BIG_ID,
    ENROLLMENT_UPDATES,
    STUDENT_UPDATES,
    feed_timestamp,
)
from tests.support import assert_matches_sql, to_multiset

parametrize_load_order = pytest.mark.parametrize("order", [[0, 1, 2, 0], [2, 1, 1, 0]])


def test_running_counts_skip_replayed_batches(spark, frame, odd_dir, tmp_path):
    for batch_id, is_new in [(0, True), (1, True), (0, False), (2, True), (2, False)]:
        batch = frame("academy_award", ACADEMY_AWARD[batch_id::3])
        assert RunningCounts(spark, str(tmp_path)).merge(str(batch_id), batch) is is_new
    assert_matches_sql(
        RunningCounts(spark, str(tmp_path)).read(), odd_dir, NOMINATION_COUNTS
    )


def test_student_intake_merge_is_idempotent(spark, frame, tmp_path):
    students = StudentTable(spark, str(tmp_path))
    current = frame(
        "new_student", [("S1", "A", "B", date(2000, 1, 1)), ("S2", "C", "D", None)]
    )
    students.merge("current", current)
    intake = frame(
        "new_student",
        [("S1", "A", None, None), ("S3", "E", "F", None), ("S3", "G", "H", None)],
    )
    by_last_name = [F.desc("lname")]
    assert dict(students.merge("intake", intake, by_last_name).collect()) == {
        "S1": "updated",
        "S3": "inserted",
    }
    assert dict(students.merge("again", intake, by_last_name).collect()) == {
        "S1": "unchanged",
        "S3": "unchanged",
    }
    assert dict(students.merge("current", current).collect()) == {
        "S1": "unchanged",
        "S2": "unchanged",
    }
    assert to_multiset(students.read()) == to_multiset(
        [("S1", "A", None, None), ("S2", "C", "D", None), ("S3", "G", "H", None)]
    )


@parametrize_load_order
def test_late_update_does_not_overwrite_newer_update(spark, frame, tmp_path, order):
    initial_rows = [
        (sid, None, None, None, "C1", grade)
        for sid in ("S1", "S2", "S3")
        for grade in ("A", None)
    ]
    EnrollmentTable(spark, str(tmp_path)).load(frame("current_student", initial_rows))
    for batch_id in order:
        table = EnrollmentTable(spark, str(tmp_path))
        table.merge(
            str(batch_id), frame("enrollment_updates", ENROLLMENT_UPDATES[batch_id::3])
        )
    assert to_multiset(table.read()) == to_multiset(
        [
            ("S2", "C1", "B", BIG_ID),
            ("S3", "C1", "A", None),
            ("S3", "C1", None, None),
            ("N9", "Z1-A", None, 7),
        ]
    )
    assert sorted(row.update_id for row in table.read_quarantine().collect()) == [
        8,
        9,
        10,
        11,
    ]


@parametrize_load_order
def test_history_handles_out_of_order_updates(spark, frame, odd_dir, tmp_path, order):
    for batch_id in order:
        student_history = history.StudentHistory(spark, str(tmp_path))
        student_history.merge(
            str(batch_id), frame("student_updates", STUDENT_UPDATES[batch_id::3])
        )
    assert_matches_sql(student_history.read(), odd_dir, STUDENT_VERSIONS)


def test_history_recovers_from_failure_between_writes(
    spark, frame, odd_dir, tmp_path, monkeypatch
):
    student_history = history.StudentHistory(spark, str(tmp_path))
    updates = frame("student_updates", STUDENT_UPDATES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history, "versions", lambda _: 1 / 0)
        student_history.merge("all", updates)
    student_history.merge("all", updates)
    assert_matches_sql(student_history.read(), odd_dir, STUDENT_VERSIONS)


def test_versions_match_sql_when_students_span_slices(spark, data_dir, like_a_cluster):
    updates = history.clean_updates(
        read_raw(spark, data_dir, "student_updates")
    ).distinct()
    assert_matches_sql(
        history.versions(updates, max_window_rows=1), data_dir, STUDENT_VERSIONS
    )


def test_student_as_of_join_uses_base_record_before_first_update(frame):
    dob = date(2000, 1, 2)
    students = [
        ("S1", "Ann", None, None),
        ("S1", "Ann", "Lee", dob),
        ("S2", "Bo", "Ek", None),
        (None, "N", "N", dob),
    ]
    name_change = (1, "S1", "Ann", "Wed", None, feed_timestamp(10), feed_timestamp(10))
    event_hours = [("S1", 9), ("S1", 10), ("S2", 11), ("S3", 11), (None, 11)]
    updates = [
        (update_id, sid, "C1", None, "add", feed_timestamp(hour), feed_timestamp(hour))
        for update_id, (sid, hour) in enumerate(event_hours)
    ]
    joined = history.join_student_as_of(
        frame("enrollment_updates", updates),
        frame("student_updates", [name_change]),
        frame("new_student", students),
    )
    assert joined.orderBy("update_id").select("fname", "lname", "dob").collect() == [
        ("Ann", "Lee", dob),
        ("Ann", "Wed", None),
        ("Bo", "Ek", None),
        (None, None, None),
        (None, None, None),
    ]
