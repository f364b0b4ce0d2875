"""Tests for streaming jobs: state across micro-batches, crash recovery and side outputs."""

import os
import re
import time
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.sources.merged_table import MergedTable
from tablewright.streaming.awards import NominationsByRole
from tablewright.streaming.college import (
    CleanTakes,
    DailyEnrollment,
    OrphanClassNumbers,
    QuickDrops,
    StudentUpsert,
)
from tablewright.streaming.job import STATE_SETTINGS
from tablewright.streaming.restaurants import AverageSalary
from tablewright.streaming.sql import DAILY_ENROLLMENT_COUNTS, QUICK_DROPS
from tests.odd_rows import (
    ENROLLMENT_UPDATES,
    RAW_CLASS,
    STUDENT_UPDATES,
    feed_timestamp,
)
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture
def folders(spark, tmp_path):
    """Return the Spark session, an empty input directory and the job directory."""
    (tmp_path / "inbox").mkdir()
    return spark, str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.fixture
def arrive(frame):
    return (
        lambda input_dir, table, rows: frame(table, rows)
        .coalesce(1)
        .write.parquet(input_dir, mode="append")
    )


def make_enrollment_rows(*class_numbers):
    return [("S1", None, None, None, cno, None) for cno in class_numbers]


def test_crash_between_merge_and_checkpoint_does_not_double_count(
    folders, arrive, odd_dir, monkeypatch
):
    job = DailyEnrollment(*folders)
    original_merge = MergedTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise RuntimeError("made-up failure")

    arrive(job.inbox, "enrollment_updates", ENROLLMENT_UPDATES[:6])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(MergedTable, "merge", merge_and_crash)
        job.run()
    assert job.spark.streams.active == []
    arrive(job.inbox, "enrollment_updates", ENROLLMENT_UPDATES)
    job.run()
    assert_matches_sql(job.result(), odd_dir, DAILY_ENROLLMENT_COUNTS)
    assert sorted(row.update_id for row in job.late_updates().collect()) == [2, 4]


def test_running_job_updates_result_without_leaking_session_config(folders, arrive):
    job = AverageSalary(*folders)
    (query,) = job.start(every="100 milliseconds")
    try:
        for salary, expected in [(1, (7, 1, 1)), (2, (7, 2, Decimal("1.5")))]:
            arrive(job.inbox, "employee", [(7, Decimal(salary), None, None)])
            query.processAllAvailable()
            assert job.result().collect() == [expected]
    finally:
        query.stop()
    assert all(job.spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_backlog_is_deduplicated_across_size_limited_batches(folders, arrive, frame):
    job = CleanTakes(*folders, frame("raw_class", RAW_CLASS), max_bytes_per_batch=1)
    arrive(job.inbox, "current_student", make_enrollment_rows("C1", "C1-A"))
    arrive(job.inbox, "current_student", make_enrollment_rows("C1-A", "C2-H"))
    job.run()
    assert len(list(Path(job.folder, "progress/takes/commits").glob("[0-9]*"))) == 2
    assert to_multiset(job.result().select("cno")) == to_multiset(
        zip(["C1", "C1", "C2-H"])
    )


def test_orphan_class_number_is_permanently_removed_when_class_arrives(
    folders, arrive, tmp_path
):
    job = OrphanClassNumbers(*folders, str(tmp_path / "classes"))
    for class_rows, expected in [
        ([], {"C1": 1, "X": 1}),
        (RAW_CLASS, {"X": 2}),
        ([], {"X": 3}),
        ([], {"X": 4}),
    ]:
        arrive(job.inbox, "current_student", make_enrollment_rows("C1", "X"))
        arrive(job.class_inbox, "raw_class", class_rows)
        job.run()
        assert dict(job.result().collect()) == expected


def test_drop_event_matches_late_arriving_add_event(folders, arrive):
    job = QuickDrops(*folders)
    drop_event = (2, "S1", "C1", None, "drop", feed_timestamp(24), feed_timestamp(24))
    add_event = (1, "S1", "C1", None, "add", feed_timestamp(0), feed_timestamp(9000))
    for updates, expected_count in [
        (
            [
                drop_event,
                (
                    3,
                    "S2",
                    "C1",
                    None,
                    "add",
                    feed_timestamp(8000),
                    feed_timestamp(8000),
                ),
            ],
            0,
        ),
        ([add_event], 1),
        ([add_event, drop_event], 1),
    ]:
        arrive(job.inbox, "enrollment_updates", updates)
        job.run()
        assert job.result().count() == expected_count


def test_crash_between_writing_pairs_and_updates_does_not_create_duplicates(
    folders, arrive, odd_dir, monkeypatch
):
    job = QuickDrops(*folders)
    original_merge = MergedTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise RuntimeError("made-up failure")

    arrive(job.inbox, "enrollment_updates", ENROLLMENT_UPDATES[:3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(MergedTable, "merge", merge_and_crash)
        job.run()
    arrive(job.inbox, "enrollment_updates", ENROLLMENT_UPDATES)
    job.run()
    assert_matches_sql(job.result(), odd_dir, QUICK_DROPS)


@pytest.mark.parametrize("job_type", [CleanTakes, DailyEnrollment, QuickDrops])
def test_deduplication_uses_single_adaptive_query_without_python_udfs(
    folders, arrive, frame, written_plans, job_type
):
    if job_type is CleanTakes:
        job = CleanTakes(*folders, frame("raw_class", RAW_CLASS))
        arrive(job.inbox, "current_student", make_enrollment_rows("C1"))
    else:
        job = job_type(*folders)
        arrive(job.inbox, "enrollment_updates", ENROLLMENT_UPDATES)
    (query,) = job.start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert all(
        "AdaptiveSparkPlan" in plan for plan in written_plans if "Exchange" in plan
    )
    assert not re.search(
        "Python|InArrow|InPandas",
        "".join([query._jsq.explainInternal(False), *written_plans]),
    )


def test_updates_without_student_id_are_quarantined(folders, arrive):
    job = StudentUpsert(*folders)
    arrive(job.inbox, "student_updates", STUDENT_UPDATES)
    job.run()
    job.run()
    assert to_multiset(job.quarantine()) == to_multiset(STUDENT_UPDATES[-1:])


def test_new_file_with_old_mtime_is_processed(folders):
    job = NominationsByRole(*folders)
    for name, days_old in [("new", 0), ("old", 400)]:
        path = Path(job.inbox, f"{name}.tsv")
        path.write_text(f"1990\tACTOR\tTrue\t{name}")
        os.utime(path, (0, time.time() - days_old * 86_400))
        job.run()
    assert to_multiset(job.result()) == to_multiset(
        [("actor", "new"), ("actor", "old")]
    )


def test_lines_with_too_few_fields_are_quarantined(folders):
    job = NominationsByRole(*folders)
    Path(job.inbox, "awards.tsv").write_text(
        "1990\tACTOR AND ACTRESS\tTrue\tDuo\n 1990\tACTOR\n"
    )
    job.run()
    job.run()
    assert to_multiset(job.result()) == to_multiset(
        [("actor", "Duo"), ("actress", "Duo")]
    )
    assert job.quarantine().collect() == [(" 1990\tACTOR",)]
