"""Tests that enrollment reports keep task sizes bounded regardless of student count or skew in class sizes."""

import re

import pytest

from tablewright.operators import grouping
from tablewright.plans.college import advising, records, reports
from tests.support import to_multiset, get_physical_plan

NUM_STUDENTS = 1000
MIN_TASKS = 125


@pytest.fixture
def college(spark, like_a_cluster, monkeypatch):
    """Return synthetic enrollments and classes, with enough enrollment rows for `MIN_TASKS` tasks.

    Every student takes one shared class (the hot key) and one of ten others.
    """
    monkeypatch.setattr(
        grouping, "ROWS_PER_TASK", 2 * NUM_STUDENTS // MIN_TASKS, raising=False
    )
    enrollments_expr = "stack(2, 'ALL-01', 'A', string(id % 10), 'C') AS (cno, grade)"
    current_student_df = spark.range(NUM_STUDENTS).selectExpr(
        "string(id) AS sid", enrollments_expr
    )
    raw_class_df = spark.range(11).selectExpr(
        "string(id) AS tid",
        "if(id < 10, string(id), 'ALL') AS cno",
        "string(id div 5) AS dept",
        "'3' AS credits",
    )
    return current_student_df, raw_class_df


def assert_repartitioned_before_grouping(df, keys):
    plan = get_physical_plan(df)
    assert not re.search(
        r"Aggregate\(keys=\[sid.*\n(.*(Project|Filter) .*\n)*.*Join", plan
    )
    partition_counts = re.findall(
        rf"partitioning\({keys}, (\d+)\)", re.sub(r"#\d+L?| ASC NULLS FIRST", "", plan)
    )
    assert max(map(int, partition_counts)) >= MIN_TASKS


def test_department_sizes_repartition_skewed_enrollments(college):
    sizes_df = reports.compute_department_sizes(*college)
    assert_repartitioned_before_grouping(sizes_df, "sid, _word")
    expected_departments = [
        (False, "0", 5, 5, 500),
        (False, "1", 5, 5, 500),
        (False, "2", 1, 1, NUM_STUDENTS),
    ]
    assert to_multiset(sizes_df) == to_multiset(
        [*expected_departments, (True, None, 11, 11, NUM_STUDENTS)]
    )


def test_grade_point_averages_repartition_skewed_enrollments(college):
    gpa_df = reports.compute_grade_point_averages(*college)
    assert_repartitioned_before_grouping(gpa_df, "sid, cno")
    assert_repartitioned_before_grouping(gpa_df, "sid")
    assert to_multiset(gpa_df) == to_multiset(
        (str(sid), 2, 6, 3.0) for sid in range(NUM_STUDENTS)
    )


def test_get_listed_enrollments_repartitions_skewed_enrollments(college):
    enrollments_df = records.get_listed_enrollments(*college)
    assert_repartitioned_before_grouping(enrollments_df, "sid")
    assert to_multiset(enrollments_df) == to_multiset(
        (str(sid), cno) for sid in range(NUM_STUDENTS) for cno in ("ALL", str(sid % 10))
    )


def test_recommend_truncates_and_repartitions_rules_before_grouping_by_student(college):
    recommendations_df = advising.recommend(college[0].select("sid", "cno"), places=1)
    assert_repartitioned_before_grouping(recommendations_df, "middle, sid")
    assert re.search(
        r"Exchange rangepartitioning.*\n.*slice\(suggested",
        get_physical_plan(recommendations_df),
    )
    assert to_multiset(recommendations_df) == to_multiset(
        (str(sid), 1, "0" if sid % 10 else "1") for sid in range(NUM_STUDENTS)
    )
