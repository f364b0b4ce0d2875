"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tablewright.operators.dedup import dedup_by_key
from tablewright.plans.awards import queries as awards
from tablewright.plans.awards.nominations import count_acting
from tablewright.plans.awards.records import parse_award_lines
from tablewright.plans.college import queries as college
from tablewright.plans.college.records import (
    compute_best_grade_points,
    extract_enrollments,
)
from tablewright.plans.college.staging import get_distinct_students
from tablewright.plans.restaurants import queries as restaurants
from tablewright.sources.raw import read_raw
from tests.support import get_physical_plan

REPORTS = [
    awards.award_file_table_diff,
    awards.nominee_careers,
    awards.top_nominees_by_decade,
    college.class_grade_ranks,
    college.class_grade_summary,
    college.class_number_longest_match,
    college.co_enrolled_classes,
    college.department_summary,
    college.foreign_key_violations,
    college.key_conflicts,
    college.near_duplicate_students,
    college.normalization_check,
    college.recommend_classes,
    college.split_instructor_names,
    college.student_gpa,
    college.teacher_load,
    restaurants.restaurant_payroll,
    restaurants.salary_by_food,
    restaurants.similar_menus,
]


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, odd_dir, like_a_cluster, written_plans, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.search(
        "Python|InArrow|InPandas|Broadcast|Cartesian|SinglePartition", plan
    )
    # Allow local table broadcasts, since row numbering broadcasts one row per partition.
    forbidden_pattern = r"Python|InArrow|InPandas|NestedLoop|Cartesian|SinglePartition|BroadcastExchange.*\n(?!.*LocalTable)"
    assert not re.search(forbidden_pattern, "".join(written_plans))


def test_recommend_classes_has_no_redundant_shuffle(spark, odd_dir, like_a_cluster):
    assert not re.search(
        r"Exchange.*\n.*Exchange",
        get_physical_plan(college.recommend_classes(spark, odd_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    count_plan = get_physical_plan(
        count_acting(read_raw(spark, sample_dir, "academy_award"))
    )
    assert (
        "Or(StringContains(category,ACTOR),StringContains(category,ACTRESS))"
        in count_plan
    )
    assert "ReadSchema: struct<category:string,entity:string>" in count_plan
    enrollment_plan = get_physical_plan(
        extract_enrollments(read_raw(spark, sample_dir, "current_student"))
    )
    assert "PushedFilters: [IsNotNull(sid), IsNotNull(cno)]" in enrollment_plan


def test_award_lines_are_split_once_and_partially_aggregated_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(
        count_acting(
            parse_award_lines(read_raw(spark, sample_dir, "award_lines")).accepted
        )
    )
    assert (
        plan.count("split("),
        plan.count("Exchange"),
        plan.count("partial_count"),
    ) == (1, 1, 1)


def test_both_student_tables_are_merged_in_one_shuffle(spark, sample_dir):
    tables = (
        read_raw(spark, sample_dir, table)
        for table in ("current_student", "new_student")
    )
    assert get_physical_plan(get_distinct_students(*tables)).count("Exchange") == 1


def test_dedup_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        dedup_by_key(read_raw(spark, sample_dir, "new_student"), ["sid"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_hot_class_key_triggers_aqe_skew_join_without_broadcast(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    cno = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id"))
        .cast("string")
        .alias("cno")
    )
    students = spark.range(90_000, numPartitions=8).select(
        F.col("id").alias("sid"), cno, F.lit("A").alias("grade")
    )
    count_df = (
        compute_best_grade_points(
            students, spark.range(50_000).selectExpr("string(id) AS cno")
        )
        .groupBy()
        .count()
    )
    assert count_df.collect() == [(90_000,)]
    assert "SortMergeJoin(skew=true)" in get_physical_plan(count_df)
