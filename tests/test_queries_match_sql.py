"""Test every query expressible in SQL against its reference SQL on sample, edge-case and empty datasets."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tablewright.plans.awards import queries as awards
from tablewright.plans.awards import sql as award_sql
from tablewright.plans.college import queries as college
from tablewright.plans.college import sql as college_sql
from tablewright.plans.restaurants import queries as restaurants
from tablewright.plans.restaurants import sql as restaurant_sql
from tablewright.plans.upkeep import queries as upkeep
from tablewright.plans.upkeep import sql as upkeep_sql
from tablewright.session import run_concurrently
from tablewright.streaming import queries as streaming
from tablewright.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    awards.acting_nominations: award_sql.ACTING_PAIRS,
    awards.acting_nominations_grouped: award_sql.ACTING_GROUPS,
    awards.nomination_count_from_file: award_sql.FILE_NOMINATION_COUNTS,
    awards.nomination_count: award_sql.NOMINATION_COUNTS,
    awards.nominations_by_role: award_sql.ROLE_PAIRS,
    awards.role_nomination_counts: award_sql.ROLE_COUNTS,
    awards.role_nomination_counts_titled: award_sql.TITLED_ROLE_COUNTS,
    awards.nomination_leaderboard: award_sql.LEADERBOARD,
    awards.award_file_load: award_sql.LOADED_AND_QUARANTINED,
    awards.award_file_table_diff: award_sql.FILE_TABLE_DIFFERENCES,
    awards.custom_flat_map_nominees: award_sql.SINGLE_NOMINEES,
    awards.nominee_careers: award_sql.CAREERS,
    awards.top_nominees_by_decade: award_sql.TOP_BY_DECADE,
    awards.approx_frequent_nominees: award_sql.FREQUENT_NOMINEES,
    college.stage_students: college_sql.STAGED_STUDENTS,
    college.stage_teachers: college_sql.STAGED_TEACHERS,
    college.stage_classes: college_sql.CLASSES,
    college.stage_teaches: college_sql.TEACHES,
    college.stage_takes: college_sql.STAGED_TAKES,
    college.clean_students: college_sql.CLEAN_STUDENTS,
    college.clean_teachers: college_sql.CLEAN_TEACHERS,
    college.clean_takes: college_sql.CLEAN_TAKES,
    college.college_refresh: college_sql.FINAL_TABLES,
    college.college_cleaning_run: college_sql.DUMP_LINE_COUNTS,
    college.college_refresh_publish: college_sql.FINAL_TABLES,
    college.student_intake_merge: college_sql.STUDENTS_AFTER_INTAKE,
    college.student_history: college_sql.STUDENT_VERSIONS,
    college.takes_sorted_export: college_sql.NUMBERED_TAKES,
    college.raw_table_profile: college_sql.COLUMN_PROFILES,
    college.normalize_birth_dates: college_sql.CHECKED_BIRTH_DATES,
    college.split_instructor_names: college_sql.INSTRUCTOR_NAMES,
    college.key_conflicts: college_sql.KEY_CONFLICTS,
    college.referential_audit: college_sql.FOREIGN_KEY_AUDIT,
    college.foreign_key_violations: college_sql.UNKNOWN_CLASS_ENROLLMENTS,
    college.class_number_longest_match: college_sql.LONGEST_CLASS_MATCHES,
    college.takes_key_collisions: college_sql.DUPLICATE_ENROLLMENTS,
    college.normalization_check: college_sql.LOSSY_JOINS,
    college.custom_tagged_row_checks: college_sql.ROWS_BY_PROBLEM,
    college.group_student_records: college_sql.STUDENT_RECORD_LISTS,
    college.dedup_students_most_frequent: college_sql.MOST_FREQUENT_RECORDS,
    college.near_duplicate_students: college_sql.LIKELY_TYPOS,
    college.student_identity_groups: college_sql.IDENTITY_GROUPS,
    college.co_teaching_groups: college_sql.CO_TEACHING_GROUPS,
    college.student_gpa: college_sql.GRADE_POINT_AVERAGES,
    college.class_grade_summary: college_sql.GRADE_DISTRIBUTIONS,
    college.class_grade_ranks: college_sql.CLASS_RANKS,
    college.teacher_load: college_sql.TEACHER_LOADS,
    college.department_summary: college_sql.DEPARTMENT_SIZES,
    college.co_enrolled_classes: college_sql.CO_ENROLLED_CLASSES,
    college.custom_lookup_departments: college_sql.RESOLVED_DEPARTMENTS,
    college.college_constraint_check: college_sql.KEY_VIOLATIONS,
    college.college_row_accounting: college_sql.ROW_RECONCILIATION,
    college.class_rosters: college_sql.ROSTERS,
    college.enrollment_updates_with_student: college_sql.UPDATES_WITH_STUDENT,
    college.update_feed_health: college_sql.FEED_HEALTH,
    college.class_catalog: college_sql.CLASS_CATALOG,
    upkeep.class_copy: upkeep_sql.ALL_CLASS_ROWS,
    upkeep.class_count: upkeep_sql.CLASS_ROW_COUNT,
    upkeep.dept_count_log: upkeep_sql.CS_ROW_COUNT_TWICE,
    upkeep.college_backup: upkeep_sql.RAW_TABLE_SUMMARIES,
    upkeep.append_new_students: upkeep_sql.CURRENT_AND_NEW_STUDENTS,
    upkeep.record_dump_round_trip: upkeep_sql.ALL_STUDENT_ROWS,
    upkeep.grouped_stage_audit: upkeep_sql.GROUPED_MEMBERS,
    restaurants.restaurant_foods: restaurant_sql.MENU_ITEMS,
    restaurants.frequent_food_sets: restaurant_sql.FREQUENT_FOOD_SETS,
    restaurants.similar_menus: restaurant_sql.SIMILAR_MENUS,
    restaurants.average_salary: restaurant_sql.AVERAGE_SALARIES,
    restaurants.custom_group_salary_spread: restaurant_sql.SALARY_SPREADS,
    restaurants.restaurant_payroll: restaurant_sql.PAYROLLS,
    restaurants.salary_by_food: restaurant_sql.SALARIES_BY_FOOD,
    streaming.stream_nominations_by_role: streaming_sql.ROUTED_NOMINATIONS,
    streaming.stream_role_nomination_counts: award_sql.TITLED_ROLE_COUNTS,
    streaming.stream_average_salary: restaurant_sql.SALARY_COUNTS_AND_MEANS,
    streaming.stream_student_upsert: streaming_sql.LATEST_STUDENT_RECORDS,
    streaming.stream_daily_enrollment: streaming_sql.DAILY_ENROLLMENT_COUNTS,
    streaming.stream_quick_drops: streaming_sql.QUICK_DROPS,
    streaming.stream_clean_takes: college_sql.CLEAN_TAKES,
    streaming.stream_orphan_class_numbers: streaming_sql.ORPHAN_CLASS_NUMBERS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_sql(spark, query, sample_dir, odd_dir, empty_dir):
    def check_dataset(data_dir):
        result = query(spark.newSession(), data_dir)
        if query is college.group_student_records:
            result = result.withColumn("records", F.sort_array("records"))
        assert_matches_sql(result, data_dir, EXPECTED_SQL[query])

    run_concurrently(
        spark,
        *(
            partial(check_dataset, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        )
    )
