"""Entry points for the college jobs. Each runs end to end on a folder of raw tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.dedup import most_frequent_by_key, union_with_source
from tablewright.operators.grouping import group_collect
from tablewright.operators.joins import lookup
from tablewright.operators.profiling import profile_columns
from tablewright.operators.sketches import KeyFilter, sample_by_key
from tablewright.plans.college import (
    advising,
    cleaning,
    departments,
    identity,
    quality,
    refresh,
    reports,
    staging,
)
from tablewright.plans.college.accounting import reconcile_row_counts
from tablewright.plans.college.constraints import check_constraints
from tablewright.plans.college.exports import export_enrollments
from tablewright.plans.college.feeds import compute_feed_health
from tablewright.plans.college.history import StudentHistory, join_student_as_of
from tablewright.plans.college.linkage import StudentLinker
from tablewright.plans.college.merges import StudentTable
from tablewright.plans.college.publishing import PublishedCollege
from tablewright.plans.college.records import (
    RAW_TABLES,
    union_raw_student_rows,
    union_student_records,
    with_parsed_dob,
)
from tablewright.plans.college.rosters import store_rosters
from tablewright.plans.college.triage import route_by_problem
from tablewright.plans.workspace import Workspace
from tablewright.session import run_concurrently
from tablewright.sources.dataset import Dataset
from tablewright.sources.raw import read_raw
from tablewright.sources.replay import split_by_arrival
from tablewright.sources.run_folder import RunFolder

AUDIT_SAMPLE_SHARE = 0.05


def _new_run(spark: SparkSession, data_dir: str) -> tuple[Dataset, Dataset, RunFolder]:
    """Start a run and return the raw dataset, an empty output dataset and the run folder."""
    workspace = Workspace(spark, data_dir)
    return (
        workspace.raw_dataset(*RAW_TABLES),
        workspace.dataset("college"),
        workspace.start_run(),
    )


def _new_refreshed_run(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Dataset, RunFolder]:
    """Start a run and build its output dataset with stage dumps disabled."""
    raw, college, run = _new_run(spark, data_dir)
    refresh.refresh(raw, college, replace(run, dump_stages=False))
    return raw, college, run


def _read_student_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "current_student"), read_raw(
        spark, data_dir, "new_student"
    )


def _read_enrollment_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "current_student"), read_raw(
        spark, data_dir, "raw_class"
    )


def _union_final_tables(college: Dataset) -> DataFrame:
    combined = union_with_source(
        {table: college.read(table) for table in refresh.FINAL_TABLES}, "table_name"
    )
    return combined.select(
        "table_name",
        "sid",
        "tid",
        "cno",
        "fname",
        "lname",
        "dob",
        "dept",
        "cname",
        "credits",
        "grade",
    )


def stage_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union current and new students into one staging table of distinct records."""
    raw, college, _ = _new_run(spark, data_dir)
    return staging.stage_students(raw, college)


def stage_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the distinct teacher records from the wide class table."""
    raw, college, _ = _new_run(spark, data_dir)
    return staging.stage_teachers(raw, college)


def stage_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the distinct classes from the wide class table, with integer credits."""
    return staging.stage_classes(*_new_run(spark, data_dir))


def stage_teaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the teacher-to-class assignments."""
    raw, college, _ = _new_run(spark, data_dir)
    return staging.stage_teaches(raw, college)


def stage_takes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the distinct enrollments from the wide student table."""
    raw, college, _ = _new_run(spark, data_dir)
    return staging.stage_takes(raw, college)


def clean_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and clean the students: parse birth dates and deduplicate to one row per student."""
    raw, college, run = _new_run(spark, data_dir)
    staging.stage_students(raw, college)
    return cleaning.clean_students(college, run)


def clean_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and clean the teachers: split names, expand departments and deduplicate to one row per teacher."""
    raw, college, run = _new_run(spark, data_dir)
    staging.stage_teachers(raw, college)
    return cleaning.clean_teachers(college, run)


def clean_takes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage enrollments and classes, and repair the enrollments' class numbers."""
    raw, college, run = _new_run(spark, data_dir)
    run_concurrently(
        spark,
        partial(staging.stage_takes, raw, college),
        partial(staging.stage_classes, raw, college, run),
    )
    return cleaning.clean_takes(college, run)


def college_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the normalized dataset, and return the union of its five final tables."""
    raw, college, run = _new_run(spark, data_dir)
    refresh.refresh(raw, college, run)
    return _union_final_tables(college)


def college_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three cleaning jobs on stored staging tables, and count the lines in each stage dump."""
    raw, college, run = _new_run(spark, data_dir)
    refresh.rebuild_staging(raw, college, run)
    cleaning.run_cleaners(college, run)
    return union_with_source(
        {job: (run / job).count_dumped_lines(spark) for job in cleaning.CLEANERS}, "job"
    )


def college_refresh_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a version of the normalized dataset, and return the union of the published final tables."""
    workspace = Workspace(spark, data_dir)
    college = PublishedCollege(spark, "college", workspace.path("published"))
    college.publish(workspace.raw_dataset(*RAW_TABLES), workspace.start_run())
    return _union_final_tables(college.current())


def college_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the normalized dataset, and count the rows that still violate a primary or foreign key."""
    _, college, _ = _new_refreshed_run(spark, data_dir)
    return check_constraints(college)


def college_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the normalized dataset, and reconcile row counts with the raw data per final table and key."""
    raw, college, _ = _new_refreshed_run(spark, data_dir)
    return reconcile_row_counts(raw, college)


def class_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the normalized dataset, and write each class's roster of teacher and student names."""
    _, college, run = _new_refreshed_run(spark, data_dir)
    return store_rosters(college, run)


def student_intake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new students into the table of current students, and return each record with its merge outcome."""
    workspace = Workspace(spark, data_dir)
    students = StudentTable(spark, workspace.path("student"))
    students.merge("current", with_parsed_dob(workspace.raw("current_student")))
    outcomes = students.merge("intake", workspace.raw("new_student"))
    return lookup(students.read(), outcomes, ["sid"]).fillna({"outcome": "kept"})


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's change history by replaying the update feed's batches in arrival order."""
    workspace = Workspace(spark, data_dir)
    history = StudentHistory(spark, workspace.path("history"))
    for batch_id, updates in split_by_arrival(workspace.raw("student_updates")).items():
        history.merge(batch_id, updates)
    return history.read()


def enrollment_updates_with_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each enrollment update to the student's record as of the update time."""
    workspace = Workspace(spark, data_dir)
    students = union_student_records(*_read_student_tables(spark, data_dir))
    return join_student_as_of(
        workspace.raw("enrollment_updates"), workspace.raw("student_updates"), students
    )


def update_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and duplicate deliveries per update feed and day."""
    feeds = ("student_updates", "enrollment_updates")
    return union_with_source(
        {feed: compute_feed_health(read_raw(spark, data_dir, feed)) for feed in feeds},
        "feed",
    )


def takes_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all enrollments as globally sorted text files."""
    workspace = Workspace(spark, data_dir)
    return export_enrollments(
        workspace.raw("current_student"), workspace.path("export")
    )


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw college tables."""
    return union_with_source(
        {
            table: profile_columns(read_raw(spark, data_dir, table))
            for table in RAW_TABLES
        },
        "table_name",
    )


def normalize_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birth dates in mixed formats, and flag invalid ones."""
    return quality.check_birth_dates(read_raw(spark, data_dir, "current_student"))


def split_instructor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split instructor names into normalized first and last names, and flag incomplete ones."""
    return quality.check_instructor_names(read_raw(spark, data_dir, "raw_class"))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the students, teachers and classes with conflicting raw records."""
    return quality.find_key_conflicts(
        *_read_student_tables(spark, data_dir), read_raw(spark, data_dir, "raw_class")
    )


def referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity for every foreign key in the raw tables."""
    return quality.audit_foreign_keys(partial(read_raw, spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrollments with an unknown class, and whether stripping section suffixes resolves them."""
    return quality.find_unknown_class_enrollments(
        *_read_enrollment_tables(spark, data_dir)
    )


def class_number_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for unknown class numbers by longest prefix match."""
    return quality.find_longest_class_matches(*_read_enrollment_tables(spark, data_dir))


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an approximate membership filter of the class keys, and test the enrollments' class numbers against it."""
    workspace = Workspace(spark, data_dir)
    KeyFilter.build(workspace.raw("raw_class"), "cno").save(
        workspace.path("class_keys")
    )
    return quality.screen_class_numbers(
        workspace.raw("current_student"),
        KeyFilter.load(spark, workspace.path("class_keys")),
    )


def takes_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (student, class) keys in the cleaned enrollments."""
    return quality.find_duplicate_enrollments(*_read_enrollment_tables(spark, data_dir))


def normalization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where rejoining the normalized tables would produce rows that are not in the wide class table."""
    return quality.find_lossy_joins(read_raw(spark, data_dir, "raw_class"))


def custom_tagged_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw enrollments to one output per data quality issue, with tagging logic written in Python."""
    workspace = Workspace(spark, data_dir)
    return route_by_problem(
        workspace.raw("current_student"), workspace.path("problems")
    )


def audit_sample_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of students, with all their rows from both raw tables."""
    return sample_by_key(
        union_raw_student_rows(*_read_student_tables(spark, data_dir)),
        "sid",
        AUDIT_SAMPLE_SHARE,
    )


def group_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all staged records per student, to show the candidates for deduplication."""
    return group_collect(
        with_parsed_dob(
            staging.get_distinct_students(*_read_student_tables(spark, data_dir))
        ),
        ["sid"],
    )


def dedup_students_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most frequent record per student, so that occasional typos are discarded."""
    return most_frequent_by_key(
        union_student_records(*_read_student_tables(spark, data_dir)).where(
            "sid IS NOT NULL"
        ),
        ["sid"],
    )


def near_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student names that share a birth date and differ by a single character."""
    return identity.find_likely_typos(
        union_student_records(*_read_student_tables(spark, data_dir))
    )


def student_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the student ids that belong to the same person, across any number of name changes."""
    return identity.find_identity_groups(
        union_student_records(*_read_student_tables(spark, data_dir))
    )


def student_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link student rows that have no id to known students, with an estimated match probability."""
    return StudentLinker(
        union_raw_student_rows(*_read_student_tables(spark, data_dir))
    ).assign()


def student_match_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each match level identifies the correct student."""
    return StudentLinker(
        union_raw_student_rows(*_read_student_tables(spark, data_dir))
    ).reliability()


def co_teaching_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the teachers who are connected through shared classes."""
    return identity.find_co_teaching_groups(read_raw(spark, data_dir, "raw_class"))


def class_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a canonical name and credit count per class, by majority vote across its sections."""
    return reports.build_class_catalog(read_raw(spark, data_dir, "raw_class"))


def student_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's credit-weighted grade point average."""
    return reports.compute_grade_point_averages(
        *_read_enrollment_tables(spark, data_dir)
    )


def class_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and grade distribution of every class."""
    return reports.compute_grade_distributions(
        *_read_enrollment_tables(spark, data_dir)
    )


def class_grade_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every graded student within each class."""
    return reports.compute_class_ranks(*_read_enrollment_tables(spark, data_dir))


def teacher_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classes and students per teacher."""
    return reports.compute_teacher_loads(*_read_enrollment_tables(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count teachers, classes and students per department and for the whole college."""
    return reports.compute_department_sizes(*_read_enrollment_tables(spark, data_dir))


def co_enrolled_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of classes that have at least three students in common."""
    return reports.find_co_enrolled_classes(*_read_enrollment_tables(spark, data_dir))


def approx_students_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student counts per class and for the whole college from stored sketches."""
    workspace = Workspace(spark, data_dir)
    sketches = reports.store_class_sketches(
        workspace.raw("current_student"), workspace.path("class_sketches")
    )
    return reports.estimate_class_sizes(sketches)


def custom_lookup_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve department name variants against the alias table, with lookup logic written in Python."""
    workspace = Workspace(spark, data_dir)
    return departments.resolve_departments(
        workspace.raw("raw_class"), workspace.raw("dept_alias")
    )


def infer_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing, unrecognized and held-out departments from class names."""
    workspace = Workspace(spark, data_dir)
    return departments.infer_with_holdout(
        workspace.raw("raw_class"), workspace.raw("dept_alias")
    )


def predict_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and held-out grades from the other grades of the student and of the class."""
    return advising.predict_with_holdout(*_read_enrollment_tables(spark, data_dir))


def recommend_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten additional classes to each student."""
    return advising.recommend_with_holdout(*_read_enrollment_tables(spark, data_dir))
