"""Staging jobs that split the three wide raw tables into five narrow, deduplicated tables.

Each job creates one table and returns it. It fails if the table already exists, unless ``overwrite`` is set.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import require_no_rows
from tablewright.functions.columns import all_not_null
from tablewright.functions.numbers import parse_integer
from tablewright.operators.dedup import union_distinct
from tablewright.plans.college.records import (
    STUDENT_COLUMNS,
    extract_enrollments,
    with_formatted_dob,
)
from tablewright.session import run_concurrently
from tablewright.sources.dataset import Dataset
from tablewright.sources.run_folder import RunFolder


def get_distinct_students(
    current_student: DataFrame, new_student: DataFrame
) -> DataFrame:
    """Return the distinct, uncleaned student records from both tables, with dates as strings."""
    return union_distinct(
        *(
            df.select(*STUDENT_COLUMNS)
            for df in (current_student, with_formatted_dob(new_student))
        )
    )


def stage_students(
    raw: Dataset, output: Dataset, *, overwrite: bool = False
) -> DataFrame:
    """Create ``student_temp`` from the union of current and new student records."""
    students = get_distinct_students(
        raw.read("current_student"), raw.read("new_student")
    )
    return output.create_table("student_temp", students, overwrite=overwrite)


def stage_teachers(
    raw: Dataset, output: Dataset, *, overwrite: bool = False
) -> DataFrame:
    """Create ``teacher_temp`` from teachers with a non-null ID, keeping all spelling variants."""
    teachers = (
        raw.read("raw_class")
        .where(F.isnotnull("tid"))
        .select("tid", "instructor", "dept")
    )
    return output.create_table(
        "teacher_temp", _deduplicate_and_sort(teachers), overwrite=overwrite
    )


def stage_classes(
    raw: Dataset,
    output: Dataset,
    run: RunFolder,
    *,
    overwrite: bool = False,
    strict: bool = False
) -> DataFrame:
    """Create ``class`` from rows with a non-null class number, parsing credits as integers.

    Unparseable credits become null and their rows are reported. If ``strict`` is set, they fail the job instead.
    """
    sections = raw.read("raw_class").where(F.isnotnull("cno"))
    invalid_sections = sections.where(
        F.isnotnull("credits") & parse_integer("credits").isNull()
    )
    if strict:
        require_no_rows(invalid_sections, "credits are not an integer")
    classes = sections.select("cno", "cname", parse_integer("credits").alias("credits"))
    stored_classes, _ = run_concurrently(
        output.spark,
        partial(
            output.create_table,
            "class",
            _deduplicate_and_sort(classes),
            overwrite=overwrite,
        ),
        (run / "class").writing("unreadable_credits", invalid_sections),
    )
    return stored_classes


def stage_teaches(
    raw: Dataset, output: Dataset, *, overwrite: bool = False
) -> DataFrame:
    """Create ``teaches``, the link table between teachers and classes."""
    teaches = (
        raw.read("raw_class").where(all_not_null("tid", "cno")).select("tid", "cno")
    )
    return output.create_table(
        "teaches", _deduplicate_and_sort(teaches), overwrite=overwrite
    )


def stage_takes(raw: Dataset, output: Dataset, *, overwrite: bool = False) -> DataFrame:
    """Create ``takes_temp`` from enrollments and their grades. Class numbers are not validated at this stage."""
    enrollments = extract_enrollments(raw.read("current_student"))
    return output.create_table(
        "takes_temp", _deduplicate_and_sort(enrollments), overwrite=overwrite
    )


def _deduplicate_and_sort(rows: DataFrame) -> DataFrame:
    """Deduplicate and sort by all columns, not just the leading key, so that a hot key can span several files."""
    return rows.distinct().orderBy(rows.columns)
