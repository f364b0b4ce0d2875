"""Schemas and transformations for students, enrollments and grades, shared by all college jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.functions.dates import normalize_date
from tablewright.functions.text import prefix_before, recode
from tablewright.operators.dedup import dedup_by_key, union_with_source
from tablewright.operators.grouping import estimate_num_partitions
from tablewright.operators.integrity import distinct_keys, repair_foreign_key
from tablewright.operators.joins import shuffle_hash_lookup

RAW_TABLES = ("raw_class", "current_student", "new_student")
STUDENT_COLUMNS = ("sid", "fname", "lname", "dob")
# Sort columns that put a feed's updates in event-time order, regardless of arrival time.
UPDATE_ORDER = ("updated_at", "update_id")

STUDENT_SCHEMA = "sid string, fname string, lname string, dob date"
TEACHER_SCHEMA = "tid string, fname string, lname string, dept string"
TAKES_SCHEMA = "sid string, cno string, grade string"

# Maps department abbreviations to full names.
DEPARTMENT_NAMES = {"CS": "Computer Science", "Math": "Mathematics"}
GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}


def with_parsed_dob(students: DataFrame) -> DataFrame:
    """Parse the ``dob`` string as a date. Unparseable values become null."""
    return students.withColumn("dob", normalize_date("dob"))


def with_formatted_dob(students: DataFrame) -> DataFrame:
    """Format the ``dob`` date as a YYYY-MM-DD string."""
    return students.withColumn("dob", F.col("dob").cast("string"))


def with_full_department(df: DataFrame) -> DataFrame:
    """Expand the abbreviations in ``dept`` to full department names."""
    return df.withColumn("dept", recode("dept", DEPARTMENT_NAMES))


def keep_most_complete(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the record with the fewest null or empty fields."""
    missing_count = sum(
        (F.isnull(col_name) | (F.col(col_name).cast("string") == "")).cast("int")
        for col_name in records.columns
    )
    return dedup_by_key(records, [key], [missing_count])


def union_student_records(
    current_student: DataFrame, new_student: DataFrame
) -> DataFrame:
    """Union the student columns of both tables, with ``dob`` as a date. Duplicates are kept."""
    return with_parsed_dob(current_student.select(*STUDENT_COLUMNS)).unionByName(
        new_student.select(*STUDENT_COLUMNS)
    )


def union_raw_student_rows(
    current_student: DataFrame, new_student: DataFrame
) -> DataFrame:
    """Union all rows of both tables as strings, tagging each with its source ``table_name``."""
    return union_with_source(
        {
            "current_student": current_student,
            "new_student": with_formatted_dob(new_student),
        },
        "table_name",
    )


def extract_enrollments(current_student: DataFrame) -> DataFrame:
    """Select (sid, cno, grade) from the rows with a non-null sid and cno. Duplicates are kept."""
    return current_student.where(all_not_null("sid", "cno")).select(
        "sid", "cno", "grade"
    )


def without_section(cno: Column) -> Column:
    """Strip the section suffixes from a class number: ``CSC1000-H-A`` becomes ``CSC1000``."""
    return prefix_before(cno, "-")


def repair_class_numbers(takes: DataFrame, classes: DataFrame) -> DataFrame:
    """Strip the section suffixes from each ``cno`` that has no match in ``classes``."""
    return repair_foreign_key(takes, classes, "cno", without_section)


def compute_best_grade_points(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Return one row per student and repaired class number, with the ``points`` of the best letter grade, if any."""
    letter_grades = [
        letter + sign for letter in GRADE_POINTS for sign in ("", "+", "-")
    ]
    letter = F.when(F.col("grade").isin(letter_grades), F.substring("grade", 1, 1))
    points = F.coalesce(
        *(F.when(letter == grade, value) for grade, value in GRADE_POINTS.items())
    )
    takes = repair_class_numbers(extract_enrollments(current_student), raw_class)
    grade_points = takes.select("sid", "cno", points.alias("points"))
    repartitioned = grade_points.repartition(
        estimate_num_partitions(current_student), "sid", "cno"
    )
    return repartitioned.groupBy("sid", "cno").agg(F.max("points").alias("points"))


def get_listed_enrollments(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Return the distinct (sid, cno) pairs whose repaired class number exists in ``raw_class``."""
    takes = repair_class_numbers(extract_enrollments(current_student), raw_class)
    matched = shuffle_hash_lookup(
        takes, distinct_keys(raw_class, "cno"), ["cno"], "left_semi"
    ).select("sid", "cno")
    return matched.repartition(
        estimate_num_partitions(current_student), "sid"
    ).distinct()
