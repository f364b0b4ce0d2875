"""Text exports of college records."""

from pyspark.sql import DataFrame

from tablewright.operators.ordered import number_rows
from tablewright.plans.college.records import extract_enrollments
from tablewright.session import shuffle_partitions
from tablewright.sources.text import read_records, write_records

# Part file names use a five-digit partition index. Beyond this limit, file name order would not match row order.
_MAX_FILES = 100_000


def export_enrollments(current_student: DataFrame, output_dir: str) -> DataFrame:
    """Write distinct enrollments as numbered lines, globally sorted across files, and read them back."""
    spark = current_student.sparkSession
    enrollments = extract_enrollments(current_student).distinct()
    numbered = number_rows(
        enrollments,
        enrollments.columns,
        "line_number",
        slices=min(shuffle_partitions(spark), _MAX_FILES),
    )
    write_records(numbered, output_dir)
    return read_records(spark, output_dir, numbered.schema)
