"""Audit the dumps that jobs write at their grouped stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.dedup import union_with_source
from tablewright.operators.grouping import count_by
from tablewright.plans.college.records import STUDENT_SCHEMA, TEACHER_SCHEMA
from tablewright.sources.grouped_text import read_members
from tablewright.sources.run_folder import RunFolder


def list_grouped_members(
    spark: SparkSession,
    cleaning_run: RunFolder,
    nomination_run: RunFolder,
    role_run: RunFolder,
) -> DataFrame:
    """Count the ``copies`` of each distinct member per ``job`` and ``group_key``, using only the runs' dump files."""

    def read_dump(run: RunFolder, schema: str) -> DataFrame:
        members_df = read_members(spark, run.dump_path("grouped"), schema)
        return members_df.withColumnRenamed(members_df.columns[0], "group_key")

    dumps = {
        "student": read_dump(cleaning_run / "student", STUDENT_SCHEMA),
        "teacher": read_dump(cleaning_run / "teacher", TEACHER_SCHEMA),
        "nomination": read_dump(nomination_run, "name string"),
        "role": read_dump(role_run, "name string, tag string"),
    }
    job = F.coalesce("tag", "dump").alias("job")
    return count_by(
        union_with_source(dumps, "dump"),
        [job, "group_key", "fname", "lname", "dob", "dept"],
        "copies",
    )
