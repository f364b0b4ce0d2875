"""Clean a dataset's staging tables to produce its ``student``, ``teacher`` and ``takes`` tables.

Each cleaner overwrites and returns its target table. It also writes a report of invalid values and
a dump of each stage to the run folder.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import normalize_date
from tablewright.functions.names import split_person_name
from tablewright.operators.grouping import count_by
from tablewright.operators.integrity import foreign_key_violations
from tablewright.plans.college.records import (
    STUDENT_SCHEMA,
    TAKES_SCHEMA,
    TEACHER_SCHEMA,
    keep_most_complete,
    repair_class_numbers,
    with_full_department,
    without_section,
)
from tablewright.scratch import materialize
from tablewright.session import Step, run_concurrently
from tablewright.sources.dataset import Dataset
from tablewright.sources.grouped_text import write_groups
from tablewright.sources.run_folder import RunFolder, Stage


def clean_students(dataset: Dataset, run: RunFolder) -> DataFrame:
    """Build ``student``: parse dates of birth and keep the most complete record per student."""
    staged = dataset.read("student_temp")
    folder = run / "student"
    parsed = materialize(staged.withColumn("date", normalize_date("dob")))
    formatted = parsed.withColumn("dob", F.col("date")).drop("date")
    run_concurrently(
        dataset.spark,
        _make_write_step(
            dataset,
            "student",
            keep_most_complete(formatted, "sid"),
            STUDENT_SCHEMA,
            folder,
            "deduplicated",
        ),
        folder.writing(
            "unreadable_dates",
            parsed.where("dob IS NOT NULL AND date IS NULL").drop("date"),
        ),
        *folder.dumping(
            {
                "input": staged,
                "formatted": formatted,
                "grouped": _grouped_stage(formatted, "sid"),
            }
        ),
    )
    return dataset.read("student")


def clean_teachers(
    dataset: Dataset, run: RunFolder, *, trim_names: bool = False
) -> DataFrame:
    """Build ``teacher``: split names, expand department abbreviations and keep the most complete record per teacher."""
    staged = dataset.read("teacher_temp")
    folder = run / "teacher"
    parsed = staged.withColumn("name", split_person_name("instructor", trim=trim_names))
    formatted = with_full_department(parsed.select("tid", "name.*", "dept"))
    run_concurrently(
        dataset.spark,
        _make_write_step(
            dataset,
            "teacher",
            keep_most_complete(formatted, "tid"),
            TEACHER_SCHEMA,
            folder,
            "deduplicated",
        ),
        folder.writing(
            "incomplete_names",
            parsed.where("instructor IS NOT NULL AND name.lname IS NULL").drop("name"),
        ),
        *folder.dumping(
            {
                "input": staged,
                "formatted": formatted,
                "grouped": _grouped_stage(formatted, "tid"),
            }
        ),
    )
    return dataset.read("teacher")


def clean_takes(dataset: Dataset, run: RunFolder) -> DataFrame:
    """Build ``takes``: keep all staged enrollments and strip the section suffix from unmatched class numbers."""
    staged = dataset.read("takes_temp")
    folder = run / "takes"
    classes = dataset.read("class").select("cno")
    enrollment_counts = count_by(staged, ["cno"], "enrollments")
    run_concurrently(
        dataset.spark,
        _make_write_step(
            dataset,
            "takes",
            repair_class_numbers(staged, classes),
            TAKES_SCHEMA,
            folder,
            "repaired",
        ),
        folder.writing(
            "unmatched_classes",
            foreign_key_violations(enrollment_counts, classes, "cno", without_section),
        ),
        *folder.dumping({"input": staged, "classes": classes}),
    )
    return dataset.read("takes")


CLEANERS = {"student": clean_students, "teacher": clean_teachers, "takes": clean_takes}


def run_cleaners(dataset: Dataset, run: RunFolder) -> None:
    """Run the three cleaners concurrently. If one fails, the others finish before its error is raised."""
    run_concurrently(
        dataset.spark,
        *(partial(cleaner, dataset, run) for cleaner in CLEANERS.values()),
    )


def _grouped_stage(df: DataFrame, key: str) -> Stage:
    return partial(write_groups, df, [key])


def _make_write_step(
    dataset: Dataset,
    table: str,
    df: DataFrame,
    schema: str,
    folder: RunFolder,
    stage: str,
) -> Step:
    """Return a step that overwrites the table, then dumps the written table as the last stage to avoid recomputation."""

    def write_and_dump() -> None:
        written = dataset.overwrite_table(table, df, schema)
        for dump in folder.dumping({stage: written}):
            dump()

    return write_and_dump
