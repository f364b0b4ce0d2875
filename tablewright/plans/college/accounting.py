"""Row count reconciliation for a refresh, to ensure that no raw row is silently dropped."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import require_no_rows
from tablewright.functions.columns import all_not_null
from tablewright.functions.numbers import parse_integer
from tablewright.operators.dedup import union_with_source
from tablewright.operators.grouping import count_by, count_rows, sum_by
from tablewright.operators.joins import lookup
from tablewright.plans.college.records import (
    RAW_TABLES,
    STUDENT_COLUMNS,
    union_raw_student_rows,
)
from tablewright.plans.college.refresh import FINAL_TABLES
from tablewright.scratch import materialize
from tablewright.sources.dataset import Dataset

COUNT_COLUMNS = (
    "raw_rows",
    "stored_rows",
    "repeated_rows",
    "superseded_rows",
    "dropped_rows",
)

_log = logging.getLogger(__name__)


def reconcile_row_counts(raw: Dataset, college: Dataset) -> DataFrame:
    """Count raw rows per final table and key by outcome: stored, duplicate, superseded or dropped for a null key.

    Logs the totals for each table. Raises `BadRowsError` if a table's row count differs from the expected count.
    """
    raw.require_present(*RAW_TABLES)
    college.require_present(*FINAL_TABLES)
    classes = raw.read("raw_class")
    enrollments = raw.read("current_student")
    students = union_raw_student_rows(enrollments, raw.read("new_student")).select(
        *STUDENT_COLUMNS
    )
    outcomes_by_table = {
        "student": _count_row_outcomes(
            students, ["sid"], one_per_key=True, needs_key=False
        ),
        "teacher": _count_row_outcomes(
            classes.select("tid", "instructor", "dept"), ["tid"], one_per_key=True
        ),
        "class": _count_row_outcomes(
            classes.select("cno", "cname", parse_integer("credits").alias("credits")),
            ["cno"],
        ),
        "teaches": _count_row_outcomes(classes.select("tid", "cno"), ["tid", "cno"]),
        "takes": _count_row_outcomes(
            enrollments.select("sid", "cno", "grade"), ["sid", "cno"]
        ),
    }
    outcome_counts = materialize(
        union_with_source(outcomes_by_table, "table_name").select(
            "table_name", "sid", "tid", "cno", *COUNT_COLUMNS
        )
    )

    summary = materialize(summarize_reconciliation(outcome_counts, college))
    for table_totals in summary.collect():
        _log.info("Rows accounted for: %s", table_totals.asDict())
    require_no_rows(
        summary.where("stored_rows != rows_in_table"),
        f"{college.name} does not follow from {raw.name}",
    )
    return outcome_counts


def summarize_reconciliation(outcome_counts: DataFrame, college: Dataset) -> DataFrame:
    """Sum the outcome counts per final table and add its actual row count as ``rows_in_table``."""
    actual_counts = union_with_source(
        {
            table: count_rows(college.read(table), "rows_in_table")
            for table in FINAL_TABLES
        },
        "table_name",
    )
    return lookup(
        actual_counts,
        sum_by(outcome_counts, ["table_name"], COUNT_COLUMNS),
        ["table_name"],
    ).fillna(0)


def _count_row_outcomes(
    df: DataFrame,
    keys: Sequence[str],
    *,
    one_per_key: bool = False,
    needs_key: bool = True,
) -> DataFrame:
    raw_count = F.sum("copies")
    has_valid_key = all_not_null(*keys) if needs_key else F.lit(True)
    dropped_count = F.when(has_valid_key, 0).otherwise(raw_count)
    distinct_count = F.when(has_valid_key, F.count("*")).otherwise(0)
    stored_count = F.least(distinct_count, F.lit(1)) if one_per_key else distinct_count
    counts = (
        raw_count,
        stored_count,
        raw_count - dropped_count - distinct_count,
        distinct_count - stored_count,
        dropped_count,
    )
    grouped = count_by(df, df.columns, "copies").groupBy(*keys)
    return grouped.agg(
        *(count.alias(name) for count, name in zip(counts, COUNT_COLUMNS, strict=True))
    )
