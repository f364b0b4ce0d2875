"""Load the award file into a typed table and reconcile the two."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import full_match
from tablewright.operators.compare import count_differences
from tablewright.plans.awards.records import (
    AWARD_FIELDS,
    parse_award_lines,
    split_award_lines,
)
from tablewright.schemas import ValidationResult
from tablewright.session import run_concurrently
from tablewright.sources.dataset import Dataset
from tablewright.sources.raw import RAW_SCHEMAS
from tablewright.sources.text import read_lines

AWARD_TABLE = "academy_award"
QUARANTINE_TABLE = "award_quarantine"
QUARANTINE_SCHEMA = "reason string, line string"


def cast_award_lines(lines: DataFrame) -> ValidationResult:
    """Cast lines to typed award rows, rejecting invalid lines with the first failed check as their ``reason``."""
    reason = (
        F.when(F.isnull("entity"), "short")
        .when(~full_match("year", "[0-9]{4}"), "bad_year")
        .when(~full_match("winner", "(?i:true|false)?"), "bad_winner")
    )
    validated = split_award_lines(lines).withColumn("reason", reason)
    typed = validated.where(F.isnull("reason")).select(
        F.col("year").try_cast("bigint"),
        "category",
        F.col("winner").try_cast("boolean"),
        "entity",
    )
    return ValidationResult(
        typed, validated.where(F.isnotnull("reason")).select("reason", "line")
    )


def load_award_file(input_path: str, dataset: Dataset) -> ValidationResult:
    """Overwrite the ``academy_award`` and ``award_quarantine`` tables from an award file and return them."""
    awards, quarantined = cast_award_lines(read_lines(dataset.spark, input_path))
    dataset.create()
    tables = run_concurrently(
        dataset.spark,
        partial(dataset.overwrite_table, AWARD_TABLE, awards, RAW_SCHEMAS[AWARD_TABLE]),
        partial(
            dataset.overwrite_table, QUARANTINE_TABLE, quarantined, QUARANTINE_SCHEMA
        ),
    )
    return ValidationResult(*tables)


def reconcile(lines: DataFrame, awards: DataFrame) -> DataFrame:
    """Return the nominations, as strings, whose row counts differ between the file and the table."""
    file_df = parse_award_lines(lines).accepted.withColumn("winner", F.lower("winner"))
    table_df = awards.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in AWARD_FIELDS
        )
    )
    return count_differences({"file_rows": file_df, "table_rows": table_df})
