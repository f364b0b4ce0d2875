"""Raw input tables, each delivered as one Parquet file or folder with no key constraints."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources import files
from tablewright.sources.dataset import Dataset

_UPDATE_TIMES = "updated_at timestamp_ntz, received_at timestamp_ntz"

RAW_SCHEMAS = {
    "academy_award": "year bigint, category string, winner boolean, entity string",
    "award_lines": "line string",
    "current_student": "sid string, fname string, lname string, dob string, cno string, grade string",
    "dept_alias": "spelling string, full_name string",
    "employee": "employed_at bigint, salary decimal(18,2), fname string, lname string",
    "enrollment_updates": f"update_id bigint, sid string, cno string, grade string, kind string, {_UPDATE_TIMES}",
    "new_student": "sid string, fname string, lname string, dob date",
    "raw_class": "tid string, instructor string, dept string, cno string, cname string, credits string",
    "restaurant": "id bigint, serves string",
    "student_updates": f"update_id bigint, sid string, fname string, lname string, dob string, {_UPDATE_TIMES}",
}


def raw_path(folder: str, table: str) -> str:
    """Return the path of a raw table in an input folder."""
    return f"{folder}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(folder, table))


def list_delivered_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the raw tables present in an input folder."""
    return [
        table for table in RAW_SCHEMAS if files.exists(spark, raw_path(folder, table))
    ]


def attach_raw(dataset: Dataset, folder: str, *tables: str) -> Dataset:
    """Register raw tables in a dataset without copying their data."""
    dataset.create()
    for table in tables:
        dataset.attach(table, raw_path(folder, table), RAW_SCHEMAS[table])
    return dataset
