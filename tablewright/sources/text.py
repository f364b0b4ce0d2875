"""Text file I/O: delimited input and JSON Lines output.

JSON keeps each record on one line regardless of its content, and distinguishes nulls from empty strings.
These writers never overwrite data: the output directory must not already exist.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, evaluate_once
from tablewright.functions.text import split_literal, strip_whitespace
from tablewright.schemas import Schema, ValidationResult, with_tag
from tablewright.sources import files

# Spark's default formats would truncate timestamps to milliseconds.
RECORD_FORMAT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a ``line`` column, with one row per line."""
    return spark.read.text(path).toDF("line")


def split_lines(
    lines: DataFrame, separator: str, field_names: Sequence[str]
) -> DataFrame:
    """Trim and split each ``line``, adding its leading fields as string columns. Missing fields are null.

    Quotes are treated as literal characters, empty fields stay empty and extra fields are ignored.
    """
    fields = split_literal(strip_whitespace("line"), separator, len(field_names) + 1)
    return lines.select("line", evaluate_once(fields).alias("_fields")).select(
        "line",
        *(
            F.get("_fields", index).alias(name)
            for index, name in enumerate(field_names)
        ),
    )


def parse_delimited(
    lines: DataFrame, separator: str, field_names: Sequence[str]
) -> ValidationResult:
    """Parse delimited lines into named columns. Lines with too few fields are returned unchanged as rejects."""
    parsed = split_lines(lines, separator, field_names)
    is_complete = F.isnotnull(field_names[-1])
    return ValidationResult(
        parsed.where(is_complete).select(*field_names),
        parsed.where(~is_complete).select("line"),
    )


def write_records(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as JSON Lines."""
    rows.write.options(**RECORD_FORMAT).json(folder)


def read_records(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on any malformed record."""
    return (
        spark.read.schema(schema).options(**RECORD_FORMAT, mode="FAILFAST").json(folder)
    )


def as_record(*fields: ColumnOrName) -> Column:
    """Serialize the given columns into a JSON string column named ``record``."""
    return F.to_json(F.struct(*fields), RECORD_FORMAT).alias("record")


def write_outputs(tagged_df: DataFrame, folder: str, tags: Iterable[str]) -> None:
    """Write the ``record`` column partitioned by ``tag``, producing multiple outputs in a single pass.

    Any of ``tags`` with no rows gets an empty partition, so readers never hit a missing directory.
    """
    tagged_df.select("tag", "record").write.partitionBy("tag").text(folder)
    for tag in tags:
        if not files.exists(tagged_df.sparkSession, f"{folder}/tag={tag}"):
            files.create_file(
                tagged_df.sparkSession, f"{folder}/tag={tag}/part-00000.txt"
            )


def read_outputs(
    spark: SparkSession, folder: str, tags: Iterable[str], schema: Schema
) -> DataFrame:
    """Read the partitions for ``tags``, which must share a schema, and include the ``tag`` column."""
    records = read_records(spark, folder, with_tag(schema)).where(
        F.col("tag").isin(*tags)
    )
    return records.select(with_tag(schema).names)
