"""Schema parsing and enforcement."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tablewright.errors import SchemaMismatchError
from tablewright.functions.columns import any_of
from tablewright.functions.dates import normalize_date
from tablewright.functions.numbers import parse_integer

Schema = StructType | str


class ValidationResult(NamedTuple):
    """The rows accepted and rejected by a validation. Every input row is in exactly one of the two DataFrames."""

    accepted: DataFrame
    rejected: DataFrame


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a `StructType`, parsing DDL strings such as ``id bigint, food string``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def with_tag(schema: Schema) -> StructType:
    """Return the schema with a leading ``tag`` column that identifies which output a row belongs to."""
    return StructType([StructField("tag", StringType()), *as_struct(schema)])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> ValidationResult:
    """Cast rows to a declared schema, matching columns by name and dropping extra ones.

    A row is rejected, unchanged, if a value cannot be cast or a ``NOT NULL`` column is null.
    A missing column raises `SchemaMismatchError`; it is never filled with nulls.
    """
    target_schema = as_struct(schema)
    missing_columns = [name for name in target_schema.names if name not in df.columns]
    if missing_columns:
        raise SchemaMismatchError(
            f"input lacks the declared columns {missing_columns}; it has {df.columns}"
        )

    cast_columns, reject_conditions = [], []
    for field in target_schema:
        value = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if not field.nullable:
            reject_conditions.append(value.isNull())
        if source_type != field.dataType:
            original = value
            value = _convert(value, source_type, field.dataType)
            reject_conditions.append(original.isNotNull() & value.isNull())
        cast_columns.append(value.alias(field.name))
    is_invalid = any_of(reject_conditions)
    return ValidationResult(
        df.where(~is_invalid).select(cast_columns), df.where(is_invalid)
    )


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    match source_type, target_type:
        case StringType(), IntegralType():
            return parse_integer(value).try_cast(target_type)
        case StringType(), DateType():
            return normalize_date(value)
        case FractionalType(), IntegralType():
            return F.when(
                value.try_cast(target_type) == value, value.try_cast(target_type)
            )
        case _:
            return value.try_cast(target_type)
