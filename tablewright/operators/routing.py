"""Row fan-out: routing by named predicates and exploding delimited lists."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of
from tablewright.functions.text import split_literal


def route(df: DataFrame, routes: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching predicate, with the predicate's name in the ``tag`` column.

    Rows that match no predicate are dropped; that filter comes first so it can be pushed down to the scan.
    """
    tags = F.array(*(F.when(predicate, tag) for tag, predicate in routes.items()))
    return (
        df.where(any_of(routes.values()))
        .select(F.explode(tags).alias("tag"), "*")
        .where(F.isnotnull("tag"))
    )


def explode_delimited(
    df: DataFrame, column: str, separator: str, alias: str
) -> DataFrame:
    """Explode a delimited column into one row per element, without trimming. Null values produce no rows."""
    other_cols = [name for name in df.columns if name != column]
    return df.select(
        *other_cols, F.explode(split_literal(column, separator)).alias(alias)
    )
