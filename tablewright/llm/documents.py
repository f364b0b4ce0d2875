"""Conventions for the documents table, and helpers for adding operator results to it.

A documents table has an integer ``doc_id``, a ``text`` and any other columns. Unless an operator states otherwise:

- Every input row is returned, including duplicates, with result columns appended. Empty input gives empty output.
- An input column with the same name as a result is replaced. All others pass through, regardless of name.
- Null text is treated as empty. Text is never truncated.
- A null ``doc_id`` is a valid id and sorts before all others.
- Rows that share an id are each evaluated on their own text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text_joins import join_to_texts
from tablewright.sources.raw import raw_path

# Composite join key, since ids are not necessarily unique.
KEY = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(raw_path(data_dir, table))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `KEY` columns and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def to_working_columns(documents: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` to avoid collisions with operator columns."""
    return documents.toDF(*_working_names(documents))


def join_results(
    documents: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply `to_working_columns` and join the results using `join_to_texts`.

    ``results_df`` must be materialized and have at most one row per `KEY`.
    """
    working_df = to_working_columns(documents).withColumn(
        "text_hash", F.xxhash64("text")
    )
    return join_to_texts(working_df, results_df, KEY, how)


def select_output_columns(
    documents: DataFrame, working_df: DataFrame, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Select the original columns of ``documents`` from ``working_df``, followed by the result columns."""
    replaced_names = {name.lower() for name in result_columns}
    name_pairs = zip(_working_names(documents), documents.columns, strict=True)
    passthrough = {
        working_name: name
        for working_name, name in name_pairs
        if name.lower() not in replaced_names
    }
    # Rename after the select so that result expressions cannot resolve to a restored column by mistake.
    return working_df.select(*passthrough, *result_columns.values()).toDF(
        *passthrough.values(), *result_columns
    )


def _working_names(documents: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"_other_{i}"
        for i, name in enumerate(documents.columns)
    ]
