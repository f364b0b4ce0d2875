"""Read and write groups of any size as text, with one line per group holding a JSON array of its records.

Lines are written in tab-terminated chunks and never held in memory in full. JSON treats tabs as whitespace
and escapes them inside values, so a reader can also split the file on tabs and parse it in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.ordered import position_in_partition
from tablewright.schemas import Schema
from tablewright.sources.text import RECORD_FORMAT, as_record

_SEPARATOR = "\t"
_COPIES_PER_CHUNK = 1000


def write_groups(rows: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Write one line per key to a new folder. Large groups are streamed from a sort that can spill to disk."""
    group_window = Window.partitionBy(*keys).orderBy(*keys)
    is_first, is_last = (
        offset_fn(F.lit(True)).over(group_window).isNull()
        for offset_fn in (F.lag, F.lead)
    )
    _write_chunks(
        rows.select(*keys, as_record("*")), F.col("record"), is_first, is_last, folder
    )


def write_counted_groups(rows: DataFrame, count: str, folder: str) -> None:
    """Write each row as a group of ``count`` identical records in the `write_groups` format, without a shuffle."""
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), F.col(count) - 1, F.lit(_COPIES_PER_CHUNK))
    )
    chunks_df = rows.select(count, as_record(*rows.drop(count).columns)).withColumn(
        "_before", chunk_offsets
    )
    remaining = F.col(count) - F.col("_before")
    repeats = F.repeat(
        F.concat(F.lit(f",{_SEPARATOR}"), "record"),
        F.least(remaining, F.lit(_COPIES_PER_CHUNK)) - 1,
    )
    _write_chunks(
        chunks_df,
        F.concat("record", repeats),
        F.col("_before") == 0,
        remaining <= _COPIES_PER_CHUNK,
        folder,
    )


def read_members(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read grouped text files as one row per record. A malformed record fails the read."""
    record = F.btrim("value", F.lit("\n[],"))
    chunks_df = spark.read.text(folder, lineSep=_SEPARATOR)
    return chunks_df.select(
        F.inline(
            F.array(F.from_json(record, schema, {**RECORD_FORMAT, "mode": "FAILFAST"}))
        )
    )


def _write_chunks(
    rows: DataFrame, records: Column, is_first: Column, is_last: Column, folder: str
) -> None:
    chunks_df = rows.select(
        records.alias("records"), is_first.alias("is_first"), is_last.alias("is_last")
    )
    prefix = (
        F.when(position_in_partition() == 0, "[")
        .when(F.col("is_first"), "\n[")
        .otherwise("")
    )
    text = F.concat(prefix, "records", F.when(F.col("is_last"), "]").otherwise(","))
    chunks_df.select(text).write.option("maxRecordsPerFile", 0).text(
        folder, lineSep=_SEPARATOR
    )
