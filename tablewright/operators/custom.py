"""Operators that apply user-defined Python functions to rows or groups when column expressions are not enough.

The functions take and return records as plain dicts. Data is transferred in Arrow batches rather than through
pandas, so nulls stay None and large integers keep their precision. Each output record must contain every
field of the declared schema; extra fields are dropped.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.errors import LookupTooLargeError
from tablewright.operators.grouping import count_by
from tablewright.operators.joins import MAX_BROADCAST_BYTES, lookup, estimate_size_bytes
from tablewright.schemas import Schema, as_struct, with_tag

Record = dict[str, Any]
Records = Iterable[Record] | None

_OUTPUT_BATCH_ROWS = 10_000


def flat_map(
    df: DataFrame, func: Callable[[Record], Records], schema: Schema
) -> DataFrame:
    """Replace each row with the zero or more records that ``func`` returns or yields for it."""
    return _transform(
        df,
        lambda records: (out for record in records for out in func(record) or ()),
        schema,
    )


def flat_map_tagged(
    df: DataFrame,
    func: Callable[[Record], Iterable[tuple[str, Record]] | None],
    schema: Schema,
) -> DataFrame:
    """Like `flat_map`, but ``func`` returns (output name, record) pairs and the name is stored in ``tag``.

    `tablewright.sources.text.write_outputs` can then write all outputs in one pass.
    """
    return flat_map(
        df,
        lambda record: [{**out, "tag": tag} for tag, out in func(record) or ()],
        with_tag(schema),
    )


def map_with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[Record, Any], Records],
    schema: Schema,
    *,
    prepare: Callable[[list[Record]], Any] = list,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Like `flat_map`, but ``func`` also receives the entire lookup table, as indexed by ``prepare``.

    The lookup table is broadcast. `LookupTooLargeError` is raised if its estimated size exceeds
    ``max_broadcast_bytes``; use `map_with_matches` for tables of any size.
    """
    size_bytes = estimate_size_bytes(lookup_df)
    if size_bytes > max_broadcast_bytes:
        raise LookupTooLargeError(
            f"the lookup table has about {size_bytes} bytes; join it with map_with_matches instead"
        )
    broadcast_table = df.sparkSession.sparkContext.broadcast(lookup_df.toArrow())

    def map_partition(records: Iterator[Record]) -> Iterator[Record]:
        lookup_data = prepare(broadcast_table.value.to_pylist())
        return (out for record in records for out in func(record, lookup_data) or ())

    return _transform(df, map_partition, schema)


def map_with_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: tuple[Column, Column],
    func: Callable[[Record, Record | None], Records],
    schema: Schema,
) -> DataFrame:
    """Like `flat_map`, but call ``func`` once per row and matching lookup record, or with None for unmatched rows.

    ``join_keys`` holds the key expressions for ``df`` and ``lookup_df``, in that order. The join is null-safe.
    """
    left, right = (
        side.select(key.alias("key"), F.struct("*").alias(name))
        for side, key, name in zip(
            (df, lookup_df), join_keys, ("row", "match"), strict=True
        )
    )
    return flat_map(
        lookup(left, right, ["key"]).drop("key"),
        lambda pair: func(pair["row"], pair["match"]),
        schema,
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Record, Iterator[Record]], Records],
    schema: Schema,
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator over its rows, and return the records it produces.

    Rows are streamed from a sort that can spill to disk, but each group is processed by a single task. Prefer
    `reduce_counted_groups` if the keys may be skewed.
    """

    def reduce_partition(records: Iterator[Record]) -> Iterator[Record]:
        for key, group in groupby(
            records, lambda record: {name: record[name] for name in keys}
        ):
            yield from func(key, group) or ()

    return _transform(
        df.repartition(*keys).sortWithinPartitions(*keys), reduce_partition, schema
    )


def reduce_counted_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Record, Iterator[tuple[Record, int]]], Records],
    schema: Schema,
) -> DataFrame:
    """Like `reduce_groups`, but ``func`` receives each distinct row of the group once, with its occurrence count.

    Duplicates are pre-aggregated in parallel, so the task for a hot key receives only its distinct rows.
    """

    def reduce_with_counts(key: Record, group: Iterator[Record]) -> Records:
        return func(key, ((record, record.pop("_copies")) for record in group))

    return reduce_groups(
        count_by(df, df.columns, "_copies"), keys, reduce_with_counts, schema
    )


def _transform(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterator[Record]], schema: Schema
) -> DataFrame:
    """Stream the records of each partition through ``func``."""
    output_schema = as_struct(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(record for batch in batches for record in _records(batch))
        # Extract the values immediately, because func may mutate a record and yield it again.
        values = (
            tuple([result[name] for name in output_schema.names]) for result in results
        )
        for chunk in batched(values, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(arrow_schema))
            )

    return df.mapInArrow(process_batches, output_schema)


def _records(batch: pa.RecordBatch) -> Iterator[Record]:
    """Convert an Arrow batch to records. String columns are converted via NumPy, which is several times faster."""
    names = batch.schema.names
    columns = [
        (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_string(column.type)
            else column.to_pylist()
        )
        for column in batch.columns
    ]
    return (
        dict(zip(names, values, strict=True)) for values in zip(*columns, strict=True)
    )
