"""Join rows containing full texts to a lookup table covering some of them, shuffling as few texts as possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.steps import is_broadcastable, materialize
from tablewright.operators.joins import lookup

# Cap the Bloom filter at 32 MiB regardless of table size.
MAX_SCREEN_BITS = 1 << 28

_FILTER_BITS_PER_KEY = 64


def join_to_texts(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a `lookup` against a materialized table using the cheapest of three equivalent join strategies.

    A small table is broadcast. For a larger one, a single-hash Bloom filter of its join keys is broadcast instead,
    and only rows that may match are shuffled. If the table covers most rows or would saturate the filter, all rows
    are shuffled. ``rows`` is scanned up to three times. No Python runs on the executors.
    """
    if is_broadcastable(table):
        return lookup(rows, F.broadcast(table), keys, how)
    num_entries = table.count()
    if 2 * num_entries > min(MAX_SCREEN_BITS, rows.count()):
        return lookup(rows, table, keys, how)

    flagged = screen(
        rows, table, keys, min(_FILTER_BITS_PER_KEY * num_entries, MAX_SCREEN_BITS)
    )
    joined = lookup(flagged.where("_may_match").drop("_may_match"), table, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.where("NOT _may_match").drop("_may_match"), allowMissingColumns=True
    )


def screen(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], bits: int
) -> DataFrame:
    """Add ``_may_match`` by probing a single-hash Bloom filter, without shuffling ``rows``.

    The flag is true for every key in ``table``. Hash collisions can cause false positives.
    """
    bit = (
        F.pmod(
            F.xxhash64(*(F.col(key).cast(table.schema[key].dataType) for key in keys)),
            F.lit(bits),
        )
        + 1
    )
    bucket = F.bitmap_bucket_number(bit).alias("_stretch")
    bit_pos = F.bitmap_bit_position(bit)
    bitmaps = materialize(
        table.groupBy(bucket).agg(F.bitmap_construct_agg(bit_pos).alias("_bitmap"))
    )

    byte = F.conv(
        F.hex(F.substring("_bitmap", (F.shiftright(bit_pos, 3) + 1).cast("int"), 1)),
        16,
        10,
    ).cast("int")
    is_set = F.getbit(byte, (bit_pos % 8).cast("int")).eqNullSafe(1)
    with_bitmap = rows.select("*", bucket).join(
        F.broadcast(bitmaps), "_stretch", "left"
    )
    return with_bitmap.withColumn("_may_match", is_set).drop("_stretch", "_bitmap")
