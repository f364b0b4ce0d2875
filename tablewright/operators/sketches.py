"""Sketches and other compact summaries of large tables, and deterministic sampling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.grouping import count_by
from tablewright.operators.joins import lookup

# 2^14 registers estimate a distinct count with a standard error below 1%.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.15%.
KLL_SIZE = 2000
# These settings give the Bloom filter a false positive rate of about 1 in 400.
FILTER_KEYS_PER_WORD = 3
FILTER_BITS_PER_KEY = 6


def distinct_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the non-null values per key, with their exact ``row_count``."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION)
    return (
        df.where(F.isnotnull(column))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def merge_distinct_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `distinct_sketches` across loads or roll them up to coarser keys. With no keys, return one row."""
    row_count = F.zeroifnull(F.sum("row_count"))
    return sketches.groupBy(*keys).agg(
        row_count.alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def quantiles_with_total(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles of a decimal column per key, plus a grand total row flagged ``is_total``.

    ``count`` is the exact number of non-null values. Values are sketched as unscaled integers rather
    than floats, so each quantile is a value that occurs in the input.
    """
    dtype = df.schema[column].dataType
    sketch = F.kll_sketch_agg_bigint(
        (F.col(column) * 10**dtype.scale).cast("bigint"), KLL_SIZE
    )
    per_key = (
        df.where(F.isnotnull(column))
        .groupBy(*keys)
        .agg(F.count("*").alias("count"), sketch.alias("sketch"))
    )
    total = per_key.agg(
        F.lit(True).alias("is_total"),
        F.zeroifnull(F.sum("count")).alias("count"),
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
    )
    sketches = per_key.withColumn("is_total", F.lit(False)).unionByName(
        total, allowMissingColumns=True
    )

    unscaled = F.when(
        F.col("count") > 0,
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(ranks.values()))),
    )
    scale_factor = F.lit(Decimal(1).scaleb(-dtype.scale))
    quantiles = (
        (F.col("units")[index] * scale_factor).cast(dtype).alias(name)
        for index, name in enumerate(ranks)
    )
    return sketches.withColumn("units", unscaled).select(
        "is_total", *keys, "count", *quantiles
    )


def heavy_hitters(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return the values in at least ``min_fraction`` of the non-null rows, with their ``count`` and the ``total``.

    Both counts are exact. Partial aggregation before the shuffle keeps frequent values from causing skew.
    """
    values = df.select(column).where(F.isnotnull(column))
    total = F.lit(values.count()).cast("bigint")
    return (
        count_by(values, [column])
        .where(F.try_divide("count", total) >= min_fraction)
        .withColumn("total", total)
    )


def is_sampled(value: Column, fraction: float, seed: int = 0) -> Column:
    """Return true for a pseudorandom ``fraction`` of values, determined only by the value and the seed."""
    num_buckets = 1 << 32
    return F.pmod(F.xxhash64(F.lit(seed), value), F.lit(num_buckets)) < round(
        fraction * num_buckets
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Deterministically sample a ``fraction`` of the non-null keys and return all of their rows."""
    return df.where(F.isnotnull(key) & is_sampled(F.col(key), fraction, seed))


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter using under three bytes per key, stored as a table of 64-bit words.

    All bits of a key are in the same word, so a membership test is a single equi-join. The filter is built
    and probed in parallel and never has to fit in the memory of one process.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> Self:
        """Build a filter from the non-null keys, sized by their approximate distinct count."""
        keys = df.select(key).where(F.isnotnull(key))
        word_count = (
            keys.agg(F.approx_count_distinct(key)).first()[0] // FILTER_KEYS_PER_WORD
            + 1
        )
        return cls(
            keys.groupBy(_word_index(key, word_count)).agg(
                F.bit_or(_bit_mask(key)).alias("_bits")
            ),
            word_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a filter written by `save`."""
        df = spark.read.schema("word bigint, bits bigint, word_count bigint").parquet(
            path
        )
        first_row = df.first()
        return cls(
            df.select("word", "bits").toDF("_word", "_bits"),
            first_row.word_count if first_row else 1,
        )

    def save(self, path: str) -> None:
        """Write the filter to a new folder, so later loads can be checked against it."""
        word_count = F.lit(self.word_count).cast("bigint")
        self.words.toDF("word", "bits").withColumn(
            "word_count", word_count
        ).write.parquet(path)

    def mark(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is true for every key in the filter and for rare false positives."""
        probed = lookup(
            df.select("*", _word_index(key, self.word_count)), self.words, ["_word"]
        )
        has_all_bits = (
            F.col("_bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
        )
        return probed.select(
            *df.columns, (F.isnotnull(key) & has_all_bits).alias(flag_col)
        )


def _word_index(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count)).alias("_word")


def _bit_mask(key: str) -> Column:
    key_hash = F.xxhash64(F.lit("bits"), key)
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(FILTER_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, p) for p in positions),
    )
