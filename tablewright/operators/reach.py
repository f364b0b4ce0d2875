"""Exact distinct counts across a many-to-many relationship."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.grouping import count_by, estimate_num_partitions, sum_by
from tablewright.operators.joins import lookup, shuffle_hash_lookup
from tablewright.operators.ordered import number_rows
from tablewright.scratch import materialize


def count_distinct_members(
    key_labels: DataFrame,
    label_cols: Sequence[str],
    join_key: str,
    members: DataFrame,
    member_col: str,
    alias: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count the distinct members linked to each label through ``join_key``, omitting labels with no members.

    A plain join would duplicate all members of a hot key for each of its labels. Instead, labels are indexed
    and packed into bitmaps, 64 per row, which are unpacked only after the members have been counted.

    Members are aggregated in ``num_partitions`` tasks. If omitted, it is estimated with an extra scan of ``members``.
    """
    numbered = number_rows(
        key_labels.select(*label_cols).distinct(), label_cols, "_number"
    )
    positions = materialize(
        numbered.selectExpr(
            *label_cols, "_number div 64 AS _word", "int(_number % 64) AS _bit"
        )
    )
    key_bitmaps = materialize(
        lookup(key_labels, positions, label_cols)
        .groupBy(join_key, "_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    joined = shuffle_hash_lookup(members, key_bitmaps, [join_key], "inner")
    partitioned = joined.repartition(
        num_partitions or estimate_num_partitions(members), member_col, "_word"
    )
    member_bitmaps = partitioned.groupBy(member_col, "_word").agg(
        F.bit_or("_bits").alias("_bits")
    )
    bit_counts = (
        count_by(member_bitmaps, ["_word", "_bits"], alias)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.getbit("_bits", "_bit") == 1)
    )
    return positions.join(
        sum_by(bit_counts, ["_word", "_bit"], [alias]), ["_word", "_bit"]
    ).select(*label_cols, alias)
