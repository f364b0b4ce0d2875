"""Exact similarity joins for strings at edit distance 1.

Each string is split into segments, and a signature hashes the string with one segment (the gap) removed.
Two strings that differ by a substitution share the signature whose gap contains it. For insertions, the
shorter string is also segmented as if it were one character longer. There are no false negatives, and
strings without a common signature are never compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import one_edit_apart
from tablewright.operators.dedup import union_all
from tablewright.operators.grouping import find_oversized_groups
from tablewright.operators.joins import semi_join, anti_join
from tablewright.operators.pairs import salted_join
from tablewright.scratch import materialize

MAX_TEXTS_PER_SIGNATURE = 50
_COARSE_GAPS = 3
_REFINEMENT_FACTOR = 12


def one_edit_pairs(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_alike: int = MAX_TEXTS_PER_SIGNATURE,
) -> DataFrame:
    """Return the string pairs (``a`` < ``b``) that share the blocking ``keys`` and are one edit apart.

    An edit inserts, deletes or substitutes one code point.
    """
    matches = _one_edit_join(df, df, keys, column, [0], max_alike)
    return matches.select(
        *keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def one_edit_matches(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    column: str,
    max_alike: int = MAX_TEXTS_PER_SIGNATURE,
) -> DataFrame:
    """Match strings ``a`` in ``left`` to ``b`` in ``right`` that share the blocking ``keys`` and are one edit apart."""
    return _one_edit_join(left, right, keys, column, [0, 1], max_alike).distinct()


def _one_edit_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    column: str,
    right_length_deltas: list[int],
    max_alike: int,
) -> DataFrame:
    candidates = one_edit_candidates(
        left, right, keys, column, right_length_deltas, max_alike
    )
    return candidates.where((F.col("a") != F.col("b")) & one_edit_apart("a", "b"))


def one_edit_candidates(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    column: str,
    right_length_deltas: list[int],
    max_alike: int,
) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) with the same blocking ``keys``, once per shared signature.

    Three wide gaps are cheap and distinguish nearly all strings. Where more than ``max_alike`` strings share a
    signature, they are segmented again with shorter gaps instead of being compared, down to single characters.
    Strings that still share a signature are all matches, and a salted join distributes their pairs across tasks.
    """
    candidates, num_gaps = [], _COARSE_GAPS
    while True:
        sigs_a = materialize(
            _gap_signatures(left, keys, column, num_gaps, [0, 1]).withColumnRenamed(
                column, "a"
            )
        )
        sigs_b = _gap_signatures(
            right, keys, column, num_gaps, right_length_deltas
        ).withColumnRenamed(column, "b")
        hot_sigs = find_oversized_groups(sigs_a, ["signature"], max_alike)
        candidates.append(
            anti_join(sigs_a, hot_sigs, ["signature"]).join(
                sigs_b, ["signature", *keys]
            )
        )
        if hot_sigs.isEmpty():
            break
        sigs_a, sigs_b = (
            semi_join(df, hot_sigs, ["signature"]) for df in (sigs_a, sigs_b)
        )
        if sigs_a.where(F.length("a") >= num_gaps).isEmpty():
            join_key = F.struct("signature", *keys).alias("_key")
            candidates.append(
                salted_join(
                    sigs_a.select(join_key, *keys, "a"),
                    sigs_b.select(join_key, "b"),
                    "_key",
                )
            )
            break
        left, right = (
            materialize(df.drop("signature").toDF(*keys, column).distinct())
            for df in (sigs_a, sigs_b)
        )
        num_gaps *= _REFINEMENT_FACTOR
    return union_all(pairs.select(*keys, "a", "b") for pairs in candidates)


def _gap_signatures(
    df: DataFrame, keys: Sequence[str], column: str, num_gaps: int, deltas: list[int]
) -> DataFrame:
    """Generate up to ``num_gaps`` signatures per length delta, segmenting as if the string were that much longer."""
    length = F.col("_length")
    gap_size = F.col("_gap")
    start = F.col("_start")
    prefix = F.left(column, start)
    suffix = F.right(column, length - start - gap_size)
    return (
        df.withColumn(
            "_length",
            F.explode(F.array(*(F.length(column) + delta for delta in deltas))),
        )
        .where(length > 0)
        .withColumn("_gap", F.ceil(length / num_gaps).cast("int"))
        .withColumn("_start", F.explode(F.sequence(F.lit(0), length - 1, gap_size)))
        .select(
            *keys,
            column,
            F.xxhash64(*keys, length, start, prefix, suffix).alias("signature")
        )
    )
