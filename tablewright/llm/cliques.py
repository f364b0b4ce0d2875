"""Link a large group of near-duplicates without pairwise comparisons.

Given a pivot of p shingles and a Jaccard threshold t, two sets that are missing l and l' of the pivot's shingles and
have a and a' extra shingles have an intersection of at least p - l - l' and a union of at most p + a + a'. So all sets
with l + t a <= (1 - t) p / 2 meet the threshold pairwise: they form a clique, and comparing each set with the pivot
once establishes every link within it.

This holds for any pivot. A pivot built from the shingles shared by a majority of members covers the most members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import slice_batches
from tablewright.llm.shingles import JaccardThreshold, build_shingle_sets
from tablewright.llm.steps import broadcast_if_small, materialize
from tablewright.operators.joins import lookup


def find_clique_members(
    members: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return the ``set_id``, ``family`` and ``copies`` of the sets that are close to their family's pivot.

    ``members`` is a materialized table that also has each set's ``text`` and the number of hash buckets (``parts``)
    in its family. The pivot is built from a single bucket, so no task has to load a whole family.
    """

    def build_pivot(bucket: pa.Table) -> pa.Table:
        shingles, _ = build_shingle_sets(bucket["text"].combine_chunks(), shingle_words)
        unique_shingles, counts = np.unique(shingles, return_counts=True)
        return pa.table(
            {
                "family": bucket["family"][:1],
                "pivot": [unique_shingles[2 * counts > len(bucket)].tobytes()],
            }
        )

    def filter_close_to_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            pivots = (
                np.frombuffer(pivot, np.uint64) for pivot in batch["pivot"].to_pylist()
            )
            is_close = [
                is_close_to_pivot(*pair, threshold)
                for pair in zip(np.split(shingles, offsets[1:-1]), pivots, strict=True)
            ]
            yield batch.select(["set_id", "family", "copies"]).filter(is_close)

    sampled_members = members.where(F.pmod(F.xxhash64("set_id"), "parts") == 0).select(
        "family", "text"
    )
    pivots = materialize(
        sampled_members.groupBy("family").applyInArrow(
            build_pivot, "family bigint, pivot binary"
        )
    )
    with_pivot = lookup(members, broadcast_if_small(pivots), ["family"], "inner")
    return with_pivot.mapInArrow(
        filter_close_to_pivot, "set_id bigint, family bigint, copies bigint"
    )


def is_close_to_pivot(
    shingles: np.ndarray, pivot: np.ndarray, threshold: JaccardThreshold
) -> bool:
    """Return whether a set is guaranteed to meet the threshold with every other set close to the same pivot."""
    n_shared = len(np.intersect1d(shingles, pivot, assume_unique=True))
    n_missing = len(pivot) - n_shared
    n_extra = len(shingles) - n_shared
    return (
        n_missing + threshold.share * n_extra <= (1 - threshold.share) * len(pivot) / 2
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return each member's ``root`` (the smallest id in its clique) and its number of ``links`` to other members.

    ``cliques`` should be a materialized table.
    """
    totals = cliques.groupBy("family").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all_copies")
    )
    links = (F.col("all_copies") - F.col("copies")).alias("links")
    return lookup(cliques, totals, ["family"], "inner").select("set_id", "root", links)
