"""Exact Jaccard similarity self-join on the word shingles of documents, sharing work between related sets.

1. Order shingles by document frequency, rarest first, and deduplicate identical sets.
2. Build an inverted index on each set's prefix. Similar sets are guaranteed to share several prefix shingles.
3. Choose the most central set in each posting list as its leader. A set that shares much of its prefix with one
   leader is assigned to that leader's cluster, or family. A family has one posting per list and set size, so a
   thousand near-duplicates take no more index space than a few.
4. Probe the posting lists block by block, with positional filtering, to find candidate family pairs.
5. Merge neighboring families into any family that is too large for one task. Members close to its pivot (the
   shingles most members share) are guaranteed to be linked to each other (see `cliques`), so they are not compared.
6. Within the rest of each family, and within each candidate pair, compute one set's overlaps and derive the others
   from them. Tasks emit only link counts and connectivity, never pairs.

Family assignment and shingle order affect only performance: every link is found regardless. Shingles are compared
by 64-bit hash. Counting the links of n near-duplicates takes n steps, plus another n for each one outside their
clique; that extra work is distributed across tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import tiles
from tablewright.llm.arrays import (
    lengths_to_offsets,
    chunks,
    slice_batches,
    mix64,
    segment_ids,
    concat_ranges,
)
from tablewright.llm.cliques import clique_links, find_clique_members
from tablewright.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    join_results,
    select_output_columns,
)
from tablewright.llm.set_relations import (
    compute_overlaps_via_pivot,
    label_components,
    probe_posting_lists,
)
from tablewright.llm.shingles import (
    JaccardThreshold,
    assign_buckets,
    build_shingle_sets,
)
from tablewright.llm.steps import count_in_buckets, materialize
from tablewright.llm.text_joins import join_to_texts
from tablewright.operators.components import connected_components
from tablewright.operators.dedup import top_per_key
from tablewright.operators.grouping import count_by, sum_by
from tablewright.operators.joins import lookup

_FINGERPRINT_COLUMNS = ["size", "sum", "mixed_sum"]
_PROFILE_SCHEMA = (
    f"{KEY_SCHEMA}, size bigint, sum bigint, mixed_sum bigint, prefix array<bigint>"
)
_WITNESS_SCHEMA = "family bigint, partner bigint, needed bigint"
_LINK_SCHEMA = "set_id bigint, root bigint, links bigint"
_IS_LARGE = "parts > 1"
_SHINGLES_PER_PART = 500_000
_PAIRS_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A text with fewer words forms a
    single shingle. A text that is null or has no words has no shingles and is never linked. Otherwise the
    conventions in `tablewright.llm.documents` apply.

    ``frequency_buckets``, a power of two, is the number of counters used to order shingles by frequency; more buckets
    give better estimates on larger corpora. A posting list or family larger than ``part_size`` is split across tasks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    frequency_buckets: int = 1 << 20
    part_size: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle must have a word"
            )
        if self.frequency_buckets < 2 or self.frequency_buckets.bit_count() != 1:
            raise ValueError("frequency_buckets must be a power of two")

    def components(self, documents: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``n_links`` (the number of other rows linked to this one) and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component, including its own; it is null only if
        all of those ids are null. Duplicate rows are linked to each other.
        """
        results_df = self._findings(documents).select(
            *KEY, "size", "links", F.col("first.doc_id").alias("first")
        )
        result_columns = {
            "n_shingles": F.zeroifnull("size"),
            "component_id": F.coalesce("first", "doc_id"),
            "n_links": F.zeroifnull("links"),
        }
        return select_output_columns(
            documents, join_results(documents, results_df), result_columns
        )

    def keep_one_per_component(self, documents: DataFrame) -> DataFrame:
        """Deduplicate by keeping the row with the smallest id in each component, breaking ties by text hash."""
        results_df = self._findings(documents)
        is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
            F.col("text_hash") == F.col("first.text_hash")
        )
        has_duplicates = F.col("rows") > 1
        unique_df = join_results(
            documents,
            results_df.where(~is_canonical | has_duplicates).select(KEY),
            "left_anti",
        )
        duplicates_df = join_results(
            documents,
            results_df.where(is_canonical & has_duplicates).select(KEY),
            "left_semi",
        )
        deduplicated_df = top_per_key(
            duplicates_df, KEY, [F.xxhash64(F.to_json(F.struct("*")))], 1
        ).drop("place")
        return select_output_columns(documents, unique_df.union(deduplicated_df), {})

    @property
    def _bounds(self) -> JaccardThreshold:
        return JaccardThreshold(Fraction(self.threshold).limit_denominator(1_000_000))

    def _findings(self, documents: DataFrame) -> DataFrame:
        """Compute ``rows``, ``size``, ``links`` and ``first`` (the component's canonical key) per `KEY` with shingles."""
        texts = select_keyed_texts(documents)
        profiles = materialize(self._profiles(texts))
        canonical_key = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), *KEY)
        ).alias("first")
        sets = materialize(
            profiles.groupBy(*_FINGERPRINT_COLUMNS)
            .agg(
                canonical_key,
                F.count("*").alias("copies"),
                F.any_value("prefix").alias("prefix"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        postings = materialize(_find_shared_postings(sets))
        families = materialize(self._families(postings))
        verified_links = materialize(
            self._links(
                texts, sets, families, self._candidate_families(postings, families)
            )
        )

        components = connected_components(verified_links.select("set_id", "root")).toDF(
            "set_id", "component"
        )
        linked_sets = materialize(
            sets.select("set_id", "first").join(components, "set_id")
        )
        component_keys = linked_sets.groupBy("component").agg(
            F.min("first").alias("component_first")
        )
        per_set = (
            sets.drop("prefix")
            .join(
                lookup(linked_sets.drop("first"), component_keys, ["component"]),
                "set_id",
                "left",
            )
            .join(sum_by(verified_links, ["set_id"], ["links"]), "set_id", "left")
            .withColumn("first", F.coalesce("component_first", "first"))
            .withColumn("links", F.zeroifnull("links") + F.col("copies") - 1)
        )
        per_key = lookup(
            count_by(profiles, [*KEY, *_FINGERPRINT_COLUMNS], "rows"),
            per_set,
            _FINGERPRINT_COLUMNS,
            "inner",
        )
        return materialize(per_key.select(*KEY, "rows", "size", "links", "first"))

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute the set size, two checksums that fingerprint the set, and the prefix for each row with shingles."""

        def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in slice_batches(batches):
                yield assign_buckets(
                    build_shingle_sets(batch["text"], self.shingle_words)[0],
                    self.frequency_buckets,
                )

        frequencies = count_in_buckets(
            texts.select("text"), bucket_shingles, self.frequency_buckets
        )
        bucket_ranks = np.empty(self.frequency_buckets, np.uint32)
        bucket_ranks[np.argsort(frequencies, kind="stable")] = np.arange(
            self.frequency_buckets
        )
        broadcast_ranks = texts.sparkSession.sparkContext.broadcast(bucket_ranks)

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingles, offsets = build_shingle_sets(
                    batch["text"], self.shingle_words, broadcast_ranks.value
                )
                nonempty_idx = np.flatnonzero(np.diff(offsets))
                starts = offsets[nonempty_idx]
                sizes = np.diff(offsets)[nonempty_idx]
                prefix_lengths = self._bounds.prefix_length(sizes)
                prefixes = shingles[concat_ranges(starts, prefix_lengths)].view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(nonempty_idx) for name in KEY},
                        "size": sizes,
                        "sum": np.add.reduceat(shingles, starts).view(np.int64),
                        "mixed_sum": np.add.reduceat(mix64(shingles), starts).view(
                            np.int64
                        ),
                        "prefix": pa.ListArray.from_arrays(
                            lengths_to_offsets(prefix_lengths).astype(np.int32),
                            prefixes,
                        ),
                    }
                )

        return texts.mapInArrow(build_profiles, _PROFILE_SCHEMA)

    def _families(self, postings: DataFrame) -> DataFrame:
        """Assign a ``family`` to each set with a shared posting.

        This is the set's most frequent leader if it leads at least about a third of its lists, or else the set itself.
        """
        votes = count_by(_with_leaders(postings), ["set_id", "size", "leader"], "votes")
        top_leaders = votes.groupBy("set_id", "size").agg(
            F.max(F.struct("votes", "leader")).alias("best")
        )
        has_enough_votes = F.col("best.votes") >= 0.4 * (1 - self.threshold) * F.col(
            "size"
        )
        family = F.when(has_enough_votes, F.col("best.leader")).otherwise(
            F.col("set_id")
        )
        return top_leaders.select("set_id", "size", family.alias("family"))

    def _candidate_families(
        self, postings: DataFrame, families: DataFrame
    ) -> DataFrame:
        """Return the (``family``, ``partner``) pairs of different families with enough prefix matches in the index."""
        family_postings = postings.join(families.drop("size"), "set_id")
        index = materialize(
            family_postings.groupBy("shingle", "family", "size").agg(
                F.min("position").alias("position")
            )
        )
        has_multiple_families = (F.min("family") < F.max("family")).alias("is_mixed")
        list_stats = index.groupBy("shingle").agg(
            has_multiple_families, F.ceil(F.count("*") / self.part_size).alias("parts")
        )
        probe_postings = lookup(
            index, list_stats.where("is_mixed").drop("is_mixed"), ["shingle"], "inner"
        )
        tile_assignments = tiles.assign_tiles(
            probe_postings,
            "shingle",
            F.pmod(F.xxhash64("family", "size"), "parts"),
            "shingle",
            "parts",
        )

        matches = tiles.map_tiles(
            tile_assignments, ["size", "position"], self._probe, _WITNESS_SCHEMA
        )
        is_candidate = (F.count("*") >= F.min("needed")).alias("is_candidate")
        return materialize(
            matches.groupBy("family", "partner")
            .agg(is_candidate)
            .where("is_candidate")
            .drop("is_candidate")
        )

    def _probe(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        lengths = np.diff(tile_offsets)
        for chunk in chunks(lengths**2, _PAIRS_PER_BATCH):
            postings = batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            family, size, position, side = (
                postings[name].to_numpy()
                for name in ("family", "size", "position", "side")
            )
            larger, smaller = probe_posting_lists(
                segment_ids(lengths[chunk]), size, position, self._bounds
            )
            pair_mask = (family[larger] != family[smaller]) & (
                side[larger] == -side[smaller]
            )
            low, high = np.sort(
                [family[larger[pair_mask]], family[smaller[pair_mask]]], axis=0
            )
            min_matches = self._bounds.witnesses(size[smaller[pair_mask]])
            yield pa.record_batch(
                {"family": low, "partner": high, "needed": min_matches}
            )

    def _links(
        self,
        texts: DataFrame,
        sets: DataFrame,
        families: DataFrame,
        candidates: DataFrame,
    ) -> DataFrame:
        """Return each set's ``links`` count and a connected ``root`` set, per clique or tile in which it has links."""
        family_stats = self._measured(families)
        if family_stats.where(_IS_LARGE).isEmpty():
            return self._verify(
                texts,
                sets,
                families,
                family_stats,
                _build_family_pairs(candidates, family_stats),
            )

        families, candidates = _merge_into_large_families(
            families, candidates, family_stats.where(_IS_LARGE)
        )
        family_stats = self._measured(families)
        large_families = family_stats.where(_IS_LARGE).drop("members")
        members = materialize(
            _with_texts(
                texts, sets, lookup(families, large_families, ["family"], "inner")
            )
        )
        cliques = materialize(
            find_clique_members(members, self.shingle_words, self._bounds)
        )
        families, family_pairs = _split_out_cliques(
            families, _build_family_pairs(candidates, family_stats), cliques
        )
        return self._verify(
            texts, sets, families, self._measured(families), family_pairs
        ).union(clique_links(cliques))

    def _measured(self, families: DataFrame) -> DataFrame:
        """Count each family's ``members`` and the number of ``parts`` it must be split into."""
        num_parts = F.ceil(
            F.greatest(
                F.count("*") / self.part_size, F.sum("size") / _SHINGLES_PER_PART
            )
        ).alias("parts")
        return materialize(
            families.groupBy("family").agg(F.count("*").alias("members"), num_parts)
        )

    def _verify(
        self,
        texts: DataFrame,
        sets: DataFrame,
        families: DataFrame,
        family_stats: DataFrame,
        family_pairs: DataFrame,
    ) -> DataFrame:
        """Compare the sets of each ``family`` with those of its ``partner``, tile by tile."""
        family_pairs = family_pairs.union(
            family_pairs.where("family != partner").select("partner", "family")
        )
        for key_col, parts_col in (("family", "parts"), ("partner", "partner_parts")):
            family_pairs = lookup(
                family_pairs,
                family_stats.drop("members").toDF(key_col, parts_col),
                [key_col],
                "inner",
            )
        paired_sets = lookup(families, family_pairs, ["family"], "inner")
        tile_assignments = materialize(
            tiles.assign_tiles(
                paired_sets,
                "family",
                F.pmod(F.xxhash64("set_id"), "parts"),
                "partner",
                "partner_parts",
            )
        )

        # Shuffle the text, since it is smaller than its shingle hashes.
        set_texts = _with_texts(
            texts, sets, tile_assignments.select("set_id").distinct()
        )
        return tiles.map_tiles(
            set_texts.join(tile_assignments, "set_id"),
            ["size", "set_id"],
            self._link,
            _LINK_SCHEMA,
        )

    def _link(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        set_id, size, copies, side = (
            batch[name].to_numpy() for name in ("set_id", "size", "copies", "side")
        )
        set_offsets = lengths_to_offsets(size)
        roots = set_id.copy()
        link_counts = np.zeros(len(batch), np.int64)
        for chunk in chunks(np.diff(set_offsets[tile_offsets]), _SHINGLES_PER_BATCH):
            first_row = tile_offsets[chunk.start]
            shingles, _ = build_shingle_sets(
                batch["text"][first_row : tile_offsets[chunk.stop]], self.shingle_words
            )
            for start, end in pairwise(tile_offsets[chunk.start : chunk.stop + 1]):
                tile = slice(start, end)
                tile_shingles = shingles[
                    set_offsets[start]
                    - set_offsets[first_row] : set_offsets[end]
                    - set_offsets[first_row]
                ]
                adjacency = self._linked_in_tile(tile_shingles, size[tile], side[tile])
                roots[tile], link_counts[tile] = (
                    set_id[tile][label_components(adjacency)],
                    adjacency @ copies[tile],
                )
        yield pa.record_batch(
            {"set_id": set_id, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)

    def _linked_in_tile(
        self, shingles: np.ndarray, sizes: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        min_overlap = self._bounds.overlap(sizes[left, None], sizes[right])
        adjacency = np.zeros((len(sizes), len(sizes)), bool)
        adjacency[left[:, None], right] = (
            compute_overlaps_via_pivot(shingles, sizes, left, right) >= min_overlap
        )
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T


def _find_shared_postings(sets: DataFrame) -> DataFrame:
    """Return the postings from lists that contain more than one set, with each list's ``length``."""
    postings = sets.select(
        "set_id", "size", F.posexplode("prefix").alias("position", "shingle")
    )
    return lookup(
        postings,
        count_by(postings, ["shingle"], "length").where("length > 1"),
        ["shingle"],
        "inner",
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Add each posting list's ``leader``: the member set whose posting lists have the greatest total length.

    Among near-duplicates this is the set with the most shared text, so it leads nearly all of their lists. Arbitrary
    leaders would split the votes, and the duplicates left without a family would be compared pairwise.
    """
    weights = postings.groupBy("set_id").agg(F.sum("length").alias("weight"))
    leader = F.max(F.struct("weight", "set_id"))["set_id"].alias("leader")
    return lookup(
        postings,
        postings.join(weights, "set_id").groupBy("shingle").agg(leader),
        ["shingle"],
        "inner",
    )


def _with_texts(
    texts: DataFrame, sets: DataFrame, selected_sets: DataFrame
) -> DataFrame:
    """Add a representative ``text`` and the ``copies`` count to ``selected_sets`` (one row per ``set_id``)."""
    text_keys = materialize(
        sets.select("first.doc_id", "first.text_hash", "set_id", "copies").join(
            selected_sets, "set_id"
        )
    )
    return (
        join_to_texts(texts, text_keys, KEY, "inner")
        .drop(*KEY)
        .dropDuplicates(["set_id"])
    )


def _build_family_pairs(candidates: DataFrame, family_stats: DataFrame) -> DataFrame:
    """Return the candidate pairs plus a self-pair for each family with more than one set."""
    return candidates.union(
        family_stats.where("members > 1").select("family", "family")
    )


def _merge_into_large_families(
    families: DataFrame, candidates: DataFrame, large_families: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge each family into its largest candidate partner in ``large_families``, unless it is itself larger.

    A large family would otherwise be replicated once for every outlier set paired with it.
    """
    merge_options = candidates.union(candidates.select("partner", "family")).union(
        large_families.select("family", "family")
    )
    sized_options = lookup(
        merge_options,
        large_families.withColumnRenamed("family", "partner"),
        ["partner"],
        "inner",
    )
    merge_targets = materialize(
        sized_options.groupBy("family").agg(
            F.max(F.struct("members", "partner"))["partner"].alias("host")
        )
    )

    def remap_family_ids(df: DataFrame, key_col: str) -> DataFrame:
        joined_df = lookup(df, merge_targets.toDF(key_col, "host"), [key_col])
        return joined_df.withColumn(key_col, F.coalesce("host", key_col)).drop("host")

    pair_cols = ("family", "partner")
    pairs = (
        reduce(remap_family_ids, pair_cols, candidates)
        .where("family != partner")
        .select(F.least(*pair_cols), F.greatest(*pair_cols))
    )
    return materialize(remap_family_ids(families, "family")), materialize(
        pairs.toDF(*pair_cols).distinct()
    )


def _split_out_cliques(
    families: DataFrame, family_pairs: DataFrame, cliques: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Move each clique into a new family that inherits the original family's pairs but is not paired with itself.

    The new id is the bitwise complement of the original, which is negative and so cannot collide with a set id.
    """
    with_clique_ids = families.join(
        cliques.select("set_id", F.bitwise_not("family").alias("clique")),
        "set_id",
        "left",
    )
    for key_col in ("family", "partner"):
        family_pairs = family_pairs.withColumn(
            key_col, F.explode(F.array(key_col, F.bitwise_not(key_col)))
        )
    # This also deduplicates the two symmetric rows that pair a clique with the rest of its original family.
    required_pairs = family_pairs.where(
        "family >= 0 OR partner NOT IN (family, ~family)"
    )
    return (
        materialize(
            with_clique_ids.select(
                "set_id", "size", F.coalesce("clique", "family").alias("family")
            )
        ),
        required_pairs,
    )
