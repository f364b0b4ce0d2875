"""Tests for min-cost flow against brute force, and for resharding without data loss."""

import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.sharding import Shards
from tablewright.llm.transfer_plan import min_cost_flow
from tests.llm.corpus import UNKEYED_DOCUMENTS
from tests.support import to_multiset, get_data_file_mtimes


def assert_slots_have_no_gaps(pdf):
    for slots in pdf.groupby("shard").slot.agg(sorted):
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 4, 5)
    targets = rng.integers(0, 4, 6)
    costs = rng.integers(0, 9, (4, 4))
    sizes = np.bincount(sources, minlength=4)
    capacities = np.bincount(targets, minlength=4)
    flow = min_cost_flow(sizes, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == sizes).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, assignment].sum() for assignment in permutations(targets, 5)
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        min_cost_flow(np.array([3]), np.array([1, 1]), np.zeros((1, 2)))


def test_adding_shard_moves_only_excess_rows_and_reuses_most_files(spark, tmp_path):
    # One third of the rows share the same text; every remaining text appears twice.
    text_col = F.when(F.col("id") < 2000, "copy").otherwise(
        F.lpad(F.expr("id div 2"), 4, "0")
    )
    old_shards = Shards.write(
        spark.range(6000).select(F.col("id").alias("doc_id"), text_col.alias("text")),
        f"{tmp_path}/old",
        4,
    )
    original_mtimes = get_data_file_mtimes(f"{tmp_path}/old")
    old_shards.reshard(old_shards.equal_capacities(5), f"{tmp_path}/new")

    new_shards = Shards.open(spark, f"{tmp_path}/new")
    before_pdf, after_pdf = (
        shards.read().orderBy("doc_id").toPandas()
        for shards in (old_shards, new_shards)
    )
    assert_slots_have_no_gaps(after_pdf)
    assert after_pdf.groupby("shard").size().tolist() == pytest.approx(
        [1200] * 5, abs=3
    )
    assert (before_pdf.shard != after_pdf.shard).sum() == pytest.approx(1200, abs=6)
    assert after_pdf.groupby("text").shard.nunique().value_counts().to_dict() == {
        1: 2000,
        5: 1,
    }
    assert (
        sum(block.size for block in new_shards.blocks if "/new/" in block.path)
        < 0.35 * new_shards.sizes().sum()
    )
    assert get_data_file_mtimes(f"{tmp_path}/old") == original_mtimes


def test_shrinking_to_unequal_shards_preserves_edge_case_rows(documents, tmp_path):
    docs_df = documents(UNKEYED_DOCUMENTS).withColumns(
        dict.fromkeys(["group", "shard", "slot", "size"], F.lit("clash"))
    )
    old_shards = Shards.write(docs_df, f"{tmp_path}/old", 5)
    total_bytes = int(old_shards.sizes().sum())
    new_shards = old_shards.reshard([total_bytes] * 3, f"{tmp_path}/middle").reshard(
        [0, total_bytes], f"{tmp_path}/new"
    )
    stored_df = new_shards.read(shard=1)
    expected = [
        (*row, "clash", len((row[1] or "").encode()) + 8, 1)
        for row in UNKEYED_DOCUMENTS
    ]
    assert to_multiset(
        stored_df.select("doc_id", "text", "group", "size", "shard")
    ) == to_multiset(expected)
    assert_slots_have_no_gaps(stored_df.toPandas())
    assert new_shards.read(shard=0).isEmpty()


def test_reshards_sample_corpus_into_24_balanced_shards(
    spark, sample_dir, sample_texts
):
    result_pdf = queries.resharding(spark, sample_dir).toPandas()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    ]
    assert to_multiset(
        result_pdf[["doc_id", "size", "text_crc32"]].to_numpy().tolist()
    ) == to_multiset(expected)
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(24))
        and shard_sizes.max() < 1.02 * shard_sizes.min()
    )
    assert_slots_have_no_gaps(result_pdf)
