"""Tests for joining documents to lookup tables that are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tablewright.llm import steps, text_joins
from tablewright.llm.decontamination import find_benchmark_items
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.line_dedup import drop_common_lines
from tablewright.llm.substring_dedup import drop_repeated_passages
from tablewright.llm.text_joins import join_to_texts, screen
from tablewright.operators.joins import lookup
from tests.llm.corpus import random_prose
from tests.support import to_multiset, get_physical_plan

OPERATORS = {
    "lines": drop_common_lines,
    "passages": drop_repeated_passages,
    "near_copies": JaccardJoin().keep_one_per_component,
    "items": lambda df: find_benchmark_items(
        df, df.where("doc_id = 1").selectExpr("doc_id AS item_id", "text")
    ),
}


@pytest.fixture
def rows(frame):
    return frame(
        "id int, text string",
        [(key, str(key)) for key in [*range(20_000), 0, 1, None, None]],
    )


@pytest.fixture
def table(frame):
    return frame(
        "id bigint, notes array<int>",
        [(key, [1]) for key in [*range(-20, 20_000, 20), None]],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(
    rows, table, how, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    joined_df = join_to_texts(rows, table, ["id"], how)
    plan = get_physical_plan(joined_df)
    assert "_bitmap" in plan and not re.search("Python|Arrow|Pandas", plan)
    assert to_multiset(joined_df) == to_multiset(lookup(rows, table, ["id"], how))


def test_prefilter_keeps_all_matches_with_few_false_positives(rows, table):
    candidates_df = screen(rows, table, ["id"], bits=64_000).where("_may_match")
    assert candidates_df.where("id IS NULL OR id % 20 = 0").count() == 1003
    assert candidates_df.where("id % 20 > 0").count() < 0.02 * 19_000


def test_skips_prefilter_when_bitmap_would_be_saturated(rows, table, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(text_joins, "MAX_SCREEN_BITS", 1000)
    assert "_bitmap" not in get_physical_plan(join_to_texts(rows, table, ["id"]))


@pytest.mark.parametrize("name", OPERATORS)
def test_prefilter_does_not_change_operator_results(documents, name, monkeypatch):
    doc_rows = [(doc_id, random_prose(doc_id, 40)) for doc_id in range(40)] + [
        (doc_id, random_prose(1, 40)) for doc_id in (1, 50, 51, None)
    ]
    expected = to_multiset(OPERATORS[name](documents(doc_rows)))
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    result_df = OPERATORS[name](documents(doc_rows))
    assert "_bitmap" in get_physical_plan(result_df)
    assert to_multiset(result_df) == expected
