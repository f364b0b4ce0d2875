"""Test routing, grouping, deduplication, foreign key, comparison and schema operators on small inputs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.errors import SchemaMismatchError
from tablewright.operators.compare import count_differences
from tablewright.operators.dedup import (
    dedup_by_key,
    most_frequent_by_key,
    union_distinct,
)
from tablewright.operators.grouping import group_collect, mean_by
from tablewright.operators.integrity import (
    foreign_key_violations,
    mark_exists,
    repair_foreign_key,
)
from tablewright.operators.routing import explode_delimited, route
from tablewright.plans.college.records import without_section
from tablewright.schemas import conform_to_schema
from tests.support import to_multiset


def test_route_sends_row_to_every_matching_output(frame):
    df = frame("n int", [[1], [2], [6], [6], [None]])
    routed = route(df, {"even": F.col("n") % 2 == 0, "large": F.col("n") > 5})
    assert to_multiset(routed) == {("even", 2): 1, ("even", 6): 2, ("large", 6): 2}


def test_explode_delimited_preserves_whitespace_duplicates_and_empty_tokens(frame):
    df = frame("id int, list string", [(1, "a,, a,a"), (2, ""), (3, None)])
    assert to_multiset(explode_delimited(df, "list", ",", "piece")) == {
        (1, "a"): 2,
        (1, ""): 1,
        (1, " a"): 1,
        (2, ""): 1,
    }


def test_mean_by_ignores_nulls(frame):
    df = frame(
        "key int, value bigint", [(1, 1), (1, 1), (1, 2), (1, None), (None, None)]
    )
    assert to_multiset(mean_by(df, ["key"], "value", "mean")) == to_multiset(
        [(1, Decimal("1.333333333")), (None, None)]
    )


def test_group_collect_preserves_duplicates_and_nulls(frame):
    df = frame("key int, value string", [(None, "a"), (None, None), (None, "a")])
    ((key, records, count),) = group_collect(df, ["key"]).collect()
    assert (key, to_multiset(records), count) == (
        None,
        to_multiset([[None], ["a"], ["a"]]),
        3,
    )


def test_union_distinct_matches_columns_by_name(frame):
    left = frame("a int, b int", [(1, None), (1, None)])
    right = frame("b int, a int", [(None, 1), (1, None)])
    assert to_multiset(union_distinct(left, right)) == to_multiset(
        [(1, None), (None, 1)]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_keeps_one_whole_record_regardless_of_partitioning(frame, partitions):
    records = [
        ("S1", "Ann", "Lee"),
        ("S1", "Amy", "Zed"),
        ("S1", None, "Abe"),
        (None, "B", "B"),
        (None, "A", "C"),
    ]
    df = frame("sid string, fname string, lname string", records).repartition(
        partitions
    )
    assert to_multiset(dedup_by_key(df, ["sid"])) == to_multiset(
        [("S1", "Amy", "Zed"), (None, "A", "C")]
    )
    assert to_multiset(dedup_by_key(df, ["sid"], [F.asc("lname")])) == to_multiset(
        [("S1", None, "Abe"), (None, "B", "B")]
    )


def test_most_frequent_by_key_returns_mode_and_prefers_non_null_on_ties(frame):
    df = frame(
        "key int, value string",
        [(1, "z"), (1, "z"), (1, "a"), (2, None), (2, "b"), (3, None)],
    )
    assert to_multiset(most_frequent_by_key(df, ["key"])) == to_multiset(
        [(1, "z", 2, 3), (2, "b", 1, 2), (3, None, 1, 1)]
    )


class TestForeignKeys:
    @pytest.fixture
    def tables(self, frame):
        child_keys = ["C1", "C2-H", "C1-A", "C1-A-B", "C2-H-A", "X9", "-A", None]
        return frame("cno string", zip(child_keys)), frame(
            "cno string", zip(["C1", "C1", "C2-H", None])
        )

    def test_mark_exists_ignores_duplicate_and_null_parent_keys(self, tables):
        marked = mark_exists(*tables, "cno", "listed")
        assert marked.count() == 8
        assert to_multiset(marked.where("listed").select("cno")) == to_multiset(
            zip(["C1", "C2-H"])
        )

    def test_repair_keeps_every_row(self, tables):
        repaired = repair_foreign_key(*tables, "cno", without_section)
        assert to_multiset(repaired) == to_multiset(
            zip(["C1", "C2-H", "C1", "C1", "C2", "X9", "", None])
        )

    def test_violations_are_classified_as_repaired_or_orphan(self, tables):
        assert to_multiset(
            foreign_key_violations(*tables, "cno", without_section)
        ) == to_multiset(
            [
                ("C1-A", "C1", "repaired"),
                ("C1-A-B", "C1", "repaired"),
                ("C2-H-A", "C2", "orphan"),
                ("X9", "X9", "orphan"),
                ("-A", "", "orphan"),
                (None, None, "orphan"),
            ]
        )


def test_count_differences_handles_duplicates_and_nulls(frame):
    inputs = {
        "old": frame("n int", zip([1, 1, None, 2])),
        "new": frame("n int", zip([1, None, 2, 3])),
    }
    assert to_multiset(count_differences(inputs)) == to_multiset([(1, 2, 1), (3, 0, 1)])


def test_conform_casts_by_name_and_returns_rejected_rows_unchanged(frame):
    valid_rows = [("x", "2/3/1999", " 7", 2.0), ("x", None, "8", None)]
    invalid_rows = [
        ("x", "1999", "1", 1.0),
        ("x", None, "300", 1.0),
        ("x", None, None, 1.0),
        ("x", None, "1", 1.5),
    ]
    df = frame(
        "extra string, day string, n string, score double", valid_rows + invalid_rows
    )
    accepted, rejected = conform_to_schema(
        df, "n tinyint NOT NULL, day date, score bigint"
    )
    assert to_multiset(accepted) == to_multiset(
        [(7, date(1999, 2, 3), 2), (8, None, None)]
    )
    assert to_multiset(rejected) == to_multiset(invalid_rows)


def test_conform_raises_on_missing_column(frame):
    with pytest.raises(SchemaMismatchError, match="id"):
        conform_to_schema(frame("restaurant_id bigint", [[1]]), "id bigint")
