"""Tests for operators that apply user-defined Python functions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tablewright.errors import LookupTooLargeError
from tablewright.operators.custom import (
    flat_map,
    flat_map_tagged,
    map_with_lookup,
    map_with_matches,
    reduce_counted_groups,
    reduce_groups,
)
from tablewright.plans.restaurants.pay import compute_salary_spread
from tests.odd_rows import BIG_ID
from tests.support import to_multiset


def test_values_round_trip_through_udf(frame):
    schema = "id bigint, pay decimal(18,2), day date, text string, list array<int>, flag boolean"
    df = frame(
        schema,
        [(BIG_ID, Decimal("0.10"), date(1, 1, 1), "", [1, None], False), [None] * 6],
    )
    assert to_multiset(flat_map(df, lambda row: [row], schema)) == to_multiset(df)


def test_flat_map_emits_zero_one_or_many_rows(frame):
    def expand_range(row):
        return None if row["n"] is None else ({"i": i} for i in range(row["n"]))

    result_df = flat_map(
        frame("n int", zip([None, 0, 1, 25_000])), expand_range, "i int"
    )
    assert to_multiset(result_df) == to_multiset(zip([0, *range(25_000)]))


def test_udf_can_mutate_and_yield_same_row_repeatedly(frame):
    def mutate_and_yield(row):
        for letter in "ab":
            row["letter"] = letter
            yield row

    assert to_multiset(
        flat_map(frame("n int", [[1]]), mutate_and_yield, "letter string")
    ) == to_multiset(zip("ab"))


def test_misnamed_field_raises_instead_of_becoming_null(frame):
    with pytest.raises(PythonException, match="KeyError: 'id'"):
        flat_map(
            frame("n int", [[1]]), lambda row: [{"restaurant_id": row["n"]}], "id int"
        ).collect()


def test_flat_map_tagged_adds_output_tag_to_each_row(frame):
    def tag_by_divisor(row):
        return [(f"by_{divisor}", row) for divisor in (2, 3) if row["n"] % divisor == 0]

    result_df = flat_map_tagged(frame("n int", zip([1, 2, 6])), tag_by_divisor, "n int")
    assert to_multiset(result_df) == to_multiset(
        [("by_2", 2), ("by_2", 6), ("by_3", 6)]
    )


class TestLookups:
    @pytest.fixture
    def tables(self, frame):
        return frame("key int", zip([1, 1, 2, None])), frame(
            "code int", zip([1, 1, 3, None])
        )

    def test_map_with_lookup_passes_full_table_and_enforces_broadcast_limit(
        self, tables
    ):
        def count_lookup_rows(row, lookup):
            return [{**row, "seen": len(lookup)}]

        assert to_multiset(
            map_with_lookup(*tables, count_lookup_rows, "key int, seen int")
        ) == to_multiset((key, 4) for key in (1, 1, 2, None))
        with pytest.raises(LookupTooLargeError):
            map_with_lookup(
                *tables, count_lookup_rows, "key int, seen int", max_broadcast_bytes=10
            )

    def test_map_with_matches_calls_udf_for_each_match(self, tables):
        def flag_match(row, match):
            return [{**row, "matched": match == {"code": row["key"]}}]

        result_df = map_with_matches(
            *tables,
            (F.col("key"), F.col("code")),
            flag_match,
            "key int, matched boolean",
        )
        assert to_multiset(result_df) == {(1, True): 4, (2, False): 1, (None, True): 1}


def test_reduce_groups_handles_groups_spanning_arrow_batches(frame, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = frame("a int, b int", [(n % 2 or None, n % 3) for n in range(120)])
    sizes_df = reduce_groups(
        df,
        ["a", "b"],
        lambda key, group: [{**key, "n": len(list(group))}],
        "a int, b int, n int",
    )
    assert to_multiset(sizes_df) == to_multiset(
        (a, b, 20) for a in (None, 1) for b in range(3)
    )


def test_udf_receives_distinct_values_with_counts_for_hot_key(spark):
    def summarize_group(key, group):
        counts = [count for _, count in group]
        return [{**key, "calls": len(counts), "rows": sum(counts)}]

    df = spark.range(400_002).selectExpr(
        "if(id < 2, NULL, 1) AS key", "nullif(id % 3, 0) AS value"
    )
    counts_df = reduce_counted_groups(
        df, ["key"], summarize_group, "key int, calls int, rows int"
    )
    assert to_multiset(counts_df) == to_multiset([(None, 2, 2), (1, 3, 400_000)])


def test_salary_spread_is_exact_for_large_employer(spark):
    employees_df = spark.range(400_000).selectExpr(
        "1L AS employed_at", "CAST(id % 4 * 10 AS decimal(18,2)) AS salary"
    )
    assert compute_salary_spread(employees_df).collect() == [(1, 400_000, 15.0, 10.0)]
