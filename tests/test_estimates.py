"""Tests that approximate queries stay within their error bounds, measured against exact results."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators.sketches import KeyFilter, heavy_hitters, sample_by_key
from tablewright.plans.college import queries as college
from tablewright.plans.college.reports import estimate_class_sizes, store_class_sketches
from tablewright.plans.restaurants import queries as restaurants
from tablewright.plans.restaurants.pay import QUANTILES, estimate_salary_quantiles
from tests.support import to_multiset, fetch_rows


def test_students_per_class(spark, data_dir):
    exact_counts = fetch_rows(
        data_dir,
        """SELECT cno, count(*), count(DISTINCT sid) FROM current_student
           WHERE sid IS NOT NULL AND cno IS NOT NULL GROUP BY ROLLUP (cno) ORDER BY cno NULLS FIRST""",
    )
    estimates = (
        college.approx_students_per_class(spark, data_dir).orderBy("cno").collect()
    )
    for (cno, row_count, student_count), estimate in zip(
        exact_counts, estimates, strict=True
    ):
        assert estimate == (cno, row_count, pytest.approx(student_count, rel=0.05))


def test_stored_class_sketches_merge_across_loads(spark, tmp_path):
    def load_batch(start, end):
        df = spark.range(start, end).selectExpr(
            "string(id) AS sid", "'C1' AS cno", "'A' AS grade"
        )
        return store_class_sketches(df, str(tmp_path / str(start)))

    estimates_df = estimate_class_sizes(
        load_batch(0, 60_000).union(load_batch(40_000, 100_000))
    )
    assert estimates_df.where("cno = 'C1'").first() == (
        "C1",
        120_000,
        pytest.approx(100_000, rel=0.03),
    )


def test_salary_quantiles(spark, data_dir):
    groups = fetch_rows(
        data_dir,
        """SELECT grouping(employed_at) = 1, employed_at, list(salary ORDER BY salary)
           FROM employee WHERE salary IS NOT NULL GROUP BY ROLLUP (employed_at) ORDER BY 1, 2 NULLS FIRST""",
    )
    estimates = (
        restaurants.approx_salary_quantiles(spark, data_dir)
        .orderBy("is_total", "employed_at")
        .collect()
    )
    for (is_total, employer, salaries), row in zip(groups, estimates, strict=True):
        assert row[:3] == (is_total, employer, len(salaries or []))
        for name, rank in QUANTILES.items():
            if not salaries:
                assert row[name] is None
                continue
            assert row[name] in salaries
            assert bisect_left(salaries, row[name]) <= (rank + 0.01) * len(salaries)
            assert bisect_right(salaries, row[name]) >= (rank - 0.01) * len(salaries)


def test_quantiles_are_accurate_when_group_exceeds_sketch_size(spark):
    employees_df = spark.range(1_000_000).selectExpr(
        "1L AS employed_at", "CAST(id / 100 AS decimal(18,2)) AS salary"
    )
    for row in estimate_salary_quantiles(employees_df).collect():
        assert all(
            abs(row[name] / 10_000 - Decimal(rank)) < 0.005
            for name, rank in QUANTILES.items()
        )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    value = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 101 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(100_000, numPartitions=7).select(value.alias("value"))
    assert heavy_hitters(df, "value", 0.01).collect() == [(-1, 1000, 100_000)]


def test_orphan_screen(spark, data_dir):
    exact_rows = fetch_rows(
        data_dir,
        """SELECT cno, count(*), (cno IN (SELECT cno FROM raw_class)) IS TRUE
           FROM current_student WHERE cno IS NOT NULL GROUP BY cno ORDER BY cno""",
    )
    approx_rows = college.approx_orphan_screen(spark, data_dir).orderBy("cno").collect()
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    confusion_matrix = to_multiset(
        (is_listed, row.maybe_listed)
        for (_, _, is_listed), row in zip(exact_rows, approx_rows, strict=True)
    )
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 1


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    keys_df = spark.range(200_000).selectExpr(
        "concat('C', id) AS key", "id % 2 = 0 AS listed"
    )
    KeyFilter.build(keys_df.where("listed"), "key").save(str(tmp_path / "filter"))
    marked_df = KeyFilter.load(spark, str(tmp_path / "filter")).mark(
        keys_df, "key", "passed"
    )
    pass_rates = dict(
        marked_df.groupBy("listed").agg(F.avg(F.col("passed").cast("int"))).collect()
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.005


def test_audit_sample_includes_all_rows_for_sampled_students(spark, data_dir):
    rows = fetch_rows(
        data_dir,
        """SELECT 'current_student', * FROM current_student WHERE sid IS NOT NULL UNION ALL
           SELECT 'new_student', sid, fname, lname, dob::VARCHAR, NULL, NULL FROM new_student WHERE sid IS NOT NULL""",
    )
    sample = college.audit_sample_students(spark, data_dir).collect()
    sampled_sids = {row.sid for row in sample}
    student_count = len({row[1] for row in rows})
    assert to_multiset(sample) == to_multiset(
        row for row in rows if row[1] in sampled_sids
    )
    assert abs(len(sampled_sids) - 0.05 * student_count) <= math.sqrt(student_count) + 2


def test_sample_by_key_is_stable_when_rows_are_added(spark):
    small_df, large_df = (
        sample_by_key(spark.range(num_rows).repartition(3), "id", 0.1)
        for num_rows in (1000, 5000)
    )
    assert to_multiset(small_df) == to_multiset(large_df.where("id < 1000"))
