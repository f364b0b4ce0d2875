"""Salary statistics by employer, restaurant and food served."""

from bisect import bisect_right
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.custom import Record, reduce_counted_groups
from tablewright.operators.grouping import count_by, mean_by
from tablewright.operators.integrity import distinct_keys
from tablewright.operators.joins import lookup
from tablewright.operators.sketches import quantiles_with_total
from tablewright.plans.restaurants.menus import extract_foods_served
from tablewright.sources.dataset import Dataset

AVERAGE_TABLE = "average_salary"
AVERAGE_SCHEMA = "employed_at bigint, avg_salary decimal(38,9)"
SPREAD_SCHEMA = (
    "employed_at bigint, salaries bigint, median_salary double, median_deviation double"
)
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def store_average_salary(employees: DataFrame, dataset: Dataset) -> DataFrame:
    """Overwrite the ``average_salary`` table with each employer's exact mean salary and return it."""
    avg_salaries = mean_by(employees, ["employed_at"], "salary", "avg_salary")
    return dataset.create().overwrite_table(AVERAGE_TABLE, avg_salaries, AVERAGE_SCHEMA)


def estimate_salary_quantiles(employees: DataFrame) -> DataFrame:
    """Estimate salary quartiles and the 90th percentile per employer, plus an overall row flagged ``is_total``."""
    return quantiles_with_total(
        employees, ["employed_at"], "salary", QUANTILES
    ).withColumnRenamed("count", "salaries")


def compute_payrolls(restaurants: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute menu size, headcount and payroll, including restaurants with no employees and unlisted employers."""
    listed_restaurants = distinct_keys(restaurants, "id").withColumn(
        "listed", F.lit(True)
    )
    menu_sizes = listed_restaurants.join(
        count_by(extract_foods_served(restaurants), ["id"], "foods"), "id", "left"
    )
    return (
        menu_sizes.join(_aggregate_staff(employees), "id", "full")
        .fillna({"listed": False, "foods": 0, "employees": 0})
        .select("id", "listed", "foods", "employees", "payroll", "top_salary")
    )


def compute_salary_by_food(restaurants: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the restaurant count, headcount and mean salary across the restaurants serving each food.

    Employees are pre-aggregated by restaurant to avoid a many-to-many join with menu items.
    """
    return (
        lookup(extract_foods_served(restaurants), _aggregate_staff(employees), ["id"])
        .groupBy("food")
        .agg(
            F.count("*").alias("restaurants"),
            F.zeroifnull(F.sum("employees")).alias("employees"),
            F.try_divide(F.sum("payroll").cast("double"), F.sum("salaries")).alias(
                "avg_salary"
            ),
        )
    )


def compute_salary_spread(employees: DataFrame) -> DataFrame:
    """Compute each employer's exact median salary and median absolute deviation."""
    salaries = employees.select("employed_at", "salary")
    return reduce_counted_groups(
        salaries, ["employed_at"], _compute_employer_spread, SPREAD_SCHEMA
    )


def _compute_employer_spread(
    employer: Record, staff: Iterator[tuple[Record, int]]
) -> list[Record]:
    salary_counts = [
        (row["salary"], count) for row, count in staff if row["salary"] is not None
    ]
    if not salary_counts:
        return [
            {**employer, "salaries": 0, "median_salary": None, "median_deviation": None}
        ]
    median = _weighted_median(salary_counts)
    deviation = _weighted_median(
        [(abs(salary - median), count) for salary, count in salary_counts]
    )
    total_count = sum(count for _, count in salary_counts)
    return [
        {
            **employer,
            "salaries": total_count,
            "median_salary": float(median),
            "median_deviation": float(deviation),
        }
    ]


def _weighted_median(value_counts: list[tuple[Decimal, int]]) -> Decimal:
    """Return the frequency-weighted median of (value, count) pairs."""
    values, counts = zip(*sorted(value_counts), strict=True)
    cum_counts = list(accumulate(counts))
    return (
        sum(
            values[bisect_right(cum_counts, pos)]
            for pos in ((cum_counts[-1] - 1) // 2, cum_counts[-1] // 2)
        )
        / 2
    )


def _aggregate_staff(employees: DataFrame) -> DataFrame:
    return (
        employees.where(F.isnotnull("employed_at"))
        .groupBy(F.col("employed_at").alias("id"))
        .agg(
            F.count("*").alias("employees"),
            F.count("salary").alias("salaries"),
            F.sum("salary").alias("payroll"),
            F.max("salary").alias("top_salary"),
        )
    )
