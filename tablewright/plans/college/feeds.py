"""Health metrics for update feeds: late arrivals and duplicate deliveries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import interval
from tablewright.operators.grouping import count_by

MAX_DELAY = timedelta(hours=24)


def is_late(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return a predicate matching updates received more than ``max_delay`` after their event time."""
    return _arrival_delay() > interval(max_delay)


def compute_feed_health(updates: DataFrame) -> DataFrame:
    """Report distinct updates, duplicate deliveries, late updates and maximum delay per arrival date."""
    return (
        count_by(updates, ["update_id", "updated_at", "received_at"], "deliveries")
        .groupBy(F.to_date("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("updates"),
            F.sum(F.col("deliveries") - 1).alias("repeated_deliveries"),
            F.count_if(is_late()).alias("late_updates"),
            F.max(_arrival_delay()).cast("bigint").alias("max_delay_seconds"),
        )
    )


def _arrival_delay() -> Column:
    return F.col("received_at") - F.col("updated_at")
