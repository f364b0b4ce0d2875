"""Nominee rankings and career summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.functions.text import title_case
from tablewright.operators.joins import lookup
from tablewright.operators.ordered import ranks_by_score
from tablewright.operators.sketches import heavy_hitters
from tablewright.plans.awards.records import (
    count_per_role,
    is_acting,
    with_title_case_entity,
)
from tablewright.sources.dataset import Dataset

LEADERBOARD_VIEW = "nomination_leaderboard"

# Categories included in the leaderboard. Plain ACTOR and plain DIRECTING are excluded.
LEADERBOARD_CATEGORIES = (
    "ACTOR IN A LEADING ROLE",
    "ACTOR IN A SUPPORTING ROLE",
    "ACTRESS",
    "ACTRESS IN A LEADING ROLE",
    "ACTRESS IN A SUPPORTING ROLE",
    "DIRECTING (Comedy Picture)",
    "DIRECTING (Dramatic Picture)",
)


def create_leaderboard(
    dataset: Dataset, award_table: str = "academy_award"
) -> DataFrame:
    """Create and return a view of acting and directing nomination counts per nominee, in descending order."""
    dataset.create_view(
        LEADERBOARD_VIEW,
        f"""
        SELECT entity, count(*) AS nomination_count
        FROM {dataset.qualified(award_table)}
        WHERE category IN {LEADERBOARD_CATEGORIES}
        GROUP BY entity
        ORDER BY nomination_count DESC, entity
        """,
    )
    return dataset.read(LEADERBOARD_VIEW)


def summarize_careers(awards: DataFrame) -> DataFrame:
    """Summarize each performer's nominations, wins, first and last years, and longest streak of nominated years.

    Rows are pre-aggregated by name and year, so each window partition has at most one row per year.
    """
    yearly_counts = (
        awards.where(is_acting() & F.isnotnull("entity"))
        .groupBy(title_case("entity").alias("name"), "year")
        .agg(F.count("*").alias("nominations"), F.count_if("winner").alias("wins"))
    )
    year = F.col("year")
    career_window = Window.partitionBy("name").orderBy("year")
    is_consecutive = F.try_subtract(year, F.lag(year).over(career_window)).eqNullSafe(1)
    return (
        yearly_counts.withColumn("opens_run", ~is_consecutive)
        .withColumn(
            "run_start", F.max(F.when(F.col("opens_run"), year)).over(career_window)
        )
        .groupBy("name")
        .agg(
            F.sum("nominations").alias("nominations"),
            F.sum("wins").alias("wins"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.min(F.when(F.col("wins") > 0, year)).alias("first_win_year"),
            F.coalesce(F.max(year - F.col("run_start") + 1), F.lit(0)).alias(
                "longest_streak"
            ),
        )
    )


def rank_nominees_by_decade(awards: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most nominated names per role and decade. Ties share a rank and are all included."""
    decade = F.col("year") - F.pmod("year", F.lit(10))
    counts = count_per_role(
        with_title_case_entity(awards.where(all_not_null("year", "entity"))),
        decade.alias("decade"),
    )
    ranks = ranks_by_score(counts, ["tag", "decade"], "nominations").where(
        F.col("rank") <= top_n
    )
    ranked = lookup(counts, ranks, ["tag", "decade", "nominations"], "inner")
    return ranked.select(*counts.columns, F.col("rank").cast("int").alias("place"))


def find_frequent_nominees(awards: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the nominees with at least ``min_share`` of all acting nominations."""
    return heavy_hitters(
        awards.where(is_acting()), "entity", min_share
    ).withColumnRenamed("count", "nominations")
