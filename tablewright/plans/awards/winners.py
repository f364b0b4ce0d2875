"""Win probability estimates for nominations with a missing winner flag."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup
from tablewright.scratch import materialize

# Smoothing pseudo-counts: the number of nominations at which the observed rate and the prior have equal weight.
NOMINEE_PRIOR = 5
CATEGORY_PRIOR = 2000


@dataclass(frozen=True)
class WinRates:
    """Smoothed win rates: nominee rates shrink towards the category rate, which shrinks towards the overall rate."""

    overall: float
    by_category: DataFrame
    by_nominee: DataFrame

    @classmethod
    def fit(cls, awards: DataFrame) -> Self:
        """Fit win rates on the rows with a non-null ``winner``."""
        labeled = awards.where(F.isnotnull("winner"))
        by_category = materialize(
            labeled.groupBy("category").agg(_win_stats().alias("_category_record"))
        )
        win_count, row_count = (
            by_category.select("_category_record.*").groupBy().sum().fillna(0).first()
        )
        return cls(
            overall=(win_count + 1) / (row_count + 2),
            by_category=by_category,
            by_nominee=labeled.groupBy(_nominee_key()).agg(
                _win_stats().alias("_nominee_record")
            ),
        )

    def score(self, awards: DataFrame) -> DataFrame:
        """Add ``win_probability`` without using the scored row's ``winner`` label."""
        joined = lookup(
            awards.select("*", _nominee_key()), self.by_category, ["category"]
        )
        joined = lookup(
            joined, self.by_nominee.where(F.col("_nominee") != ""), ["_nominee"]
        )
        category_rate = _smoothed_rate(
            "_category_record", F.lit(self.overall), CATEGORY_PRIOR
        )
        probability = _smoothed_rate("_nominee_record", category_rate, NOMINEE_PRIOR)
        return joined.select(*awards.columns, probability.alias("win_probability"))


def estimate_with_holdout(awards: DataFrame) -> DataFrame:
    """Score unlabeled rows and rows from every fifth year, which are held out for evaluation."""
    is_training = F.isnotnull("winner") & ~(F.col("year") % 5).eqNullSafe(0)
    return WinRates.fit(awards.where(is_training)).score(awards.where(~is_training))


def _nominee_key() -> Column:
    """Lowercase ``entity`` and strip non-alphanumeric characters so that spelling variants share a join key."""
    return F.regexp_replace(F.lower("entity"), r"[^\p{L}\p{N}]+", "").alias("_nominee")


def _win_stats() -> Column:
    return F.struct(F.count_if("winner").alias("wins"), F.count("*").alias("rows"))


def _smoothed_rate(stats_col: str, prior: Column, prior_weight: int) -> Column:
    return F.coalesce(
        (F.col(stats_col)["wins"] + prior_weight * prior)
        / (F.col(stats_col)["rows"] + prior_weight),
        prior,
    )
