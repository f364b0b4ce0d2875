"""Award record layout, parsing helpers and acting category predicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName
from tablewright.functions.text import contains_any, title_case
from tablewright.operators.grouping import count_by
from tablewright.operators.routing import route
from tablewright.schemas import ValidationResult
from tablewright.sources.text import as_record, parse_delimited, split_lines

# Award file fields, in file order.
AWARD_FIELDS = ("year", "category", "winner", "entity")
SEPARATOR = "\t"

# Maps each role to the substring that identifies its categories.
ROLE_WORDS = {"actor": "ACTOR", "actress": "ACTRESS"}

PAIR_SCHEMA = "entity string, tally int"
REJECTED = "rejected"


def split_award_lines(lines: DataFrame) -> DataFrame:
    """Return each ``line`` with its four string fields; ``entity`` is null if the line has too few fields."""
    return split_lines(lines, SEPARATOR, AWARD_FIELDS)


def parse_award_lines(lines: DataFrame) -> ValidationResult:
    """Parse lines into the four award fields, rejecting lines with too few fields."""
    return parse_delimited(lines, SEPARATOR, AWARD_FIELDS)


def is_acting() -> Column:
    """Return a predicate matching actor and actress nominations."""
    return contains_any("category", ROLE_WORDS.values())


def role_predicates() -> dict[str, Column]:
    """Return a category predicate for each role. A category may match both."""
    return {
        role: F.col("category").contains(keyword)
        for role, keyword in ROLE_WORDS.items()
    }


def with_title_case_entity(awards: DataFrame) -> DataFrame:
    """Normalize ``entity`` to title case so that case variants of a name group together."""
    return awards.withColumn("entity", title_case("entity"))


def count_per_role(awards: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Count ``nominations`` by ``tag``, ``extra_keys`` and ``name``, using one shuffle for both roles."""
    return count_by(
        route(awards, role_predicates()),
        ["tag", *extra_keys, F.col("entity").alias("name")],
        "nominations",
    )


def pairs_and_rejects(lines: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Emit a tagged (entity, 1) pair per matching predicate, or a rejected record if the line has too few fields."""
    is_complete = F.isnotnull("entity")
    routes = {tag: is_complete & predicate for tag, predicate in predicates.items()} | {
        REJECTED: ~is_complete
    }
    record = F.when(
        is_complete, as_record("entity", F.lit(1).alias("tally"))
    ).otherwise(as_record("line"))
    return route(split_award_lines(lines), routes).select("tag", record.alias("record"))
