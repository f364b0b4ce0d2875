"""Foreign key validation and repair. Null or duplicate parent keys never drop or duplicate child rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import split_literal
from tablewright.operators.compare import count_rows_per_table
from tablewright.operators.joins import lookup, semi_join

Fix = Callable[[Column], Column]


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a key column."""
    return df.select(key).where(F.isnotnull(key)).distinct()


def mark_exists(
    child: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` that indicates whether the row's key exists in the parent."""
    flagged = lookup(
        child, distinct_keys(parent, key).withColumn(flag_col, F.lit(True)), [key]
    )
    return flagged.withColumn(flag_col, F.isnotnull(flag_col))


def repair_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, fix: Fix
) -> DataFrame:
    """Apply ``fix`` to keys missing from the parent. All rows are kept, and repaired keys are not revalidated."""
    flagged = mark_exists(child, parent, key, "_listed")
    return flagged.withColumn(
        key, F.when(F.col("_listed"), F.col(key)).otherwise(fix(F.col(key)))
    ).drop("_listed")


def unmatched_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose key is null or missing from the parent."""
    return lookup(child, distinct_keys(parent, key), [key], "left_anti")


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: str, fix: Fix
) -> DataFrame:
    """Return the unmatched child rows, with ``repaired_<key>`` and a ``status`` of "repaired" or "orphan"."""
    repaired_col = f"repaired_{key}"
    violations = unmatched_rows(child, parent, key).withColumn(
        repaired_col, fix(F.col(key))
    )
    flagged = mark_exists(
        violations,
        parent.select(F.col(key).alias(repaired_col)),
        repaired_col,
        "status",
    )
    return flagged.withColumn(
        "status", F.when(F.col("status"), "repaired").otherwise("orphan")
    )


def longest_matching_prefix(
    keys: DataFrame, parent: DataFrame, key: str, separator: str, alias: str
) -> DataFrame:
    """Find each key's longest prefix that ends just before a separator and exists in the parent.

    ``keys`` must be distinct. The match is added as ``alias`` and is null if there is none.
    """
    segments = split_literal(key, separator)
    prefixes = (
        keys.where(F.col(key).contains(separator))
        .select(
            key, F.explode(F.sequence(F.lit(1), F.size(segments) - 1)).alias("_pieces")
        )
        .select(
            key,
            F.call_function(
                "substring_index", F.col(key), F.lit(separator), F.col("_pieces")
            ).alias(alias),
        )
    )
    matches = semi_join(prefixes, distinct_keys(parent, key).toDF(alias), [alias])
    # Among prefixes of the same string, the longest is also the lexicographic maximum.
    return lookup(keys, matches.groupBy(key).agg(F.max(alias).alias(alias)), [key])


def audit_foreign_key(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return one row of referential integrity metrics for two single-column DataFrames of keys.

    Both sides are pre-aggregated by key before the only shuffle, which avoids both a join and key skew.
    """
    counts = count_rows_per_table(
        {"children": child_keys.toDF("key"), "parents": parent_keys.toDF("key")}
    )
    is_orphan = F.isnotnull("key") & (F.col("parents") == 0)

    def count_child_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("children"))), F.lit(0))

    return counts.agg(
        count_child_rows(F.lit(True)).alias("child_rows"),
        count_child_rows(F.isnull("key")).alias("null_rows"),
        count_child_rows(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.count_if(F.isnotnull("key") & (F.col("children") == 0)).alias(
            "unused_parents"
        ),
    )
