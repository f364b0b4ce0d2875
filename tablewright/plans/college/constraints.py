"""Key constraints on the normalized tables. Parquet does not enforce them, so they are checked after a refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.operators.dedup import union_all
from tablewright.operators.grouping import count_by
from tablewright.operators.integrity import audit_foreign_key
from tablewright.sources.dataset import Dataset

PRIMARY_KEYS = {
    "student": ("sid",),
    "teacher": ("tid",),
    "class": ("cno",),
    "teaches": ("tid", "cno"),
    "takes": ("sid", "cno"),
}
# Each entry is (child table, shared key column, parent table).
FOREIGN_KEYS = (
    ("teaches", "tid", "teacher"),
    ("teaches", "cno", "class"),
    ("takes", "sid", "student"),
    ("takes", "cno", "class"),
)


def check_constraints(college: Dataset) -> DataFrame:
    """Return one row per primary or foreign key, with the table's ``row_count`` and number of ``violating_rows``."""

    def label_counts(table: str, constraint: str, counts: DataFrame) -> DataFrame:
        return counts.select(F.lit(table), F.lit(constraint), "*").toDF(
            "table_name", "key", "row_count", "violating_rows"
        )

    checks = [
        label_counts(
            table,
            f"primary key ({', '.join(key_cols)})",
            _count_primary_key_violations(college.read(table), key_cols),
        )
        for table, key_cols in PRIMARY_KEYS.items()
    ]
    for table, column, parent in FOREIGN_KEYS:
        audit = audit_foreign_key(
            college.read(table).select(column), college.read(parent).select(column)
        )
        checks.append(
            label_counts(
                table,
                f"{column} refers to {parent}",
                audit.select("child_rows", "orphan_rows"),
            )
        )
    return union_all(checks)


def _count_primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count total rows and violations: rows with a null key column, and duplicates beyond the first row per key."""
    row_count = F.zeroifnull(F.sum("count"))
    return count_by(df, key_cols).agg(
        row_count, row_count - F.count_if(all_not_null(*key_cols))
    )
