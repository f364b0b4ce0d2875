"""Create a working copy of the class table and record its row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.grouping import count_rows
from tablewright.sources.dataset import Dataset

COPY_TABLE = "class2"
COUNT_TABLE = "class3"
LOG_TABLE = "dept_count_log"


def copy_classes(dataset: Dataset, *, overwrite: bool = False) -> DataFrame:
    """Create ``class2`` as a physical copy of ``raw_class`` and return it."""
    return dataset.create_table(
        COPY_TABLE, dataset.read("raw_class"), overwrite=overwrite
    )


def copy_and_count_classes(dataset: Dataset, *, overwrite: bool = False) -> DataFrame:
    """Create the working copy, then write its row count to ``class3`` and return that table."""
    if not overwrite:
        dataset.require_absent(COPY_TABLE, COUNT_TABLE)
    copy_df = copy_classes(dataset, overwrite=overwrite)
    return dataset.create_table(COUNT_TABLE, count_rows(copy_df), overwrite=overwrite)


def log_department_count(
    classes_df: DataFrame, dataset: Dataset, dept: str = "CS"
) -> DataFrame:
    """Append a department's class row count to ``dept_count_log`` and return the log."""
    return dataset.create().create_or_append(
        LOG_TABLE, count_rows(classes_df.where(F.col("dept") == dept))
    )
