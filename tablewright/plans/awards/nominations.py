"""Jobs that extract, group and count acting nominations.

Each job returns the data it wrote. Jobs that read an award file send lines with too few fields to a
``rejected`` output.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.dedup import union_with_source
from tablewright.operators.grouping import count_by, sum_by
from tablewright.operators.routing import route
from tablewright.plans.awards.records import (
    PAIR_SCHEMA,
    REJECTED,
    ROLE_WORDS,
    count_per_role,
    is_acting,
    pairs_and_rejects,
    parse_award_lines,
    role_predicates,
    with_title_case_entity,
)
from tablewright.scratch import materialize
from tablewright.session import run_concurrently
from tablewright.sources.dataset import Dataset
from tablewright.sources.grouped_text import write_counted_groups
from tablewright.sources.merged_table import MergedTable
from tablewright.sources.run_folder import RunFolder, Stage
from tablewright.sources.text import (
    read_lines,
    read_outputs,
    read_records,
    write_outputs,
)

COUNT_TABLE = "nomination_count"
COUNT_SCHEMA = "name string, count bigint"
ROLE_TABLES = {role: f"{role}_nominations" for role in ROLE_WORDS}
ROLE_COUNT_SCHEMA = "name string, nominations bigint"


def count_acting(awards: DataFrame) -> DataFrame:
    """Return the ``count`` of acting nominations per ``name``."""
    return count_by(awards.where(is_acting()), [F.col("entity").alias("name")])


def extract_acting(spark: SparkSession, input_path: str, run: RunFolder) -> DataFrame:
    """Write one (entity, 1) pair per acting nomination in an award file."""
    return _write_pairs(
        read_lines(spark, input_path), {"acting": is_acting()}, run
    ).drop("tag")


def split_by_role(spark: SparkSession, input_path: str, run: RunFolder) -> DataFrame:
    """Write the (entity, 1) pairs from an award file to one output per role."""
    return _write_pairs(read_lines(spark, input_path), role_predicates(), run)


def group_acting(spark: SparkSession, input_path: str, run: RunFolder) -> DataFrame:
    """Write one line per nominee in an award file, listing a 1 for each acting nomination."""
    awards, rejected = parse_award_lines(read_lines(spark, input_path))
    groups = count_acting(awards).select(
        F.col("name").alias("entity"), _repeat_ones("count").alias("tallies")
    )
    return _write_result(run, "groups", groups, rejected)


def count_from_file(spark: SparkSession, input_path: str, run: RunFolder) -> DataFrame:
    """Write the number of acting nominations per nominee in an award file."""
    awards, rejected = parse_award_lines(read_lines(spark, input_path))
    return _write_result(run, "counts", count_acting(awards), rejected)


def count_from_table(awards: DataFrame, dataset: Dataset, run: RunFolder) -> DataFrame:
    """Overwrite the ``nomination_count`` table from an award table, and also write the counts as text."""
    counts = dataset.create().overwrite_table(
        COUNT_TABLE, count_acting(awards), COUNT_SCHEMA
    )
    stages = {
        "input": awards,
        "extracted": _pairs(awards.where(is_acting())),
        "grouped": _build_group_stage(counts, "count"),
    }
    run_concurrently(dataset.spark, run.writing("counts", counts), *run.dumping(stages))
    return counts


def count_by_role(
    input_path: str, dataset: Dataset, run: RunFolder, *, merge_case: bool = False
) -> DataFrame:
    """Overwrite the ``actor_nominations`` and ``actress_nominations`` tables from an award file.

    Each role's counts are also written as text. With ``merge_case``, names are normalized to title case
    before counting.
    """
    awards, rejected = parse_award_lines(read_lines(dataset.spark, input_path))
    if merge_case:
        awards = with_title_case_entity(awards)
    counts = materialize(count_per_role(awards))

    stages = {
        "extracted": _pairs(route(awards, role_predicates()), "tag"),
        "grouped": _build_group_stage(counts, "nominations"),
    }
    write_tasks = [run.writing(REJECTED, rejected), *run.dumping(stages)]
    for role, table in ROLE_TABLES.items():
        role_counts = counts.where(F.col("tag") == role).drop("tag")
        write_tasks.append(
            partial(dataset.overwrite_table, table, role_counts, ROLE_COUNT_SCHEMA)
        )
        write_tasks.append(run.writing(f"{role}_counts", role_counts))
    dataset.create()
    run_concurrently(dataset.spark, *write_tasks)
    return union_with_source(
        {role: dataset.read(table) for role, table in ROLE_TABLES.items()}, "tag"
    )


class RunningCounts:
    """Cumulative nomination counts, stored in a folder and updated idempotently from batches of awards."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        sum_counts = partial(sum_by, keys=["name"], values=["count"])
        self._table = MergedTable(spark, folder, COUNT_SCHEMA, ["name"], sum_counts)

    def merge(self, batch_id: str, awards: DataFrame) -> bool:
        """Merge a batch of nominations. Return False and make no changes if the batch was already merged."""
        return self._table.merge(batch_id, count_acting(awards))

    def read(self) -> DataFrame:
        """Return the ``count`` per ``name`` across all merged batches."""
        return self._table.read()


def _pairs(awards: DataFrame, *leading_cols: str) -> DataFrame:
    return awards.select(*leading_cols, "entity", F.lit(1).alias("tally"))


def _repeat_ones(count_col: str) -> Column:
    """Build an array of ones from a count, so that only counts need to be shuffled."""
    return F.array_repeat(F.lit(1), F.col(count_col).cast("int"))


def _build_group_stage(counts: DataFrame, count_col: str) -> Stage:
    """Build the stage that dumps each name's nominations. The entries are identical, so only their count is needed."""
    return partial(
        write_counted_groups, counts.withColumn("tally", F.lit(1)), count_col
    )


def _write_pairs(
    lines: DataFrame, predicates: Mapping[str, Column], run: RunFolder
) -> DataFrame:
    folder = (run / "pairs").path
    write_outputs(pairs_and_rejects(lines, predicates), folder, [*predicates, REJECTED])
    return read_outputs(lines.sparkSession, folder, predicates, PAIR_SCHEMA)


def _write_result(
    run: RunFolder, name: str, result: DataFrame, rejected: DataFrame
) -> DataFrame:
    run_concurrently(
        result.sparkSession, run.writing(name, result), run.writing(REJECTED, rejected)
    )
    return read_records(result.sparkSession, (run / name).path, result.schema)
