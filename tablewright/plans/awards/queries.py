"""End-to-end entry points for the award jobs, each reading from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.awards import loading, nominations, nominees, reports, winners
from tablewright.plans.workspace import Workspace
from tablewright.sources.raw import read_raw


def acting_nominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract acting nominations from the award file to a text output."""
    workspace = Workspace(spark, data_dir)
    return nominations.extract_acting(
        spark, workspace.raw_text("award_lines"), workspace.start_run()
    )


def acting_nominations_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group acting nominations from the award file by nominee, writing one text line per group."""
    workspace = Workspace(spark, data_dir)
    return nominations.group_acting(
        spark, workspace.raw_text("award_lines"), workspace.start_run()
    )


def nomination_count_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count acting nominations per nominee in the award file and write the counts as text."""
    workspace = Workspace(spark, data_dir)
    return nominations.count_from_file(
        spark, workspace.raw_text("award_lines"), workspace.start_run()
    )


def nomination_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count acting nominations per nominee in the award table and write the counts to a table."""
    workspace = Workspace(spark, data_dir)
    return nominations.count_from_table(
        workspace.raw("academy_award"),
        workspace.dataset("awards"),
        workspace.start_run(),
    )


def nominations_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route award file lines to separate actor and actress outputs."""
    workspace = Workspace(spark, data_dir)
    return nominations.split_by_role(
        spark, workspace.raw_text("award_lines"), workspace.start_run()
    )


def role_nomination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nominations per role and nominee in the award file and write one table per role."""
    workspace = Workspace(spark, data_dir)
    return nominations.count_by_role(
        workspace.raw_text("award_lines"),
        workspace.dataset("awards"),
        workspace.start_run(),
    )


def role_nomination_counts_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nominations per role and nominee, merging names that differ only in case."""
    workspace = Workspace(spark, data_dir)
    award_files = workspace.raw_text("award_lines")
    return nominations.count_by_role(
        award_files, workspace.dataset("awards"), workspace.start_run(), merge_case=True
    )


def nomination_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the view that ranks nominees by acting and directing nominations."""
    return reports.create_leaderboard(
        Workspace(spark, data_dir).raw_dataset("academy_award")
    )


def award_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the award file into a typed table, quarantine invalid lines, and return the union of both."""
    workspace = Workspace(spark, data_dir)
    loaded, quarantined = loading.load_award_file(
        workspace.raw_text("award_lines"), workspace.dataset("awards")
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def award_file_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nominations that differ between the award file and the award table."""
    return loading.reconcile(
        read_raw(spark, data_dir, "award_lines"),
        read_raw(spark, data_dir, "academy_award"),
    )


def custom_flat_map_nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode joint nominations into one row per nominee using a Python flat map."""
    return nominees.explode_nominees(read_raw(spark, data_dir, "academy_award"))


def nominee_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each performer's nominations, wins and active years."""
    return reports.summarize_careers(read_raw(spark, data_dir, "academy_award"))


def top_nominees_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most nominated actors and actresses of each decade."""
    return reports.rank_nominees_by_decade(read_raw(spark, data_dir, "academy_award"))


def approx_frequent_nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nominees with at least 0.2% of acting nominations, without counting every nominee exactly."""
    return reports.find_frequent_nominees(read_raw(spark, data_dir, "academy_award"))


def estimate_award_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the win probability for nominations whose result is missing or held out."""
    return winners.estimate_with_holdout(read_raw(spark, data_dir, "academy_award"))
