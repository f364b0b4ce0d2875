"""Class rosters with teacher and student names."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.dedup import union_with_source
from tablewright.operators.integrity import unmatched_rows
from tablewright.operators.joins import lookup, anti_join
from tablewright.plans.college.refresh import FINAL_TABLES
from tablewright.session import run_concurrently
from tablewright.sources.dataset import Dataset
from tablewright.sources.run_folder import RunFolder

ROSTER_TABLE = "roster"
ROSTER_SCHEMA = "cno string, cname string, role string, person_id string, fname string, lname string"

# Maps each role (also the name of its table) to its class link table and join key.
_LINK_TABLES_BY_ROLE = {"teacher": ("teaches", "tid"), "student": ("takes", "sid")}


def store_rosters(college: Dataset, run: RunFolder) -> DataFrame:
    """Rebuild the ``roster`` table from the five normalized tables and return it.

    The table has one row per listed class, role and person. A class with no members gets one row with null person
    columns, and a class with several names uses the one that sorts first. Enrollments in unlisted classes are written
    to the ``unlisted_enrollments`` output.
    """
    college.require_present(*FINAL_TABLES)
    classes = college.read("class").groupBy("cno").agg(F.min("cname").alias("cname"))
    members = union_with_source(
        {role: _join_person_names(college, role) for role in _LINK_TABLES_BY_ROLE},
        "role",
    )
    nonempty_classes = union_with_source(
        {
            role: college.read(link_table).select("cno")
            for role, (link_table, _) in _LINK_TABLES_BY_ROLE.items()
        },
        "role",
    )
    # Avoid an outer join from classes, which would prevent Spark from splitting a skewed class across tasks.
    rosters = lookup(members, classes, ["cno"], "inner").unionByName(
        anti_join(classes, nonempty_classes.select("cno").distinct(), ["cno"]),
        allowMissingColumns=True,
    )
    stored_rosters, _ = run_concurrently(
        college.spark,
        partial(college.overwrite_table, ROSTER_TABLE, rosters, ROSTER_SCHEMA),
        run.writing(
            "unlisted_enrollments",
            unmatched_rows(college.read("takes"), college.read("class"), "cno"),
        ),
    )
    return stored_rosters


def _join_person_names(college: Dataset, role: str) -> DataFrame:
    link_table, join_key = _LINK_TABLES_BY_ROLE[role]
    members = lookup(
        college.read(link_table).select("cno", join_key).distinct(),
        college.read(role),
        [join_key],
    )
    return members.select("cno", F.col(join_key).alias("person_id"), "fname", "lname")
