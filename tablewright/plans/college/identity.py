"""Entity resolution for students with multiple IDs or name spellings, and grouping of teachers who share classes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.functions.text import normalize_text
from tablewright.operators.components import group_linked_members
from tablewright.operators.grouping import count_by
from tablewright.operators.joins import lookup
from tablewright.operators.similar_texts import one_edit_pairs
from tablewright.scratch import materialize

# Sentinel value entered when a student's date of birth is unknown.
PLACEHOLDER_DOB = date(1900, 1, 1)


def with_normalized_names(students: DataFrame) -> DataFrame:
    """Lowercase and trim first and last names, converting empty strings to null."""
    return students.withColumns(
        {
            column: F.nullif(normalize_text(column), F.lit(""))
            for column in ("fname", "lname")
        }
    )


def nullify_placeholder_dob(students: DataFrame) -> DataFrame:
    """Replace the placeholder date of birth with null, since it carries no identifying information."""
    return students.withColumn("dob", F.nullif("dob", F.lit(PLACEHOLDER_DOB)))


def with_full_name(students: DataFrame) -> DataFrame:
    """Add ``name`` as the first and last name joined by a space, or null if either is null."""
    return students.withColumn("name", F.concat("fname", F.lit(" "), "lname"))


def find_likely_typos(students: DataFrame) -> DataFrame:
    """Return pairs of names with the same date of birth and an edit distance of one."""
    names = (
        with_full_name(with_normalized_names(students)).select("dob", "name").distinct()
    )
    complete_records = materialize(names).where(all_not_null("dob", "name"))
    return one_edit_pairs(complete_records, ["dob"], "name").toDF(
        "dob", "name_a", "name_b"
    )


def find_identity_groups(students: DataFrame) -> DataFrame:
    """Find connected components of student IDs linked by matching name and date of birth.

    Returns each ``sid`` with its component's minimum ``sid`` and size.
    """
    normalized = materialize(
        nullify_placeholder_dob(
            with_normalized_names(students.where(F.isnotnull("sid")))
        ).distinct()
    )
    match_key = F.when(
        all_not_null("fname", "lname", "dob"), F.struct("fname", "lname", "dob")
    )
    groups = materialize(
        group_linked_members(
            normalized.withColumn("identity", match_key), "sid", "identity", "group_sid"
        )
    )
    return lookup(groups, count_by(groups, ["group_sid"], "group_size"), ["group_sid"])


def find_co_teaching_groups(raw_class: DataFrame) -> DataFrame:
    """Find connected components of teachers linked by shared classes.

    Returns each ``tid`` with its component's minimum ``tid``, teacher count and class count.
    """
    teaches = raw_class.where(F.isnotnull("tid")).select("tid", "cno")
    groups = materialize(group_linked_members(teaches, "tid", "cno", "group_tid"))
    # All teachers of a class are in the same group, so attribute it to one of them to avoid double counting.
    representative_teachers = (
        teaches.where(F.isnotnull("cno")).groupBy("cno").agg(F.min("tid").alias("tid"))
    )
    group_sizes = (
        lookup(groups, count_by(representative_teachers, ["tid"], "classes"), ["tid"])
        .groupBy("group_tid")
        .agg(
            F.count("*").alias("group_teachers"),
            F.zeroifnull(F.sum("classes")).alias("group_classes"),
        )
    )
    return lookup(groups, group_sizes, ["group_tid"])
