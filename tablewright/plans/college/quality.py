"""Data quality checks that report problems in the raw tables and how cleaning will handle them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import require_no_rows
from tablewright.functions.columns import all_not_null, any_of
from tablewright.functions.dates import normalize_date
from tablewright.functions.names import split_person_name
from tablewright.operators.dedup import union_with_source, union_all
from tablewright.operators.grouping import count_by, find_oversized_groups
from tablewright.operators.integrity import (
    audit_foreign_key,
    foreign_key_violations,
    longest_matching_prefix,
    unmatched_rows,
)
from tablewright.operators.joins import lookup, semi_join
from tablewright.operators.profiling import conflicting_columns
from tablewright.operators.sketches import KeyFilter
from tablewright.plans.college.records import (
    extract_enrollments,
    repair_class_numbers,
    union_student_records,
    without_section,
)

# Foreign keys between raw tables, as (child table, child column, parent tables, parent column).
RAW_FOREIGN_KEYS = {
    "takes_class": ("current_student", "cno", ("raw_class",), "cno"),
    "update_class": ("enrollment_updates", "cno", ("raw_class",), "cno"),
    "update_student": (
        "enrollment_updates",
        "sid",
        ("current_student", "new_student"),
        "sid",
    ),
    "employee_restaurant": ("employee", "employed_at", ("restaurant",), "id"),
}


def check_birth_dates(students: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return each row's ``raw_dob``, its parsed date and a ``status``: missing, invalid, slash or dash.

    With ``strict``, an invalid date raises `BadRowsError`.
    """
    status = (
        F.when(F.isnull("raw_dob"), "missing")
        .when(F.isnull("dob"), "invalid")
        .when(F.col("raw_dob").contains("/"), "slash")
        .otherwise("dash")
    )
    birth_dates = students.select(
        "sid", F.col("dob").alias("raw_dob"), normalize_date("dob").alias("dob")
    )
    birth_dates = birth_dates.withColumn("status", status)
    if strict:
        require_no_rows(
            birth_dates.where(F.col("status") == "invalid"),
            "birth dates cannot be read",
        )
    return birth_dates


def check_instructor_names(raw_class: DataFrame, *, trim: bool = True) -> DataFrame:
    """Split each distinct instructor into first and last name, flagged ``incomplete`` if either is null or empty."""
    names = (
        raw_class.select("instructor")
        .distinct()
        .withColumn("name", split_person_name("instructor", trim=trim))
    )
    is_incomplete = any_of(
        F.isnull(part) | (F.col(part) == "") for part in ("fname", "lname")
    )
    return names.select("instructor", "name.*").withColumn("incomplete", is_incomplete)


def find_key_conflicts(
    current_student: DataFrame, new_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Return the student, teacher and class keys with conflicting records, and the columns that conflict."""
    conflicts_by_entity = {
        "student": conflicting_columns(
            union_student_records(current_student, new_student), "sid"
        ),
        "teacher": conflicting_columns(
            raw_class.select("tid", "instructor", "dept"), "tid"
        ),
        "class": conflicting_columns(
            raw_class.select("cno", "cname", "credits"), "cno"
        ),
    }
    return union_with_source(conflicts_by_entity, "subject")


def audit_foreign_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Report null keys, orphans and unreferenced parents, with one row per entry in `RAW_FOREIGN_KEYS`."""
    audits = {}
    for fk_name, (child, child_key, parents, parent_key) in RAW_FOREIGN_KEYS.items():
        parent_keys = union_all(
            read_table(parent).select(parent_key) for parent in parents
        )
        audits[fk_name] = audit_foreign_key(
            read_table(child).select(child_key), parent_keys
        )
    return union_with_source(audits, "link")


def find_unknown_class_enrollments(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Return the distinct enrollments with an unknown class, and whether stripping section suffixes resolves them."""
    return foreign_key_violations(
        extract_enrollments(current_student), raw_class, "cno", without_section
    ).distinct()


def find_longest_class_matches(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Match each unknown class number to the known class with the longest prefix, stripping the fewest suffixes.

    ``differs`` flags matches that are more specific than the standard repair, which strips all suffixes.
    """
    unmatched = unmatched_rows(_count_rows_per_class(current_student), raw_class, "cno")
    matched = longest_matching_prefix(unmatched, raw_class, "cno", "-", "matched_cno")
    differs = F.isnotnull("matched_cno") & F.col("matched_cno").contains("-")
    return matched.select("cno", "matched_cno", "row_count", differs.alias("differs"))


def screen_class_numbers(
    current_student: DataFrame, class_filter: KeyFilter
) -> DataFrame:
    """Return each class number with its row count and ``maybe_listed``, where false means definitely unknown."""
    return class_filter.mark(
        _count_rows_per_class(current_student), "cno", "maybe_listed"
    )


def find_duplicate_enrollments(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Return the duplicate (sid, cno) keys in ``takes``, with distinct counts of raw class numbers and grades."""
    takes = repair_class_numbers(
        extract_enrollments(current_student).withColumn("raw_cno", F.col("cno")),
        raw_class,
    )
    # Distinct counts are expensive and most keys are unique, so prefilter to duplicate keys with a plain count.
    return (
        semi_join(
            takes, find_oversized_groups(takes, ["sid", "cno"], 1), ["sid", "cno"]
        )
        .distinct()
        .groupBy("sid", "cno")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("raw_cno").alias("raw_numbers"),
            F.count_distinct("grade").alias("grades"),
        )
        .where(F.col("row_count") > 1)
    )


def find_lossy_joins(raw_class: DataFrame) -> DataFrame:
    """Return the (tid, cno) keys for which rejoining teachers and classes produces spurious rows.

    The join cardinality is the product of two counts, so the join itself is never executed.
    """

    def count_distinct_by(
        keys: list[str], value_cols: list[str], alias: str
    ) -> DataFrame:
        return count_by(
            raw_class.where(all_not_null(*keys)).select(*keys, *value_cols).distinct(),
            keys,
            alias,
        )

    pair_counts = count_distinct_by(
        ["tid", "cno"], ["instructor", "dept", "cname", "credits"], "original_rows"
    )
    pair_counts = lookup(
        pair_counts,
        count_distinct_by(["tid"], ["instructor", "dept"], "teachers"),
        ["tid"],
    )
    pair_counts = lookup(
        pair_counts,
        count_distinct_by(["cno"], ["cname", "credits"], "classes"),
        ["cno"],
    )
    rejoined_count = (F.col("teachers") * F.col("classes")).alias("rejoined_rows")
    return pair_counts.select("tid", "cno", "original_rows", rejoined_count).where(
        "rejoined_rows > original_rows"
    )


def _count_rows_per_class(current_student: DataFrame) -> DataFrame:
    return count_by(current_student.where(F.isnotnull("cno")), ["cno"], "row_count")
