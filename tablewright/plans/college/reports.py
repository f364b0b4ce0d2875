"""Student, class, teacher and department reports, based on enrollments with repaired class numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_integer
from tablewright.functions.text import full_match
from tablewright.operators.dedup import most_frequent_by_key
from tablewright.operators.grouping import count_by, estimate_num_partitions
from tablewright.operators.integrity import distinct_keys
from tablewright.operators.joins import lookup, shuffle_hash_lookup
from tablewright.operators.ordered import ranks_by_score
from tablewright.operators.pairs import co_occurrences
from tablewright.operators.reach import count_distinct_members
from tablewright.operators.sketches import distinct_sketches, merge_distinct_sketches
from tablewright.plans.college.records import (
    GRADE_POINTS,
    compute_best_grade_points,
    extract_enrollments,
    get_listed_enrollments,
    repair_class_numbers,
    with_full_department,
)
from tablewright.schemas import create_local_df
from tablewright.scratch import materialize


def build_class_catalog(raw_class: DataFrame) -> DataFrame:
    """Return the most frequent (name, credits) pair per class number, with matching and total section counts."""
    sections = raw_class.where(F.isnotnull("cno")).select(
        "cno", "cname", parse_integer("credits").alias("credits")
    )
    return most_frequent_by_key(sections, ["cno"]).withColumnRenamed(
        "total_rows", "sections"
    )


def compute_grade_point_averages(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Compute each student's class count, graded credits and credit-weighted GPA."""
    valid_sections = raw_class.where(full_match("credits", " *[0-9]{1,3} *"))
    class_credits = valid_sections.groupBy("cno").agg(
        F.max(F.col("credits").cast("bigint")).alias("credits")
    )
    graded_credits = F.sum(F.when(F.isnotnull("points"), F.col("credits")))
    return (
        shuffle_hash_lookup(
            compute_best_grade_points(current_student, raw_class),
            class_credits,
            ["cno"],
        )
        .repartition(estimate_num_partitions(current_student), "sid")
        .groupBy("sid")
        .agg(
            F.count("*").alias("classes"),
            F.zeroifnull(graded_credits).alias("graded_credits"),
            F.try_divide(
                F.sum(F.col("points") * F.col("credits")), graded_credits
            ).alias("gpa"),
        )
    )


def compute_grade_distributions(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Count each class's students by best letter grade, including unlisted classes and those with no enrollments."""
    grade_count_exprs = (
        F.count_if(F.col("points") == points).alias(f"grade_{letter.lower()}")
        for letter, points in GRADE_POINTS.items()
    )
    distributions = (
        compute_best_grade_points(current_student, raw_class)
        .groupBy("cno")
        .agg(
            F.count("*").alias("students"),
            *grade_count_exprs,
            F.count_if(F.isnull("points")).alias("ungraded"),
        )
    )
    listed_classes = distinct_keys(raw_class, "cno").withColumn("listed", F.lit(True))
    return listed_classes.join(distributions, "cno", "full").fillna(False).fillna(0)


def compute_class_ranks(current_student: DataFrame, raw_class: DataFrame) -> DataFrame:
    """Rank graded students within each class. Avoids a per-class sort, so it scales to any class size."""
    graded_enrollments = materialize(
        compute_best_grade_points(current_student, raw_class).where(
            F.isnotnull("points")
        )
    )
    ranked = lookup(
        graded_enrollments,
        ranks_by_score(graded_enrollments, ["cno"], "points"),
        ["cno", "points"],
    )
    return ranked.select(
        "cno",
        "sid",
        "points",
        F.col("rank").alias("class_rank"),
        F.col("group_rows").alias("graded_students"),
    )


def compute_teacher_loads(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Compute each teacher's class count, total enrollments and enrollments split evenly among co-teachers."""
    teaches = raw_class.where(F.isnotnull("tid")).select("tid", "cno").distinct()
    class_sizes = count_by(
        get_listed_enrollments(current_student, raw_class), ["cno"], "students"
    )
    class_stats = class_sizes.join(count_by(teaches, ["cno"], "teachers"), "cno")
    return (
        lookup(teaches, class_stats, ["cno"])
        .groupBy("tid")
        .agg(
            F.count("cno").alias("classes"),
            F.zeroifnull(F.sum("students")).alias("enrollments"),
            F.zeroifnull(F.sum(F.col("students") / F.col("teachers"))).alias(
                "shared_enrollments"
            ),
        )
    )


def compute_department_sizes(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Count distinct teachers, classes and students per department, plus a grand total flagged ``is_total``."""
    group_keys = ["is_total", "dept"]
    rollup_rows = (
        with_full_department(raw_class)
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn("dept", F.when(~F.col("is_total"), F.col("dept")))
    )
    # This placeholder guarantees a grand total row even when there are no classes.
    total_placeholder = create_local_df(
        raw_class.sparkSession, [[True]], "is_total boolean"
    )
    dept_counts = (
        rollup_rows.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("tid").alias("teachers"),
            F.count_distinct("cno").alias("classes"),
        )
    )
    enrollments = repair_class_numbers(extract_enrollments(current_student), raw_class)
    student_counts = count_distinct_members(
        rollup_rows,
        group_keys,
        "cno",
        enrollments,
        "sid",
        "students",
        estimate_num_partitions(current_student),
    )
    return lookup(dept_counts, student_counts, group_keys).fillna(0)


def find_co_enrolled_classes(
    current_student: DataFrame, raw_class: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Find class pairs with at least ``min_shared`` students in common, along with their Jaccard similarity."""
    enrollments = materialize(get_listed_enrollments(current_student, raw_class))
    pairs = co_occurrences(enrollments, "sid", "cno", min_shared).toDF(
        "cno_a", "cno_b", "shared_students"
    )
    for suffix in "ab":
        pairs = lookup(
            pairs,
            count_by(enrollments, ["cno"]).toDF(f"cno_{suffix}", f"size_{suffix}"),
            [f"cno_{suffix}"],
        )
    jaccard = F.col("shared_students") / (
        F.col("size_a") + F.col("size_b") - F.col("shared_students")
    )
    return pairs.select("cno_a", "cno_b", "shared_students", jaccard.alias("overlap"))


def store_class_sketches(current_student: DataFrame, output_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch of each class's students to a new directory and return the stored sketches."""
    sketches = distinct_sketches(extract_enrollments(current_student), ["cno"], "sid")
    sketches.write.parquet(output_dir)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(output_dir)


def estimate_class_sizes(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads to estimate distinct students per class and overall (null ``cno``)."""
    per_class, overall = (
        merge_distinct_sketches(sketches, keys) for keys in (["cno"], [])
    )
    merged = per_class.unionByName(overall, allowMissingColumns=True)
    return merged.select(
        "cno", "row_count", F.hll_sketch_estimate("sketch").alias("students")
    )
