"""Student advising models: grade prediction and class recommendation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.dedup import top_per_key
from tablewright.operators.grouping import count_by, estimate_num_partitions
from tablewright.operators.joins import lookup, anti_join
from tablewright.operators.ordered import OrderedGroups
from tablewright.operators.pairs import co_occurrences, salted_join
from tablewright.plans.college.records import (
    GRADE_POINTS,
    compute_best_grade_points,
    get_listed_enrollments,
)
from tablewright.scratch import materialize

# Regularization pseudo-counts: the number of average grades added when estimating a class or student effect.
_EFFECT_PRIORS = {"cno": 1.0, "sid": 0.5}
_LOWEST = float(min(GRADE_POINTS.values()))
_HIGHEST = float(max(GRADE_POINTS.values()))

MIN_SHARED_STUDENTS = 2
_FIRST_PAGE_RULES = 24
# Approximate factor by which an enrollment row grows in memory once joined with its rules.
_PAGE_WEIGHT = 4


def is_held_out() -> Column:
    """Return a predicate for the holdout set: enrollments whose ``sid`` and ``cno`` end in the same character."""
    return (F.col("sid") != "") & (F.right("sid", F.lit(1)) == F.right("cno", F.lit(1)))


def predict_points(
    training: DataFrame, to_score: DataFrame, num_iterations: int = 2
) -> DataFrame:
    """Fit on the ``points`` in ``training`` and add ``predicted_points`` to each (sid, cno) row of ``to_score``.

    A prediction is the global mean plus a class effect and a student effect. The effects are estimated by
    backfitting: each is fitted in turn to the other's residuals. Unseen classes and students have zero effect.
    """
    global_mean = training.agg(
        F.coalesce(F.avg("points"), F.lit((_LOWEST + _HIGHEST) / 2))
    ).first()[0]
    effects: dict[str, DataFrame] = {}
    training_with_effect = training.withColumn("effect", F.lit(0.0))
    for _ in range(num_iterations):
        for key, prior_weight in _EFFECT_PRIORS.items():
            effect = F.sum(F.col("points") - global_mean - F.col("effect")) / (
                F.count("*") + prior_weight
            )
            effects[key] = materialize(
                training_with_effect.groupBy(key).agg(effect.alias("effect"))
            )
            training_with_effect = lookup(training, effects[key], [key])

    scored, prediction = to_score, F.lit(global_mean)
    for key, effect_table in effects.items():
        scored = lookup(scored, effect_table.toDF(key, f"{key}_effect"), [key])
        prediction += F.zeroifnull(f"{key}_effect")
    clamped_prediction = F.greatest(
        F.lit(_LOWEST), F.least(F.lit(_HIGHEST), prediction)
    )
    return scored.select(
        *to_score.columns, clamped_prediction.alias("predicted_points")
    )


def predict_with_holdout(current_student: DataFrame, raw_class: DataFrame) -> DataFrame:
    """Predict grade points for enrollments that have none or are held out."""
    enrollments = materialize(compute_best_grade_points(current_student, raw_class))
    is_training = F.isnotnull("points") & ~is_held_out()
    return predict_points(
        enrollments.where(is_training), enrollments.where(~is_training)
    )


def recommend(enrollments: DataFrame, places: int = 10) -> DataFrame:
    """Recommend up to ``places`` new classes per student from distinct (sid, cno) rows; ``place`` 1 is the best.

    Each candidate is scored by its highest-confidence association rule, where confidence is the fraction of
    students in one class who also take the other. ``enrollments`` is scanned several times.
    """
    class_counts = materialize(count_by(enrollments, ["sid"], "classes"))
    rules = _build_ranked_rules(enrollments, class_counts.count())
    # For a student with n classes, the top n + places rules per antecedent yield enough new candidates.
    # Lower-ranked rules can be pruned without changing the result.
    multi_page_students = materialize(
        class_counts.select("sid", (F.col("classes") + places).alias("depth")).where(
            _page_for_rank("depth") > 0
        )
    )
    single_page_enrollments = anti_join(enrollments, multi_page_students, ["sid"])
    return _recommend_from_first_pages(
        single_page_enrollments,
        rules,
        places,
        estimate_num_partitions(enrollments, _PAGE_WEIGHT),
    ).union(
        _recommend_from_all_pages(
            lookup(enrollments, multi_page_students, ["sid"], "inner"),
            multi_page_students,
            rules,
            places,
        )
    )


def _recommend_from_first_pages(
    enrollments: DataFrame, rules: DataFrame, places: int, num_partitions: int
) -> DataFrame:
    """Recommend classes by merging rule arrays, for students who need only the first page of rules per class.

    Each page is replicated for every student in its class, making this the largest shuffle. Pages are therefore
    shuffled as two primitive arrays truncated to the student's ``depth``, and sorted only in partitions small
    enough to sort in memory. Range partitioning by each student's median class tends to co-locate classmates,
    so their replicated pages compress well.
    """
    first_page_rules = rules.where("page = 0")
    rule = F.struct("doubt", "suggested")
    sorted_rules = F.sort_array(F.collect_list(rule)).alias("rules")
    pages = first_page_rules.where(F.isnotnull("cno")).groupBy("cno").agg(sorted_rules)
    # Popularity rules apply to every student, so embed them in the plan as a literal to avoid a skewed join key.
    popularity_json = (
        first_page_rules.where(F.isnull("cno"))
        .agg(F.to_json(F.collect_list(rule)))
        .first()[0]
    )
    popularity_rules = F.from_json(
        F.lit(popularity_json), pages.schema["rules"].dataType
    )

    taken_classes = F.sort_array(F.collect_list("cno")).alias("taken")
    transcripts = (
        enrollments.repartition(num_partitions, "sid").groupBy("sid").agg(taken_classes)
    )
    median_class = F.expr("get(taken, int(size(taken) / 2)) AS middle")
    depth = (F.size("taken") + places).alias("depth")
    antecedents = transcripts.select(
        "sid", median_class, depth, F.explode_outer("taken").alias("cno")
    )
    truncated_arrays = (
        F.slice(name, 1, F.col("depth")).alias(name) for name in ("doubt", "suggested")
    )
    student_rules = (
        lookup(
            antecedents,
            pages.select("cno", "rules.doubt", "rules.suggested").hint("merge"),
            ["cno"],
        )
        .select("middle", "sid", "cno", *truncated_arrays)
        .repartitionByRange(num_partitions, "middle", "sid")
    )
    class_rules = F.flatten(F.collect_list(F.arrays_zip("doubt", "suggested")))
    ranked_candidates = F.sort_array(F.concat(class_rules, popularity_rules))[
        "suggested"
    ]
    top_candidates = F.slice(
        F.array_except(ranked_candidates, F.collect_list("cno")), 1, places
    )
    recommendations = student_rules.groupBy("middle", "sid").agg(
        top_candidates.alias("best")
    )
    return recommendations.select(
        "sid", F.posexplode("best").alias("place", "cno")
    ).withColumn("place", F.col("place") + 1)


def _recommend_from_all_pages(
    enrollments: DataFrame, students: DataFrame, rules: DataFrame, places: int
) -> DataFrame:
    """Recommend classes for long transcripts, keeping candidates as rows because arrays could grow too large.

    A salted join splits hot keys, such as the pages of popularity rules, into blocks of bounded size.
    """
    antecedents = enrollments.unionByName(students, allowMissingColumns=True)
    required_pages = antecedents.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _page_for_rank("depth")))
    )
    join_key = F.struct("cno", "page").alias("page")
    scored = (
        salted_join(
            required_pages.select(join_key, "sid", "depth"),
            rules.select(join_key, "suggested", "doubt", "rank"),
            "page",
        )
        .where("rank <= depth")
        .select("sid", F.col("suggested").alias("cno"), "doubt")
        .unionByName(enrollments.drop("depth"), allowMissingColumns=True)
        .groupBy("sid", "cno")
        .agg(F.min("doubt").alias("doubt"), F.bool_or(F.isnull("doubt")).alias("taken"))
    )
    recommendations = top_per_key(
        scored.where("NOT taken"), ["sid"], [F.asc("doubt"), F.asc("cno")], places
    )
    return recommendations.select("sid", "place", "cno")


def recommend_with_holdout(
    current_student: DataFrame, raw_class: DataFrame
) -> DataFrame:
    """Recommend listed classes using only enrollments outside the holdout set."""
    return recommend(
        materialize(
            get_listed_enrollments(current_student, raw_class).where(~is_held_out())
        )
    )


def _build_ranked_rules(enrollments: DataFrame, student_count: int) -> DataFrame:
    """Build ``cno`` -> ``suggested`` association rules, ranked within each ``cno``.

    Rules with a null ``cno`` are based on popularity and apply to every student. ``doubt`` is the negated
    confidence, so an ascending sort puts the strongest rule first.
    """
    class_sizes = count_by(enrollments, ["cno"], "students")
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("cno", "suggested")
    pairs = co_occurrences(enrollments, "sid", "cno", MIN_SHARED_STUDENTS).select(
        both_directions, "shared"
    )
    class_rules = lookup(pairs, class_sizes, ["cno"]).select(
        "cno", "suggested", -F.col("shared") / F.col("students")
    )
    popularity_rules = class_sizes.select(
        F.lit(None), "cno", -F.try_divide("students", F.lit(student_count))
    )
    rules = materialize(
        class_rules.union(popularity_rules).toDF("cno", "suggested", "doubt")
    )
    ranked = (
        OrderedGroups.of(rules, ["cno"], ["doubt", "suggested"])
        .with_running_sum("rank", F.lit(1))
        .rows
    )
    return materialize(ranked.withColumn("page", _page_for_rank("rank")))


def _page_for_rank(rank_col: str) -> Column:
    """Bucket ranks into pages that double in size, to avoid joining a student to every rule of a popular class."""
    return F.floor(F.log2(F.ceil(F.col(rank_col) / _FIRST_PAGE_RULES)))
