"""Test ML queries for output invariants on every dataset and accuracy on held-out rows."""

import random
import re
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablewright.plans.awards import queries as awards
from tablewright.plans.awards.winners import estimate_with_holdout
from tablewright.plans.college import queries as college
from tablewright.plans.college import sql as college_sql
from tablewright.plans.college.advising import recommend
from tablewright.plans.college.departments import predict_departments
from tablewright.plans.college.linkage import TYPO, StudentLinker
from tablewright.plans.restaurants import queries as restaurants
from tablewright.plans.restaurants import sql as restaurant_sql
from tablewright.sources.raw import read_raw
from tests.support import to_multiset, fetch_rows, get_physical_plan


def group_into_sets(pairs) -> dict:
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


def test_award_estimates_are_valid_and_meet_auc_threshold(spark, data_dir):
    rows = awards.estimate_award_winners(spark, data_dir).collect()
    scoring_rows = fetch_rows(
        data_dir, "SELECT * FROM academy_award WHERE winner IS NULL OR year % 5 = 0"
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(scoring_rows)
    assert all(0 <= row.win_probability <= 1 for row in rows)
    winner_scores, loser_scores = (
        np.array([row.win_probability for row in rows if row.winner is label])
        for label in (True, False)
    )
    if len(winner_scores) + len(loser_scores) >= 1000:
        assert (np.sign(winner_scores[:, None] - loser_scores).mean() + 1) / 2 >= 0.63


def test_award_estimates_have_no_holdout_label_leakage(spark, sample_dir):
    nominations = read_raw(spark, sample_dir, "academy_award")
    flipped = nominations.withColumn(
        "winner", F.expr("if(year % 5 = 0, NOT winner, winner)")
    )
    assert to_multiset(
        estimate_with_holdout(nominations).drop("winner")
    ) == to_multiset(estimate_with_holdout(flipped).drop("winner"))


def test_department_predictions_are_valid_and_meet_accuracy_threshold(spark, data_dir):
    examples = fetch_rows(
        data_dir,
        f"""SELECT DISTINCT cno, cname, full_name FROM raw_class
            LEFT JOIN dept_alias ON full_name = {college_sql.FULL_DEPT}
            WHERE cno IS NOT NULL AND cname IS NOT NULL""",
    )
    training = {
        row
        for row in examples
        if row[2] is not None and not row[0].endswith(("0", "5"))
    }
    rows = college.infer_departments(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(set(examples) - training)
    assert {row.predicted_dept for row in rows} <= {dept for _, _, dept in training}
    hits = [
        row.predicted_dept == row.known_dept
        for row in rows
        if row.known_dept is not None
    ]
    if len(hits) >= 100:
        assert np.mean(hits) >= 0.55


def test_department_prediction_ignores_case_and_handles_single_label_or_empty_training_set(
    frame,
):
    def predict(training):
        classes = frame("cname string", zip(["ALGEBRA", "cells, II", ""]))
        return dict(
            predict_departments(
                frame("cname string, known_dept string", training), classes
            ).collect()
        )

    training = [("Algebra", "Maths"), ("More algebra", "Maths"), ("Cells", "Biology")]
    assert predict(training) == {
        "ALGEBRA": "Maths",
        "cells, II": "Biology",
        "": "Maths",
    }
    assert set(predict(training[:1]).values()) == {"Maths"}
    assert set(predict([]).values()) == {None}


def test_grade_predictions_are_valid_and_beat_mean_baseline(spark, data_dir):
    best_points = set(fetch_rows(data_dir, college_sql.BEST_POINTS))
    training = {
        (sid, cno, points)
        for sid, cno, points in best_points
        if points is not None and not held_out(sid, cno)
    }
    rows = college.predict_grades(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(best_points - training)
    assert all(0 <= row.predicted_points <= 4 for row in rows)
    graded = np.array([row[2:] for row in rows if row.points is not None])
    if len(graded) >= 100:
        points, predicted = graded.T
        training_mean = np.mean([points for _, _, points in training])
        assert np.linalg.norm(predicted - points) <= 0.85 * np.linalg.norm(
            training_mean - points
        )


def held_out(sid: str, cno: str) -> bool:
    return sid != "" and sid[-1:] == cno[-1:]


def test_recommendations_are_valid_and_meet_recall_threshold(spark, data_dir):
    enrollments = fetch_rows(
        data_dir,
        f"SELECT sid, cno FROM ({college_sql.BEST_POINTS}) SEMI JOIN raw_class USING (cno)",
    )
    classes_by_student = group_into_sets(
        pair for pair in enrollments if not held_out(*pair)
    )
    classes = set().union(*classes_by_student.values())
    rows = college.recommend_classes(spark, data_dir).collect()
    recommendations = group_into_sets((row.sid, row.cno) for row in rows)

    expected_ranks = [
        (sid, rank + 1)
        for sid in classes_by_student
        for rank in range(min(10, len(classes) - len(classes_by_student[sid])))
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected_ranks)
    assert sum(map(len, recommendations.values())) == len(rows)
    assert all(
        row.cno in classes and row.cno not in classes_by_student[row.sid]
        for row in rows
    )
    hits = [
        cno in recommendations[sid]
        for sid, cno in enrollments
        if held_out(sid, cno) and sid in classes_by_student
    ]
    if len(hits) >= 1000:
        assert np.mean(hits) >= 0.3


def test_recommendations_match_brute_force_association_rules(frame):
    rng = random.Random(1)
    classes_by_student = {
        sid: set(rng.sample(range(80), size))
        for sid, size in enumerate([78, 60, 30, *[5] * 100, *[1] * 10])
    }
    students_by_class = group_into_sets(
        (cno, sid) for sid, classes in classes_by_student.items() for cno in classes
    )

    def score(sid, cno):
        support_counts = {
            antecedent: len(students_by_class[antecedent] & students_by_class[cno])
            for antecedent in classes_by_student[sid]
        }
        confidences = [
            count / len(students_by_class[antecedent])
            for antecedent, count in support_counts.items()
            if count >= 2
        ]
        return max(
            [len(students_by_class[cno]) / len(classes_by_student), *confidences]
        )

    expected = []
    for sid, classes in classes_by_student.items():
        ranked = sorted(
            (-score(sid, cno), cno) for cno in students_by_class.keys() - classes
        )
        expected += [
            (sid, rank, cno) for rank, (_, cno) in enumerate(ranked[:10], start=1)
        ]
    enrollments = frame(
        "sid int, cno int",
        [(sid, cno) for sid, classes in classes_by_student.items() for cno in classes],
    )
    assert to_multiset(recommend(enrollments)) == to_multiset(expected)


def test_recommend_uses_tiled_join_for_long_transcripts_and_popularity_rules(
    frame, like_a_cluster
):
    long_transcripts = [
        (sid, 100 + 15 * sid + offset) for sid in range(600) for offset in range(15)
    ]
    popular_enrollments = [(sid, cno) for sid in (-1, -2) for cno in range(10)]
    recommendations = recommend(
        frame("sid int, cno int", long_transcripts + popular_enrollments)
    )
    plan = get_physical_plan(recommendations)
    assert "hashpartitioning(_tile" in plan and not re.search(
        r"Exchange.*\n.*Exchange", plan
    )
    assert to_multiset(recommendations.where("sid >= 0")) == to_multiset(
        (sid, cno + 1, cno) for sid in range(600) for cno in range(10)
    )


def test_menu_clusters_are_valid_and_reduce_variance(spark, data_dir):
    foods_served = pd.DataFrame(
        fetch_rows(data_dir, restaurant_sql.FOODS_SERVED), columns=["id", "food"]
    )
    menus = group_into_sets(foods_served.itertuples(index=False))
    rows = restaurants.menu_clusters(spark, data_dir).orderBy("id").collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (restaurant_id, len(foods)) for restaurant_id, foods in menus.items()
    )
    assert {row.cluster_id for row in rows} <= set(range(8))
    clusters_by_menu = group_into_sets(
        (frozenset(menus[row.id]), row.cluster_id) for row in rows
    )
    assert all(len(clusters) == 1 for clusters in clusters_by_menu.values())
    if rows:
        vectors = (
            pd.crosstab(foods_served.id, foods_served.food, normalize="index") ** 0.5
        )
        centroids = vectors.groupby(
            np.array([row.cluster_id for row in rows])
        ).transform("mean")
        assert np.sum((vectors - centroids).to_numpy() ** 2) <= 0.95 * np.sum(
            (vectors - vectors.mean()).to_numpy() ** 2
        )


def test_linkage_returns_each_row_without_an_id_once(spark, data_dir):
    rows_without_id = fetch_rows(
        data_dir,
        """SELECT 'current_student', * EXCLUDE (sid) FROM current_student WHERE sid IS NULL UNION ALL
           SELECT 'new_student', fname, lname, dob::VARCHAR, NULL, NULL FROM new_student WHERE sid IS NULL""",
    )
    rows = college.student_record_linkage(spark, data_dir).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(rows_without_id)
    assert all(0 <= row.match_probability <= 1 for row in rows)


def test_linkage_recovers_masked_ids_with_calibrated_probabilities(spark, sample_dir):
    students = read_raw(spark, sample_dir, "current_student").where("sid IS NOT NULL")
    masked = students.withColumns(
        {"true_sid": "sid", "sid": F.when(F.rand(1) > 0.05, F.col("sid"))}
    )
    links = StudentLinker(masked).assign().toPandas()
    assigned = links[links.sid.notna()]
    precision = (assigned.sid == assigned.true_sid).mean()
    assert len(assigned) >= 0.9 * len(links)
    assert precision >= 0.95
    assert abs(assigned.match_probability.mean() - precision) <= 0.02


def test_linkage_handles_typos_and_name_changes_but_rejects_ambiguous_matches(frame):
    # Generate synthetic students, each with two clean rows, one with a typo and one with a married name.
    rng, rows = random.Random(1), []
    for i in range(300):
        fname, lname, married_name = (
            "".join(rng.choices("abcdefghij", k=8)) for _ in range(3)
        )
        dob = str(date.fromordinal(730_000 + i))
        rows += [
            (f"S{i}", fname, name, dob, str(n))
            for n, name in enumerate([lname, lname, lname[1:], married_name])
        ]
        rows.append((f"U{i}", "Unknown", "Unknown", "1900-01-01", "placeholder"))
    rows += [
        (None, fname.upper(), lname + "x", dob, "typo"),
        (None, fname, "Remarried", dob, "changed name"),
        (None, "Unknown", "Unknown", "1/1/1900", "placeholder"),
        (None, "No", "Body", dob, "stranger"),
        ("T1", "Kim", "Lee", "1980-01-01", "one twin"),
        ("T2", "Kim", "Lea", "1980-01-01", "other twin"),
        (None, "Kim", "Lex", "1980-01-01", "either twin"),
    ]
    links = StudentLinker(
        frame("sid string, fname string, lname string, dob string, note string", rows)
    ).assign()
    expected = {
        "typo": "S299",
        "changed name": "S299",
        "placeholder": None,
        "stranger": None,
        "either twin": None,
    }
    links_by_note = {row.note: row for row in links.collect()}
    assert {note: row.sid for note, row in links_by_note.items()} == expected
    assert (
        links_by_note["either twin"].matched_on == TYPO
        and links_by_note["either twin"].match_probability <= 0.5
    )


def test_full_match_is_reliable_only_without_competing_candidates(spark, sample_dir):
    probabilities = {
        row[:2]: row.match_probability
        for row in college.student_match_reliability(spark, sample_dir).collect()
    }
    assert (
        probabilities["name and birth date", 0]
        > 0.95
        > probabilities["name and birth date", 1]
    )
