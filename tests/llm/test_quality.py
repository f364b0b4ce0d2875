"""Tests for the quality rule cascade and the nearest-neighbour quality classifier."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm import text_measures as measures
from tablewright.llm.documents import read_table
from tablewright.llm.quality_classifier import NeighbourClassifier, compute_term_vectors
from tablewright.llm.quality_rules import Rule, apply_rules, order_rule_cascade
from tests.llm.corpus import UNKEYED_DOCUMENTS, random_prose, split_into_words
from tests.support import to_multiset, get_physical_plan


def make_low_quality_text(seed: int) -> str:
    words = split_into_words(random_prose(seed, 80))
    return [" ".join(words[:2] * 40), "!! ".join(words).upper(), "### ".join(words)][
        seed % 3
    ]


class TestRules:
    def test_default_rules_reject_expected_texts_without_udfs_or_shuffles(
        self, documents, written_plans
    ):
        text_by_rule = {
            None: random_prose(1, 50),
            "too_short": random_prose(2, 49),
            "repetitive": make_low_quality_text(0),
            "shouting": make_low_quality_text(1),
            "symbols": make_low_quality_text(2),
            "repeated_lines": random_prose(3, 60) + "\nmore" * 8,
            "word_length": " ".join(
                word * 9 for word in split_into_words(random_prose(4, 60))
            ),
        }
        result_df = apply_rules(documents(enumerate(text_by_rule.values())))
        assert {
            row.rejected_by: (row.text, row.kept) for row in result_df.collect()
        } == {rule: (text, rule is None) for rule, text in text_by_rule.items()}
        assert not re.search(
            "Python|Arrow|Pandas|Exchange",
            "".join([get_physical_plan(result_df), *written_plans]),
        )

    def test_repeated_word_counts_match_brute_force_on_edge_case_rows(
        self, documents, rng
    ):
        def count_repeated_words(words):
            trigrams = list(zip(words, words[1:], words[2:], strict=False))
            counts = to_multiset(trigrams)
            return len(
                {
                    start + offset
                    for start, trigram in enumerate(trigrams)
                    if counts[trigram] > 1
                    for offset in range(3)
                }
            )

        rows = [
            *UNKEYED_DOCUMENTS,
            *((n, " ".join(rng.choices("abc", k=n))) for n in range(40)),
        ]
        result_df = apply_rules(documents(rows), [], report=[measures.n_repeat_words])
        assert to_multiset(result_df) == to_multiset(
            (*row, count_repeated_words(split_into_words(row[1])), None, True)
            for row in rows
        )

    def test_cascade_short_circuits_after_rejection(self, documents):
        def raise_if_empty(text):
            return F.when(text == "", F.raise_error("the cascade went on")).cast("int")

        rules = [
            Rule("empty", [F.length], lambda length: length == 0),
            Rule("costly", [raise_if_empty], lambda value: value > 0),
        ]
        result_df = apply_rules(
            documents([(1, None), (2, "a")]), rules, report=[F.length], sample_rows=0
        )
        assert to_multiset(result_df.select("doc_id", "rejected_by")) == to_multiset(
            [(1, "empty"), (2, None)]
        )

    def test_sampling_orders_most_selective_rule_first(self, documents):
        rules = [
            Rule(
                f"under {limit}", [F.length], lambda length, limit=limit: length < limit
            )
            for limit in (2, 9)
        ]
        result_df = apply_rules(
            documents((length, "a" * length) for length in range(10)), rules
        )
        assert to_multiset(result_df.select("rejected_by")) == {
            ("under 9",): 9,
            (None,): 1,
        }

    def test_orders_rules_by_marginal_rejections_per_marginal_cost(self):
        measures_by_rule = {
            "slow": ["b"],
            "covered": ["c"],
            "cheap": ["a"],
            "shares": ["a"],
            "idle": ["d"],
        }
        rules = [
            Rule(name, required_measures, F.isnull)
            for name, required_measures in measures_by_rule.items()
        ]
        rejections = {
            ("cheap", "covered"): 40,
            ("cheap",): 10,
            ("slow",): 90,
            ("shares",): 1,
        }
        costs = {"a": 1, "b": 9, "c": 1, "d": 0.5}
        ordered_rules = order_rule_cascade(
            rules,
            costs,
            {frozenset(rule_names): count for rule_names, count in rejections.items()},
        )
        assert [rule.name for rule in ordered_rules] == [
            "cheap",
            "shares",
            "slow",
            "idle",
            "covered",
        ]


@pytest.fixture(scope="module")
def model(documents, frame):
    rows = [
        (n, random_prose(n, 80) if n % 2 else make_low_quality_text(n))
        for n in range(100)
    ]
    labels_df = frame(
        "doc_id bigint, label int",
        [*((n, n % 2) for n in range(100)), (None, 1), (3, None), (999, 0)] * 2,
    )
    return NeighbourClassifier.fit(
        documents([*rows, *rows[:5], (None, "a")]), labels_df, max_examples=60
    )


class TestClassifier:
    def test_predicts_held_out_labels(self, spark, sample_dir):
        scores_df = queries.quality_scores(spark, sample_dir).where("held_out")
        labelled_pdf = scores_df.join(
            read_table(spark, sample_dir, "labels"), "doc_id"
        ).toPandas()
        assert (labelled_pdf.predicted == labelled_pdf.quality).groupby(
            labelled_pdf.quality
        ).mean().min() >= 0.9

    def test_classifies_unseen_texts_with_capped_training_set(self, model):
        texts = [
            random_prose(n, 80) if n % 2 else make_low_quality_text(n)
            for n in range(200, 230)
        ]
        assert len(model.labels) == 60
        assert model.score_texts(pa.array(texts)).round().tolist() == [0, 1] * 15

    def test_scores_match_brute_force_knn(self, model, documents):
        def compute_knn_score(text):
            embedding = (
                compute_term_vectors(pa.array([text or ""]))[0] @ model.projection
            )
            if not embedding.any():
                return model.labels.mean()
            similarities = model.examples @ embedding / np.linalg.norm(embedding)
            nearest = np.argsort(similarities)[-model.neighbours :]
            return np.average(
                model.labels[nearest], weights=similarities[nearest].clip(0)
            )

        scored_rows = model.score(documents(UNKEYED_DOCUMENTS)).collect()
        assert to_multiset(row[:2] for row in scored_rows) == to_multiset(
            UNKEYED_DOCUMENTS
        )
        assert [row.score for row in scored_rows] == pytest.approx(
            [compute_knn_score(row.text) for row in scored_rows]
        )

    @pytest.mark.parametrize(
        ("labels", "score"), [([], 0.5), ([1], 1), ([1, 0, 0, 0], 0.25)]
    )
    def test_handles_few_labels_and_tied_neighbours(
        self, documents, frame, labels, score
    ):
        docs_df = documents(enumerate(["same words"] * 4))
        model = NeighbourClassifier.fit(
            docs_df, frame("doc_id bigint, label int", enumerate(labels)), neighbours=1
        )
        assert to_multiset(model.score(docs_df).select("score")) == {(score,): 4}
