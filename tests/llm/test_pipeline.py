"""Tests for each pipeline stage on synthetic cases, and for the full pipeline on edge-case tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.steps import materialize
from tests.llm.corpus import FOOTER, random_prose
from tests.support import to_multiset


def test_each_stage_removes_expected_content_and_preserves_schema(
    spark, documents, corpus_dirs, ids_of
):
    texts = {
        1: f"{random_prose(11, 200)}\n{FOOTER}",
        2: f"{FOOTER}\n{random_prose(12, 200)}",
        3: f"{random_prose(13, 200)}\n{FOOTER}",
        4: None,
        5: "junk " * 100,
        **dict.fromkeys([6, 7, 8], random_prose(14, 120)),
        9: random_prose(11, 200) + " and one more line",
        10: f"{random_prose(15, 100)} {random_prose(5, 20)}",
    }
    conflicting_columns = dict.fromkeys(
        ["kept", "kept_text", "outcome", "place", "contaminated"], F.lit("clash")
    )
    docs_df = documents(texts.items()).withColumns(
        {"n_chars": F.length("text"), **conflicting_columns}
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dirs["odd"]))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [1, 2, 3, 6, 7, 8, 9, 10],
        [1, 2, 3, 8, 9, 10],
        [1, 2, 3, 8, 10],
        [1, 2, 3, 8],
    ]

    expected_texts = {
        1: random_prose(11, 200),
        2: random_prose(12, 200),
        3: texts[3],
        8: texts[8],
    }
    assert to_multiset(docs_df) == to_multiset(
        (doc_id, text, len(text), *["clash"] * len(conflicting_columns))
        for doc_id, text in expected_texts.items()
    )
    chunks = (
        corpus_pipeline.pack(spark, docs_df, corpus_dirs["odd"])
        .orderBy("doc_id", "start")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
    assert token_ids == sum(ids_of("byte_bpe_50k.json", expected_texts.values(), 0), [])


def test_detects_benchmark_item_after_inner_line_is_removed_as_boilerplate(
    spark, documents, frame, tmp_path
):
    item_text = random_prose(20, 36)
    frame("item_id bigint, text string", [(1, item_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    contaminated_rows = [
        (
            doc_id,
            f"{random_prose(doc_id, 60)} {item_text} {random_prose(10 + doc_id, 5)}",
        )
        for doc_id in range(3)
    ]
    docs_df = materialize(
        corpus_pipeline.drop_boilerplate(
            spark, documents([*contaminated_rows, (3, item_text[:40])]), str(tmp_path)
        )
    )
    assert sum(item_text in row.text for row in docs_df.collect()) == 1
    assert corpus_pipeline.drop_contaminated(
        spark, docs_df, str(tmp_path)
    ).collect() == [(3, item_text[:40])]


@pytest.mark.parametrize(("corpus", "has_rows"), [("unkeyed", True), ("empty", False)])
def test_full_pipeline_handles_edge_case_tables(spark, corpus_dirs, corpus, has_rows):
    chunks = corpus_pipeline.run(spark, corpus_dirs[corpus]).collect()
    assert bool(chunks) is has_rows
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in chunks if chunk.start == 0
    )
    assert len({bytes(chunk.ids) for chunk in chunks}) == len(chunks)
