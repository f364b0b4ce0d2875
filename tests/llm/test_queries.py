"""Tests for the corpus queries against reference SQL, and for edge-case guarantees shared by all operators."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries, sql
from tablewright.llm.decontamination import find_benchmark_items
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.line_dedup import drop_common_lines
from tablewright.llm.quality_classifier import NeighbourClassifier
from tablewright.llm.quality_rules import apply_rules
from tablewright.llm.substring_dedup import drop_repeated_passages
from tablewright.session import run_concurrently
from tests.llm.corpus import random_prose
from tests.support import assert_matches_sql, to_multiset

EXPECTED = {
    queries.warc_round_trip: sql.ARCHIVED_PAGES,
    queries.substring_dedup: sql.WORDS_WITHOUT_EARLIER_PASSAGES,
    queries.line_dedup: sql.TEXTS_WITHOUT_COMMON_LINES,
    queries.jaccard_components: sql.JACCARD_COMPONENTS,
    queries.quality_rules: sql.QUALITY_VERDICTS,
}
SCHEMAS = {
    queries.warc_round_trip: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
    "refers_to:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.token_files: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.resharding: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,n_items:bigint,item_ids:array<bigint>,"
    "edits:array<bigint>",
    queries.line_dedup: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.jaccard_components: "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    queries.quality_rules: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.sequence_packing: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
}
# Operators keyed by the columns they add.
OPERATORS = {
    ("n_lines", "n_dropped", "kept_text"): drop_common_lines,
    ("rejected_by", "kept"): apply_rules,
    ("repeats", "kept_text"): drop_repeated_passages,
    ("n_shingles", "component_id", "n_links"): JaccardJoin().components,
    ("leaks", "contaminated"): lambda df: find_benchmark_items(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    ("score",): lambda df: NeighbourClassifier.fit(
        df, df.selectExpr("doc_id", "1 AS label")
    ).score(df),
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, corpus_dirs, query):
    def check_corpus(corpus_dir):
        assert_matches_sql(
            query(spark.newSession(), corpus_dir), corpus_dir, EXPECTED[query]
        )

    run_concurrently(
        spark, *(partial(check_corpus, corpus_dirs[name]) for name in ("sample", "odd"))
    )


@pytest.mark.parametrize("query", SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, corpus_dirs, query):
    result_df = query(spark, corpus_dirs["empty"])
    assert (result_df.schema.simpleString(), result_df.collect()) == (
        f"struct<{SCHEMAS[query]}>",
        [],
    )


@pytest.mark.parametrize("results", OPERATORS, ids="-".join)
def test_extra_columns_pass_through_regardless_of_name(documents, results):
    extra_columns = [
        "text_hash",
        "dropped",
        "size",
        "first",
        "start",
        "_other_0",
        "_table_doc_id",
        "a.b `c`",
    ]
    docs_df = documents([(doc_id, random_prose(0, 60)) for doc_id in range(3)])
    wide_df = docs_df.select(
        *(
            F.lit(name).alias(name)
            for name in (*extra_columns, *map(str.upper, results))
        ),
        "*",
    )
    result_df = OPERATORS[results](wide_df)
    assert result_df.columns == [*extra_columns, "doc_id", "text", *results]
    assert to_multiset(
        row[: -len(results)] for row in result_df.collect()
    ) == to_multiset((*extra_columns, *row) for row in docs_df.collect())
