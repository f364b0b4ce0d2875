"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Nulls, duplicate rows and extra columns are handled as documented in
`tablewright.llm.documents` and in each operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.llm.decontamination import find_benchmark_items
from tablewright.llm.documents import (
    read_table,
    select_output_columns,
    to_working_columns,
)
from tablewright.llm.expressions import split_lines, strip_blanks
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.line_dedup import drop_common_lines
from tablewright.llm.packing import assemble_sequences, pack_documents
from tablewright.llm.quality_rules import apply_rules
from tablewright.llm.steps import materialize
from tablewright.llm.text_measures import n_words
from tablewright.llm.tokenizing import Encoder, tokenizer_path
from tablewright.session import build_session

MIN_LINE_LENGTH = 20
MIN_REMNANT_WORDS = 13


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Documents with null or empty text are dropped."""
    return select_output_columns(
        docs, apply_rules(to_working_columns(docs)).where("kept"), {}
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents and update ``n_chars``. Drop documents this leaves blank."""
    outcome = evaluate_once(F.struct("n_dropped", "kept_text"))
    rows = drop_common_lines(
        to_working_columns(docs), min_length=MIN_LINE_LENGTH
    ).withColumn("outcome", outcome)
    is_unchanged = F.col("outcome.n_dropped") == 0
    kept_text = F.col("outcome.kept_text")
    rows = rows.where(is_unchanged | (strip_blanks(kept_text) != ""))
    cleaned = select_output_columns(
        docs,
        rows.withColumn(
            "text", F.when(is_unchanged, F.col("text")).otherwise(kept_text)
        ),
        {},
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``, or a long fragment of one."""
    items = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    flagged_docs = find_benchmark_items(
        to_working_columns(docs), items.union(_partial_item_variants(items))
    )
    return select_output_columns(docs, flagged_docs.where("NOT contaminated"), {})


def _partial_item_variants(items: DataFrame) -> DataFrame:
    """Return the fragments of a frequently quoted item that can remain after line deduplication.

    These are its individual lines, and the whole item without its long inner lines.
    """
    lines = split_lines(F.col("text"))

    def is_retained(line: Column, index: Column) -> Column:
        return index.isin(0, F.size(lines) - 1) | (
            F.length(strip_blanks(line)) < MIN_LINE_LENGTH
        )

    fragments = F.array_append(lines, F.array_join(F.filter(lines, is_retained), "\n"))
    return items.withColumn("text", F.explode(fragments)).where(
        n_words(F.col("text")) >= MIN_REMNANT_WORDS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, each with its position in a 1,024-token sequence."""
    return pack_documents(
        docs,
        Encoder.load(spark, tokenizer_path("byte_bpe_50k.json"), end_id=0),
        window=1024,
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
