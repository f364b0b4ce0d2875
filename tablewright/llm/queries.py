"""Queries that run each corpus operator with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.llm import text_measures as measures
from tablewright.llm.decontamination import find_benchmark_items
from tablewright.llm.documents import read_table, text_or_empty
from tablewright.llm.expressions import split_words
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.line_dedup import drop_common_lines
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality_classifier import NeighbourClassifier
from tablewright.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from tablewright.llm.sharding import Shards
from tablewright.llm.steps import materialize
from tablewright.llm.substring_dedup import drop_repeated_passages
from tablewright.llm.token_store import TokenStore
from tablewright.llm.tokenizing import Encoder, tokenizer_path
from tablewright.llm.warc_reader import read_warc
from tablewright.llm.warc_writer import PAGE_ID_FIELD, write_warc
from tablewright.operators.joins import lookup
from tablewright.scratch import new_scratch_path


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each record's payload size, digest and revisit target."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    page_id = (
        F.try_element_at("fields", F.lit(PAGE_ID_FIELD.lower()))
        .cast("bigint")
        .alias("page_id")
    )
    size = F.length("payload").cast("bigint").alias("size")
    summary_columns = [
        page_id,
        size,
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    ]
    records = materialize(read_warc(spark, archive_dir).select(summary_columns))
    responses = (
        records.where("record_type = 'response'")
        .select("record_id", "page_id", "size")
        .distinct()
    )
    payloads = responses.toDF("holder", "holder_page", "payload_bytes")
    resolved = lookup(
        records.withColumn("holder", F.coalesce("refers_to", "record_id")),
        payloads,
        ["holder"],
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holder_page")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the ``held_out`` third of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = NeighbourClassifier.fit(documents, labels).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 13-grams seen in earlier documents. Return total and removed word counts and a digest of the rest."""
    cleaned = drop_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    with_words = cleaned.withColumn(
        "kept_words", evaluate_once(split_words(F.col("kept_text")))
    )
    n_kept = F.size("kept_words").cast("bigint")
    n_words = F.when(F.size("repeats") == 0, n_kept).otherwise(
        measures.n_words(F.col("text"))
    )
    digest = F.sha2(F.array_join("kept_words", " "), 256).alias("kept_sha256")
    counts = with_words.select(
        "doc_id", n_words.alias("n_words"), n_kept.alias("n_kept"), digest
    )
    return counts.select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.col("n_kept")).alias("n_removed"),
        "kept_sha256",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back bit-packed token ids, returning each document's offset, token count and checksum."""
    encoder = Encoder.load(spark, tokenizer_path("word_bpe_49k.json"), end_id=1)
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        encoder,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def resharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards, reshard into 24 of equal size, and return each document's shard and slot."""
    original = Shards.write(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "shards"), 16
    )
    resharded = original.reshard(
        original.equal_capacities(24), new_scratch_path(spark, "shards")
    )
    return resharded.read().select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and word edit count per match."""
    flagged = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.col("leaks.edits").alias("edits"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least three documents. Return total and dropped line counts and a digest of the rest."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count, connected component and link count at Jaccard threshold 0.85."""
    joined = JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five measures per document, whether it is too short or repetitive, and whether it passes all rules."""
    report = [
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    ]
    evaluated = apply_rules(read_table(spark, data_dir, "documents"), report=report)
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = TOO_SHORT.rejects(n_words) | REPETITIVE.rejects(n_repeats, n_words)
    return evaluated.select(
        "doc_id",
        *(measure.__name__ for measure in report),
        base_failed.alias("base_failed"),
        "kept"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk's source span, checksum and position."""
    encoder = Encoder.load(spark, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), encoder, window=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
