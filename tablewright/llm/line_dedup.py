"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices. Uses no Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.documents import (
    KEY,
    select_keyed_texts,
    text_or_empty,
    join_results,
    select_output_columns,
)
from tablewright.llm.expressions import let, split_lines, lower_ascii, strip_blanks
from tablewright.llm.steps import broadcast_if_small, materialize
from tablewright.operators.joins import lookup


def drop_common_lines(
    documents: DataFrame, *, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Add ``kept_text`` (the text with common lines removed), ``n_lines`` (the original count) and ``n_dropped``.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. A normalized line is common if it has
    at least ``min_length`` characters and occurs in at least ``min_documents`` documents. It is removed from every
    document except the one with the largest id, which retains all of its occurrences.

    Null or empty text counts as one empty line and yields an empty ``kept_text``. Rows that share an id (including
    null) count as one document. Otherwise the conventions in `tablewright.llm.documents` apply.

    Only 128-bit line hashes and positions are shuffled. Counts are partially aggregated before the shuffle, so the
    occurrences of a frequent line are never gathered in one task.
    """
    lines = materialize(_hash_lines(select_keyed_texts(documents), min_length))
    line_doc_pairs = lines.select("line_hash", "doc_id").distinct()
    line_stats = line_doc_pairs.groupBy("line_hash").agg(
        F.count("*").alias("holders"), F.max("doc_id").alias("keeper")
    )
    common_lines = materialize(
        line_stats.where(F.col("holders") >= min_documents).drop("holders")
    )
    duplicate_lines = lookup(
        lines, broadcast_if_small(common_lines), ["line_hash"], "inner"
    ).where("NOT doc_id <=> keeper")
    dropped_positions = materialize(
        duplicate_lines.groupBy(*KEY).agg(F.collect_set("position").alias("dropped"))
    )

    text = text_or_empty()
    retained_lines = let(
        split_lines(text),
        lambda all_lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"),
            lambda i: all_lines[i],
        ),
    )
    result_columns = {
        "n_lines": F.size(split_lines(text)).cast("bigint"),
        "n_dropped": F.zeroifnull(F.array_size("dropped")).cast("bigint"),
        "kept_text": F.when(F.isnull("dropped"), text).otherwise(
            F.array_join(retained_lines, "\n")
        ),
    }
    return select_output_columns(
        documents, join_results(documents, dropped_positions), result_columns
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and ``line_hash`` of each normalized line with at least ``min_length`` characters."""
    stripped = F.transform(split_lines(F.col("text")), strip_blanks)
    lines = texts.select(*KEY, F.posexplode(stripped).alias("position", "line")).where(
        F.length("line") >= min_length
    )
    return lines.select(
        *KEY, "position", F.unhex(F.md5(lower_ascii(F.col("line")))).alias("line_hash")
    )
