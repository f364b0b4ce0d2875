"""Document quality scoring with k-nearest neighbours in a latent semantic space.

Each text is a vector of three types of hashed terms: words, word shapes, and the distance to each word's previous
occurrence. The vectors are weighted by inverse document frequency (IDF) and projected onto the top singular vectors
of the labelled examples. Every document is then compared with every example, in blocks, by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    binary_array,
    slice_batches,
    mix64,
    segment_ids,
    concat_ranges,
    text_chunks,
)
from tablewright.llm.documents import (
    KEY,
    select_keyed_texts,
    text_or_empty,
    select_output_columns,
    to_working_columns,
)
from tablewright.llm.steps import count_in_buckets, materialize
from tablewright.llm.words import Words
from tablewright.operators.joins import lookup

MAX_EXAMPLES = 6000

_WORD_TERMS = 1024
_SHAPE_TERMS = 480
_ECHO_TERMS = 32
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _ECHO_TERMS
_BLOCK_ROWS = 256
# Character class of each byte, for word shape features. Punctuation maps to itself.
_BYTE_KINDS = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class NeighbourClassifier:
    """A fitted k-NN model. Its size is bounded by the parameters of `fit`, so it can always be broadcast."""

    projection: (
        np.ndarray
    )  # shape (terms, dimensions), premultiplied by the IDF weights
    examples: np.ndarray  # unit vectors
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = 48,
        neighbours: int = 9,
    ) -> Self:
        """Fit the model on ``labels``, a table of ``doc_id`` and a ``label`` from 0 to 1.

        IDF weights are computed over all documents. The training set is a deterministic random sample of at most
        ``max_examples`` labelled documents. Labels with a null in either column or no matching document are ignored.
        Multiple labels for one id are averaged, and repeated documents are deduplicated.
        """
        texts = select_keyed_texts(documents)
        doc_frequencies = count_in_buckets(
            texts.select("text"), _terms_per_text, _TERMS
        )
        idf = 1 + np.log((1 + texts.count()) / (1 + doc_frequencies))

        mean_labels = (
            labels.select("doc_id", "label")
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
        )
        labelled = texts.select(*KEY).distinct().join(mean_labels, "doc_id")
        sampled_labels = materialize(
            labelled.orderBy(F.xxhash64(*KEY), *KEY).limit(max_examples)
        )
        vector = F.arrow_udf(_pack_term_vectors, "binary")("text").alias("vector")
        vectors = lookup(texts, F.broadcast(sampled_labels), KEY, "inner").select(
            *KEY, "label", vector
        )
        sample = (
            vectors.distinct().toArrow().sort_by([(name, "ascending") for name in KEY])
        )

        term_vectors = [
            np.frombuffer(packed.as_buffer(), np.float32) for packed in sample["vector"]
        ]
        tfidf = np.array(term_vectors).reshape(-1, _TERMS) * idf
        components = _top_singular_vectors(_l2_normalize(tfidf), dimensions)
        return cls(
            idf[:, None] * components,
            _l2_normalize(tfidf @ components),
            sample["label"].to_numpy(),
            neighbours,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the similarity-weighted mean label of the nearest examples. It depends only on the text.

        Examples tied with the k-th neighbour are included. A text with no similar examples, such as a null or empty
        one, gets the mean of all labels, or 0.5 if there are none. Otherwise the conventions of
        `tablewright.llm.documents` apply. The documents are not shuffled.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            model = NeighbourClassifier(**broadcast_model.value)
            return pa.array(
                np.concatenate(
                    [model.score_texts(texts[chunk]) for chunk in text_chunks(texts)]
                )
            )

        return select_output_columns(
            documents,
            to_working_columns(documents),
            {"score": score_udf(text_or_empty())},
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Score a small batch of non-null texts."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = _l2_normalize(compute_term_vectors(texts) @ self.projection)
        scores = [
            self._vote(embeddings[start : start + _BLOCK_ROWS])
            for start in range(0, len(embeddings), _BLOCK_ROWS)
        ]
        # Round because floating-point error in the matrix product depends on which block a text is in.
        return np.concatenate(scores).round(9)

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        similarities = embeddings @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-9, 0)
        text_ids, example_ids = np.divmod(
            np.flatnonzero(similarities > cutoff), len(self.labels)
        )
        weights = similarities[text_ids, example_ids]
        total_weight, weighted_sum = (
            np.bincount(text_ids, values, len(embeddings))
            for values in (weights, weights * self.labels[example_ids])
        )
        return np.divide(
            weighted_sum,
            total_weight,
            out=np.full(len(embeddings), self.labels.mean()),
            where=total_weight > 0,
        )


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return term counts per text, square-root scaled so that frequent terms do not dominate."""
    words = Words.of(texts)
    hashes = words.hashes()
    feature_groups = [
        (hashes, _WORD_TERMS),
        (_word_shape_features(words), _SHAPE_TERMS),
        (_repetition_features(hashes, words.counts), _ECHO_TERMS),
    ]
    text_ids = segment_ids(words.counts)
    counts = []
    for terms, n_buckets in feature_groups:
        flat_indices = text_ids * n_buckets + (terms % n_buckets).astype(np.int64)
        counts.append(
            np.bincount(flat_indices, minlength=len(texts) * n_buckets).reshape(
                -1, n_buckets
            )
        )
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _word_shape_features(words: Words) -> np.ndarray:
    """Hash each word's bucketed length and the character classes of its first, middle and last byte."""
    offsets = (words.starts, (words.starts + words.ends - 1) // 2, words.ends - 1)
    first, middle, last = (_BYTE_KINDS[words.data[offset]] for offset in offsets)
    length_bucket = np.minimum((words.ends - words.starts) // 6, 4).view(np.uint64)
    return mix64(first | middle << 8 | last << 16 | length_bucket << 24)


def _repetition_features(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Encode the log-bucketed distance to each word's previous occurrence in its text, and a repeated-bigram flag."""
    sorted_keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[1:]] = np.diff(positions) * (np.diff(sorted_keys >> 32) == 0)
    distances[distances > concat_ranges(0, counts)] = 0
    is_repeated_bigram = (distances > 0) & (distances == np.roll(distances, 1))
    return (
        2 * np.minimum(np.frexp(distances)[1], _ECHO_TERMS // 2 - 1)
        + is_repeated_bigram
    )


def _terms_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in slice_batches(batches):
        yield np.flatnonzero(compute_term_vectors(batch["text"]) > 0) % _TERMS


def _pack_term_vectors(texts: pa.Array) -> pa.Array:
    vectors = np.concatenate(
        [compute_term_vectors(texts[chunk]) for chunk in text_chunks(texts)]
    )
    return binary_array(vectors.ravel(), np.arange(len(texts) + 1) * _TERMS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components + 16)
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:n_components].T
    )
