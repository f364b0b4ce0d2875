"""Shared document table and directory fixtures for the corpus tests."""

import random
from functools import partial

import pytest
from tokenizers import Tokenizer

from tablewright.llm.documents import read_table
from tablewright.llm.tokenizing import tokenizer_path
from tablewright.sources.raw import raw_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    UNKEYED_DOCUMENTS,
    random_prose,
)


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` pairs."""
    return partial(frame, DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes each full text with the named tokenizer and appends the EOS token ID."""

    def encode(tokenizer_name, texts, eos_id):
        tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
        return [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
            for text in texts
        ]

    return encode


def _write_corpus(frame, folder, rows):
    tables = {
        "documents": frame(
            f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars bigint",
            [
                (doc_id, text, None, "web", None if text is None else len(text))
                for doc_id, text in rows
            ],
        ),
        "pages": frame(
            "page_id bigint, html string, url string", [(*row, None) for row in rows]
        ),
        "labels": frame(
            "doc_id bigint, quality int",
            [(row[0], (0, 1, None)[i % 3]) for i, row in enumerate(rows)],
        ),
        "benchmark": frame(
            "item_id bigint, text string",
            [(1, random_prose(5, 20)), (None, None)] if rows else [],
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(raw_path(str(folder), name))
    return str(folder)


@pytest.fixture(scope="session")
def corpus_dirs(frame, tmp_path_factory, sample_dir):
    """Return the directory of each test corpus, keyed by name."""
    corpora = {"odd": EDGE_CASE_DOCUMENTS, "unkeyed": UNKEYED_DOCUMENTS, "empty": []}
    generated_dirs = {
        name: _write_corpus(frame, tmp_path_factory.mktemp(name), corpora[name])
        for name in corpora
    }
    return {"sample": sample_dir, **generated_dirs}
