"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"
FOOTER = "All rights reserved by Émile and nobody else"


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def random_prose(seed: int, num_words: int) -> str:
    """Generate text with ``num_words`` random words, twelve per line."""
    words = random_words(random.Random(seed), num_words)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_removed] = random_words(rng, num_added)
    return words


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "ONE",
    "one two three",
    "one\ttwo\nthree ",
    "no\xa0break here\x85and\x00nul \U0001f600 İstanbul ΟΔΟΣ é 漢字漢字",
    "<|endoftext|> in the <|startoftext|>middle",
    "a " * 300,
    "x" * 5000 + " tail",
    "x" * 4999 + "y tail",
    "SHOUT!! " * 30 + random_prose(1, 20).upper(),
    " ### ".join(split_into_words(random_prose(2, 80))),
    f"{random_prose(3, 60)}\n{FOOTER}",
    f"{random_prose(3, 60)}\n{FOOTER}",
    f" \t{FOOTER.replace('rights', 'RIGHTS')}\r\n{random_prose(4, 70)}\n{FOOTER}\n",
    f"{FOOTER.lower()}\n{random_prose(5, 55)}",
    f"{FOOTER}\n{FOOTER}",
    random_prose(6, 30_000),
    f"{random_prose(7, 40)} {random_prose(6, 30_000)[-400:]}",
]
EDGE_CASE_DOCUMENTS = [
    (7 * index - 20, text) for index, text in enumerate(EDGE_CASE_TEXTS)
]
# The edge-case documents plus null IDs, duplicate rows and IDs shared by different texts.
UNKEYED_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *EDGE_CASE_DOCUMENTS[:2],
    *EDGE_CASE_DOCUMENTS[15:18],
    (EDGE_CASE_DOCUMENTS[15][0], f"{random_prose(8, 60)}\n{FOOTER}"),
    (None, None),
    (None, f"{random_prose(5, 55)}\n{FOOTER}"),
    *[(None, random_prose(9, 60))] * 2,
    (2**62, random_prose(9, 60)),
]


def age(doc_id: int | None) -> float:
    """Return a sort key that orders document IDs with nulls first."""
    return float("-inf") if doc_id is None else doc_id
