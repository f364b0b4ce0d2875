"""Text statistics as column expressions. Each runs in at most O(n log n) time for a text of n words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.expressions import let, split_lines, strip_blanks, split_words

REPEAT_WINDOW = 3


def n_words(text: Column) -> Column:
    """Count the words in the text."""
    return F.size(split_words(text))


def word_chars(text: Column) -> Column:
    """Count the characters in all words, excluding whitespace."""
    return F.length(F.array_join(split_words(text), ""))


def n_symbols(text: Column) -> Column:
    """Count the symbol characters typical of markup and spam."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def n_dup_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def n_filled_lines(text: Column) -> Column:
    """Count the non-blank lines."""
    return F.size(_non_blank_lines(text))


def n_capital_runs(text: Column) -> Column:
    """Count runs of two or more uppercase ASCII letters, approximating the number of all-caps words."""
    return F.regexp_count(text, F.lit("[A-Z][A-Z]+"))


def n_repeat_words(text: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once in the text."""

    def count_covered_words(words: Column) -> Column:
        starts = _duplicate_window_starts(words, _candidate_window_starts(words))
        covered = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
            )
        )
        return F.when(
            F.size(words) > REPEAT_WINDOW, F.size(F.array_distinct(covered))
        ).otherwise(0)

    return let(split_words(text), count_covered_words)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), lambda line: strip_blanks(line) != "")


def _window(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(REPEAT_WINDOW)]


def _candidate_window_starts(words: Column) -> Column:
    """Return the start indices of windows whose hash occurs more than once.

    The hash and start index are packed into one integer, which sorts much faster than a string.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    packed = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*_window(words, start)), 32) + start,
    )
    candidates = _keep_duplicates_by_key(packed, lambda value: F.shiftright(value, 32))
    return F.transform(
        candidates, lambda value: value.bitwiseAND(0xFFFFFFFF).cast("int")
    )


def _duplicate_window_starts(words: Column, starts: Column) -> Column:
    """Return the start indices of candidate windows that exactly match another candidate."""
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *_window(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    return _keep_duplicates_by_key(ngrams, lambda ngram: ngram["words"])["start"]


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the array and keep elements that have the same key as an adjacent element."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i - 1))) | (
                key(value) == key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)
