"""Column expressions for splitting and normalizing text."""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: space, and tab through carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """Split text into words on `ASCII_WHITESPACE`. Using a single-character delimiter bypasses the regex engine."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        ASCII_WHITESPACE[1:],
        text,
    )
    return F.array_remove(F.split(normalized, " "), "")


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return F.split(text, "\n")


def strip_blanks(text: Column) -> Column:
    """Trim leading and trailing `ASCII_WHITESPACE`."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
