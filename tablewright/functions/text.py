"""Column expressions for splitting, trimming, case conversion and recoding of strings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, any_of, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_PLAIN_TITLE_CASE = "[A-Z][a-z]*+(?:[ ,'-]++[A-Z][a-z]*+){0,20}+"
_WORD_BREAK = "\uffff "
_SHORT_TEXT = 80


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text, giving the normalized form used to compare names and foods."""
    return F.lower(F.trim(text))


def split_literal(text: ColumnOrName, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator, keeping empty fields. With a limit, the last field holds the remainder."""
    return F.split(text, re.escape(separator), limit)


def split_field(text: ColumnOrName, separator: str, index: int) -> Column:
    """Split the text and return the field at the zero-based ``index``, or null if it is out of range."""
    return F.get(split_literal(text, separator, index + 2), index)


def prefix_before(text: ColumnOrName, separator: str) -> Column:
    """Return the text before the first separator, or the whole text if there is no separator."""
    return F.substring_index(text, separator, 1)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Return true where the text contains any of the substrings. Case-sensitive; ignores word boundaries."""
    return any_of(as_column(text).contains(substring) for substring in substrings)


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true where the pattern matches the whole text. Anchoring with ``$`` would allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def recode(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Map values through ``replacements``, leaving unmatched values unchanged."""
    original = recoded = as_column(text)
    for old, new in replacements.items():
        recoded = F.when(original == old, new).otherwise(recoded)
    return recoded


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each run of cased letters, in any script: ``o'neil day-ROSS`` gives ``O'Neil Day-Ross``.

    ``initcap`` starts a word only after a space, so a break is put before every run and taken out
    again. Spaces get one too, which keeps text that happens to look like a break intact. Plain names
    that are in title case already, as most are, skip this work.
    """
    marked = F.regexp_replace(text, f"{_CASED_LETTER}+| ", _WORD_BREAK + "$0")
    title_cased = F.replace(F.initcap(marked), F.lit(_WORD_BREAK))
    return F.when(full_match(text, _PLAIN_TITLE_CASE), as_column(text)).otherwise(
        title_cased
    )


def one_edit_apart(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return true where the strings differ by the insertion, deletion or substitution of exactly one code point.

    ``levenshtein`` takes quadratic time even with a threshold, so for long strings the suffixes from the first
    mismatch onward are compared instead.
    """
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    first_mismatch = F.array_position(char_matches, False).cast("int")
    suffixes_match = any_of(
        F.substr(left, first_mismatch + skip_left)
        == F.substr(right, first_mismatch + skip_right)
        for skip_left, skip_right in ((1, 1), (0, 1), (1, 0))
    )
    is_one_edit = F.levenshtein(left, right, 1) == 1
    return F.when(F.length(left) <= _SHORT_TEXT, is_one_edit).otherwise(
        (first_mismatch > 0) & suffixes_match
    )
