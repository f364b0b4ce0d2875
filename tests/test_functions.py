"""Example-based and property-based tests for the column functions. All names are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions.dates import normalize_date
from tablewright.functions.names import split_person_name
from tablewright.functions.numbers import exact_mean, parse_integer
from tablewright.functions.text import (
    contains_any,
    one_edit_apart,
    prefix_before,
    recode,
    split_field,
    strip_whitespace,
    title_case,
)
from tests.support import plain

# Every Hypothesis example triggers a Spark job, so each one tests a batch of values.
batch_settings = settings(max_examples=15, deadline=None, database=None)


@pytest.fixture(scope="module")
def check(frame):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_outputs(column_func, expected):
        result_df = frame("text string", [[text] for text in expected]).select(
            "text", column_func(F.col("text"))
        )
        assert dict(plain(result_df.collect())) == expected

    return assert_outputs


def test_strip_whitespace_handles_unicode_whitespace(check):
    whitespace = "".join(
        char
        for char in map(chr, range(0x3100))
        if char.isspace() and not "\x1c" <= char <= "\x1f"
    )
    check(
        strip_whitespace,
        {
            f"{whitespace}a \tb{whitespace}": "a \tb",
            whitespace: "",
            "\u200bx": "\u200bx",
            None: None,
        },
    )


def test_split_field_treats_separator_as_literal(check):
    check(
        lambda text: split_field(text, "|.", 1),
        {"a|.b|.c": "b", "a|.": "", "a|b": None, "": None, None: None},
    )


def test_prefix_before(check):
    check(
        lambda text: prefix_before(text, "-"),
        {"C2-H-A": "C2", "C2": "C2", "-A": "", None: None},
    )


def test_contains_any_is_case_sensitive_and_matches_substrings(check):
    expected = {"BENEFACTOR": True, "ACTRESS": True, "actor": False, None: None}
    check(lambda text: contains_any(text, ["ACTOR", "ACTRESS"]), expected)


def test_recode_replaces_exact_matches_without_chaining(check):
    check(
        lambda text: recode(text, {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "A": "A", "a ": "a ", None: None},
    )


def test_title_case_handles_special_characters(check):
    texts = ["o'neil day-ROSS", "McCoy", "3rd", "ΟΔΟΣ ΩΣ", "ßen"]
    texts += ["ǄEM", "ǆem", "Ǆem", "İİ", "ﬁn", "ªb", "a\uffff b", "𐐨𐐀"]
    check(title_case, {text: text.title() for text in texts} | {None: None})


@batch_settings
@given(st.lists(st.text("aAzZéÉжЖßǅ1 '-,\t\xa0\u0301アİı", max_size=12), min_size=100))
def test_title_case_matches_python_str_title(check, texts):
    check(title_case, {text: text.title() for text in texts})


@pytest.mark.parametrize("length", [3, 100_000])
def test_one_edit_apart(frame, length):
    text = "𐐨" + "ab" * length
    matches = [
        text[1:],
        text[:-1],
        text + "x",
        "x" + text[1:],
        text[:4] + "𐐨" + text[4:],
        text[:4] + "x" + text[5:],
    ]
    non_matches = [
        text,
        text[2:],
        text + "xy",
        "x" + text[1:-1] + "x",
        "𐐨ba" + text[3:],
        "",
    ]
    df = frame("a string, b string", [(text, other) for other in matches + non_matches])
    results = df.select(one_edit_apart("a", "b"), one_edit_apart("b", "a")).collect()
    assert results == [(True, True)] * len(matches) + [(False, False)] * len(
        non_matches
    )


def test_split_person_name(check):
    expected = {
        "lee,ann": ("Ann", "Lee"),
        " lee , ann": ("Ann", "Lee"),
        "lee,ann,jr": ("Ann", "Lee"),
        "ANN LEE": ("Ann", "Lee"),
        "ann marie lee": ("Ann", "Marie"),
        "mary-jo o'neil": ("Mary-Jo", "O'Neil"),
        "ann  lee": ("Ann", ""),
        "ann\xa0lee": ("Ann\xa0Lee", None),
        "": ("", None),
        None: (None, None),
    }
    check(split_person_name, expected)
    check(
        lambda text: split_person_name(text, trim=False), {"lee, ann": (" Ann", "Lee")}
    )


def test_normalize_date(check):
    valid_cases = dict.fromkeys(
        ["02/03/1999", "2/3/1999", "1999-02-03", "1999-2-3"], date(1999, 2, 3)
    )
    invalid_inputs = [
        "02/30/1999",
        "2/29/1900",
        "22/08/1998",
        "2/3/99",
        "08/1998",
        "1/2/1999/x",
        "1999/02/03",
        "1999",
    ]
    invalid_inputs += [
        "1999-02-03 00:00:00",
        "1999-02-03 ",
        "1999-02-03\n",
        "0000-01-01",
        "002/3/1999",
        "",
        None,
    ]
    check(normalize_date, valid_cases | dict.fromkeys(invalid_inputs))


@batch_settings
@given(st.lists(st.dates(), min_size=50))
def test_normalize_date_parses_any_date_in_iso_and_us_formats(check, dates):
    check(
        normalize_date,
        {
            text: day
            for day in dates
            for text in (str(day), f"{day.month}/{day.day}/{day.year:04}")
        },
    )


def test_parse_integer(check):
    valid_cases = {
        "3": 3,
        "03": 3,
        " +3 ": 3,
        "-3": -3,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "3.5",
        "3.0",
        "1e3",
        "1-3",
        "TBA",
        "",
        " ",
        "\t3",
        "3\n",
        "+ 3",
        "\u0663",
        str(2**63),
        None,
    ]
    check(parse_integer, valid_cases | dict.fromkeys(invalid_inputs))


@batch_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**18), 10**18), st.integers(1, 10**12)), min_size=50
    )
)
def test_exact_mean_rounds_half_up_without_double_rounding(frame, sum_count_pairs):
    rounding_edge_cases = [
        (1, 20_000_000),
        (-1, 20_000_000),
        (10**5, 2 * 10**12 + 1),
        (400, 3),
    ]
    rows = [
        (Decimal(cents).scaleb(-2), count)
        for cents, count in sum_count_pairs + rounding_edge_cases
    ]
    means_df = frame("total decimal(28,2), n bigint", rows).withColumn(
        "mean", exact_mean("total", "n")
    )
    with localcontext(prec=60):
        for total, count, mean in means_df.collect():
            assert mean == (total / count).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def test_exact_mean_of_billions_of_integers_does_not_overflow(frame):
    df = frame("total bigint, n bigint", [(15_000_000_000, 10_000_000_000)])
    assert df.select(exact_mean("total", "n")).collect() == [(Decimal("1.5"),)]


def test_exact_mean_is_null_when_count_is_zero(frame):
    df = frame("total decimal(28,2), n bigint", [(None, 0), (Decimal(0), 0)])
    assert df.select(exact_mean("total", "n")).collect() == [(None,), (None,)]
