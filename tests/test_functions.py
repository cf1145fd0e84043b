"""Edge-case tests for column functions."""

import re
import string
from datetime import date, datetime, timezone
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import rows
from tidepress.functions import dates, numbers, text, tokens
from tidepress.functions.json import json_text
from tidepress.session import create_local_df

spark_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values, dtype="string"):
    df = create_local_df(spark, f"value {dtype}", zip(values))
    return [result for (result,) in rows(df.select(function(F.col("value"))))]


def assert_maps(spark, function, expected, dtype="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, dtype)))
        == expected
    )


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_try_number_rounds_half_away_from_zero_or_returns_null(spark):
    valid = {
        "12.5": 13,
        "-12.5": -13,
        "1e3": 1000,
        " 42 ": 42,
        "+.5": 1,
        "5.": 5,
        "007": 7,
    }
    boundary = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "0.4" + "9" * 45: 0}
    extreme = {
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
        str(2**63): None,
    }
    invalid = dict.fromkeys(
        ["1,204", "", "N/A", "\t4", "4\n", "1d", "NaN", "٣", ".", "1e", None]
    )
    assert_maps(spark, numbers.try_number, valid | boundary | extreme | invalid)


@spark_hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2**38), st.integers(0, 2**40)), min_size=30))
def test_percentages_match_exact_fractions(spark, pairs):
    pairs = [
        *pairs,
        (29, 100),
        (2, 3),
        (1299996, 10**7),
        (201, 20000),
        (1, 0),
        (2**63 - 1, 2**62),
    ]
    numerator = F.col("part")
    denominator = F.col("whole")
    result_df = create_local_df(spark, "part bigint, whole bigint", pairs).select(
        numbers.percent_truncated(-numerator, denominator),
        numbers.percent_rounded(numerator, denominator),
    )
    basis_points = [Fraction(10_000 * a, b) if b else None for a, b in pairs]
    assert rows(result_df) == [
        (
            (None, None)
            if exact is None
            else (int(-exact) / 100, int(exact + Fraction(1, 2)) / 100)
        )
        for exact in basis_points
    ]


def test_round_half_up_tolerates_floating_point_error(spark):
    assert_maps(
        spark, numbers.round_half_up, {1.0049999999999997: 1.01, 1.004: 1.0}, "double"
    )


def test_date_prefix_ignores_time_and_offset(spark):
    valid = {
        "2025-05-01T23:30:00-04:00": date(2025, 5, 1),
        "2024-02-29x": date(2024, 2, 29),
    }
    invalid = dict.fromkeys(
        ["2025-02-29", "2025-5-1", " 2025-05-01", "0000-01-01", "2025", None]
    )
    assert_maps(spark, dates.date_prefix, valid | invalid)


def test_timestamps_are_parsed_to_utc(spark):
    valid = {
        "2025-05-01T23:30:00-04:00": utc_datetime(2025, 5, 2, 3, 30),
        "2025-05-01 23:30+0930": utc_datetime(2025, 5, 1, 14),
        "2025-05-01T23:30Z": utc_datetime(2025, 5, 1, 23, 30),
        "2025-05-01T23:30+02": utc_datetime(2025, 5, 1, 21, 30),
        "2025-05-01 23:30": utc_datetime(2025, 5, 1, 23, 30),
        "2025-05-01T23:30:01.1234567": utc_datetime(2025, 5, 1, 23, 30, 1, 123456),
    }
    date_only = ["2025-03-05", "March 5, 2025", "Mar 05, 2025", "5 March 2025"]
    invalid = [
        "Unknown",
        "now",
        "10:30",
        "2025",
        "2025-03-05T25:00",
        "2025-03-05T10",
        None,
    ]
    invalid += [
        "February 30, 2025",
        "Smarch 5, 2025",
        " 2025-03-05",
        "2025-03-05\n",
        "2025-03-05Z",
    ]
    expected = (
        valid
        | dict.fromkeys(date_only, utc_datetime(2025, 3, 5))
        | dict.fromkeys(invalid)
    )
    assert_maps(spark, dates.parse_timestamp_utc, expected)


def test_utc_date_changes_exactly_at_midnight(spark):
    timestamps = [
        utc_datetime(1969, 12, 31, 23, 59, 59, 999999),
        utc_datetime(9999, 12, 30, 23, 59, 59, 999999),
    ]
    timestamps += [utc_datetime(1970, 1, 1), utc_datetime(2025, 3, 5, 20)]
    assert_maps(
        spark, dates.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert_maps(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, " x": False},
    )


def test_contains_any_matches_literal_substrings_ignoring_case(spark):
    expected = {"douBTS": True, "100%_": True, "100xy": False, None: None}
    assert_maps(spark, lambda title: text.contains_any(title, ["Bts", "0%_"]), expected)


def test_file_key_ignores_directories(spark):
    expected = {"a/b_c/DE_x.csv": "DE", "US_y_z": "US", "a_b/plain": "plain"}
    assert_maps(spark, text.file_key, expected)


def test_json_text_uses_default_only_for_missing_keys(spark):
    expected = {
        '{"a": {"b": "x"}}': "x",
        '{"a": {"b": null}}': None,
        '{"a": null}': "?",
        "{}": "?",
    }
    assert_maps(
        spark, lambda value: json_text(F.parse_json(value), "$.a.b", "?"), expected
    )


def _reference_letter_words(value):
    words = (word.strip(string.punctuation) for word in value.lower().split())
    return [word for word in words if word.isalpha()]


def _reference_cloud_words(value):
    words = (re.sub(r"'[sS]\Z", "", token) for token in re.findall(r"\w[\w']*", value))
    return [word for word in words if not word.isdigit()]


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (tokens.raw_words, str.split),
        (tokens.letter_words, _reference_letter_words),
        (tokens.index_terms, lambda value: re.findall(r"\w\w+", value.lower())),
        (tokens.cloud_words, _reference_cloud_words),
    ],
)
@spark_hypothesis_settings
@given(st.lists(st.text("aBsS''1٣_-.(“éßİ모𝒳🙂́​  \t\n\x1c\x85\xa0 　"), min_size=60))
def test_tokenizers_match_python_reference(spark, function, plain, texts):
    texts = [
        *texts,
        "The Voters, (votes) e-mail 2025 “poll” it's's 90's 'a' ΟΔΟΣ",
        None,
    ]
    assert apply_column_function(spark, function, texts) == [
        plain(value or "") for value in texts
    ]


def test_tokenizers_handle_very_long_tokens(spark):
    texts = [fragment * 200_000 + "x" for fragment in ("a", ".", "1", "a'", "𝒳a")]
    for tokenizer in (
        tokens.raw_words,
        tokens.letter_words,
        tokens.index_terms,
        tokens.cloud_words,
    ):
        assert all(
            len(words) <= 1 for words in apply_column_function(spark, tokenizer, texts)
        )
