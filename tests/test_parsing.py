"""Tests for parsing raw lines. The malformed lines are synthetic."""

import math
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.analysis.audit import count_title_patterns
from starfit.functions.formulas import double, literal
from starfit.functions.numbers import parse_real, parse_whole
from starfit.functions.times import SECONDS_PER_DAY, period_index, utc_date
from starfit.functions.titles import count_matches, count_occurrences, release_year
from starfit.sources.scratch import literal_table
from starfit.sources.text import parse_movies, parse_ratings, split_fields
from tests.helpers import collect_tuples

DECIMAL_PATTERN = re.compile(
    r"[ \t\v\f]*[+-]?([0-9]{1,22}\.?[0-9]{0,22}|\.[0-9]{1,22})([eE][+-]?[0-9]{1,3})?[ \t\v\f]*"
)


def make_string_df(spark, values, column_name="text"):
    return literal_table(spark, [(value,) for value in values], f"{column_name} STRING")


def test_parse_whole_truncates_and_returns_null_on_overflow(spark):
    expected = {
        "3.7": 3,
        "-3.7": -3,
        " +007\t": 7,
        ".5": 0,
        "5.": 5,
        "1.5e+09": 1_500_000_000,
        "12345e-2": 123,
        "0.99999999999999999999999": 0,
        "9007199254740993.9": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "0e99999999999999999999": 0,
        "1e-99999999999999999999": 0,
        "1e99999999999999999999": None,
        "0" * 500 + "1": 1,
    }
    assert (
        dict(
            collect_tuples(
                make_string_df(spark, expected).select("text", parse_whole("text"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("parse", [parse_whole, parse_real])
def test_invalid_numbers_parse_to_null(spark, parse):
    invalid_values = [
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NA",
        "NaN",
        "Inf",
        "3,5",
        "0x1F",
        "1d",
        "1f",
        "1_0",
        "1 2",
        "٣",
        "\u00a03",
        "1e999",
    ]
    assert set(
        collect_tuples(
            make_string_df(
                spark, [*invalid_values, "9" * 50_000 + "x", "3\x00", "3\u2028", None]
            ).select(parse("text"))
        )
    ) == {(None,)}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.from_regex(DECIMAL_PATTERN, fullmatch=True), min_size=20, max_size=60)
)
def test_parsed_numbers_match_exact_decimal_arithmetic(spark, numbers):
    for text, parsed_int, parsed_float in (
        make_string_df(spark, numbers)
        .select("text", parse_whole("text"), parse_real("text"))
        .collect()
    ):
        expected_int = int(Decimal(text.strip()))
        assert parsed_int == (
            expected_int if -(2**63) <= expected_int < 2**63 else None
        )
        assert parsed_float == (float(text) if math.isfinite(float(text)) else None)


def test_release_year_is_extracted_by_position(spark):
    expected = {
        "Kiln (1995)": 1995,
        "Kiln (1995) ": None,
        "KILN [1997]": 1997,
        "Kiln 2001🎬": 2001,
        "Kiln 2002\n": 2002,
        "Kiln (1995-)": None,
        "x -12 )": -12,
        "3170": 317,
        "7": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            collect_tuples(
                make_string_df(spark, expected, "title").select("title", release_year())
            )
        )
        == expected
    )


def test_split_fields_pads_missing_and_drops_extra_fields(spark):
    lines_df = make_string_df(spark, ["a::b", "a:::b::c::d", ""], "raw_line")
    assert collect_tuples(split_fields(lines_df, "xyz").drop("raw_line")) == [
        ("a", "b", ""),
        ("a", ":b", "c"),
        ("", "", ""),
    ]


def test_split_fields_treats_delimiter_as_literal(spark):
    assert collect_tuples(
        split_fields(make_string_df(spark, ["a|.b"], "raw_line"), "xy", "|.").drop(
            "raw_line"
        )
    ) == [("a", "b")]


def test_parse_ratings_casts_fields_and_flags_malformed_lines(spark):
    lines_df = make_string_df(
        spark, ["1::2::4.5::9", "1::2::-7", '"1::2::3::4"', ""], "raw_line"
    )
    assert collect_tuples(parse_ratings(lines_df).drop("raw_line")) == [
        (1, 2, 4.5, 9, True),
        (1, 2, -7.0, None, True),
        (None, 2, 3.0, None, False),
        (None, None, None, None, False),
    ]


def test_parse_movies_preserves_quotes_colons_and_whitespace(spark):
    lines_df = make_string_df(
        spark,
        ['1::"Great" Cats, The (1998)::A', "3::Tide 2: X (1997)::", "x:: a \\:: b "],
        "raw_line",
    )
    assert collect_tuples(parse_movies(lines_df).drop("raw_line")) == [
        (1, '"Great" Cats, The (1998)', "A", 1998, True),
        (3, "Tide 2: X (1997)", "", 1997, True),
        (None, " a \\", " b ", None, False),
    ]


def test_counts_regex_and_literal_pattern_matches(spark):
    title_df = make_string_df(spark, ["Kiln (1993) banana"])
    for pattern, expected in {
        "Kiln (1993)": (0, 1),
        "ana": (1, 1),
        r"\d": (4, 0),
        "kiln": (0, 0),
    }.items():
        assert collect_tuples(
            title_df.selectExpr(
                count_matches("text", pattern), count_occurrences("text", pattern)
            )
        ) == [expected]


def test_counts_title_patterns_across_multiple_batches(spark):
    titles_df = literal_table(
        spark, [("a" * 50, 2), (None, 7)], "title STRING, n BIGINT"
    )
    counts_df = count_title_patterns(
        titles_df,
        make_string_df(spark, ["a" * n for n in range(1, 60)], "pattern_text"),
    )
    assert sorted(collect_tuples(counts_df)) == [
        ("a" * n, 2 * (50 // n), 2 * (50 // n)) for n in range(1, 60)
    ]


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "a\\b\\u0041\\%",
        "${spark.master}",
        "🎬\n",
        2**40,
        -3,
        0.1,
        -1e-300,
        5e-324,
        math.inf,
        None,
    ]
    assert collect_tuples(
        spark.range(1).selectExpr(*map(literal, values), double(5))
    ) == [(*values, 5.0)]


def test_timestamps_are_floored_to_utc_days(spark):
    timestamps = [
        -(2**63),
        -SECONDS_PER_DAY - 1,
        -1,
        0,
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        253_402_300_799,
        253_402_300_800,
        2**63 - 1,
    ]
    df = literal_table(spark, [(ts,) for ts in timestamps], "t BIGINT")
    days, dates = zip(
        *df.select(
            period_index("t", SECONDS_PER_DAY), utc_date("t").cast("string")
        ).collect()
    )
    assert list(days) == [ts // SECONDS_PER_DAY for ts in timestamps]
    assert dates == (
        None,
        None,
        None,
        "1970-01-01",
        "1970-01-01",
        "1970-01-02",
        "9999-12-31",
        None,
        None,
    )
