"""Tests for scalar expressions, especially edge cases where they differ from Spark built-ins."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from chalkline.functions import calendar, numeric, scores, text
from chalkline.functions.numeric import NULL_DOUBLE
from chalkline.functions.sql import first_matching_label, literal, is_in, quoted, recode


@pytest.fixture
def evaluate(spark):
    return lambda expressions: list(
        spark.range(1, numPartitions=1).selectExpr(*expressions).head()
    )


def test_literals_round_trip(evaluate):
    strings = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "'); --",
        "line\nbreak",
        "é",
        "",
    ]
    values = [
        *strings,
        None,
        True,
        -(2**40),
        0.1,
        1e-300,
        [1, 2],
        datetime(2025, 2, 1, 3, 4, 5, 6),
    ]
    assert evaluate(map(literal, values)) == values


def test_literal_rejects_unsupported_type():
    with pytest.raises(TypeError):
        literal({"a": 1})


def test_quoted_identifiers_support_dots_spaces_and_backticks(spark):
    names = ["Ch. 5", "odd`name"]
    df = spark.range(1).selectExpr("1", "2").toDF(*names)
    assert df.selectExpr(*map(quoted, names)).columns == names


def test_lookups_fall_back_when_nothing_matches(evaluate):
    expressions = [
        is_in("1", []),
        recode("'b'", {"a": 1}, otherwise="0"),
        recode("'b'", {}),
        first_matching_label(
            {"unknown": "CAST(NULL AS BOOLEAN)", "first": "true", "second": "true"}
        ),
    ]
    assert evaluate(expressions) == [False, 0, None, "first"]


def test_only_plain_decimals_parse_as_points(evaluate):
    valid_cells = {"3": 3, "03.50": 3.5, "-1": -1, "-0": 0}
    invalid_cells = [
        "",
        " 3",
        "3\n",
        "3,5",
        ".5",
        "5.",
        "+1",
        "1e1",
        "4d",
        "NaN",
        "Infinity",
        "NA",
        "٣",
    ]
    actual = evaluate(
        scores.typed_number(literal(cell)) for cell in [*valid_cells, *invalid_cells]
    )
    assert actual == [*valid_cells.values(), *[None] * len(invalid_cells)]
    assert str(actual[3]) == "0.0"


def test_cap_score_has_no_lower_bound_and_preserves_nulls(evaluate):
    capped = [scores.cap_score(score, 1.0) for score in ("1.2D", "-0.5D", NULL_DOUBLE)]
    assert evaluate([*capped, scores.cap_score("1.2D", None)]) == [1, -0.5, None, 1.2]


def test_strict_mean_propagates_nulls_and_skipping_mean_ignores_them(evaluate):
    no_nulls = {"1D": 3, "0D": 1}
    some_nulls = {"1D": 3, NULL_DOUBLE: 1}
    all_nulls = {NULL_DOUBLE: 1}
    cases = [no_nulls, some_nulls, all_nulls, {}]
    assert evaluate(map(scores.strict_mean, cases)) == [0.75, None, None, None]
    assert evaluate(map(scores.skipping_mean, cases)) == [0.75, 1, None, None]


def test_comparisons_tolerate_floating_point_error(evaluate):
    mean = "(0.1D + 0.1D + 0.1D) / 3"
    checks = [
        f"0.1D < {mean}",
        numeric.is_below("0.1D", mean),
        numeric.near("0.1D", mean),
    ]
    assert evaluate(checks) == [True, False, True]


def test_midpoint_change_is_symmetric_unlike_relative_change(evaluate):
    pairs = [("4D", "6D"), ("6D", "4D"), ("0D", "0D")]
    assert evaluate(numeric.relative_change(*pair) for pair in pairs) == [
        1 / 2,
        -1 / 3,
        None,
    ]
    assert evaluate(numeric.midpoint_change(*pair) for pair in pairs) == [
        2 / 5,
        -2 / 5,
        None,
    ]


def test_names_split_at_the_first_space(evaluate):
    names = [literal(name) for name in ("Ada One", "Mia van Berg", "Solo", "Trailing ")]
    assert evaluate(map(text.first_name, names)) == ["Ada", "Mia", "Solo", "Trailing"]
    assert evaluate(map(text.last_name, names)) == ["One", "van Berg", None, ""]
    assert evaluate(map(text.has_two_parts, names)) == [True, False, False, True]


def test_normalize_name_ignores_case_whitespace_and_unicode_form(evaluate):
    raw_names = [
        "ZOË  Ash ",
        "Zoe\N{COMBINING DIAERESIS}\N{NO-BREAK SPACE}Ash",
        " ｚoë ash",
    ]
    assert (
        evaluate(text.normalize_name(literal(name)) for name in raw_names)
        == ["zoë ash"] * 3
    )


def test_calendar(evaluate):
    sunday_night = literal(datetime(2021, 12, 26, 23, 59, 59))
    functions = (calendar.month_number, calendar.week_start, calendar.minute_of_day)
    assert evaluate(func(sunday_night) for func in functions) == [
        0,
        date(2021, 12, 20),
        1439,
    ]
