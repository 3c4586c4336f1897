"""Edge-case tests for column functions."""

from datetime import date

import pytest

from rosterfold.functions import dates, text
from rosterfold.functions.hashing import content_hash
from rosterfold.functions.portfolio import classify_keywords
from rosterfold.functions.ranking import greatest_first
from tests.support import evaluate_column_function, table, collect_tuples, utc

CASES = {
    text.to_int64: {
        " +12 ": 12,
        "-0": 0,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(
            [str(2**63), "12.0", "1e3", "500+", "\t1", "1\n", "٧", "", None]
        ),
    },
    text.clean_name: {
        " Ada \t\n Vale\xa0": "Ada Vale",
        "Ada\xa0\xa0Vale": "Ada\xa0\xa0Vale",
        "ADA\x0bvale": "ADA\x0bvale",
        "  ": "",
        None: None,
    },
    text.has_extra_whitespace: {
        "A  B": True,
        "A \tB": True,
        " A B": False,
        "A\xa0 B": False,
    },
    text.profile_slug: {
        " https://x.example/in/Ada-1?ref=/in/b ": "ada-1",
        "x/in/ada#top": "ada",
        "x/in/ada/in/b": "ada",
        **dict.fromkeys(["x/in/", "x/in//in/b", "x/IN/ada", "n/a", None]),
    },
    text.text_pattern: {"Mar 2021": "A 9999", "Zoë-9 😀": "A-9 😀", "٧": "٧"},
    dates.parse_month: {
        **dict.fromkeys(["Mar 2021", " march 2021 ", "MAR 2021"], date(2021, 3, 1)),
        **dict.fromkeys(
            ["2021", "Sept 2021", "Mar  2021", "Mar 21", "Mar 0000", "Present", None]
        ),
    },
    dates.parse_issue_month: {
        **dict.fromkeys(
            ["Issued may 2020", "Issued May 2020 Expires Jun 2024"], date(2020, 5, 1)
        ),
        **dict.fromkeys(
            ["issued May 2020", " Issued May 2020", "Issued May 20201", None]
        ),
    },
    dates.parse_year: {
        " 2018 ": date(2018, 1, 1),
        "1000-12": date(1000, 12, 1),
        **dict.fromkeys(
            ["0999", "2018-6", "2018-13", "2018-06-01", "2018.0", "", None]
        ),
    },
    dates.parse_instant: {
        "2025-03-09": utc(2025, 3, 9),
        "2025-03-09T02:30:00Z": utc(2025, 3, 9, 2, 30),
        "2025-03-09T00:30:00+02:00": utc(2025, 3, 8, 22, 30),
        **dict.fromkeys(["2025-02-30", "2025-03-09T24:00:00Z"]),
        **dict.fromkeys(["2025-03-09T02:30:00", " 2025-03-09"]),
    },
    classify_keywords: {
        "Recruiter": "Design",
        "Business Developer": "Software Engineering",
        "Head of HR": "Executive",
        "HR Manager": "Human Resources",
        "FP&A": "Finance",
        "": "Other",
        None: "Other",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    inputs = list(CASES[function])
    assert (
        dict(zip(inputs, evaluate_column_function(spark, function, inputs)))
        == CASES[function]
    )


def test_timestamps_convert_to_utc_strings_and_dates(spark):
    timestamps = [
        utc(2020, 1, 31, 1, 0, 0, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
        None,
    ]
    expected_strings = ["2020-01-31 01:00:00+00", "1969-12-31 23:59:59+00", None]
    expected_dates = [date(2020, 1, 31), date(1969, 12, 31), None]
    assert (
        evaluate_column_function(spark, dates.utc_text, timestamps, "timestamp")
        == expected_strings
    )
    assert (
        evaluate_column_function(spark, dates.utc_date, timestamps, "timestamp")
        == expected_dates
    )


def test_custom_keyword_rules_match_literally(spark):
    rules = {"C": ["c++"], "Net": [".net"], "Unused": []}
    actual = evaluate_column_function(
        spark, lambda c: classify_keywords(c, rules, "?"), ["C++ .NET", "planet"]
    )
    assert actual == ["C", "?"]


def test_ranks_do_not_overflow(spark):
    ranks = evaluate_column_function(
        spark, greatest_first, [2**63 - 1, 0, -(2**63), None], "bigint"
    )
    assert ranks == sorted(ranks)


def test_content_hash_avoids_concatenation_collisions(spark):
    records = [
        {},
        {"about": ""},
        {"headline": ""},
        {"about": "null"},
        {"connections": 0},
        {"connections": 1, "followers": 23},
        {"connections": 12, "followers": 3},
        {"headline": 'a","about":"b'},
        {"headline": "a", "about": "b"},
    ]
    duplicated_df = table(spark, "people_snapshots", *records, *records)
    hashes = collect_tuples(
        duplicated_df.select(
            content_hash(["headline", "about", "connections", "followers"])
        )
    )
    assert len(set(hashes)) == len(records)
