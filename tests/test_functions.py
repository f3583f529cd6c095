"""Tests for the SQL expression builders. All text, addresses and numbers are synthetic."""

from __future__ import annotations

import re
import time
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    TimestampNTZType,
)

from tablewash.frames import create_local_dataframe
from tablewash.functions import contacts
from tablewash.functions.amounts import parse_amount
from tablewash.functions.draws import hash_to_unit_interval
from tablewash.functions.shares import ratio_at_least, ratio_at_most
from tablewash.functions.spelling import spelled, parse_constant, parse_date
from tablewash.functions.sql import literal
from tablewash.functions.text import matches, shape, shape_pattern
from tablewash.functions.times import seconds_between
from tests.helpers import collect_rows, settings

CAST_CASES = {
    IntegerType(): {
        "007": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        "2147483648": None,
        "+1": None,
        "1.0": None,
        "٣": None,
    },
    DoubleType(): {
        "-1.50": -1.5,
        "3": 3.0,
        "1.": None,
        ".5": None,
        "1e3": None,
        "1d": None,
        "NaN": None,
    },
    DecimalType(4, 2): {
        "12.500": Decimal("12.5"),
        "0012": Decimal(12),
        "1.005": None,
        "100": None,
        "1.": None,
    },
    BooleanType(): {
        "tRUE": True,
        "false": False,
        "yes": None,
        "1": None,
        "falſe": None,
    },
    DateType(): {
        "2024-01-15": date(2024, 1, 15),
        "01/02/2024": date(2024, 1, 2),
        "29-fEB-2024": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "1/5/2024",
                "2024",
                "01-Foo-2024",
                "2024-01-15\n",
            ]
        ),
    },
    TimestampNTZType(): {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01T10:00:00",
                "2024-02-30 10:00:00",
            ]
        ),
    },
}


def text_lists_strategy(*tokens: str) -> st.SearchStrategy[list[str]]:
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=14).map("".join), min_size=150
    )


def evaluate(spark, expression: str, texts) -> dict:
    return dict(
        collect_rows(
            create_local_dataframe(
                spark, [(text,) for text in texts], "t string"
            ).selectExpr("t", expression)
        )
    )


@pytest.mark.parametrize("data_type", CAST_CASES, ids=str)
def test_strict_cast_accepts_only_exact_formats(spark, data_type):
    expected = CAST_CASES[data_type] | {"": None, " 1": None}
    assert evaluate(spark, spelled("t", data_type), expected) == expected
    assert {text: parse_constant(text, data_type) for text in expected} == expected


def test_parse_date_supports_custom_formats(spark):
    assert evaluate(
        spark, parse_date("t", ["dd.MM.yyyy"]), ["01.02.2024", "01x02x2024"]
    ) == {
        "01.02.2024": date(2024, 2, 1),
        "01x02x2024": None,
    }
    with pytest.raises(ValueError, match="needs yyyy"):
        parse_date("t", ["MM/yyyy"])


@pytest.mark.parametrize("escaped_literals", ["true", "false"])
def test_literals_round_trip_special_characters(spark, escaped_literals):
    texts = [
        "it's",
        "\\",
        "\\' OR true --",
        "${env:HOME}",
        "a\nb\0",
        "😀",
        "",
        "/* x */",
    ]
    with settings(spark, {"spark.sql.parser.escapedStringLiterals": escaped_literals}):
        assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_ratio_comparisons_are_exact_at_threshold(spark):
    predicates = [
        ratio_at_least("7", "100", 0.07),
        ratio_at_most("29", "100", 0.29),
        ratio_at_most("30", "100", 0.29),
    ]
    assert list(spark.range(1).selectExpr(*predicates).first()) == [True, True, False]


def test_hash_to_unit_interval_uses_md5_prefix(spark):
    assert (
        spark.range(7, 8).selectExpr(hash_to_unit_interval("id")).first()[0]
        == 1409445407 / 2**32
    )


def test_durations_ignore_daylight_saving(spark):
    duration = seconds_between(
        "TIMESTAMP_NTZ'2024-03-10 01:00:00'", "TIMESTAMP_NTZ'2024-03-10 03:00:00.5'"
    )
    assert spark.range(1).selectExpr(duration).first()[0] == 7200.5


def test_parse_amount_handles_currency_formats(spark):
    expected = {
        " $1,234.50 ": Decimal("1234.5"),
        "(12.00)": -12,
        "-$3": -3,
        "($1,000)": -1000,
    }
    expected |= dict.fromkeys(
        [
            "1.234,50",
            "1e3",
            "-(5)",
            "(-5)",
            "$-5",
            "12,34",
            "1.005",
            "1000000000000",
            "",
        ]
    )
    assert evaluate(spark, parse_amount("t"), expected) == expected


def test_standardizes_emails_and_phone_numbers(spark):
    emails = {" Ann@Post.Example ": "ann@post.example"} | dict.fromkeys(
        ["a b@c.d", "@c.d", "a@@c.d", "a.b@c"]
    )
    assert evaluate(spark, contacts.standard_email("t"), emails) == emails
    phones = {"+999 (00) 123-4567": "999001234567", "999000123": None, "9" * 16: None}
    assert evaluate(spark, contacts.standard_phone("t"), phones) == phones


@given(text_lists_strategy("ab", "@", ".", "-", " ", "1", "a@b.cd"))
def test_count_emails_matches_reference_regex(spark, texts):
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
    assert evaluate(spark, contacts.count_emails("t"), texts) == {
        text: len(pattern.findall(text)) for text in texts
    }


@given(text_lists_strategy("1", "2345", "99900", " ", "-", ")", "x"))
def test_count_phones_matches_whole_digit_sequences(spark, texts):
    def count_matches(text: str) -> int:
        return sum(
            10 <= len(re.sub(r"\D", "", match)) <= 15
            for match in re.findall(r"\d(?:[ )-]{0,2}\d)*", text)
        )

    assert evaluate(spark, contacts.count_phones("t"), texts) == {
        text: count_matches(text) for text in texts
    }


def test_contact_searches_scan_entire_long_text_in_linear_time(spark):
    text = "a" * 500_000 + " " + "1" * 500_000 + " ann@post.example or 999 000 1234"
    start_time = time.perf_counter()
    assert evaluate(
        spark, f"{contacts.count_emails('t')} + {contacts.count_phones('t')}", [text]
    ) == {text: 2}
    assert time.perf_counter() - start_time < 20


def test_shape_pattern_matches_only_same_shape(spark):
    assert evaluate(spark, shape("t"), ["Qé-(012).x"]) == {"Qé-(012).x": "Aé-(999).A"}
    expected = {"zé-(987).Y": True, "zé-(98).Y": False, "zé-(987)xY": False}
    assert (
        evaluate(spark, matches("t", shape_pattern("Aé-(999).A")), expected) == expected
    )
