import re
from datetime import datetime

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from starloom.functions.keys import surrogate_key
from starloom.functions.numbers import decimal_number, whole_number
from starloom.functions.text import comparable, title_case
from starloom.functions.times import calendar_attributes, parse_time, try_parse_time
from tests.support import (
    evaluate_column_function,
    create_dataframe,
    collect_sorted_rows,
)

# All malformed and edge-case strings below are synthetic test data.


def check(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_surrogate_keys_are_uuid_formatted_and_distinct_for_similar_inputs(spark):
    values = [None, "", "a", "ab", "b", "|", "1|a", "-1", "a|1"]
    natural_keys_df = create_dataframe(
        spark, "a string, b string", [(a, b) for a in values for b in values]
    )
    surrogate_keys_df = natural_keys_df.select(
        surrogate_key("one", "a", "b"), surrogate_key("other", "a", "b")
    )
    keys = [key for pair in collect_sorted_rows(surrogate_keys_df) for key in pair]
    assert len(set(keys)) == 2 * len(values) ** 2
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", key) for key in keys
    )


def test_parses_iso_timestamps_as_utc(spark):
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        # This hour doesn't exist in the session time zone (DST gap).
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.123456789Z": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "2024-01-01T01:00:00+05:30": datetime(2023, 12, 31, 19, 30),
        "2024-02-28 23:00:00.5-02:00": datetime(2024, 2, 29, 1, 0, 0, 500000),
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-1-1",
        "2023-02-29",
        " 2024-01-01",
        "2024-01-01\n",
    ]
    invalid += ["2024-01-01 24:00:00", "2024-01-01 10:00", "2024-01-01T00:00:00+25:00"]
    check(spark, try_parse_time, cases | dict.fromkeys(invalid))


def test_strict_parsing_preserves_null_and_raises_on_invalid_input(spark):
    assert evaluate_column_function(spark, parse_time, [None]) == [None]
    with pytest.raises(Exception, match="Unreadable timestamp: 2023-02-29"):
        evaluate_column_function(spark, parse_time, ["2023-02-28", "2023-02-29"])


def test_calendar_attributes(spark):
    def build_calendar_struct(text):
        return F.struct(*calendar_attributes(parse_time(text)).values())

    cases = {
        "2024-06-28": (False, 6, 2024, 2, 1),
        "2024-06-29": (True, 6, 2024, 2, 1),
        "2024-06-30 23:59:59": (True, 6, 2024, 2, 1),
        "2024-07-01": (False, 7, 2024, 3, 2),
        None: (False, None, None, None, None),
    }
    check(spark, build_calendar_struct, cases)


def test_integer_parsing_is_exact(spark):
    cases = {
        "007": 7,
        "+3": 3,
        "-2.0": -2,
        "3.": 3,
        "1.5e1": 15,
        "1500e-2": 15,
        "-.0e999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807.000000000000000000000": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        None,
        "",
        "two",
        " 2",
        "2.5",
        ".",
        "1e",
        "1e19",
        "9223372036854775808",
        "٣",
    ]
    invalid += [
        "2.00000000000000000000001",
        "0.99999999999999999999999",
        "1e-999999999",
    ]
    check(spark, whole_number, cases | dict.fromkeys(invalid))


def test_decimal_parsing_is_stricter_than_cast(spark):
    invalid = ["", "-", "NaN", "Infinity", "1d", "0x1p3", "1,5", "1.5 N"]
    check(
        spark,
        decimal_number,
        {"-1.5": -1.5, ".5": 0.5, "+2E2": 200.0} | dict.fromkeys(invalid),
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(strategies.text("aZéÉßǆяЯ3 '-.\ń中"), min_size=30, max_size=60)
)
def test_title_case_matches_python(spark, texts):
    texts = [*texts, "o'neil", "3rd AVE", "NA"]
    assert evaluate_column_function(spark, title_case, texts) == [
        text.title() for text in texts
    ]


def test_text_normalization_ignores_case_accents_and_punctuation(spark):
    cases = {" Éva-O'Neil ": "evaoneil", "ÉVA": "eva", "Иван": "иван", "--": None}
    check(spark, comparable, cases)
