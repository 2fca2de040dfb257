"""Tests for column expressions against literal values and Python reference implementations."""

import re
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from loadbay.functions import dates, names, pages, reports, text
from loadbay.operators.frames import create_local_df


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of `expected` to its value."""

    def assert_column_values(column_fn, expected: dict) -> None:
        input_df = create_local_df(
            spark, [(value,) for value in expected], "value string"
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_column_values


def test_dates_are_parsed_leniently(check):
    normalized = {
        "1/2/2014 3:4:5": "01/02/2014 03:04:05",
        "01/02/2014 03:04": "01/02/2014 03:04:00",
        "01/02/2014 10:xx": "01/02/2014 10:00:00",
        "01/02/2014 3:04 PM": "01/02/2014 03:04:00",
        "01/02/2014 1234567890": "01/02/2014 00:00:00",
        "13/45/2014": "02/14/2015 00:00:00",
        " 02/29/2015 25:61:61": "03/02/2015 02:02:01",
        "02/29/1900": "03/01/1900 00:00:00",
        "02/29/2000": "02/29/2000 00:00:00",
        "6/30/25": "06/30/0025 00:00:00",
    }
    unparseable = [
        None,
        "",
        "  ",
        "junk",
        "3 days",
        "1/1/0",
        "13/1/0",
        "01/01/20245",
        "12/32/9999",
    ]
    check(dates.repaired_date, normalized | dict.fromkeys(unparseable))
    check(dates.repaired_date, {value: value for value in normalized.values()})


def _reference_parse_date(value: str) -> datetime | None:
    number_pattern = r"[ \t]*([0-9]{1,9})(?![0-9])"
    match = re.match(
        "{0}/{0}/{0}(?: {0}(?::{0}(?::{0})?)?)?".format(number_pattern), value
    )
    if not match:
        return None
    month, day, year, hour, minute, second = map(int, match.groups("0"))
    if not 1 <= year <= 9999:
        return None
    # Factor out 400-year Gregorian cycles to keep the month start within datetime's range.
    cycles, months = divmod(12 * (year - 1) + month - 1, 12 * 400)
    start = datetime(months // 12 + 1, months % 12 + 1, 1)
    try:
        return start + timedelta(
            146_097 * cycles + day - 1, 3600 * hour + 60 * minute + second
        )
    except OverflowError:
        return None


def test_date_functions_match_python_reference_on_random_inputs(check):
    rng = Random(7)
    numbers = [
        "0",
        "1",
        "01",
        "02",
        "12",
        "13",
        "23",
        "24",
        "29",
        "31",
        "59",
        "60",
        " 7",
        "9" * 9,
    ]
    years = [
        "0",
        "1",
        "0001",
        "25",
        "1582",
        "1900",
        "2000",
        "2024",
        "9999",
        "02024",
        "10000",
    ]

    def generate_date() -> str:
        month, day, hour, minute, second = rng.choices(numbers, k=5)
        parts = [
            f"{month}/{day}/{rng.choice(years)}",
            f" {hour}",
            f":{minute}",
            f":{second}",
        ]
        return "".join(parts[: rng.randint(1, 4)]) + rng.choice(
            ["", "", "\r", "0", " x"]
        )

    parsed = {
        value: _reference_parse_date(value)
        for value in (generate_date() for _ in range(5000))
    }
    valid = {value: ts for value, ts in parsed.items() if ts}
    normalized = {
        value: f"{ts:%m/%d}/{ts.year:04} {ts:%H:%M:%S}" for value, ts in valid.items()
    }
    check(dates.is_readable_date, {value: value in valid for value in parsed})
    check(dates.repaired_date, {value: normalized.get(value) for value in parsed})
    check(dates.readable_timestamp, valid | {"": None})


def test_supports_custom_date_patterns(check):
    def normalize_date(value):
        return dates.repaired_date(
            value, ["dd.MM.yyyy HH", "yyyyMMdd"], "yyyy-MM-dd $HH"
        )

    expected = {
        "31.4.2020 7": "2020-05-01 $07",
        "20201301": "2021-01-01 $00",
        "1/2/2020": None,
    }
    check(normalize_date, expected)


@pytest.mark.parametrize("patterns", [[], ["MM/dd"], ["MM/dd/yy"], ["yyyy MM dd dd"]])
def test_rejects_invalid_date_patterns(spark, patterns):
    with pytest.raises(ValueError, match="pattern"):
        dates.repaired_date(F.col("value"), patterns)


def test_extracts_table_name_from_file_name(check):
    expected = {
        "A_B_20240222_20240225_004318.EXT": "A_B",
        "T_202401_20240222_20240225_004318.EXT": "T_202401",
        "T_202402_202402_004318.EXT.tmp": "T",
        "FOO.EXT": "FOO.EXT",
    }
    check(names.table_of, expected)


def test_parses_timestamps_only_from_valid_file_names(check):
    expected = {
        "T_20240222_20240225_004318.EXT": (
            date(2024, 2, 22),
            datetime(2024, 2, 25, 0, 43, 18),
        ),
        "T_20240230_20241301_240000.EXT": (date(2024, 3, 1), datetime(2025, 1, 2)),
        "T_00000101_20240225_004318.EXT": None,
        "T_20240222_99991231_240000.EXT": None,
        "T_202402_20240225_004318.EXT": None,
        "T_20240222_20240225_004318.ext": None,
        "T_20240222_20240225_004318.EXT\n": None,
    }
    check(names.name_times, expected)


def test_empty_fields_count_as_fields_but_not_as_tokens(check):
    check(text.field_count, {"": 0, " ": 1, "\t": 2, 'a\t\t"b\tc"\r': 4})
    check(
        lambda line: text.token_count(line, "\t"), {"": 0, "\t": 0, "\ta\t\t \t\r": 3}
    )
    check(lambda line: text.token_count(line, "|]^"), {"a|b]]c^": 3, "a\tb": 1})


def test_strips_one_trailing_carriage_return(check):
    check(text.bare, {"a\r": "a", "a\r\r": "a\r", "\ra ": "\ra ", "é\r": "é"})


def test_comma_list_drops_empty_items_and_preserves_whitespace(check):
    check(text.comma_list, {"A,,B, C": ["A", "B", " C"], "": []})


def test_report_totals_require_exactly_one_valid_total_line(check):
    total_line = "Total  -  2  90  007\t5  0  2  0\n"
    expected = {
        f"Header\n{total_line}Totals follow\n": (7, 5),
        total_line * 2: None,
        total_line[:-4]: None,
        " " + total_line: None,
        total_line.replace("5", "-5"): None,
        None: None,
    }
    check(reports.report_totals, expected)


def test_extracts_text_lines_from_html(check):
    expected = {
        "<title>gone</title><BODY x='1'> a<b>b</b> <br>\n\t<P>c": [" ab ", "c"],
        "<i>a<!-- <p> -->b<style>p{}</style>c<!-- open": ["abc<!-- open"],
        "&amp;lt; &lt;p&gt; 1 < 2 &euro;\r&nbsp;": ["&lt; <p> 1 < 2 &euro;", "\xa0"],
        "<bread>a<pre class=x>b<br <a": ["a", "b<br <a"],
        "<a " * 200_000: ["<a " * 200_000],
        "": [],
        None: None,
    }
    check(pages.text_lines, expected)


def test_root_cause_is_last_exception_in_log(check):
    expected = {
        "a.FirstException: x\n\tat a.B\nCaused by: a.B$LastError<br>done": "a.B$LastError",
        "a.Split<b>Exce</b>ption": "a.SplitException",
        " a.IndentedError\nan Error\nErrors: 1": None,
    }
    check(pages.root_cause, expected)
