from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform
from pyspark.sql.types import StringType

from reviewlake.functions import dates, geo, hours, lists, numbers, text
from reviewlake.session import overridden, create_local_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that an expression maps each input to its expected value, with ANSI on and off."""

    def assert_outputs(expression, expected: dict) -> None:
        inputs = create_local_dataframe(
            spark, [(value,) for value in expected], "value string"
        )
        assert (
            dict(inputs.select("value", expression(col("value"))).collect()) == expected
        )

    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_item_at_preserves_spaces_and_returns_null_out_of_range(check):
    check(
        lambda c: lists.item_at(c, 1),
        {"A, B": " B", "A,,C,D": "", "A": None, None: None},
    )


def test_count_pieces_includes_empty_and_invalid_items(check):
    check(lists.count_pieces, {"a,b": 2, ",,": 3, "junk": 1, "": 0, None: 0})


def test_items_are_trimmed_of_spaces_only(check):
    check(
        lists.distinct_items,
        {"A,, B,A ": ["A", "B"], "\tA": ["\tA"], "": [], None: None},
    )
    check(
        lambda c: lists.has_item(c, "B"),
        {"A, B": True, "b": False, "AB": False, None: False},
    )


def test_leading_day_returns_null_for_invalid_dates(check):
    invalid = [
        "2019-02-29",
        "0000-01-01",
        "2019-1-05 ",
        " 2019-01-05",
        "2019",
        "",
        None,
    ]
    valid = {
        "2020-03-01 10:00:00, 2019-01-02": date(2020, 3, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    check(dates.leading_day, valid | dict.fromkeys(invalid))


def test_exact_time_returns_null_for_malformed_timestamps(check):
    invalid = [
        "2019-01-05",
        "2019-01-05 24:00:00",
        "2019-01-05 10:00:60",
        "2019-01-05 10:00:00\n",
    ]
    in_dst_gap = {"2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30)}
    check(dates.exact_time, in_dst_gap | dict.fromkeys(invalid))


def test_wall_clock_seconds_ignores_time_zone(check):
    expected = {"1969-12-31 23:59:59": -1, "2100-01-01 00:00:00": 4102444800}
    check(lambda c: dates.wall_clock_seconds(dates.exact_time(c)), expected)


def test_number_parsers_return_null_for_invalid_formats(check):
    invalid = dict.fromkeys(["NaN", "1,204", " 4", "4\n", "1e3", "4.", "٣", "", None])
    check(numbers.decimal_number, {"4.5": 4.5, "-007": -7.0} | invalid)
    check(
        numbers.whole_number,
        {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "-1": None} | invalid,
    )


def test_only_ratings_above_three_are_positive(check):
    expected = {"3": False, "3.5": True, "10": True, "NaN": False, None: None}
    check(lambda c: numbers.is_positive(c.cast("double")), expected)


def test_is_nan_detects_nan_strings(check):
    expected = {
        "NaN": True,
        " nAn ": True,
        "Nancy": False,
        "1.5": False,
        "": False,
        None: False,
    }
    check(lambda c: numbers.is_nan(c, StringType()), expected)


def test_words_are_tokenized_on_non_letters(check):
    check(
        text.words,
        {"Wasn't GROß4you": ["wasn", "t", "groß", "you"], "42 👍": [], None: []},
    )


def test_parse_opening_periods_skips_only_malformed_entries(check):
    expected = {
        "{'Monday': None, 'Friday': '9:0-22:30', 'Sunday': 'closed'}": [
            ("Friday", 540, 1350)
        ],
        '{"Monday":"18:00-02:00", "Friday": "9:0-26:0"}': [("Monday", 1080, 1560)],
        "{'Sunday': '0:0-0:0'}": [("Sunday", 0, 1440)],
        "{}": [],
        None: None,
    }

    def parse_intervals(column):
        periods = hours.parse_opening_periods(column)
        return transform(periods, lambda period: period.dropFields("hours", "weekday"))

    check(parse_intervals, expected)


def test_sunday_overnight_hours_wrap_to_monday(check):
    def is_open(timestamp):
        periods = hours.parse_opening_periods(lit("{'Sunday': '22:0-2:0'}"))
        return hours.is_open_at(
            periods, dates.minute_of_week(dates.exact_time(timestamp))
        )

    sunday, monday = "2020-03-01", "2020-03-02"
    check(is_open, {f"{sunday} 21:59:59": False, f"{sunday} 22:00:00": True})
    check(is_open, {f"{monday} 01:59:59": True, f"{monday} 02:00:00": False})


def test_distance_handles_antimeridian_crossing(check):
    def metres_from_antimeridian(longitude):
        origin, destination = (
            struct(lit(0.0).alias("latitude"), lon.alias("longitude"))
            for lon in (lit(180.0), geo.longitude(longitude))
        )
        return F.round(geo.distance_m(origin, destination))

    check(
        metres_from_antimeridian,
        {"179": 111_195, "-179": 111_195, "180": 0, "0": 20_015_087},
    )
