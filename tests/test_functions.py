import csv
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.functions import days, text
from holdlake.schema import INTEGER, TEXT, struct_of
from holdlake.sources.frames import create_local_df
from tests.support import settings


def evaluate_expression(spark, dtype, values, expression) -> dict:
    df = create_local_df(
        spark, [(value,) for value in values], struct_of(x=dtype)
    ).repartition(2)
    return dict(df.select("x", expression).collect())


def parse_date_key(date_key):
    try:
        return (
            datetime.strptime(str(date_key), "%Y%m%d").date()
            if len(str(date_key)) == 8
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_day_to_date_matches_python_date_parsing(spark, ansi):
    years = [999, 1000, 1582, 1900, 2000, 2018, 2020, 2100, 9999, 10000, -2018]
    date_keys = [
        y * 10000 + m * 100 + d for y in years for m in range(14) for d in range(33)
    ]
    date_keys += [None, 0, 2**63 - 1, -(2**63)]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate_expression(spark, INTEGER, date_keys, days.day_to_date("x"))
    assert actual == {date_key: parse_date_key(date_key) for date_key in date_keys}


def test_time_to_date_requires_valid_date_and_time(spark):
    expected = {
        20180228235959: date(2018, 2, 28),
        20180228000000: date(2018, 2, 28),
        20180229120000: None,
        20180228240000: None,
        20180228236000: None,
        20180228235960: None,
        20180228: None,
        -20180228120000: None,
        None: None,
    }
    assert (
        evaluate_expression(spark, INTEGER, expected, days.time_to_date("x"))
        == expected
    )


@given(st.dates(date(1001, 1, 1), date(9998, 1, 1)), st.integers(-365, 365))
def test_shift_day_matches_date_arithmetic(start_date, offset_days):
    shifted = days.shift_day(int(f"{start_date:%Y%m%d}"), offset_days)
    assert (days.parse_day(shifted) - start_date).days == offset_days


@pytest.mark.parametrize("day", [0, 180101, 9990101, 20170229, 99999999, 10**30])
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(InvalidArgumentError):
        days.parse_day(day)


def test_reversed_date_range_is_empty(spark):
    assert (
        spark.range(1).select(days.DayRange(20180102, 20180101).dates()).first()[0]
        == []
    )


def test_format_day_inserts_dashes_by_position(spark):
    expected = {
        20180230: "2018-02-30",
        180105: "1801-05-",
        12345: "12345",
        0: "0",
        None: None,
    }
    assert (
        evaluate_expression(spark, INTEGER, expected, days.format_day("x")) == expected
    )


def test_normalize_day_key_keeps_only_ascii_digits(spark):
    expected = {
        "2016-01-01": 20160101,
        " 2017/06/12 ": 20170612,
        "201601": None,
        None: None,
    }
    expected["\uff120160101"] = None
    assert (
        evaluate_expression(spark, TEXT, expected, days.normalize_day_key("x"))
        == expected
    )


def test_parse_integer_accepts_only_digits_sign_and_spaces(spark):
    valid = {"7": 7, " +7 ": 7, "-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
    invalid = dict.fromkeys(
        ["", " ", "+", "1.0", "1e3", "7\t", "7\u0085", "\uff11", str(2**63), "7L"]
    )
    assert (
        evaluate_expression(
            spark, TEXT, valid | invalid, text.parse_integer(F.col("x"))
        )
        == valid | invalid
    )


def test_batch_date_is_parsed_from_basename(spark):
    expected = {
        "Holds_activity_for_20190229.lst": 20190229,
        "/in/20200101/Holds_activity_for_20190206_b.lst": 20190206,
        "Holds_activity_for_2019045.lst": None,
        "Holds_activity_for_+2019045.lst": None,
    }
    assert evaluate_expression(spark, TEXT, expected, text.batch_date("x")) == expected


def test_branch_join_key_truncates_by_code_point_without_padding(spark):
    expected = {"\U0001f3b2ABCDEFG": "\U0001f3b2ABCDE", "AB ": "AB ", None: ""}
    assert (
        evaluate_expression(spark, TEXT, expected, text.branch_join_key("x"))
        == expected
    )


def test_csv_line_round_trips_through_csv_reader(spark):
    values = ['7" DISC, MONO', " padded ", "back\\slash", "", '"', "\u4e2d\u6587"]
    lines = evaluate_expression(
        spark, TEXT, [*values, None], text.csv_line([F.col("x"), F.lit(1)])
    )
    assert [next(csv.reader([lines[value]])) for value in values] == [
        [v, "1"] for v in values
    ]
    assert (lines[None], lines[""]) == (",1", '"",1')
