import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from yearbook.functions import dates, numbers, text


def assert_column_function(spark, function, input_type, cases):
    input_df = create_df(spark, f"given {input_type}", [(value,) for value in cases])
    assert_rows_equal(
        input_df.select("given", function(F.col("given"))), list(cases.items())
    )


@pytest.fixture(params=["true", "false"])
def either_cast_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("either_cast_mode")
def test_parse_year(spark):
    valid = {
        "2020": 2020,
        " 2020\t": 2020,
        "+7": 7,
        "2020.5": 2020,
        "2020.": 2020,
        ".5": 0,
    }
    valid |= {"-15.9": -15, "\n1999.99 ": 1999, "2147483647.9": 2**31 - 1, ".": 0}
    invalid = [
        "2020Q1",
        "",
        "..",
        "-",
        "2e3",
        "2.5e3",
        "99999999999",
        "20 20",
        "1.2.3",
        None,
    ]
    assert_column_function(
        spark, numbers.parse_year, "string", valid | dict.fromkeys(invalid)
    )


@pytest.mark.usefixtures("either_cast_mode")
def test_parse_figure(spark):
    valid = {"0": 0.0, "-4": -4.0, " 1.5E+3\n": 1500.0, "+.5": 0.5, "5.": 5.0}
    valid |= {"NaN": math.nan, "Infinity": math.inf, " -Infinity ": -math.inf}
    invalid = [
        "",
        "..",
        "1,204.5",
        "1 204",
        "n/a",
        "5d",
        "5F ",
        "0x1p3",
        "1e",
        "٣",
        None,
    ]
    assert_column_function(
        spark, numbers.parse_figure, "string", valid | dict.fromkeys(invalid)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=50))
def test_parse_figure_round_trips_doubles(spark, values):
    input_df = create_df(
        spark, "text string, figure double", [(repr(value), value) for value in values]
    )
    assert input_df.filter(
        ~numbers.parse_figure(F.col("text")).eqNullSafe(F.col("figure"))
    ).isEmpty()


def test_decade_truncates_toward_zero(spark):
    assert_column_function(
        spark, dates.decade, "int", {1995: 1990, 2000: 2000, 9: 0, -15: -10, None: None}
    )


def test_last_era_is_open_ended(spark):
    eras = {
        1989: "Pre-1990",
        1990: "1990s",
        1999: "1990s",
        2000: "2000s",
        2019: "2010s",
    }
    assert_column_function(
        spark, dates.era, "int", eras | {2020: "2020s", 2031: "2020s", None: None}
    )


def test_day_folder_is_zero_padded(spark):
    assert_column_function(
        spark, dates.day_folder, "date", {date(2025, 1, 8): "year=2025/month=01/day=08"}
    )


def test_folder_day_parses_only_valid_zero_padded_dates(spark):
    days = {"2024/02/29": date(2024, 2, 29), "2023/02/29": None, "2024/13/01": None}
    days |= {"2024/2/09": None, "0000/01/01": None}
    path = "raw/year={}/month={}/day={}/data.json".format
    assert_column_function(
        spark,
        dates.folder_day,
        "string",
        {path(*k.split("/")): day for k, day in days.items()},
    )


def test_as_day_rejects_invalid_date():
    assert dates.as_day("2024/03/30") == dates.as_day("2024-03-30") == date(2024, 3, 30)
    with pytest.raises(ValueError):
        dates.as_day("2024/13/01")


def test_trims_only_excess_trailing_spaces(spark):
    cases = {
        "AB    ": "AB ",
        "ABCD ": "ABCD ",
        "ABC\t": "ABC\t",
        "😀😀😀 ": "😀😀😀",
        None: None,
    }
    assert_column_function(
        spark, lambda value: text.trim_excess_spaces(value, 3), "string", cases
    )


def test_exceeds_length_counts_code_points(spark):
    cases = {"😀😀😀": False, " ABC": True, "ABC  ": False, None: False}
    assert_column_function(
        spark, lambda value: text.exceeds_length(value, 3), "string", cases
    )
