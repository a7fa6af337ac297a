"""Tests for reports, using time series with hand-computed expected results."""

import math

from tests.support import assert_rows_equal, create_df
from yearbook.operators import anomalies, panel
from yearbook.schemas import DIM_COUNTRY, FACT


def create_facts_df(spark, **series):
    rows = [
        (0, code, year, "GDP", float(value), None)
        for code, values in series.items()
        for year, value in enumerate(values, 2000)
    ]
    return create_df(spark, FACT, rows)


def test_valid_value_between_two_unit_errors_is_not_flagged(spark):
    facts = create_facts_df(
        spark, AA=[5, 5, 5000, 5, 5000, 5, 5], BB=[5, 5, 5000, 5000], CC=[8, 8e-6, 9]
    )
    unit_errors = anomalies.find_unit_errors(facts).select(
        "country_key", "time_key", "likely_value"
    )
    assert_rows_equal(
        unit_errors, [("AA", 2002, 5.0), ("AA", 2004, 5.0), ("CC", 2001, 8.0)]
    )


def test_detects_short_and_constant_duplicate_series(spark):
    facts = create_facts_df(
        spark, AA=[7, 7], BB=[7, 7], CC=[7], DD=[1, 2, 1], EE=[1, 2, 1]
    )
    expected = [("GDP", "BB", "GDP", "AA", 2, 1), ("GDP", "EE", "GDP", "DD", 3, 2)]
    assert_rows_equal(anomalies.find_duplicate_series(facts), expected)


def test_inequality_within_and_between_regions(spark):
    regions = {"AA": "North", "BB": "North", "CC": "South", "DD": None}
    countries = create_df(
        spark,
        DIM_COUNTRY,
        [(code, "", region, None) for code, region in regions.items()],
    )
    facts = create_facts_df(
        spark, AA=[1, 1e308, 5], BB=[3, 1e308, -5], CC=[8, 1e308], DD=[100]
    )
    theil = (0.25 * math.log(0.25) + 0.75 * math.log(0.75) + 2 * math.log(2)) / 3
    expected = [(2000, 3, 28 / 72, theil, math.log(2) / 3), (2001, 3, 0.0, 0.0, 0.0)]
    actual = panel.compute_inequality(facts, countries).drop("indicator_key")
    assert_rows_equal(actual, [*expected, (2002, 1, 0.0, 0.0, 0.0)])
