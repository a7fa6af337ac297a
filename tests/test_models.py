"""Tests for models and sketches: brute-force comparisons, held-out accuracy and target leakage checks."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, collect_rows, run_sql
from yearbook.models import income, risk
from yearbook.operators import cleaning
from yearbook.queries import quality
from yearbook.queries.common_sql import FINITE_FACTS, OBSERVATIONS
from yearbook.schemas import DIM_COUNTRY, FACT, RAW_OBSERVATIONS
from yearbook.sources.tables import read_table

POSITIVE_FACTS_SQL = "SELECT * FROM fact_gdp WHERE gdp_usd > 0 AND isfinite(gdp_usd)"

GROWTH_EXAMPLES_SQL = f"""
WITH {FINITE_FACTS}
SELECT indicator_key, country_key, now.time_key, now.log_growth
FROM growths now JOIN growths before USING (indicator_key, country_key)
WHERE before.time_key = now.time_key - 1
"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request) -> str:
    return request.getfixturevalue(f"{request.param}_data")


def positive_facts(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, f"{POSITIVE_FACTS_SQL} ORDER BY time_key").to_pandas()


def expected_fit_rows(facts: pd.DataFrame, log_fit: np.ndarray) -> list[tuple]:
    keys = facts.indicator_key, facts.country_key, facts.time_key
    return list(
        zip(*keys, np.exp(log_fit), facts.gdp_usd / np.exp(log_fit), strict=True)
    )


def test_income_prediction_does_not_leak_own_label(spark):
    values = {"AA": 1.0, "BB": 2.0, "CC": 100.0}
    facts = create_df(
        spark, FACT, [(1, code, 2000, "GDP", values[code], None) for code in values]
    )

    def predict(**labels):
        rows = [(code, code, None, labels.get(code)) for code in values]
        countries = create_df(spark, DIM_COUNTRY, rows)
        return dict(
            collect_rows(
                income.predict_income_levels(facts, countries).drop("income_level")
            )
        )

    assert predict(AA="Low") == {"AA": None, "BB": "Low", "CC": "Low"}
    assert predict(AA="Low", CC="High") == {"AA": "High", "BB": "Low", "CC": "Low"}


def test_risk_backtest_does_not_leak_later_values_of_odd_years(spark, sample_data):
    records = read_table(spark, sample_data, RAW_OBSERVATIONS)
    observations = cleaning.parse_observations(records, "ingest_date", "obs_status")
    is_later = "year % 2 = 1 AND ingest_date > min(ingest_date) OVER (PARTITION BY indicator_id)"
    perturbed = observations.withColumn(
        "gdp_usd", F.expr(f"gdp_usd + if({is_later}, 1, 0)")
    )
    before, after = (
        risk.backtest(df).drop("revised") for df in (observations, perturbed)
    )
    assert_rows_equal(after, collect_rows(before))


@pytest.mark.parametrize("data", ["larger", "awkward", "empty"], indirect=True)
def test_distinct_estimates_are_within_five_percent(spark, data):
    keys_sql = "SELECT ingest_date, indicator.id AS a, country.id AS b, date FROM raw_observations"
    keys_by_day, seen_keys = defaultdict(list), set()
    for day, *key in collect_rows(run_sql(data, keys_sql).drop_null()):
        keys_by_day[day].append(tuple(key))
    actual = sorted(collect_rows(quality.approx_distinct_observations(spark, data)))
    assert [row[:2] for row in actual] == [
        (day, len(keys_by_day[day])) for day in sorted(keys_by_day)
    ]
    for day, _, daily_estimate, cumulative_estimate in actual:
        seen_keys.update(keys_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(keys_by_day[day])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(len(seen_keys), rel=0.05, abs=2)


@pytest.mark.parametrize("data", ["larger", "awkward", "empty"], indirect=True)
def test_quantile_rank_error_is_within_one_percent(spark, data):
    values_sql = f"""WITH {OBSERVATIONS} SELECT indicator_id, list(gdp_usd)
                  FROM cleaned WHERE isfinite(gdp_usd) GROUP BY ALL"""
    values_by_indicator = dict(collect_rows(run_sql(data, values_sql)))
    actual = collect_rows(quality.approx_value_quantiles(spark, data))
    assert Counter(row[0] for row in actual) == Counter(list(values_by_indicator))
    for indicator, count, min_value, max_value, *quantiles in actual:
        values = np.array(values_by_indicator[indicator])
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert quantile in values
            assert (
                (values < quantile).mean() - 0.01
                <= probability
                <= (values <= quantile).mean() + 0.01
            )
