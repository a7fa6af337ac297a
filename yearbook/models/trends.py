"""Per-series trend models, fitted on a log scale so they are independent of units."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.series import (
    collect_sorted_by_year,
    filter_positive_facts,
    consecutive_run_id,
)
from yearbook.runtime import register_module_by_value
from yearbook.schemas import FACT_KEY, SERIES_KEY

register_module_by_value(__name__)

# The standard Hodrick-Prescott smoothing parameter for annual data.
YEARLY_SMOOTHING = 100.0


def forecast_exponential_trends(
    facts: DataFrame, horizon: int = 3, min_years: int = 5
) -> DataFrame:
    """Project each series' least-squares exponential trend ``horizon`` years past its last year."""
    year = F.col("time_key")
    log_value = F.ln("gdp_usd")
    fits = (
        filter_positive_facts(facts)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("year_count"),
            F.max(year).alias("last_year"),
            F.avg(year).alias("mean_year"),
            F.avg(log_value).alias("mean_level"),
            F.regr_slope(log_value, year).alias("slope"),
        )
    )
    forecast_years = F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)
    log_forecast = F.col("mean_level") + F.col("slope") * (year - F.col("mean_year"))
    return (
        fits.filter(F.col("year_count") >= min_years)
        .withColumn("time_key", F.explode(forecast_years))
        .select(
            *FACT_KEY,
            F.exp(log_forecast).alias("forecast"),
            F.exp("slope").alias("yearly_factor"),
            "year_count",
        )
    )


def decompose_trend_and_cycle(
    facts: DataFrame, smoothing: float = YEARLY_SMOOTHING
) -> DataFrame:
    """Decompose each value into a Hodrick-Prescott trend and its ratio to that trend.

    Each run of consecutive years is filtered separately because the penalty assumes even spacing.
    """

    @F.arrow_udf("array<double>")
    def smooth(runs: pa.Array) -> pa.Array:
        return _hodrick_prescott(runs, smoothing)

    runs = (
        filter_positive_facts(facts)
        .withColumn("run", consecutive_run_id())
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("time_key").alias("first_year"),
            collect_sorted_by_year(F.ln("gdp_usd").alias("level"))["level"].alias(
                "levels"
            ),
        )
        .withColumn("trends", smooth("levels"))
    )
    exploded = runs.select(
        *SERIES_KEY, "first_year", F.posexplode(F.arrays_zip("levels", "trends"))
    )
    return exploded.select(
        *SERIES_KEY,
        (F.col("first_year") + F.col("pos")).alias("time_key"),
        F.exp("col.trends").alias("trend_value"),
        F.exp(F.col("col.levels") - F.col("col.trends")).alias("cycle_ratio"),
    )


def _hodrick_prescott(runs: pa.ListArray, smoothing: float) -> pa.ListArray:
    """Compute each run's trend. Equal-length runs share a matrix and are solved in one batch."""
    log_values = runs.flatten().to_numpy()
    lengths = runs.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    trends = log_values.copy()
    for length in np.unique(lengths[lengths > 2]):
        indices = offsets[:-1][lengths == length] + np.arange(length)[:, None]
        second_diff = np.diff(np.eye(length), n=2, axis=0)
        trends[indices] = np.linalg.solve(
            np.eye(length) + smoothing * second_diff.T @ second_diff,
            log_values[indices],
        )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), trends)
