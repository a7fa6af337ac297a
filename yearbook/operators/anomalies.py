"""Detect anomalous values and series that are likely errors in the source data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.operators.cleaning import drop_null_keys
from yearbook.operators.series import (
    NOISE_TOLERANCE,
    by_year,
    filter_finite_facts,
    compute_growth_factors,
    collect_sorted_by_year,
    filter_positive_facts,
)
from yearbook.operators.skew import with_group_minimum
from yearbook.runtime import checkpoint_result
from yearbook.schemas import FACT_KEY, SERIES_KEY


def find_growth_outliers(
    facts: DataFrame, threshold: float = 6, min_years: int = 10
) -> DataFrame:
    """Return years whose log growth is more than ``threshold`` MADs from the series median.

    The median absolute deviation (MAD) is robust to outliers, so a value in the wrong unit cannot
    go undetected by inflating the dispersion estimate.
    """
    growths = F.col("points.log_growth")
    median = F.col("centre")
    mad = F.col("spread")
    score = F.when(mad >= NOISE_TOLERANCE, (F.col("log_growth") - median) / mad)
    return (
        compute_growth_factors(facts)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("time_key", "log_growth")).alias("points"))
        .filter(F.size("points") >= min_years)
        .withColumn("centre", _median(growths))
        .withColumn(
            "spread",
            _median(F.transform(growths, lambda growth: F.abs(growth - median))),
        )
        .select(*SERIES_KEY, F.inline("points"), "centre", "spread")
        .select(*FACT_KEY, "log_growth", score.alias("score"))
        .filter(F.abs("score") > threshold)
    )


def find_unit_errors(
    facts: DataFrame, tolerance: float = 2, window_radius: int = 4
) -> DataFrame:
    """Return values mistakenly published in thousands or millions, with the likely correct value.

    A unit error differs from both the previous and the next value by the same power of 1,000,
    within a factor of ``tolerance``. Permanent unit changes are not flagged. To avoid flagging a
    correct value between two errors, the corrected value must be closer than the published one to
    the rolling median over the current row and ``window_radius`` rows on each side.
    """
    log_value = F.log10("gdp_usd")
    log_diffs = filter_positive_facts(facts).withColumns(
        {
            "over_earlier": log_value - F.lag(log_value).over(by_year()),
            "over_later": log_value - F.lead(log_value).over(by_year()),
            "nearby": F.collect_list(log_value).over(
                by_year().rowsBetween(-window_radius, window_radius)
            ),
        }
    )
    exponent = 3 * F.round(F.col("over_earlier") / 3)
    max_residual = F.greatest(
        F.abs(F.col("over_earlier") - exponent), F.abs(F.col("over_later") - exponent)
    )
    diff_from_median = log_value - _median(F.col("nearby"))
    is_closer_to_median = (
        F.abs(diff_from_median - exponent) < F.abs(diff_from_median) - NOISE_TOLERANCE
    )
    unit_errors = drop_null_keys(log_diffs, "over_earlier", "over_later").filter(
        (exponent != 0) & (max_residual < math.log10(tolerance)) & is_closer_to_median
    )
    factor = F.pow(F.lit(10), exponent)
    corrected_value = F.try_divide("gdp_usd", factor)
    return unit_errors.select(
        *FACT_KEY,
        "gdp_usd",
        factor.alias("factor"),
        corrected_value.alias("likely_value"),
    )


def find_duplicate_series(facts: DataFrame) -> DataFrame:
    """Return series that duplicate another's years and finite values, and so are not independent.

    The series with the smallest key in each group is reported as the original. Series with few
    ``distinct_figures`` may match by chance. Content is compared by SHA-256 digest, which avoids
    pairwise comparisons regardless of group size.
    """
    # Adding zero normalises -0.0 to 0.0, which would otherwise serialise differently.
    content = collect_sorted_by_year((F.col("gdp_usd") + 0.0).alias("figure"))
    digests = checkpoint_result(
        filter_finite_facts(facts)
        .groupBy(*SERIES_KEY)
        .agg(content.alias("points"))
        .select(
            F.struct(*SERIES_KEY).alias("series"),
            F.sha2(F.to_json("points"), 256).alias("digest"),
            F.size("points").cast("bigint").alias("year_count"),
            F.size(F.array_distinct("points.figure"))
            .cast("bigint")
            .alias("distinct_figures"),
        )
    )
    matched = with_group_minimum(digests, ["digest"], "series", "original")
    return matched.filter(F.col("series") != F.col("original")).select(
        "series.*",
        F.col("original.indicator_key").alias("original_indicator"),
        F.col("original.country_key").alias("original_country"),
        "year_count",
        "distinct_figures",
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
