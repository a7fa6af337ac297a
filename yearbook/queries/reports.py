"""Analytical reports on the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import anomalies, comovement, panel, series
from yearbook.schemas import COUNTRY_PROFILES, DIM_COUNTRY, DIM_TIME, FACT
from yearbook.sources.tables import read_star, read_table


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact counts and averages per indicator over a cube of region, income level and era."""
    return panel.build_rollup(read_star(spark, data_dir, [FACT, DIM_COUNTRY, DIM_TIME]))


def era_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot averages by era into one row per series, with indicator and country names."""
    return panel.compute_era_averages(read_star(spark, data_dir))


def yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's rank, share and year-over-year rank gain per indicator and year."""
    return panel.rank_countries(read_table(spark, data_dir, FACT))


def ratio_to_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each non-GDP value by its country's latest available GDP as of that year."""
    return panel.compute_ratios_to_base(read_table(spark, data_dir, FACT))


def country_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cross-country inequality and its between-region component per indicator and year."""
    tables = read_star(spark, data_dir, [FACT, DIM_COUNTRY])
    return panel.compute_inequality(tables[FACT], tables[DIM_COUNTRY])


def region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth per indicator and region for countries reporting both years."""
    tables = read_star(spark, data_dir, [FACT, DIM_COUNTRY])
    return panel.compute_regional_growth(tables[FACT], tables[DIM_COUNTRY])


def income_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median per indicator, year and income group, using point-in-time membership.

    Using current membership would attribute a country's history to a group it only joined later.
    """
    facts = read_table(spark, data_dir, FACT)
    return panel.compute_income_medians(
        facts, read_table(spark, data_dir, COUNTRY_PROFILES)
    )


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with its prior-year value, year-over-year change and growth rate."""
    return series.compute_yearly_changes(read_table(spark, data_dir, FACT))


def decade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average value and compound annual growth factor per series and decade."""
    tables = read_star(spark, data_dir, [FACT, DIM_TIME])
    return series.summarize_decades(tables[FACT], tables[DIM_TIME])


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' trailing average over five calendar years and its running maximum."""
    return series.compute_trailing_means(read_table(spark, data_dir, FACT))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year range, gap statistics and latest value for each series."""
    return series.compute_coverage(read_table(spark, data_dir, FACT))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps in each series by linear interpolation and flag the filled years."""
    tables = read_star(spark, data_dir, [FACT, DIM_TIME])
    return series.interpolate_gaps(tables[FACT], tables[DIM_TIME])


def decline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous decline in a series, with its peak, trough and recovery year."""
    return series.find_declines(read_table(spark, data_dir, FACT))


def growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return years whose growth is an outlier within their series, with an outlier score."""
    return anomalies.find_growth_outliers(read_table(spark, data_dir, FACT))


def unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated unit errors (values off by a power of 1,000) with the likely correction."""
    return anomalies.find_unit_errors(read_table(spark, data_dir, FACT))


def copied_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series that exactly duplicate another and would be double-counted in totals."""
    return anomalies.find_duplicate_series(read_table(spark, data_dir, FACT))


def country_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth correlations per indicator for country pairs with enough overlapping years."""
    return comovement.compute_country_correlations(read_table(spark, data_dir, FACT))


def comovement_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries per indicator into connected components linked by high growth correlation."""
    return comovement.find_blocs(read_table(spark, data_dir, FACT))


def leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator's growth with GDP growth up to two years later."""
    return comovement.compute_leading_correlations(read_table(spark, data_dir, FACT))
