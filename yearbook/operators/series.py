"""Time series analysis, where a series is the yearly facts of one indicator and one country.

A series has at most one fact per year, so its windows and arrays stay small however large the
fact table or any one indicator grows. Each function shuffles the facts once, by series key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yearbook.functions.numbers import is_finite, is_positive
from yearbook.operators.cleaning import drop_null_keys
from yearbook.schemas import FACT_KEY, SERIES_KEY

# Differences in log growth below this threshold are treated as floating-point error.
NOISE_TOLERANCE = 1e-9


def filter_finite_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(is_finite(F.col("gdp_usd"))).select(*FACT_KEY, "gdp_usd")


def filter_positive_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(is_positive(F.col("gdp_usd"))).select(*FACT_KEY, "gdp_usd")


def by_year() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("time_key")


def previous_year_value(column: Column | str) -> Column:
    """Return the series' value in the previous calendar year, or null if that year is missing."""
    is_consecutive = F.lag("time_key").over(by_year()) == F.col("time_key") - 1
    return F.when(is_consecutive, F.lag(column).over(by_year()))


def consecutive_run_id() -> Column:
    """Return an id for each run of consecutive years within a series (gaps and islands)."""
    return F.col("time_key") - F.row_number().over(by_year())


def collect_sorted_by_year(*columns: Column | str) -> Column:
    """Aggregate rows into an array of ``time_key`` and the given columns, earliest first."""
    return F.sort_array(F.collect_list(F.struct("time_key", *columns)))


def with_previous_year(facts: DataFrame) -> DataFrame:
    """Add the prior year's value as ``previous``, keeping rows where both values are positive."""
    lagged = filter_positive_facts(facts).withColumn(
        "previous", previous_year_value("gdp_usd")
    )
    return drop_null_keys(lagged, "previous")


def compute_growth_factors(facts: DataFrame) -> DataFrame:
    """Compute the year-over-year growth ``factor`` and ``log_growth`` of positive values."""
    value = F.col("gdp_usd")
    previous = F.col("previous")
    factor = value / previous
    # The log of the ratio is more precise, but the ratio can overflow or underflow for extreme values.
    log_growth = F.when(is_positive(factor), F.ln(factor)).otherwise(
        F.ln(value) - F.ln(previous)
    )
    return with_previous_year(facts).select(
        *FACT_KEY, factor.alias("factor"), log_growth.alias("log_growth")
    )


def compute_yearly_changes(facts: DataFrame) -> DataFrame:
    """Compute year-over-year changes. The growth rate is null unless the prior value is positive."""
    previous = F.col("previous_value")
    change = F.col("gdp_usd") - previous
    rate = F.when(previous > 0, change / previous)
    lagged = filter_finite_facts(facts).withColumn(
        "previous_value", previous_year_value("gdp_usd")
    )
    return lagged.withColumns({"value_change": change, "growth_rate": rate})


def compute_trailing_means(facts: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute the moving average over ``window_years`` calendar years and the running maximum."""
    trailing_window = by_year().rangeBetween(1 - window_years, Window.currentRow)
    return filter_finite_facts(facts).select(
        *FACT_KEY,
        F.count("*").over(trailing_window).alias("window_count"),
        F.avg("gdp_usd").over(trailing_window).alias("moving_avg"),
        F.max("gdp_usd").over(by_year()).alias("running_peak"),
    )


def summarize_decades(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute the mean value and compound annual growth factor per series and decade."""
    decades = (
        filter_finite_facts(facts)
        .join(dim_time, "time_key")
        .groupBy(*SERIES_KEY, "decade")
        .agg(
            F.count("*").alias("year_count"),
            F.avg("gdp_usd").alias("avg_gdp_usd"),
            F.min("time_key").alias("first_year"),
            F.max("time_key").alias("last_year"),
            F.min_by("gdp_usd", "time_key").alias("first_value"),
            F.max_by("gdp_usd", "time_key").alias("last_value"),
        )
    )
    first = F.col("first_value")
    last = F.col("last_value")
    year_span = F.col("last_year") - F.col("first_year")
    factor = F.when(
        (year_span > 0) & (first > 0) & (last > 0), F.pow(last / first, 1 / year_span)
    )
    return decades.withColumn("yearly_factor", factor).drop("first_value", "last_value")


def compute_coverage(facts: DataFrame) -> DataFrame:
    """Return the year range, gap statistics and latest value of each series."""
    gap = F.coalesce(
        F.col("time_key") - F.lag("time_key").over(by_year()) - 1, F.lit(0)
    )
    return (
        filter_finite_facts(facts)
        .withColumn("gap", gap)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("time_key").alias("first_year"),
            F.max("time_key").alias("last_year"),
            F.max_by("gdp_usd", "time_key").alias("latest_value"),
            F.count("*").alias("years_present"),
            F.sum("gap").alias("years_missing"),
            F.max("gap").alias("longest_gap"),
        )
    )


def interpolate_gaps(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Fill gaps within each series by linear interpolation, for years in the time dimension.

    The fact before each gap is exploded into the missing years, avoiding a series-year cross join.
    """
    intervals = filter_finite_facts(facts).select(
        *SERIES_KEY,
        F.col("time_key").alias("start"),
        F.col("gdp_usd").alias("start_value"),
        F.lead("time_key").over(by_year()).alias("end"),
        F.lead("gdp_usd").over(by_year()).alias("end_value"),
    )
    start = F.col("start")
    end = F.col("end")
    year = F.col("time_key")
    all_years = dim_time.agg(F.collect_set("time_key")).scalar()
    candidate_years = F.when(end > start + 1, all_years).otherwise(F.array(start))
    interval_years = F.filter(
        "years", lambda y: (y == start) | ((y > start) & (y < end))
    )
    exploded = intervals.withColumn("years", candidate_years).withColumn(
        "time_key", F.explode(interval_years)
    )
    fraction = (year - start) / (end - start)
    interpolated = (
        F.col("start_value") + (F.col("end_value") - F.col("start_value")) * fraction
    )
    return exploded.select(
        *FACT_KEY,
        F.when(year > start, interpolated)
        .otherwise(F.col("start_value"))
        .alias("gdp_usd"),
        (year > start).alias("is_filled"),
    )


def find_declines(facts: DataFrame) -> DataFrame:
    """Find each run of consecutive yearly declines and the first year of recovery to its peak."""
    flagged = filter_finite_facts(facts).withColumn(
        "falls", F.col("gdp_usd") < previous_year_value("gdp_usd")
    )
    is_declining = F.col("falls").eqNullSafe(True)
    peak = F.last(
        F.when(~is_declining, F.struct("time_key", "gdp_usd")), ignorenulls=True
    ).over(by_year())
    is_decline_end = is_declining & ~F.lead(is_declining, default=False).over(by_year())
    decline = F.struct(
        (peak["time_key"] + 1).alias("start_year"),
        F.col("time_key").alias("end_year"),
        peak["gdp_usd"].alias("peak_value"),
        F.col("gdp_usd").alias("trough_value"),
    )
    declines = (
        flagged.withColumn("spell", F.when(is_decline_end, decline))
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_list("spell").alias("spells"),
            collect_sorted_by_year("gdp_usd").alias("points"),
        )
        .select(*SERIES_KEY, F.inline("spells"), "points")
    )

    def is_recovered(point: Column) -> Column:
        return (point["time_key"] > F.col("end_year")) & (
            point["gdp_usd"] >= F.col("peak_value")
        )

    recovery_year = F.get(F.filter("points", is_recovered), 0)["time_key"]
    return declines.withColumn("recovery_year", recovery_year).drop("points")
