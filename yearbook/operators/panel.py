"""Cross-country reports, computed separately for each indicator.

The largest group that any report sorts is a single indicator-year, with one fact per country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.dates import ERAS
from yearbook.operators.cleaning import drop_null_keys
from yearbook.operators.countries import get_yearly_classification
from yearbook.operators.series import (
    filter_finite_facts,
    filter_positive_facts,
    with_previous_year,
    previous_year_value,
)
from yearbook.runtime import broadcast_if_small
from yearbook.schemas import (
    DIM_COUNTRY,
    DIM_INDICATOR,
    DIM_TIME,
    FACT,
    SERIES_KEY,
    Star,
)

BASE_INDICATOR = "GDP"
MIN_INEQUALITY = 1e-7

COUNTRY_YEAR = ("country_key", "time_key")


def join_as_of(facts: DataFrame, timeline: DataFrame) -> DataFrame:
    """As-of join each fact to its country's latest ``timeline`` row in or before the fact's year.

    ``timeline`` must be unique on country and year. It is forward-filled over the facts' distinct
    country-years, which do not multiply with indicators, and then equi-joined to the facts.
    """
    value_columns = [name for name in timeline.columns if name not in COUNTRY_YEAR]
    timeline_values = timeline.select(
        *COUNTRY_YEAR, F.struct(*value_columns).alias("_known")
    )
    country_years = (
        facts.select(*COUNTRY_YEAR)
        .distinct()
        .join(timeline_values, list(COUNTRY_YEAR), "full")
    )
    fill_window = Window.partitionBy("country_key").orderBy("time_key")
    lookup = country_years.withColumn(
        "_known", F.last("_known", ignorenulls=True).over(fill_window)
    )
    joined = facts.join(broadcast_if_small(lookup), list(COUNTRY_YEAR), "left")
    return joined.select(*facts.columns, "_known.*")


def build_rollup(star: Star) -> DataFrame:
    """Aggregate each indicator by every combination of region, income level and era, with subtotals.

    The ``by_`` flags distinguish subtotals from stored nulls. Facts are pre-aggregated per country,
    with and without the era, so that counting countries does not require a distinct count.
    """
    facts = filter_finite_facts(star[FACT]).join(star[DIM_TIME], "time_key")
    per_country = facts.groupingSets(
        [(*SERIES_KEY, "era"), SERIES_KEY], *SERIES_KEY, "era"
    ).agg(
        (F.grouping("era") == 0).alias("by_era"),
        F.count("*").alias("facts"),
        F.sum("gdp_usd").alias("total"),
    )
    base_keys = ("indicator_key", "by_era", "era")
    region = "region"
    income = "income_level"
    grouping_sets = [
        (*base_keys, region, income),
        (*base_keys, region),
        (*base_keys, income),
        base_keys,
    ]
    aggregated = (
        per_country.join(star[DIM_COUNTRY], "country_key")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            (F.grouping(region) == 0).alias("by_region"),
            (F.grouping(income) == 0).alias("by_income"),
            F.sum("facts").alias("fact_count"),
            F.count("*").alias("country_count"),
            (F.sum("total") / F.sum("facts")).alias("avg_gdp_usd"),
        )
    )
    flags = ("by_region", "by_income", "by_era")
    measures = ("fact_count", "country_count", "avg_gdp_usd")
    return aggregated.select("indicator_key", *flags, region, income, "era", *measures)


def compute_era_averages(star: Star) -> DataFrame:
    """Return one row per series with its indicator and country names and an average column per era."""
    era_columns = {label: "avg_" + label.lower().replace("-", "_") for label in ERAS}
    means = {
        name: F.avg(F.when(F.col("era") == label, F.col("gdp_usd")))
        for label, name in era_columns.items()
    }
    facts = filter_finite_facts(star[FACT]).join(star[DIM_TIME], "time_key")
    return (
        facts.groupBy(*SERIES_KEY)
        .agg(*(mean.alias(name) for name, mean in means.items()))
        .join(star[DIM_COUNTRY], "country_key")
        .join(star[DIM_INDICATOR], "indicator_key")
        .select(*SERIES_KEY, "indicator_name", "country_name", *means)
    )


def rank_countries(facts: DataFrame) -> DataFrame:
    """Compute each country's rank, share and year-over-year rank gain per indicator and year."""
    rank_window = Window.partitionBy("indicator_key", "time_key").orderBy(
        F.desc("gdp_usd")
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positive_value = F.when(F.col("gdp_usd") > 0, F.col("gdp_usd"))
    ranked = filter_finite_facts(facts).withColumns(
        {
            "country_rank": F.rank().over(rank_window),
            "share": positive_value / F.sum(positive_value).over(total_window),
        }
    )
    return ranked.withColumn(
        "places_gained", previous_year_value("country_rank") - F.col("country_rank")
    )


def compute_ratios_to_base(
    facts: DataFrame, base_indicator: str = BASE_INDICATOR
) -> DataFrame:
    """Divide each non-base value by the country's latest positive base value as of that year."""
    is_base = F.col("indicator_key") == base_indicator
    base = filter_positive_facts(facts.filter(is_base)).select(
        *COUNTRY_YEAR,
        F.col("time_key").alias("base_year"),
        F.col("gdp_usd").alias("base_value"),
    )
    joined = join_as_of(filter_finite_facts(facts.filter(~is_base)), base)
    return joined.withColumn("ratio", F.col("gdp_usd") / F.col("base_value"))


def compute_regional_growth(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute regional totals and year-over-year growth from countries with a value in both years.

    A country that enters or leaves the data would otherwise appear as growth or decline.
    """
    totals = (
        with_previous_year(facts)
        .join(drop_null_keys(countries, "region"), "country_key")
        .groupBy("indicator_key", "region", "time_key")
        .agg(
            F.count("*").alias("country_count"),
            F.sum("gdp_usd").alias("total"),
            F.sum("previous").alias("previous_total"),
        )
    )
    return totals.withColumn("growth_factor", F.col("total") / F.col("previous_total"))


def compute_income_medians(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the exact median per indicator, year and income level as of that year."""
    income_levels = get_yearly_classification(profiles, "income_level")
    return (
        join_as_of(filter_finite_facts(facts), income_levels)
        .groupBy("indicator_key", "time_key", "income_level")
        .agg(
            F.count("*").alias("country_count"),
            F.median("gdp_usd").alias("median_value"),
        )
    )


def compute_inequality(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the Gini, Theil and between-region Theil indices per indicator and year.

    Only positive values from countries with a region are included, with equal weight. The Gini
    index uses ranks instead of pairwise differences. An index below ``MIN_INEQUALITY`` is treated
    as floating-point error and reported as 0.
    """
    regions = drop_null_keys(countries, "region").select("country_key", "region")
    group_keys = ("indicator_key", "time_key")
    year_window = Window.partitionBy(*group_keys)
    # Normalize by the maximum first so that sums of very large values do not overflow.
    scaled = (
        filter_positive_facts(facts)
        .join(regions, "country_key")
        .withColumns(
            {
                "figure": F.col("gdp_usd") / F.max("gdp_usd").over(year_window),
                "rank": F.row_number().over(year_window.orderBy("gdp_usd")),
            }
        )
    )
    mean = F.avg("figure").over(year_window)
    regional_mean = F.avg("figure").over(Window.partitionBy(*group_keys, "region"))
    ratios = scaled.withColumns(
        {"own": F.col("figure") / mean, "regional": regional_mean / mean}
    )

    def compute_theil(ratio_column: str) -> Column:
        return F.sum(F.col(ratio_column) * F.ln(ratio_column)) / F.count("*")

    def suppress_noise(index: Column) -> Column:
        return F.when(index >= MIN_INEQUALITY, index).otherwise(0.0)

    count = F.count("*")
    gini = (2 * F.avg(F.col("rank") * F.col("own")) - count - 1) / count
    return ratios.groupBy(*group_keys).agg(
        count.alias("country_count"),
        suppress_noise(gini).alias("gini"),
        suppress_noise(compute_theil("own")).alias("theil"),
        suppress_noise(F.least(compute_theil("regional"), compute_theil("own"))).alias(
            "theil_between"
        ),
    )
