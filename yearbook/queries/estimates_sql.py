"""DuckDB reference SQL for the only query in ``estimates`` with a closed-form solution."""

from yearbook.queries.common_sql import FINITE_FACTS

EXPONENTIAL_FORECASTS = f"""
WITH {FINITE_FACTS},
fits AS (
    SELECT indicator_key, country_key, max(time_key) + unnest([1, 2, 3]) AS future_year,
           regr_slope(ln(gdp_usd), time_key) AS slope,
           regr_intercept(ln(gdp_usd), time_key) AS intercept, count(*) AS year_count
    FROM facts WHERE gdp_usd > 0 GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT indicator_key, country_key, future_year AS time_key,
       exp(intercept + slope * future_year) AS forecast, exp(slope) AS yearly_factor, year_count
FROM fits
"""
