"""DuckDB SQL equivalents of the queries in ``layers``."""

from yearbook.queries.common_sql import OBSERVATIONS, trim_to_limits_sql

CLEANED_OBSERVATIONS = (
    f"WITH {OBSERVATIONS} SELECT * EXCLUDE (ingest_date) FROM cleaned"
)

COUNTRY_AVERAGES = f"""
WITH {OBSERVATIONS}
SELECT country_name, country_iso3, avg(gdp_usd) AS avg_gdp_usd, count(*) AS year_count
FROM cleaned GROUP BY ALL ORDER BY avg_gdp_usd DESC
"""

TOP_COUNTRIES = f"""
SELECT row_number() OVER (
           ORDER BY avg_gdp_usd DESC, country_iso3 NULLS FIRST, country_name NULLS FIRST
       )::INTEGER AS place, *
FROM ({COUNTRY_AVERAGES}) QUALIFY place <= 10
"""

COUNTRY_AVERAGES_BY_RUN = f"""
WITH {OBSERVATIONS},
runs AS (SELECT DISTINCT ingest_date AS run_date FROM raw_observations)
SELECT run_date, country_name, country_iso3, avg(gdp_usd) AS avg_gdp_usd, count(*) AS year_count
FROM runs JOIN cleaned ON ingest_date <= run_date GROUP BY ALL
"""

LATEST_AVERAGES = f"""
WITH {OBSERVATIONS},
latest AS (
    SELECT DISTINCT ON (indicator_id, country_iso3, year) * FROM cleaned
    WHERE indicator_id IS NOT NULL AND country_iso3 IS NOT NULL AND year IS NOT NULL
    ORDER BY ingest_date DESC, gdp_usd DESC
)
SELECT indicator_id, country_iso3, avg(gdp_usd) AS avg_gdp_usd, count(*) AS year_count,
       min(year) AS first_year, max(year) AS last_year
FROM latest GROUP BY ALL
"""

YEAR_PROFILE = f"""
WITH {OBSERVATIONS}
SELECT year, ingest_date, count(*) AS row_count, count(DISTINCT country_iso3) AS country_count,
       min(gdp_usd) AS min_value, max(gdp_usd) AS max_value
FROM cleaned GROUP BY ALL
"""

REJECTED_RECORDS = f"""
WITH {OBSERVATIONS}
SELECT ingest_date, country_iso3, indicator_id, date, value,
       CASE WHEN value IS NULL THEN 'missing_value'
            WHEN gdp_usd IS NULL THEN 'bad_value'
            WHEN country_iso3 IS NULL THEN 'missing_country'
            WHEN indicator_id IS NULL THEN 'missing_indicator'
            WHEN year IS NULL THEN 'bad_year' END AS reason
FROM observations WHERE reason IS NOT NULL
"""

STAGED_ROWS = f"""
WITH {OBSERVATIONS}, batch AS ({trim_to_limits_sql("cleaned")})
SELECT * EXCLUDE (ingest_date, overlong) FROM batch
WHERE NOT EXISTS (SELECT * FROM batch WHERE overlong)
"""
