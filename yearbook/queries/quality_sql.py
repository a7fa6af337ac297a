"""DuckDB SQL equivalents of the queries in ``quality``."""

from yearbook.queries.common_sql import ARCHIVE, OBSERVATIONS, trim_to_limits_sql

_COMPLETE_KEY = (
    "country_iso3 IS NOT NULL AND year IS NOT NULL AND indicator_id IS NOT NULL"
)


def _expected_facts_sql(source: str) -> str:
    return f"""expected AS (
    SELECT country_iso3 AS country_key, year::BIGINT AS time_key, indicator_id AS indicator_key,
           max(gdp_usd) AS expected_value, true AS is_expected
    FROM {source} WHERE {_COMPLETE_KEY} GROUP BY ALL
)"""


DUPLICATE_KEYS = f"""
SELECT country_iso3, year, indicator_id, count(*) AS row_count,
       count(DISTINCT gdp_usd) AS distinct_values,
       min(gdp_usd) AS min_value, max(gdp_usd) AS max_value
FROM stg_gdp WHERE {_COMPLETE_KEY} GROUP BY ALL HAVING count(*) > 1
"""

NULL_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT indicator_id, '{name}' AS column_name, count(*) - count({name}) AS null_rows,
               count(*) AS total_rows
        FROM stg_gdp GROUP BY indicator_id HAVING null_rows > 0"""
    for name in ("country_name", "country_iso3", "indicator_id", "year")
)

MISSING_DIMENSION_KEYS = """
SELECT dimension, missing_key, count(*) AS row_count
FROM (
    SELECT 'country' AS dimension, country_iso3 AS missing_key
    FROM stg_gdp ANTI JOIN dim_country ON country_key = country_iso3
    UNION ALL
    SELECT 'time', year::VARCHAR FROM stg_gdp ANTI JOIN dim_time ON time_key = stg_gdp.year
    UNION ALL
    SELECT 'indicator', indicator_id
    FROM stg_gdp ANTI JOIN dim_indicator ON indicator_key = indicator_id
)
WHERE missing_key IS NOT NULL GROUP BY ALL
"""

OVERLONG_VALUES = f"""
WITH {ARCHIVE},
texts AS (
    SELECT path, unnest(['country_name', 'country_iso3', 'indicator_id']) AS column_name,
           unnest([country_name, country_iso3, indicator_id]) AS bad_value,
           unnest([100, 3, 20]) AS allowed
    FROM archive_cleaned
)
SELECT path, column_name, bad_value, length(rtrim(bad_value, ' '))::INTEGER AS value_length,
       count(*) AS record_count
FROM texts WHERE value_length > allowed GROUP BY ALL
"""

BATCH_VALIDATION_RESULTS = f"""
WITH {ARCHIVE}
SELECT ingest_date, count(*) AS row_count, count(*) FILTER (overlong) AS overlong_rows,
       count(DISTINCT country_iso3)
           - count(DISTINCT country_iso3) FILTER (country_name IS NOT NULL) AS nameless_codes,
       overlong_rows = 0 AND nameless_codes = 0 AS accepted
FROM ({trim_to_limits_sql("archive_cleaned")}) WHERE ingest_date IS NOT NULL GROUP BY ingest_date
"""

ROW_COUNTS_BY_STAGE = f"""
WITH {OBSERVATIONS}
SELECT ingest_date, count(*) AS raw_rows, count(gdp_usd) AS cleaned_rows,
       count(*) FILTER (gdp_usd IS NULL) AS dropped_rows,
       count(DISTINCT (country_name, country_iso3)) FILTER (gdp_usd IS NOT NULL) AS summary_rows,
       count(DISTINCT (country_iso3, year, indicator_id))
           FILTER (gdp_usd IS NOT NULL AND {_COMPLETE_KEY}) AS fact_keys
FROM observations GROUP BY ROLLUP (ingest_date)
"""

FRESHNESS = f"""
WITH {OBSERVATIONS},
dated AS (
    SELECT *, max(ingest_date) OVER (PARTITION BY indicator_id) AS last_date,
           max(ingest_date) OVER () AS newest
    FROM observations
)
SELECT indicator_id, count(DISTINCT ingest_date) AS snapshot_count, last_date,
       (last_date - min(ingest_date) + 1 - snapshot_count)::INTEGER AS missed_days,
       (newest - last_date)::INTEGER AS days_behind,
       max(year) FILTER (ingest_date = last_date AND gdp_usd IS NOT NULL) AS latest_year
FROM dated WHERE indicator_id IS NOT NULL GROUP BY indicator_id, last_date, newest
"""

LOAD_PREVIEW = f"""
WITH {_expected_facts_sql("stg_gdp")}
SELECT indicator_key, count(*) FILTER (measurement_id IS NULL) AS inserted,
       count(measurement_id) FILTER (is_expected AND expected_value IS DISTINCT FROM gdp_usd)
           AS changed,
       count(measurement_id) FILTER (is_expected AND expected_value IS NOT DISTINCT FROM gdp_usd)
           AS unchanged,
       count(*) FILTER (is_expected IS NULL) AS untouched
FROM expected FULL JOIN fact_gdp USING (country_key, time_key, indicator_key) GROUP BY 1
"""

WAREHOUSE_DIFFERENCES = f"""
WITH {OBSERVATIONS}, {_expected_facts_sql("cleaned")}
SELECT country_key, time_key, indicator_key,
       CASE WHEN measurement_id IS NULL THEN 'missing'
            WHEN is_expected IS NULL THEN 'unsourced' ELSE 'different' END AS status,
       expected_value, gdp_usd AS stored_value, measurement_id
FROM expected FULL JOIN fact_gdp USING (country_key, time_key, indicator_key)
WHERE NOT coalesce(expected_value = gdp_usd, false)
"""
