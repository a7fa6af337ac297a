"""DuckDB SQL equivalents of the queries in ``steps``."""

from yearbook.queries.common_sql import ATTEMPTS, OBSERVATIONS


def _advertised_field_sql(field: str) -> str:
    return f"""CASE WHEN json_type(responses.body, '$[0].{field}') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(responses.body ->> '$[0].{field}' AS BIGINT)
               END AS advertised_{field}"""


INSPECTED_PAGES = f"""
WITH {ATTEMPTS}
SELECT indicator_id, run_date, attempt, page, responses.fetched_at,
       CASE WHEN responses.http_status IS NULL THEN 'timeout'
            WHEN responses.http_status >= 400 THEN 'http_error'
            WHEN responses.body IS NULL THEN 'not_json'
            WHEN record_count IS NULL THEN 'wrong_shape' END AS fault,
       record_count::BIGINT AS record_count, {_advertised_field_sql("pages")}, {_advertised_field_sql("total")}
FROM responses LEFT JOIN good_pages USING (indicator_id, run_date, attempt, page)
"""

LANDED_RECORDS = "SELECT * FROM raw_observations"

OBSERVATIONS_OF_THE_1990S = f"""
WITH {OBSERVATIONS} SELECT * FROM cleaned WHERE year BETWEEN 1990 AND 1999
"""

INCOMING_NAMES = """
SELECT country_iso3 AS country_key, max(country_name) AS country_name
FROM stg_gdp WHERE country_iso3 IS NOT NULL GROUP BY ALL
"""

INCOMING_VALUES = """
SELECT DISTINCT ON (1, 2, 3)
       indicator_id AS indicator_key, country_iso3 AS country_key, year::BIGINT AS time_key, gdp_usd
FROM stg_gdp WHERE indicator_id || country_iso3 || year IS NOT NULL ORDER BY gdp_usd DESC NULLS LAST
"""

INCOMING_KNOWN_VALUES = f"""
SELECT * FROM ({INCOMING_VALUES}) SEMI JOIN dim_country USING (country_key)
SEMI JOIN dim_time USING (time_key) SEMI JOIN dim_indicator USING (indicator_key)
"""
