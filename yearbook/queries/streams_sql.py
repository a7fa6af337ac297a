"""DuckDB SQL equivalents of the queries in ``streams``. Newly inserted facts have a null id."""

from yearbook.queries.common_sql import ATTEMPTS, OBSERVATIONS, trim_to_limits_sql
from yearbook.queries.warehouse_sql import (
    FACTS_WITH_ATTRIBUTES,
    INITIAL_STAR,
    build_star_load_ctes,
)

DATED_OBSERVATIONS = f"WITH {OBSERVATIONS} SELECT * FROM cleaned"

LATEST_VALUES = f"""
WITH {OBSERVATIONS}
SELECT indicator_id, country_iso3, year,
       first(gdp_usd ORDER BY ingest_date DESC, gdp_usd DESC NULLS LAST) AS gdp_usd,
       min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
FROM observations
WHERE indicator_id IS NOT NULL AND country_iso3 IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""

FACTS_AFTER_STREAM = f"""
WITH {OBSERVATIONS},
loadable AS (
    SELECT * EXCLUDE (overlong) FROM ({trim_to_limits_sql("cleaned")})
    WHERE NOT overlong AND country_name IS NOT NULL
),
{INITIAL_STAR}, {build_star_load_ctes("loadable")} {FACTS_WITH_ATTRIBUTES}
"""

COMPLETE_ATTEMPTS = f"""
WITH {ATTEMPTS}
SELECT indicator_id, run_date, attempt, page_count, record_count, completed_at FROM complete
"""

FETCH_HEALTH = """
SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) AS window_start, count(*) AS requests,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status >= 400) AS http_errors
FROM (SELECT DISTINCT * FROM api_pages) GROUP BY ALL
"""
