"""DuckDB reference SQL for the queries in ``jobs``. New facts have a null id."""

from yearbook.queries.common_sql import ARCHIVE, EXTRACTED, OBSERVATIONS
from yearbook.queries.history_sql import COUNTRY_IDENTITIES
from yearbook.queries.warehouse_sql import (
    FACTS_WITH_ATTRIBUTES,
    INITIAL_STAR,
    build_star_load_ctes,
)

FACTS_AFTER_DAILY_RUN = f"""
WITH {OBSERVATIONS}, {EXTRACTED},
landed AS (
    SELECT * FROM cleaned WHERE ingest_date NOT IN (SELECT run_date FROM accepted)
    UNION ALL
    SELECT run_date, country_name, country_iso3, indicator_id, year, gdp_usd
    FROM extracted WHERE gdp_usd IS NOT NULL
),
{INITIAL_STAR}, {build_star_load_ctes("landed")} {FACTS_WITH_ATTRIBUTES}
"""

FACTS_AFTER_TRANSFORM = f"""
WITH {OBSERVATIONS}, {INITIAL_STAR}, {build_star_load_ctes("cleaned")} {FACTS_WITH_ATTRIBUTES}
"""

FACTS_AFTER_BACKFILL = f"""
WITH {ARCHIVE}, dated AS (SELECT * FROM archive_cleaned WHERE ingest_date IS NOT NULL),
{INITIAL_STAR}, {build_star_load_ctes("dated", "ingest_date + TIME '06:00:00'")} {FACTS_WITH_ATTRIBUTES}
"""

ARCHIVE_SUMMARY = f"""
WITH {ARCHIVE}, {INITIAL_STAR}, {build_star_load_ctes("archive_cleaned")}
SELECT country_name, country_iso3, avg(gdp_usd) AS avg_gdp_usd, count(*) AS year_count,
       EXISTS (SELECT * FROM accepted_rows) AS star_loaded
FROM archive_cleaned GROUP BY country_name, country_iso3
"""

FACTS_AFTER_MERGING_CODES = f"""
WITH {OBSERVATIONS}, {INITIAL_STAR}, {build_star_load_ctes("cleaned")},
last_days AS (
    SELECT DISTINCT ON (country_iso3) country_iso3, ingest_date, count(*) AS row_count
    FROM observations GROUP BY ALL ORDER BY ingest_date DESC
),
codes AS (
    SELECT country_key AS source_key, row_number() OVER best AS rank,
           first(country_key) OVER best AS survivor, first(country_name) OVER best AS country_name,
           first(region IGNORE NULLS) OVER best AS region,
           first(income_level IGNORE NULLS) OVER best AS income_level
    FROM new_countries
    LEFT JOIN (SELECT * FROM ({COUNTRY_IDENTITIES}) JOIN last_days USING (country_iso3))
      ON country_iso3 = country_key
    WINDOW best AS (
        PARTITION BY coalesce(identity_key, country_key)
        ORDER BY ingest_date DESC, row_count DESC, country_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT measurement_id, survivor AS country_key, time_key, indicator_key, gdp_usd, loaded_at,
       country_name, region, income_level, source_key
FROM new_facts JOIN codes ON new_facts.country_key = source_key
QUALIFY rank = min(rank) OVER (PARTITION BY survivor, time_key, indicator_key)
"""
