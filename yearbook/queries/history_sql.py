"""DuckDB reference SQL for the queries in ``history``."""

from yearbook.queries.common_sql import OBSERVATIONS

# ``timeline`` has one row per fact key and snapshot of its indicator, even if the value is missing.
_TIMELINE = f"""{OBSERVATIONS},
snapshots AS (SELECT DISTINCT indicator_id, ingest_date FROM observations),
figures AS (
    SELECT indicator_id, country_iso3, year, ingest_date, max(gdp_usd) AS gdp_usd FROM cleaned
    WHERE indicator_id IS NOT NULL AND country_iso3 IS NOT NULL AND year IS NOT NULL GROUP BY ALL
),
timeline AS (
    SELECT *, lag(ingest_date) OVER cell AS previous_date, lag(gdp_usd) OVER cell AS old_value,
           lead(ingest_date) OVER cell IS NULL AS is_latest
    FROM (SELECT DISTINCT indicator_id, country_iso3, year FROM figures)
    JOIN snapshots USING (indicator_id)
    LEFT JOIN figures USING (indicator_id, country_iso3, year, ingest_date)
    WINDOW cell AS (PARTITION BY indicator_id, country_iso3, year ORDER BY ingest_date)
)"""

VALUES_AT_YEAR_END = f"""
WITH {_TIMELINE}
SELECT indicator_id, country_iso3, year, gdp_usd, ingest_date FROM figures
WHERE ingest_date = (
    SELECT max(ingest_date) FROM snapshots
    WHERE snapshots.indicator_id = figures.indicator_id AND ingest_date <= DATE '2024-12-31'
)
"""

SNAPSHOT_CHANGES = f"""
WITH {_TIMELINE}
SELECT indicator_id, country_iso3, year, ingest_date, previous_date,
       CASE WHEN old_value IS NULL THEN 'added' WHEN gdp_usd IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS change_type,
       old_value, gdp_usd AS new_value
FROM timeline WHERE previous_date IS NOT NULL AND old_value IS DISTINCT FROM gdp_usd
"""

VALUE_HISTORY = f"""
WITH {_TIMELINE},
turns AS (
    SELECT *, lead(ingest_date) OVER (
        PARTITION BY indicator_id, country_iso3, year ORDER BY ingest_date
    ) AS valid_to
    FROM timeline WHERE old_value IS DISTINCT FROM gdp_usd
)
SELECT indicator_id, country_iso3, year,
       row_number() OVER (PARTITION BY indicator_id, country_iso3, year ORDER BY ingest_date)
           ::INTEGER AS version,
       gdp_usd, ingest_date AS valid_from, valid_to
FROM turns WHERE gdp_usd IS NOT NULL
"""

MASKED_REVISIONS = f"""
WITH {_TIMELINE},
cells AS (
    SELECT indicator_id, country_iso3, year, max(gdp_usd) AS kept_value,
           first(ingest_date ORDER BY gdp_usd DESC NULLS LAST, ingest_date DESC) AS last_seen,
           max(gdp_usd) FILTER (is_latest) AS current_value
    FROM timeline GROUP BY ALL
)
SELECT *, if(current_value IS NULL, 'withdrawn', 'lowered') AS cause
FROM cells WHERE current_value IS DISTINCT FROM kept_value
"""

REVISION_SUMMARY = f"""
WITH {_TIMELINE},
cells AS (
    SELECT indicator_id, first(gdp_usd ORDER BY ingest_date) AS earliest,
           last(gdp_usd ORDER BY ingest_date) AS latest,
           CASE WHEN latest <> earliest AND earliest <> 0
                THEN abs(latest - earliest) / abs(earliest) END AS revision
    FROM figures WHERE isfinite(gdp_usd)
    GROUP BY indicator_id, country_iso3, year HAVING count(*) >= 2
)
SELECT indicator_id, count(*) AS cell_count, count(*) FILTER (latest > earliest) AS revised_up,
       count(*) FILTER (latest < earliest) AS revised_down,
       avg(revision) AS mean_revision, max(revision) AS max_revision
FROM cells GROUP BY ALL
"""

NAME_HISTORY = f"""
WITH {OBSERVATIONS},
named AS (
    SELECT *, ingest_date = max(ingest_date) OVER (PARTITION BY country_iso3) AS is_latest
    FROM observations WHERE country_iso3 IS NOT NULL AND country_name IS NOT NULL
)
SELECT country_iso3, country_name, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
       count(*) AS record_count,
       row_number() OVER (
           PARTITION BY country_iso3 ORDER BY count(*) FILTER (is_latest) DESC, country_name DESC
       ) = 1 AS is_current
FROM named GROUP BY country_iso3, country_name
"""

COUNTRY_IDENTITIES = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT country.id AS code, country.value AS name FROM raw_observations
    WHERE country.id <> '' AND country.value <> ''
),
reachable(country_iso3, code) AS (
    SELECT code, code FROM pairs
    UNION
    SELECT country_iso3, far.code
    FROM reachable JOIN pairs near USING (code) JOIN pairs far USING (name)
)
SELECT country_iso3, min(code) AS identity_key, count(DISTINCT code) AS code_count,
       count(DISTINCT name) AS name_count
FROM reachable JOIN pairs USING (code) GROUP BY ALL
"""
