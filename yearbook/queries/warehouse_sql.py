"""DuckDB SQL for the expected results of the queries in ``warehouse``.

New fact IDs are only guaranteed to be unique and greater than all previous IDs, so these
statements leave ``measurement_id`` null for inserted facts.
"""

from yearbook.queries.common_sql import OBSERVATIONS, trim_to_limits_sql

_LOAD_TIME = "TIMESTAMP '2025-01-08 06:00:00'"

INITIAL_STAR = """
old_countries AS (SELECT * FROM dim_country),
old_years AS (SELECT * FROM dim_time),
old_indicators AS (SELECT * FROM dim_indicator),
old_facts AS (SELECT * FROM fact_gdp)"""

_EMPTY_STAR_CTES = """
old_countries AS (SELECT * FROM dim_country WHERE false),
old_years AS (SELECT * FROM dim_time WHERE false),
old_indicators AS (SELECT * FROM dim_indicator WHERE false),
old_facts AS (SELECT * FROM fact_gdp WHERE false)"""

_STAR_WITHOUT_RETIRED_CTES = """
old_countries AS (
    SELECT * FROM dim_country
    ANTI JOIN retired_keys ON dimension = 'country' AND dim_key = country_key
),
old_years AS (
    SELECT * FROM dim_time
    ANTI JOIN retired_keys ON dimension = 'time' AND dim_key = time_key::VARCHAR
),
old_indicators AS (
    SELECT * FROM dim_indicator
    ANTI JOIN retired_keys ON dimension = 'indicator' AND dim_key = indicator_key
),
old_facts AS (
    SELECT * FROM fact_gdp SEMI JOIN old_countries USING (country_key)
    SEMI JOIN old_years USING (time_key) SEMI JOIN old_indicators USING (indicator_key)
)"""

# Upsert ``accepted_rows`` into the facts, deduplicating by latest ``turn``, then largest value.
_MERGED_FACTS_CTES = """
incoming AS (
    SELECT DISTINCT ON (country_iso3, year, indicator_id)
           country_iso3 AS country_key, year::BIGINT AS time_key, indicator_id AS indicator_key,
           gdp_usd, load_time
    FROM accepted_rows
    WHERE country_iso3 IS NOT NULL AND year IS NOT NULL AND indicator_id IS NOT NULL
    ORDER BY turn DESC, gdp_usd DESC NULLS LAST
),
new_facts AS (
    SELECT measurement_id, country_key, time_key, indicator_key,
           if(load_time IS NULL, old_facts.gdp_usd, incoming.gdp_usd) AS gdp_usd,
           coalesce(load_time, loaded_at) AS loaded_at
    FROM old_facts FULL JOIN incoming USING (country_key, time_key, indicator_key)
)"""


def build_star_load_ctes(source: str, load_time: str = _LOAD_TIME) -> str:
    """Build the ``new_*`` CTEs that load ``source`` into ``old_*``, one batch per load time."""
    return f"""
batches AS (SELECT *, {load_time} AS load_time FROM ({trim_to_limits_sql(source)})),
accepted_rows AS (
    SELECT *, load_time AS turn FROM batches WHERE load_time NOT IN (
        SELECT load_time FROM batches GROUP BY load_time, country_iso3
        HAVING bool_or(overlong) OR (country_iso3 IS NOT NULL AND count(country_name) = 0)
    )
),
new_countries AS (
    SELECT country_key, coalesce(name, country_name) AS country_name, region, income_level
    FROM old_countries FULL JOIN (
        SELECT DISTINCT ON (country_iso3) country_iso3 AS country_key, country_name AS name
        FROM accepted_rows WHERE country_iso3 IS NOT NULL ORDER BY turn DESC, name DESC NULLS LAST
    ) USING (country_key)
),
new_years AS (
    SELECT * FROM old_years
    UNION
    SELECT year, year, year // 10 * 10,
           if(year < 1990, 'Pre-1990', least(year // 10 * 10, 2020) || 's')
    FROM accepted_rows WHERE year IS NOT NULL AND year NOT IN (SELECT time_key FROM old_years)
),
new_indicators AS (
    SELECT * FROM old_indicators
    UNION
    SELECT indicator_id, indicator_id FROM accepted_rows
    ANTI JOIN old_indicators ON indicator_key = indicator_id WHERE indicator_id IS NOT NULL
),{_MERGED_FACTS_CTES}"""


FACTS_WITH_ATTRIBUTES = """
SELECT new_facts.*, country_name, region, income_level, indicator_name, decade, era
FROM new_facts JOIN new_countries USING (country_key) JOIN new_years USING (time_key)
JOIN new_indicators USING (indicator_key)
"""


def _build_known_keys_load_sql(source: str, sequence_expr: str) -> str:
    return f"""{INITIAL_STAR},
accepted_rows AS (
    SELECT *, {sequence_expr} AS turn, {_LOAD_TIME} AS load_time FROM {source}
    WHERE country_iso3 IN (SELECT country_key FROM dim_country)
      AND year IN (SELECT time_key FROM dim_time)
      AND indicator_id IN (SELECT indicator_key FROM dim_indicator)
),{_MERGED_FACTS_CTES}
SELECT * FROM new_facts"""


_STAGED_LOAD = f"WITH {INITIAL_STAR}, {build_star_load_ctes('stg_gdp')}"

FACTS_AFTER_LOAD = f"{_STAGED_LOAD} {FACTS_WITH_ATTRIBUTES}"

FACTS_AFTER_FIRST_LOAD = f"WITH {_EMPTY_STAR_CTES}, {build_star_load_ctes('stg_gdp')} {FACTS_WITH_ATTRIBUTES}"

FACTS_AFTER_RELOAD = f"""
WITH {_STAR_WITHOUT_RETIRED_CTES}, {build_star_load_ctes("stg_gdp")}
SELECT *, measurement_id IS NULL AS new_id FROM ({FACTS_WITH_ATTRIBUTES})
"""

FACT_CHANGES = f"""
WITH {_STAR_WITHOUT_RETIRED_CTES}, {build_star_load_ctes("stg_gdp")}
SELECT measurement_id, indicator_key, country_key, time_key, 'deleted' AS change_type,
       gdp_usd AS old_value, NULL::DOUBLE AS new_value, NULL::TIMESTAMP AS loaded_at
FROM fact_gdp ANTI JOIN old_facts USING (measurement_id)
UNION ALL
SELECT measurement_id, now.indicator_key, now.country_key, now.time_key,
       CASE WHEN measurement_id IS NULL THEN 'inserted'
            WHEN old_facts.gdp_usd IS DISTINCT FROM now.gdp_usd THEN 'updated'
            ELSE 'restamped' END,
       old_facts.gdp_usd, now.gdp_usd, now.loaded_at
FROM new_facts now LEFT JOIN old_facts USING (measurement_id)
WHERE measurement_id IS NULL OR old_facts.gdp_usd IS DISTINCT FROM now.gdp_usd
   OR old_facts.loaded_at IS DISTINCT FROM now.loaded_at
"""

FACTS_AFTER_KNOWN_KEYS = f"WITH {_build_known_keys_load_sql('stg_gdp', '1')}"

FACTS_AFTER_LATEST_VALUES = (
    f"WITH {OBSERVATIONS}, {_build_known_keys_load_sql('cleaned', 'ingest_date')}"
)

MERGED_COUNTRIES = f"{_STAGED_LOAD} SELECT * FROM new_countries"

# A country code without a name only fails loads that write the country dimension.
_STAGING_WITH_BLANK_NAMES = "(SELECT * REPLACE ('' AS country_name) FROM stg_gdp)"

MERGED_INDICATORS = f"WITH {INITIAL_STAR}, {build_star_load_ctes(_STAGING_WITH_BLANK_NAMES)} SELECT * FROM new_indicators"

MERGED_YEARS = f"WITH {INITIAL_STAR}, {build_star_load_ctes(_STAGING_WITH_BLANK_NAMES)} SELECT * FROM new_years"

REMAINING_FACTS = f"WITH {_STAR_WITHOUT_RETIRED_CTES} SELECT * FROM old_facts"

ROW_COUNTS_BY_PHASE = f"""{_STAGED_LOAD},
before(table_name, row_count, stamped_rows) AS (
    SELECT 'stg_gdp', count(*), NULL FROM stg_gdp
    UNION ALL SELECT 'dim_country', count(*), NULL FROM old_countries
    UNION ALL SELECT 'dim_time', count(*), NULL FROM old_years
    UNION ALL SELECT 'dim_indicator', count(*), NULL FROM old_indicators
    UNION ALL SELECT 'fact_gdp', count(*), count(*) FILTER (loaded_at = {_LOAD_TIME}) FROM old_facts
),
after AS (
    SELECT 'stg_gdp', count(*) - (SELECT count(*) FROM accepted_rows), NULL FROM stg_gdp
    UNION ALL SELECT 'dim_country', count(*), NULL FROM new_countries
    UNION ALL SELECT 'dim_time', count(*), NULL FROM new_years
    UNION ALL SELECT 'dim_indicator', count(*), NULL FROM new_indicators
    UNION ALL SELECT 'fact_gdp', count(*), count(*) FILTER (loaded_at = {_LOAD_TIME}) FROM new_facts
)
SELECT 'stopped' AS phase, * FROM before
UNION ALL SELECT unnest(['restarted', 'repeated']), * FROM after
"""


def _build_latest_attribute_sql(attribute: str, max_length: int) -> str:
    return f"""coalesce((
        SELECT trim(profile.{attribute}, ' ') AS usable FROM country_profiles profile
        WHERE profile.country_key = stored.country_key AND published_on IS NOT NULL
          AND length(usable) BETWEEN 1 AND {max_length}
        ORDER BY published_on DESC, usable DESC LIMIT 1
    ), {attribute}) AS {attribute}"""


CLASSIFIED_COUNTRIES = f"""
SELECT country_key, country_name, {_build_latest_attribute_sql("region", 100)},
       {_build_latest_attribute_sql("income_level", 50)}
FROM dim_country stored
"""
