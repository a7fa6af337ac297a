"""Common table expressions shared by the DuckDB reference queries."""


def parse_value_sql(expr: str) -> str:
    pattern = r"(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_year_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                THEN TRY_CAST(trunc(TRY_CAST({expr} AS DECIMAL(38, 24))) AS INTEGER)
                WHEN regexp_full_match({expr}, '\s*[+-]?\.\s*') THEN 0 END"""


def trim_to_limits_sql(source: str) -> str:
    """Build SQL that trims trailing spaces beyond the length limits and flags overlong rows."""
    limits = {"country_name": 100, "country_iso3": 3, "indicator_id": 20}
    trim_exprs = ", ".join(
        f"CASE WHEN trim({name}[{limit + 1}:], ' ') = '' THEN {name}[:{limit}] ELSE {name} END"
        f" AS {name}"
        for name, limit in limits.items()
    )
    overlong_condition = " OR ".join(
        f"length({name}) > {limit}" for name, limit in limits.items()
    )
    return f"""SELECT *, coalesce({overlong_condition}, false) AS overlong
               FROM (SELECT * REPLACE ({trim_exprs}) FROM {source})"""


OBSERVATIONS = f"""
observations AS (
    SELECT ingest_date, country.value AS country_name, country.id AS country_iso3,
           indicator.id AS indicator_id, date, value,
           {parse_year_sql("date")} AS year, {parse_value_sql("value")} AS gdp_usd
    FROM raw_observations
),
cleaned AS (SELECT * EXCLUDE (date, value) FROM observations WHERE gdp_usd IS NOT NULL)"""

_RECORD_FIELDS = f"""
    record ->> '$.country.value' AS country_name, record ->> '$.country.id' AS country_iso3,
    record ->> '$.indicator.id' AS indicator_id, record ->> '$.date' AS date,
    {parse_year_sql("(record ->> '$.date')")} AS year, {parse_value_sql("(record ->> '$.value')")} AS gdp_usd"""

ARCHIVE = rf"""
documents_by_path AS (
    SELECT path, content, CASE WHEN json_valid(content) THEN content::JSON END AS document,
           regexp_matches(path, '/year=[^/]*/month=[^/]*/day=[^/]*/data\.json$') AS is_snapshot,
           regexp_extract(path, '/year=(\d{{4}})/month=(\d\d)/day=(\d\d)/data\.json$',
                          ['y', 'm', 'd']) AS folder
    FROM snapshot_files
),
files AS (
    SELECT *, TRY_CAST(folder.y || '-' || folder.m || '-' || folder.d AS DATE) AS ingest_date,
           coalesce(is_snapshot AND json_type(document) = 'ARRAY'
                    AND list_has_all(['OBJECT'], json_type(document, '$[*]')), false) AS readable
    FROM documents_by_path
),
archived AS (
    SELECT path, ingest_date, record, {_RECORD_FIELDS}
    FROM (SELECT path, ingest_date, unnest(json_extract(document, '$[*]')) AS record
          FROM files WHERE readable)
),
archive_cleaned AS (SELECT * EXCLUDE (record, date) FROM archived WHERE gdp_usd IS NOT NULL)"""

ATTEMPTS = """
responses AS (
    SELECT DISTINCT * REPLACE (CASE WHEN json_valid(body) THEN body::JSON END AS body)
    FROM api_pages
),
good_pages AS (
    SELECT *, coalesce(json_array_length(body, '$[1]'), 0) AS record_count
    FROM responses
    WHERE http_status < 400 AND json_array_length(body) = 2
      AND json_type(body, '$[0]') = 'OBJECT' AND json_type(body, '$[1]') IN ('ARRAY', 'NULL')
      AND list_has_all(['OBJECT'], json_type(body, '$[1][*]'))
),
first_pages AS (
    SELECT indicator_id, run_date, attempt,
           TRY_CAST(body ->> '$[0].pages' AS BIGINT) AS advertised_pages,
           TRY_CAST(body ->> '$[0].total' AS BIGINT) AS advertised_total
    FROM good_pages
    WHERE page = 1 AND json_type(body, '$[0].pages') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$[0].total') IN ('BIGINT', 'UBIGINT')
),
complete AS (
    SELECT indicator_id, run_date, attempt, advertised_pages, advertised_total,
           count(*) AS page_count, sum(record_count)::BIGINT AS record_count,
           max(fetched_at) AS completed_at
    FROM first_pages JOIN good_pages USING (indicator_id, run_date, attempt)
    WHERE page = 1 OR page BETWEEN 2 AND advertised_pages
    GROUP BY indicator_id, run_date, attempt, advertised_pages, advertised_total
    HAVING count(*) >= advertised_pages
),
accepted AS (
    SELECT * FROM complete QUALIFY attempt = max(attempt) OVER (PARTITION BY indicator_id, run_date)
)"""

EXTRACTED = f"""{ATTEMPTS},
extracted AS (
    SELECT requested, run_date, page, record_number, record, {_RECORD_FIELDS}
    FROM (
        SELECT indicator_id AS requested, run_date, page,
               unnest(json_extract(body, '$[1][*]')) AS record,
               unnest(generate_series(1, good_pages.record_count::BIGINT))::INTEGER AS record_number
        FROM good_pages JOIN accepted USING (indicator_id, run_date, attempt)
        WHERE page BETWEEN 1 AND page_count
    )
)"""

FINITE_FACTS = """
facts AS (
    SELECT indicator_key, country_key, time_key, gdp_usd FROM fact_gdp WHERE isfinite(gdp_usd)
),
paired AS (
    SELECT now.*, before.gdp_usd AS previous_value
    FROM facts now LEFT JOIN facts before
      ON before.indicator_key = now.indicator_key AND before.country_key = now.country_key
     AND before.time_key = now.time_key - 1
),
growths AS (
    SELECT *, ln(gdp_usd / previous_value) AS log_growth
    FROM paired WHERE gdp_usd > 0 AND previous_value > 0
)"""
