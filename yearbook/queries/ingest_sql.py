"""DuckDB reference SQL for the queries in ``ingest``."""

from yearbook.queries.common_sql import ARCHIVE, ATTEMPTS, EXTRACTED

# The JSON formatting of ``record`` is unspecified, so compare that column as parsed JSON.
EXTRACTED_RECORDS = f"""
WITH {EXTRACTED}
SELECT requested AS indicator_id, run_date, page, record_number, country_iso3, country_name, date,
       gdp_usd AS value, record::VARCHAR AS record
FROM extracted
"""

EXTRACT_AUDIT = f"""
WITH {ATTEMPTS},
tried AS (
    SELECT indicator_id, run_date, count(DISTINCT attempt) AS attempts FROM api_pages GROUP BY ALL
)
SELECT indicator_id, run_date, attempts, attempt AS accepted_attempt, advertised_pages,
       advertised_total, record_count AS fetched_records,
       CASE WHEN attempt IS NULL THEN 'failed'
            WHEN record_count = advertised_total THEN 'ok'
            WHEN record_count < advertised_total THEN 'short'
            ELSE 'excess' END AS status
FROM tried LEFT JOIN accepted USING (indicator_id, run_date)
"""

LANDED_SNAPSHOT_SIZES = f"""
WITH {EXTRACTED},
landed AS (
    SELECT ingest_date, indicator.id AS indicator_id, footnote FROM raw_observations
    WHERE ingest_date NOT IN (SELECT run_date FROM accepted)
    UNION ALL
    SELECT run_date, indicator_id, record ->> '$.footnote' FROM extracted
)
SELECT ingest_date, indicator_id, strftime(ingest_date, 'year=%Y/month=%m/day=%d') AS folder,
       count(*) AS record_count, count(footnote) AS footnote_count
FROM landed GROUP BY ALL
"""

ARCHIVED_RECORDS = f"""
WITH {ARCHIVE}
SELECT path, ingest_date, country_name, country_iso3, indicator_id, date, gdp_usd AS value
FROM archived
"""

IMPORTED_SNAPSHOT_SIZES = f"""
WITH {ARCHIVE}
SELECT ingest_date, indicator_id, strftime(ingest_date, 'year=%Y/month=%m/day=%d') AS folder,
       count(*) AS record_count, count(record ->> '$.footnote') AS footnote_count
FROM archived WHERE ingest_date IS NOT NULL GROUP BY ALL
"""

COMPLETED_SNAPSHOT_SIZES = f"""
WITH snapshot_files AS (SELECT * FROM overlap_files), {ARCHIVE},
landed AS (SELECT ingest_date, indicator.id AS indicator_id, footnote FROM raw_observations),
completed AS (
    SELECT * FROM landed
    UNION ALL
    SELECT ingest_date, indicator_id, record ->> '$.footnote'
    FROM archived ANTI JOIN landed
      ON archived.ingest_date = landed.ingest_date
     AND archived.indicator_id IS NOT DISTINCT FROM landed.indicator_id
    WHERE ingest_date IS NOT NULL
)
SELECT ingest_date, indicator_id, strftime(ingest_date, 'year=%Y/month=%m/day=%d') AS folder,
       count(*) AS record_count, count(footnote) AS footnote_count
FROM completed GROUP BY ALL
"""

FILE_AUDIT = f"""
WITH {ARCHIVE}
SELECT path,
       CASE WHEN NOT is_snapshot THEN 'ignored'
            WHEN NOT readable THEN 'unreadable'
            WHEN json_array_length(document) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       ingest_date,
       CASE WHEN readable THEN json_array_length(document)::BIGINT END AS record_count,
       strlen(content) AS size_bytes
FROM files
"""

FIELD_USAGE = f"""
WITH {ARCHIVE},
parents AS (
    SELECT archived.path, ingest_date, field.key, field.type, field.value
    FROM archived, json_each(record) field WHERE ingest_date IS NOT NULL
),
fields AS (
    SELECT path, ingest_date, key AS field_path, type FROM parents
    UNION ALL
    SELECT parents.path, ingest_date, parents.key || '.' || child.key, child.type
    FROM parents, json_each(parents.value) child WHERE parents.type = 'OBJECT'
)
SELECT field_path,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(*) AS record_count, count(DISTINCT path) AS file_count,
       min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM fields GROUP BY ALL
"""
