"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

_NORMALISED_TEXT = r"regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')"

DUPLICATE_GROUPS = f"""
WITH tidy AS (SELECT doc_id, {_NORMALISED_TEXT} AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM tidy
WINDOW copies AS (PARTITION BY text)
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE size = 50
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

# Covers only the ``url_verdicts`` columns that do not depend on the link graph.
MATCHING_URL_RULES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM urls LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY ALL
"""
