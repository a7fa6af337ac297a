"""DuckDB SQL equivalents of the queries in ``reports``."""

from yearbook.queries.common_sql import FINITE_FACTS

STAR_ROLLUP = f"""
WITH {FINITE_FACTS}
SELECT indicator_key, grouping(region) = 0 AS by_region, grouping(income_level) = 0 AS by_income,
       grouping(era) = 0 AS by_era, region, income_level, era, count(*) AS fact_count,
       count(DISTINCT country_key) AS country_count, avg(gdp_usd) AS avg_gdp_usd
FROM facts JOIN dim_country USING (country_key) JOIN dim_time USING (time_key)
GROUP BY indicator_key, CUBE (region, income_level, era)
"""

ERA_AVERAGES = f"""
WITH {FINITE_FACTS}
SELECT indicator_key, country_key, indicator_name, country_name,
       avg(gdp_usd) FILTER (era = 'Pre-1990') AS avg_pre_1990,
       avg(gdp_usd) FILTER (era = '1990s') AS avg_1990s,
       avg(gdp_usd) FILTER (era = '2000s') AS avg_2000s,
       avg(gdp_usd) FILTER (era = '2010s') AS avg_2010s,
       avg(gdp_usd) FILTER (era = '2020s') AS avg_2020s
FROM facts JOIN dim_country USING (country_key) JOIN dim_time USING (time_key)
JOIN dim_indicator USING (indicator_key) GROUP BY ALL
"""

YEARLY_RANKINGS = f"""
WITH {FINITE_FACTS},
ranked AS (
    SELECT *, rank() OVER (peers ORDER BY gdp_usd DESC)::INTEGER AS country_rank,
           CASE WHEN gdp_usd > 0 THEN gdp_usd / sum(greatest(gdp_usd, 0)) OVER peers END AS share
    FROM facts WINDOW peers AS (PARTITION BY indicator_key, time_key)
)
SELECT now.*, before.country_rank - now.country_rank AS places_gained
FROM ranked now LEFT JOIN ranked before
  ON before.indicator_key = now.indicator_key AND before.country_key = now.country_key
 AND before.time_key = now.time_key - 1
"""

RATIOS_TO_GDP = f"""
WITH {FINITE_FACTS}, base AS (SELECT * FROM facts WHERE indicator_key = 'GDP' AND gdp_usd > 0)
SELECT facts.*, base.time_key AS base_year, base.gdp_usd AS base_value,
       facts.gdp_usd / base.gdp_usd AS ratio
FROM facts ASOF LEFT JOIN base
  ON facts.country_key = base.country_key AND facts.time_key >= base.time_key
WHERE facts.indicator_key <> 'GDP'
"""

REGIONAL_GROWTH = f"""
WITH {FINITE_FACTS}
SELECT indicator_key, region, time_key, count(*) AS country_count, sum(gdp_usd) AS total,
       sum(previous_value) AS previous_total, total / previous_total AS growth_factor
FROM growths JOIN dim_country USING (country_key) WHERE region IS NOT NULL GROUP BY 1, 2, 3
"""

INCOME_MEDIANS = f"""
WITH {FINITE_FACTS},
classified AS (
    SELECT *, (
        SELECT trim(income_level, ' ') AS level FROM country_profiles profile
        WHERE profile.country_key = facts.country_key AND year(published_on) <= time_key
          AND length(level) BETWEEN 1 AND 50
        ORDER BY published_on DESC, level DESC LIMIT 1
    ) AS income_level
    FROM facts
)
SELECT indicator_key, time_key, income_level, count(*) AS country_count,
       median(gdp_usd) AS median_value
FROM classified GROUP BY ALL
"""

YEARLY_CHANGES = f"""
WITH {FINITE_FACTS}
SELECT *, gdp_usd - previous_value AS value_change,
       CASE WHEN previous_value > 0 THEN value_change / previous_value END AS growth_rate
FROM paired
"""

DECADE_SUMMARIES = f"""
WITH {FINITE_FACTS},
decades AS (
    SELECT indicator_key, country_key, decade, count(*) AS year_count, avg(gdp_usd) AS avg_gdp_usd,
           min(time_key) AS first_year, max(time_key) AS last_year,
           list(gdp_usd ORDER BY time_key) AS figures
    FROM facts JOIN dim_time USING (time_key) GROUP BY ALL
)
SELECT * EXCLUDE (figures),
       CASE WHEN year_count > 1 AND figures[1] > 0 AND figures[-1] > 0
            THEN pow(figures[-1] / figures[1], 1 / (last_year - first_year)) END AS yearly_factor
FROM decades
"""

TRAILING_MEANS = f"""
WITH {FINITE_FACTS}
SELECT indicator_key, country_key, now.time_key,
       count(*) FILTER (past.time_key > now.time_key - 5) AS window_count,
       avg(past.gdp_usd) FILTER (past.time_key > now.time_key - 5) AS moving_avg,
       max(past.gdp_usd) AS running_peak
FROM facts now JOIN facts past USING (indicator_key, country_key)
WHERE past.time_key <= now.time_key GROUP BY 1, 2, 3
"""

SERIES_COVERAGE = f"""
WITH {FINITE_FACTS},
spaced AS (
    SELECT *, lead(time_key) OVER (PARTITION BY indicator_key, country_key ORDER BY time_key)
              - time_key - 1 AS gap
    FROM facts
)
SELECT indicator_key, country_key, min(time_key) AS first_year, max(time_key) AS last_year,
       arg_max(gdp_usd, time_key) AS latest_value, count(*) AS years_present,
       last_year - first_year + 1 - years_present AS years_missing,
       coalesce(max(gap), 0) AS longest_gap
FROM spaced GROUP BY 1, 2
"""

FILLED_SERIES = f"""
WITH {FINITE_FACTS},
grid AS (
    SELECT indicator_key, country_key, time_key
    FROM (SELECT indicator_key, country_key, min(time_key) AS low, max(time_key) AS high
          FROM facts GROUP BY ALL)
    JOIN dim_time ON time_key BETWEEN low AND high
)
SELECT grid.*,
       if(a.time_key = b.time_key, a.gdp_usd, a.gdp_usd
          + (b.gdp_usd - a.gdp_usd) * ((grid.time_key - a.time_key) / (b.time_key - a.time_key))
       ) AS gdp_usd,
       a.time_key <> b.time_key AS is_filled
FROM grid
ASOF JOIN facts a ON a.indicator_key = grid.indicator_key AND a.country_key = grid.country_key
                 AND a.time_key <= grid.time_key
ASOF JOIN facts b ON b.indicator_key = grid.indicator_key AND b.country_key = grid.country_key
                 AND b.time_key >= grid.time_key
"""

DECLINE_PERIODS = f"""
WITH {FINITE_FACTS},
falls AS (
    SELECT *, time_key - row_number() OVER (
        PARTITION BY indicator_key, country_key ORDER BY time_key
    ) AS spell
    FROM paired WHERE gdp_usd < previous_value
),
spells AS (
    SELECT indicator_key, country_key, min(time_key) AS start_year, max(time_key) AS end_year,
           max(previous_value) AS peak_value, min(gdp_usd) AS trough_value
    FROM falls GROUP BY indicator_key, country_key, spell
)
SELECT *, (
    SELECT min(time_key) FROM facts
    WHERE facts.indicator_key = spells.indicator_key AND facts.country_key = spells.country_key
      AND time_key > end_year AND gdp_usd >= peak_value
) AS recovery_year
FROM spells
"""

GROWTH_OUTLIERS = f"""
WITH {FINITE_FACTS},
centred AS (
    SELECT *, log_growth - median(log_growth) OVER series AS distance FROM growths
    WINDOW series AS (PARTITION BY indicator_key, country_key) QUALIFY count(*) OVER series >= 10
),
scaled AS (
    SELECT *, median(abs(distance)) OVER (PARTITION BY indicator_key, country_key) AS spread
    FROM centred
)
SELECT indicator_key, country_key, time_key, log_growth, distance / spread AS score
FROM scaled WHERE spread >= 1e-9 AND abs(score) > 6
"""

UNIT_ERRORS = f"""
WITH {FINITE_FACTS},
neighbours AS (
    SELECT *, lag(gdp_usd) OVER series AS earlier, lead(gdp_usd) OVER series AS later,
           pow(1000, round((log10(gdp_usd) - log10(earlier)) / 3)) AS factor,
           median(log10(gdp_usd)) OVER (series ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS usual
    FROM facts WHERE gdp_usd > 0
    WINDOW series AS (PARTITION BY indicator_key, country_key ORDER BY time_key)
)
SELECT * EXCLUDE (earlier, later, usual), gdp_usd / factor AS likely_value FROM neighbours
WHERE factor <> 1 AND likely_value > earlier / 2 AND likely_value < earlier * 2
  AND likely_value > later / 2 AND likely_value < later * 2
  AND abs(log10(likely_value) - usual) < abs(log10(gdp_usd) - usual) - 1e-9
"""

DUPLICATE_SERIES = f"""
WITH {FINITE_FACTS},
contents AS (
    SELECT indicator_key, country_key, list((time_key, gdp_usd) ORDER BY time_key) AS points,
           count(DISTINCT gdp_usd) AS distinct_figures
    FROM facts GROUP BY ALL
)
SELECT indicator_key, country_key, first(indicator_key) OVER alike AS original_indicator,
       first(country_key) OVER alike AS original_country, len(points) AS year_count,
       distinct_figures
FROM contents WINDOW alike AS (PARTITION BY points ORDER BY indicator_key, country_key)
QUALIFY row_number() OVER alike > 1
"""

COUNTRY_CORRELATIONS = f"""
WITH {FINITE_FACTS},
pairs AS (
    SELECT indicator_key, a.country_key AS country_a, b.country_key AS country_b,
           a.log_growth AS x, b.log_growth AS y
    FROM growths a JOIN growths b USING (indicator_key, time_key)
    WHERE a.country_key < b.country_key
)
SELECT indicator_key, country_a, country_b, count(*) AS year_count,
       if(abs(corr(x, y)) <= 1e-9, 0, corr(x, y)) AS correlation
FROM pairs GROUP BY 1, 2, 3
HAVING count(*) >= 15 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9
"""

COMOVEMENT_BLOCS = f"""
WITH RECURSIVE links AS (
    SELECT indicator_key, unnest([country_a, country_b]) AS near,
           unnest([country_b, country_a]) AS far
    FROM ({COUNTRY_CORRELATIONS}) WHERE correlation >= 0.8
),
reachable(indicator_key, country_key, near) AS (
    SELECT indicator_key, near, near FROM links
    UNION
    SELECT indicator_key, country_key, far FROM reachable JOIN links USING (indicator_key, near)
)
SELECT indicator_key, country_key, min(near) AS bloc_key, count(*) AS bloc_size
FROM reachable GROUP BY ALL
"""

LEADING_CORRELATIONS = f"""
WITH {FINITE_FACTS},
pairs AS (
    SELECT own.indicator_key, (base.time_key - own.time_key)::INTEGER AS lead_years,
           own.log_growth AS x, base.log_growth AS y
    FROM growths own JOIN growths base USING (country_key)
    WHERE own.indicator_key <> 'GDP' AND base.indicator_key = 'GDP'
      AND base.time_key - own.time_key BETWEEN 0 AND 2
)
SELECT indicator_key, lead_years, count(*) AS pair_count,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9
            THEN if(abs(corr(x, y)) <= 1e-9, 0, corr(x, y)) END AS correlation
FROM pairs GROUP BY 1, 2 HAVING count(*) >= 15
"""

COUNTRY_INEQUALITY = """
WITH shares AS (
    SELECT indicator_key, time_key, gdp_usd / avg(gdp_usd) OVER year AS own,
           avg(gdp_usd) OVER (PARTITION BY indicator_key, time_key, region)
               / avg(gdp_usd) OVER year AS regional
    FROM fact_gdp JOIN dim_country USING (country_key)
    WHERE gdp_usd > 0 AND isfinite(gdp_usd) AND region IS NOT NULL
    WINDOW year AS (PARTITION BY indicator_key, time_key)
),
gaps AS (
    SELECT indicator_key, time_key, avg(abs(a.own - b.own)) / 2 AS gini
    FROM shares a JOIN shares b USING (indicator_key, time_key) GROUP BY ALL
),
entropies AS (
    SELECT indicator_key, time_key, count(*) AS country_count, avg(own * ln(own)) AS theil,
           avg(regional * ln(regional)) AS theil_between
    FROM shares GROUP BY ALL
)
SELECT indicator_key, time_key, country_count, if(gini < 1e-7, 0, gini) AS gini,
       if(theil < 1e-7, 0, theil) AS theil,
       if(theil_between < 1e-7, 0, theil_between) AS theil_between
FROM entropies JOIN gaps USING (indicator_key, time_key)
"""
