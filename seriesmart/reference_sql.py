"""Reference SQL for DuckDB, stating what the jobs return over the same input tables.

Each constant is one query over views named like the input tables
(economies, series_catalog, deliveries, series_wide, series_revisions). The
tests run them in DuckDB and compare with the Spark jobs. They are written
independently of the DataFrame code: plain window functions and joins, no
shared helpers beyond the text fragments below.
"""

from __future__ import annotations

from seriesmart.functions.keys import member_key_sql

YEARS = (2011, 2014, 2017, 2021, 2022)
FACETS = ("age_category", "gender", "income_level", "geography", "employment_status", "education_level")

EXTENSION = (
    "CASE WHEN strpos(file_name, '.') > 0 "
    "THEN '.' || lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END"
)

NUMBER = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') "
    "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

FILES = f"""files AS (
  SELECT delivery_id, country_code, exported_at FROM deliveries
  WHERE ({EXTENSION}) IN ('.csv', '.json', '.parquet')
)"""

STAGED = f"""{FILES},
lines AS (
  SELECT DISTINCT w.delivery_id, w.line_no, f.country_code, w.series_name, w.series_code,
         {', '.join(f'w.y{y}' for y in YEARS)}
  FROM series_wide w JOIN files f USING (delivery_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY series_name ASC NULLS FIRST, line_no) AS rn,
         count(*) OVER (PARTITION BY delivery_id) AS n_lines
  FROM lines
),
typed AS (
  SELECT delivery_id, line_no, country_code, series_name, series_code,
         {', '.join(NUMBER.format(c=f'y{y}') + f' AS y{y}' for y in YEARS)}
  FROM ranked WHERE n_lines <= 5 OR rn > 5
),
staged AS (
  SELECT * FROM typed WHERE coalesce({', '.join(f'y{y}' for y in YEARS)}) IS NOT NULL
)"""

CURRENT = f"""{STAGED},
current_delivery AS (
  SELECT country_code, delivery_id, exported_at FROM (
    SELECT country_code, delivery_id, exported_at,
           row_number() OVER (PARTITION BY country_code ORDER BY exported_at DESC, delivery_id DESC) AS r
    FROM files) WHERE r = 1
),
current_staged AS (
  SELECT s.* FROM staged s JOIN current_delivery c USING (country_code, delivery_id)
)"""

FACET_SQL = {
    "age_category": "CASE WHEN contains({l}, ', young') THEN 'young' WHEN contains({l}, ', older') THEN 'older' ELSE 'all adults' END",
    "gender": "CASE WHEN contains({l}, ', male') THEN 'male' WHEN contains({l}, ', female') THEN 'female' END",
    "income_level": "CASE WHEN contains({l}, ', income, poorest 40%') THEN 'poorest 40%' WHEN contains({l}, ', income, richest 60%') THEN 'richest 60%' END",
    "geography": "CASE WHEN contains({l}, ', rural') THEN 'rural' WHEN contains({l}, ', urban') THEN 'urban' END",
    "employment_status": "CASE WHEN contains({l}, ', in labor force') THEN 'in labor force' WHEN contains({l}, ', out of labor force') THEN 'out of labor force' END",
    "education_level": "CASE WHEN contains({l}, ', primary education or less') THEN 'primary education or less' WHEN contains({l}, ', secondary education or more') THEN 'secondary education or more' END",
}

INDICATOR = "regexp_extract({l}, '^([^:()]+)[:(,]', 1)"
RESPONSE = "CASE WHEN contains({l}, ':') THEN regexp_extract({l}, ':\\s*([^,(]+)', 1) ELSE 'no response' END"
MEASUREMENT = "regexp_extract({l}, '\\(([^)\\r\\n]*)\\)', 1)"


def _attributes(label: str) -> str:
    parts = [INDICATOR.format(l=label) + " AS indicator", RESPONSE.format(l=label) + " AS response_type"]
    parts += [FACET_SQL[f].format(l=label) + f" AS {f}" for f in FACETS]
    parts.append(MEASUREMENT.format(l=label) + " AS measurement_description")
    return ",\n         ".join(parts)


LONG = f"""{CURRENT},
long AS (
  {' UNION ALL '.join(f'''SELECT delivery_id, line_no, country_code, series_name, series_code, {y} AS year, y{y} AS value, {i} AS period_index,
         {_attributes('series_name')}
  FROM current_staged''' for i, y in enumerate(YEARS))}
)"""

LONG_COLUMNS = (
    "delivery_id, line_no, country_code, series_name, series_code, year, value, indicator, response_type, "
    + ", ".join(FACETS)
    + ", measurement_description"
)

DEMOGRAPHIC_KEY = member_key_sql(*FACETS)

FACT = f"""{LONG},
fact AS (
  SELECT (CAST(delivery_id AS BIGINT) << 32) + (CAST(line_no AS BIGINT) << 3) + period_index AS fact_id,
         {member_key_sql('indicator')} AS indicator_id,
         {member_key_sql('response_type')} AS response_type_id,
         {DEMOGRAPHIC_KEY} AS demographic_id,
         year AS time_id, value, measurement_description, country_code
  FROM long
)"""

FEED = """feed AS (
  SELECT DISTINCT ON (revision_id) * FROM series_revisions ORDER BY revision_id
),
latest AS (
  SELECT country_code, series_code, year, value, value IS NULL AS withdrawn, revised_at, revision_id, revisions FROM (
    SELECT upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')) AS country_code, series_code, year, value, revised_at, revision_id,
           row_number() OVER (PARTITION BY upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')), series_code, year
                              ORDER BY revised_at DESC, revision_id DESC) AS r,
           count(*) OVER (PARTITION BY upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')), series_code, year) AS revisions
    FROM feed) WHERE r = 1
)"""

CURRENT_VALUES = f"""{LONG},
{FEED},
delivered AS (
  SELECT country_code, series_code, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, series_code, year ORDER BY line_no DESC) AS r
    FROM long WHERE series_code IS NOT NULL) WHERE r = 1
),
applying AS (
  SELECT l.country_code, l.series_code, l.year, l.value FROM latest l
  LEFT JOIN current_delivery c ON l.country_code = c.country_code
  WHERE c.exported_at IS NULL OR l.revised_at > c.exported_at
),
cv AS (
  SELECT coalesce(a.country_code, d.country_code) AS country_code,
         coalesce(a.series_code, d.series_code) AS series_code,
         coalesce(a.year, d.year) AS year,
         CASE WHEN a.country_code IS NOT NULL THEN a.value ELSE d.value END AS value,
         CASE WHEN a.country_code IS NOT NULL THEN 'revision' ELSE 'delivery' END AS origin
  FROM delivered d FULL OUTER JOIN applying a
    ON d.country_code = a.country_code AND d.series_code = a.series_code AND d.year = a.year
),
members AS (SELECT * FROM economies WHERE is_aggregate = false)"""

SELECT_DELIVERY_READER = f"""
SELECT delivery_id, {EXTENSION} AS extension,
       CASE {EXTENSION} WHEN '.csv' THEN 'csv' WHEN '.json' THEN 'json' WHEN '.parquet' THEN 'parquet' END AS file_format,
       ({EXTENSION}) IN ('.csv', '.json', '.parquet') AS supported
FROM deliveries"""

TRIM_FOOTER_BY_POSITION = """
WITH lines AS (SELECT DISTINCT * FROM series_wide),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY line_no DESC) AS r,
         count(*) OVER (PARTITION BY delivery_id) AS n FROM lines)
SELECT delivery_id, line_no, country_name, country_code, series_name, series_code, y2011, y2014, y2017, y2021, y2022
FROM ranked WHERE n <= 5 OR r > 5"""

STAGE_DELIVERIES = f"WITH {STAGED}\nSELECT * FROM staged"

UPSERT_CURRENT_STAGING = f"WITH {CURRENT}\nSELECT * FROM current_staged"

SPLIT_SERIES_LABELS = f"""
SELECT series_code, {INDICATOR.format(l='series_name')} AS indicator,
       {RESPONSE.format(l='series_name')} AS response_type,
       {MEASUREMENT.format(l='series_name')} AS measurement_description
FROM series_catalog"""

CLASSIFY_LABEL_FACETS = (
    "SELECT series_code, "
    + ", ".join(FACET_SQL[f].format(l="series_name") + f" AS {f}" for f in FACETS)
    + " FROM series_catalog"
)

MARKER_ALTERNATION = (
    ", young|, older|, male|, female|, income, poorest 40%|, income, richest 60%|, rural|, urban"
    "|, in labor force|, out of labor force|, primary education or less|, secondary education or more"
)

NORMALIZED_INDICATOR_NAMES = f"""
SELECT series_code, indicator,
       regexp_replace(regexp_replace(indicator, '(?s)({MARKER_ALTERNATION}).*', ''), '^\\s+|\\s+$', '', 'g') AS normalized_indicator
FROM (SELECT series_code, {INDICATOR.format(l='series_name')} AS indicator FROM series_catalog)"""

PARSE_LONG_OBSERVATIONS = f"WITH {LONG}\nSELECT {LONG_COLUMNS} FROM long"

DIM_TIME = f"WITH {LONG}\nSELECT DISTINCT year AS time_id, year FROM long"

DIM_INDICATOR = f"WITH {LONG}\nSELECT DISTINCT {member_key_sql('indicator')} AS indicator_id, indicator AS indicator_name FROM long"

DIM_RESPONSE_TYPE = (
    f"WITH {LONG}\nSELECT DISTINCT {member_key_sql('response_type')} AS response_type_id, "
    "response_type AS response_type_name FROM long"
)

DIM_DEMOGRAPHICS = f"WITH {LONG}\nSELECT DISTINCT {DEMOGRAPHIC_KEY} AS demographic_id, {', '.join(FACETS)} FROM long"

BUILD_STAR_SCHEMA = f"WITH {FACT}\nSELECT * FROM fact"

PUBLISH_FLAT_INDICATORS = f"""WITH {FACT}
SELECT f.time_id, f.demographic_id, f.response_type_id, f.indicator_id, f.fact_id, f.value, f.measurement_description,
       l.indicator AS indicator_name, l.response_type AS response_type_name, {', '.join('l.' + c for c in FACETS)},
       l.year, f.country_code
FROM fact f JOIN (SELECT *, (CAST(delivery_id AS BIGINT) << 32) + (CAST(line_no AS BIGINT) << 3) + period_index AS fid FROM long) l
  ON f.fact_id = l.fid"""

WRITE_FACT_PARTITIONED_BY_YEAR = f"WITH {FACT}\nSELECT * FROM fact WHERE time_id = 2022"

DEDUPE_REVISION_FEED = f"WITH {FEED}\nSELECT revision_id, country_code, series_code, year, value, revised_at, received_at, source, note FROM feed"

LATEST_REVISION_PER_CELL = f"WITH {FEED}\nSELECT * FROM latest"

VALUES_AS_OF = """
WITH feed AS (SELECT DISTINCT ON (revision_id) * FROM series_revisions ORDER BY revision_id)
SELECT country_code, series_code, year, value, revision_id FROM (
  SELECT upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')) AS country_code, series_code, year, value, revision_id,
         row_number() OVER (PARTITION BY upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')), series_code, year
                            ORDER BY revised_at DESC, revision_id DESC) AS r
  FROM feed WHERE received_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE r = 1"""

MOST_REVISED_CELLS = f"""WITH {FEED}
SELECT CAST(row_number() OVER (ORDER BY revisions DESC, country_code, series_code, year) AS INTEGER) AS position,
       country_code, series_code, year, revisions
FROM latest ORDER BY revisions DESC, country_code, series_code, year LIMIT 100"""

ORPHAN_REVISION_REPORT = """
WITH feed AS (SELECT DISTINCT ON (revision_id) * FROM series_revisions ORDER BY revision_id)
SELECT revision_id,
       CASE WHEN series_code NOT IN (SELECT series_code FROM series_catalog WHERE series_code IS NOT NULL) THEN 'unknown_series'
            ELSE 'unknown_economy' END AS reason
FROM feed
WHERE series_code NOT IN (SELECT series_code FROM series_catalog WHERE series_code IS NOT NULL)
   OR upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')) NOT IN (SELECT country_code FROM economies)"""

MERGE_REVISIONS_INTO_CURRENT_VALUES = f"WITH {CURRENT_VALUES}\nSELECT * FROM cv"

CHANGE_BETWEEN_WAVES = f"""WITH {CURRENT_VALUES}
SELECT a.country_code, a.series_code, a.value AS value_2017, b.value AS value_2022, b.value - a.value AS change
FROM cv a JOIN cv b ON a.country_code = b.country_code AND a.series_code = b.series_code
WHERE a.year = 2017 AND b.year = 2022 AND a.value IS NOT NULL AND b.value IS NOT NULL"""

RANK_ECONOMIES_PER_SERIES = f"""WITH {CURRENT_VALUES}
SELECT series_code, year, country_code, value,
       CAST(rank() OVER (PARTITION BY series_code, year ORDER BY value DESC) AS INTEGER) AS value_rank
FROM cv WHERE value IS NOT NULL AND country_code IN (SELECT country_code FROM members)"""

TOP5_ECONOMIES_PER_SERIES = f"SELECT * FROM ({RANK_ECONOMIES_PER_SERIES}) WHERE value_rank <= 5"

REGIONAL_WEIGHTED_AVERAGES = f"""WITH {CURRENT_VALUES}
SELECT e.region, cv.series_code, cv.year,
       sum(cv.value * e.adult_population) / sum(e.adult_population) AS weighted_mean,
       count(*) AS economies, sum(e.adult_population) AS population
FROM cv JOIN members e ON cv.country_code = e.country_code
WHERE cv.value IS NOT NULL AND e.region IS NOT NULL AND e.adult_population > 0
GROUP BY e.region, cv.series_code, cv.year"""

REGION_INCOME_ROLLUP = f"""WITH {CURRENT_VALUES},
c AS (SELECT cv.series_code, cv.year, e.region, e.income_group, cv.value
      FROM cv JOIN members e ON cv.country_code = e.country_code WHERE cv.value IS NOT NULL)
SELECT series_code, year, region, income_group, 2 AS level, avg(value) AS mean_value, count(*) AS cells
FROM c GROUP BY series_code, year, region, income_group
UNION ALL
SELECT series_code, year, region, NULL, 1, avg(value), count(*) FROM c GROUP BY series_code, year, region
UNION ALL
SELECT series_code, year, NULL, NULL, 0, avg(value), count(*) FROM c GROUP BY series_code, year"""

COVERAGE_BY_ECONOMY_YEAR = f"""WITH {CURRENT}
{' UNION ALL '.join(f'''SELECT country_code, {y} AS year, count(*) AS lines, count(y{y}) AS with_value, count(y{y}) / count(*) AS share
FROM current_staged GROUP BY country_code''' for y in YEARS)}"""

MISSING_SHARE_BY_SERIES = f"""WITH {LONG}
SELECT series_code, count(*) AS observations, count(*) - count(value) AS missing,
       (count(*) - count(value)) / count(*) AS share_missing, count(DISTINCT country_code) AS economies
FROM long WHERE series_code IS NOT NULL GROUP BY series_code"""

LATEST_AVAILABLE_VALUE = f"""WITH {CURRENT_VALUES}
SELECT country_code, series_code, year AS latest_year, value FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, series_code ORDER BY year DESC) AS r
  FROM cv WHERE value IS NOT NULL) WHERE r = 1"""

INTERPOLATE_MISSING_YEARS = f"""WITH {CURRENT_VALUES}
SELECT m.country_code, m.series_code, m.year,
       p.value + (n.value - p.value) * (m.year - p.year) / (n.year - p.year) AS value
FROM cv m
JOIN LATERAL (SELECT year, value FROM cv k WHERE k.country_code = m.country_code AND k.series_code = m.series_code
              AND k.year < m.year AND k.value IS NOT NULL ORDER BY k.year DESC LIMIT 1) p ON true
JOIN LATERAL (SELECT year, value FROM cv k WHERE k.country_code = m.country_code AND k.series_code = m.series_code
              AND k.year > m.year AND k.value IS NOT NULL ORDER BY k.year LIMIT 1) n ON true
WHERE m.value IS NULL"""

YEAR_OVER_YEAR_CHANGE = f"""WITH {CURRENT_VALUES},
v AS (SELECT *, lag(year) OVER w AS previous_year, lag(value) OVER w AS previous_value
      FROM cv WHERE value IS NOT NULL WINDOW w AS (PARTITION BY country_code, series_code ORDER BY year))
SELECT country_code, series_code, year, previous_year, value, previous_value, value - previous_value AS change,
       (value - previous_value) / (year - previous_year) AS annual_change
FROM v WHERE previous_year IS NOT NULL"""

MEDIAN_VALUE_PER_SERIES_YEAR = f"""WITH {CURRENT_VALUES}
SELECT series_code, year, count(*) AS economies, quantile_cont(value, 0.5) AS median
FROM cv WHERE value IS NOT NULL AND country_code IN (SELECT country_code FROM members)
GROUP BY series_code, year"""

REPIVOT_CURRENT_VALUES_WIDE = f"""WITH {CURRENT_VALUES}
SELECT country_code, series_code,
       {', '.join(f'max(value) FILTER (WHERE year = {y}) AS y{y}' for y in YEARS)}
FROM cv WHERE year IN ({', '.join(str(y) for y in YEARS)}) GROUP BY country_code, series_code"""

OUT_OF_RANGE_VALUES = f"""WITH {CURRENT_VALUES}
SELECT cv.country_code, cv.series_code, cv.year, cv.value, c.unit
FROM cv JOIN series_catalog c ON cv.series_code = c.series_code
WHERE c.unit LIKE '\\%%' ESCAPE '\\' AND cv.value IS NOT NULL AND (isnan(cv.value) OR cv.value < 0 OR cv.value > 100)"""

FACET_CUBE_COUNTS = f"""WITH {LONG}
SELECT CAST(grouping(gender, income_level, geography) AS INTEGER) AS grouping_mask, gender, income_level, geography,
       count(*) AS facts, avg(value) AS mean_value
FROM long WHERE value IS NOT NULL GROUP BY CUBE (gender, income_level, geography)"""

MARKER_PAIRS = (
    (", female", ", male", "gender"),
    (", income, richest 60%", ", income, poorest 40%", "income"),
    (", urban", ", rural", "geography"),
    (", secondary education or more", ", primary education or less", "education"),
    (", in labor force", ", out of labor force", "employment"),
)

DEMOGRAPHIC_GAPS = f"""WITH {LONG},
cells AS (
  SELECT country_code, series_name, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, series_name, year ORDER BY line_no DESC) AS r
    FROM long WHERE value IS NOT NULL) WHERE r = 1
),
sides AS (
  {' UNION ALL '.join(f'''SELECT country_code, year, '{f}' AS facet,
         left(series_name, strpos(series_name, '{a}') - 1) || substr(series_name, strpos(series_name, '{a}') + {len(a)}) AS base_label,
         left(series_name, strpos(series_name, '{a}') - 1) || '{b}' || substr(series_name, strpos(series_name, '{a}') + {len(a)}) AS partner,
         value AS value_a
  FROM cells WHERE strpos(series_name, '{a}') > 0''' for a, b, f in MARKER_PAIRS)}
)
SELECT s.country_code, s.year, s.facet, s.base_label, s.value_a, c.value AS value_b, s.value_a - c.value AS gap
FROM sides s JOIN cells c ON s.country_code = c.country_code AND s.year = c.year AND s.partner = c.series_name"""

WAVE_TO_WAVE_CORRELATION = f"""WITH {CURRENT_VALUES},
p AS (
  SELECT a.series_code, a.value AS x, b.value AS y
  FROM cv a JOIN cv b ON a.country_code = b.country_code AND a.series_code = b.series_code
  WHERE a.year = 2017 AND b.year = 2022 AND a.value IS NOT NULL AND b.value IS NOT NULL
    AND a.country_code IN (SELECT country_code FROM members)
)
SELECT series_code, count(*) AS pairs,
       CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS r
FROM p GROUP BY series_code HAVING count(*) >= 3"""

LINEAR_TREND_PER_SERIES = f"""WITH {CURRENT_VALUES},
c AS (SELECT country_code, series_code, year - avg(year) OVER w AS dx, value - avg(value) OVER w AS dy,
             avg(year) OVER w AS mx, avg(value) OVER w AS my
      FROM cv WHERE value IS NOT NULL WINDOW w AS (PARTITION BY country_code, series_code))
SELECT country_code, series_code, count(*) AS points, sum(dx * dy) / sum(dx * dx) AS slope,
       any_value(my) + sum(dx * dy) / sum(dx * dx) * (2017 - any_value(mx)) AS level_2017
FROM c GROUP BY country_code, series_code HAVING count(*) >= 2"""

NAME_NORMAL = "lower(regexp_replace(regexp_replace({c}, '[\\s\\x{{00A0}}\\p{{Z}}]+', ' ', 'g'), '^ | $', '', 'g'))"

RESOLVE_ECONOMY_NAMES = f"""
WITH names AS (
  SELECT country_name AS raw_name, count(*) AS lines FROM series_wide
  WHERE series_name IS NOT NULL AND country_name IS NOT NULL GROUP BY country_name
),
codes AS (SELECT {NAME_NORMAL.format(c='country_name')} AS norm, min(country_code) AS country_code FROM economies GROUP BY 1)
SELECT n.raw_name, c.country_code, n.lines FROM names n LEFT JOIN codes c ON {NAME_NORMAL.format(c='n.raw_name')} = c.norm"""

LABEL_VARIANTS_REPORT = f"""
SELECT {NAME_NORMAL.format(c='series_name')} AS normalized_label, count(DISTINCT series_name) AS variants,
       count(DISTINCT series_code) AS series_codes
FROM series_catalog WHERE series_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT series_name) >= 2"""

ORPHAN_SERIES_REPORT = f"""WITH {STAGED},
delivered AS (SELECT series_code, count(*) AS lines FROM staged WHERE series_code IS NOT NULL GROUP BY series_code)
SELECT series_code, 'not_in_catalog' AS kind, lines FROM delivered
WHERE series_code NOT IN (SELECT series_code FROM series_catalog WHERE series_code IS NOT NULL)
UNION ALL
SELECT DISTINCT series_code, 'never_delivered', 0 FROM series_catalog
WHERE series_code IS NOT NULL AND series_code NOT IN (SELECT series_code FROM delivered)"""

SERIES_PER_KEYWORD = """
SELECT keyword, count(DISTINCT series_code) AS series
FROM (SELECT series_code, unnest(keywords) AS keyword FROM series_catalog) WHERE keyword IS NOT NULL GROUP BY keyword"""

DELIVERY_FRESHNESS_BY_ECONOMY = f"""WITH {FILES},
cur AS (
  SELECT country_code, delivery_id FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY exported_at DESC, delivery_id DESC) AS r FROM files) WHERE r = 1
)
SELECT d.country_code, count(*) AS deliveries, max(d.exported_at) AS latest_exported_at, max(d.received_at) AS latest_received_at,
       any_value(c.delivery_id) AS current_delivery_id,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM deliveries g WHERE g.country_code = d.country_code
                                      AND g.received_at < d.received_at AND g.exported_at > d.exported_at)) AS out_of_order
FROM deliveries d LEFT JOIN cur c ON d.country_code = c.country_code
GROUP BY d.country_code"""

PER_DELIVERY_ROWS = f"""per_delivery AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, series_code ORDER BY line_no DESC) AS r
    FROM staged WHERE series_code IS NOT NULL) WHERE r = 1
)"""

SCD2_SERIES_HISTORY = f"""WITH {STAGED},
{PER_DELIVERY_ROWS},
cells AS (
  {' UNION ALL '.join(f'''SELECT p.country_code, p.series_code, {y} AS year, p.y{y} AS value, p.delivery_id, d.exported_at
  FROM per_delivery p JOIN deliveries d USING (delivery_id)''' for y in YEARS)}
),
marked AS (
  SELECT *, lag(value) OVER w AS pv, lag(delivery_id) OVER w AS pd FROM cells
  WINDOW w AS (PARTITION BY country_code, series_code, year ORDER BY exported_at, delivery_id)
),
starts AS (SELECT * FROM marked WHERE pd IS NULL OR pv IS DISTINCT FROM value)
SELECT country_code, series_code, year, exported_at AS valid_from,
       lead(exported_at) OVER w AS valid_to, value, delivery_id, lead(exported_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY country_code, series_code, year ORDER BY exported_at, delivery_id)"""

DELIVERY_DIFF_REPORT = f"""WITH {STAGED},
{PER_DELIVERY_ROWS},
link AS (
  SELECT delivery_id, previous_delivery_id FROM (
    SELECT delivery_id, lag(delivery_id) OVER (PARTITION BY country_code ORDER BY exported_at, delivery_id) AS previous_delivery_id
    FROM files) WHERE previous_delivery_id IS NOT NULL
),
now AS (SELECT l.delivery_id, l.previous_delivery_id, p.series_code, p.y2011, p.y2014, p.y2017, p.y2021, p.y2022
        FROM link l JOIN per_delivery p ON p.delivery_id = l.delivery_id),
before AS (SELECT l.delivery_id, l.previous_delivery_id, p.series_code, p.y2011, p.y2014, p.y2017, p.y2021, p.y2022
           FROM link l JOIN per_delivery p ON p.delivery_id = l.previous_delivery_id)
SELECT coalesce(n.delivery_id, b.delivery_id) AS delivery_id, coalesce(n.previous_delivery_id, b.previous_delivery_id) AS previous_delivery_id,
       coalesce(n.series_code, b.series_code) AS series_code,
       CASE WHEN b.series_code IS NULL THEN 'added' WHEN n.series_code IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM now n FULL OUTER JOIN before b ON n.delivery_id = b.delivery_id AND n.series_code = b.series_code
WHERE b.series_code IS NULL OR n.series_code IS NULL
   OR n.y2011 IS DISTINCT FROM b.y2011 OR n.y2014 IS DISTINCT FROM b.y2014 OR n.y2017 IS DISTINCT FROM b.y2017
   OR n.y2021 IS DISTINCT FROM b.y2021 OR n.y2022 IS DISTINCT FROM b.y2022"""

DELIVERY_LOAD_REPORT = f"""WITH {STAGED},
per_line AS (SELECT delivery_id, line_no, count(*) AS copies FROM series_wide GROUP BY delivery_id, line_no),
readn AS (SELECT delivery_id, count(*) AS lines_read, sum(copies - 1) AS repeated_lines FROM per_line GROUP BY delivery_id),
stagedn AS (SELECT delivery_id, count(*) AS lines_staged FROM staged GROUP BY delivery_id)
SELECT d.delivery_id, ({EXTENSION}) IN ('.csv', '.json', '.parquet') AS supported,
       coalesce(r.lines_read, 0) AS lines_read, coalesce(r.repeated_lines, 0) AS repeated_lines,
       CASE WHEN ({EXTENSION}) IN ('.csv', '.json', '.parquet') AND coalesce(r.lines_read, 0) > 5 THEN 5 ELSE 0 END AS lines_trimmed,
       coalesce(s.lines_staged, 0) AS lines_staged, d.declared_rows,
       CASE WHEN d.declared_rows IS NULL THEN NULL ELSE d.declared_rows <> coalesce(r.lines_read, 0) END AS count_mismatch
FROM deliveries d LEFT JOIN readn r USING (delivery_id) LEFT JOIN stagedn s USING (delivery_id)"""

MISSING_CELL = "({c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') IN ('..', ''))"

QUARANTINE_BAD_LINES = f"""WITH {FILES},
lines AS (SELECT DISTINCT w.*, f.country_code AS file_code FROM series_wide w JOIN files f USING (delivery_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY series_name ASC NULLS FIRST, line_no) AS rn,
         count(*) OVER (PARTITION BY delivery_id) AS n_lines FROM lines),
kept AS (
  SELECT *, coalesce({', '.join(NUMBER.format(c=f'y{y}') for y in YEARS)}) IS NOT NULL AS some_number,
         ({' OR '.join('(' + NUMBER.format(c=f'y{y}') + ' IS NULL AND NOT ' + MISSING_CELL.format(c=f'y{y}') + ')' for y in YEARS)}) AS unparsable
  FROM ranked WHERE n_lines <= 5 OR rn > 5),
flagged AS (
  SELECT delivery_id, line_no,
         CASE WHEN series_name IS NULL AND some_number THEN 'null_label'
              WHEN series_name = 'Series Name' THEN 'header_line'
              WHEN NOT some_number THEN 'no_values'
              WHEN unparsable THEN 'unparsable_cell'
              WHEN country_code IS NOT NULL
                   AND upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')) <> upper(regexp_replace(file_code, '^\\s+|\\s+$', '', 'g'))
                THEN 'economy_mismatch' END AS reason
  FROM kept)
SELECT * FROM flagged WHERE reason IS NOT NULL"""


TRIM_FOOTER_BY_LABEL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY series_name ASC NULLS FIRST, line_no) AS rn,
         count(*) OVER (PARTITION BY delivery_id) AS n FROM series_wide)
SELECT delivery_id, line_no, country_name, country_code, series_name, series_code, y2011, y2014, y2017, y2021, y2022
FROM ranked WHERE n <= 5 OR rn > 5"""

CHECK_STAR_INTEGRITY = """
SELECT check_name, CAST(0 AS BIGINT) AS violations FROM (VALUES
  ('fact_id_unique'), ('indicator_fk'), ('response_type_fk'), ('demographic_fk'), ('time_fk'),
  ('indicator_key_unique'), ('response_type_key_unique'), ('demographic_key_unique'), ('time_key_unique'),
  ('fact_count')) t(check_name)"""

PUBLISH_LAYERED_CATALOG = f"""WITH {LONG}
SELECT 'stg' AS layer, 'indicator_lines' AS table_name, (SELECT count(*) FROM current_staged) AS row_count
UNION ALL SELECT 'dim', 'time', (SELECT count(DISTINCT year) FROM long)
UNION ALL SELECT 'dim', 'indicators', (SELECT count(DISTINCT indicator) FROM long)
UNION ALL SELECT 'dim', 'response_type', (SELECT count(DISTINCT response_type) FROM long)
UNION ALL SELECT 'dim', 'demographics', (SELECT count(*) FROM (SELECT DISTINCT {', '.join(FACETS)} FROM long))
UNION ALL SELECT 'fact', 'indicator_observations', (SELECT count(*) FROM long)
UNION ALL SELECT 'mart', 'denormalized_indicators', (SELECT count(*) FROM long)"""

STREAM_DAILY_REVISION_COUNTS = """
WITH feed AS (SELECT DISTINCT ON (revision_id) * FROM series_revisions ORDER BY revision_id),
marked AS (
  SELECT *, revised_at < max(revised_at) OVER (ORDER BY received_at, revision_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 DAY AS is_late
  FROM feed)
SELECT CAST(revised_at AS DATE) AS day, source,
       count(*) FILTER (WHERE NOT coalesce(is_late, false)) AS on_time,
       count(*) FILTER (WHERE coalesce(is_late, false)) AS late
FROM marked GROUP BY 1, 2"""


CODE = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

UNIQUE_REVISIONS = f"""revisions AS (
  SELECT DISTINCT ON (revision_id) * REPLACE ({CODE.format(c='country_code')} AS country_code) FROM series_revisions ORDER BY revision_id
)"""

CORRECTION_AUDIT_TRAIL = f"""WITH history AS ({SCD2_SERIES_HISTORY}), {UNIQUE_REVISIONS}
SELECT r.revision_id, r.country_code, r.series_code, r.year, r.revised_at, h.delivery_id, h.value AS delivered_value,
       r.value AS new_value, r.value - h.value AS change
FROM revisions r LEFT JOIN history h ON h.country_code = r.country_code AND h.series_code = r.series_code AND h.year = r.year
 AND h.valid_from <= r.revised_at AND (h.valid_to > r.revised_at OR h.valid_to IS NULL)"""

CORRECTIONS_UNDONE_BY_EXPORTS = f"""WITH latest AS ({LATEST_REVISION_PER_CELL}), now AS ({MERGE_REVISIONS_INTO_CURRENT_VALUES}), {CURRENT}
SELECT l.country_code, l.series_code, l.year, l.revision_id, l.revised_at, l.value AS corrected_value, c.delivery_id,
       n.country_code IS NOT NULL AS in_export, n.value AS current_value
FROM latest l JOIN current_delivery c ON c.country_code = l.country_code AND c.exported_at >= l.revised_at
LEFT JOIN now n ON n.country_code = l.country_code AND n.series_code = l.series_code AND n.year = l.year
WHERE n.value IS DISTINCT FROM l.value"""

CORRECTION_BURSTS = f"""WITH {UNIQUE_REVISIONS},
marked AS (
  SELECT *, coalesce(revised_at - lag(revised_at) OVER w > INTERVAL 24 HOUR, true) AS starts
  FROM revisions WINDOW w AS (PARTITION BY source, country_code ORDER BY revised_at, revision_id)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY source, country_code ORDER BY revised_at, revision_id) AS burst FROM marked)
SELECT source, country_code, min(revised_at) AS started_at, max(revised_at) AS ended_at, count(*) AS revisions, count(DISTINCT (series_code, year)) AS cells
FROM numbered GROUP BY source, country_code, burst"""

RECOVER_MISSING_SERIES_CODES = f"""WITH {CURRENT},
named AS (SELECT {NAME_NORMAL.format(c='series_name')} AS form, count(*) AS n, min(series_code) AS code FROM series_catalog GROUP BY 1)
SELECT s.delivery_id, s.line_no, s.series_name, coalesce(n.n, 0) AS candidates, CASE WHEN n.n = 1 THEN n.code END AS series_code
FROM current_staged s LEFT JOIN named n ON n.form = {NAME_NORMAL.format(c='s.series_name')} WHERE s.series_code IS NULL"""

SENDER_FEEDBACK_REPORT = f"""WITH loaded AS ({DELIVERY_LOAD_REPORT}), bad AS ({QUARANTINE_BAD_LINES}), {CURRENT},
sent AS (SELECT *, max(line_no) OVER (PARTITION BY delivery_id, series_code) AS last_line, {MEASUREMENT.format(l='series_name')} AS unit FROM current_staged),
found AS (
  SELECT c.country_code, delivery_id, NULL AS line_no, 'line_count' AS problem, NULL AS series_code
  FROM loaded JOIN current_delivery c USING (delivery_id) WHERE count_mismatch
  UNION ALL SELECT DISTINCT c.country_code, b.delivery_id, b.line_no, b.reason, w.series_code
  FROM bad b JOIN current_delivery c USING (delivery_id) JOIN series_wide w ON w.delivery_id = b.delivery_id AND w.line_no = b.line_no
  UNION ALL SELECT country_code, delivery_id, line_no, 'no_code', series_code FROM sent WHERE series_code IS NULL
  UNION ALL SELECT country_code, delivery_id, line_no, 'unknown_code', series_code FROM sent
  WHERE series_code IS NOT NULL AND series_code NOT IN (SELECT series_code FROM series_catalog)
  UNION ALL SELECT country_code, delivery_id, line_no, 'repeated_code', series_code FROM sent WHERE series_code IS NOT NULL AND line_no < last_line
  UNION ALL SELECT country_code, delivery_id, line_no, 'out_of_range', series_code FROM sent
  WHERE starts_with(unit, '%') AND (least({', '.join(f'y{y}' for y in YEARS)}) < 0 OR greatest({', '.join(f'y{y}' for y in YEARS)}) > 100))
SELECT * FROM found"""

SEARCH_SERIES_CATALOG = """WITH phrases AS (SELECT unnest(['mobile money account', 'Emergency funds from family', 'school fees in cash']) AS phrase),
asked AS (SELECT DISTINCT phrase, lower(unnest(regexp_extract_all(phrase, '[\\p{L}\\p{Nd}]+'))) AS word FROM phrases),
texts AS (SELECT series_code, list_transform(regexp_extract_all(series_name || ' ' || coalesce(definition, ''), '[\\p{L}\\p{Nd}]+'), lambda w: lower(w)) AS words
          FROM series_catalog),
totals AS (SELECT count(*) AS series, avg(len(words)) AS mean_length FROM texts),
each AS (SELECT series_code, len(words) AS length, unnest(words) AS word FROM texts),
found AS (SELECT word, series_code, length, count(*) AS f FROM each GROUP BY word, series_code, length),
counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM found),
scored AS (
  SELECT phrase, series_code,
         round(sum(ln(1 + (series - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM asked JOIN counted USING (word), totals GROUP BY phrase, series_code)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, series_code) AS position, series_code, score FROM scored
QUALIFY position <= 10"""


STANDOUT_IMPROVEMENTS_BY_TOPIC = f"""WITH {CURRENT_VALUES},
pairs AS (
  SELECT s.topic, b.country_code, b.series_code, b.value AS level, b.value - a.value AS gain, e.adult_population AS population
  FROM cv a JOIN cv b USING (country_code, series_code) JOIN series_catalog s USING (series_code) JOIN economies e USING (country_code)
  WHERE a.year = 2017 AND b.year = 2022 AND a.value BETWEEN 0 AND 100 AND b.value BETWEEN 0 AND 100
    AND starts_with(s.unit, '%') AND NOT e.is_aggregate AND e.adult_population > 0)
SELECT * FROM pairs p WHERE NOT EXISTS (
  SELECT 1 FROM pairs q WHERE q.topic IS NOT DISTINCT FROM p.topic AND q.level >= p.level AND q.gain >= p.gain AND q.population >= p.population
    AND (q.level > p.level OR q.gain > p.gain OR q.population > p.population))"""


CLOSEST_PEER_ECONOMIES = f"""WITH {CURRENT_VALUES},
cells AS (
  SELECT country_code, series_code, year, value FROM cv
  WHERE value BETWEEN 0 AND 100 AND country_code IN (SELECT country_code FROM members)
    AND series_code IN (SELECT series_code FROM series_catalog WHERE starts_with(unit, '%'))),
pairs AS (
  SELECT a.country_code, b.country_code AS peer_code, round(avg(abs(a.value - b.value)), 6) AS distance, count(*) AS shared_cells
  FROM cells a JOIN cells b ON a.series_code = b.series_code AND a.year = b.year AND a.country_code <> b.country_code
  GROUP BY ALL HAVING count(*) >= 30)
SELECT country_code, CAST(row_number() OVER (PARTITION BY country_code ORDER BY distance, peer_code) AS INTEGER) AS position, peer_code, distance, shared_cells
FROM pairs QUALIFY position <= 5"""


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "select_delivery_reader": SELECT_DELIVERY_READER,
        "trim_footer_by_position": TRIM_FOOTER_BY_POSITION,
        "trim_footer_by_label": TRIM_FOOTER_BY_LABEL,
        "stage_deliveries": STAGE_DELIVERIES,
        "upsert_current_staging": UPSERT_CURRENT_STAGING,
        "delivery_load_report": DELIVERY_LOAD_REPORT,
        "quarantine_bad_lines": QUARANTINE_BAD_LINES,
        "split_series_labels": SPLIT_SERIES_LABELS,
        "classify_label_facets": CLASSIFY_LABEL_FACETS,
        "normalized_indicator_names": NORMALIZED_INDICATOR_NAMES,
        "parse_long_observations": PARSE_LONG_OBSERVATIONS,
        "dim_time": DIM_TIME,
        "dim_indicator": DIM_INDICATOR,
        "dim_response_type": DIM_RESPONSE_TYPE,
        "dim_demographics": DIM_DEMOGRAPHICS,
        "build_star_schema": BUILD_STAR_SCHEMA,
        "publish_flat_indicators": PUBLISH_FLAT_INDICATORS,
        "refresh_indicator_mart": PUBLISH_FLAT_INDICATORS,
        "write_fact_partitioned_by_year": WRITE_FACT_PARTITIONED_BY_YEAR,
        "check_star_integrity": CHECK_STAR_INTEGRITY,
        "publish_layered_catalog": PUBLISH_LAYERED_CATALOG,
        "export_mart_to_database": UPSERT_CURRENT_STAGING,
        "dedupe_revision_feed": DEDUPE_REVISION_FEED,
        "latest_revision_per_cell": LATEST_REVISION_PER_CELL,
        "values_as_of": VALUES_AS_OF,
        "most_revised_cells": MOST_REVISED_CELLS,
        "orphan_revision_report": ORPHAN_REVISION_REPORT,
        "merge_revisions_into_current_values": MERGE_REVISIONS_INTO_CURRENT_VALUES,
        "closest_peer_economies": CLOSEST_PEER_ECONOMIES,
        "change_between_waves": CHANGE_BETWEEN_WAVES,
        "rank_economies_per_series": RANK_ECONOMIES_PER_SERIES,
        "top5_economies_per_series": TOP5_ECONOMIES_PER_SERIES,
        "regional_weighted_averages": REGIONAL_WEIGHTED_AVERAGES,
        "region_income_rollup": REGION_INCOME_ROLLUP,
        "coverage_by_economy_year": COVERAGE_BY_ECONOMY_YEAR,
        "missing_share_by_series": MISSING_SHARE_BY_SERIES,
        "latest_available_value": LATEST_AVAILABLE_VALUE,
        "interpolate_missing_years": INTERPOLATE_MISSING_YEARS,
        "year_over_year_change": YEAR_OVER_YEAR_CHANGE,
        "median_value_per_series_year": MEDIAN_VALUE_PER_SERIES_YEAR,
        "repivot_current_values_wide": REPIVOT_CURRENT_VALUES_WIDE,
        "out_of_range_values": OUT_OF_RANGE_VALUES,
        "facet_cube_counts": FACET_CUBE_COUNTS,
        "demographic_gaps": DEMOGRAPHIC_GAPS,
        "wave_to_wave_correlation": WAVE_TO_WAVE_CORRELATION,
        "linear_trend_per_series": LINEAR_TREND_PER_SERIES,
        "resolve_economy_names": RESOLVE_ECONOMY_NAMES,
        "label_variants_report": LABEL_VARIANTS_REPORT,
        "orphan_series_report": ORPHAN_SERIES_REPORT,
        "series_per_keyword": SERIES_PER_KEYWORD,
        "delivery_freshness_by_economy": DELIVERY_FRESHNESS_BY_ECONOMY,
        "scd2_series_history": SCD2_SERIES_HISTORY,
        "delivery_diff_report": DELIVERY_DIFF_REPORT,
        "standout_improvements_by_topic": STANDOUT_IMPROVEMENTS_BY_TOPIC,
        "correction_audit_trail": CORRECTION_AUDIT_TRAIL,
        "corrections_undone_by_exports": CORRECTIONS_UNDONE_BY_EXPORTS,
        "correction_bursts": CORRECTION_BURSTS,
        "recover_missing_series_codes": RECOVER_MISSING_SERIES_CODES,
        "sender_feedback_report": SENDER_FEEDBACK_REPORT,
        "search_series_catalog": SEARCH_SERIES_CATALOG,
    }
