"""Reference SQL, in DuckDB's dialect, stating what each job returns.

These statements are an independent second implementation used by the tests:
run over DuckDB views named after the input tables (``race_results``,
``landed_lines``, ``landing_files``), each must return the rows its job
returns. They favour being obviously right over being fast. Where a job's
answer depends on a choice left open (which copy of a repeated result a
stream keeps, an approximate quantile, landing order), there is no statement.

Two Spark behaviours are reproduced explicitly: ``round`` on a double rounds
half-up the shortest decimal text of the value, and means are exact decimal
means rounded half-up.
"""

from __future__ import annotations


def _round_like_spark(x: str, places: int) -> str:
    """Half-up rounding of the shortest decimal text of a double."""
    return (
        f"(CASE WHEN abs({x}) < 1e15 THEN CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {places}) "
        f"AS DOUBLE) ELSE {x} END)"
    )


def _mean_half_up(x: str, places: int) -> str:
    """Exact mean of three-decimal values, rounded half-up to ``places``."""
    thousandths = f"SUM(CAST(round({x} * 1000) AS HUGEINT))"
    n = f"COUNT({x})"
    scale = 10**places
    return (
        f"(CASE WHEN {n} > 0 THEN CAST((2 * {thousandths} * {scale} + 1000 * {n}) // (2000 * {n}) AS DOUBLE)"
        f" / {float(scale)} END)"
    )


# Every raw row normalised, parsed and keyed, before any filter.
PREPARED_ROWS = r"""
WITH normalized AS (
  SELECT
    year_of_event, event_dates,
    trim(replace(event_name, '"', ''), ' ') AS event_name,
    event_distance_length, event_number_of_finishers, athlete_performance, athlete_club,
    upper(athlete_country) AS athlete_country,
    CASE WHEN athlete_year_of_birth >= 1900 AND athlete_year_of_birth < 2011
         THEN CAST(trunc(athlete_year_of_birth) AS INTEGER) END AS athlete_year_of_birth,
    athlete_gender,
    regexp_replace(athlete_age_category, '^W', 'F') AS athlete_age_category,
    source_file,
    regexp_replace(event_dates, '\.?-[0-9]+', '', 'g') AS start_text
  FROM race_results
), parsed AS (
  SELECT *,
    trim(regexp_extract(event_name, '\(([^)]+)\)\s*\z', 1), ' ') AS event_country,
    CASE WHEN regexp_matches(athlete_performance, '^(\d+):(\d{2}):(\d{2})\s*h\z') THEN
      TRY_CAST(regexp_extract(athlete_performance, '^(\d+):(\d{2}):(\d{2})\s*h\z', 1) AS DOUBLE) * 3600
      + TRY_CAST(regexp_extract(athlete_performance, '^(\d+):(\d{2}):(\d{2})\s*h\z', 2) AS DOUBLE) * 60
      + TRY_CAST(regexp_extract(athlete_performance, '^(\d+):(\d{2}):(\d{2})\s*h\z', 3) AS DOUBLE)
    END AS performance_seconds,
    TRY_CAST(NULLIF(regexp_extract(athlete_performance, '^(\d+\.?\d*)\s*km\z', 1), '') AS DOUBLE) AS performance_km,
    TRY_CAST(NULLIF(regexp_extract(event_distance_length, '^(\d+)h\z', 1), '') AS DOUBLE) AS event_hours,
    COALESCE(
      TRY_CAST(NULLIF(regexp_extract(event_distance_length, '^(\d+\.?\d*)\s*km\z', 1), '') AS DOUBLE),
      TRY_CAST(NULLIF(regexp_extract(event_distance_length, '^(\d+\.?\d*)mi\z', 1), '') AS DOUBLE) * 1.60934
    ) AS event_distance_km,
    CASE WHEN regexp_matches(event_distance_length, '^\d+\.?\d*\s*(km|mi)\z') THEN 'distance'
         WHEN regexp_matches(event_distance_length, '^\d+h\z') THEN 'time' END AS event_type,
    CASE WHEN regexp_matches(start_text, '^\d{2}\.\d{2}\.\d{4}\z')
         THEN CAST(TRY_STRPTIME(start_text, '%d.%m.%Y') AS DATE) END AS event_date
  FROM normalized
), speeds AS (
  SELECT *, SPEED_ROUNDED AS athlete_average_speed FROM parsed
), keyed AS (
  SELECT *,
    sha256(concat_ws('||', event_name, CAST(event_date AS VARCHAR))) AS event_id,
    sha256(concat_ws('||', athlete_country, CAST(athlete_year_of_birth AS VARCHAR), athlete_gender,
                     athlete_age_category)) AS athlete_id
  FROM speeds
)
SELECT *, sha256(concat_ws('||', event_id, athlete_id, CAST(event_date AS VARCHAR), athlete_performance)) AS result_id
FROM keyed
""".replace(
    "SPEED_ROUNDED",
    _round_like_spark(
        "(CASE WHEN event_hours > 0 THEN performance_km / event_hours "
        "WHEN performance_seconds > 0 THEN event_distance_km / (performance_seconds / 3600) END)",
        3,
    ),
)

SILVER_COLUMN_LIST = """year_of_event, event_dates, event_name, event_distance_length, event_number_of_finishers,
  athlete_performance, athlete_club, athlete_country, athlete_year_of_birth, athlete_gender,
  athlete_age_category, athlete_average_speed, athlete_id, source_file, event_distance_km, event_type,
  event_date, event_country, event_id, result_id"""

_SURVIVOR_ORDER = ", ".join(
    f"{c.strip()} ASC NULLS FIRST" for c in SILVER_COLUMN_LIST.split(",") if c.strip() != "result_id"
)

# Keep-conditions of the current silver rules, in order.
RULE_CONDITIONS = [
    ("multi_day_performance", r"NOT regexp_matches(athlete_performance, '^\d+d\s+')"),
    ("day_event", r"NOT regexp_matches(event_distance_length, '\d[dD]\z')"),
    ("speed_out_of_range", "athlete_average_speed BETWEEN 0.5 AND 20"),
    ("missing_performance", "athlete_performance IS NOT NULL"),
    ("invalid_country", "athlete_country <> 'XXX'"),
    (
        "gender_mismatch",
        "NOT COALESCE((athlete_age_category LIKE 'F%' AND athlete_gender = 'M') "
        "OR (athlete_age_category LIKE 'M%' AND athlete_gender = 'F'), false)",
    ),
    (
        "missing_required",
        "athlete_performance IS NOT NULL AND event_date IS NOT NULL AND event_type IS NOT NULL "
        "AND athlete_average_speed IS NOT NULL",
    ),
]


def _silver(prepared: str = PREPARED_ROWS) -> str:
    where = " AND ".join(f"({c})" for _, c in RULE_CONDITIONS)
    return f"""
SELECT {SILVER_COLUMN_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY {_SURVIVOR_ORDER}) AS survivor_rank
  FROM ({prepared}) AS prepared WHERE {where}
) AS ranked WHERE survivor_rank = 1"""


# Silver: every kept row, one per result, the smallest copy surviving.
SILVER_ROWS = _silver()

# Silver with the opt-in date rule recovering cross-month and cross-year ranges.
FULL_DATE_START = r"""CASE
  WHEN regexp_matches(event_dates, '^(\d{2})\.(\d{2})\.(\d{4})\z') THEN regexp_replace(event_dates, '^(\d{2})\.(\d{2})\.(\d{4})\z', '\1.\2.\3')
  WHEN regexp_matches(event_dates, '^(\d{2})\.-\d{2}\.(\d{2})\.(\d{4})\z') THEN regexp_replace(event_dates, '^(\d{2})\.-\d{2}\.(\d{2})\.(\d{4})\z', '\1.\2.\3')
  WHEN regexp_matches(event_dates, '^(\d{2})\.(\d{2})\.-\d{2}\.\d{2}\.(\d{4})\z') THEN regexp_replace(event_dates, '^(\d{2})\.(\d{2})\.-\d{2}\.\d{2}\.(\d{4})\z', '\1.\2.\3')
  WHEN regexp_matches(event_dates, '^(\d{2})\.(\d{2})\.(\d{4})-\d{2}\.\d{2}\.\d{4}\z') THEN regexp_replace(event_dates, '^(\d{2})\.(\d{2})\.(\d{4})-\d{2}\.\d{2}\.\d{4}\z', '\1.\2.\3')
END"""

SILVER_FULL_DATE_ROWS = _silver(
    PREPARED_ROWS.replace(
        r"regexp_replace(event_dates, '\.?-[0-9]+', '', 'g') AS start_text", FULL_DATE_START + " AS start_text"
    )
)

# Archived rule set: no country case, trim, category, country, gender or duplicate rules; speed up to 25.
LEGACY_PREPARED_ROWS = (
    PREPARED_ROWS.replace("trim(replace(event_name, '\"', ''), ' ') AS event_name", "replace(event_name, '\"', '') AS event_name")
    .replace("upper(athlete_country) AS athlete_country", "athlete_country")
    .replace("regexp_replace(athlete_age_category, '^W', 'F') AS athlete_age_category", "athlete_age_category")
)
SILVER_LEGACY_ROWS = rf"""
SELECT {SILVER_COLUMN_LIST} FROM ({LEGACY_PREPARED_ROWS}) AS prepared
WHERE NOT regexp_matches(athlete_performance, '^\d+d\s+')
  AND NOT regexp_matches(event_distance_length, '(?i)\bd\b')
  AND athlete_average_speed BETWEEN 0.5 AND 25
  AND athlete_performance IS NOT NULL
  AND event_date IS NOT NULL AND event_type IS NOT NULL AND athlete_average_speed IS NOT NULL"""


def _with_silver(body: str) -> str:
    return f"WITH silver AS ({SILVER_ROWS})\n{body}"


def _with_gold(body: str) -> str:
    return f"""WITH silver AS ({SILVER_ROWS}),
dim_event AS ({DIM_EVENT_BODY}),
dim_athlete AS (SELECT DISTINCT athlete_id, athlete_country, athlete_year_of_birth, athlete_gender, athlete_age_category FROM silver),
fct_results AS (SELECT result_id, event_id, athlete_id, event_type, athlete_performance, athlete_average_speed FROM silver WHERE event_date IS NOT NULL),
mart_distance_events AS ({MART_BODY.format(kind='distance')}),
mart_time_events AS ({MART_BODY.format(kind='time')})
{body}"""


DIM_EVENT_BODY = """
SELECT event_id, event_name, event_type, event_distance_length, event_distance_km, event_country, event_date,
       year_of_event, CAST(finishers AS BIGINT) AS event_number_of_finishers
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_name ASC NULLS FIRST, event_type ASC NULLS FIRST,
           event_distance_length ASC NULLS FIRST, event_distance_km ASC NULLS FIRST, event_country ASC NULLS FIRST,
           event_date ASC NULLS FIRST, year_of_event ASC NULLS FIRST) AS pick,
         SUM(event_number_of_finishers) OVER (PARTITION BY event_id) AS finishers
  FROM silver
) AS ranked WHERE pick = 1"""

DIM_EVENT_PER_CLASS_BODY = """
SELECT d.event_id, d.event_name, d.event_type, d.event_distance_length, d.event_distance_km, d.event_country,
       d.event_date, d.year_of_event, CAST(c.finishers AS BIGINT) AS event_number_of_finishers
FROM (SELECT * EXCLUDE (event_number_of_finishers) FROM dim_event) AS d
JOIN (
  SELECT event_id, SUM(event_number_of_finishers) AS finishers
  FROM (SELECT DISTINCT event_id, event_distance_length, event_number_of_finishers FROM silver) AS classes
  GROUP BY event_id
) AS c USING (event_id)"""

MART_BODY = """
SELECT f.result_id, f.athlete_performance, f.athlete_average_speed, e.event_name, e.event_distance_length,
       e.event_distance_km, e.event_country, e.event_date, e.year_of_event, a.athlete_country, a.athlete_gender,
       a.athlete_age_category, a.athlete_year_of_birth
FROM fct_results AS f
LEFT JOIN dim_event AS e ON f.event_id = e.event_id
LEFT JOIN dim_athlete AS a ON f.athlete_id = a.athlete_id
WHERE f.event_type = '{kind}'"""

CROSS_MONTH = r"regexp_matches(event_dates, '^\d{2}\.\d{2}\.-\d{2}\.\d{2}\.\d{4}\z')"
DAY_UNIT = r"regexp_matches(event_distance_length, '\d[dD]\z')"
MULTI_DAY = r"regexp_matches(athlete_performance, '^\d+d\s+')"

RULE_VIOLATION_CONDITIONS = [
    ("country_xxx", "athlete_country = 'XXX'"),
    ("day_event", DAY_UNIT),
    ("stage_event", "contains(event_distance_length, '/')"),
    ("multi_day_performance", MULTI_DAY),
    ("null_event_date", "event_date IS NULL"),
    ("bad_speed", "athlete_average_speed IS NULL OR athlete_average_speed <= 0"),
    ("null_speed", "athlete_average_speed IS NULL"),
    (
        "null_speed_km_event",
        r"athlete_average_speed IS NULL AND regexp_matches(event_distance_length, '^(\d+\.?\d*)\s*km\z')",
    ),
]


def _rule_rows(conditions: list[tuple[str, str]], source: str, value: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE COALESCE({cond}, false)) AS BIGINT) AS {value} FROM {source}"
        for name, cond in conditions
    )


NUMERIC_COLUMNS = ["year_of_event", "event_number_of_finishers", "athlete_year_of_birth", "athlete_id"]
BRONZE_COLUMNS = [
    "year_of_event", "event_dates", "event_name", "event_distance_length", "event_number_of_finishers",
    "athlete_performance", "athlete_club", "athlete_country", "athlete_year_of_birth", "athlete_gender",
    "athlete_age_category", "athlete_average_speed", "athlete_id", "source_file",
]
BRONZE_TYPES = ["int", "string", "string", "string", "int", "string", "string", "string", "double", "string",
                "string", "string", "bigint", "string"]

TABLE_SHAPE = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, {len(BRONZE_COLUMNS)} AS column_count, "
    f"(SELECT count(*) FROM race_results) AS row_count"
    for i, (c, t) in enumerate(zip(BRONZE_COLUMNS, BRONZE_TYPES))
)

DESCRIBE_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM race_results"
    for c in NUMERIC_COLUMNS
)

NULL_COUNTS = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM race_results"
    for c in BRONZE_COLUMNS
) + ") AS counted WHERE null_count > 0"

RESULTS_KEYS = f"""SELECT event_name, event_date, athlete_country, athlete_year_of_birth, athlete_gender, athlete_age_category,
  athlete_performance, event_id, athlete_id, result_id FROM ({PREPARED_ROWS}) AS prepared"""

NORMALIZE_RESULTS_TEXT = f"""SELECT year_of_event, event_dates, trim(replace(event_name, '"', ''), ' ') AS event_name,
  event_distance_length, event_number_of_finishers, athlete_performance, athlete_club, upper(athlete_country) AS athlete_country,
  CASE WHEN athlete_year_of_birth >= 1900 AND athlete_year_of_birth < 2011 THEN CAST(trunc(athlete_year_of_birth) AS INTEGER) END AS athlete_year_of_birth,
  athlete_gender, regexp_replace(athlete_age_category, '^W', 'F') AS athlete_age_category, athlete_average_speed, athlete_id, source_file,
  trim(regexp_extract(trim(replace(event_name, '"', ''), ' '), '\\(([^)]+)\\)\\s*\\z', 1), ' ') AS event_country
FROM race_results"""

PARSE_RESULTS_MEASURES = f"""SELECT athlete_performance, event_distance_length, performance_seconds, performance_km, event_hours,
  event_distance_km, event_type, athlete_average_speed FROM ({PREPARED_ROWS}) AS prepared"""

PARSE_EVENT_DATE = f"SELECT event_dates, event_date FROM ({PREPARED_ROWS}) AS prepared"

PARSE_EVENT_DATE_FULL = rf"""SELECT event_dates,
  CASE WHEN regexp_matches(start_text, '^\d{{2}}\.\d{{2}}\.\d{{4}}\z') THEN CAST(TRY_STRPTIME(start_text, '%d.%m.%Y') AS DATE) END AS event_date
FROM (SELECT event_dates, {FULL_DATE_START} AS start_text FROM race_results) AS starts"""

_drop_label = "CASE " + " ".join(
    f"WHEN NOT COALESCE({c}, false) THEN '{n}'" for n, c in RULE_CONDITIONS
) + " END"
SILVER_DROP_REASONS = f"""
WITH labelled AS (SELECT {_drop_label} AS rule, result_id FROM ({PREPARED_ROWS}) AS prepared),
rules(rule, ord) AS (VALUES ('multi_day_performance', 1), ('day_event', 2), ('speed_out_of_range', 3),
  ('missing_performance', 4), ('invalid_country', 5), ('gender_mismatch', 6), ('missing_required', 7), ('duplicate', 8)),
counted AS (
  SELECT rule, count(*) AS n FROM labelled WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL
  SELECT 'duplicate', count(*) - count(DISTINCT result_id) FROM labelled WHERE rule IS NULL
)
SELECT r.rule, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows_dropped FROM rules AS r LEFT JOIN counted AS c USING (rule) ORDER BY r.ord"""

STRICT_COMPLETE_RESULTS = "SELECT * FROM race_results WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in BRONZE_COLUMNS if c != "athlete_club"
)

YEARLY_PARTICIPATION = _with_silver("""SELECT year_of_event, count(*) AS total_results, count(DISTINCT event_name) AS unique_events
FROM silver GROUP BY year_of_event ORDER BY year_of_event NULLS FIRST""")

TOP_COUNTRIES = _with_silver(f"""SELECT athlete_country, count(*) AS total_results, {_mean_half_up('athlete_average_speed', 2)} AS avg_speed
FROM silver GROUP BY athlete_country ORDER BY total_results DESC, athlete_country NULLS FIRST LIMIT 15""")

GENDER_SPEED_STATS = _with_silver(f"""SELECT athlete_gender, count(*) AS total_results, {_mean_half_up('athlete_average_speed', 3)} AS avg_speed,
  min(athlete_average_speed) AS min_speed, max(athlete_average_speed) AS max_speed
FROM silver WHERE athlete_gender IN ('M', 'F') GROUP BY athlete_gender ORDER BY athlete_gender""")

EVENT_TYPE_SPLIT = _with_silver("""SELECT event_type, count(*) AS total_results, count(DISTINCT event_name) AS unique_events
FROM silver GROUP BY event_type ORDER BY event_type NULLS FIRST""")

TOP_EVENTS = _with_silver(f"""SELECT event_name, event_country, event_type, count(*) AS total_finishers,
  count(DISTINCT year_of_event) AS years_held, {_mean_half_up('athlete_average_speed', 2)} AS avg_speed
FROM silver GROUP BY event_name, event_country, event_type
ORDER BY total_finishers DESC, event_name NULLS FIRST, event_country NULLS FIRST, event_type NULLS FIRST LIMIT 10""")

AGE_CATEGORY_SPEED = _with_silver(f"""SELECT athlete_age_category, athlete_gender, count(*) AS race_count,
  {_mean_half_up('athlete_average_speed', 3)} AS avg_speed
FROM silver WHERE athlete_age_category IS NOT NULL AND athlete_gender IN ('M', 'F')
GROUP BY athlete_age_category, athlete_gender ORDER BY athlete_age_category, athlete_gender""")

SPEED_BY_AGE_AND_TYPE = _with_silver(f"""SELECT athlete_age_category, athlete_gender, event_type, count(*) AS race_count,
  {_mean_half_up('athlete_average_speed', 3)} AS avg_speed
FROM silver WHERE athlete_age_category IS NOT NULL AND athlete_gender IN ('M', 'F') AND event_type IS NOT NULL
GROUP BY athlete_age_category, athlete_gender, event_type ORDER BY athlete_age_category, athlete_gender, event_type""")

EVENT_PARTICIPATION_TREND = _with_silver("""SELECT event_name, year_of_event, total_results,
  lag(year_of_event) OVER w AS previous_year, lag(total_results) OVER w AS previous_results,
  total_results - lag(total_results) OVER w AS change
FROM (SELECT event_name, year_of_event, count(*) AS total_results FROM silver
      WHERE event_name IS NOT NULL AND year_of_event IS NOT NULL GROUP BY event_name, year_of_event) AS per_year
WINDOW w AS (PARTITION BY event_name ORDER BY year_of_event)
ORDER BY event_name, year_of_event""")

SPEED_HISTOGRAM = _with_silver("""SELECT CAST((CAST(round(athlete_average_speed * 1000) AS BIGINT) + 50) // 100 AS DOUBLE) / 10.0 AS speed_bucket,
  count(*) AS count
FROM silver WHERE athlete_average_speed IS NOT NULL GROUP BY speed_bucket ORDER BY speed_bucket""")

COMMON_DISTANCES = _with_silver("""SELECT * FROM (
  SELECT event_distance_length, event_distance_km, count(*) AS total_results FROM silver
  WHERE event_type = 'distance' AND event_distance_km IS NOT NULL
  GROUP BY event_distance_length, event_distance_km
  ORDER BY total_results DESC, event_distance_length NULLS FIRST, event_distance_km NULLS FIRST LIMIT 15
) AS top ORDER BY event_distance_km, event_distance_length""")

SPEED_BY_DISTANCE = _with_silver(f"""SELECT event_distance_length, event_distance_km, {_mean_half_up('athlete_average_speed', 3)} AS avg_speed,
  count(*) AS total_results FROM silver
WHERE event_type = 'distance' AND event_distance_km IS NOT NULL
GROUP BY event_distance_length, event_distance_km HAVING count(*) > 1000 ORDER BY event_distance_km, event_distance_length""")

DASHBOARD_KPIS = _with_silver("""SELECT count(*) AS total_results, count(DISTINCT event_id) AS unique_events,
  count(DISTINCT athlete_id) AS athlete_profiles, count(DISTINCT athlete_country) AS countries FROM silver""")

SILVER_EVENT_TYPE_FREQUENCIES = _with_silver("""SELECT event_type, count(*) AS count FROM silver GROUP BY event_type
ORDER BY count DESC, event_type NULLS FIRST""")

BIRTH_YEAR_RANGE = _with_silver("SELECT min(athlete_year_of_birth) AS min_year, max(athlete_year_of_birth) AS max_year FROM silver")

DATE_RANGE_SAMPLES = _with_silver("""SELECT DISTINCT event_dates, event_date FROM silver WHERE contains(event_dates, '-')
ORDER BY event_dates NULLS FIRST, event_date NULLS FIRST LIMIT 20""")

LAYER_LOSS = _with_silver("""SELECT b.n AS bronze_rows, s.n AS silver_rows, b.n - s.n AS rows_dropped,
  CASE WHEN b.n > 0 THEN (b.n - s.n) * 100.0 / b.n END AS percent_dropped
FROM (SELECT count(*) AS n FROM race_results) AS b, (SELECT count(*) AS n FROM silver) AS s""")

RULE_VIOLATIONS = _with_silver(
    "SELECT rule, violations FROM (" + _rule_rows(RULE_VIOLATION_CONDITIONS, "silver", "violations") + ") AS v"
)

CROSS_MONTH_COUNTS = _with_silver(f"""SELECT 'bronze' AS layer, count(*) FILTER (WHERE {CROSS_MONTH}) AS rows FROM race_results
UNION ALL SELECT 'silver', count(*) FILTER (WHERE {CROSS_MONTH}) FROM silver""")

CROSS_MONTH_BY_YEAR = rf"""SELECT regexp_extract(event_dates, '(\d{{4}})\z', 1) AS year, count(*) AS count FROM race_results
WHERE {CROSS_MONTH} GROUP BY year ORDER BY count DESC, year"""

CROSS_MONTH_BY_MONTH = rf"""SELECT regexp_extract(event_dates, '^\d{{2}}\.(\d{{2}})\.', 1) AS start_month, count(*) AS count FROM race_results
WHERE {CROSS_MONTH} GROUP BY start_month ORDER BY count DESC, start_month"""

CROSS_MONTH_BY_DISTANCE = f"""SELECT event_distance_length, count(*) AS count FROM race_results WHERE {CROSS_MONTH}
GROUP BY event_distance_length ORDER BY count DESC, event_distance_length NULLS FIRST LIMIT 20"""

CROSS_MONTH_NET_LOSS = f"""SELECT count(*) FILTER (WHERE {CROSS_MONTH} AND NOT contains(event_distance_length, '/')
  AND NOT {DAY_UNIT} AND athlete_country <> 'XXX' AND NOT {MULTI_DAY}) AS count FROM race_results"""

KEY_CARDINALITIES = _with_silver("""SELECT
  count(DISTINCT event_name) + max(CASE WHEN event_name IS NULL THEN 1 ELSE 0 END) AS event_names,
  count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS event_ids,
  count(DISTINCT athlete_id) + max(CASE WHEN athlete_id IS NULL THEN 1 ELSE 0 END) AS athlete_ids,
  count(DISTINCT result_id) + max(CASE WHEN result_id IS NULL THEN 1 ELSE 0 END) AS result_ids,
  count(*) AS total_rows FROM silver""")

DUPLICATE_GROUPS = _with_silver("""SELECT count(*) FILTER (WHERE n > 1) AS duplicate_groups, COALESCE(sum(n), 0) AS total_rows
FROM (SELECT count(*) AS n FROM silver GROUP BY athlete_id, event_id, athlete_performance) AS g""")

COUNTRY_CASE_VARIANTS = _with_silver("""SELECT upper(athlete_country) AS upper, count(*) AS count
FROM (SELECT DISTINCT athlete_country FROM silver WHERE athlete_country IS NOT NULL) AS d
GROUP BY upper(athlete_country) HAVING count(*) > 1 ORDER BY count DESC, upper""")

GENDER_CATEGORY_MISMATCHES = _with_silver("""SELECT athlete_age_category, athlete_gender, count(*) AS cnt FROM silver
WHERE (athlete_age_category LIKE 'F%' AND athlete_gender = 'M') OR (athlete_age_category LIKE 'M%' AND athlete_gender = 'F')
GROUP BY athlete_age_category, athlete_gender ORDER BY cnt DESC, athlete_age_category, athlete_gender""")

UNPARSED_DATE_COUNT = r"""SELECT count(*) FILTER (WHERE NOT COALESCE(regexp_matches(rest, '^\d{2}\.\d{2}\.\d{4}\z')
  AND TRY_STRPTIME(rest, '%d.%m.%Y') IS NOT NULL, false)) AS count
FROM (SELECT regexp_replace(event_dates, '\.?-[^.]*', '', 'g') AS rest FROM race_results) AS r"""

SILVER_VALIDATION_REPORT = _with_silver(
    "SELECT \"check\", violations, violations = 0 AS passed FROM (\n"
    + "SELECT 'result_id_unique' AS \"check\", count(*) - count(DISTINCT result_id) AS violations, 0 AS ord FROM silver\n"
    + "".join(
        f"UNION ALL SELECT '{n}', count(*) FILTER (WHERE COALESCE({c}, false)), {i + 1} FROM silver\n"
        for i, (n, c) in enumerate(RULE_VIOLATION_CONDITIONS)
    )
    + "UNION ALL SELECT 'birth_year_range', count(*) FILTER (WHERE athlete_year_of_birth IS NOT NULL AND "
    "NOT athlete_year_of_birth BETWEEN 1900 AND 2010), 9 FROM silver\n"
    + "UNION ALL SELECT 'speed_range', count(*) FILTER (WHERE COALESCE(NOT athlete_average_speed BETWEEN 0.5 AND 20, false)), 10 FROM silver\n"
    + "UNION ALL SELECT 'duplicate_groups', (SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY athlete_id, event_id, "
    "athlete_performance HAVING count(*) > 1) AS g), 11\n"
    + "UNION ALL SELECT 'gender_mismatch', count(*) FILTER (WHERE (athlete_age_category LIKE 'F%' AND athlete_gender = 'M') "
    "OR (athlete_age_category LIKE 'M%' AND athlete_gender = 'F')), 12 FROM silver\n"
    + ") AS checks ORDER BY ord"
)

MIXED_TYPE_EVENTS = _with_silver("""SELECT event_id, count(DISTINCT event_type) AS type_count FROM silver
GROUP BY event_id HAVING count(DISTINCT event_type) > 1""")

MIXED_TYPE_EVENT_ROWS = _with_silver("""SELECT event_id, event_name, event_date, event_type, event_distance_length FROM silver
WHERE event_id IN (SELECT event_id FROM silver GROUP BY event_id HAVING count(DISTINCT event_type) > 1)
ORDER BY event_id NULLS FIRST, event_name NULLS FIRST, event_date NULLS FIRST, event_type NULLS FIRST,
  event_distance_length NULLS FIRST LIMIT 20""")

DIM_EVENT = _with_gold("SELECT * FROM dim_event")
DIM_EVENT_PER_CLASS = _with_gold(DIM_EVENT_PER_CLASS_BODY)
DIM_ATHLETE = _with_gold("SELECT * FROM dim_athlete")
FCT_RESULTS = _with_gold("SELECT * FROM fct_results")
MART_DISTANCE_EVENTS = _with_gold("SELECT * FROM mart_distance_events")
MART_TIME_EVENTS = _with_gold("SELECT * FROM mart_time_events")

FILTER_RESULTS = _with_gold("""SELECT * FROM mart_distance_events WHERE event_distance_km BETWEEN 50 AND 100
AND year_of_event IN (2015, 2016, 2017, 2018, 2019)""")

MONTHLY_EVENT_COUNTS = _with_gold("""SELECT CAST(date_trunc('month', event_date) AS TIMESTAMP) AS month, count(DISTINCT event_name) AS event_count
FROM mart_distance_events WHERE event_date IS NOT NULL AND event_date >= DATE '1990-01-01'
GROUP BY month ORDER BY month""")

SPEED_RANGE_BY_TYPE = _with_gold("""SELECT 'Distance' AS event_type, min(athlete_average_speed) AS minimum_speed,
  max(athlete_average_speed) AS maximum_speed, avg(athlete_average_speed) AS average_speed FROM mart_distance_events
UNION ALL SELECT 'Time', min(athlete_average_speed), max(athlete_average_speed), avg(athlete_average_speed) FROM mart_time_events""")

_GENDER_SHARE = """SELECT athlete_gender, count(*) AS total_results,
  CAST(CAST((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) AS DECIMAL(27,0)) / 100 AS DECIMAL(27,2)) AS percentage
FROM {mart} GROUP BY athlete_gender ORDER BY total_results DESC, athlete_gender NULLS FIRST"""
GENDER_SHARE_DISTANCE = _with_gold(_GENDER_SHARE.format(mart="mart_distance_events"))
GENDER_SHARE_TIME = _with_gold(_GENDER_SHARE.format(mart="mart_time_events"))

DIMENSION_GRAIN = _with_gold("""SELECT 'dim_event' AS dimension, count(*) AS row_count, count(DISTINCT event_id) AS distinct_keys FROM dim_event
UNION ALL SELECT 'dim_athlete', count(*), count(DISTINCT athlete_id) FROM dim_athlete""")

FACT_ROW_PARITY = _with_gold("SELECT (SELECT count(*) FROM silver) AS silver_rows, (SELECT count(*) FROM fct_results) AS fact_rows")

MART_FANOUT = _with_gold("""SELECT 'distance' AS event_type, (SELECT count(*) FROM fct_results WHERE event_type = 'distance') AS fact_rows,
  (SELECT count(*) FROM mart_distance_events) AS mart_rows
UNION ALL SELECT 'time', (SELECT count(*) FROM fct_results WHERE event_type = 'time'), (SELECT count(*) FROM mart_time_events)""")

MART_COMPLETENESS = _with_gold("""SELECT (SELECT count(*) FROM mart_distance_events) + (SELECT count(*) FROM mart_time_events) AS mart_rows,
  (SELECT count(*) FROM fct_results) AS fact_rows""")

DUPLICATE_DIMENSION_ROWS = _with_gold("""SELECT d.*, c.count FROM dim_athlete AS d
JOIN (SELECT athlete_id, count(*) AS count FROM dim_athlete GROUP BY athlete_id HAVING count(*) > 1) AS c USING (athlete_id)
ORDER BY athlete_id, athlete_country NULLS FIRST, athlete_year_of_birth NULLS FIRST, athlete_gender NULLS FIRST,
  athlete_age_category NULLS FIRST""")

SILVER_MART_PARITY = _with_gold("""SELECT 'distance' AS event_type, (SELECT count(*) FROM silver WHERE event_type = 'distance') AS silver_rows,
  (SELECT count(*) FROM mart_distance_events) AS mart_rows
UNION ALL SELECT 'time', (SELECT count(*) FROM silver WHERE event_type = 'time'), (SELECT count(*) FROM mart_time_events)""")

GOLD_RECONCILIATION_REPORT = _with_gold("""SELECT "check", expected, actual, expected = actual AS passed FROM (
  SELECT 1 AS ord, 'dim_event_grain' AS "check", (SELECT count(DISTINCT event_id) FROM dim_event) AS expected, (SELECT count(*) FROM dim_event) AS actual
  UNION ALL SELECT 2, 'dim_athlete_grain', (SELECT count(DISTINCT athlete_id) FROM dim_athlete), (SELECT count(*) FROM dim_athlete)
  UNION ALL SELECT 3, 'fact_parity', (SELECT count(*) FROM silver), (SELECT count(*) FROM fct_results)
  UNION ALL SELECT 4, 'distance_mart', (SELECT count(*) FROM fct_results WHERE event_type = 'distance'), (SELECT count(*) FROM mart_distance_events)
  UNION ALL SELECT 5, 'time_mart', (SELECT count(*) FROM fct_results WHERE event_type = 'time'), (SELECT count(*) FROM mart_time_events)
  UNION ALL SELECT 6, 'mart_total', (SELECT count(*) FROM fct_results),
    (SELECT count(*) FROM mart_distance_events) + (SELECT count(*) FROM mart_time_events)
) AS checks ORDER BY ord""")

GOLD_REFRESH = _with_gold("""SELECT 'dim_event' AS table_name, (SELECT count(*) FROM dim_event) AS row_count
UNION ALL SELECT 'dim_athlete', (SELECT count(*) FROM dim_athlete)
UNION ALL SELECT 'fct_results', (SELECT count(*) FROM fct_results)
UNION ALL SELECT 'mart_distance_events', (SELECT count(*) FROM mart_distance_events)
UNION ALL SELECT 'mart_time_events', (SELECT count(*) FROM mart_time_events)""")

LANDING_FILE_LISTING = "SELECT file_name, byte_size, modified_at FROM landing_files"

DISTINCT_EVENT_NAMES = """SELECT count(DISTINCT event_name) + max(CASE WHEN event_name IS NULL THEN 1 ELSE 0 END) AS distinct_count
FROM race_results"""

LENGTH_FREQUENCIES = """SELECT event_distance_length, count(*) AS count FROM race_results GROUP BY event_distance_length
ORDER BY count DESC, event_distance_length NULLS FIRST LIMIT 20"""

GENDER_FREQUENCIES = """SELECT athlete_gender, count(*) AS count FROM race_results GROUP BY athlete_gender
ORDER BY count DESC, athlete_gender NULLS FIRST"""

AGE_CATEGORY_FREQUENCIES = """SELECT athlete_age_category, count(*) AS count FROM race_results
WHERE athlete_age_category IS NOT NULL GROUP BY athlete_age_category ORDER BY athlete_age_category"""

COUNTRY_FREQUENCIES = """SELECT athlete_country, count(*) AS count FROM race_results WHERE athlete_country IS NOT NULL
GROUP BY athlete_country ORDER BY count DESC, athlete_country"""

COUNTRY_SPELLING_VARIANTS = r"""WITH spellings AS (
  SELECT athlete_country, count(*) AS count,
         upper(regexp_replace(athlete_country, '^\s+|\s+\z', '', 'g')) AS normal_form
  FROM race_results WHERE athlete_country IS NOT NULL GROUP BY athlete_country
)
SELECT athlete_country, count, normal_form FROM spellings
WHERE normal_form IN (SELECT normal_form FROM spellings GROUP BY normal_form HAVING count(*) > 1)
ORDER BY normal_form, athlete_country"""

SENTINEL_COUNTRY_COUNT = "SELECT count(*) FILTER (WHERE athlete_country = 'XXX') AS count FROM race_results"

NON_NUMERIC_SPEEDS = r"""SELECT DISTINCT athlete_average_speed, athlete_performance, event_distance_length FROM race_results
WHERE athlete_average_speed IS NOT NULL AND NOT regexp_matches(athlete_average_speed, '^\d+\.?\d*\z')"""

NONSTANDARD_DATES = r"""SELECT DISTINCT event_dates FROM race_results
WHERE event_dates IS NOT NULL AND NOT regexp_matches(event_dates, '^\d{2}\.\d{2}\.\d{4}\z') ORDER BY event_dates LIMIT 20"""

STAGE_EVENT_COUNT = "SELECT count(*) FILTER (WHERE contains(event_distance_length, '/')) AS count FROM race_results"

CATEGORIES_BY_PREFIX = """SELECT DISTINCT upper(substr(athlete_age_category, 1, 1)) AS prefix, athlete_age_category FROM race_results
WHERE athlete_age_category IS NOT NULL AND upper(substr(athlete_age_category, 1, 1)) IN ('W', 'M')
ORDER BY prefix, athlete_age_category"""

SILVER_RESULTS_LEGACY = SILVER_LEGACY_ROWS
SILVER_RESULTS_FULL_DATES = SILVER_FULL_DATE_ROWS


def oracle_queries() -> dict[str, str]:
    """Job name to the DuckDB statement that states its answer."""
    return {
        "monthly_event_counts": MONTHLY_EVENT_COUNTS,
        "speed_range_by_type": SPEED_RANGE_BY_TYPE,
        "gender_share_distance": GENDER_SHARE_DISTANCE,
        "gender_share_time": GENDER_SHARE_TIME,
        "dashboard_kpis": DASHBOARD_KPIS,
        "normalize_results_text": NORMALIZE_RESULTS_TEXT,
        "parse_results_measures": PARSE_RESULTS_MEASURES,
        "parse_event_date": PARSE_EVENT_DATE,
        "parse_event_date_full": PARSE_EVENT_DATE_FULL,
        "results_keys": RESULTS_KEYS,
        "yearly_participation": YEARLY_PARTICIPATION,
        "top_countries": TOP_COUNTRIES,
        "gender_speed_stats": GENDER_SPEED_STATS,
        "event_type_split": EVENT_TYPE_SPLIT,
        "top_events": TOP_EVENTS,
        "age_category_speed": AGE_CATEGORY_SPEED,
        "speed_histogram": SPEED_HISTOGRAM,
        "speed_by_age_and_type": SPEED_BY_AGE_AND_TYPE,
        "event_participation_trend": EVENT_PARTICIPATION_TREND,
        "common_distances": COMMON_DISTANCES,
        "speed_by_distance": SPEED_BY_DISTANCE,
        "landing_file_listing": LANDING_FILE_LISTING,
        "silver_results_legacy": SILVER_RESULTS_LEGACY,
        "silver_results_full_dates": SILVER_RESULTS_FULL_DATES,
        "silver_drop_reasons": SILVER_DROP_REASONS,
        "strict_complete_results": STRICT_COMPLETE_RESULTS,
        "table_shape": TABLE_SHAPE,
        "describe_columns": DESCRIBE_COLUMNS,
        "null_counts": NULL_COUNTS,
        "distinct_event_names": DISTINCT_EVENT_NAMES,
        "length_frequencies": LENGTH_FREQUENCIES,
        "gender_frequencies": GENDER_FREQUENCIES,
        "age_category_frequencies": AGE_CATEGORY_FREQUENCIES,
        "country_frequencies": COUNTRY_FREQUENCIES,
        "silver_event_type_frequencies": SILVER_EVENT_TYPE_FREQUENCIES,
        "country_spelling_variants": COUNTRY_SPELLING_VARIANTS,
        "sentinel_country_count": SENTINEL_COUNTRY_COUNT,
        "non_numeric_speeds": NON_NUMERIC_SPEEDS,
        "nonstandard_dates": NONSTANDARD_DATES,
        "stage_event_count": STAGE_EVENT_COUNT,
        "categories_by_prefix": CATEGORIES_BY_PREFIX,
        "birth_year_range": BIRTH_YEAR_RANGE,
        "date_range_samples": DATE_RANGE_SAMPLES,
        "layer_loss": LAYER_LOSS,
        "rule_violations": RULE_VIOLATIONS,
        "cross_month_counts": CROSS_MONTH_COUNTS,
        "cross_month_by_year": CROSS_MONTH_BY_YEAR,
        "cross_month_by_month": CROSS_MONTH_BY_MONTH,
        "cross_month_by_distance": CROSS_MONTH_BY_DISTANCE,
        "cross_month_net_loss": CROSS_MONTH_NET_LOSS,
        "key_cardinalities": KEY_CARDINALITIES,
        "duplicate_groups": DUPLICATE_GROUPS,
        "country_case_variants": COUNTRY_CASE_VARIANTS,
        "gender_category_mismatches": GENDER_CATEGORY_MISMATCHES,
        "unparsed_date_count": UNPARSED_DATE_COUNT,
        "silver_validation_report": SILVER_VALIDATION_REPORT,
        "dimension_grain": DIMENSION_GRAIN,
        "fact_row_parity": FACT_ROW_PARITY,
        "mart_fanout": MART_FANOUT,
        "mart_completeness": MART_COMPLETENESS,
        "duplicate_dimension_rows": DUPLICATE_DIMENSION_ROWS,
        "silver_mart_parity": SILVER_MART_PARITY,
        "mixed_type_events": MIXED_TYPE_EVENTS,
        "mixed_type_event_rows": MIXED_TYPE_EVENT_ROWS,
        "gold_reconciliation_report": GOLD_RECONCILIATION_REPORT,
        "dim_event": DIM_EVENT,
        "dim_event_per_class": DIM_EVENT_PER_CLASS,
        "dim_athlete": DIM_ATHLETE,
        "fct_results": FCT_RESULTS,
        "mart_distance_events": MART_DISTANCE_EVENTS,
        "mart_time_events": MART_TIME_EVENTS,
        "filter_results": FILTER_RESULTS,
        "gold_refresh": GOLD_REFRESH,
    }
