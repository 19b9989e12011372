"""Reference SQL, in DuckDB's dialect, of the reports per person and per landed file."""

from __future__ import annotations

from trailhouse.duckdb_sql import PREPARED_ROWS, RULE_CONDITIONS, SILVER_ROWS

PREPARED_PEOPLE = PREPARED_ROWS.replace("    year_of_event, event_dates,\n", "    athlete_id AS athlete_number, year_of_event, event_dates,\n", 1)
VALID = f"SELECT * FROM ({PREPARED_PEOPLE}) AS prepared WHERE " + " AND ".join(f"({c})" for _, c in RULE_CONDITIONS)

ATHLETE_HISTORY = f"""SELECT DISTINCT athlete_number, event_date, event_name, event_country, event_distance_length, event_distance_km,
  event_type, athlete_performance, athlete_average_speed FROM ({VALID}) AS valid WHERE athlete_number IS NOT NULL"""

PLACED = f"""SELECT athlete_number, event_name, event_date, event_distance_length, event_type, athlete_performance,
  CASE WHEN event_type = 'distance' THEN performance_seconds ELSE -performance_km END AS effort, min(athlete_gender) AS athlete_gender
FROM ({VALID}) AS valid WHERE athlete_number IS NOT NULL GROUP BY ALL"""

RACE_PLACEMENTS = f"""SELECT athlete_number, event_name, event_date, event_distance_length, event_type, athlete_performance, athlete_gender,
  count(*) OVER (PARTITION BY event_name, event_date, event_distance_length) AS finishers,
  rank() OVER (PARTITION BY event_name, event_date, event_distance_length ORDER BY effort) AS place,
  CASE WHEN athlete_gender IS NOT NULL THEN
    rank() OVER (PARTITION BY event_name, event_date, event_distance_length, athlete_gender ORDER BY effort) END AS gender_place
FROM ({PLACED}) AS placed"""

COURSE_RECORD_PROGRESSION = f"""WITH placed AS (
  SELECT * FROM ({PLACED}) AS p WHERE event_name IS NOT NULL AND athlete_gender IN ('M', 'F')
), dated AS (
  SELECT event_name, event_distance_length, athlete_gender, event_date, event_type, min(effort) AS best
  FROM placed GROUP BY ALL
), compared AS (
  SELECT *, (SELECT min(e.best) FROM dated AS e WHERE e.event_name = d.event_name AND e.event_distance_length = d.event_distance_length
    AND e.athlete_gender = d.athlete_gender AND e.event_date < d.event_date) AS before FROM dated AS d
)
SELECT c.event_name, c.event_distance_length, c.athlete_gender, c.event_date, c.event_type, abs(best) AS record_value,
  abs(before) AS previous_record, min(p.athlete_number) AS athlete_number
FROM compared AS c JOIN placed AS p ON p.event_name = c.event_name AND p.event_distance_length = c.event_distance_length
  AND p.athlete_gender = c.athlete_gender AND p.event_date = c.event_date AND p.effort = c.best
WHERE before IS NULL OR best < before GROUP BY ALL"""

RUNNER_RETENTION = f"""WITH active AS (SELECT DISTINCT athlete_number, year(event_date) AS y FROM ({ATHLETE_HISTORY}) AS h),
cohorts AS (SELECT athlete_number, min(y) AS cohort_year FROM active GROUP BY 1),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_year, y - cohort_year AS years_since, count(*) AS active_runners, cohort_size, 100.0 * count(*) / cohort_size AS retention_percent
FROM active JOIN cohorts USING (athlete_number) JOIN sizes USING (cohort_year) GROUP BY cohort_year, y, cohort_size"""

PROFILE_PEOPLE = f"""SELECT athlete_id, count(DISTINCT athlete_number) AS people, count(DISTINCT result_id) AS results,
  count(DISTINCT CASE WHEN sharing > 1 THEN result_id END) AS merged_results
FROM ({VALID}) AS valid JOIN (SELECT result_id, count(DISTINCT athlete_number) AS sharing FROM ({VALID}) AS v GROUP BY 1) AS s USING (result_id)
GROUP BY athlete_id"""

RECORDS = "SELECT DISTINCT * EXCLUDE (source_file) FROM race_results"

DIM_PERSON = f"""WITH records AS (
  SELECT athlete_id AS athlete_number, upper(athlete_country) AS country, athlete_gender AS gender,
    regexp_replace(athlete_age_category, '^W', 'F') AS category,
    CASE WHEN athlete_year_of_birth >= 1900 AND athlete_year_of_birth < 2011 THEN CAST(trunc(athlete_year_of_birth) AS INTEGER) END AS born
  FROM ({RECORDS}) AS r WHERE athlete_id IS NOT NULL
), countries AS (SELECT athlete_number, country, row_number() OVER (PARTITION BY athlete_number ORDER BY count(*) DESC, country) AS k
  FROM records WHERE country <> 'XXX' GROUP BY 1, 2
), years AS (SELECT athlete_number, born, row_number() OVER (PARTITION BY athlete_number ORDER BY count(*) DESC, born) AS k
  FROM records WHERE born IS NOT NULL GROUP BY 1, 2
), genders AS (SELECT athlete_number, gender, row_number() OVER (PARTITION BY athlete_number ORDER BY count(*) DESC, gender) AS k
  FROM records WHERE gender IS NOT NULL GROUP BY 1, 2
), totals AS (SELECT athlete_number, count(*) AS records,
    count(DISTINCT sha256(concat_ws('||', country, CAST(born AS VARCHAR), gender, category))) AS profiles FROM records GROUP BY 1)
SELECT t.athlete_number, c.country AS athlete_country, y.born AS athlete_year_of_birth, g.gender AS athlete_gender, records, profiles
FROM totals AS t LEFT JOIN countries AS c ON c.athlete_number = t.athlete_number AND c.k = 1
LEFT JOIN years AS y ON y.athlete_number = t.athlete_number AND y.k = 1
LEFT JOIN genders AS g ON g.athlete_number = t.athlete_number AND g.k = 1"""

EVENT_CLASS_FINISHERS = f"""SELECT trim(replace(event_name, '"', ''), ' ') AS event_name, event_dates, event_distance_length,
  max(event_number_of_finishers) AS reported_finishers, count(*) AS results_present,
  max(event_number_of_finishers) - count(*) AS missing_results FROM ({RECORDS}) AS r GROUP BY 1, 2, 3"""

LATE_LANDED_RESULTS = """SELECT coalesce(file_name, source_file) AS file_name, year(modified_at) AS landing_year, count(source_file) AS total_results,
  CASE WHEN modified_at IS NOT NULL THEN count(*) FILTER (WHERE year_of_event < year(modified_at) - 5) END AS late_results
FROM landing_files FULL JOIN race_results ON file_name = source_file GROUP BY 1, 2, modified_at"""

DASHBOARD_CUBE = f"""WITH silver AS (SELECT *, year(event_date) AS event_year FROM ({SILVER_ROWS}) AS s)
SELECT concat_ws(',', CASE WHEN grouping(event_year) = 0 THEN 'event_year' END, CASE WHEN grouping(event_type) = 0 THEN 'event_type' END,
    CASE WHEN grouping(athlete_country) = 0 THEN 'athlete_country' END, CASE WHEN grouping(athlete_gender) = 0 THEN 'athlete_gender' END) AS filtered_by,
  event_year, event_type, athlete_country, athlete_gender, count(*) AS total_results, count(DISTINCT event_id) AS unique_events,
  count(DISTINCT athlete_id) AS athlete_profiles, count(DISTINCT athlete_country) AS countries
FROM silver GROUP BY CUBE (event_year, event_type, athlete_country, athlete_gender)"""

LATEST_PERFORMANCES = f"""WITH reported AS (
  SELECT athlete_number, event_name, event_date, event_distance_length, athlete_performance, athlete_average_speed, source_file, modified_at
  FROM ({VALID}) AS valid LEFT JOIN landing_files ON file_name = source_file WHERE athlete_number IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_number, event_name, event_date, event_distance_length
      ORDER BY modified_at DESC NULLS LAST, source_file DESC, athlete_average_speed DESC, athlete_performance) AS k FROM reported
), counted AS (
  SELECT athlete_number, event_name, event_date, event_distance_length, count(DISTINCT athlete_performance) AS versions FROM reported GROUP BY ALL
)
SELECT p.athlete_number, p.event_name, p.event_date, p.event_distance_length, athlete_performance, athlete_average_speed, source_file, versions
FROM placed AS p JOIN counted AS c ON p.athlete_number = c.athlete_number AND p.event_name IS NOT DISTINCT FROM c.event_name
  AND p.event_date = c.event_date AND p.event_distance_length = c.event_distance_length WHERE k = 1"""
