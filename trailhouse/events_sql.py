"""Reference SQL, in DuckDB's dialect, of the reports on how events relate."""

from __future__ import annotations

from trailhouse.duckdb_sql import FULL_DATE_START
from trailhouse.people_sql import ATHLETE_HISTORY

CALENDAR_CLASHES = rf"""WITH named AS (
  SELECT DISTINCT trim(replace(event_name, '"', ''), ' ') AS event_name, {FULL_DATE_START} AS first_day, right(event_dates, 10) AS last_day
  FROM race_results
), editions AS (
  SELECT DISTINCT event_name, CAST(TRY_STRPTIME(first_day, '%d.%m.%Y') AS DATE) AS start_date, CAST(TRY_STRPTIME(last_day, '%d.%m.%Y') AS DATE) AS end_date,
    trim(regexp_extract(event_name, '\(([^)]+)\)\s*\z', 1), ' ') AS event_country
  FROM named WHERE first_day IS NOT NULL
), valid AS (SELECT * FROM editions WHERE event_country <> '' AND start_date <= end_date)
SELECT e.event_name, e.start_date, e.end_date, e.event_country, count(DISTINCT o.event_name) AS clashing_events
FROM valid AS e LEFT JOIN valid AS o ON o.event_country = e.event_country AND o.event_name <> e.event_name
  AND o.start_date <= e.end_date AND o.end_date >= e.start_date
GROUP BY ALL"""

EVENT_AFFINITY = f"""WITH entries AS (
  SELECT DISTINCT event_name, athlete_number FROM ({ATHLETE_HISTORY}) AS h WHERE event_name IS NOT NULL
), sizes AS (SELECT event_name, count(*) AS runners FROM entries GROUP BY 1
), pairs AS (
  SELECT a.event_name, b.event_name AS other_event_name, count(*) AS shared_runners
  FROM entries AS a JOIN entries AS b ON a.athlete_number = b.athlete_number AND a.event_name <> b.event_name GROUP BY 1, 2
), compared AS (
  SELECT p.*, shared_runners / (s.runners + o.runners - shared_runners) AS overlap
  FROM pairs AS p JOIN sizes AS s ON s.event_name = p.event_name JOIN sizes AS o ON o.event_name = p.other_event_name
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY event_name ORDER BY overlap DESC, shared_runners DESC, other_event_name) AS position FROM compared
)
SELECT event_name, position, other_event_name, shared_runners, overlap FROM placed WHERE position <= 5"""
