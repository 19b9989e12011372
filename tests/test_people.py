"""Reports per person and per landed file: written-out rows, and reference SQL over two inputs."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from compare import mismatch
from rows import bronze_rows

from trailhouse import people_sql
from trailhouse.operators import analytics, clean, landing, people

DAY = dt.date(2019, 3, 9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    paths = {name: str(data_root / request.param / f"{name}.parquet") for name in ("race_results", "landing_files")}
    for name, path in paths.items():
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    yield {name: spark.read.parquet(path) for name, path in paths.items()}, con
    con.close()


REPORTS = {
    "ATHLETE_HISTORY": people.athlete_history,
    "RACE_PLACEMENTS": people.race_placements,
    "COURSE_RECORD_PROGRESSION": people.course_record_progression,
    "RUNNER_RETENTION": people.runner_retention,
    "PROFILE_PEOPLE": people.profile_people,
    "DIM_PERSON": people.dim_person,
    "EVENT_CLASS_FINISHERS": landing.event_class_finishers,
    "DASHBOARD_CUBE": lambda bronze: analytics.dashboard_cube(clean.silver_results(bronze)),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(tables, name):
    found, con = tables
    expected = con.sql(getattr(people_sql, name)).fetchall()
    problem = mismatch(REPORTS[name](found["race_results"]).collect(), expected)
    assert problem is None and expected, problem


def test_late_results_match_reference_sql(tables):
    found, con = tables
    expected = con.sql(people_sql.LATE_LANDED_RESULTS).fetchall()
    assert mismatch(landing.late_landed_results(found["race_results"], found["landing_files"]).collect(), expected) is None


def test_equal_times_share_a_place_and_repeats_count_once(spark):
    rows = bronze_rows(
        spark,
        {"athlete_id": 1, "athlete_performance": "5:00:00 h"},
        {"athlete_id": 1, "athlete_performance": "5:00:00 h", "source_file": "later.csv", "athlete_gender": None},
        {"athlete_id": 2, "athlete_performance": "4:60:00 h", "athlete_gender": "F", "athlete_age_category": "W35"},
        {"athlete_id": 3, "athlete_performance": "6:00:00 h"},
        {"athlete_id": 4, "athlete_performance": "6:30:00 h", "athlete_gender": None},
        {"athlete_id": None, "athlete_performance": "4:00:00 h"},
        {"athlete_id": 5, "athlete_performance": "5:00:00 h", "event_name": None},
        {"athlete_id": 6, "athlete_performance": "60 km", "event_distance_length": "6h"},
        {"athlete_id": 7, "athlete_performance": "50 km", "event_distance_length": "6h"},
    )
    placed = {r.athlete_number: (r.finishers, r.place, r.gender_place) for r in people.race_placements(rows).collect()}
    assert placed == {1: (4, 1, 1), 2: (4, 1, 1), 3: (4, 3, 2), 4: (4, 4, None), 5: (1, 1, 1), 6: (2, 1, 1), 7: (2, 2, 2)}


def test_records_only_improve(spark):
    start = lambda day, person, time, **more: {"event_dates": f"{day:02}.03.2019", "athlete_id": person, "athlete_performance": time, **more}
    rows = bronze_rows(
        spark,
        start(1, 9, "6:00:00 h"),
        start(1, 3, "6:00:00 h"),
        start(2, 1, "6:00:00 h"),
        start(3, 1, "5:00:00 h"),
        start(4, 2, "5:30:00 h"),
        start(1, 1, "60 km", event_distance_length="6h"),
        start(5, 2, "61.5 km", event_distance_length="6h"),
    )
    found = [
        (r.event_distance_length, r.event_date.day, r.record_value, r.previous_record, r.athlete_number)
        for r in people.course_record_progression(rows).orderBy("event_distance_length", "event_date").collect()
    ]
    assert found == [
        ("50km", 1, 21600.0, None, 3),
        ("50km", 3, 18000.0, 21600.0, 1),
        ("6h", 1, 60.0, None, 1),
        ("6h", 5, 61.5, 60.0, 2),
    ]


def test_cohorts_follow_the_first_year(spark):
    race = lambda year, person: {"event_dates": f"09.03.{year}", "athlete_id": person}
    rows = bronze_rows(spark, race(2010, 1), race(2010, 2), race(2012, 1), race(2012, 1), race(2012, 3), race(2015, 2))
    found = sorted(map(tuple, people.runner_retention(rows).collect()))
    assert found == [(2010, 0, 2, 2, 100.0), (2010, 2, 1, 2, 50.0), (2010, 5, 1, 2, 50.0), (2012, 0, 1, 1, 100.0)]


def test_profiles_that_several_people_share(spark):
    rows = bronze_rows(
        spark, {"athlete_id": 1}, {"athlete_id": 2}, {"athlete_id": None}, {"athlete_id": 1, "athlete_performance": "7:00:00 h"},
        {"athlete_id": None, "athlete_country": "NOR"},
    )
    found = sorted((r.people, r.results, r.merged_results) for r in people.profile_people(rows).collect())
    assert found == [(0, 1, 0), (2, 2, 1)]


def test_missing_results_and_late_files(spark):
    rows = bronze_rows(
        spark, {"athlete_id": 1}, {"athlete_id": 1, "source_file": "b.csv"}, {"athlete_id": 2, "event_name": '"Fjord Trail (NOR)" '},
        {"event_name": None, "event_number_of_finishers": None, "year_of_event": None},
    )
    found = {r.event_name: tuple(r)[3:] for r in landing.event_class_finishers(rows).collect()}
    assert found == {"Fjord Trail (NOR)": (3, 2, 1), None: (None, 1, None)}

    before = spark.conf.get("spark.sql.session.timeZone")
    listing = spark.createDataFrame([("file_a.csv", 1735689600 - 1800), ("new.csv", 0)], "file_name string, at long")
    listing = listing.selectExpr("file_name", "timestamp_seconds(at) AS modified_at")
    try:
        # Half an hour before 2025 in UTC is already 2025 further east.
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        late = {r.file_name: tuple(r)[1:] for r in landing.late_landed_results(rows, listing, years=4).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert late == {"file_a.csv": (2024, 3, 2), "b.csv": (None, 1, None), "new.csv": (1970, 0, 0)}
