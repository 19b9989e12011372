"""Single made-up rows through the silver rules, one rule at a time."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from rows import bronze_rows

from trailhouse.operators import clean
from trailhouse.rules import FULL_DATE_RULES, LEGACY_RULES


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


EVENT_ID = sha("Fjord Trail (NOR)||2019-03-09")
ATHLETE_ID = sha("SWE||1980||M||M35")
RESULT_ID = sha(f"{EVENT_ID}||{ATHLETE_ID}||2019-03-09||5:00:00 h")


def silver_one(spark, rules=None, **change):
    bronze = bronze_rows(spark, change)
    out = clean.silver_results(bronze, rules) if rules else clean.silver_results(bronze)
    return out.collect()


def test_event_key_matches_published_example():
    assert EVENT_ID == "47ec379bcb6d64115f56229c834d431fd0ef6c6173d6294b1aba5e5951e40506"


def test_base_row_is_kept_with_keys(spark):
    [row] = silver_one(spark)
    assert row.event_type == "distance"
    assert row.event_distance_km == 50.0
    assert row.athlete_average_speed == 10.0
    assert row.event_date == dt.date(2019, 3, 9)
    assert row.event_country == "NOR"
    assert (row.event_id, row.athlete_id, row.result_id) == (EVENT_ID, ATHLETE_ID, RESULT_ID)


@pytest.mark.parametrize(
    "change",
    [
        {"athlete_country": "swe"},
        {"event_name": '  "Fjord Trail" (NOR)  '},
        {"event_dates": "09.-10.03.2019"},
    ],
)
def test_normalisation_keeps_keys(spark, change):
    [row] = silver_one(spark, **change)
    assert (row.event_id, row.athlete_id) == (EVENT_ID, ATHLETE_ID)
    assert row.athlete_country == "SWE"
    assert row.event_name == "Fjord Trail (NOR)"


def test_name_without_country_gives_empty_event_country(spark):
    [row] = silver_one(spark, event_name="Fjord Trail")
    assert row.event_country == ""


@pytest.mark.parametrize("year", [1193.0, 2021.0, 0.0, 1899.9])
def test_impossible_birth_year_becomes_null(spark, year):
    [row] = silver_one(spark, athlete_year_of_birth=year)
    assert row.athlete_year_of_birth is None
    assert row.athlete_id == sha("SWE||M||M35")


@pytest.mark.parametrize("year,kept", [(1900.0, 1900), (2010.0, 2010), (2010.7, 2010)])
def test_birth_year_bounds_are_inclusive(spark, year, kept):
    [row] = silver_one(spark, athlete_year_of_birth=year)
    assert row.athlete_year_of_birth == kept


@pytest.mark.parametrize(
    "change,km,speed,kind",
    [
        ({"event_distance_length": "100mi", "athlete_performance": "20:00:00 h"}, 160.934, 8.047, "distance"),
        ({"event_distance_length": "42.5 km", "athlete_performance": "5:00:00 h"}, 42.5, 8.5, "distance"),
        ({"event_distance_length": "24h", "athlete_performance": "180.6 km"}, None, 7.525, "time"),
        ({"athlete_performance": "4:60:00 h", "event_distance_length": "50km"}, 50.0, 10.0, "distance"),
        ({"athlete_average_speed": "04:10:00"}, 50.0, 10.0, "distance"),
    ],
)
def test_measures_and_speed(spark, change, km, speed, kind):
    [row] = silver_one(spark, **change)
    assert row.event_distance_km == km
    assert row.athlete_average_speed == speed
    assert row.event_type == kind


@pytest.mark.parametrize(
    "change",
    [
        {"event_distance_length": "50 mi"},
        {"event_distance_length": "6d"},
        {"event_distance_length": "3D"},
        {"event_distance_length": "120km/3stages"},
        {"event_distance_length": "0h"},
        {"event_distance_length": None},
        {"event_distance_length": "24h"},
        {"athlete_performance": "3d 02:03:00 h"},
        {"athlete_performance": "0:00:00 h"},
        {"athlete_performance": None},
        {"athlete_performance": "DNF"},
        {"athlete_performance": "2:29:00 h"},
        {"athlete_country": "XXX"},
        {"athlete_country": "xxx"},
        {"athlete_country": None},
        {"athlete_gender": "M", "athlete_age_category": "W35"},
        {"athlete_gender": "F", "athlete_age_category": "M35"},
        {"event_dates": "20.05.-10.06.2018"},
        {"event_dates": "31.12.2022-03.01.2023"},
        {"event_dates": "9.3.2019"},
        {"event_dates": "31.02.2019"},
        {"event_dates": None},
    ],
)
def test_rows_that_silver_drops(spark, change):
    assert silver_one(spark, **change) == []


@pytest.mark.parametrize(
    "change,speed",
    [({"athlete_performance": "2:30:00 h"}, 20.0), ({"athlete_performance": "100:00:00 h"}, 0.5)],
)
def test_speed_bounds_are_inclusive(spark, change, speed):
    [row] = silver_one(spark, **change)
    assert row.athlete_average_speed == speed


@pytest.mark.parametrize(
    "change",
    [
        {"athlete_gender": "F", "athlete_age_category": "W35"},
        {"athlete_gender": "X", "athlete_age_category": "M35"},
        {"athlete_gender": None, "athlete_age_category": "M35"},
        {"athlete_age_category": None},
    ],
)
def test_gender_rule_keeps_unknowns(spark, change):
    [row] = silver_one(spark, **change)
    if change.get("athlete_age_category") == "W35":
        assert row.athlete_age_category == "F35"


def test_legacy_rules_keep_what_current_rules_drop(spark):
    kept = clean.silver_results(
        bronze_rows(
            spark,
            {"athlete_performance": "2:29:00 h"},
            {"athlete_country": "xxx"},
            {"athlete_country": None},
            {"event_distance_length": "6d", "athlete_performance": "600.0 km"},
        ),
        LEGACY_RULES,
    ).collect()
    assert len(kept) == 3
    assert {r.athlete_country for r in kept} == {"SWE", "xxx", None}


def test_full_dates_recover_ranges(spark):
    rows = clean.silver_results(
        bronze_rows(spark, {"event_dates": "20.05.-10.06.2018"}, {"event_dates": "31.12.2022-03.01.2023"}),
        FULL_DATE_RULES,
    ).collect()
    assert sorted(r.event_date for r in rows) == [dt.date(2018, 5, 20), dt.date(2022, 12, 31)]


def test_copies_collapse_to_one_row(spark):
    bronze = bronze_rows(spark, {}, {"athlete_club": "Club B", "source_file": "file_b.csv"}, {})
    [row] = clean.silver_results(bronze).collect()
    assert row.athlete_club == "Club A"


def test_drop_reasons_account_for_every_row(spark):
    bronze = bronze_rows(
        spark,
        {},
        {},
        {"athlete_performance": "3d 02:03:00 h"},
        {"event_distance_length": "6d"},
        {"athlete_country": "XXX"},
        {"athlete_gender": "F"},
        {"event_dates": "9.3.2019"},
        {"athlete_performance": "2:29:00 h"},
        # A NULL performance already fails the first rule.
        {"athlete_performance": None},
    )
    reasons = {r.rule: r.rows_dropped for r in clean.drop_reasons(bronze).collect()}
    assert reasons == {
        "multi_day_performance": 2,
        "day_event": 1,
        "speed_out_of_range": 1,
        "missing_performance": 0,
        "invalid_country": 1,
        "gender_mismatch": 1,
        "missing_required": 1,
        "duplicate": 1,
    }
    assert sum(reasons.values()) + clean.silver_results(bronze).count() == bronze.count()


def test_malformed_text_never_raises(spark):
    # Made-up junk in every text field.
    junk = ["", " ", "DNF", "1e309", "99999999999999999999:00:00 h", "..-..", "(", "()", "\n", "é(ü)"]
    changes = [
        {"athlete_performance": j, "event_distance_length": j, "event_dates": j, "event_name": j, "athlete_country": j}
        for j in junk
    ]
    clean.silver_results(bronze_rows(spark, *changes)).collect()
    clean.drop_reasons(bronze_rows(spark, *changes)).collect()
