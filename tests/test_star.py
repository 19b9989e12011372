"""Star schema built from small made-up silver inputs."""

from __future__ import annotations

from rows import bronze_rows

from trailhouse.operators import clean, star, validate


def _gold(spark, *changes):
    silver = clean.silver_results(bronze_rows(spark, *changes))
    fact = star.fct_results(silver)
    events = star.dim_event(silver)
    athletes = star.dim_athlete(silver)
    return silver, fact, events, athletes


def test_one_profile_two_clubs_is_one_dimension_row(spark):
    _, fact, _, athletes = _gold(
        spark,
        {"athlete_club": "Club A", "athlete_performance": "5:00:00 h"},
        {"athlete_club": "Club B", "athlete_performance": "5:10:00 h"},
    )
    assert fact.count() == 2
    assert athletes.count() == 1


def test_finishers_summed_per_row_and_per_class(spark):
    changes = [
        {"event_distance_length": "85km", "event_number_of_finishers": 2, "athlete_performance": f"9:0{i}:00 h"}
        for i in range(2)
    ] + [
        {"event_distance_length": "46km", "event_number_of_finishers": 3, "athlete_performance": f"5:0{i}:00 h"}
        for i in range(3)
    ]
    silver = clean.silver_results(bronze_rows(spark, *changes))
    [per_row] = star.dim_event(silver).collect()
    [per_class] = star.dim_event_per_class(silver).collect()
    assert per_row.event_distance_length == "46km"
    assert per_row.event_number_of_finishers == 13
    assert per_class.event_number_of_finishers == 5
    assert per_class.event_distance_length == "46km"


def test_mixed_type_event_routes_by_fact_type(spark):
    silver, fact, events, athletes = _gold(
        spark,
        {"event_distance_length": "50km"},
        {"event_distance_length": "6h", "athlete_performance": "60.0 km"},
    )
    assert star.mart_distance_events(fact, events, athletes).count() == 1
    assert star.mart_time_events(fact, events, athletes).count() == 1
    assert validate.mixed_type_events(silver).collect()[0].type_count == 2


def test_null_skipping_key_fans_out_and_checks_fire(spark):
    silver, fact, events, athletes = _gold(
        spark,
        {"athlete_gender": "M", "athlete_age_category": None, "athlete_performance": "5:00:00 h"},
        {"athlete_gender": None, "athlete_age_category": "M", "athlete_performance": "5:10:00 h"},
    )
    assert athletes.count() == 2
    assert athletes.select("athlete_id").distinct().count() == 1
    distance = star.mart_distance_events(fact, events, athletes)
    time = star.mart_time_events(fact, events, athletes)
    assert distance.count() == 4
    grain = {r.dimension: (r.row_count, r.distinct_keys) for r in validate.dimension_grain(events, athletes).collect()}
    assert grain["dim_athlete"] == (2, 1)
    fan = {r.event_type: (r.fact_rows, r.mart_rows) for r in validate.mart_fanout(fact, distance, time).collect()}
    assert fan["distance"] == (2, 4)
    dup = validate.duplicate_dimension_rows(athletes).collect()
    assert [r["count"] for r in dup] == [2, 2]
    report = {r.check: r.passed for r in validate.gold_reconciliation_report(silver, events, athletes, fact, distance, time).collect()}
    assert report["dim_athlete_grain"] is False and report["distance_mart"] is False


def test_validation_checks_fire_on_unfiltered_rows(spark):
    prepared = clean.prepare_results(
        bronze_rows(
            spark,
            {},
            {},
            {"athlete_country": "XXX"},
            {"athlete_gender": "F", "athlete_age_category": "M35"},
            {"event_distance_length": "6d"},
        )
    )
    violations = {r.rule: r.violations for r in validate.rule_violations(prepared).collect()}
    assert violations["country_xxx"] == 1
    assert violations["day_event"] == 1
    dups = validate.duplicate_groups(prepared).collect()[0]
    assert dups.duplicate_groups == 1
    mism = validate.gender_category_mismatches(prepared).collect()
    assert [(r.athlete_age_category, r.athlete_gender, r.cnt) for r in mism] == [("M35", "F", 1)]
