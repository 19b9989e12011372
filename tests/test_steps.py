"""The individual cleaning steps and the file-level sources."""

from __future__ import annotations

import os

from rows import bronze_rows

from trailhouse.operators import clean, profile, validate


def test_snake_case_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Event distance/length` int, ` Athlete   ID ` int, `camelCase` int")
    assert clean.snake_case_columns(df).columns == ["event_distance_length", "athlete_id", "camelcase"]


def test_steps_compose_to_silver(spark):
    bronze = bronze_rows(
        spark,
        {},
        {"athlete_country": "swe", "athlete_age_category": "W35", "athlete_gender": "F"},
        {"athlete_performance": "3d 02:03:00 h"},
        {"event_distance_length": "6d"},
        {"athlete_country": "XXX"},
        {"athlete_gender": "M", "athlete_age_category": "W35"},
    )
    steps = [
        clean.normalize_country,
        clean.clean_event_name,
        clean.bound_birth_year,
        clean.normalize_age_category,
        clean.extract_event_country,
        clean.parse_performance_seconds,
        clean.parse_performance_km,
        clean.parse_event_hours,
        clean.parse_event_distance_km,
        clean.classify_event_type,
        clean.recompute_speed,
        clean.parse_event_date,
        clean.results_keys,
        clean.drop_multi_day_performances,
        clean.drop_day_events,
        clean.filter_plausible_speed,
        clean.drop_missing_performance,
        clean.drop_unknown_country,
        clean.drop_gender_mismatch,
        clean.drop_missing_required,
        clean.deduplicate_results,
        clean.drop_helper_columns,
    ]
    df = bronze
    for step in steps:
        df = step(df)
    composed = sorted(df.select("result_id", "athlete_country", "athlete_age_category").collect())
    direct = sorted(clean.silver_results(bronze).select("result_id", "athlete_country", "athlete_age_category").collect())
    assert composed == direct
    assert len(direct) == 2


def test_distinct_counts_of_empty_tables_are_zero(spark):
    names = "event_name string, event_id string, athlete_id string, result_id string"
    empty = spark.createDataFrame([], names)
    assert profile.distinct_count(empty, "event_name").first()[0] == 0
    assert list(validate.key_cardinalities(empty).first()) == [0, 0, 0, 0, 0]


def test_mart_fanout_scans_the_fact_once(spark, tmp_path):
    spark.createDataFrame([("distance",), ("time",), ("time",)], "event_type string").write.parquet(str(tmp_path / "fact"))
    fact, mart = spark.read.parquet(str(tmp_path / "fact")), spark.range(2)
    report = validate.mart_fanout(fact, mart, mart)
    assert sorted(map(tuple, report.collect())) == [("distance", 1, 2), ("time", 2, 2)]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
