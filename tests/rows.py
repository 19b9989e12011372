"""Builders for small made-up result rows used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhouse.schemas import BRONZE_SCHEMA

# A made-up archive record: a 50 km race run in five hours.
BASE = {
    "year_of_event": 2019,
    "event_dates": "09.03.2019",
    "event_name": "Fjord Trail (NOR)",
    "event_distance_length": "50km",
    "event_number_of_finishers": 3,
    "athlete_performance": "5:00:00 h",
    "athlete_club": "Club A",
    "athlete_country": "SWE",
    "athlete_year_of_birth": 1980.0,
    "athlete_gender": "M",
    "athlete_age_category": "M35",
    "athlete_average_speed": "10.0",
    "athlete_id": 1,
    "source_file": "file_a.csv",
}


def bronze_rows(spark: SparkSession, *changes: dict) -> DataFrame:
    """One bronze row per change set, each applied to the base record."""
    rows = [tuple({**BASE, **c}[f.name] for f in BRONZE_SCHEMA.fields) for c in (changes or ({},))]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
