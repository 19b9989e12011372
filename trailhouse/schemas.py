"""Schemas and column orders of the warehouse layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw results as exported by the archive, in CSV column order. The CSV header
# names are these names with spaces and "/" (for example
# "Event distance/length"); ingestion maps fields by position.
BRONZE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("year_of_event", T.IntegerType()),
        T.StructField("event_dates", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_distance_length", T.StringType()),
        T.StructField("event_number_of_finishers", T.IntegerType()),
        T.StructField("athlete_performance", T.StringType()),
        T.StructField("athlete_club", T.StringType()),
        T.StructField("athlete_country", T.StringType()),
        T.StructField("athlete_year_of_birth", T.DoubleType()),
        T.StructField("athlete_gender", T.StringType()),
        T.StructField("athlete_age_category", T.StringType()),
        T.StructField("athlete_average_speed", T.StringType()),
        T.StructField("athlete_id", T.LongType()),
    ]
)

# Bronze table: the CSV record plus the name of the file it landed in.
BRONZE_SCHEMA = T.StructType(
    BRONZE_CSV_SCHEMA.fields + [T.StructField("source_file", T.StringType())]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_COLUMNS = [
    "year_of_event",
    "event_dates",
    "event_name",
    "event_distance_length",
    "event_number_of_finishers",
    "athlete_performance",
    "athlete_club",
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_average_speed",
    "athlete_id",
    "source_file",
    "event_distance_km",
    "event_type",
    "event_date",
    "event_country",
    "event_id",
    "result_id",
]

# One result per (event, athlete profile, performance text).
DEDUP_KEYS = ["event_id", "athlete_id", "athlete_performance"]
# The hash of exactly those three, used as the single deduplication key.
RESULT_KEY = ["result_id"]
# What tells event editions apart; a dated edition has one event key.
EDITION = ["event_name", "event_date"]
# Hashes of other silver columns.
KEY_COLUMNS = ["event_id", "athlete_id", "result_id"]

EVENT_ATTRIBUTES = [
    "event_name",
    "event_type",
    "event_distance_length",
    "event_distance_km",
    "event_country",
    "event_date",
    "year_of_event",
]
DIM_EVENT_COLUMNS = ["event_id", *EVENT_ATTRIBUTES, "event_number_of_finishers"]

ATHLETE_ATTRIBUTES = [
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
]
DIM_ATHLETE_COLUMNS = ["athlete_id", *ATHLETE_ATTRIBUTES]

FACT_COLUMNS = [
    "result_id",
    "event_id",
    "athlete_id",
    "event_type",
    "athlete_performance",
    "athlete_average_speed",
]

MART_COLUMNS = [
    "result_id",
    "athlete_performance",
    "athlete_average_speed",
    "event_name",
    "event_distance_length",
    "event_distance_km",
    "event_country",
    "event_date",
    "year_of_event",
    "athlete_country",
    "athlete_gender",
    "athlete_age_category",
    "athlete_year_of_birth",
]
