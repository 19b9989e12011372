"""Runnable jobs over a folder of input tables.

Each job takes a ``SparkSession`` and a folder holding the input tables as
``<name>.parquet`` (``race_results``, ``landed_lines``, ``landing_files``) and
returns a lazy DataFrame with the job's answer. Analytics over silver or gold
read those layers as named tables (``silver.silver_results``, ``gold.*``), which
are built anew when the input has changed. The names hold one folder's data at
a time, so run a report before asking for one over another folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.operators import analytics, clean, events, landing, people, profile, star, validate
from trailhouse.plans.gold import GOLD_TABLES, current_gold, current_mart, current_silver, gold_refresh, rebuilt, store_silver_rows
from trailhouse.rules import FULL_DATE_RULES, LEGACY_RULES
from trailhouse.schemas import SILVER_COLUMNS
from trailhouse.sources.csv import infer_lines_schema
from trailhouse.sources.tables import input_path, new_run_dir, read_input, read_table, stored, stream_location
from trailhouse.streaming import validated
from trailhouse.streaming.silver import update_silver


# ---------------------------------------------------------------- inputs


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw results table, as ingested from landed CSV files."""
    return read_input(spark, data_dir, "race_results")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver (cleaned, keyed, deduplicated results), brought up to date with its files."""
    return current_silver(spark, input_path(data_dir, "race_results"))[0]


def gold(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """The named gold tables of the current silver, or all five."""
    return current_gold(spark, input_path(data_dir, "race_results"), list(names) or GOLD_TABLES)


def _gold(spark: SparkSession, data_dir: str):
    g = gold(spark, data_dir)
    return silver(spark, data_dir), g["dim_event"], g["dim_athlete"], g["fct_results"]


def _marts(spark: SparkSession, data_dir: str):
    return tuple(current_mart(spark, input_path(data_dir, "race_results"), f"mart_{kind}_events") for kind in ("distance", "time"))


# ---------------------------------------------------------------- cleaning


def normalize_results_text(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = bronze(spark, data_dir)
    return clean.normalize_results_text(rows).select(*rows.columns, "event_country")


def parse_results_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_results_measures(bronze(spark, data_dir)).select(
        "athlete_performance",
        "event_distance_length",
        "performance_seconds",
        "performance_km",
        "event_hours",
        "event_distance_km",
        "event_type",
        "athlete_average_speed",
    )


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_event_date(bronze(spark, data_dir)).select("event_dates", "event_date")


def parse_event_date_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_event_date(bronze(spark, data_dir), FULL_DATE_RULES).select("event_dates", "event_date")


def results_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.prepare_results(bronze(spark, data_dir)).select(
        "event_name",
        "event_date",
        "athlete_country",
        "athlete_year_of_birth",
        "athlete_gender",
        "athlete_age_category",
        "athlete_performance",
        "event_id",
        "athlete_id",
        "result_id",
    )


def silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental silver: the raw table streamed into a stored silver table.

    Runs the cleaning stream with an ``availableNow`` trigger into a fresh
    table under the shared checkpoint folder, runs it again to show that
    nothing is appended twice, and returns the stored rows.
    """
    run = new_run_dir(spark, "silver-results")
    source = stream_location(spark, input_path(data_dir, "race_results"))
    for _ in range(2):
        update_silver(spark, [source], f"{run}/silver", f"{run}/_checkpoints/silver")
    return read_table(spark, f"{run}/silver").select(*SILVER_COLUMNS)


def silver_results_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver under the archived rules."""
    return clean.silver_results(bronze(spark, data_dir), LEGACY_RULES)


def silver_results_full_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver under the full date-range rule, stored like silver and given its keys again."""
    rows = clean.silver_results(bronze(spark, data_dir), FULL_DATE_RULES)
    return clean.results_keys(store_silver_rows(rows, lambda r: stored(r, "silver-full-dates"))).select(*SILVER_COLUMNS)


def silver_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_reasons(bronze(spark, data_dir))


def strict_complete_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.strict_complete_results(bronze(spark, data_dir))


# ---------------------------------------------------------------- sources


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_lines_schema(read_input(spark, data_dir, "landed_lines"))


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing folder's listing table, as stored: one row per file."""
    return read_input(spark, data_dir, "landing_files").select("file_name", "byte_size", "modified_at")


# ---------------------------------------------------------------- analytics


def yearly_participation(spark, data_dir):
    return analytics.yearly_participation(silver(spark, data_dir))


def top_countries(spark, data_dir):
    return analytics.top_countries(silver(spark, data_dir), 15)


def gender_speed_stats(spark, data_dir):
    return analytics.gender_speed_stats(silver(spark, data_dir))


def event_type_split(spark, data_dir):
    return analytics.event_type_split(silver(spark, data_dir))


def top_events(spark, data_dir):
    return analytics.top_events(silver(spark, data_dir), 10)


def age_category_speed(spark, data_dir):
    return analytics.age_category_speed(silver(spark, data_dir))


def speed_by_age_and_type(spark, data_dir):
    return analytics.speed_by_age_and_type(silver(spark, data_dir))


def event_participation_trend(spark, data_dir):
    return analytics.event_participation_trend(silver(spark, data_dir))


def speed_histogram(spark, data_dir):
    return analytics.speed_histogram(silver(spark, data_dir))


def common_distances(spark, data_dir):
    return analytics.common_distances(silver(spark, data_dir), 15)


def speed_by_distance(spark, data_dir):
    return analytics.speed_by_distance(silver(spark, data_dir), 1000)


def dashboard_kpis(spark, data_dir):
    return analytics.dashboard_kpis(silver(spark, data_dir))


def monthly_event_counts(spark, data_dir):
    distance, _ = _marts(spark, data_dir)
    return analytics.monthly_event_counts(distance, "1990-01-01")


def speed_range_by_type(spark, data_dir):
    distance, time = _marts(spark, data_dir)
    return analytics.speed_range_by_type(distance, time)


def gender_share_distance(spark, data_dir):
    distance, _ = _marts(spark, data_dir)
    return analytics.gender_share(distance)


def gender_share_time(spark, data_dir):
    _, time = _marts(spark, data_dir)
    return analytics.gender_share(time)


def filter_results(spark, data_dir):
    distance, _ = _marts(spark, data_dir)
    return analytics.filter_results(distance, 50.0, 100.0, range(2015, 2020))


# ---------------------------------------------------------------- star schema


def dim_event(spark, data_dir):
    return rebuilt(spark, input_path(data_dir, "race_results"), "dim_event")


def dim_event_per_class(spark, data_dir):
    return star.dim_event_per_class(silver(spark, data_dir))


def dim_athlete(spark, data_dir):
    return rebuilt(spark, input_path(data_dir, "race_results"), "dim_athlete")


def dim_person(spark, data_dir):
    return rebuilt(spark, input_path(data_dir, "race_results"), "dim_person")


def fct_results(spark, data_dir):
    return rebuilt(spark, input_path(data_dir, "race_results"), "fct_results")


def mart_distance_events(spark, data_dir):
    return rebuilt(spark, input_path(data_dir, "race_results"), "mart_distance_events")


def mart_time_events(spark, data_dir):
    return rebuilt(spark, input_path(data_dir, "race_results"), "mart_time_events")


def gold_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five gold tables from silver and count their rows."""
    return gold_refresh(*current_silver(spark, input_path(data_dir, "race_results")))


# ---------------------------------------------------------------- profiling


NUMERIC_BRONZE_COLUMNS = ["year_of_event", "event_number_of_finishers", "athlete_year_of_birth", "athlete_id"]


def table_shape(spark, data_dir):
    return profile.table_shape(bronze(spark, data_dir))


def describe_columns(spark, data_dir):
    return profile.describe_columns(bronze(spark, data_dir), NUMERIC_BRONZE_COLUMNS)


def null_counts(spark, data_dir):
    return profile.null_counts(bronze(spark, data_dir))


def distinct_event_names(spark, data_dir):
    return profile.distinct_count(bronze(spark, data_dir), "event_name")


def length_frequencies(spark, data_dir):
    return profile.value_frequencies(bronze(spark, data_dir), "event_distance_length", n=20)


def gender_frequencies(spark, data_dir):
    return profile.value_frequencies(bronze(spark, data_dir), "athlete_gender")


def age_category_frequencies(spark, data_dir):
    return profile.value_frequencies(bronze(spark, data_dir), "athlete_age_category", keep_null=False, order="value")


def country_frequencies(spark, data_dir):
    return profile.value_frequencies(bronze(spark, data_dir), "athlete_country", keep_null=False)


def silver_event_type_frequencies(spark, data_dir):
    return profile.value_frequencies(silver(spark, data_dir), "event_type")


def country_spelling_variants(spark, data_dir):
    return profile.spelling_variants(bronze(spark, data_dir), "athlete_country")


def sentinel_country_count(spark, data_dir):
    return profile.sentinel_count(bronze(spark, data_dir), "athlete_country", "XXX")


def non_numeric_speeds(spark, data_dir):
    return profile.non_numeric_values(
        bronze(spark, data_dir), "athlete_average_speed", ["athlete_performance", "event_distance_length"]
    )


def nonstandard_dates(spark, data_dir):
    return profile.nonstandard_dates(bronze(spark, data_dir), "event_dates", 20)


def stage_event_count(spark, data_dir):
    return profile.contains_count(bronze(spark, data_dir), "event_distance_length", "/")


def categories_by_prefix(spark, data_dir):
    return profile.categories_by_prefix(bronze(spark, data_dir))


def speed_quantiles(spark, data_dir):
    return profile.quantile_summary(silver(spark, data_dir), "athlete_average_speed")


def birth_year_range(spark, data_dir):
    return profile.column_range(silver(spark, data_dir), "athlete_year_of_birth", "min_year", "max_year")


def date_range_samples(spark, data_dir):
    return profile.date_range_samples(silver(spark, data_dir), 20)


# ---------------------------------------------------------------- validation


def layer_loss(spark, data_dir):
    return validate.layer_loss(bronze(spark, data_dir), silver(spark, data_dir))


def rule_violations(spark, data_dir):
    return validate.rule_violations(silver(spark, data_dir))


def cross_month_counts(spark, data_dir):
    return validate.cross_month_counts(bronze(spark, data_dir), silver(spark, data_dir))


def cross_month_by_year(spark, data_dir):
    return validate.cross_month_by_year(bronze(spark, data_dir))


def cross_month_by_month(spark, data_dir):
    return validate.cross_month_by_month(bronze(spark, data_dir))


def cross_month_by_distance(spark, data_dir):
    return validate.cross_month_by_distance(bronze(spark, data_dir), 20)


def cross_month_net_loss(spark, data_dir):
    return validate.cross_month_net_loss(bronze(spark, data_dir))


def key_cardinalities(spark, data_dir):
    return validate.key_cardinalities(silver(spark, data_dir))


def duplicate_groups(spark, data_dir):
    return validate.duplicate_groups(silver(spark, data_dir))


def country_case_variants(spark, data_dir):
    return validate.country_case_variants(silver(spark, data_dir))


def gender_category_mismatches(spark, data_dir):
    return validate.gender_category_mismatches(silver(spark, data_dir))


def unparsed_date_count(spark, data_dir):
    return validate.unparsed_date_count(bronze(spark, data_dir))


def silver_validation_report(spark, data_dir):
    return validate.silver_validation_report(silver(spark, data_dir))


def dimension_grain(spark, data_dir):
    _, events, athletes, _ = _gold(spark, data_dir)
    return validate.dimension_grain(events, athletes)


def fact_row_parity(spark, data_dir):
    s, _, _, fact = _gold(spark, data_dir)
    return validate.fact_row_parity(s, fact)


def mart_fanout(spark, data_dir):
    g = gold(spark, data_dir)
    return validate.mart_fanout(g["fct_results"], g["mart_distance_events"], g["mart_time_events"])


def mart_completeness(spark, data_dir):
    g = gold(spark, data_dir)
    return validate.mart_completeness(g["fct_results"], g["mart_distance_events"], g["mart_time_events"])


def duplicate_dimension_rows(spark, data_dir):
    return validate.duplicate_dimension_rows(gold(spark, data_dir, "dim_athlete")["dim_athlete"], "athlete_id")


def silver_mart_parity(spark, data_dir):
    return validate.silver_mart_parity(silver(spark, data_dir), *_marts(spark, data_dir))


def mixed_type_events(spark, data_dir):
    return validate.mixed_type_events(silver(spark, data_dir))


def mixed_type_event_rows(spark, data_dir):
    return validate.mixed_type_event_rows(silver(spark, data_dir), 20)


def gold_reconciliation_report(spark, data_dir):
    g = gold(spark, data_dir)
    return validate.gold_reconciliation_report(
        silver(spark, data_dir),
        g["dim_event"],
        g["dim_athlete"],
        g["fct_results"],
        g["mart_distance_events"],
        g["mart_time_events"],
    )


# ---------------------------------------------------------------- people and landed files


def dashboard_cube(spark, data_dir):
    return analytics.dashboard_cube(silver(spark, data_dir))


def athlete_history(spark, data_dir):
    return people.athlete_history(bronze(spark, data_dir))


def race_placements(spark, data_dir):
    return people.race_placements(bronze(spark, data_dir))


def course_record_progression(spark, data_dir):
    return people.course_record_progression(bronze(spark, data_dir))


def runner_retention(spark, data_dir):
    return people.runner_retention(bronze(spark, data_dir))


def profile_people(spark, data_dir):
    return people.profile_people(bronze(spark, data_dir))


def event_class_finishers(spark, data_dir):
    return landing.event_class_finishers(bronze(spark, data_dir))


def late_landed_results(spark, data_dir):
    return landing.late_landed_results(bronze(spark, data_dir), read_input(spark, data_dir, "landing_files"))


# ---------------------------------------------------------------- how events relate


def calendar_clashes(spark, data_dir):
    return events.calendar_clashes(bronze(spark, data_dir))


def event_affinity(spark, data_dir):
    return events.event_affinity(bronze(spark, data_dir))


def course_speed_factors(spark, data_dir):
    return events.course_speed_factors(bronze(spark, data_dir))


# ---------------------------------------------------------------- checked ingestion


def validated_ingest(spark, data_dir):
    """Defective records among the landed lines; the sound ones are loaded into a new warehouse's bronze table."""
    return validated.validated_ingest(spark, input_path(data_dir, "landed_lines"), new_run_dir(spark, "validated-ingest"))
