"""Physical plans: no Python in the hot path, pushdown and pruning reach the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailhouse import jobs
from trailhouse.operators import analytics, clean, landing, people, star, validate
from trailhouse.plans import corrections
from trailhouse.schemas import BRONZE_SCHEMA
from trailhouse.sources.tables import materialize


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_without_python(spark, sf_small):
    plan = plan_text(clean.silver_results(jobs.bronze(spark, sf_small)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_silver_parses_once_before_filtering(spark, sf_small):
    plan = plan_text(clean.silver_results(jobs.bronze(spark, sf_small)))
    # The filter sits above the generator, so no regex is evaluated inside it.
    filter_line = next(line for line in plan.splitlines() if "Filter" in line and "athlete_average_speed" in line)
    assert "regexp_extract" not in filter_line


def test_mart_type_filter_reaches_fact_scan(spark, sf_small):
    gold = jobs.gold(spark, sf_small)
    mart = star.mart_distance_events(gold["fct_results"], gold["dim_event"], gold["dim_athlete"])
    plan = plan_text(mart)
    assert "EqualTo(event_type,distance)" in plan


def test_profile_reads_only_needed_columns(spark, sf_small):
    plan = plan_text(jobs.sentinel_country_count(spark, sf_small))
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "struct<athlete_country:string>" in read_schema


def test_dedup_aggregates_partially_before_shuffle(spark, sf_small):
    plan = plan_text(clean.silver_results(jobs.bronze(spark, sf_small)))
    assert "partial_min" in plan


def before_first_shuffle(df) -> str:
    """The part of the plan that runs before rows first change tasks; plans list it last."""
    plan = plan_text(df)
    return plan[plan.rindex("Exchange hashpartitioning") :].split("\n", 1)[1]


def test_silver_rows_travel_without_keys(spark, sf_small):
    assert "sha2(" not in before_first_shuffle(clean.silver_results(jobs.bronze(spark, sf_small)))


def test_silver_stream_keeps_binary_keys(spark, tmp_path):
    stream = clean.silver_results(spark.readStream.schema(BRONZE_SCHEMA).parquet(str(tmp_path)))
    assert "Deduplicate [_result" in stream._jdf.queryExecution().analyzed().toString()


def test_stored_tables_compress_keys(spark, sf_small):
    assert all(f.endswith(".zstd.parquet") for f in jobs.gold(spark, sf_small)["fct_results"].inputFiles())


def test_profiles_count_people_without_copying_rows(spark, sf_small):
    assert "Expand" not in plan_text(people.profile_people(jobs.bronze(spark, sf_small)))


def test_corrections_shuffle_versions_once(spark):
    reported = spark.createDataFrame([], corrections.PERFORMANCE_SCHEMA)
    listing = spark.createDataFrame([], "file_name string, modified_at timestamp")
    plan = plan_text(corrections.latest_performances(reported, listing.hint("broadcast")))
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "event_name" in line]) == 1


def test_placements_shuffle_results_once(spark, sf_small):
    assert plan_text(people.race_placements(jobs.bronze(spark, sf_small))).count("Exchange") == 1


def test_person_votes_stay_with_their_person(spark, sf_small):
    plan = plan_text(people.dim_person(jobs.bronze(spark, sf_small)))
    assert not [line for line in plan.splitlines() if "Exchange" in line and "attribute" in line]


def test_records_are_compared_where_their_edition_is(spark, sf_small):
    assert "Aggregate" not in before_first_shuffle(landing.event_class_finishers(jobs.bronze(spark, sf_small)))


def test_drop_reasons_count_binary_keys(spark, sf_small):
    assert "unhex(" in plan_text(clean.drop_reasons(jobs.bronze(spark, sf_small)))


def test_cube_repeats_rows_within_their_task(spark, sf_small):
    plan = plan_text(analytics.dashboard_cube(jobs.silver(spark, sf_small)))
    # A key changes tasks with its filters, before there are filter sets; both keys do so twice.
    shuffled = [line for line in plan.splitlines() if "Exchange" in line and "key#" in line]
    assert len(shuffled) == 4 and not [line for line in shuffled if "filter_set" in line]


def test_files_hold_a_dictionary_of_profile_keys(spark, tmp_path):
    keys = spark.range(0, 200_000, 1, 1).select(F.sha2(F.pmod(F.xxhash64("id"), F.lit(18_000)).cast("string"), 256).alias("athlete_id"))
    materialize(keys, str(tmp_path / "keys"))
    # Keys of 64 characters, too many for a dictionary of 1 MB; repeated in each row they take 7 MB.
    assert sum(f.stat().st_size for f in (tmp_path / "keys").glob("*.parquet")) < 3_000_000


def test_cardinalities_count_binary_keys(spark, sf_small):
    assert plan_text(validate.key_cardinalities(jobs.silver(spark, sf_small))).count("unhex(") >= 3


def test_event_sums_travel_without_their_key(spark, sf_small):
    assert "event_id" not in before_first_shuffle(star.dim_event(jobs.silver(spark, sf_small)))


def test_silver_stream_state_holds_short_keys(spark, tmp_path):
    stream = clean.silver_results(spark.readStream.schema(BRONZE_SCHEMA).parquet(str(tmp_path)))
    assert "unhex(left(result_id" in stream._jdf.queryExecution().analyzed().toString()


def test_mart_results_travel_with_short_keys(spark, sf_small):
    tables = jobs.gold(spark, sf_small)
    # As at size: profiles fit into every task, editions don't.
    mart = star.mart_distance_events(tables["fct_results"], tables["dim_event"].hint("merge"), tables["dim_athlete"].hint("broadcast"))
    plan = plan_text(mart)
    assert "unhex(result_id" in plan
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_silver_measures_are_parsed_after_the_only_shuffle(spark, sf_small):
    silver = clean.silver_results(jobs.bronze(spark, sf_small))
    assert plan_text(silver).count("Exchange") == 1
    assert "athlete_average_speed" not in before_first_shuffle(silver) and "event_distance_km" not in before_first_shuffle(silver)
