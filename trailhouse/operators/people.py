"""Results per person, by the archive's person number instead of the demographic profile.

A profile key joins everybody of one country, birth year, gender and age
category. These reports tell people apart, and a result that landed several
times still counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.operators.clean import apply_silver_rules, normalize_results_text, prepare_results, results_keys
from trailhouse.schemas import ATHLETE_ATTRIBUTES, BRONZE_COLUMNS

RACE = ["event_name", "event_date", "event_distance_length"]
HISTORY_KEY = ["athlete_number", *RACE, "athlete_performance"]
RECORD = [c for c in BRONZE_COLUMNS if c != "source_file"]


def valid_results(bronze: DataFrame) -> DataFrame:
    """Every row that passes silver's rules, with its profile key and its ``athlete_number``."""
    return apply_silver_rules(prepare_results(bronze.withColumn("athlete_number", F.col("athlete_id"))))


def distinct_records(bronze: DataFrame) -> DataFrame:
    """One row per record, however often and in whichever files it landed.

    Records of one event edition are brought together first: they share most of
    their text, so they travel small, and no task holds more than its editions.
    """
    return bronze.select(*RECORD).repartition("event_name", "event_dates").distinct()


def athlete_history(bronze: DataFrame) -> DataFrame:
    """Each person's results with event, distance and speed, one row per start and performance.

    Results without a person number are left out.
    """
    known = valid_results(bronze).where("athlete_number is not null")
    return known.select(
        "athlete_number",
        "event_date",
        "event_name",
        "event_country",
        "event_distance_length",
        "event_distance_km",
        "event_type",
        "athlete_performance",
        "athlete_average_speed",
    ).distinct()


def _effort() -> Column:
    """Seconds of a distance race, kilometres of a time race as a negative number: less is better."""
    return F.when(F.col("event_type") == "distance", F.col("performance_seconds")).otherwise(-F.col("performance_km"))


def placed_results(bronze: DataFrame) -> DataFrame:
    """Results with ``athlete_gender`` and ``effort``; of contradicting genders the smallest counts."""
    known = valid_results(bronze).where("athlete_number is not null").withColumn("effort", _effort())
    result = [*HISTORY_KEY, "event_type", "effort"]
    # Rows of one race share most of their text and travel small; what is counted per race then needs no other shuffle.
    together = known.select(*result, "athlete_gender").repartition(*RACE)
    return together.groupBy(*result).agg(F.min("athlete_gender").alias("athlete_gender"))


def race_placements(bronze: DataFrame) -> DataFrame:
    """Place of every result in its race, overall and within its gender; equal results share a place."""
    race = Window.partitionBy(*RACE)
    within_gender = Window.partitionBy(*RACE, "athlete_gender").orderBy("effort")
    gender_place = F.when(F.col("athlete_gender").isNotNull(), F.rank().over(within_gender).cast("long"))
    return placed_results(bronze).where("effort is not null").select(
        "athlete_number",
        "event_name",
        "event_date",
        "event_distance_length",
        "event_type",
        "athlete_performance",
        "athlete_gender",
        F.count("*").over(race).alias("finishers"),
        F.rank().over(race.orderBy("effort")).cast("long").alias("place"),
        gender_place.alias("gender_place"),
    )


def course_record_progression(bronze: DataFrame) -> DataFrame:
    """Each improvement of a course record, with the record before it and who set it.

    A course is an event name, race class and gender (M or F). Results are
    reduced to the best one per date before dates are compared.
    """
    course = ["event_name", "event_distance_length", "athlete_gender"]
    results = placed_results(bronze).where("event_name is not null and athlete_gender in ('M', 'F')")
    best = results.groupBy(*course, "event_date", "event_type").agg(F.min(F.struct("effort", "athlete_number")).alias("best"))
    earlier = Window.partitionBy(*course).orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    dated = best.withColumn("before", F.min("best.effort").over(earlier))
    return dated.where("before is null or best.effort < before").select(
        *course,
        "event_date",
        "event_type",
        F.abs("best.effort").alias("record_value"),
        F.abs("before").alias("previous_record"),
        "best.athlete_number",
    )


def runner_retention(bronze: DataFrame) -> DataFrame:
    """How many of the people who first raced in a year race again in each later year."""
    active = athlete_history(bronze).select("athlete_number", F.year("event_date").alias("year")).distinct()
    first = F.min("year").over(Window.partitionBy("athlete_number"))
    counted = (
        active.withColumn("cohort_year", first)
        .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since"))
        .agg(F.count("*").alias("active_runners"))
    )
    size = F.max(F.when(F.col("years_since") == 0, F.col("active_runners"))).over(Window.partitionBy("cohort_year"))
    return counted.withColumn("cohort_size", size).withColumn(
        "retention_percent", F.lit(100.0) * F.col("active_runners") / F.col("cohort_size")
    )


def profile_people(bronze: DataFrame) -> DataFrame:
    """People and results behind each profile key, and the results in which silver merges several people.

    Keys travel in binary form, half as long. Each result is counted at the one
    of its people with the largest number, so only people need a distinct count.
    """
    keys = [F.unhex("athlete_id").alias("profile"), F.unhex("result_id").alias("result")]
    seen = valid_results(bronze).select(*keys, "athlete_number").repartition("result").distinct()
    # After the distinct, a result has one row per person, so this window holds few rows.
    same = Window.partitionBy("profile", "result")
    counted = seen.select(
        "profile",
        "athlete_number",
        F.col("athlete_number").eqNullSafe(F.max("athlete_number").over(same)).alias("counts"),
        (F.count("athlete_number").over(same) > 1).alias("merged"),
    )
    return (
        counted.groupBy("profile")
        .agg(
            F.count_distinct("athlete_number").alias("people"),
            F.count_if("counts").alias("results"),
            F.count_if(F.col("counts") & F.col("merged")).alias("merged_results"),
        )
        .select(F.lower(F.hex("profile")).alias("athlete_id"), "people", "results", "merged_results")
    )


def dim_person(bronze: DataFrame) -> DataFrame:
    """One row per person, with the country, birth year and gender that most of their records have.

    Of equally frequent values the smallest counts. Unknown values don't count.
    Records that describe a person alike are counted first, so that only those
    counts are brought together per person.
    """
    normalized = normalize_results_text(distinct_records(bronze).where("athlete_id is not null"))
    alike = normalized.groupBy(F.col("athlete_id").alias("athlete_number"), *ATHLETE_ATTRIBUTES).agg(F.count("*").alias("n"))
    no_event = {c: F.lit(None).cast("string") for c in ("event_name", "event_date", "athlete_performance")}
    records = results_keys(alike.repartition("athlete_number").withColumns(no_event))
    attributes = {
        "athlete_country": F.when(F.col("athlete_country") != "XXX", F.col("athlete_country")),
        "athlete_year_of_birth": F.col("athlete_year_of_birth").cast("string"),
        "athlete_gender": F.col("athlete_gender"),
    }
    named = F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in attributes.items()])
    votes = (
        records.select("athlete_number", "n", F.inline(named)).where("value is not null")
        .groupBy("athlete_number", "attribute", "value")
        .agg((-F.sum("n")).alias("rank"))
    )
    winner = lambda name: F.min(F.when(F.col("attribute") == name, F.struct("rank", "value")))["value"].alias(name)
    settled = votes.groupBy("athlete_number").agg(*map(winner, attributes))
    totals = records.groupBy("athlete_number").agg(F.sum("n").alias("records"), F.count_distinct("athlete_id").alias("profiles"))
    return totals.join(settled, "athlete_number", "left").select(
        "athlete_number",
        "athlete_country",
        F.col("athlete_year_of_birth").cast("int").alias("athlete_year_of_birth"),
        "athlete_gender",
        "records",
        "profiles",
    )
