"""Dashboard analytics over silver and the marts.

Every grouped query aggregates partially before its shuffle, so a skewed
group (one country or event holding a large share) costs one partial row per
task. Top-k reports sort with full tie-breakers and let Spark plan a
``TakeOrderedAndProject``; a global percentage is computed over the already
aggregated rows only.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions.stats import exact_mean, percentage, rounded_mean

SPEED_COLUMN = "athlete_average_speed"


def _speed() -> Column:
    return F.col(SPEED_COLUMN)


def yearly_participation(silver: DataFrame) -> DataFrame:
    """Results and distinct event names per source year, NULL year first."""
    return (
        silver.groupBy("year_of_event")
        .agg(
            F.count(F.lit(1)).alias("total_results"),
            F.count_distinct("event_name").alias("unique_events"),
        )
        .orderBy(F.col("year_of_event").asc_nulls_first())
    )


def top_countries(silver: DataFrame, n: int = 15) -> DataFrame:
    """The n countries with most results and their mean speed (2 places)."""
    return (
        silver.groupBy("athlete_country")
        .agg(F.count(F.lit(1)).alias("total_results"), rounded_mean(_speed(), 2).alias("avg_speed"))
        .orderBy(F.col("total_results").desc(), F.col("athlete_country").asc_nulls_first())
        .limit(n)
    )


def gender_speed_stats(silver: DataFrame) -> DataFrame:
    """Counts and speed statistics (3 places) for genders M and F."""
    return (
        silver.filter(F.col("athlete_gender").isin("M", "F"))
        .groupBy("athlete_gender")
        .agg(
            F.count(F.lit(1)).alias("total_results"),
            rounded_mean(_speed(), 3).alias("avg_speed"),
            F.round(F.min(_speed()), 3).alias("min_speed"),
            F.round(F.max(_speed()), 3).alias("max_speed"),
        )
        .orderBy("athlete_gender")
    )


def event_type_split(silver: DataFrame) -> DataFrame:
    """Results and distinct event names per event type."""
    return (
        silver.groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("total_results"),
            F.count_distinct("event_name").alias("unique_events"),
        )
        .orderBy(F.col("event_type").asc_nulls_first())
    )


def top_events(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n (name, country, type) groups with most results."""
    keys = ["event_name", "event_country", "event_type"]
    return (
        silver.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_finishers"),
            F.count_distinct("year_of_event").alias("years_held"),
            rounded_mean(_speed(), 2).alias("avg_speed"),
        )
        .orderBy(F.col("total_finishers").desc(), *[F.col(k).asc_nulls_first() for k in keys])
        .limit(n)
        .select(*keys, "total_finishers", "years_held", "avg_speed")
    )


def age_category_speed(silver: DataFrame) -> DataFrame:
    """Counts and mean speed (3 places) per age category and gender M or F."""
    return (
        silver.filter(F.col("athlete_age_category").isNotNull() & F.col("athlete_gender").isin("M", "F"))
        .groupBy("athlete_age_category", "athlete_gender")
        .agg(F.count(F.lit(1)).alias("race_count"), rounded_mean(_speed(), 3).alias("avg_speed"))
        .orderBy("athlete_age_category", "athlete_gender")
    )


def speed_by_age_and_type(silver: DataFrame) -> DataFrame:
    """Counts and mean speed (3 places) per age category, gender M or F and event type.

    Time races and distance races have different speed levels; keeping the
    type apart shows age trends that the mixed average hides.
    """
    keys = ["athlete_age_category", "athlete_gender", "event_type"]
    return (
        silver.filter(
            F.col("athlete_age_category").isNotNull()
            & F.col("athlete_gender").isin("M", "F")
            & F.col("event_type").isNotNull()
        )
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("race_count"), rounded_mean(_speed(), 3).alias("avg_speed"))
        .orderBy(*keys)
    )


def event_participation_trend(silver: DataFrame) -> DataFrame:
    """Results per event name and source year, with the change since the previous edition.

    The window runs over the already aggregated (event, year) rows, so each
    window partition holds one row per edition of one event, however many
    results that event has.
    """
    per_year = (
        silver.filter(F.col("event_name").isNotNull() & F.col("year_of_event").isNotNull())
        .groupBy("event_name", "year_of_event")
        .agg(F.count(F.lit(1)).alias("total_results"))
    )
    previous = Window.partitionBy("event_name").orderBy("year_of_event")
    prior = F.lag("total_results").over(previous)
    return per_year.select(
        "event_name",
        "year_of_event",
        "total_results",
        F.lag("year_of_event").over(previous).alias("previous_year"),
        prior.alias("previous_results"),
        (F.col("total_results") - prior).alias("change"),
    ).orderBy("event_name", "year_of_event")


def speed_histogram(silver: DataFrame) -> DataFrame:
    """Rows per speed rounded half-up to 0.1 km/h."""
    return (
        silver.filter(_speed().isNotNull())
        .groupBy(F.round(_speed(), 1).alias("speed_bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("speed_bucket")
    )


def _distance_groups(silver: DataFrame) -> DataFrame:
    return silver.filter(
        (F.col("event_type") == "distance") & F.col("event_distance_km").isNotNull()
    ).groupBy("event_distance_length", "event_distance_km")


def common_distances(silver: DataFrame, n: int = 15) -> DataFrame:
    """The n most common (length label, km) pairs of distance races, shown by km."""
    top = (
        _distance_groups(silver)
        .agg(F.count(F.lit(1)).alias("total_results"))
        .orderBy(
            F.col("total_results").desc(),
            F.col("event_distance_length").asc_nulls_first(),
            F.col("event_distance_km").asc_nulls_first(),
        )
        .limit(n)
    )
    return top.orderBy("event_distance_km", "event_distance_length")


def speed_by_distance(silver: DataFrame, min_results: int = 1000) -> DataFrame:
    """Mean speed (3 places) per distance with strictly more than min_results rows."""
    return (
        _distance_groups(silver)
        .agg(rounded_mean(_speed(), 3).alias("avg_speed"), F.count(F.lit(1)).alias("total_results"))
        .filter(F.col("total_results") > min_results)
        .orderBy("event_distance_km", "event_distance_length")
    )


def monthly_event_counts(distance_mart: DataFrame, since: str = "1990-01-01") -> DataFrame:
    """Distinct event names per calendar month from ``since`` on."""
    month = F.date_trunc("month", F.col("event_date"))
    return (
        # The date bound is equivalent to the month bound and reaches the scan.
        distance_mart.filter(
            (F.col("event_date") >= F.lit(since).cast("date"))
            & (month >= F.to_timestamp(F.lit(since)))
        )
        .groupBy(month.alias("month"))
        .agg(F.count_distinct("event_name").alias("event_count"))
        .orderBy("month")
    )


def _speed_range(mart: DataFrame, label: str) -> DataFrame:
    return mart.agg(
        F.lit(label).alias("event_type"),
        F.min(_speed()).alias("minimum_speed"),
        F.max(_speed()).alias("maximum_speed"),
        exact_mean(_speed()).alias("average_speed"),
    )


def speed_range_by_type(distance_mart: DataFrame, time_mart: DataFrame) -> DataFrame:
    """Unrounded min, max and mean speed of each mart, one row per mart."""
    return _speed_range(distance_mart, "Distance").unionByName(_speed_range(time_mart, "Time"))


def gender_share(mart: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per gender, NULL and X included."""
    counts = mart.groupBy("athlete_gender").agg(F.count(F.lit(1)).alias("total_results"))
    # The window spans only the handful of aggregated gender rows.
    whole = F.sum("total_results").over(Window.partitionBy())
    return counts.select(
        "athlete_gender",
        "total_results",
        percentage(F.col("total_results"), whole).alias("percentage"),
    ).orderBy(F.col("total_results").desc(), F.col("athlete_gender").asc_nulls_first())


def dashboard_kpis(silver: DataFrame) -> DataFrame:
    """Results, distinct events, athlete profiles and countries in one pass."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_results"),
        F.count_distinct("event_id").alias("unique_events"),
        F.count_distinct("athlete_id").alias("athlete_profiles"),
        F.count_distinct("athlete_country").alias("countries"),
    )


def filter_results(
    mart: DataFrame,
    min_km: float | None = 50.0,
    max_km: float | None = 100.0,
    years: list[int] | tuple[int, ...] | None = tuple(range(2015, 2020)),
) -> DataFrame:
    """Dashboard filter: an inclusive km range and a set of event years."""
    conds = []
    if min_km is not None or max_km is not None:
        km = F.col("event_distance_km")
        conds.append(km.isNotNull())
        if min_km is not None:
            conds.append(km >= min_km)
        if max_km is not None:
            conds.append(km <= max_km)
    if years is not None:
        conds.append(F.col("year_of_event").isin(list(years)))
    return mart.filter(reduce(lambda a, b: a & b, conds)) if conds else mart


CUBE_FILTERS = ["event_year", "event_type", "athlete_country", "athlete_gender"]
CUBE_SETS = [names for n in range(1, len(CUBE_FILTERS) + 1) for names in combinations(CUBE_FILTERS, n)]


def _for_each_filter_set(rows: DataFrame) -> DataFrame:
    """Every row once per set of filters, ``filter_set`` from 1, with the filters outside the set null."""
    others = [c for c in rows.columns if c not in CUBE_FILTERS]
    filtered = [
        F.struct(F.lit(k).alias("filter_set"), *[F.when(F.lit(c in names), F.col(c)).alias(c) for c in CUBE_FILTERS])
        for k, names in enumerate(CUBE_SETS, 1)
    ]
    return rows.select(*others, F.inline(F.array(*filtered)))


def _distinct_keys(dated: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct values of a key column for every combination of filters.

    All combinations of one key are brought together before they are repeated
    for each set of filters, so the repeated rows never leave their task.
    """
    met = dated.select(F.unhex(key).alias("key"), *CUBE_FILTERS).distinct().repartition("key")
    once = _for_each_filter_set(met).distinct()
    return once.groupBy("filter_set", *CUBE_FILTERS).agg(F.count("key").alias(name))


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """The dashboard's figures for every combination of its filters.

    Distinct events and athletes can't be added up, so each set of filters is
    counted on its own. ``filtered_by`` names the filters of a row; the total
    over everything has one row even without results.
    """
    dated = silver.select(F.year("event_date").alias("event_year"), *CUBE_FILTERS[1:], "event_id", "athlete_id")
    results = _for_each_filter_set(dated.groupBy(*CUBE_FILTERS).agg(F.count(F.lit(1)).alias("n")).withColumn("country", F.col("athlete_country")))
    counted = [
        results.groupBy("filter_set", *CUBE_FILTERS).agg(
            F.sum("n").alias("total_results"), F.count_distinct("country").alias("countries")
        ),
        _distinct_keys(dated, "event_id", "unique_events"),
        _distinct_keys(dated, "athlete_id", "athlete_profiles"),
    ]
    figures = ["total_results", "unique_events", "athlete_profiles", "countries"]
    cube = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
        .groupBy("filter_set", *CUBE_FILTERS).agg(*[F.sum(c).alias(c) for c in figures])
        .withColumn("filtered_by", F.element_at(F.array(*[F.lit(",".join(names)) for names in CUBE_SETS]), F.col("filter_set")))
    )
    total = dashboard_kpis(silver).withColumn("filtered_by", F.lit(""))
    return cube.select("filtered_by", *CUBE_FILTERS, *figures).unionByName(total, allowMissingColumns=True)
