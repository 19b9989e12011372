"""Star schema: event and athlete-profile dimensions, results fact, serving marts.

Dimensions are grouped aggregates (partial aggregation absorbs hot keys);
marts are left joins of the fact to both dimensions. Spark broadcasts a
dimension whose size in bytes is below its threshold; otherwise adaptive
execution splits a hot event key of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.operators.clean import event_key
from trailhouse.schemas import (
    ATHLETE_ATTRIBUTES,
    DIM_ATHLETE_COLUMNS,
    DIM_EVENT_COLUMNS,
    EVENT_ATTRIBUTES,
    FACT_COLUMNS,
    MART_COLUMNS,
)


def _event_attributes(df: DataFrame) -> list:
    # The smallest tuple of attributes in column order, NULL first: a
    # deterministic choice of one row per event.
    first = F.min(F.struct(*[F.col(c) for c in EVENT_ATTRIBUTES])).alias("_attrs")
    return [first]


def _expand_attributes(df: DataFrame) -> DataFrame:
    return df.select(
        "event_id",
        *[F.col(f"_attrs.{c}").alias(c) for c in EVENT_ATTRIBUTES],
        F.col("event_number_of_finishers").cast("long").alias("event_number_of_finishers"),
    )


def dim_event(silver: DataFrame) -> DataFrame:
    """One row per event_id; finishers summed over every result row of the event.

    Sums per distinct attribute tuple first, so that the smallest tuple is
    then taken from a few rows per event instead of every result. The key
    follows from the tuple's name and date and is longer than both, so it is
    made once the sums are.
    """
    per_tuple = silver.groupBy(*EVENT_ATTRIBUTES).agg(
        F.sum("event_number_of_finishers").alias("event_number_of_finishers")
    )
    grouped = per_tuple.withColumn("event_id", event_key()).groupBy("event_id").agg(
        *_event_attributes(per_tuple),
        F.sum("event_number_of_finishers").alias("event_number_of_finishers"),
    )
    return _expand_attributes(grouped).select(*DIM_EVENT_COLUMNS)


def dim_event_per_class(silver: DataFrame) -> DataFrame:
    """As :func:`dim_event`, counting each race class's finishers once.

    Two aggregation levels: distinct (event, class label, finishers) first,
    then per event. Both are partial aggregates, so a hot event stays spread.
    """
    per_class = silver.groupBy("event_id", "event_distance_length", "event_number_of_finishers").agg(
        *_event_attributes(silver)
    )
    grouped = per_class.groupBy("event_id").agg(
        F.min("_attrs").alias("_attrs"),
        F.sum("event_number_of_finishers").alias("event_number_of_finishers"),
    )
    return _expand_attributes(grouped).select(*DIM_EVENT_COLUMNS)


def dim_athlete(silver: DataFrame) -> DataFrame:
    """Distinct demographic profiles; an id may repeat when its key skipped NULLs."""
    return silver.select(*DIM_ATHLETE_COLUMNS).distinct()


def fct_results(silver: DataFrame) -> DataFrame:
    """One row per dated silver result with its keys, type, performance and speed."""
    return silver.filter(F.col("event_date").isNotNull()).select(*FACT_COLUMNS)


def results_mart(
    fact: DataFrame,
    events: DataFrame,
    athletes: DataFrame,
    event_type: str,
) -> DataFrame:
    """Fact rows of one event type with their event and athlete attributes.

    Filters on the fact's own type, before the joins, so results of mixed-type
    events are never routed by the dimension's type. There are far fewer
    profiles than editions, so profiles come first, and their key does not
    travel to the editions. Keys travel in binary form, half as long.
    """
    binary = lambda key: F.unhex(key).alias(key)
    typed = fact.filter(F.col("event_type") == event_type).select(
        binary("result_id"), binary("event_id"), binary("athlete_id"), "athlete_performance", "athlete_average_speed"
    )
    ev = events.select(binary("event_id"), *[c for c in EVENT_ATTRIBUTES if c != "event_type"])
    ath = athletes.select(binary("athlete_id"), *ATHLETE_ATTRIBUTES)
    joined = typed.join(ath, "athlete_id", "left").drop("athlete_id").join(ev, "event_id", "left")
    return joined.withColumn("result_id", F.lower(F.hex("result_id"))).select(*MART_COLUMNS)


def mart_distance_events(fact: DataFrame, events: DataFrame, athletes: DataFrame) -> DataFrame:
    return results_mart(fact, events, athletes, "distance")


def mart_time_events(fact: DataFrame, events: DataFrame, athletes: DataFrame) -> DataFrame:
    return results_mart(fact, events, athletes, "time")
