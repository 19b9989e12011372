"""Parsing of performance and race-length text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailhouse.functions import patterns


def _number(text: Column, pattern: str, group: int = 1) -> Column:
    # One regex evaluation: an unmatched text extracts '' and becomes NULL.
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast("double")


def performance_seconds(performance: Column) -> Column:
    """``H:MM:SS h`` as 3600*H + 60*MM + SS; fields are not range-checked."""
    # A matching text holds exactly three digit runs: hours, minutes, seconds.
    fields = F.regexp_extract_all(performance, F.lit(r"\d+"), 0)
    hours = fields[0].try_cast("double")
    minutes = fields[1].try_cast("double")
    seconds = fields[2].try_cast("double")
    return F.when(performance.rlike(patterns.CLOCK), hours * 3600 + minutes * 60 + seconds)


def performance_km(performance: Column) -> Column:
    """Kilometres run in a time race, from ``123.456 km``."""
    return _number(performance, patterns.KM)


def event_hours(length: Column) -> Column:
    """Duration of a time race in hours, from ``24h``."""
    return _number(length, patterns.HOURS)


def event_distance_km(length: Column) -> Column:
    """Race distance in km: ``50km`` as is, ``100mi`` times 1.60934, unrounded."""
    return F.coalesce(
        _number(length, patterns.KM), _number(length, patterns.MILES) * F.lit(patterns.KM_PER_MILE)
    )


def event_type(length: Column) -> Column:
    """``distance`` for km or mile lengths, ``time`` for hour lengths."""
    return F.when(length.rlike(patterns.DISTANCE), F.lit("distance")).when(
        length.rlike(patterns.HOURS), F.lit("time")
    )


def average_speed(
    perf_km: Column, hours: Column, seconds: Column, distance_km: Column
) -> Column:
    """km/h, rounded half-up to 3 places.

    A time race divides the distance run by its hours; a distance race divides
    its distance by the time taken. Anything else has no speed.
    """
    speed = F.when(hours > 0, perf_km / hours).when(
        seconds > 0, distance_km / (seconds / 3600)
    )
    return F.round(speed, 3)
