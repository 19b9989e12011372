"""Parsing of the event start date from the archive's date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailhouse.functions import patterns

DATE_FORMAT = "dd.MM.yyyy"


def _strict_date(text: Column) -> Column:
    """A real calendar date from exactly ``dd.MM.yyyy``, else NULL."""
    return F.when(text.rlike(patterns.PLAIN_DATE), F.try_to_date(text, DATE_FORMAT))


def start_date(dates: Column) -> Column:
    """Start date by the project's rule.

    Every range end (an optional point, a dash and digits) is deleted and the
    rest must be a plain date. Same-month ranges such as ``09.-10.03.2019``
    survive; cross-month and cross-year ranges and single-digit days do not.
    """
    return _strict_date(F.regexp_replace(dates, patterns.RANGE_END, ""))


def full_start_date(dates: Column) -> Column:
    """Start date of a plain date or of any of the three range forms."""
    rebuilt = None
    for pattern, replacement in patterns.FULL_DATE_FORMS:
        branch = F.regexp_replace(dates, pattern, replacement)
        rebuilt = (
            F.when(dates.rlike(pattern), branch)
            if rebuilt is None
            else rebuilt.when(dates.rlike(pattern), branch)
        )
    return _strict_date(rebuilt)


def full_end_date(dates: Column) -> Column:
    """Last day of a plain date or range; all forms end with it as ``dd.MM.yyyy``. NULL for other texts."""
    known = F.lit(False)
    for pattern, _ in patterns.FULL_DATE_FORMS:
        known = known | dates.rlike(pattern)
    return F.when(known, _strict_date(F.right(dates, F.lit(len(DATE_FORMAT)))))


def legacy_start_date(dates: Column) -> Column:
    """Archived rule: delete a dash and everything up to the next point."""
    return _strict_date(F.regexp_replace(dates, patterns.LEGACY_RANGE_END, ""))


def event_date(dates: Column, date_ranges: str = "start") -> Column:
    """Start date under the chosen range handling (``start`` or ``full``)."""
    if date_ranges == "start":
        return start_date(dates)
    if date_ranges == "full":
        return full_start_date(dates)
    raise ValueError(f"unknown date_ranges setting: {date_ranges!r}")
