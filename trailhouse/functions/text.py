"""Normalisation of free-text result fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailhouse.functions import patterns


def upper_country(country: Column) -> Column:
    """Country code in upper case; surrounding spaces are kept."""
    return F.upper(country)


def clean_event_name(name: Column, trim: bool = True) -> Column:
    """Event name without any double quote, then trimmed of spaces (U+0020)."""
    unquoted = F.regexp_replace(name, '"', "")
    return F.trim(unquoted) if trim else unquoted


def bounded_birth_year(year: Column, lo: int, hi: int) -> Column:
    """Birth year truncated toward zero to an int; NULL outside [lo, hi]."""
    whole = year.try_cast("int")
    return F.when(whole.between(lo, hi), whole)


def normalize_age_category(category: Column) -> Column:
    """A leading upper-case ``W`` (women) becomes ``F``; ``w`` stays."""
    return F.regexp_replace(category, "^W", "F")


def event_country(name: Column) -> Column:
    """Trimmed text in the final brackets of the name; '' without them."""
    return F.trim(F.regexp_extract(name, patterns.SUFFIX, 1))


def snake_case(name: str) -> str:
    """Column name stripped and lower-cased, ``/`` and whitespace runs as ``_``."""
    return re.sub(r"\s+", "_", name.strip().casefold().replace("/", "_"))
