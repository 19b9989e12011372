"""Thresholds and switches of the silver cleaning rules.

The current rule set and the archived, looser one differ only in settings, so
both run through the same code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from trailhouse.functions import patterns


@dataclass(frozen=True)
class CleaningRules:
    """Settings of one silver rule set."""

    upper_country: bool = True
    trim_event_name: bool = True
    normalize_category: bool = True
    min_birth_year: int = 1900
    max_birth_year: int = 2010
    day_pattern: str = patterns.DAY_UNIT
    min_speed: float = 0.5
    max_speed: float = 20.0
    drop_unknown_country: bool = True
    unknown_country: str = patterns.UNKNOWN_COUNTRY
    drop_gender_mismatch: bool = True
    deduplicate: bool = True
    # "start" keeps only dates whose range end is a plain day; "full" also
    # recovers the start of cross-month and cross-year ranges.
    date_ranges: str = "start"


CURRENT_RULES = CleaningRules()

LEGACY_RULES = CleaningRules(
    upper_country=False,
    trim_event_name=False,
    normalize_category=False,
    day_pattern=patterns.LEGACY_DAY_UNIT,
    max_speed=25.0,
    drop_unknown_country=False,
    drop_gender_mismatch=False,
    deduplicate=False,
)

FULL_DATE_RULES = replace(CURRENT_RULES, date_ranges="full")
