"""Text shapes the cleaning rules accept, as Java regular expressions.

Every pattern is anchored with ``\\z`` (end of input) rather than ``$`` so a
trailing line break never counts as a match. ``\\d`` and ``\\s`` are ASCII
classes in Java, which is what the rules intend.
"""

# Performance of a distance race: hours (any digits), minutes, seconds, then "h".
CLOCK = r"^(\d+):(\d{2}):(\d{2})\s*h\z"
# Performance of a time race: a number of kilometres.
KM = r"^(\d+\.?\d*)\s*km\z"
# Race length in miles; no space allowed before "mi".
MILES = r"^(\d+\.?\d*)mi\z"
# Race length of a time race in whole hours.
HOURS = r"^(\d+)h\z"
# Race length of a distance race, kilometres or miles.
DISTANCE = r"^\d+\.?\d*\s*(km|mi)\z"
# End of a date range, removed before parsing the start date.
RANGE_END = r"\.?-[0-9]+"
# Country code in brackets at the end of an event name.
SUFFIX = r"\(([^)]+)\)\s*\z"
# Performance of several days, such as "3d 02:03:00 h".
MULTI_DAY = r"^\d+d\s+"
# Race length counted in days, such as "6d" or "3D".
DAY_UNIT = r"\d[dD]\z"
# Archived day rule: a stand-alone word "d" in any case.
LEGACY_DAY_UNIT = r"(?i)\bd\b"
# A plain number: digits, an optional point, optional digits.
NUMERIC = r"^\d+\.?\d*\z"
# A plain start date dd.MM.yyyy.
PLAIN_DATE = r"^\d{2}\.\d{2}\.\d{4}\z"
# A date range crossing a month boundary: dd.MM.-dd.MM.yyyy.
CROSS_MONTH = r"^\d{2}\.\d{2}\.-\d{2}\.\d{2}\.\d{4}\z"
# Archived range rule: a dash and everything up to the next point.
LEGACY_RANGE_END = r"\.?-[^.]*"

# Date range forms whose start date the opt-in full parser recovers, each
# with the replacement that rebuilds the start as dd.MM.yyyy.
FULL_DATE_FORMS = (
    (r"^(\d{2})\.(\d{2})\.(\d{4})\z", "$1.$2.$3"),
    (r"^(\d{2})\.-\d{2}\.(\d{2})\.(\d{4})\z", "$1.$2.$3"),
    (r"^(\d{2})\.(\d{2})\.-\d{2}\.\d{2}\.(\d{4})\z", "$1.$2.$3"),
    (r"^(\d{2})\.(\d{2})\.(\d{4})-\d{2}\.\d{2}\.\d{4}\z", "$1.$2.$3"),
)

# Kilometres per statute mile, applied unrounded.
KM_PER_MILE = 1.60934
# Country code the archive uses for an unknown country.
UNKNOWN_COUNTRY = "XXX"
# Separator between the parts of a hash key.
KEY_SEPARATOR = "||"
