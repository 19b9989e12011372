"""Deterministic hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailhouse.functions import patterns


def hash_key(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``||``.

    A NULL part is skipped together with its separator; dates render as
    ``yyyy-MM-dd`` and integers plainly, through Spark's string cast.
    """
    return F.sha2(F.concat_ws(patterns.KEY_SEPARATOR, *[p.cast("string") for p in parts]), 256)
