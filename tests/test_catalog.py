"""Named tables: replaced when published again, rebuilt when their input changes."""

from __future__ import annotations

from rows import bronze_rows

from trailhouse import jobs
from trailhouse.schemas import KEY_COLUMNS, SILVER_COLUMNS


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_full_date_results_are_stored_without_keys(spark, tmp_path):
    bronze_rows(spark, {"event_dates": "31.08.-01.09.2019"}).write.parquet(str(tmp_path / "race_results.parquet"))
    found = jobs.silver_results_full_dates(spark, str(tmp_path))
    stored = spark.read.parquet(*found.inputFiles())
    assert found.count() == 1 and found.columns == SILVER_COLUMNS and not set(KEY_COLUMNS) & set(stored.columns)


#: Two made-up results whose profiles have the same key, since it skips what is missing.
SAME_KEY = (
    {"athlete_gender": "M", "athlete_age_category": None},
    {"athlete_gender": None, "athlete_age_category": "M", "athlete_performance": "6:00:00 h"},
)
