"""Every batch job against its DuckDB reference statement, on two inputs.

``sf0.01`` is a regular sample; ``odd`` holds NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import duckdb
import pytest
from compare import mismatch

from trailhouse import jobs
from trailhouse.duckdb_sql import oracle_queries

JOB_OVERRIDES = {"gold_refresh": jobs.gold_refresh_job}
TABLES = ("race_results", "landed_lines", "landing_files")


def _job(name):
    return JOB_OVERRIDES.get(name) or getattr(jobs, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = str(data_root / request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    expected = con.sql(oracle_queries()[name]).fetchall()
    actual = _job(name)(spark, folder).collect()
    problem = mismatch(actual, expected)
    assert problem is None, problem


ORDERED = [
    "yearly_participation",
    "top_countries",
    "top_events",
    "speed_histogram",
    "common_distances",
    "speed_by_distance",
    "monthly_event_counts",
    "gender_share_distance",
    "length_frequencies",
    "age_category_frequencies",
    "nonstandard_dates",
    "mixed_type_event_rows",
    "silver_drop_reasons",
    "table_shape",
    "event_participation_trend",
    "speed_by_age_and_type",
]


@pytest.mark.parametrize("name", ORDERED)
def test_reports_come_in_stated_order(spark, sf_small, name):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf_small}/{t}.parquet'")
    expected = con.sql(oracle_queries()[name]).fetchall()
    actual = _job(name)(spark, sf_small).collect()
    assert mismatch(actual, expected, ordered=True) is None
