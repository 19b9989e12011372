"""Corrected results: reference SQL, and newly landed files in an unhelpful order."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from compare import mismatch
from rows import bronze_rows

from trailhouse import people_sql
from trailhouse.plans.corrections import apply_corrections, latest_performances, reported_performances


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_performances_match_reference_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    paths = [str(data_root / folder / f"{name}.parquet") for name in ("race_results", "landing_files")]
    con.sql(f"CREATE VIEW race_results AS SELECT * FROM '{paths[0]}'")
    con.sql(f"CREATE VIEW landing_files AS SELECT * FROM '{paths[1]}'")
    results, listing = map(spark.read.parquet, paths)
    expected = con.sql(people_sql.LATEST_PERFORMANCES).fetchall()
    assert expected and mismatch(latest_performances(reported_performances(results), listing).collect(), expected) is None


def test_a_late_older_file_corrects_nothing(spark, tmp_path):
    history, landing, warehouse = (str(tmp_path / name) for name in ("history", "landing", "warehouse"))
    listing = spark.createDataFrame(
        [("old.csv", dt.datetime(2020, 1, 1)), ("new.csv", dt.datetime(2021, 1, 1)), ("tie.csv", dt.datetime(2021, 1, 1))],
        "file_name string, modified_at timestamp",
    )
    start = lambda person, time, file, **more: {"athlete_id": person, "athlete_performance": time, "source_file": file, **more}
    spark.createDataFrame([], "value string").write.text(landing)

    def land(*rows):
        bronze_rows(spark, *rows).coalesce(1).write.mode("append").parquet(history)
        found = apply_corrections(spark, landing, warehouse, listing, (history,)).collect()
        return {(r.athlete_number, r.event_name is None): (r.athlete_performance, r.source_file, r.versions) for r in found}

    first = land(start(1, "5:00:00 h", "new.csv"), start(2, "5:00:00 h", "unlisted.csv", event_name=None), start(None, "4:00:00 h", "new.csv"))
    assert first == {(1, False): ("5:00:00 h", "new.csv", 1), (2, True): ("5:00:00 h", "unlisted.csv", 1)}
    second = land(
        start(1, "6:00:00 h", "old.csv"),
        start(1, "broken", "tie.csv"),
        start(2, "7:00:00 h", "old.csv", event_name=None),
        # Equal times in two spellings, from the file with the greater name.
        start(3, "5:00:00 h", "tie.csv"), start(3, "4:60:00 h", "tie.csv"), start(3, "4:00:00 h", "new.csv"),
    )
    assert second == {(1, False): ("5:00:00 h", "new.csv", 2), (2, True): ("7:00:00 h", "old.csv", 2), (3, False): ("4:60:00 h", "tie.csv", 3)}
    again = apply_corrections(spark, landing, warehouse, listing, (history,))
    assert again.count() == 3 and spark.read.parquet(f"{warehouse}/silver/performances").count() == 7
