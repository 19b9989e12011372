"""Incremental ingestion over small made-up landing folders."""

from __future__ import annotations

import os
from rows import bronze_rows

from trailhouse.operators import clean
from trailhouse.sources.tables import read_table
from trailhouse.streaming.silver import update_silver

HEADER = (
    "Year of event,Event dates,Event name,Event distance/length,Event number of finishers,"
    "Athlete performance,Athlete club,Athlete country,Athlete year of birth,Athlete gender,"
    "Athlete age category,Athlete average speed,Athlete ID"
)
# Made-up records in the archive's CSV layout.
GOOD = '2019,09.03.2019,Fjord Trail (NOR),50km,3,5:00:00 h,"Club ""A"", North",SWE,1980,M,M35,10.0,7'
SHORT = "2019,09.03.2019,Fjord Trail (NOR),50km"
BAD_INT = "20x9,09.03.2019,Fjord Trail (NOR),50km,3,5:10:00 h,,SWE,1980,M,M35,9.6,8,extra,fields"


def land(folder, name, lines, mtime, bom=False, crlf=False):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(("﻿" if bom else "") + end.join(lines) + end)
    os.utime(path, (mtime, mtime))


def test_silver_stream_dedupes_across_restarts(spark, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    silver, cp = str(tmp_path / "silver"), str(tmp_path / "cp")
    bronze_rows(spark, {}).write.mode("append").parquet(bronze_dir)
    update_silver(spark, [bronze_dir], silver, cp)
    later = bronze_rows(spark, {"source_file": "later.csv"}, {"event_dates": "01.01.1798", "year_of_event": 1798})
    later.write.mode("append").parquet(bronze_dir)
    update_silver(spark, [bronze_dir], silver, cp)
    update_silver(spark, [bronze_dir], silver, cp)
    rows = read_table(spark, silver).collect()
    assert len(rows) == 2
    assert sorted(r.source_file for r in rows) == ["file_a.csv", "file_a.csv"]
    batch = clean.silver_results(read_table(spark, bronze_dir)).select("result_id").collect()
    assert {r.result_id for r in rows} == {r.result_id for r in batch}
