"""Checked ingestion of made-up landed lines, sound and deliberately defective."""

from __future__ import annotations

from trailhouse.schemas import BRONZE_CSV_SCHEMA
from trailhouse.streaming.validated import LINES_SCHEMA, validated_ingest

HEADER = "﻿Year of event,Event dates, Event name,Event distance/length,Event number  of finishers,Athlete performance,Athlete club," \
    "Athlete country,Athlete year of birth,Athlete gender,Athlete age category,Athlete average speed,Athlete ID\r"
SOUND = '2019,09.03.2019,"""Fjord"" Trail, long (NOR)",50km,3,5:00:00 h,,SWE,1980.0,M,M35,10.0,1'
PLAIN = SOUND.replace('"""Fjord"" Trail, long (NOR)"', "Fjord")

DEFECTIVE = {
    "fields": [PLAIN + ",", PLAIN.rsplit(",", 1)[0], PLAIN.replace("Fjord", '"Fjord'), "2019", PLAIN.replace("2019,", "x,", 1) + ",y"],
    "type": [
        PLAIN.replace("2019,", "+2019,", 1), PLAIN.replace(",3,", ",2147483648,"), PLAIN.replace("1980.0", "1980."), PLAIN.replace("1980.0", "1e3"),
        PLAIN[:-1] + "9223372036854775808", PLAIN[:-1] + " 1", PLAIN[:-1] + "٣",
    ],
}
ACCEPTED = [SOUND, SOUND, PLAIN + "\r", PLAIN[:-1] + "-9223372036854775808", PLAIN.replace("1980.0", ""), "," * 12, PLAIN.replace("Fjord", "x" * 50_000)]


def land(spark, path, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1) if line is not None]
    spark.createDataFrame(rows, LINES_SCHEMA).write.mode("append").parquet(path)


def test_sound_records_load_and_defective_ones_are_set_aside(spark, tmp_path):
    lines, warehouse = str(tmp_path / "lines"), str(tmp_path / "warehouse")
    bad = [(reason, line) for reason, some in DEFECTIVE.items() for line in some]
    land(spark, lines, {"good.csv": [HEADER, *ACCEPTED, "", " \t\r", *[line for _, line in bad]]})
    found = validated_ingest(spark, lines, warehouse).collect()
    first = len(ACCEPTED) + 4
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [("good.csv", first + i, *case) for i, case in enumerate(bad)]
    loaded = spark.read.parquet(f"{warehouse}/bronze/results")
    assert loaded.count() == len(ACCEPTED)
    assert loaded.where("athlete_id = 1").select("event_name").distinct().count() == 3
    assert [r.event_name for r in loaded.where("event_name like '%long%'").collect()] == ['"Fjord" Trail, long (NOR)'] * 2
    assert loaded.schema.names == [*BRONZE_CSV_SCHEMA.names, "source_file"]

    # Later files: without a header line, with swapped columns, with one column too many, and a good one.
    swapped = HEADER.replace("Year of event,Event dates", "Event dates,Year of event")
    land(spark, lines, {"none.csv": [None, PLAIN], "swapped.csv": [swapped, PLAIN, "2019"], "wide.csv": [HEADER[:-1] + ",More", PLAIN], "late.csv": [HEADER, PLAIN]})
    for _ in range(2):
        found = validated_ingest(spark, lines, warehouse).where("reason = 'header'").collect()
        assert sorted((r.file_name, r.line_number) for r in found) == [("none.csv", 2), ("swapped.csv", 2), ("swapped.csv", 3), ("wide.csv", 2)]
        assert spark.read.parquet(f"{warehouse}/bronze/results").count() == len(ACCEPTED) + 1
        assert spark.read.parquet(f"{warehouse}/bronze/quarantine").count() == len(bad) + 4
