"""Landed lines checked before they enter bronze: sound records load, defective ones are set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailhouse.schemas import BRONZE_COLUMNS, BRONZE_CSV_SCHEMA
from trailhouse.sources.csv import BYTE_ORDER_MARK, CSV_OPTIONS, csv_fields
from trailhouse.sources.tables import layer_dir, read_table, stored, stream_location
from trailhouse.streaming.bronze import MAX_FILE_AGE, append_available

LINES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.IntegerType()), T.StructField("line", T.StringType())]
)
DEFECT_SCHEMA = T.StructType([*LINES_SCHEMA.fields[:2], T.StructField("reason", T.StringType()), LINES_SCHEMA["line"]])

WIDTH = len(BRONZE_CSV_SCHEMA)
BLANK = r"^[\x00-\x20]*\z"
# A whole quoted field, quotes inside doubled.
QUOTED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|\z)'
NUMBER_TEXT = {"int": r"^-?[0-9]+\z", "bigint": r"^-?[0-9]+\z", "double": r"^-?[0-9]+(\.[0-9]+)?\z"}


def record_text() -> Column:
    """The line without its final carriage return."""
    return F.regexp_replace("line", "\r\\z", "")


def sound_headers(lines: DataFrame) -> DataFrame:
    """Files whose first line names the columns of bronze in order, one row each."""
    fields = csv_fields(F.regexp_replace(record_text(), "^" + BYTE_ORDER_MARK, ""), WIDTH + 1)
    named = F.transform(fields, lambda f: F.regexp_replace(F.replace(F.lower(F.trim(f)), F.lit("/"), F.lit("_")), r"\s+", "_"))
    expected = F.array(*[F.lit(name) for name in BRONZE_CSV_SCHEMA.names], F.lit(None).cast("string"))
    # Joined as text, since NULL never equals NULL in an array comparison.
    same = F.to_json(named) == F.to_json(expected)
    return lines.where("line_number = 1").where(same).select("file_name", F.lit(True).alias("sound_header")).distinct()


def _defect() -> Column:
    """The first reason against a record, NULL for a sound one."""
    unquoted = F.regexp_replace(record_text(), QUOTED, "$1")
    broken = unquoted.rlike('(^|,)"') | (F.size(F.split(unquoted, ",", -1)) != WIDTH)
    misfit = F.lit(False)
    for i, field in enumerate(BRONZE_CSV_SCHEMA.fields):
        kind = field.dataType.simpleString()
        if kind in NUMBER_TEXT:
            value = F.col("fields")[i]
            fits = value.rlike(NUMBER_TEXT[kind]) & value.try_cast(kind).isNotNull()
            misfit = misfit | F.coalesce((value != "") & ~fits, F.lit(False))
    return F.when(F.col("sound_header").isNull(), "header").when(broken, "fields").when(misfit, "type")


def checked_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every record line with its ``reason``; blank lines and headers are no records. For a batch or a stream."""
    records = lines.where((F.col("line_number") > 1) & ~F.col("line").rlike(BLANK))
    return records.join(headers, "file_name", "left").withColumn("fields", csv_fields(record_text(), WIDTH)).withColumn("reason", _defect())


def bronze_records(checked: DataFrame) -> DataFrame:
    """Bronze rows of the sound records."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k in ("sep", "quote", "escape", "mode")}
    record = F.from_csv(record_text(), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_CSV_SCHEMA), options)
    parsed = checked.where("reason is null").select(record.alias("record"), F.col("file_name").alias("source_file"))
    return parsed.select("record.*", "source_file").select(*BRONZE_COLUMNS)


def validated_ingest(spark: SparkSession, lines_path: str, warehouse_dir: str) -> DataFrame:
    """Check the lines landed since the last run, load the sound records and return all defective ones.

    ``lines_path`` is a Parquet table of ``file_name``, ``line_number`` (1 is
    the header) and ``line``; all lines of a file land together. New lines are
    first appended to ``bronze/lines``. That table is complete when the checks
    start, so no record is judged before its header is known. Two streams then
    append sound records to ``bronze/results`` and the others, with the reason,
    to ``bronze/quarantine``. Running again with nothing new appends nothing.
    """
    root = warehouse_dir.rstrip("/")
    lines, results, quarantine = (f"{layer_dir(root, 'bronze')}/{name}" for name in ("lines", "results", "quarantine"))
    landed = spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    append_available(landed.parquet(stream_location(spark, lines_path)), lines, f"{root}/_checkpoints/lines")
    headers = stored(sound_headers(read_table(spark, lines, LINES_SCHEMA)), "sound-headers")
    new = lambda: checked_records(landed.parquet(lines), headers)
    append_available(bronze_records(new()), results, f"{root}/_checkpoints/validated")
    append_available(new().where("reason is not null").select(*DEFECT_SCHEMA.names), quarantine, f"{root}/_checkpoints/quarantine")
    return read_table(spark, quarantine, DEFECT_SCHEMA)
