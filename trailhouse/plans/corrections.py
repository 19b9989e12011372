"""Corrected results: when a newer file gives somebody another performance in a race, the newest counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailhouse.operators.people import RACE, valid_results
from trailhouse.sources.tables import layer_dir, read_table
from trailhouse.streaming.bronze import append_available, ingest_landed_files
from trailhouse.streaming.silver import bronze_stream

START = ["athlete_number", *RACE]
PERFORMANCE_SCHEMA = T.StructType(
    [
        T.StructField("athlete_number", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_distance_length", T.StringType()),
        T.StructField("athlete_performance", T.StringType()),
        T.StructField("athlete_average_speed", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def reported_performances(bronze: DataFrame) -> DataFrame:
    """Valid results of known people as each file reports them; for a batch or a stream."""
    return valid_results(bronze).where("athlete_number is not null").select(*PERFORMANCE_SCHEMA.names)


def latest_performances(reported: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per start with the performance that the last-landed file gives, and how many were given.

    ``listing`` has ``file_name`` and ``modified_at``; a file that it lacks
    counts as oldest. Files of one moment are ordered by name, and within a
    file the higher speed counts, then the smaller text. The order in which
    files were taken in plays no part. All versions of a start are rows of one
    race, so bringing races together once serves every later step.
    """
    landed = listing.groupBy(F.col("file_name").alias("source_file")).agg(F.max("modified_at").alias("modified_at"))
    # NULL is the smallest value inside a struct, so unlisted files come last.
    latest = F.max(F.struct("modified_at", "source_file", "athlete_average_speed")).alias("latest")
    versions = reported.repartition(*RACE).distinct().join(landed, "source_file", "left").groupBy(*START, "athlete_performance").agg(latest)
    equally_late = versions.groupBy(*START, "latest").agg(F.min("athlete_performance").alias("athlete_performance"), F.count("*").alias("versions"))
    chosen = equally_late.groupBy(*START).agg(
        F.max(F.struct("latest", "athlete_performance")).alias("chosen"), F.sum("versions").alias("versions")
    )
    return chosen.select(
        *START, "chosen.athlete_performance", "chosen.latest.athlete_average_speed", "chosen.latest.source_file", "versions"
    )


def apply_corrections(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    listing: DataFrame,
    history: tuple[str, ...] = (),
    name_column: str | None = None,
) -> DataFrame:
    """Take in newly landed files and return every start with its latest performance.

    Only new files are cleaned: two streams append them to the warehouse's
    bronze table and to ``silver/performances``, which keeps each version, so a
    file that arrives late but is older never replaces a newer one. Other
    arguments as in :func:`trailhouse.plans.medallion.update_results`.
    """
    root = warehouse_dir.rstrip("/")
    bronze, reported = f"{layer_dir(root, 'bronze')}/results", f"{layer_dir(root, 'silver')}/performances"
    ingest_landed_files(spark, landing_dir, bronze, f"{root}/_checkpoints/bronze", history=history, name_column=name_column)
    append_available(reported_performances(bronze_stream(spark, [bronze])), reported, f"{root}/_checkpoints/performances")
    return latest_performances(read_table(spark, reported, PERFORMANCE_SCHEMA), listing)
