"""What has landed, compared with what should have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.functions.text import clean_event_name
from trailhouse.operators.people import distinct_records


def event_class_finishers(bronze: DataFrame) -> DataFrame:
    """The archive's finisher count of each edition and race class against the records present."""
    records = distinct_records(bronze).withColumn("event_name", clean_event_name(F.col("event_name")))
    counted = records.groupBy("event_name", "event_dates", "event_distance_length").agg(
        F.max("event_number_of_finishers").alias("reported_finishers"), F.count("*").alias("results_present")
    )
    return counted.withColumn("missing_results", F.col("reported_finishers").cast("long") - F.col("results_present"))


def utc_year(moment: str, data_type: str) -> Column:
    """Calendar year in UTC, whatever the session's time zone."""
    if data_type == "timestamp_ntz":
        return F.year(moment)
    days = F.floor(F.unix_seconds(moment) / 86400).cast("int")
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), days))


def late_landed_results(bronze: DataFrame, listing: DataFrame, years: int = 5) -> DataFrame:
    """Per landed file, its results and those more than ``years`` older than the file.

    Results are counted per file and year before they meet the listing, so
    only those counts are shuffled.
    """
    files = listing.select("file_name", utc_year("modified_at", dict(listing.dtypes)["modified_at"]).alias("landing_year"))
    counted = bronze.groupBy(F.col("source_file").alias("file_name"), "year_of_event").agg(F.count("*").alias("n"))
    late = F.coalesce(F.col("year_of_event") < F.col("landing_year") - years, F.lit(False))
    return (
        files.join(counted, "file_name", "full_outer")
        .groupBy("file_name", "landing_year")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_results"),
            F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late"),
        )
        .select("file_name", "landing_year", "total_results", F.when(F.col("landing_year").isNotNull(), F.col("late")).alias("late_results"))
    )
