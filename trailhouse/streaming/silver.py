"""Bronze to silver, incrementally."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trailhouse.operators.clean import silver_results
from trailhouse.rules import CURRENT_RULES, CleaningRules
from trailhouse.schemas import BRONZE_SCHEMA
from trailhouse.streaming.bronze import MAX_FILE_AGE, append_available

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Most input per micro-batch; a larger single file is a batch of its own.
BATCH_BYTES = 10**12


def bronze_stream(
    spark: SparkSession,
    bronze_paths: list[str] | tuple[str, ...],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New rows of one or more bronze Parquet locations as one stream.

    A location written by a streaming sink is read through its commit log, so
    only committed files are seen. ``max_files_per_trigger=1`` processes files
    strictly in landing order, one micro-batch each.
    """

    def one(path: str) -> DataFrame:
        reader = (
            spark.readStream.schema(BRONZE_SCHEMA)
            .option("maxFileAge", MAX_FILE_AGE)
            .option("latestFirst", "false")
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        return reader.parquet(path)

    return reduce(DataFrame.unionByName, [one(p) for p in bronze_paths])


def update_silver(
    spark: SparkSession,
    bronze_paths: list[str] | tuple[str, ...],
    silver_dir: str,
    checkpoint_dir: str,
    rules: CleaningRules = CURRENT_RULES,
    max_files_per_trigger: int | None = None,
) -> None:
    """Clean the bronze rows that arrived since the last run and append them.

    Deduplication state lives in the checkpoint, so a result seen in any
    earlier run is never appended again. It is kept in RocksDB on the
    executors' disks, since it grows with the number of results. A backlog is
    worked off in micro-batches of ``BATCH_BYTES``.
    """
    stream = bronze_stream(spark, bronze_paths, max_files_per_trigger)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        append_available(silver_results(stream, rules), silver_dir, checkpoint_dir)
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
