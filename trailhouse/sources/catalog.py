"""The warehouse's named tables: one schema per layer, every table with a comment.

SQL users read them as ``gold.fct_results`` and so on. Publishing a table again
replaces it: Spark drops the files that it wrote for the table before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailhouse.sources.tables import STORAGE, shared_work_dir

SCHEMAS = {
    "bronze": "Results as they landed, unchanged",
    "silver": "Valid results, cleaned, with keys, each once",
    "gold": "Star schema and serving tables, rebuilt from silver",
}
TABLES = {
    "bronze.race_results": "One row per landed record of a race result, with the file it came from",
    "silver.silver_results": "One row per valid result, with event, profile and result keys",
    "silver.results_without_keys": "One row per valid result, as silver_results stores it for reports",
    "gold.dim_event": "One row per event edition with its attributes and summed finishers",
    "gold.dim_athlete": "Distinct demographic profiles of athletes; not single people",
    "gold.dim_person": "One row per person number with settled country, birth year and gender",
    "gold.fct_results": "One row per silver result with its keys, performance and speed",
    "gold.mart_distance_events": "Results of distance races with event and athlete attributes",
    "gold.mart_time_events": "Results of timed races with event and athlete attributes",
}
#: Table property that says which state of which input a table was built from.
BUILT_FROM = "trailhouse.built_from"


def create_schemas(spark: SparkSession, root: str | None = None) -> None:
    """Create the schemas that the catalog lacks, with folders under ``root``.

    A catalog that ends with its session finds none of its tables again, so
    each new schema gets a folder of its own.
    """
    for name, comment in SCHEMAS.items():
        folder = f"{(root or shared_work_dir(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT '{comment}' LOCATION '{folder}'")


def publish(rows: DataFrame, table: str, built_from: str = "") -> DataFrame:
    """Replace a named table by ``rows`` and return it. The rows must not read the table itself."""
    spark = rows.sparkSession
    create_schemas(spark)
    rows.write.mode("overwrite").format("parquet").options(**STORAGE).saveAsTable(table)
    spark.sql(f"COMMENT ON TABLE {table} IS '{TABLES[table]}'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUILT_FROM}' = '{built_from}')")
    return spark.table(table)


def _drop(spark: SparkSession, table: str) -> None:
    """Take a name from whatever has it, a table or a view."""
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP {'VIEW' if spark.catalog.getTable(table).tableType == 'VIEW' else 'TABLE'} {table}")


def publish_view(spark: SparkSession, table: str, query: str, built_from: str = "") -> DataFrame:
    """Name a query like a table. It is run by whoever reads it, for the columns that they use, and stores nothing."""
    create_schemas(spark)
    _drop(spark, table)
    spark.sql(f"CREATE VIEW {table} COMMENT '{TABLES[table]}' TBLPROPERTIES ('{BUILT_FROM}' = '{built_from}') AS {query}")
    return spark.table(table)


def publish_folder(spark: SparkSession, table: str, path: str, schema: T.StructType) -> DataFrame:
    """Name the table that a stream keeps at ``path``. Its files stay where they are, also when it is named anew."""
    create_schemas(spark)
    _drop(spark, table)
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema, description=TABLES[table])
    return spark.table(table)


def is_built_from(spark: SparkSession, table: str, state: str) -> bool:
    """Whether a table exists and was built from this state of its input."""
    if not spark.catalog.tableExists(table):
        return False
    return any(r["key"] == BUILT_FROM and r["value"] == state for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def input_state(spark: SparkSession, path: str) -> str:
    """Short text that changes when files at ``path`` are added, removed or written anew.

    Spark lists the files, as for any read, and sends back one row.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files")).first()
    return f"{path} {state.n} {state.files}".replace("'", "_")


def stored_state(table: DataFrame) -> str:
    """Short text that changes when a stored table gets, loses or replaces files that hold rows. Reads no column."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = table.select(file.alias("file")).distinct().agg(F.count("*").alias("n"), F.bit_xor("file").alias("files")).first()
    return f"files {state.n} {state.files}"


def row_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``table`` and ``row_count`` of named tables."""
    counted = [spark.table(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, counted)


def catalog_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Every column of the named tables with its position and type, and the rows of its table."""
    columns = [
        (table, *table.split("."), position, field.name, field.dataType.simpleString())
        for table in tables
        for position, field in enumerate(spark.table(table).schema.fields, 1)
    ]
    described = spark.createDataFrame(
        columns, "table string, schema_name string, table_name string, position int, column_name string, data_type string"
    )
    return described.join(row_counts(spark, tables), "table").drop("table")
