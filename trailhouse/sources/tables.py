"""Table storage: Parquet folders, one namespace folder per layer.

Paths may be any Hadoop-compatible URI. Nothing here deletes data: every table
is written to a fresh folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")
#: How tables are stored. Keys are hexadecimal text, which zstd halves and the default codec leaves as it is.
#: A file holds more profile keys than a dictionary of the default size; without one, each row repeats its key.
STORAGE = {"compression": "zstd", "parquet.dictionary.page.size": str(16 * 2**20)}


def table_path(root: str, name: str) -> str:
    """Location of a stored table (``<root>/<name>.parquet`` style inputs are accepted)."""
    return f"{root.rstrip('/')}/{name}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Batch scan of a stored table; Catalyst prunes columns and pushes filters.

    Give the ``schema`` for tables a stream may have left without any file yet.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def materialize(df: DataFrame, path: str) -> None:
    """Store ``df`` as a new table at ``path``; an existing table is never replaced."""
    df.write.mode("errorifexists").options(**STORAGE).parquet(path)


def layer_dir(warehouse: str, layer: str) -> str:
    """Namespace folder of one layer inside a warehouse."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return f"{warehouse.rstrip('/')}/{layer}"


def shared_work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and scratch tables of this session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and Spark runs in local mode, a private temporary folder is
    created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, since executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="trailhouse-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder and read from there.

    For results that a job reads several times: a lost executor costs a
    reread, not the work before.
    """
    path = new_run_dir(df.sparkSession, purpose)
    materialize(df, path)
    return read_table(df.sparkSession, path, df.schema)


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI, for local-only helpers."""
    return path[len("file:"):] if path.startswith("file:") else path


def stream_location(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source needs a folder or a glob; a single file becomes a glob
    that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path
