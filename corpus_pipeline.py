"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of ``docs``; the last returns token ids. ``run`` writes
every stage's result under the shared checkpoint folder and reads it back, so
a lost executor never costs more than the current stage.

A stage that drops documents stores the ids of those it drops, the smaller
part, and reads the texts once more without them. Texts that are null or empty
have no words and are dropped by the quality rules; an empty table gives an
empty result at every stage. Ids are unique; documents with a null id pass the
filters, since no decision can name them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.llm.decontaminate import benchmark_leaks
from trailhouse.llm.jobs import piece_model, surrogate_key
from trailhouse.llm.near_dedup import near_duplicates
from trailhouse.llm.pieces import encode_documents
from trailhouse.llm.quality_rules import quality_verdicts
from trailhouse.llm.surrogates import replace_personal_data
from trailhouse.llm.tables import stored
from trailhouse.sources.tables import read_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    dropped = quality_verdicts(docs, read_input(spark, data_dir, "labels")).where(~F.col("kept")).select("doc_id")
    return docs.join(stored(dropped, "low-quality"), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(stored(dropped, "duplicates"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    leaks = benchmark_leaks(docs, read_input(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    replaced = replace_personal_data(docs, surrogate_key()).drop("n_replaced")
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
