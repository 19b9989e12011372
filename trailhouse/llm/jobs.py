"""Corpus jobs over a folder of input tables.

Each takes a ``SparkSession`` and a folder holding ``documents``, ``labels``,
``pages`` and ``benchmark`` as ``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os
from functools import cache
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.llm.centroids import cluster_report, cluster_vectors
from trailhouse.llm.decontaminate import benchmark_leaks
from trailhouse.llm.hilbert_shards import assign_shards, number_code, text_code
from trailhouse.llm.infill import fill_in_middle, restored_text
from trailhouse.llm.near_dedup import near_duplicates
from trailhouse.llm.page_text import extract_main_text
from trailhouse.llm.pieces import encode_documents
from trailhouse.llm.quality_classifier import quality_scores
from trailhouse.llm.quality_rules import quality_verdicts
from trailhouse.llm.secret_scan import secret_digests
from trailhouse.llm.surrogates import replace_personal_data
from trailhouse.llm.url_filter import Rule, judge_urls
from trailhouse.sources.tables import read_input

SHARDS = 24
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


@cache
def _own_key() -> str:
    return token_hex(32)


def surrogate_key() -> str:
    """The secret behind the surrogates.

    Set SURROGATE_KEY to get the same surrogates in every run. Without it, each
    session draws a secret of its own, so nobody can test guesses against the output.
    """
    return os.environ.get("SURROGATE_KEY") or _own_key()


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: str) -> Column:
    """The third of the documents whose labels never train a model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates(read_input(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    labels = read_input(spark, data_dir, "labels").where(~held_out("doc_id"))
    scores = quality_scores(read_input(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document along a curve through language, source and size."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_input(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    dimensions = {"lang": text_code("lang"), "source": text_code("source"), "size": number_code(rows, "size")}
    sharded = assign_shards(rows, "doc_id", dimensions, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_index"
    )


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark questions, with the questions."""
    return benchmark_leaks(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary ids of every document, and whether they decode to its text."""
    return encode_documents(read_input(spark, data_dir, "documents"), piece_model())


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict for the address of every page."""
    return judge_urls(read_input(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    verdicts = quality_verdicts(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of possible secrets in every document."""
    return secret_digests(read_input(spark, data_dir, "documents"))


def document_infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at two lines for fill-in-the-middle training, with digests of the example and of the text read back."""
    examples = fill_in_middle(read_input(spark, data_dir, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding after five rounds with 40 centroids."""
    return cluster_report(*cluster_vectors(read_input(spark, data_dir, "embeddings")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length."""
    return extract_main_text(read_input(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
