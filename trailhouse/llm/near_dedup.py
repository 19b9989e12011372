"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact check.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; linked documents form components and one document
of each component is kept.

1. Every document gets a MinHash signature. Documents with equal shingle sets
   form one class, and only the class's smallest id goes on.
2. Classes that agree on a whole band of hashes share a bucket. Each member is
   first compared with the bucket's smallest id, which joins large groups of
   copies without listing their pairs.
3. Buckets that still hold several components are compared member by member,
   in blocks of bounded size, leaving out pairs already in one component.
4. A comparison reads the signatures batch by batch and stops as soon as the
   posterior probability that the pair reaches the threshold falls below
   ``MISS_PROBABILITY``. Every pair that survives is checked on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.components import connected_components
from trailhouse.llm.tables import stored

SHINGLE_WORDS = 5
#: Similarity, in percent, from which two documents are linked.
SIMILARITY_PERCENT = 75
#: A pair at the threshold shares no band with probability (1 - 0.75**5)**48, about 2e-6.
BANDS, BAND_ROWS = 48, 5
HASHES = 512
#: Signature hashes seen before each pruning decision.
BATCH_ENDS = (64, 128, 256, 512)
MISS_PROBABILITY = 1e-5
BLOCK_MEMBERS = 2000

_SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<int>, sketch binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text with fewer than five words has its whole word sequence
    as one shingle; a text without words (or a null) has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    rolled = np.full(count, width, np.uint64)
    for k in range(width):
        rolled = _mixed(rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count])
    return np.unique(rolled)


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.default_rng(20).integers(0, 2**32, (2, HASHES), dtype=np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a non-empty shingle set."""
    factors, offsets = _permutations()
    values = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    buffer = np.empty((128, HASHES), np.uint32)
    for start in range(0, len(values), 128):
        part = values[start : start + 128, None]
        hashed = np.multiply(part, factors, out=buffer[: len(part)])
        np.add(hashed, offsets, out=hashed)
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.zeros(BANDS, np.uint64)
    for k in range(BAND_ROWS):
        key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k] + np.uint64(1))
    return (key >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            own = shingles(text)
            if len(own):
                least = signature(own)
                bands, sketch = band_keys(least), (least & np.uint32(255)).astype(np.uint8).tobytes()
            else:
                bands, sketch = [], b""
            rows.append((doc_id, len(own), blake2b(own.tobytes(), digest_size=16).digest(), bands, sketch))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


@cache
def least_matches(seen: int) -> int:
    """Fewest equal hashes among ``seen`` that keep a pair in the running.

    With a uniform prior the posterior probability that the match rate is at
    least t, after m matches in n hashes, is P(Binomial(n + 1, t) <= m). The
    sketch keeps one byte a hash, so unequal hashes agree once in 256 times.
    """
    t = SIMILARITY_PERCENT / 100
    t += (1 - t) / 256
    n, total = seen + 1, 0.0
    for m in range(n + 1):
        total += exp(lgamma(n + 1) - lgamma(m + 1) - lgamma(n - m + 1) + m * log(t) + (n - m) * log(1 - t))
        if total >= MISS_PROBABILITY:
            return m
    return n


def plausible(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Indices of the pairs that sizes and signature batches leave in the running."""
    live = np.flatnonzero(100 * np.minimum(n_left, n_right) >= SIMILARITY_PERCENT * np.maximum(n_left, n_right))
    matches, start = np.zeros(len(live), np.int64), 0
    for end in BATCH_ENDS:
        rows_left = left[live, start:end] if len(left) > 1 else left[:, start:end]
        matches = matches + (rows_left == right[live, start:end]).sum(axis=1)
        going = matches >= least_matches(end)
        live, matches, start = live[going], matches[going], end
    return live


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), HASHES)


def _prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            sizes = batch["n_a"].to_numpy(), batch["n_b"].to_numpy()
            keep = plausible(_matrix(batch["sketch_a"]), _matrix(batch["sketch_b"]), *sizes)
            yield batch[["a", "b"]].iloc[keep]


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        last, left = None, np.empty(0, np.uint64)
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, left = a, shingles(text_a)
            right = shingles(text_b)
            common = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(left) + len(right) - common))
        yield batch.loc[np.array(keep, bool), ["a", "b"]]


def _block_pairs(block: pd.DataFrame) -> pd.DataFrame:
    """Plausible pairs of one bucket block whose documents lie in different components.

    A pair that shares several bands is compared in the first of them only.
    """
    block = block.sort_values("doc_id", ignore_index=True)
    ids, component, side = (block[c].to_numpy() for c in ("doc_id", "component", "block"))
    sizes, sketches = block["n_shingles"].to_numpy(), _matrix(block["sketch"])
    bands = np.vstack(block["bands"].to_numpy())
    band, center, one_block = int(block["band"].iloc[0]), block["center"].iloc[0], block["low"].iloc[0] == block["high"].iloc[0]
    found_a, found_b = [], []
    for i in range(len(block) - 1):
        if ids[i] == center:
            continue
        rest = slice(i + 1, None)
        open_pairs = component[rest] != component[i]
        if not one_block:
            open_pairs &= side[rest] != side[i]
        others = np.flatnonzero(open_pairs) + i + 1
        others = others[~(bands[others, :band] == bands[i, :band]).any(axis=1)]
        if len(others):
            others = others[plausible(sketches[i : i + 1], sketches[others], np.full(len(others), sizes[i]), sizes[others])]
            found_a.append(np.full(len(others), ids[i]))
            found_b.append(ids[others])
    joined = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pd.DataFrame({"a": joined(found_a), "b": joined(found_b)})


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(_confirm, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component and keep decision of every document.

    Needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, itself included) and ``kept`` (whether that is the document
    itself). Documents without words, null texts included, have 0 shingles and
    stay alone. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInPandas(_sign, _SIGNED), "signatures")
    with_words = signed.where("n_shingles > 0")
    classes = with_words.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    leaders = classes.select(F.col("class_id").alias("doc_id"))
    entries = with_words.select("doc_id", "bands").join(leaders, "doc_id", "left_semi")
    entries = entries.select("doc_id", F.posexplode("bands").alias("band", "band_key"))
    buckets = entries.groupBy("band", "band_key").agg(F.min("doc_id").alias("center"), F.count("*").alias("members"))
    shared = stored(entries.join(buckets.where("members > 1"), ["band", "band_key"]), "buckets")
    texts = stored(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "bucket-texts")
    sketches = signed.select("doc_id", "n_shingles", "sketch")

    def side(name: str) -> DataFrame:
        return sketches.toDF(name, f"n_{name}", f"sketch_{name}")

    to_center = shared.where("doc_id != center").select(F.col("center").alias("a"), F.col("doc_id").alias("b")).distinct()
    compared = to_center.join(side("a"), "a").join(side("b"), "b").mapInPandas(_prune, "a long, b long")
    links = stored(_confirmed(compared, texts), "links")
    found = connected_components(links)

    placed = shared.where("members > 2").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("band", "band_key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("low != high").select("band", "band_key")
    n_blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    blocks = (
        placed.join(mixed, ["band", "band_key"], "left_semi")
        .withColumn("block", F.pmod(F.hash("doc_id"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .join(signed.select("doc_id", "n_shingles", "bands", "sketch"), "doc_id")
    )
    rest = blocks.groupBy("band", "band_key", "low", "high").applyInPandas(_block_pairs, "a long, b long")
    more = stored(_confirmed(rest, texts), "more-links")
    merged = connected_components(links.unionByName(more)).withColumnRenamed("doc_id", "class_id")

    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .join(merged, "class_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )
