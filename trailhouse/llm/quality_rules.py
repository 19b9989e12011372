"""Quality rules: fixed limits on document statistics, then boosted trees.

A document fails outright when it is very short or mostly repeats itself.
Gradient-boosted trees judge the others. The trees are fitted on a bounded
sample of labelled documents and stored as flat numpy node arrays, so a whole
batch walks down all trees with a few array operations. Chosen features are
monotonic: more of them never raises a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.statistics import FEATURES, document_counts, features
from trailhouse.llm.tables import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Most labelled documents used for fitting; of more, those with the smallest id hashes.
TRAINING_ROWS = 20_000
TREES, DEPTH, RATE, BINS, MIN_LEAF_WEIGHT, LEAF_PENALTY = 60, 3, 0.2, 32, 1.0, 1.0
#: Features of which more never makes a document better.
FALLING = ("symbols", "duplicate_lines", "repeated", "capitals", "exclamations")


@dataclass(frozen=True)
class TreeArrays:
    """Complete binary trees: node k of a level-ordered tree has children 2k + 1 and 2k + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def _best_split(binned, gradient, weight, rows, bounds):
    """Feature, bin and leaf values of the best allowed split of ``rows``, or None."""
    low, high = bounds
    value = lambda g, h: np.clip(-g / (h + LEAF_PENALTY), low, high)
    gain = lambda g, h, v: -(g * v + 0.5 * (h + LEAF_PENALTY) * v * v)
    whole_g, whole_h = gradient[rows].sum(), weight[rows].sum()
    best, found = 1e-9 + gain(whole_g, whole_h, value(whole_g, whole_h)), None
    for k, name in enumerate(FEATURES):
        column = binned[rows, k]
        left_g = np.cumsum(np.bincount(column, gradient[rows], BINS))[:-1]
        left_h = np.cumsum(np.bincount(column, weight[rows], BINS))[:-1]
        right_g, right_h = whole_g - left_g, whole_h - left_h
        left, right = value(left_g, left_h), value(right_g, right_h)
        gains = gain(left_g, left_h, left) + gain(right_g, right_h, right)
        gains[(left_h < MIN_LEAF_WEIGHT) | (right_h < MIN_LEAF_WEIGHT)] = -np.inf
        if name in FALLING:
            gains[right > left] = -np.inf
        at = int(np.argmax(gains))
        if gains[at] > best:
            best, found = gains[at], (k, at, left[at], right[at])
    return found


def fit_trees(x: np.ndarray, labels: np.ndarray) -> TreeArrays:
    """Boost trees on the logistic loss. Without both labels every row gets a positive margin."""
    inner = 2**DEPTH - 1
    feature = np.zeros((TREES, inner), np.int64)
    threshold = np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    if not 0 < labels.sum() < len(labels):
        return TreeArrays(feature, threshold, leaf, 1.0 if labels.all() else -1.0)
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, k], x[:, k]) for k in range(x.shape[1])])
    base = float(np.log(labels.mean() / (1 - labels.mean())))
    margin = np.full(len(x), base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = chance - labels, chance * (1 - chance)
        nodes = [(np.arange(len(x)), (-np.inf, np.inf), 0.0)]
        for node in range(inner):
            rows, bounds, own = nodes[node]
            split = _best_split(binned, gradient, weight, rows, bounds) if len(rows) else None
            if split is None:
                nodes += [(rows, bounds, own), (rows[:0], bounds, own)]
                continue
            k, at, left, right = split
            feature[tree, node], threshold[tree, node] = k, edges[at, k]
            middle = (left + right) / 2
            falling = FEATURES[k] in FALLING
            goes_left = binned[rows, k] <= at
            nodes.append((rows[goes_left], (middle, bounds[1]) if falling else bounds, left))
            nodes.append((rows[~goes_left], (bounds[0], middle) if falling else bounds, right))
        for k, (rows, _, value) in enumerate(nodes[inner:]):
            leaf[tree, k] = RATE * value
            margin[rows] += RATE * value
    return TreeArrays(feature, threshold, leaf, base)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, rule outcome and verdict for every document.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` holds ``doc_id`` and
    ``quality`` of some documents. Returns ``doc_id``, the document counts,
    ``base_failed`` (fewer than 50 words, or more than half of the words in
    repeated three-word windows), ``score`` (probability of good quality) and
    ``kept``. Null and empty texts have no words and fail. Without any labels
    only the fixed limits decide.
    """
    counts = stored(document_counts(docs), "document-counts")
    labelled = counts.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).toPandas()
    trees = fit_trees(features(sample), sample["quality"].to_numpy(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=1 / (1 + np.exp(-trees.margin(features(batch)))))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = counts.mapInPandas(score, ", ".join(f"{c} long" for c in counts.columns) + ", score double")
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= 0.5))
