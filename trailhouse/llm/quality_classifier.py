"""Document quality scores from a kernel model that is fitted by distributed sums.

Random Fourier features approximate a Gaussian kernel over document
statistics. Each partition adds up its share of the ridge regression's normal
equations, the shares are summed on the executors, and one small system is
solved. Isotonic regression on labelled documents that the ridge has not seen
turns the raw output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.statistics import COUNTS, FEATURES, document_counts, features
from trailhouse.llm.tables import stored

FOURIER_FEATURES = 256
#: Standard deviation of the Gaussian kernel, in standard deviations of a feature.
KERNEL_WIDTH = 2.5
RIDGE = 1e-3
#: Raw outputs are counted in bins this wide for calibration.
BIN = 0.002


@dataclass(frozen=True)
class KernelMap:
    """Standardises the statistics and maps them to random Fourier features."""

    mean: np.ndarray
    deviation: np.ndarray

    def __call__(self, counts: pd.DataFrame) -> np.ndarray:
        draw = np.random.default_rng(7)
        directions = draw.normal(0, 1 / KERNEL_WIDTH, (len(FEATURES), FOURIER_FEATURES))
        phases = draw.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        scaled = np.clip((features(counts) - self.mean) / self.deviation, -6, 6)
        waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.column_stack([waves, np.ones(len(counts))])


@dataclass(frozen=True)
class QualityModel:
    kernel: KernelMap
    weights: np.ndarray
    outputs: np.ndarray
    probabilities: np.ndarray

    def score(self, counts: pd.DataFrame) -> np.ndarray:
        """Probability of label 1 for each row of document counts."""
        return np.interp(self.kernel(counts) @ self.weights, self.outputs, self.probabilities)


def _moments(labelled: DataFrame) -> KernelMap:
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = features(batch)
            yield pd.DataFrame({"k": range(len(FEATURES)), "n": len(x), "s": x.sum(axis=0), "q": (x * x).sum(axis=0)})

    rows = labelled.mapInPandas(sums, "k int, n long, s double, q double").groupBy("k").agg(F.sum("n"), F.sum("s"), F.sum("q"))
    total = np.array(sorted(map(tuple, rows.collect())), float).reshape(-1, 4)
    if not len(total) or not total[0, 1]:
        return KernelMap(np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
    mean = total[:, 2] / total[:, 1]
    spread = np.sqrt(np.maximum(total[:, 3] / total[:, 1] - mean**2, 0))
    return KernelMap(mean, np.where(spread > 1e-9, spread, 1))


def _ridge(labelled: DataFrame, kernel: KernelMap) -> np.ndarray:
    """Solve the normal equations summed over all labelled rows.

    Each partition yields one partial sum, row by row of the system; the rows
    are then summed on the executors, so the driver gets one system however
    many partitions there are.
    """
    size = FOURIER_FEATURES + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = kernel(batch)
            total += z.T @ np.column_stack([z, batch["quality"].to_numpy(float)])
        if total[-1, -2]:
            yield pd.DataFrame({"row": range(size), "sums": list(total)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch["row"], batch["sums"]):
                total[row] = total[row] + sums if row in total else sums
        if total:
            yield pd.DataFrame({"row": list(total), "sums": list(total.values())})

    schema = "row int, sums array<double>"
    rows = labelled.mapInPandas(partial, schema).repartition("row").mapInPandas(add, schema).collect()
    if not rows:
        return np.zeros(size)
    system = np.array([r.sums for r in sorted(rows)])
    left, right = system[:, :-1], system[:, -1]
    penalty = np.full(size, RIDGE * max(left[-1, -1], 1))
    penalty[-1] = 1e-9
    return np.linalg.solve(left + np.diag(penalty), right)


def isotonic(outputs: np.ndarray, rows: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the share of positives never falls; returns block centres and shares."""
    blocks: list[list[float]] = []
    for x, n, p in zip(outputs, rows, positives):
        blocks.append([x * n, n, p])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            top = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], top)]
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 1], pooled[:, 2] / pooled[:, 1]


def _calibrate(labelled: DataFrame, kernel: KernelMap, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(kernel(batch) @ weights, -1, 2)
            yield pd.DataFrame({"bin": np.rint(raw / BIN).astype(int), "quality": batch["quality"].to_numpy(int)})

    counted = labelled.mapInPandas(bins, "bin int, quality int").groupBy("bin").agg(F.count("*"), F.sum("quality")).collect()
    total = np.array(sorted(map(tuple, counted)), float).reshape(-1, 3)
    if not 0 < total[:, 2].sum() < total[:, 1].sum():
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return isotonic(total[:, 0] * BIN, total[:, 1], total[:, 2])


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on rows with ``doc_id``, the document counts and ``quality`` (0 or 1).

    Two thirds of the rows, by a hash of the id, fit the ridge; the others
    calibrate it. Without labelled rows every score is 0.
    """
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    kernel = _moments(labelled)
    weights = _ridge(labelled.where(~calibrates), kernel)
    return QualityModel(kernel, weights, *_calibrate(labelled.where(calibrates), kernel, weights))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document of ``docs`` with a model learned from ``labels``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``; rows with a null label teach nothing. Returns ``doc_id``,
    ``score`` (probability that the label is 1) and ``predicted``. Null and
    empty texts are scored as texts without words.
    """
    counts = stored(document_counts(docs), "document-counts")
    labelled = counts.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    model = fit(stored(labelled, "labelled-counts"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.score(batch)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype("int32")})

    return counts.select("doc_id", *COUNTS).mapInPandas(score, "doc_id long, score double, predicted int")
