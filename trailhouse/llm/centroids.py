"""Cluster vectors around centroids with a vector-approximation file.

Each vector is stored beside an approximation of a few bits per dimension, the
cell in which each component lies. Per round, lookup tables hold the least and
the greatest squared distance from every cell to every centroid. Adding them up
gives an interval for each centroid. Where one interval lies below all others
the cluster is known; only where intervals overlap is the full vector compared,
and only with the centroids still in question.

Components are whole numbers, so distances and means are exact and the result
does not depend on how Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.llm.tables import stored

#: Components are kept as floor(SCALE * x).
SCALE = 256
#: Greatest size of a scaled component; squared distances then fit 64 bits.
LARGEST = 2**27
#: Vectors compared at a time, which bounds the memory of a task.
BLOCK_ROWS = 4096


class CellGrid:
    """Even cells between the least and the greatest value of each dimension."""

    def __init__(self, low: np.ndarray, high: np.ndarray, bits: int) -> None:
        self.low, self.width, self.cells = low, high - low + 1, 2**bits
        steps = np.arange(self.cells + 1)[:, None]
        #: First value of each cell, one row per cell; the last row is the end of the last cell.
        self.edges = low + -(-steps * self.width // self.cells)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) * self.cells // self.width).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance of each dimension's cells from each centroid."""
        first = self.edges[:-1, :, None] - centroids.T[None]
        last = np.maximum(self.edges[1:, :, None] - 1 - centroids.T[None], first)
        near = np.where((first <= 0) & (last >= 0), 0, np.minimum(first**2, last**2))
        return near.transpose(1, 0, 2), np.maximum(first**2, last**2).transpose(1, 0, 2)


def nearest(vectors: np.ndarray, cells: np.ndarray, grid: CellGrid, centroids: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each vector; of equally near ones the smallest."""
    near, far = grid.tables(centroids)
    least, most = np.zeros((2, len(cells), len(centroids)), np.int64)
    for d in range(cells.shape[1]):
        least += near[d][cells[:, d]]
        most += far[d][cells[:, d]]
    open_ = least <= most.min(axis=1, keepdims=True)
    found = open_.argmax(axis=1)
    row, choice = np.nonzero(open_ & (open_.sum(axis=1) > 1)[:, None])
    distance = np.full(open_.shape, np.iinfo(np.int64).max)
    for start in range(0, len(row), 16 * BLOCK_ROWS):
        r, c = row[start : start + 16 * BLOCK_ROWS], choice[start : start + 16 * BLOCK_ROWS]
        distance[r, c] = ((vectors[r] - centroids[c]) ** 2).sum(axis=1)
    overlapping = np.unique(row)
    found[overlapping] = distance[overlapping].argmin(axis=1)
    return found


def _matrix(column: pa.Array, kind: type, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), dims)


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Stored rows in blocks, with their vectors and cells as matrices."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, _matrix(part["vector"], np.int32, dims).astype(np.int64), _matrix(part["cells"], np.uint8, dims)


def _approximated(embeddings: DataFrame, dims: int, bits: int) -> tuple[DataFrame, CellGrid] | None:
    """The usable vectors with their cells, stored, and the grid; None if there are none."""
    value = F.col("embedding")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(x.cast("double") * SCALE)
    scaled = F.transform(value, lambda x: F.greatest(F.least(whole(x), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    kept = embeddings.where((F.size(value) == dims) & usable).select(F.col("vec_id").cast("long"), scaled.alias("vector"))
    ranges = kept.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.min("x"), F.max("x")).orderBy("d").collect()
    if not ranges:
        return None
    grid = CellGrid(np.array([r[1] for r in ranges], np.int64), np.array([r[2] for r in ranges], np.int64), bits)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().astype(np.int32).reshape(batch.num_rows, dims)
            packed = [[row.tobytes() for row in m] for m in (vectors, grid.place(vectors.astype(np.int64)))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], *(pa.array(p, pa.binary()) for p in packed)], ["vec_id", "vector", "cells"])

    return stored(kept.mapInArrow(approximate, "vec_id long, vector binary, cells binary"), "vector-cells"), grid


def _means(vectors: DataFrame, grid: CellGrid, centroids: np.ndarray) -> np.ndarray:
    """Rounded-down means of the vectors nearest to each centroid; a centroid without any stays.

    Every task sends one sum per centroid and dimension, and Spark adds them up.
    """
    count, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dims + 1), np.int64)
        for _, full, cells in _blocks(batches, dims):
            own = nearest(full, cells, grid, centroids)
            order = np.argsort(own, kind="stable")
            found, starts = np.unique(own[order], return_index=True)
            sums[found] += np.add.reduceat(np.column_stack([full, np.ones(len(full), np.int64)])[order], starts)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(sums.ravel()[place], pa.int64())], ["place", "part"])

    parts = vectors.mapInArrow(add, "place long, part long")
    totals = {r.place: int(r.total) for r in parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()}
    means = centroids.copy()
    for k in range(count):
        if members := totals.get(k * (dims + 1) + dims):
            means[k] = [totals.get(k * (dims + 1) + d, 0) // members for d in range(dims)]
    return means


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2, bits: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of every vector after some rounds of k-means, and the centroids.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are
    ignored. Returns a stored table of ``vec_id``, ``cluster`` and ``distance``
    (squared, in units of 1/256) and the centroids as a matrix. Vectors of
    another length than ``dims``, or with null or non-finite components, have
    no row; components beyond 2**27 / 256 count as that. Centroids start as the vectors whose
    id, hashed with ``seed``, comes first. With fewer vectors there are fewer
    clusters, and an empty table gives an empty result. Repeated rows count each.
    """
    spark, schema = embeddings.sparkSession, "vec_id long, cluster int, distance long"
    prepared = _approximated(embeddings, dims, bits)
    if prepared is None:
        return spark.createDataFrame([], schema), np.empty((0, dims), np.int64)
    vectors, grid = prepared
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64)
    for _ in range(rounds):
        centroids = _means(vectors, grid, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, full, cells in _blocks(batches, dims):
            own = nearest(full, cells, grid, centroids)
            distance = ((full - centroids[own]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([rows["vec_id"], pa.array(own, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    return stored(vectors.mapInArrow(assign, schema), "clusters"), centroids


def cluster_report(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add to every vector its cluster's and the whole inertia and a digest of its centroid.

    An inertia beyond 64 bits is null.
    """
    digests = [(k, sha256(",".join(map(str, row.tolist())).encode()).hexdigest()) for k, row in enumerate(centroids)]
    named = assigned.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    # The window and the broadcast hold one row per cluster, however many vectors there are.
    clusters = sums.join(named, "cluster").withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
