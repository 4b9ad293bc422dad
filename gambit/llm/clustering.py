"""Clusters of embedding vectors around centroids, in exact integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.simplex import Simplex, bounds
from gambit.session import stage

#: Whole steps for each unit of a component.
SCALE = 256
#: Scaled components must be smaller, so that squared distances and sums are exact in 64 bits.
LARGEST = 1 << 24
#: Centroids that become pivots.
PIVOTS = 12
#: Room for rounding in the bounds, as a share of the largest square involved.
SLACK = 1e-9


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the first, and its squared distance.

    Only centroids that the bounds can't rule out are compared, in integers.
    """
    lower, upper = bounds(apexes, simplex.apexes(centroids))
    # Heights come from differences of squares as large as the distances to the first pivot.
    slack = SLACK * (1 + np.max(upper, initial=0) + np.sum(vectors.astype(float) ** 2, axis=1, initial=0))
    row, centroid = np.nonzero(lower <= (upper.min(axis=1) + slack)[:, None] + slack[:, None])
    squares = np.sum((vectors[row] - centroids[centroid]) ** 2, axis=1)
    best = np.lexsort((centroid, squares, row))
    best = best[np.searchsorted(row, np.arange(len(vectors)))]
    return centroid[best], squares[best]


def cluster_vectors(vectors: DataFrame, dimensions: int, n_clusters: int, rounds: int, seed: str) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) by rounds of assignment and averaging.

    Vectors of another length, or with a null or non-finite component, are left out. Components
    become ``floor(256 * x)``. The first centroids are the vectors with the least SHA-256 of
    ``<seed>:<vec_id>``. A vector belongs to the nearest centroid, the first of equals; each
    centroid then moves to the mean of its vectors, rounded down, and one without vectors stays.

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared), and the final centroids. With
    fewer vectors than clusters each vector is a centroid. Repeated rows and ids count each
    time; vectors without an id are never first centroids. Components of 65536 or more are refused.

    Each vector is stored with its place over a simplex of pivots, from which bounds on its
    distance to every centroid follow. Tasks add up their own vectors, so that a round brings
    no more than a row for each component of each centroid to the driver.
    """
    spark = vectors.sparkSession
    is_sound = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    in_range = F.forall("embedding", lambda x: F.abs(x.cast("double")) * SCALE < LARGEST)
    checked = F.when(in_range, scaled).otherwise(F.raise_error(F.lit("a component is too large to cluster")))
    sound = vectors.where(is_sound).select(F.col("vec_id").cast("long").alias("vec_id"), checked.cast("array<int>").alias("vector"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = sound.where("vec_id IS NOT NULL").orderBy(order, "vector").limit(n_clusters).select("vector").toArrow()
    if not first.num_rows:
        return sound.selectExpr("vec_id", "0 AS cluster", "0L AS distance").limit(0), np.zeros((0, dimensions), np.int64)
    centroids = np.array(first.column("vector").to_pylist(), np.int64)
    simplex = Simplex(centroids[:PIVOTS])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            apexes = pa.FixedSizeListArray.from_arrays(pa.array(simplex.apexes(found).ravel()), len(simplex.pivots))
            yield batch.append_column("apex", apexes.cast(pa.list_(pa.float64())))

    placed = stage(sound.mapInArrow(place, "vec_id long, vector array<int>, apex array<double>"), "vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)
        apexes = batch.column("apex").flatten().to_numpy().reshape(len(found), -1)
        return found, *nearest(found, apexes, centroids, simplex)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                found, cluster, _ = assigned(batch, centroids)
                np.add.at(totals, cluster, found)
                counts += np.bincount(cluster, minlength=len(centroids))
            used = np.flatnonzero(counts)
            components = np.tile(np.arange(dimensions), len(used))
            columns = [np.repeat(used, dimensions), components, totals[used].ravel(), np.repeat(counts[used], dimensions)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "total", "n"])

        sums = placed.mapInArrow(add_up, "cluster long, component long, total long, n long").groupBy("cluster", "component")
        means = sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        centroids = centroids.copy()
        cluster, component, total, n = (means.column(c).to_numpy() for c in ("cluster", "component", "total", "n"))
        centroids[cluster, component] = total // n

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, squares = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(squares)], ["vec_id", "cluster", "distance"])

    return placed.mapInArrow(label, "vec_id long, cluster int, distance long"), centroids
