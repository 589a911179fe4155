"""Centroid clustering (Lloyd's rounds) of whole-number vectors, with exact distances.

Every vector keeps its distances to a few fixed pivots.  Ptolemy's inequality
says that for four points the product of two opposite distances is at most the
sum of the other two products, so for two pivots p and s

    d(vector, centroid) >= |d(vector, p) d(centroid, s) - d(vector, s) d(centroid, p)| / d(p, s).

The largest such bound over all pivot pairs, rounded down, rules centroids out;
distances to the others are computed in whole numbers.  A round is one pass over
the vectors: every task adds up its vectors by cluster, and only these sums are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import prepare_workers, written

#: Largest component by amount: squared distances of up to 64 components then fit in a long.
LARGEST = 2 ** 27
#: Vectors compared at a time.
BLOCK = 8192


@dataclass
class Clusters:
    """``vectors`` (vec_id, cluster, distance: squared) and the final centroids, by number."""

    vectors: DataFrame
    centroids: list[list[int]]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` to the row or rows ``b``, exact."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class Pivots:
    """Fixed points; every two different ones form a pair."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.pairs = [(p, s, d) for p, s in combinations(range(len(points)), 2)
                      if (d := float(np.sqrt(distances(points[p:p + 1], points[s])[0]))) > 0]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([distances(vectors, p) for p in self.points], axis=1).astype(float))

    def bounds(self, own: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Lower bound of every vector's distance to every centroid from their distances to the pivots.

        2^-46 of the products is far more than all rounding errors of their difference.
        """
        best = np.zeros((len(own), len(centroids)))
        for p, s, apart in self.pairs:
            one, other = np.outer(own[:, p], centroids[:, s]), np.outer(own[:, s], centroids[:, p])
            np.maximum(best, (np.abs(one - other) - (one + other) * 2.0 ** -46) / apart, out=best)
        return best


def assign(vectors: np.ndarray, own: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, the smaller one on ties, and the squared distance."""
    least = pivots.bounds(own, pivots.distances(centroids))
    first = least.argmin(axis=1)
    cluster, nearest = first.copy(), distances(vectors, centroids[first])
    least = least * least * (1 - 2.0 ** -40)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((least[:, number] <= nearest) & (first != number))
        exact = distances(vectors[left], centroid)
        better = (exact < nearest[left]) | ((exact == nearest[left]) & (number < cluster[left]))
        cluster[left[better]], nearest[left[better]] = number, exact[better]
    return cluster, nearest


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has this many components, none of them NULL or beyond LARGEST."""
    inside = F.forall(vector, lambda x: F.coalesce(x.between(-LARGEST, LARGEST), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & inside, F.lit(False))


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> Clusters:
    """Cluster ``vectors`` (vec_id, vector: whole numbers) around ``k`` centroids.

    The centroids start as the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``.  Each round assigns every vector to the nearest centroid
    and moves the centroids to the floored means of their vectors; one without
    vectors stays.  Vectors are then assigned once more.  Vectors that are NULL,
    of another length, or hold a NULL or a component beyond ``LARGEST`` take no
    part.  Rows without a vec_id take part but start no centroid while others can;
    repeated rows count each.  With fewer than ``k`` vectors there are as many
    centroids as vectors; an empty table gives an empty result.  Other columns are
    left out.
    """
    prepare_workers(vectors)
    kept = vectors.select("vec_id", "vector").filter(usable(F.col("vector"), dimensions))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return Clusters(vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, cluster int, distance long"), [])
    centroids = np.array([row["vector"] for row in first], np.int64)
    pivots = Pivots(centroids)

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            own = pivots.distances(matrix(batch.column(1), np.int64))
            ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(own.ravel()))], ["vec_id", "vector", "own"])

    table = written(kept.select("vec_id", F.col("vector").cast("array<int>"))
                    .mapInArrow(with_pivots, f"vec_id {id_type}, vector array<int>, own array<double>"))
    for _ in range(rounds):
        centroids = moved(table, centroids, pivots)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            cluster, nearest = assign(matrix(batch.column(1), np.int64), matrix(batch.column(2), float), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(nearest)],
                                             ["vec_id", "cluster", "distance"])

    result = written(table.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"))
    return Clusters(result, centroids.tolist())


def moved(table: DataFrame, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """The centroids after one round."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in blocks(batches):
            values = matrix(batch.column(0), np.int64)
            cluster, _ = assign(values, matrix(batch.column(1), float), centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += values[cluster == number].sum(axis=0)
        some = np.flatnonzero(counts)
        ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * sums.shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int32)), pa.array(counts[some]), pa.ListArray.from_arrays(ends, pa.array(sums[some].ravel()))],
            ["cluster", "vectors", "sums"])

    parts = table.select("vector", "own").mapInArrow(added, "cluster int, vectors long, sums array<long>")
    totals = (parts.select("cluster", "vectors", F.posexplode("sums").alias("component", "value"))
              .groupBy("cluster", "component")
              .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.sum("vectors").alias("vectors")))
    centroids = centroids.copy()
    for row in totals.collect():  # one row per centroid and component
        centroids[row["cluster"], row["component"]] = int(row["total"]) // row["vectors"]
    return centroids
