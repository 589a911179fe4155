"""Approximate nearest neighbours by cosine, from balanced posting lists.

A bounded sample of the vectors is cut into halves of equal size until the
pieces are small; their means are the centroids.  Every vector goes to the
posting list of its nearest centroid, and to those of other centroids that are
nearly as near, so a neighbour across a border is still found.  A graph over the
centroids, held in memory, finds the nearest ones and goes on along its links to
all that are not much farther, however many those are.  A query first visits the
nearest few of these lists.  Of the others it then visits those that reach far
enough from their centroid to hold something nearer than what it has found.
Vectors in the visited lists are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import prepare_workers, settle
from vitrina.llm.inner_products import best_of, matrix, usable

#: Most vectors that the centroids are fitted on.
SAMPLE = 20_000

#: Vectors wanted in a list, and the most centroids.
LIST, MOST_LISTS = 1000, 2000

#: A list with more vectors is divided; a query visits all its parts.
LONGEST = 8000

#: A vector joins, and a query visits, lists up to so many times the nearest distance.
JOIN, VISIT = 1.05, 1.35

#: Links of each centroid in the graph, and centroids kept while looking for the nearest.
LINKS, BEAM = 12, 48

#: The search follows the links of centroids up to so many times beyond the ratio.
DETOUR = 1.25

#: Lists that a query visits first.
FIRST = 8

#: Queries compared with a list at once, and most queries that a task gets, about.
QUERIES, SHARE = 512, 1 << 14


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)  # squares of tiny or huge numbers would be lost
    return scaled / np.maximum(1e-300, np.sqrt((scaled ** 2).sum(axis=1, keepdims=True)))


def balanced_centroids(vectors: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """Means of about ``count`` pieces of equal size, each cut in half along two-means directions."""
    draw = np.random.default_rng(seed)
    pieces = [vectors]
    while len(pieces) < count and len(pieces[0]) >= 4:
        halves = []
        for piece in pieces:
            a, b = piece[draw.choice(len(piece), 2, replace=False)]
            for _ in range(5):
                order = np.argsort(piece @ (a - b), kind="stable")
                low, high = np.split(piece[order], [len(piece) // 2])
                a, b = high.mean(axis=0), low.mean(axis=0)
            halves += [low, high]
        pieces = halves
    return unit(np.array([p.mean(axis=0) for p in pieces]))


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few random ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, :LINKS]
        far = np.random.default_rng(9).integers(0, len(centroids), (len(centroids), 4))
        return cls(centroids, np.hstack([near, far]))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each unit vector and their distances, nearest first.

        Starts at centroids spread over the list and moves on to linked ones
        until no vector finds a nearer one.
        """
        width = min(BEAM, len(self.centroids))
        beam = np.tile(np.linspace(0, len(self.centroids) - 1, width).astype(int), (len(vectors), 1))
        rows = np.arange(len(vectors))[:, None]
        before = None
        while True:
            seen = np.sort(np.hstack([beam, self.links[beam[:, :8]].reshape(len(vectors), -1)]), axis=1)
            product = np.einsum("vcd,vd->vc", self.centroids[seen], vectors)
            product[:, 1:][seen[:, 1:] == seen[:, :-1]] = -np.inf
            best = np.argsort(-product, axis=1, kind="stable")[:, :width]
            beam = seen[rows, best]
            if before is not None and (beam == before).all():
                return beam, np.sqrt(np.maximum(0, 2 - 2 * product[rows, best]))
            before = beam

    def within(self, vectors: np.ndarray, ratio: float, least: int) -> pa.Array:
        """Lists up to ``ratio`` times as far as the nearest, and at least the ``least`` nearest, with their distances.

        From the nearest centroids the search follows the links of every centroid
        within the ratio or a little beyond, until they lead to no further one.
        Nearest first.
        """
        count, sizes, lists, distances = len(self.centroids), [0], [], []
        for at in range(0, len(vectors), 64):
            part = unit(vectors[at:at + 64])
            beam, distance = self.nearest(part)
            limit = DETOUR * ratio * distance[:, 0] + 1e-9
            known = np.full((len(part), count), np.inf)
            np.minimum.at(known, (np.arange(len(part))[:, None], beam), distance)
            row, found = np.nonzero(known <= limit[:, None])
            while len(row):
                row, found = np.divmod(np.unique(row[:, None] * count + self.links[found]), count)
                new = np.isinf(known[row, found])
                row, found = row[new], found[new]
                product = np.einsum("pd,pd->p", part[row], self.centroids[found])
                known[row, found] = np.sqrt(np.maximum(0, 2 - 2 * product))
                near = known[row, found] <= limit[row]
                row, found = row[near], found[near]
            for own, far in zip(known, ratio * known.min(axis=1) + 1e-9):
                order = np.argsort(own, kind="stable")
                order = order[:max(np.count_nonzero(own <= far), min(least, np.count_nonzero(np.isfinite(own))))]
                sizes.append(len(order))
                lists.append(order)
                distances.append(own[order])
        flat = [pa.array(np.concatenate([np.zeros(0), *x]), kind, safe=False)
                for x, kind in ((lists, pa.int32()), (distances, pa.float64()))]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(flat, ["list", "distance"]))


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of every row with the query; equal rows get equal numbers."""
    length = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / length


def search_list(vectors: pd.DataFrame, queries: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors of a list, without those below its score to beat."""
    found = []
    rows, ids = matrix(vectors["vector"], width), vectors["vec_id"].to_numpy()
    directions = unit(rows) if len(rows) else rows
    for at in range(0, len(queries) if len(rows) else 0, QUERIES):
        part = queries.iloc[at:at + QUERIES]
        asked = matrix(part["query"], width)
        close = directions @ unit(asked).T
        for q, (query_id, to_beat) in enumerate(zip(part["query_id"], part["to_beat"])):
            close[ids == query_id, q] = -np.inf
            # Rounding differs between ways to multiply: take all that may be among the best, then measure.
            edge = np.partition(close[:, q], -k)[-k] if len(ids) > k else -2.0
            some = np.flatnonzero(close[:, q] >= max(edge, to_beat) - 1e-9)
            score = cosines(rows[some], asked[q])
            best = np.lexsort((ids[some], -score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[some][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest vectors found for every query, itself excluded.

    ``vectors`` has vec_id and vector (array of double); ``is_query`` picks the
    queries by vec_id.  Returns query_id, rank (from 1), vec_id and score (the
    cosine), ties to the smaller vec_id; all other vectors if there are no more
    than ``k``.  Vectors that are NULL, zero, or hold NULL, NaN or infinity take
    no part; shorter vectors count as padded with zeros.  The centroids are
    fitted on at most ``sample`` vectors, chosen by a hash of their ids; every
    vector is indexed.  Other columns are ignored.
    """
    prepare_workers(vectors)
    rows = settle(vectors.filter(usable(F.col("vector")) & F.col("vec_id").isNotNull()
                                 & F.exists("vector", lambda x: x != 0)).select("vec_id", "vector"))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["vector"]
    lists = min(MOST_LISTS, max(1, count // LIST))
    graph = CentroidGraph.build(balanced_centroids(unit(matrix(chosen, width)), lists))

    def near_lists(ratio: float, least: int) -> Column:
        @F.arrow_udf("array<struct<list:int,distance:double>>")
        def lists_of(arrays: pa.Array) -> pa.Array:
            return graph.within(matrix(arrays.to_pandas(), width), ratio, least)

        return lists_of("vector")

    posted = settle(rows.select("vec_id", "vector", F.explode(near_lists(JOIN, 1)).alias("near"))
                    .select("vec_id", "vector", "near.list", "near.distance"))
    sizes = settle(posted.groupBy("list").agg(
        F.ceil(F.count("*") / LONGEST).cast("int").alias("parts"), F.max("distance").alias("radius")))
    queries = settle(rows.filter(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), near_lists(VISIT, FIRST).alias("near")))
    keys = ("list", "part", "share")

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return search_list(vectors, queries, k, width)

    def search(visits: DataFrame) -> DataFrame:
        """Compare the queries of ``visits`` (query_id, query, to_beat, list) with their lists."""
        shares = visits.groupBy("list").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
        visited = F.broadcast(sizes.join(shares, "list"))  # a row for each list
        upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        here = posted.join(visited, "list").select(
            "vec_id", "vector", "list", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), upto("shares").alias("share"))
        sent = visits.join(visited, "list").select(
            "query_id", "query", "to_beat", "list", F.pmod(F.xxhash64("query_id"), "shares").cast("int").alias("share"),
            upto("parts").alias("part"))
        return (here.groupBy(*keys).cogroup(sent.groupBy(*keys))
                .applyInPandas(run, "query_id long, vec_id long, score double"))

    first = settle(best_of(search(queries.select(
        "query_id", "query", F.lit(-2.0).alias("to_beat"), F.explode(F.slice("near.list", 1, FIRST)).alias("list"))), k))
    # A query that has not found enough goes to every list.
    everywhere = F.transform(F.sequence(F.lit(0), F.lit(len(graph.centroids) - 1)),
                             lambda i: F.struct(i.alias("list"), F.lit(0.0).alias("distance")))
    enough = F.coalesce(F.size("best") >= k, F.lit(False))
    others = queries.join(first, "query_id", "left").select(
        "query_id", "query", F.when(enough, F.element_at("best", -1)["score"]).otherwise(-2.0).alias("to_beat"),
        F.explode(F.when(enough, F.slice("near", FIRST + 1, len(graph.centroids))).otherwise(everywhere)).alias("near"))
    # Nothing in a list is nearer than its centroid's distance less its radius.
    reach = F.col("near.distance") - F.col("radius") <= F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("to_beat"))) + 1e-6
    others = others.join(F.broadcast(sizes), F.col("near.list") == sizes["list"]).filter(reach).select(
        "query_id", "query", "to_beat", "near.list")
    found = search(others).union(first.select("query_id", F.explode("best").alias("b")).select("query_id", "b.vec_id", "b.score"))
    return (best_of(found, k).select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", "b.score"))
