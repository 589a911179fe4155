"""Exact top-k search by integer inner product, from the longest vectors down.

The vectors are divided into bands by descending length, and these into blocks.
The band of the longest ones gives every query a first set of scores, and so a
score to beat.  The search then goes down the bands, twice as many at a time, and
each step raises the scores to beat.  A band whose longest vector cannot reach a
query's score by the Cauchy-Schwarz bound is never sent the query.  Within a block the vectors are rotated by the singular
vectors of the whole table, which gathers most of a product in the first
coordinates: their partial sum plus the product of the remaining lengths bounds
the score, and only vectors whose bound reaches the score to beat are multiplied
in full.  The bounds only skip work; the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import prepare_workers, settle

#: Vectors in a block.
BLOCK = 4096

#: Most bands of length; in a larger table, every band has more blocks.
BANDS = 256

#: Queries multiplied with a block at once.
QUERIES = 512

#: Queries that one task gets; beyond, they are dealt into shares.
SHARE = 1 << 15

#: Coordinates in a partial sum.
LEADING = 16


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end count as 0."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer products; float arithmetic is exact below 2 ** 53, Python's integers beyond."""
    largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * vectors.shape[1]
    if largest < 2 ** 53:
        return (vectors @ queries.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in vectors]
    return np.array([[sum(int(x) * y for x, y in zip(q, v)) for q in queries] for v in whole], object)


def second_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Sum over all vectors of the products of their components: ``width`` squared numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column(0).to_pandas(), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width)), pa.array(total.ravel())], ["cell", "x"])

    cells = vectors.select("vector").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x"))
    out = np.zeros(width * width)
    found = cells.toPandas()
    out[found["cell"]] = found["x"]
    return out.reshape(width, width)


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int, rotation: np.ndarray) -> pd.DataFrame:
    """Each query's ``k`` best vectors of a block that can still reach its score to beat."""
    width = len(rotation)
    block, ids = matrix(vectors["vector"], width), vectors["vec_id"].to_numpy()
    turned = block @ rotation
    left = np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))
    found = []
    for at in range(0, len(queries), QUERIES):
        part = queries.iloc[at:at + QUERIES]
        asked = matrix(part["query"], width)
        spun = asked @ rotation
        rest = np.sqrt((spun[:, LEADING:] ** 2).sum(axis=1))
        bound = turned[:, :LEADING] @ spun[:, :LEADING].T + np.outer(left, rest)
        slack = 1e-9 * np.outer(np.sqrt((turned ** 2).sum(axis=1)), np.sqrt((spun ** 2).sum(axis=1))) + 1e-6
        able = bound + slack >= part["to_beat"].to_numpy(float)
        some = np.flatnonzero(able.any(axis=1))
        product = scores(block[some], asked)
        for q, (query_id, to_beat) in enumerate(zip(part["query_id"], part["to_beat"])):
            ok = able[some, q] & (ids[some] != query_id) & (product[:, q] >= to_beat)
            own, score = ids[some][ok], product[ok, q]
            best = np.lexsort((own, -score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": own[best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def best_of(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best rows, repeats aside, as query_id and the array ``best`` of (order, vec_id, score)."""
    ranked = F.struct((-F.col("score")).alias("order"), "vec_id", "score")
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(ranked)), 1, k).alias("best"))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself excluded.

    ``vectors`` has vec_id and vector (array of whole numbers, as double);
    ``is_query`` picks the queries by vec_id.  Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller vec_id; fewer rows when there are
    fewer vectors.  Vectors that are NULL or hold NULL, NaN or infinity take no
    part; shorter vectors count as padded with zeros.  Other columns are ignored.
    """
    prepare_workers(vectors)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable_rows = settle(vectors.filter(usable(F.col("vector")) & F.col("vec_id").isNotNull())
                         .select("vec_id", "vector", length.alias("length")))
    count, width = usable_rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return usable_rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score")
    rotation = np.linalg.eigh(second_moments(usable_rows, width))[1][:, ::-1]

    blocks = min(BANDS, -(-count // BLOCK))
    edges = blocks > 1 and usable_rows.approxQuantile("length", [i / blocks for i in range(1, blocks)], 0.1 / blocks)
    # Blocks are numbered from the shortest vectors; equal lengths are spread over parts of a block.
    place = F.lit(0)
    for edge in sorted(set(edges or [])):
        place = place + (F.col("length") > edge).cast("int")
    placed = usable_rows.withColumn("band", place)
    sizes = placed.groupBy("band").agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()
    parts = {r.band: -(-r.n // (2 * BLOCK)) for r in sizes}
    many = F.create_map(*[F.lit(x) for item in parts.items() for x in item])
    placed = settle(placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), many[F.col("band")]).cast("int")))
    queries = placed.filter(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("length").alias("query_length"))
    shares = max(1, -(-queries.count() // SHARE))
    keys = ("band", "part", "share")

    def search(bands: list, asked: DataFrame) -> DataFrame:
        """Compare the queries with all parts of the bands that can hold a better score."""
        def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            return search_block(vectors, queries, k, rotation)

        lists = F.array(*[F.struct(F.lit(r.band).alias("band"), F.lit(parts[r.band]).alias("parts"),
                                   F.lit(r.longest).alias("longest")) for r in bands])
        reach = F.col("to_visit.longest") * F.col("query_length") * (1 + 1e-9) >= F.col("to_beat")
        sent = (asked.withColumn("to_visit", F.explode(lists)).filter(reach)
                .select("query_id", "query", "to_beat", "to_visit.band", F.pmod(F.xxhash64("query_id"), F.lit(shares)).alias("share"),
                        F.explode(F.sequence(F.lit(0), F.col("to_visit.parts") - 1)).alias("part")))
        here = placed.filter(F.col("band").isin([r.band for r in bands])).select(
            "vec_id", "vector", "band", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"))
        return (here.groupBy(*keys).cogroup(sent.groupBy(*keys))
                .applyInPandas(run, "query_id long, vec_id long, score long"))

    sizes.sort(key=lambda r: -r.longest)
    lowest = -(2 ** 63)
    asked, best, step = queries.withColumn("to_beat", F.lit(lowest)), None, 1
    while sizes:
        found = search(sizes[:step], asked)
        if best is not None:
            found = found.union(best.select("query_id", F.explode("best").alias("b")).select("query_id", "b.vec_id", "b.score"))
        best = settle(best_of(found, k))
        sizes, step = sizes[step:], 2 * step
        beaten = F.when(F.size("best") >= k, F.element_at("best", -1)["score"]).otherwise(lowest)
        asked = queries.join(best.select("query_id", beaten.alias("to_beat")), "query_id", "left").withColumn(
            "to_beat", F.coalesce("to_beat", F.lit(lowest)))
    return (best.select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", "b.score"))
