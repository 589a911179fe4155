"""Mix sources to target weights by capped water-filling.

Every source has a weight and may be repeated a limited number of times
(epochs).  The word budget is shared by weight; a source whose share exceeds
its cap is clamped there and the excess goes to the others, again by weight,
until no share is above its cap.  A source then contributes whole repetitions
of all its documents and one fractional repetition: its documents in a seeded
order, up to the words still missing.

Everything runs as DataFrame expressions.  A source that holds most of the rows
is never gathered in one task: its documents are spread over hash buckets, and
only the bucket totals are put in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import settle, without, word_count

#: Hash buckets a source's documents are spread over.
BUCKETS = 1024

RESULT = ("size", "source_size", "target", "taken")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point and NULL last, the weights of ``cycle`` in turn.

    ``sources`` has one row per source, so the ordering handles the list of
    sources, not their documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, F.pmod(place, F.lit(len(cycle)))))


def water_level(sources: DataFrame, budget: float) -> float:
    """Words per unit of weight at which ``min(cap, level * weight)`` adds up to ``budget``.

    ``sources`` has columns weight and cap.  Each turn clamps the sources whose
    share is above their cap and shares the rest among the others; it ends when
    no further source is clamped.  Infinite when the caps do not hold the budget.
    """
    level, clamped = 0.0, -1
    while True:
        full = (F.col("weight") > 0) & (F.col("cap") <= F.lit(level) * F.col("weight"))
        row = sources.agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("free"),
        ).first()
        if row.clamped == clamped:
            return level
        clamped = row.clamped
        if row.free <= 0:
            return math.inf
        level = max(0.0, budget - row.held) / row.free


def mix(docs: DataFrame, cycle: tuple[float, ...] = (1.0,), share: float = 1.0,
        max_epochs: int = 3, seed: int = 7, size: Column | None = None) -> DataFrame:
    """Decide how many words of every document the mix takes.

    ``docs`` needs doc_id and source; ``size`` is a document's length, by
    default the words of its text.  ``share`` times all words are handed out.

    Returns the columns of ``docs`` with size, source_size, target (of the
    document's source, in words) and taken (words taken, repetitions counted,
    at most ``max_epochs`` times the size).  Columns of those names are
    replaced.  NULL is a source like any other.  Documents without words take
    0.  The same input, seed and settings give the same mix; repeated rows are
    separate documents.  At most one document of a source is taken in part.
    """
    size = word_count(F.col("text")) if size is None else size
    kept = without(docs, RESULT)
    rows = docs.select(F.struct(*kept).alias("row"), F.col("source").alias("source"),
                       F.col("doc_id").alias("id"), size.cast("long").alias("size"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
    rows = rows.withColumn("bucket", F.shiftrightunsigned("draw", 64 - int(math.log2(BUCKETS))))

    totals = settle(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sources = totals.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    sources = settle(cyclic_weights(sources, cycle)
                     .withColumn("cap", F.col("source_size").cast("double") * max_epochs))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, share * words)
    target = F.when(F.col("weight") > 0, F.least("cap", F.lit(level) * F.col("weight"))).otherwise(0.0)
    sources = sources.withColumn("target", target)

    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    same_source = totals["source"].eqNullSafe(sources["source"])
    plan = settle(
        totals.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
        .join(sources, same_source)
        .select(totals["source"].alias("of"), F.col("bucket").alias("in_bucket"),
                "bucket_start", "source_size", "target"))

    order = Window.partitionBy("source", "bucket").orderBy("draw", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    missing = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    start = F.col("bucket_start") + F.coalesce(F.sum("size").over(order), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("missing") - F.col("start")))
    return (
        rows.join(plan, rows["source"].eqNullSafe(plan["of"]) & (rows["bucket"] == plan["in_bucket"]))
        .withColumn("start", start)
        .withColumn("whole", whole)
        .withColumn("missing", missing)
        .select(*[F.col("row")[c].alias(c) for c in kept], "size", "source_size", "target",
                (F.col("whole") * F.col("size") + part).cast("long").alias("taken"))
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Write a mix out: every document as often as it is taken.

    The one document per source that is taken in part appears once more if at
    least half of it is taken, so that texts stay whole.
    """
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    copies = F.when(times > 0, F.sequence(F.lit(1), times))
    return mixed.withColumn("repetition", F.explode(copies)).drop("repetition", *RESULT)
