"""Report statistics over listing tables.

Every statistic is one hash aggregate with Spark's partial (map-side) and
final phases, optionally grouped by ``by`` keys so a single pass serves all
platforms.  Results are a handful of rows per group; nothing is collected to
the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.functions.numeric import exact_sum, floor_div, round_half_even

# Price ranges of the avito report: upper bounds (exclusive) and labels.
AVITO_EDGES = (1_000_000, 5_000_000, 10_000_000, 20_000_000, 50_000_000)
AVITO_LABELS = ("до 1 млн", "1-5 млн", "5-10 млн", "10-20 млн", "20-50 млн", "более 50 млн")

# Price ranges of the dns report, labels with ordinary spaces.
DNS_EDGES = (10_000, 50_000, 100_000, 500_000)
DNS_LABELS = ("до 10 000 ₽", "10 000 - 50 000 ₽", "50 000 - 100 000 ₽",
              "100 000 - 500 000 ₽", "более 500 000 ₽")

# Metric names of the catalogue KPI sheet, in sheet order.
KPI_METRICS = ("Всего товаров", "Средняя цена", "Мин. цена", "Макс. цена",
               "Средний рейтинг", "Товаров со скидкой", "Товаров в наличии")


def price_summary(df: DataFrame, price: str = "price", by: Iterable[str] = ()) -> DataFrame:
    """Count, floored mean, min and max of positive prices; no row for a group without any."""
    positive = df.where(F.col(price) > 0)
    agg = positive.groupBy(*by).agg(
        F.count(price).alias("positive_count"),
        exact_sum(F.col(price)).alias("_sum"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return agg.select(*by, "positive_count",
                      floor_div(F.col("_sum"), F.col("positive_count")).alias("mean_price"),
                      "min_price", "max_price")


def price_histogram(df: DataFrame, edges: Sequence[int], labels: Sequence[str],
                    price: str = "price", by: Iterable[str] = ()) -> DataFrame:
    """Count positive prices in half-open ranges ``[edge_i, edge_i+1)``; empty ranges omitted.

    ``labels`` has one more entry than ``edges``: the first range is below
    ``edges[0]``, the last from ``edges[-1]`` up.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    p = F.col(price)
    order = None
    for i, edge in enumerate(edges):
        order = F.when(p < edge, F.lit(i + 1)) if order is None else order.when(p < edge, F.lit(i + 1))
    order = order.otherwise(F.lit(len(edges) + 1))
    label_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i + 1), F.lit(lab))])
    counts = (df.where(p > 0)
              .groupBy(*by, order.alias("bucket_order"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (counts.select(*by, F.col("bucket_order").cast("int").alias("bucket_order"),
                          label_map[F.col("bucket_order")].alias("price_range"), "count")
            .orderBy(*by, "bucket_order"))


def rating_summary(df: DataFrame, rating: str = "rating", by: Iterable[str] = ()) -> DataFrame:
    """Count, mean, min and max over ratings that are present (not NULL, not 0.0)."""
    rated = df.where(F.col(rating).isNotNull() & (F.col(rating) != 0.0))
    return rated.groupBy(*by).agg(
        F.count(rating).alias("rated_count"),
        F.avg(rating).alias("mean_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
    )


def discount_share(df: DataFrame, discounted: Column, floor_percent: bool = False) -> DataFrame:
    """Rows, rows meeting ``discounted`` and their percent; no row for an empty input.

    The percent is rounded half to even to one decimal, or floored to an
    integer with ``floor_percent``.
    """
    agg = df.agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.coalesce(discounted, F.lit(False))).alias("discounted"))
    share = F.col("discounted") * 100.0 / F.col("total")
    percent = (F.floor(F.col("discounted") * 100 / F.col("total")).cast("bigint") if floor_percent
               else round_half_even(share, 1))
    return agg.where(F.col("total") > 0).select("total", "discounted", percent.alias("percent"))


def dns_discounted() -> Column:
    """A dns listing is discounted when a non-zero old price exceeds the price."""
    return (F.col("old_price").isNotNull() & F.col("price").isNotNull()
            & (F.col("old_price") != 0) & (F.col("old_price") > F.col("price")))


def ozon_discounted() -> Column:
    """An ozon listing shows a discount when its discount text is non-empty."""
    return F.col("discount").isNotNull() & (F.col("discount") != "")


def catalog_kpis(df: DataFrame, price: str = "price", by: Iterable[str] = ()) -> DataFrame:
    """The seven KPI rows of the catalogue sheet per group, zero prices included."""
    by = list(by)

    def non_empty(c: str) -> Column:
        return F.count_if(F.col(c).isNotNull() & (F.col(c) != ""))

    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("double").alias("m0"),
        round_half_even(F.avg(price), 2).alias("m1"),
        F.min(price).cast("double").alias("m2"),
        F.max(price).cast("double").alias("m3"),
        round_half_even(F.avg("rating"), 2).alias("m4"),
        non_empty("discount").cast("double").alias("m5"),
        non_empty("quantity").cast("double").alias("m6"),
    )
    pairs = ", ".join(f"'{name}', m{i}" for i, name in enumerate(KPI_METRICS))
    return agg.select(*by, F.expr(f"stack({len(KPI_METRICS)}, {pairs}) as (metric, value)"))


def top_values(df: DataFrame, col: str, order_cols: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty values; ties go to the value seen first.

    "First seen" is the smallest ``order_cols`` tuple among the value's rows.
    Counting and the earliest first column (a timestamp) are one hash
    aggregate.  The remaining tie-break columns, which need a sort-based
    minimum, are only looked at for the rows sharing that earliest time.  The
    ranking runs over the aggregated values with a top-k sort.
    """
    first, rest = order_cols[0], list(order_cols[1:])
    present = df.where(F.col(col).isNotNull() & (F.col(col) != ""))
    counts = present.groupBy(col).agg(F.count(F.lit(1)).alias("count"), F.min(first).alias("_t0"))
    order = [F.col("count").desc(), F.col("_t0")]
    if rest:
        earliest = counts.select(col, "_t0")
        ties = (present.join(earliest, col).where(F.col(first) == F.col("_t0"))
                .groupBy(col).agg(F.min(F.struct(*rest)).alias("_rest")))
        counts = counts.join(ties, col)
        order.append(F.col("_rest"))
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), col, "count").orderBy("rank")


def approx_quantiles(df: DataFrame, value: str, quantiles: Sequence[float],
                     names: Sequence[str], by: Iterable[str] = (),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (rank error below 1/accuracy of n).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges partial summaries, so a hot group costs no more memory than a
    cold one.
    """
    agg = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def exact_median(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows and exact median of the positive ``value`` in every group: ``by``, ``rows`` and ``median``.

    With an even number of rows it is the mean of the middle two.  Equal values
    are counted first.  The counts of value ranges then show in which of them the
    middle lies, and only those are sorted, so no group has to fit one task.
    """
    counted = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("range", F.floor(F.log2(value) * 64))
    ranges = counted.groupBy(*by, "range").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by)
    ranges = ranges.select(*by, "range", F.sum("n").over(group).alias("rows"), (F.sum("n").over(
        group.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"), F.col("n").alias("own"))
    low, high = F.expr("(rows + 1) div 2"), F.expr("rows div 2 + 1")
    middle = ranges.where((F.col("before") < high) & (F.col("before") + F.col("own") >= low)).drop("own")
    in_range = Window.partitionBy(*by, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # Sides of a group meet by equality of all keys, NULL keys included.
    counted = counted.alias("c").join(middle.alias("m"), reduce(
        and_, [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in [*by, "range"]])).select("c.*", "m.rows", "m.before")
    upto = counted.withColumn("upto", F.col("before") + F.sum("n").over(in_range))
    holds = lambda rank: F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col(value)))
    return upto.groupBy(*by, "rows").agg(((holds(low) + holds(high)) / 2).alias("median"))
