"""A small stored summary of the catalogue per platform and day.

Besides exact counts it keeps two sketches, of the prices (for quantiles) and of
the item ids (for distinct items).  Sketches of several days merge into that of the
whole period, so any period is answered without the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "platform string, listings bigint, priced bigint, items binary, prices binary, day date"
#: Sizes of the sketches: distinct counts are within 5% and quantiles within 2% of the rows, with room to spare.
ITEM_BITS, PRICE_WIDTH = 14, 1000


def summarise(listings: DataFrame) -> DataFrame:
    """One summary per platform and day of ``listings`` (platform, item_id, scraped_at, listing_price)."""
    price = F.when(F.col("listing_price") > 0, F.col("listing_price"))
    return (listings.where("platform IS NOT NULL").groupBy("platform", F.to_date("scraped_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("listings"), F.count(price).alias("priced"),
                 F.hll_sketch_agg("item_id", ITEM_BITS).alias("items"), F.kll_sketch_agg_bigint(price, PRICE_WIDTH).alias("prices")))


def store_summaries(listings: DataFrame, store: str) -> None:
    """Summarise whole days of listings and replace these days in the store, and no others."""
    (summarise(listings).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store))


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(store)


def period_statistics(summaries: DataFrame, by: tuple[str, ...] = ("platform",)) -> DataFrame:
    """Counts, distinct items and price quartiles of all given summaries together, per ``by`` keys."""
    merged = summaries.groupBy(*by).agg(
        F.sum("listings").alias("listings"), F.sum("priced").alias("priced"), F.hll_union_agg("items").alias("items"),
        F.kll_merge_agg_bigint(F.when(F.col("priced") > 0, F.col("prices"))).alias("prices"))
    quantile = lambda q: F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_bigint("prices", F.lit(q)))
    return merged.select(*by, "listings", "priced", F.coalesce(F.hll_sketch_estimate("items"), F.lit(0)).alias("distinct_items"),
                         quantile(0.25).alias("q25"), quantile(0.5).alias("median"), quantile(0.75).alias("q75"))


def trailing_statistics(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every platform and day with a summary, the statistics of that day and the ``days`` - 1 before it."""
    present = summaries.select("platform", "day")
    ends = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add("day", k))
    spread = summaries.withColumn("day", F.explode(ends)).join(present, ["platform", "day"], "left_semi")
    return period_statistics(spread, ("platform", "day"))
