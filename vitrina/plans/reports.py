"""Report jobs over ``listings``: price, rating, discount and stock
statistics per platform, histograms, top statuses, approximate quantiles and
distinct counts, and the report writers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.platforms import PLATFORMS, folders_of, listing_price
from vitrina.operators import catalog as cat
from vitrina.operators import stats
from vitrina.plans.sql import PLATFORM_CASE
from vitrina.session import job_dir, run_stamp
from vitrina.sources.sinks import write_report
from vitrina.tables import read_table

# Each platform's own record schema, as its extractor writes it.
RECORD_COLUMNS = {
    "avito": ("name", "price", "location", "metro", "img_url"),
    "dns": ("name", "img", "price", "old_price", "rating", "reviews_count", "availability"),
    "ozon": ("name", "price", "discount", "price_discount", "quantity", "img_ref", "rating"),
    "wildberries": ("name", "price_sell", "sell", "img", "rating", "rating_count"),
    "citilink": ("name", "price", "img", "rating"),
}


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = cat.with_platform(read_table(spark, tables_dir, "listings"))
    return listings.withColumn("listing_price", listing_price("platform"))


PRICE_SUMMARY_SQL = f"""
WITH t AS (SELECT *, {PLATFORM_CASE} AS platform FROM listings),
u AS (SELECT platform, CASE WHEN platform = 'wildberries' THEN price_sell ELSE price END AS p FROM t)
SELECT platform, count(*) AS positive_count, CAST(floor(sum(p) / count(*)) AS BIGINT) AS mean_price,
       min(p) AS min_price, max(p) AS max_price
FROM u WHERE p > 0 GROUP BY platform
"""


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-price count, floored mean, min and max per platform."""
    return stats.price_summary(_priced(spark, tables_dir), "listing_price", by=["platform"])


AVITO_PRICE_HISTOGRAM_SQL = """
WITH p AS (SELECT price FROM listings WHERE folder IN ('avito', 'avito/res') AND price > 0),
b AS (SELECT CASE WHEN price < 1000000 THEN 1 WHEN price < 5000000 THEN 2 WHEN price < 10000000 THEN 3
                  WHEN price < 20000000 THEN 4 WHEN price < 50000000 THEN 5 ELSE 6 END AS bucket_order FROM p)
SELECT CAST(bucket_order AS INTEGER) AS bucket_order,
       ['до 1 млн', '1-5 млн', '5-10 млн', '10-20 млн', '20-50 млн', 'более 50 млн'][bucket_order]
         AS price_range,
       count(*) AS count
FROM b GROUP BY bucket_order ORDER BY bucket_order
"""


def avito_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Avito listings with a positive price in the six report ranges."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("folder").isin(folders_of("avito")))
    return stats.price_histogram(rows, stats.AVITO_EDGES, stats.AVITO_LABELS)


DNS_PRICE_HISTOGRAM_SQL = """
WITH p AS (SELECT price FROM listings WHERE folder = 'dns/res' AND price > 0),
b AS (SELECT CASE WHEN price < 10000 THEN 1 WHEN price < 50000 THEN 2 WHEN price < 100000 THEN 3
                  WHEN price < 500000 THEN 4 ELSE 5 END AS bucket_order FROM p)
SELECT CAST(bucket_order AS INTEGER) AS bucket_order,
       ['до 10 000 ₽', '10 000 - 50 000 ₽', '50 000 - 100 000 ₽', '100 000 - 500 000 ₽',
        'более 500 000 ₽'][bucket_order] AS price_range,
       count(*) AS count
FROM b GROUP BY bucket_order ORDER BY bucket_order
"""


def dns_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DNS listings with a positive price in the five report ranges."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("folder").isin(folders_of("dns")))
    return stats.price_histogram(rows, stats.DNS_EDGES, stats.DNS_LABELS)


RATING_SUMMARY_SQL = f"""
SELECT {PLATFORM_CASE} AS platform, count(*) AS rated_count, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM listings WHERE rating IS NOT NULL AND rating <> 0.0 GROUP BY 1
"""


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min and max of present ratings per platform."""
    rows = cat.with_platform(read_table(spark, tables_dir, "listings"))
    return stats.rating_summary(rows, by=["platform"])


DNS_DISCOUNT_SHARE_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE old_price IS NOT NULL AND price IS NOT NULL AND old_price <> 0
                        AND old_price > price) AS discounted,
       round_even(100.0 * discounted / total, 1) AS percent
FROM listings WHERE folder = 'dns/res' HAVING count(*) > 0
"""


def dns_discount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and percent of dns listings whose old price exceeds the price."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("folder").isin(folders_of("dns")))
    return stats.discount_share(rows, stats.dns_discounted())


OZON_DISCOUNT_SHARE_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE discount IS NOT NULL AND discount <> '') AS discounted,
       CAST(floor(100 * discounted / total) AS BIGINT) AS percent
FROM listings WHERE folder IN ('ozon', 'ozon/res', 'ozon/results') HAVING count(*) > 0
"""


def ozon_discount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and floored percent of ozon listings that show a discount."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("folder").isin(folders_of("ozon")))
    return stats.discount_share(rows, stats.ozon_discounted(), floor_percent=True)


CATALOG_KPIS_SQL = f"""
WITH t AS (SELECT *, {PLATFORM_CASE} AS platform FROM listings),
u AS (SELECT *, CASE WHEN platform = 'wildberries' THEN price_sell ELSE price END AS p FROM t),
a AS (
  SELECT platform,
         CAST(count(*) AS DOUBLE) AS m0,
         round_even(avg(p), 2) AS m1,
         CAST(min(p) AS DOUBLE) AS m2,
         CAST(max(p) AS DOUBLE) AS m3,
         round_even(avg(rating), 2) AS m4,
         CAST(count(*) FILTER (WHERE discount IS NOT NULL AND discount <> '') AS DOUBLE) AS m5,
         CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND quantity <> '') AS DOUBLE) AS m6
  FROM u GROUP BY platform
)
SELECT platform, metric, value FROM a
CROSS JOIN LATERAL (VALUES ('Всего товаров', m0), ('Средняя цена', m1), ('Мин. цена', m2),
  ('Макс. цена', m3), ('Средний рейтинг', m4), ('Товаров со скидкой', m5), ('Товаров в наличии', m6))
  AS k(metric, value)
"""


def catalog_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven KPI rows of the catalogue sheet for every platform, zeros included."""
    return stats.catalog_kpis(_priced(spark, tables_dir), "listing_price", by=["platform"])


TOP_AVAILABILITY_SQL = """
WITH s AS (
  SELECT availability, count(*) AS count, min((loaded_at, file_name, position)) AS first
  FROM listings WHERE folder = 'dns/res' AND availability IS NOT NULL AND availability <> ''
  GROUP BY availability
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, first) AS INTEGER) AS rank, availability, count
FROM s ORDER BY rank LIMIT 5
"""


def top_availability(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most frequent availability statuses of dns listings, first seen wins ties."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("folder").isin(folders_of("dns")))
    return stats.top_values(rows, "availability", ["loaded_at", "file_name", "position"], k)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile of positive prices per platform."""
    rows = _priced(spark, tables_dir).where(F.col("listing_price") > 0)
    out = stats.approx_quantiles(rows, "listing_price", [0.25, 0.5, 0.75, 0.9],
                                 ["q25", "q50", "q75", "q90"], by=["platform"])
    return out.select("platform", "n", *[F.col(c).cast("bigint").alias(c) for c in ("q25", "q50", "q75", "q90")])


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and an approximate distinct item count (HyperLogLog++, ~1% error) per platform."""
    rows = cat.with_platform(read_table(spark, tables_dir, "listings"))
    return rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("item_id", rsd=0.01).alias("distinct_items"))


def export_listing_snapshots(listings: DataFrame, out_dir: str,
                             run_ts: datetime | None = None) -> DataFrame:
    """Write each platform's rows as JSON records in its own record schema, in one pass.

    Every row becomes one JSON line holding only its platform's columns
    (NULL fields kept), and the lines are written partitioned by platform
    under one timestamped snapshot folder: ``platform=<name>/`` is that
    platform's snapshot.  One scan and one write serve all platforms, and a
    platform without rows gets no folder.  Returns ``platform,
    rows_written`` counted from what was written.
    """
    spark = listings.sparkSession
    tagged = cat.with_platform(listings).where(F.col("platform").isNotNull())
    options = {"ignoreNullFields": "false",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    record = None
    for platform, cols in RECORD_COLUMNS.items():
        text = F.to_json(F.struct(*cols), options)
        cond = F.col("platform") == platform
        record = F.when(cond, text) if record is None else record.when(cond, text)
    lines = tagged.select("platform", record.alias("value"))
    path = f"{out_dir.rstrip('/')}/listings_{run_stamp(run_ts)}"
    lines.write.mode("errorifexists").partitionBy("platform").text(path)
    written = spark.read.text(path)
    if "platform" not in written.columns:
        return spark.createDataFrame([], "platform string, rows_written bigint")
    return written.groupBy(F.col("platform").cast("string").alias("platform")).agg(
        F.count(F.lit(1)).alias("rows_written"))


def export_listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every platform's listings as timestamped JSON snapshots; report rows written."""
    return export_listing_snapshots(read_table(spark, tables_dir, "listings"),
                                    job_dir(spark, "export_listing_snapshot"))


def export_report_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue table and its statistics as named report sheets.

    Sheets: ``data`` (the unified catalogue), ``price_summary``,
    ``rating_summary`` and ``kpis``.  Returns one row per sheet with its
    path and the number of rows it holds.
    """
    out = job_dir(spark, "export_report_sheets")
    sheets = {
        "data": cat.unified_catalog(read_table(spark, tables_dir, "listings")),
        "price_summary": price_summary(spark, tables_dir),
        "rating_summary": rating_summary(spark, tables_dir),
        "kpis": catalog_kpis(spark, tables_dir),
    }
    seen = {name: Observation() for name in sheets}  # rows are counted while they are written
    counted = {name: sheet.observe(seen[name], F.count(F.lit(1)).alias("rows")) for name, sheet in sheets.items()}
    paths = write_report(counted, out, single_file={"price_summary", "rating_summary", "kpis"})
    return spark.createDataFrame([(name, path, seen[name].get.get("rows", 0)) for name, path in paths.items()],
                                 "sheet string, path string, rows bigint")
