"""Catalogue jobs over the landed ``listings`` table: the unified catalogue,
rule segments, the main classification job with its snapshot and report,
auto-labelling, per-field cleaning views and per-day trends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.numeric import exact_sum, floor_div
from vitrina.functions.platforms import folders_of, listing_price
from vitrina.functions.rules import SEGMENTS
from vitrina.functions.text import discount_from_text, first_number, metro_from_location
from vitrina.operators import catalog as cat
from vitrina.plans.sql import PLATFORM_CASE, SCANNED_IN, confidence_case, segment_case
from vitrina.session import job_dir, shared_dir
from vitrina.sources.sinks import read_snapshot, write_report, write_snapshot
from vitrina.sources.training_store import read_training_set, write_training_set
from vitrina.tables import read_table

CLASSIFIED_SCHEMA = ("file_name string, folder string, position int, item_id string, name string, "
                     "price bigint, platform string, predicted_segment string, confidence double")
DISTRIBUTION_SCHEMA = "segment string, count bigint, percent double"


def training_store_path(spark: SparkSession) -> str:
    """Location of the shared training-set store."""
    return f"{shared_dir(spark)}/vitrina/training_set"


# ---------------------------------------------------------------- catalogue

UNIFIED_CATALOG_SQL = f"""
SELECT file_name, folder, position, item_id, scraped_at, {PLATFORM_CASE} AS platform, name,
       CASE WHEN {PLATFORM_CASE} = 'wildberries' THEN price_sell ELSE price END AS listing_price,
       rating,
       coalesce(nullif(img_url, ''), nullif(img, ''), nullif(img_ref, '')) AS image
FROM listings
"""


def unified_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's records in one catalogue schema, tagged with their platform."""
    return cat.unified_catalog(read_table(spark, tables_dir, "listings"))


RULE_SEGMENTS_SQL = f"""
WITH t AS (
  SELECT file_name, folder, position, {PLATFORM_CASE} AS platform, name, price, price_sell FROM listings
), u AS (
  SELECT file_name, folder, position, platform, coalesce(name, '') AS name,
         coalesce(CASE WHEN platform = 'wildberries' THEN price_sell ELSE price END, 0) AS price
  FROM t
)
SELECT file_name, folder, position, platform, name, price,
       {segment_case('price', 'platform', 'name')} AS segment,
       {confidence_case('price', 'name')} AS confidence
FROM u
"""


def rule_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule segment and confidence of every listing record, all folders."""
    return cat.rule_segments(read_table(spark, tables_dir, "listings"))


CLASSIFY_CATALOG_SQL = f"""
WITH t AS (
  SELECT file_name, folder, position, item_id, name, price, {PLATFORM_CASE} AS platform
  FROM listings WHERE {SCANNED_IN}
)
SELECT file_name, folder, position, item_id, name, price, platform,
       {segment_case('coalesce(price, 0)', 'platform', "coalesce(name, '')")} AS predicted_segment,
       {confidence_case('coalesce(price, 0)', "coalesce(name, '')")} AS confidence
FROM t
"""


def write_classified(classified: DataFrame, out_dir: str, run_ts: datetime | None = None) -> tuple[str, DataFrame] | None:
    """Write classified rows as a snapshot and their segment distribution as its report.

    The segments are counted while the rows are written, so the source is read
    once.  Returns the snapshot's path and the distribution, or None (writing
    nothing) without any rows.
    """
    if classified.isEmpty():
        return None
    seen = Observation()
    counts = [F.count_if(F.col("predicted_segment") == segment).alias(segment) for segment in SEGMENTS]
    snapshot = write_snapshot(classified.observe(seen, *counts), out_dir, "classified", run_ts)
    counted = classified.sparkSession.createDataFrame(
        [(segment, count) for segment, count in seen.get.items() if count], "segment string, count bigint")
    distribution = cat.segment_shares(counted)
    write_report({"segments": distribution}, f"{snapshot}_report", single_file={"segments"})
    return snapshot, distribution


def run_classification(spark: SparkSession, listings: DataFrame, out_dir: str,
                       run_ts: datetime | None = None) -> tuple[DataFrame, DataFrame] | None:
    """The main job: classify the scanned folders, write the snapshot and its report.

    Returns the classified rows as read back from what was written and the
    segment distribution, or None (writing nothing) when no rows are found.
    Returning the written snapshot cuts the lineage to the source scan.
    """
    written = write_classified(cat.classify_by_rules(listings), out_dir, run_ts)
    return written and (read_snapshot(spark, written[0], CLASSIFIED_SCHEMA), written[1])


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def classify_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the classification job and return the classified rows it wrote."""
    result = run_classification(spark, read_table(spark, tables_dir, "listings"),
                                job_dir(spark, "classify_catalog"))
    return _empty(spark, CLASSIFIED_SCHEMA) if result is None else result[0]


SEGMENT_DISTRIBUTION_SQL = f"""
WITH c AS ({CLASSIFY_CATALOG_SQL})
SELECT predicted_segment AS segment, count(*) AS count,
       round_even(100.0 * count(*) / (SELECT count(*) FROM c), 1) AS percent
FROM c GROUP BY predicted_segment ORDER BY count DESC
"""


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the classification job and return its segment report."""
    result = run_classification(spark, read_table(spark, tables_dir, "listings"),
                                job_dir(spark, "segment_distribution"))
    return _empty(spark, DISTRIBUTION_SCHEMA) if result is None else result[1]


AUTO_LABEL_LISTINGS_SQL = f"""
WITH c AS ({CLASSIFY_CATALOG_SQL})
SELECT coalesce(name, '') AS name, coalesce(price, 0) AS price, platform, predicted_segment AS segment
FROM c WHERE confidence >= 0.7
"""


def auto_label_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confident rule decisions on the scanned catalogue become the training set.

    The rows replace the training-set store and are returned as read back.
    """
    labels = cat.auto_label(cat.classify_by_rules(read_table(spark, tables_dir, "listings")))
    store = training_store_path(spark)
    write_training_set(labels, store)
    return read_training_set(spark, store)


SAVE_TRAINING_SET_SQL = "SELECT name, price, platform, segment FROM labeled_listings"


def save_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the training-set store with the labelled rows and return them as read back."""
    store = training_store_path(spark)
    write_training_set(read_table(spark, tables_dir, "labeled_listings"), store)
    return read_training_set(spark, store)


# ------------------------------------------------------------ field views

NORMALIZE_DISCOUNTS_SQL = f"""
WITH t AS (SELECT *, {PLATFORM_CASE} AS platform FROM listings)
SELECT file_name, folder, position, platform,
       CASE WHEN platform = 'ozon' THEN discount ELSE sell END AS raw,
       regexp_replace(CASE WHEN platform = 'ozon' THEN discount ELSE sell END, '[^0-9-]', '', 'g')
         AS discount_clean
FROM t WHERE platform IN ('ozon', 'wildberries')
"""


def normalize_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount texts of ozon and wildberries listings reduced to digits and minus."""
    listings = cat.with_platform(read_table(spark, tables_dir, "listings"))
    rows = listings.where(F.col("folder").isin(folders_of("ozon") + folders_of("wildberries")))
    raw = F.when(F.col("platform") == "ozon", F.col("discount")).otherwise(F.col("sell"))
    return rows.select("file_name", "folder", "position", "platform", raw.alias("raw"),
                       discount_from_text(raw).alias("discount_clean"))


RATING_COUNT_VALUES_SQL = """
SELECT file_name, folder, position, rating_count,
       CAST(nullif(regexp_extract(rating_count, '([0-9]+)', 1), '') AS BIGINT) AS count_value
FROM listings WHERE folder IN ('wildberries', 'wildberries/res')
"""


def rating_count_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number in each wildberries rating-count text (first digit run)."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("folder").isin(folders_of("wildberries")))
    return rows.select("file_name", "folder", "position", "rating_count",
                       first_number("rating_count").alias("count_value"))


DERIVE_METRO_SQL = """
SELECT file_name, folder, position, location,
       trim(regexp_extract(coalesce(location, ''), '[мМ]\\.?\\s*([^,]+)', 1),
            ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8239) || chr(8201))
         AS metro
FROM listings WHERE folder IN ('avito', 'avito/res')
"""


def derive_metro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro station text of avito listings, derived from the location."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("folder").isin(folders_of("avito")))
    return rows.select("file_name", "folder", "position", "location",
                       metro_from_location("location").alias("metro"))


def report_view(avito: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Avito listings laid out as the report sheet: fixed columns plus the parse date."""
    stamp = (F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")) if run_ts is not None
             else F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss"))
    return avito.select("name", "price", "location", "metro", "img_url", stamp.alias("parse_date"))


def listing_report_view(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The avito report sheet layout of the avito listings, stamped with the run time."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("folder").isin(folders_of("avito")))
    return report_view(rows, run_ts)


# ------------------------------------------------------------------ trends

SEGMENT_PRICE_SUMMARY_SQL = f"""
WITH r AS ({RULE_SEGMENTS_SQL})
SELECT platform, segment, count(*) AS listings,
       count(*) FILTER (WHERE price > 0) AS positive_count,
       CAST(floor(sum(price) FILTER (WHERE price > 0) / count(*) FILTER (WHERE price > 0)) AS BIGINT)
         AS mean_price,
       min(price) FILTER (WHERE price > 0) AS min_price,
       max(price) FILTER (WHERE price > 0) AS max_price
FROM r GROUP BY platform, segment
"""


def segment_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform and rule segment: listings and positive-price statistics."""
    seg = cat.rule_segments(read_table(spark, tables_dir, "listings"))
    pos = F.col("price") > 0
    agg = seg.groupBy("platform", "segment").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(pos).alias("positive_count"),
        exact_sum(F.when(pos, F.col("price"))).alias("_sum"),
        F.min(F.when(pos, F.col("price"))).alias("min_price"),
        F.max(F.when(pos, F.col("price"))).alias("max_price"))
    return agg.select("platform", "segment", "listings", "positive_count",
                      floor_div(F.col("_sum"), F.col("positive_count")).alias("mean_price"),
                      "min_price", "max_price")


SEGMENT_SHARE_BY_SNAPSHOT_SQL = f"""
WITH t AS (
  SELECT scraped_at, name, price, {PLATFORM_CASE} AS platform FROM listings WHERE {SCANNED_IN}
), c AS (
  SELECT platform, CAST(scraped_at AS DATE) AS day,
         {segment_case('coalesce(price, 0)', 'platform', "coalesce(name, '')")} AS segment
  FROM t
), g AS (SELECT platform, day, segment, count(*) AS count FROM c GROUP BY platform, day, segment)
SELECT platform, day, segment, count,
       round_even(100.0 * count / sum(count) OVER (PARTITION BY platform, day), 1) AS percent
FROM g
"""


def segment_share_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment distribution of the scanned catalogue per platform and scrape day."""
    rows = cat.with_platform(cat.scanned(read_table(spark, tables_dir, "listings")))
    rows = cat.DEFAULT_RULES.annotate(
        rows.select("platform", F.to_date("scraped_at").alias("day"), "price", "name"),
        F.col("price"), F.col("platform"), F.col("name"), segment="predicted_segment")
    return cat.segment_distribution(rows, by=("platform", "day")).select(
        "platform", "day", "segment", "count", "percent")


SNAPSHOT_TREND_SQL = f"""
WITH t AS (
  SELECT *, {PLATFORM_CASE} AS platform FROM listings
), u AS (
  SELECT platform, CAST(scraped_at AS DATE) AS day, item_id,
         CASE WHEN platform = 'wildberries' THEN price_sell ELSE price END AS p FROM t
)
SELECT platform, day, count(*) AS listings, count(DISTINCT item_id) AS distinct_items,
       CAST(floor(sum(p) FILTER (WHERE p > 0) / count(*) FILTER (WHERE p > 0)) AS BIGINT) AS mean_price
FROM u GROUP BY platform, day
"""


def snapshot_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform and scrape day: listings, distinct items, floored mean positive price.

    The distinct count is exact: Spark rewrites it into a two-level
    aggregate (expand and group by the item first), so no group holds the
    item set of a day in memory.
    """
    rows = cat.with_platform(read_table(spark, tables_dir, "listings"))
    p = listing_price("platform")
    pos = p > 0
    agg = rows.groupBy("platform", F.to_date("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("item_id").alias("distinct_items"),
        exact_sum(F.when(pos, p)).alias("_sum"),
        F.count_if(pos).alias("_n"))
    return agg.select("platform", "day", "listings", "distinct_items",
                      floor_div(F.col("_sum"), F.col("_n")).alias("mean_price"))


ITEM_PRICE_HISTORY_SQL = f"""
WITH t AS (SELECT *, {PLATFORM_CASE} AS platform FROM listings),
u AS (SELECT platform, item_id, CAST(scraped_at AS DATE) AS day, scraped_at,
             CASE WHEN platform = 'wildberries' THEN price_sell ELSE price END AS p FROM t
      WHERE item_id IS NOT NULL)
SELECT platform, item_id, count(*) AS listings, count(DISTINCT day) AS scrape_days,
       min(day) AS first_day, max(day) AS last_day,
       min(p) FILTER (WHERE p > 0) AS min_price, max(p) FILTER (WHERE p > 0) AS max_price,
       arg_max(p, scraped_at) FILTER (WHERE p > 0) AS latest_price
FROM u GROUP BY platform, item_id
"""


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform and item: how often and when it was scraped, and its positive-price range.

    ``latest_price`` is the positive listing price of the latest scrape.
    Every aggregate here is a fixed-width hash aggregate that combines
    map-side, so the
    promoted item that makes up a large share of all rows is pre-aggregated
    in each task before the shuffle; the distinct day count is planned as a
    two-phase aggregate on (item, day).
    """
    rows = cat.with_platform(read_table(spark, tables_dir, "listings")).where(F.col("item_id").isNotNull())
    p = listing_price("platform")
    pos = F.when(p > 0, p)
    day = F.to_date("scraped_at")
    return rows.groupBy("platform", "item_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct(day).alias("scrape_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.min(pos).alias("min_price"),
        F.max(pos).alias("max_price"),
        F.max_by(pos, F.when(p > 0, F.struct("scraped_at", "file_name", "position"))).alias("latest_price"))


DISCOUNT_DEPTH_SQL = f"""
WITH d AS ({NORMALIZE_DISCOUNTS_SQL}),
v AS (SELECT platform, abs(TRY_CAST(discount_clean AS BIGINT)) AS depth FROM d)
SELECT platform, count(*) AS listings, count(depth) AS discounted,
       avg(depth) AS mean_depth, max(depth) AS max_depth
FROM v GROUP BY platform
"""


def discount_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform: listings, listings with a readable discount, mean and largest discount percent.

    The depth is the absolute value of the cleaned discount text, so
    wildberries' ``-25`` and ozon's ``−25%`` (whose Unicode minus the
    cleaning drops) both count as 25.
    """
    cleaned = normalize_discounts(spark, tables_dir)
    depth = F.abs(F.col("discount_clean").try_cast("bigint"))
    return cleaned.groupBy("platform").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(depth).alias("discounted"),
        F.avg(depth).alias("mean_depth"),
        F.max(depth).alias("max_depth"))


def fit_segment_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price limits between the segments that fit the labelled listings of each platform best."""
    return cat.segment_limits(read_table(spark, tables_dir, "labeled_listings"))
