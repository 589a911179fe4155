"""Price jobs over the landed listings: shops compared, and discounts checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import prices
from vitrina.operators.catalog import unified_catalog
from vitrina.plans.sql import PLATFORM_CASE
from vitrina.tables import read_table

_PRICED_SQL = f"""
  SELECT *, {PLATFORM_CASE} AS platform, CAST(scraped_at AS DATE) AS day,
         CASE WHEN {PLATFORM_CASE} = 'wildberries' THEN price_sell ELSE price END AS listing_price
  FROM listings"""

COMPARE_SHOP_PRICES_SQL = f"""
WITH t AS ({_PRICED_SQL}),
o AS (
  SELECT platform, day, listing_price,
         array_to_string(list_sort(list_distinct(regexp_extract_all(lower(name), '[\\p{{L}}\\p{{N}}]+'))), ' ') AS product
  FROM t WHERE platform IS NOT NULL AND name IS NOT NULL AND listing_price > 0
), l AS (
  SELECT *, max(day) OVER (PARTITION BY product, platform) AS last_day FROM o WHERE product <> ''
), p AS (SELECT product, platform, min(listing_price) AS price FROM l WHERE day = last_day GROUP BY product, platform)
SELECT product, count(*) AS platforms, arg_min(platform, (price, platform)) AS cheapest_platform,
       min(price) AS lowest_price, max(price) AS highest_price
FROM p GROUP BY product HAVING count(*) > 1
"""


def compare_shop_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that several marketplaces offer, and where each is cheapest now."""
    return prices.shop_prices(unified_catalog(read_table(spark, tables_dir, "listings")))


CHECK_DISCOUNT_CLAIMS_SQL = f"""
WITH t AS ({_PRICED_SQL}),
o AS (
  SELECT platform, item_id, day, coalesce(price_discount, listing_price) AS offer,
         CASE WHEN price_discount IS NOT NULL THEN price ELSE old_price END AS former
  FROM t WHERE platform IS NOT NULL AND item_id IS NOT NULL
), d AS (
  SELECT platform, item_id, day, min(offer) AS lowest, min(offer) FILTER (WHERE former > offer) AS price,
         max(former) FILTER (WHERE former > offer) AS former_price
  FROM o WHERE offer > 0 GROUP BY platform, item_id, day
), b AS (
  SELECT *, min(lowest) OVER (PARTITION BY platform, item_id ORDER BY day
                              RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS lowest_before
  FROM d
)
SELECT platform, item_id, day, price, former_price, lowest_before,
       CASE WHEN lowest_before IS NULL THEN 'unknown' WHEN price < lowest_before THEN 'real' ELSE 'false' END AS verdict
FROM b WHERE price IS NOT NULL
"""


def check_discount_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discounts that shops claim, against each item's own prices of the 30 days before."""
    return prices.discount_claims(read_table(spark, tables_dir, "listings"))


FLAT_PRICE_PER_METRE_SQL = f"""
WITH o AS (
  SELECT name, coalesce(location, '') AS location, arg_max(price, (scraped_at, -price)) AS price
  FROM listings WHERE {PLATFORM_CASE} = 'avito' AND name IS NOT NULL AND price > 0 GROUP BY ALL
), f AS (
  SELECT trim(split_part(location, ',', 1), E' \\t\\n\\r\u00a0') AS place,
         coalesce(TRY_CAST(regexp_extract(lower(name), '([0-9]*)-к\\.[\\s\u00a0]*квартира', 1) AS INTEGER),
                  CASE WHEN contains(lower(name), 'студия') THEN 0 END) AS rooms,
         TRY_CAST(replace(regexp_extract(lower(name), '([0-9]+([.,][0-9]+)?)[\\s\u00a0]*м[²2]', 1), ',', '.') AS DOUBLE) AS area,
         price
  FROM o
)
SELECT place, rooms, count(*) AS flats, median(price / area) AS median_price
FROM f WHERE rooms IS NOT NULL AND area > 0 GROUP BY place, rooms
"""


def flat_price_per_metre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking prices of flats per square metre, by place and number of rooms."""
    return prices.flat_price_levels(read_table(spark, tables_dir, "listings"))
