"""Price comparisons across shops and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.platforms import listing_price
from vitrina.functions.text import strip_ws
from vitrina.operators.catalog import with_platform
from vitrina.operators.stats import exact_median


def product_of(name: Column) -> Column:
    """Normal form of a product name: its distinct words, lower-cased and sorted; '' without any.

    A word is a run of letters and digits, so case, punctuation and the order of words do not matter.
    """
    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_join(F.sort_array(F.array_distinct(words)), " ")


def shop_prices(listings: DataFrame) -> DataFrame:
    """Products that at least two platforms offer, with their lowest current price on each.

    ``listings`` has ``platform, name, listing_price, scraped_at``.  A platform's
    price is the lowest of the last day on which it shows the product.  Names meet
    in their normal form, by grouping; no name is compared with another.
    """
    offers = listings.where("platform IS NOT NULL AND listing_price > 0").select(
        "platform", product_of(F.col("name")).alias("product"), F.to_date("scraped_at").alias("day"), "listing_price")
    # The greatest pair of day and negated price is the lowest price of the last day.
    latest = F.max(F.struct("day", (-F.col("listing_price")).alias("below")))["below"]
    prices = offers.where("product != ''").groupBy("product", "platform").agg((-latest).alias("price"))
    return prices.groupBy("product").agg(
        F.count(F.lit(1)).alias("platforms"), F.min(F.struct("price", "platform"))["platform"].alias("cheapest_platform"),
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price")).where("platforms > 1")


def discount_claims(listings: DataFrame, days: int = 30) -> DataFrame:
    """Every item's claimed discounts by day, checked against its lowest price in the ``days`` before.

    The verdict is ``real`` when the offer is below that price, ``false`` when it is
    not, and ``unknown`` without earlier offers.  Rows are first summed up by day,
    so an item with very many rows leaves few to compare.
    """
    shown = F.col("price_discount").isNotNull()
    rows = with_platform(listings).where("platform IS NOT NULL AND item_id IS NOT NULL").select(
        "platform", "item_id", F.to_date("scraped_at").alias("day"),
        F.coalesce("price_discount", listing_price("platform")).alias("offer"),
        F.when(shown, F.col("price")).otherwise(F.col("old_price")).alias("former")).where("offer > 0")
    claim = F.col("former") > F.col("offer")
    by_day = rows.groupBy("platform", "item_id", "day").agg(
        F.min("offer").alias("lowest"), F.min(F.when(claim, F.col("offer"))).alias("price"),
        F.max(F.when(claim, F.col("former"))).alias("former_price"))
    before = Window.partitionBy("platform", "item_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    checked = by_day.withColumn("lowest_before", F.min("lowest").over(before)).where("price IS NOT NULL")
    verdict = (F.when(F.col("lowest_before").isNull(), "unknown").when(F.col("price") < F.col("lowest_before"), "real")
               .otherwise("false"))
    return checked.select("platform", "item_id", "day", "price", "former_price", "lowest_before", verdict.alias("verdict"))


# In names of flats; white space is of any kind, the no-break space included.
_FLAT_ROOMS = r"(?iuU)([0-9]*)-к\.\s*квартира"
_FLAT_AREA = r"(?iuU)([0-9]+(?:[.,][0-9]+)?)\s*м[²2]"


def flats(listings: DataFrame) -> DataFrame:
    """Flats among the ``avito`` listings: place, rooms (0 for a studio) and price_per_metre.

    Listings with equal name and location are one flat, at the price last asked.
    Names without rooms or without a floor area are left out.
    """
    offers = with_platform(listings).where("platform = 'avito' AND name IS NOT NULL AND price > 0")
    latest = F.max(F.struct("scraped_at", (-F.col("price")).alias("below")))["below"]
    offers = offers.groupBy("name", F.coalesce("location", F.lit("")).alias("location")).agg((-latest).alias("price"))
    rooms = F.regexp_extract("name", _FLAT_ROOMS, 1).try_cast("int")
    studio = F.when(F.lower("name").contains("студия"), 0)
    area = F.translate(F.regexp_extract("name", _FLAT_AREA, 1), ",", ".").try_cast("double")
    found = offers.select(strip_ws(F.substring_index("location", ",", 1)).alias("place"),
                          F.coalesce(rooms, studio).alias("rooms"), area.alias("area"), "price")
    return found.where("rooms IS NOT NULL AND area > 0").select(
        "place", "rooms", (F.col("price") / F.col("area")).alias("price_per_metre"))


def flat_price_levels(listings: DataFrame) -> DataFrame:
    """Number of flats and median price per square metre by place and number of rooms."""
    return exact_median(flats(listings), ["place", "rooms"], "price_per_metre").select(
        "place", "rooms", F.col("rows").alias("flats"), F.col("median").alias("median_price"))
