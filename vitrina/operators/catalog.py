"""The listing catalogue: one table of every site's records, and its price
segments.

``listings`` is the landed union of all sites' record schemas (a site's absent
columns are NULL) with the file each record came from.  Everything here is a
narrow projection or filter over it, so these operators never shuffle; the
folder filters reach the parquet scan as pushed-down ``IN`` predicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.functions.numeric import round_half_even
from vitrina.functions.platforms import SCANNED_FOLDERS, listing_price, platform_of
from vitrina.functions.rules import DEFAULT_RULES, SEGMENTS, SegmentRules
from vitrina.functions.text import image_url


def with_platform(listings: DataFrame) -> DataFrame:
    """Add ``platform`` from the folder; a platform already in the row is overwritten."""
    return listings.withColumn("platform", platform_of("folder"))


def scanned(listings: DataFrame, folders: Iterable[str] = SCANNED_FOLDERS) -> DataFrame:
    """Records of the folders the classification job scans."""
    return listings.where(F.col("folder").isin(list(folders)))


def unified_catalog(listings: DataFrame) -> DataFrame:
    """All sites' records in one schema, repeats kept.

    ``listing_price`` is ``price_sell`` on wildberries and ``price`` elsewhere;
    ``image`` is the first non-empty of the sites' image columns.
    """
    tagged = with_platform(listings)
    return tagged.select(
        "file_name", "folder", "position", "item_id", "scraped_at", "platform", "name",
        listing_price("platform").alias("listing_price"),
        "rating",
        image_url([F.col("img_url"), F.col("img"), F.col("img_ref")], fix_scheme=False)
        .alias("image"),
    )


def rule_segments(listings: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Every record with the segment and confidence the rules give it.

    The rules see the listing price (``price_sell`` on wildberries) with NULL
    as 0 and the name with NULL as ''; those values are the ones returned.
    """
    tagged = with_platform(listings)
    price = F.coalesce(listing_price("platform"), F.lit(0).cast("bigint"))
    name = F.coalesce(F.col("name"), F.lit(""))
    rows = tagged.select("file_name", "folder", "position", "platform", name.alias("name"), price.alias("price"))
    return rules.annotate(rows, F.col("price"), F.col("platform"), F.col("name"))


def classify_by_rules(listings: DataFrame, rules: SegmentRules = DEFAULT_RULES,
                      folders: Iterable[str] = SCANNED_FOLDERS) -> DataFrame:
    """The main classification: scanned folders only, rules over the ``price`` column.

    The classifier reads only ``price``, so wildberries records (which carry
    ``price_sell``) are decided as price 0.  Stored ``name`` and ``price`` are
    returned unchanged, NULLs included.
    """
    rows = with_platform(scanned(listings, folders)).select(
        "file_name", "folder", "position", "item_id", "name", "price", "platform")
    return rules.annotate(rows, F.col("price"), F.col("platform"), F.col("name"),
                          segment="predicted_segment")


def segment_distribution(classified: DataFrame, segment_col: str = "predicted_segment",
                         by: Iterable[str] = ()) -> DataFrame:
    """Count and percent (one decimal, half to even) per segment, largest first.

    With ``by`` keys the percent is within each group.  The aggregate is a
    partial/final hash aggregate; the window for the group total runs over the
    already tiny aggregated result.
    """
    by = list(by)
    counts = classified.groupBy(*by, F.col(segment_col).alias("segment")).agg(
        F.count(F.lit(1)).alias("count"))
    return segment_shares(counts, by)


def segment_shares(counts: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Add the percent to counts per segment, and order them."""
    by = list(by)
    total = F.sum("count").over(Window.partitionBy(*by))
    return (counts
            .withColumn("percent", round_half_even(F.col("count") * 100.0 / total, 1))
            .orderBy(*by, F.col("count").desc(), F.col("segment")))


def auto_label(classified: DataFrame, min_confidence: float = 0.7) -> DataFrame:
    """Training rows from confident rule decisions, repeats kept.

    Name NULL becomes '' and price NULL becomes 0, the values the rules saw.
    """
    return classified.where(F.col("confidence") >= min_confidence).select(
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(F.col("price"), F.lit(0).cast("bigint")).alias("price"),
        "platform",
        F.col("predicted_segment").alias("segment"),
    )


def segment_limits(labeled: DataFrame) -> DataFrame:
    """Per platform, the three price limits that put the fewest labelled rows in a wrong segment.

    ``labeled`` has platform, price and segment.  Rows without a platform, a
    positive price or one of the four segments are left out.  A limit is the lowest
    price of its segment.  Of equally good limits the lower ones are returned.

    Moving a limit up past a row gains it for the segment below or loses it for
    the one above, so the best limits follow from running counts: the best first
    limit up to each price, then the best second one after it, then the third.
    Rows are first counted by price, and each platform's prices are read in order.
    """
    known = labeled.where(F.col("platform").isNotNull() & (F.col("price") > 0) & F.col("segment").isin(*SEGMENTS))
    counts = [F.count_if(F.col("segment") == name).alias(f"n{k}") for k, name in enumerate(SEGMENTS)]
    prices = known.groupBy("platform", "price").agg(*counts)
    # A limit above all prices leaves the segments from there on empty.
    beyond = prices.groupBy("platform").agg(F.max("price").alias("price")).where(F.col("price") < 2 ** 63 - 1).select(
        "platform", (F.col("price") + 1).alias("price"), *[F.lit(0).cast("long").alias(f"n{k}") for k in range(4)])
    ordered = Window.partitionBy("platform").orderBy("price")
    below = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    rows = prices.unionByName(beyond).withColumns(
        {f"below{k}": F.coalesce(F.sum(f"n{k}").over(below), F.lit(0)) for k in range(4)})
    gain = lambda k: F.col(f"below{k}") - F.col(f"below{k + 1}")
    limit = lambda k: (-F.col("price")).alias(f"limit{k}")  # negated: the greatest is the lowest price
    rows = rows.withColumn("one", F.max(F.struct(gain(0).alias("right"), limit(0))).over(upto))
    rows = rows.withColumn("two", F.max(F.struct(
        (F.col("one.right") + gain(1)).alias("right"), F.col("one.limit0"), limit(1))).over(upto))
    best = F.max(F.struct((F.col("two.right") + gain(2)).alias("right"), F.col("two.limit0"), F.col("two.limit1"), limit(2)))
    fitted = rows.groupBy("platform").agg(
        best.alias("best"), F.sum(F.expr("n0 + n1 + n2 + n3")).alias("rows"), F.sum("n3").alias("luxury"))
    return fitted.select(
        "platform", "rows", (-F.col("best.limit0")).alias("medium_from"), (-F.col("best.limit1")).alias("premium_from"),
        (-F.col("best.limit2")).alias("luxury_from"), (F.col("rows") - F.col("luxury") - F.col("best.right")).alias("wrong"))


# Column headers of the report sheets of the sites whose reports use them.
REPORT_HEADERS = {
    "ozon": {"name": "Название", "price": "Цена", "discount": "Скидка", "price_discount": "Цена со скидкой",
             "quantity": "Наличие", "img_ref": "Ссылка на изображение", "rating": "Рейтинг"},
    "citilink": {"name": "Название", "price": "Цена", "img": "Изображение", "rating": "Рейтинг"},
}


def report_sheet(listings: DataFrame, site: str) -> DataFrame:
    """A site's listings with its report headers (unchanged for sites without any)."""
    headers = {k: v for k, v in REPORT_HEADERS.get(site, {}).items() if k in listings.columns}
    return listings.withColumnsRenamed(headers) if headers else listings


def union_listings(frames: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of per-platform listing tables with differing schemas.

    Columns are matched by name, a platform's missing columns are NULL, and
    ``platform`` is set from the key, replacing any value in the rows.  No
    de-duplication.
    """
    tagged = [df.withColumn("platform", F.lit(platform)) for platform, df in frames.items()]
    if not tagged:
        raise ValueError("no listing tables to union")
    out = tagged[0]
    for more in tagged[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out
