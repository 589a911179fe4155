"""Reports over vacancy snapshots: crawls and their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.salaries import salary_top, salary_value

SALARY_FIELDS = ("from", "to", "currency", "gross")


def snapshot_changes(vacancies: DataFrame) -> DataFrame:
    """Vacancies that opened, closed or changed their salary since the snapshot before.

    Snapshots are ordered by their date (``DD-MM-YYYY``); rows of others are left
    out.  A vacancy's salaries in a snapshot are a set, so repeated rows and their
    order do not matter.  The rows of a vacancy are first reduced to one per
    snapshot, and its snapshots are then compared with their neighbours, without a
    join of the snapshots.
    """
    day = F.try_to_timestamp("snapshot", F.lit("dd-MM-yyyy"))
    dated = vacancies.where(F.col("snapshot").rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$") & day.isNotNull())
    in_time = Window.orderBy("day")  # over the list of snapshots, a row each
    snapshots = (dated.select("snapshot", day.alias("day")).distinct()
                 .select("snapshot", F.row_number().over(in_time).alias("number"),
                         F.lag("snapshot").over(in_time).alias("previous"), F.lead("snapshot").over(in_time).alias("next")))
    salary = F.struct(*[F.col("salary")[field].alias(field) for field in SALARY_FIELDS])
    seen = (dated.groupBy("id", "snapshot").agg(F.sort_array(F.collect_set(salary)).alias("salaries"))
            .join(snapshots, "snapshot"))
    own = Window.partitionBy("id").orderBy("number")
    seen = seen.withColumns({"before": F.lag(F.struct("number", "salaries")).over(own), "after": F.lead("number").over(own)})
    number, follows = F.col("number"), F.coalesce(F.col("before.number") == F.col("number") - 1, F.lit(False))
    change = lambda snapshot, previous, kind: F.struct(
        F.col(snapshot).alias("snapshot"), F.col(previous).alias("previous_snapshot"), "id", F.lit(kind).alias("change"))
    changes = F.array_compact(F.array(
        F.when((number > 1) & ~follows, change("snapshot", "previous", "opened")),
        F.when(follows & (F.col("before.salaries") != F.col("salaries")), change("snapshot", "previous", "salary")),
        F.when(F.col("next").isNotNull() & (F.coalesce("after", F.lit(0)) != number + 1), change("next", "snapshot", "closed"))))
    return seen.select(F.explode(changes).alias("change")).select("change.*")


def crawl_report(items: DataFrame) -> DataFrame:
    """Responses, vacancies and salaries of every crawled snapshot.

    ``items`` has a row for each item of a response (``item_pos`` from 0; ``vacancy``
    may be NULL) and one without ``item_pos`` for a response without items.
    """
    rows = items.select("snapshot", "item_pos", F.col("vacancy").isNotNull().alias("found"), "vacancy.id", "vacancy.salary")
    return rows.groupBy("snapshot").agg(
        F.count_if(F.coalesce("item_pos", F.lit(0)) == 0).alias("responses"), F.count_if("found").alias("vacancies"),
        F.count_distinct("id").alias("distinct_vacancies"), F.avg(salary_value()).alias("average_salary"),
        F.max(salary_top()).alias("max_salary"))


def crawls_of(responses: DataFrame) -> DataFrame:
    """``responses`` (area_id, fetched_at, response_id, page and others) with ``crawl_id`` and ``started_at``.

    A crawl asks for the pages of an area in rising order, so a new one begins
    wherever the page does not rise; it is named by its first response.  Each
    day of an area is looked through by itself, and only a summary of every day
    is compared with the days before, so an area with very many responses does
    not end up in one task.
    """
    place = F.struct("fetched_at", "response_id", "page")
    in_day = Window.partitionBy("area_id", "day").orderBy("fetched_at", "response_id")
    rows = responses.withColumn("day", F.to_date("fetched_at"))
    rows = rows.withColumn("start", F.when(F.col("page") <= F.lag("page").over(in_day), place))
    so_far = Window.partitionBy("area_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = rows.groupBy("area_id", "day").agg(
        F.min(place).alias("first"), F.max(place)["page"].alias("last_page"), F.max("start").alias("last_start"))
    page_before = F.lag("last_page").over(Window.partitionBy("area_id").orderBy("day"))
    days = days.withColumn("opening", F.when(page_before.isNull() | (F.col("first.page") <= page_before), F.col("first")))
    days = days.withColumn("latest", F.last(F.coalesce("last_start", "opening"), ignorenulls=True).over(so_far))
    carried = F.lag("latest").over(Window.partitionBy("area_id").orderBy("day"))
    days = days.select("area_id", "day", F.coalesce("opening", carried).alias("carried"))
    start = F.coalesce(F.last("start", ignorenulls=True).over(in_day), "carried")
    return (rows.join(days, ["area_id", "day"]).withColumn("start", start)
            .withColumns({"crawl_id": F.col("start.response_id"), "started_at": F.col("start.fetched_at")})
            .drop("day", "start", "carried"))


def crawl_gaps(responses: DataFrame) -> DataFrame:
    """Per crawl, how many vacancies it collected of those found, and the result pages to fetch again.

    A page is to be fetched again if the crawl has no response for it or only
    one without vacancies.  What the search found, and in how many pages, is
    taken from the crawl's last response.
    """
    # Only the ids travel, not the vacancies.
    slim = responses.select("response_id", "area_id", "fetched_at", "page", "pages", "found",
                            F.array_distinct(F.transform("items", lambda i: i["id"])).alias("ids"),
                            F.exists("items", lambda i: i.isNotNull()).alias("filled"))
    items = crawls_of(slim).select("*", F.posexplode_outer("ids").alias("pos", "id"))
    crawls = items.groupBy("crawl_id", "area_id", "started_at").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("responses"),
        F.max(F.struct("fetched_at", "response_id", "found", "pages")).alias("last"),
        F.count_distinct("id").alias("distinct_vacancies"),
        F.collect_set(F.when(F.col("filled"), F.col("page"))).alias("filled"))
    asked = F.when(F.col("last.pages") > 0, F.sequence(F.lit(0), F.col("last.pages") - 1)).otherwise(
        F.array().cast("array<int>"))
    return crawls.select("crawl_id", "area_id", "started_at", "responses", "last.found", "last.pages",
                         "distinct_vacancies", F.array_except(asked, "filled").alias("refetch"))
