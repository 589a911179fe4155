"""Vacancy jobs: salary averages, maxima and bands per snapshot, salaries by
country of the area tree, paged API responses, and the snapshot store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import reshape
from vitrina.operators import salaries as sal
from vitrina.operators.vacancies import crawl_gaps, snapshot_changes
from vitrina.session import job_dir, shared_dir
from vitrina.sources.sinks import SNAPSHOT_OPTIONS, read_snapshot, write_snapshot
from vitrina.sources.vacancies import read_store_snapshot, snapshot_rows, store_snapshot
from vitrina.tables import read_table

# Value of one vacancy row: midpoint of both bounds, else the one present.
_VALUE_SQL = """CASE WHEN salary."from" IS NOT NULL AND salary."to" IS NOT NULL
                  THEN (salary."from" + salary."to") / 2.0
                  ELSE CAST(coalesce(salary."from", salary."to") AS DOUBLE) END"""

AVERAGE_SALARY_SQL = f"""
SELECT snapshot, count({_VALUE_SQL}) AS values_counted, avg({_VALUE_SQL}) AS average_salary
FROM vacancies GROUP BY snapshot
"""


def average_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary value per snapshot, every row counting."""
    return sal.average_salary(read_table(spark, tables_dir, "vacancies"))


MAX_SALARY_SQL = """
SELECT snapshot, count(*) AS rows, max(greatest(salary."from", salary."to")) AS max_salary
FROM vacancies GROUP BY snapshot
"""


def max_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and largest salary bound per snapshot."""
    return sal.max_salary(read_table(spark, tables_dir, "vacancies"))


SALARY_BAND_COUNTS_BY_SNAPSHOT_SQL = """
WITH m AS (
  SELECT snapshot, max(greatest(salary."from", salary."to")) AS top FROM vacancies GROUP BY snapshot
), b AS (
  SELECT snapshot, unnest(range(20000, top + 1, 10000)) AS band_low FROM m WHERE top >= 20000
)
SELECT b.snapshot, b.band_low, b.band_low || ' - ' || (b.band_low + 10000) AS range,
       count(v.snapshot) AS count
FROM b LEFT JOIN vacancies v
  ON v.snapshot = b.snapshot
 AND ((v.salary."from" >= b.band_low AND v.salary."from" < b.band_low + 10000)
   OR (v.salary."to" >= b.band_low AND v.salary."to" < b.band_low + 10000))
GROUP BY b.snapshot, b.band_low
"""


def salary_band_counts_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band counts per snapshot, empty bands included, without member lists."""
    return sal.salary_band_counts(read_table(spark, tables_dir, "vacancies"))


SALARY_BAND_MEMBERS_SQL = """
WITH m AS (
  SELECT snapshot, max(greatest(salary."from", salary."to")) AS top FROM vacancies GROUP BY snapshot
), b AS (
  SELECT snapshot, unnest(range(20000, top + 1, 10000)) AS band_low FROM m WHERE top >= 20000
)
SELECT b.snapshot, b.band_low, v.id, v.name
FROM b JOIN vacancies v
  ON v.snapshot = b.snapshot
 AND ((v.salary."from" >= b.band_low AND v.salary."from" < b.band_low + 10000)
   OR (v.salary."to" >= b.band_low AND v.salary."to" < b.band_low + 10000))
"""


def salary_band_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vacancy row and salary band it belongs to."""
    members = sal.band_memberships(read_table(spark, tables_dir, "vacancies"))
    return members.select("snapshot", "band_low", "id", "name")


SALARY_BANDS_SQL = """
WITH m AS (
  SELECT snapshot, max(greatest(salary."from", salary."to")) AS top FROM vacancies GROUP BY snapshot
), b AS (
  SELECT snapshot, unnest(range(20000, top + 1, 10000)) AS band_low FROM m WHERE top >= 20000
)
SELECT b.snapshot, b.band_low, b.band_low || ' - ' || (b.band_low + 10000) AS range,
       count(v.snapshot) AS count,
       coalesce(list({'id': v.id, 'name': v.name}) FILTER (WHERE v.snapshot IS NOT NULL), []) AS members
FROM b LEFT JOIN vacancies v
  ON v.snapshot = b.snapshot
 AND ((v.salary."from" >= b.band_low AND v.salary."from" < b.band_low + 10000)
   OR (v.salary."to" >= b.band_low AND v.salary."to" < b.band_low + 10000))
GROUP BY b.snapshot, b.band_low
"""


def salary_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary bands with counts and members per snapshot; one JSON file of bands per snapshot.

    The bands are written once, partitioned by snapshot with each snapshot in
    a single file, and returned as read back from that output.
    """
    bands = sal.salary_bands(read_table(spark, tables_dir, "vacancies"))
    out = job_dir(spark, "salary_bands")
    (bands.repartition("snapshot").sortWithinPartitions("snapshot", "band_low")
     .write.options(**SNAPSHOT_OPTIONS).partitionBy("snapshot").json(out))
    schema = ("band_low bigint, range string, count bigint, "
              "members array<struct<id:string,name:string>>, snapshot string")
    back = read_snapshot(spark, out, schema)
    return back.select("snapshot", "band_low", "range", "count", "members")


SALARY_BY_REGION_SQL = f"""
WITH tree AS (
  SELECT c.id AS country_id, c.name AS country_name, unnest(c.areas) AS region FROM areas c
), leaves AS (
  SELECT country_id, country_name,
         unnest(CASE WHEN len(coalesce(region.areas, [])) > 0
                     THEN [{{'id': x.id, 'name': x.name}} FOR x IN region.areas]
                     ELSE [{{'id': region.id, 'name': region.name}}] END) AS leaf
  FROM tree
), flat AS (SELECT country_id, country_name, leaf.id AS area_id FROM leaves)
SELECT v.snapshot, f.country_id, f.country_name, count(*) AS vacancies,
       count({_VALUE_SQL}) AS with_salary, avg({_VALUE_SQL}) AS average_salary
FROM vacancies v LEFT JOIN flat f ON v.area.id = f.area_id
GROUP BY v.snapshot, f.country_id, f.country_name
"""


def salary_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average salary per snapshot and country of the area tree."""
    tree = reshape.flatten_areas(read_table(spark, tables_dir, "areas"))
    return sal.salary_by_area_group(read_table(spark, tables_dir, "vacancies"), tree)


def approx_salary_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact value count and approximate median salary per snapshot."""
    return sal.approx_median_salary(read_table(spark, tables_dir, "vacancies"))


FLATTEN_AREA_TREE_SQL = """
WITH tree AS (
  SELECT c.id AS country_id, c.name AS country_name, unnest(c.areas) AS region FROM areas c
), leaves AS (
  SELECT country_id, country_name,
         unnest(CASE WHEN len(coalesce(region.areas, [])) > 0
                     THEN [{'id': x.id, 'name': x.name} FOR x IN region.areas]
                     ELSE [{'id': region.id, 'name': region.name}] END) AS leaf
  FROM tree
)
SELECT country_id, country_name, leaf.id AS area_id, leaf.name AS area_name FROM leaves
"""


def flatten_area_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and leaf-area pairs of the area tree."""
    return reshape.flatten_areas(read_table(spark, tables_dir, "areas"))


COLLECT_VACANCY_PAGES_SQL = """
WITH e AS (
  SELECT response_id, area_id, page, unnest(range(len(items))) AS item_pos, items FROM api_responses
)
SELECT response_id, area_id, page, CAST(item_pos AS INTEGER) AS item_pos,
       items[item_pos + 1].id AS id, items[item_pos + 1].name AS name,
       items[item_pos + 1].salary."from" AS salary_from, items[item_pos + 1].salary."to" AS salary_to,
       items[item_pos + 1].salary.currency AS currency, items[item_pos + 1].area.id AS item_area_id,
       items[item_pos + 1].employer.id AS employer_id, items[item_pos + 1].published_at AS published_at
FROM e
"""


def collect_vacancy_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate the items of all paged responses and save them as one snapshot.

    Rows are written in crawl order (area, page, place on the page) and
    returned as read back from the snapshot.
    """
    items = reshape.explode_api_pages(read_table(spark, tables_dir, "api_responses"))
    ordered = items.orderBy("area_id", "page", "response_id", "item_pos")
    path = write_snapshot(ordered, job_dir(spark, "collect_vacancy_pages"), "vacancies")
    schema = ("response_id bigint, area_id string, page int, item_pos int, id string, name string, "
              "salary_from bigint, salary_to bigint, currency string, item_area_id string, "
              "employer_id string, published_at timestamp_ntz")
    return read_snapshot(spark, path, schema)


LOAD_VACANCY_SNAPSHOT_SQL = """
SELECT id, name, salary FROM vacancies
WHERE snapshot = (SELECT snapshot FROM vacancies ORDER BY strptime(snapshot, '%d-%m-%Y') DESC LIMIT 1)
"""


def load_vacancy_snapshot(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Vacancy documents of one snapshot (the latest when none is named)."""
    rows = snapshot_rows(read_table(spark, tables_dir, "vacancies"), snapshot)
    return rows.select("id", "name", "salary")


def vacancy_store_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/vitrina/vacancy_store"


STORE_VACANCY_SNAPSHOT_SQL = """
SELECT snapshot, id, name, salary FROM vacancies
WHERE snapshot = (SELECT snapshot FROM vacancies ORDER BY strptime(snapshot, '%d-%m-%Y') DESC LIMIT 1)
"""


def store_vacancy_snapshot(spark: SparkSession, tables_dir: str, snapshot: str | None = None,
                           store: str | None = None) -> DataFrame:
    """Load one snapshot into the snapshot-partitioned store, replacing only that partition.

    Without ``snapshot`` the latest snapshot of the table is stored.  Returns
    the stored partition as read back.
    """
    vacancies = read_table(spark, tables_dir, "vacancies")
    if snapshot is None:
        day = F.to_date(F.col("snapshot"), "dd-MM-yyyy")
        latest = vacancies.agg(F.max(F.struct(day.alias("d"), F.col("snapshot").alias("s")))["s"]).first()
        snapshot = latest[0] if latest else None
    store = store or vacancy_store_path(spark)
    if snapshot is None:
        return spark.createDataFrame([], "snapshot string, id string, name string, "
                                         "salary struct<`from`:bigint,`to`:bigint,currency:string,gross:boolean>")
    store_snapshot(vacancies, store, snapshot)
    return read_store_snapshot(spark, store, snapshot)


SALARY_BY_CURRENCY_SQL = f"""
SELECT snapshot, salary.currency AS currency, count({_VALUE_SQL}) AS values_counted,
       avg({_VALUE_SQL}) AS average_salary
FROM vacancies WHERE salary IS NOT NULL GROUP BY snapshot, salary.currency
"""


def salary_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average salary per snapshot and currency, so different currencies are not mixed."""
    vacancies = read_table(spark, tables_dir, "vacancies").where(F.col("salary").isNotNull())
    return sal.average_salary(vacancies.withColumn("currency", F.col("salary.currency")),
                              by=["snapshot", "currency"])


VACANCY_CHANGES_SQL = """
WITH v AS (
  SELECT snapshot, try_strptime(snapshot, '%d-%m-%Y') AS day, id,
         {'from': salary."from", 'to': salary."to", 'currency': salary.currency, 'gross': salary.gross} AS salary
  FROM vacancies WHERE regexp_full_match(snapshot, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
), s AS (
  SELECT snapshot, lag(snapshot) OVER (ORDER BY day) AS previous_snapshot
  FROM (SELECT DISTINCT snapshot, day FROM v WHERE day IS NOT NULL)
), p AS (
  SELECT snapshot, id, list_sort(list(DISTINCT salary)) AS salaries FROM v WHERE day IS NOT NULL GROUP BY snapshot, id
), now AS (
  SELECT s.snapshot, s.previous_snapshot, p.id, p.salaries FROM s JOIN p USING (snapshot)
  WHERE s.previous_snapshot IS NOT NULL
), old AS (
  SELECT s.snapshot, s.previous_snapshot, p.id, p.salaries FROM s JOIN p ON p.snapshot = s.previous_snapshot
)
SELECT coalesce(now.snapshot, old.snapshot) AS snapshot,
       coalesce(now.previous_snapshot, old.previous_snapshot) AS previous_snapshot, coalesce(now.id, old.id) AS id,
       CASE WHEN old.id IS NULL THEN 'opened' WHEN now.id IS NULL THEN 'closed' ELSE 'salary' END AS change
FROM now FULL JOIN old ON now.snapshot = old.snapshot AND now.id = old.id
WHERE old.id IS NULL OR now.id IS NULL OR now.salaries <> old.salaries
"""


def vacancy_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies that opened, closed or changed their salary between successive snapshots."""
    return snapshot_changes(read_table(spark, tables_dir, "vacancies"))


VACANCY_CRAWL_GAPS_SQL = """
WITH r AS (
  SELECT *, lag(page) OVER (PARTITION BY area_id ORDER BY fetched_at, response_id) AS page_before FROM api_responses
), n AS (
  SELECT *, sum(CASE WHEN page_before IS NULL OR page <= page_before THEN 1 ELSE 0 END)
              OVER (PARTITION BY area_id ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING) AS crawl
  FROM r
), c AS (
  SELECT arg_min(response_id, (fetched_at, response_id)) AS crawl_id, area_id, min(fetched_at) AS started_at,
         count(*) AS responses, arg_max(found, (fetched_at, response_id)) AS found,
         arg_max(pages, (fetched_at, response_id)) AS pages,
         len(list_distinct(flatten(list(list_transform(items, lambda i: i.id))))) AS distinct_vacancies,
         list(page) FILTER (WHERE len(list_filter(items, lambda i: i IS NOT NULL)) > 0) AS filled
  FROM n GROUP BY area_id, crawl
)
SELECT crawl_id, area_id, started_at, responses, found, pages, distinct_vacancies,
       list_filter(range(pages), lambda p: NOT list_contains(coalesce(filled, []), p)) AS refetch
FROM c
"""


def vacancy_crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every vacancy crawl missed of the vacancies found, and which result pages to fetch again."""
    return crawl_gaps(read_table(spark, tables_dir, "api_responses"))
