"""Vacancy salary analytics: averages, maxima, salary bands.

Vacancy documents carry ``salary struct<from, to, currency, gross>``; either
bound may be NULL and currencies are not converted.  Bands are a range join
(a vacancy is in the band its ``from`` falls in and in the band its ``to``
falls in), expressed as an equi-join on a computed band key so no nested-loop
join ever runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


BAND_START = 20_000
BAND_WIDTH = 10_000
# Maximum reported for a table without any rows.
EMPTY_TABLE_MAX = 100_000
# Bands generated per spine row before the second explode; bounds the array
# any single row holds even when one salary bound is absurdly large.
_SPINE_CHUNK = 4_096


def salary_from() -> Column:
    return F.col("salary.from")


def salary_to() -> Column:
    return F.col("salary.to")


def salary_value() -> Column:
    """Midpoint when both bounds exist, else the bound that does; NULL otherwise."""
    f, t = salary_from().cast("double"), salary_to().cast("double")
    return (F.when(f.isNotNull() & t.isNotNull(), (f + t) / 2.0)
            .when(f.isNotNull(), f)
            .otherwise(t))


def salary_top() -> Column:
    """Larger bound of one vacancy; ``greatest`` skips NULLs."""
    return F.greatest(salary_from(), salary_to())


def average_salary(vacancies: DataFrame, by: Iterable[str] = ("snapshot",)) -> DataFrame:
    """Mean salary value per group and the number of values it averages."""
    value = salary_value()
    return vacancies.groupBy(*by).agg(
        F.count(value).alias("values_counted"),
        F.avg(value).alias("average_salary"))


def max_salary(vacancies: DataFrame, by: Iterable[str] = ("snapshot",)) -> DataFrame:
    """Row count and largest salary bound per group (NULL when all are NULL)."""
    by = list(by)
    agg = vacancies.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                     F.max(salary_top()).alias("max_salary"))
    if not by:
        # A global maximum over an empty table reports the default ceiling.
        agg = agg.select("rows", F.when(F.col("rows") == 0, F.lit(EMPTY_TABLE_MAX))
                         .otherwise(F.col("max_salary")).cast("bigint").alias("max_salary"))
    return agg


def _band_of(bound: Column, start: int, width: int) -> Column:
    return F.when(bound >= start,
                  (F.floor((bound - F.lit(start)) / F.lit(width)) * width + start).cast("bigint"))


def band_memberships(vacancies: DataFrame, start: int = BAND_START, width: int = BAND_WIDTH,
                     by: Iterable[str] = ("snapshot",), keep: Iterable[str] = ("id", "name")) -> DataFrame:
    """One row per (vacancy row, band) where either bound falls in the band.

    A row lands in at most two bands, and once per band when both bounds
    fall in the same one.  Pure projection plus explode: no shuffle.
    """
    bands = F.array_distinct(F.filter(
        F.array(_band_of(salary_from(), start, width), _band_of(salary_to(), start, width)),
        lambda b: b.isNotNull()))
    return vacancies.select(*by, *keep, F.explode(bands).alias("band_low"))


def fill_band_gaps(bands: DataFrame, values: dict[str, Column], start: int = BAND_START,
                   width: int = BAND_WIDTH, by: Iterable[str] = ("snapshot",)) -> DataFrame:
    """Add the empty bands below each group's highest populated band.

    ``bands`` has one row per populated band (``by``, ``band_low`` and the
    columns named in ``values``); ``values`` gives each column's value for an
    empty band.  A window over the small per-group band list finds, for each
    populated band, the gap below it; the row then emits the gap's empty
    bands and itself.  Gaps are emitted in chunks of bounded size, so one
    absurd salary cannot build a giant array, and no second pass over the
    vacancies or join is needed.  The highest populated band of a group is
    the band of its largest bound, so the result covers every band from
    ``start`` up to that bound.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy("band_low")
    prev = F.coalesce(F.lag("band_low").over(w), F.lit(start - width).cast("bigint"))
    gaps = bands.select("*", ((F.col("band_low") - prev) / width - 1).cast("bigint").alias("_n"),
                        (prev + width).alias("_from"))
    last_chunk = F.floor(F.col("_n") / _SPINE_CHUNK).cast("bigint")
    chunks = gaps.select("*", last_chunk.alias("_k"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_c"))
    lo = F.col("_c") * _SPINE_CHUNK
    hi = F.least(lo + _SPINE_CHUNK, F.col("_n")) - 1
    names = list(values)
    empty_idx = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    empties = F.transform(empty_idx, lambda i: F.struct(
        (F.col("_from") + i * width).cast("bigint").alias("band_low"),
        *[values[n].alias(n) for n in names]))
    itself = F.struct(F.col("band_low"), *[F.col(n) for n in names])
    # The band itself goes out with the last chunk of its gap.
    n_empty = F.greatest(hi - lo + 1, F.lit(0))
    rows = F.filter(F.concat(empties, F.array(itself)),
                    lambda x, i: (i < n_empty) | (F.col("_c") == F.col("_k")))
    return chunks.select(*by, F.explode(rows).alias("_b")).select(*by, "_b.*")


def _band_range(width: int) -> Column:
    return F.concat(F.col("band_low").cast("string"), F.lit(" - "),
                    (F.col("band_low") + width).cast("string"))


def _default_bands(vacancies: DataFrame, start: int, width: int, by: list[str]) -> DataFrame:
    """The empty bands up to the default ceiling, with NULL groups."""
    kinds = {f.name: f.dataType for f in vacancies.schema.fields}
    lows = vacancies.sparkSession.range(start, EMPTY_TABLE_MAX + 1, width, 1)
    return lows.select(*[F.lit(None).cast(kinds[c]).alias(c) for c in by], F.col("id").alias("band_low"),
                       F.lit(0).cast("bigint").alias("count"))


def salary_band_counts(vacancies: DataFrame, start: int = BAND_START, width: int = BAND_WIDTH,
                       by: Iterable[str] = ("snapshot",)) -> DataFrame:
    """Band counts per group, empty bands included with 0; no member lists.

    A table without rows gives the bands up to the default ceiling, with NULL groups.
    """
    by = list(by)
    if vacancies.isEmpty():
        full = _default_bands(vacancies, start, width, by)
    else:
        counts = (band_memberships(vacancies, start, width, by, keep=())
                  .groupBy(*by, "band_low").agg(F.count(F.lit(1)).alias("count")))
        full = fill_band_gaps(counts, {"count": F.lit(0).cast("bigint")}, start, width, by)
    return full.select(*by, "band_low", _band_range(width).alias("range"), "count")


def salary_bands(vacancies: DataFrame, start: int = BAND_START, width: int = BAND_WIDTH,
                 by: Iterable[str] = ("snapshot",)) -> DataFrame:
    """Bands with their count and ``(id, name)`` members, empty bands with 0 and [].

    One pass over the vacancies gathers counts and members.  A band's member list
    grows with the data; for very large snapshots use :func:`salary_band_counts`
    or :func:`band_memberships` instead.
    """
    by = list(by)
    empty = F.array().cast("array<struct<id:string,name:string>>")
    if vacancies.isEmpty():
        full = _default_bands(vacancies, start, width, by).withColumn("members", empty)
    else:
        members = (band_memberships(vacancies, start, width, by).groupBy(*by, "band_low")
                   .agg(F.count(F.lit(1)).alias("count"), F.collect_list(F.struct("id", "name")).alias("members")))
        full = fill_band_gaps(members, {"count": F.lit(0).cast("bigint"), "members": empty}, start, width, by)
    return full.select(*by, "band_low", _band_range(width).alias("range"), "count", "members")


def salary_by_area_group(vacancies: DataFrame, area_groups: DataFrame,
                         by: Iterable[str] = ("snapshot",)) -> DataFrame:
    """Average salary per group and country, matching ``area.id`` to the flattened tree.

    ``area_groups`` has ``area_id, country_id, country_name``; it is a
    small dimension, which Spark broadcasts by its measured size; beyond that
    size, adaptive execution splits the area that holds a large share of rows.  Unmatched vacancies fall under a NULL country.
    """
    by = list(by)
    dims = area_groups.select("area_id", "country_id", "country_name")
    joined = vacancies.join(dims, vacancies["area.id"] == dims["area_id"], "left")
    value = salary_value()
    return joined.groupBy(*by, "country_id", "country_name").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count(value).alias("with_salary"),
        F.avg(value).alias("average_salary"))


def approx_median_salary(vacancies: DataFrame, by: Iterable[str] = ("snapshot",),
                         accuracy: int = 10_000) -> DataFrame:
    """Exact value count and approximate median salary value per group."""
    value = salary_value()
    return vacancies.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias("median"))
