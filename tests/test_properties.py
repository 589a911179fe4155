"""Property tests: invariants that must hold for any input table."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrina.functions.text import price_from_text
from vitrina.operators import salaries as sal
from vitrina.operators import stats

SETTINGS = dict(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

prices = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=200_000_000)), max_size=60)
bounds = st.one_of(st.none(), st.integers(min_value=0, max_value=400_000))


@settings(**SETTINGS)
@given(values=prices)
def test_histogram_counts_every_positive_price_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "price long")
    got = {r["bucket_order"]: r["count"] for r in
           stats.price_histogram(df, stats.AVITO_EDGES, stats.AVITO_LABELS).collect()}
    want = {}
    for v in values:
        if v is not None and v > 0:
            bucket = 1 + sum(v >= e for e in stats.AVITO_EDGES)
            want[bucket] = want.get(bucket, 0) + 1
    assert got == want


@settings(**SETTINGS)
@given(rows=st.lists(st.tuples(bounds, bounds), max_size=40), parts=st.integers(min_value=1, max_value=5))
def test_band_membership_is_at_most_two_bands_and_partition_free(spark, rows, parts):
    data = [(str(i), "v", None if f is None and t is None else (f, t, "RUR", True), "s")
            for i, (f, t) in enumerate(rows)]
    schema = ("id string, name string, salary struct<`from`:bigint,`to`:bigint,currency:string,"
              "gross:boolean>, snapshot string")
    df = spark.createDataFrame(data, schema)
    members = sal.band_memberships(df).collect()
    per_row = {}
    for m in members:
        per_row.setdefault(m["id"], []).append(m["band_low"])
    for i, (f, t) in enumerate(rows):
        want = {(b - 20000) // 10000 * 10000 + 20000 for b in (f, t) if b is not None and b >= 20000}
        assert sorted(per_row.get(str(i), [])) == sorted(want)
    one = sorted(map(tuple, sal.salary_band_counts(df.repartition(1)).collect()))
    many = sorted(map(tuple, sal.salary_band_counts(df.repartition(parts)).collect()))
    assert one == many


@settings(**SETTINGS)
@given(texts=st.lists(st.text(alphabet="0123456789 ,.₽руб²  -abc", max_size=12), max_size=30))
def test_price_text_joins_ascii_digits(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(price_from_text(df["t"])).collect()]
    want = []
    for t in texts:
        digits = re.sub(r"[^0-9]", "", t)
        want.append(int(digits) if digits and int(digits) < 2**63 else (0 if not digits else None))
    assert got == want


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=9))
def test_aggregates_do_not_depend_on_partitioning(spark, odd, parts):
    from vitrina.operators import catalog as cat
    from vitrina.tables import read_table
    listings = read_table(spark, odd, "listings")
    base = cat.with_platform(listings).withColumn("p", F.col("price"))

    def results(df):
        return (sorted(map(tuple, stats.price_summary(df, "p", by=["platform"]).collect()), key=repr),
                sorted(map(tuple, cat.segment_distribution(cat.classify_by_rules(df)).collect()), key=repr),
                sorted(map(tuple, stats.top_values(df.where("folder = 'dns/res'"), "availability",
                                                   ["loaded_at", "file_name", "position"]).collect())))
    assert results(base.repartition(parts)) == results(base.coalesce(1))
