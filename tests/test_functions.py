"""Column cleaners on the documented edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrina.functions.text import (discount_from_text, first_number, metro_from_location,
                                    price_from_text, rating_from_text)


def run(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_prices(spark):
    got = run(spark, price_from_text, ["10 999 ₽", "20 000 руб.", "15,000", "1 299,50", "100 м²", "abc", "",
                                       None, "99999999999999999999"])
    assert got == [10999, 20000, 15000, 129950, 100, 0, 0, None, None]


def test_discounts(spark):
    assert run(spark, discount_from_text, ["-43%", "−43%", "%", None]) == ["-43", "43", "", None]


@pytest.mark.parametrize("dialect,values,expected", [
    ("dns", ["4,5", "n/a", " 4.5 ", "4.5d", None], [4.5, None, 4.5, None, None]),
    ("citilink", ["4, 9", "n/a", None], [4.9, 0.0, 0.0]),
    ("wildberries", ["4.8", "4,8", "n/a"], [4.8, 4.0, 0.0]),
    ("ozon", ["4.8", "", "4,8"], [4.8, 0.0, None]),
])
def test_ratings(spark, dialect, values, expected):
    assert run(spark, lambda c: rating_from_text(c, dialect), values) == expected


def test_review_counts(spark):
    assert run(spark, first_number, ["(27)", "1 113", "1 113 оценок", "нет", None, ""]) == [
        27, 1, 1, None, None, None]


def test_metro(spark):
    got = run(spark, metro_from_location, ["м. Сокол, 5 мин", "Москва, Физтех", "Зеленоград", None, "",
                                           "м.  Речной вокзал , 22 мин."])
    assert got == ["Сокол", "осква", "", "", "", "Речной вокзал"]
