"""Benchmark passages, centroid clusters and periodic runs against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from vitrina.llm import centroids, contamination, periods

DOCS, ITEMS = "doc_id long, text string, key string, start int", "item_id long, text string, phrase string"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def passages(docs: list[tuple], items: list[tuple], length: int = 10) -> list[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    known: dict[tuple, set] = {}
    for item, text, *_ in items:
        if words := word.findall(lowered(text)):
            for k in range(max(1, len(words) - length + 1)):
                known.setdefault(tuple(words[k:k + length]), set()).add("" if item is None else str(item))
    out = []
    for doc, text, *_ in docs:
        words, hit, found = word.findall(lowered(text)), set(), set()
        for size in {len(p) for p in known}:
            for k in range(len(words) - size + 1):
                if own := known.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(contamination, "MOST_WORDS", 4)
    monkeypatch.setattr(contamination, "MOST_PHRASES", 50)
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["Ab", "b", "c", "é", "É", "x9", "zz", "the", "of", "Q"]) for _ in range(n))
    items = [(k, text(draw.choice([1, 3, 9, 10, 11, 40])), "") for k in range(10)]
    items += [(3, "a " * 12, ""), (None, "c c", ""), (40, None, ""), (41, "..", ""), (42, "not there at all", "")]
    docs = [(k, f"{text(draw.choice([0, 5, 60, 300]))}, {draw.choice(items)[1]} {text(5)}", "", 0) for k in range(40)]
    docs += [(99, None, "", 0), (99, "", "", 0), (None, "A " * 50, "", 0), (None, "A " * 50, "", 0), (7, "Ab", None, None)]
    found = contamination.find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr)
    assert got == passages(docs, items)


def test_words_of_a_passage_in_another_order_are_near(spark):
    words = [f"w{k}" for k in range(12)]
    docs = [(1, " ".join(words), "", 0), (2, " ".join(reversed(words)), "", 0), (3, " filler".join(words * 2)[:40], "", 0)]
    found = contamination.find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(5, " ".join(words), "")], ITEMS))
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: (["5"], []), 2: ([], ["5"]), 3: ([], [])}


def test_passages_of_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs, items = spark.createDataFrame([(1, "a b", "", 0)], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert contamination.find_items(no_docs, items).collect() == []
    assert [tuple(r) for r in contamination.find_items(docs, no_items).collect()] == [(1, 2, 0, [], [])]


def lloyd(rows: list[tuple], k: int, rounds: int) -> tuple[dict, list]:
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    middle, values = np.array([r[1] for r in first]), np.array([r[1] for r in rows])
    nearest = lambda: ((values[:, None] - middle[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = nearest().argmin(axis=1)
        for number in range(len(middle)):
            if (own == number).any():
                middle[number] = values[own == number].sum(axis=0) // (own == number).sum()
    apart = nearest()
    return {r[0]: (int(a), int(d)) for r, a, d in zip(rows, apart.argmin(axis=1), apart.min(axis=1))}, middle.tolist()


@pytest.mark.parametrize("count", [3, 500])
def test_clusters_equal_plain_rounds(spark, count):
    draw = random.Random(count)
    rows = [(k, [draw.randint(-900, 900) // (1 + k % 3 * 20) for _ in range(6)]) for k in range(count)]
    rows += [(1000 + k, rows[1][1]) for k in range(count // 2)]  # many equal vectors
    odd = [(-1, None), (-2, [1, 2]), (-3, [None] * 6), (-4, [2 ** 40] * 6), (-5, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<long>, own string").repartition(5)
    found = centroids.cluster_vectors(table, k=5, rounds=4, dimensions=6)
    vectors, middle = lloyd(rows, 5, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.vectors.collect()} == vectors
    assert found.centroids == middle


def test_clusters_of_nothing(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert found.vectors.collect() == [] and found.centroids == []


def test_pivot_bounds_never_exceed_distances():
    draw = np.random.default_rng(1)
    vectors, middle = draw.integers(-2 ** 27, 2 ** 27, (400, 8)), draw.integers(-2 ** 27, 2 ** 27, (5, 8))
    vectors[:5] = middle
    pivots = centroids.Pivots(vectors[3:9])
    exact = np.sqrt(((vectors[:, None] - middle[None]) ** 2).sum(axis=2).astype(float))
    bounds = pivots.bounds(pivots.distances(vectors), pivots.distances(middle))
    assert (bounds <= exact).all() and bounds.max() > 0


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(draw: random.Random) -> str:
    count, kinds = draw.choice([0, 1, 11, 12, 13, 40, 150]), draw.choice([1, 2, 3, 8, 50])
    words = [str(draw.randrange(kinds)) for _ in range(count)]
    if count > 12 and draw.random() < 0.6:
        period, start = draw.randint(1, count // 3), draw.randrange(count // 2)
        for k in range(start + period, count - draw.randrange(5)):
            words[k] = words[k - period]
    return " ".join(words)


@pytest.mark.parametrize("group, tried", [(1 << 18, 1 << 21), (60, 50)])
def test_runs_equal_brute_force(monkeypatch, group, tried):
    monkeypatch.setattr(periods, "WORDS", group)
    monkeypatch.setattr(periods, "TRIED", tried)
    draw = random.Random(group)
    texts = [periodic_text(draw).encode() for _ in range(300)] + [None]
    done = 0
    for words in periods.groups(texts):
        runs, kept = periods.collapse(words)
        for k, own in enumerate(words):
            expected = plain_runs(own)
            assert [tuple(r[1:]) for r in runs.tolist() if r[0] == k] == expected
            gone = {i for s, n, p in expected for i in range(s + p, s + n)}
            assert kept[k] == b" ".join(w for i, w in enumerate(own) if i not in gone)
            done += 1
    assert done == len(texts)


def test_runs_of_odd_rows(spark):
    long = "ab cd " * 400_000
    rows = [(1, None, "x"), (1, "", "x"), (2, " \n", None), (3, "é " * 12 + "end", "x"), (3, "é " * 12 + "end", "x"), (None, long, "x")]
    found = periods.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    assert got == [(0, [(0, 800_000, 2)], "ab cd"), (1, [], ""), (1, [], ""), (2, [], ""),
                   (3, [(0, 12, 1)], "é end"), (3, [(0, 12, 1)], "é end")]
    assert periods.find_runs(spark.createDataFrame([], "text string")).collect() == []
