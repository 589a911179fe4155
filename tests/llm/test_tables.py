"""Vector search, web archive, source mixing and the whole pipeline against brute force."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitrina.llm import inner_products, jobs, mixing, neighbours, warc

VECTORS = "vec_id long, vector array<double>, extra string"


def some_vectors(count: int, seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    rows = [(k, [float(draw.randint(-900, 900)) for _ in range(24)], "x") for k in range(count)]
    same = rows[3][1]
    rows += [(count + k, list(same), "copy") for k in range(40)]
    return rows + [(-1, None, None), (-2, [1.0, None], ""), (-3, [float("nan")] * 24, ""), (-5, [math.inf], ""),
                   (None, same, ""), (-10, [0.0] * 24, "zero"), (-20, [5.0, 7.0], "short")]


def padded(vector: list[float]) -> np.ndarray:
    return np.array(vector + [0.0] * (24 - len(vector)))


def usable(rows: list[tuple]) -> dict[int, np.ndarray]:
    return {k: padded(v) for k, v, _ in rows if k is not None and v and all(x is not None and math.isfinite(x) for x in v)}


def ranked(found) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("block, bands, share", [(4096, 256, 1 << 15), (32, 256, 7), (16, 3, 20)])
def test_products_equal_brute_force(spark, monkeypatch, block, bands, share):
    monkeypatch.setattr(inner_products, "SHARE", share)
    monkeypatch.setattr(inner_products, "BLOCK", block)
    monkeypatch.setattr(inner_products, "BANDS", bands)
    rows = some_vectors(300)
    vectors = usable(rows)
    found = ranked(inner_products.top_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0))
    expected = {q: sorted(((int(v @ vectors[q]), k) for k, v in vectors.items() if k != q), key=lambda x: (-x[0], x[1]))
                for q in vectors if q % 10 == 0}
    assert found == {q: [(k, s) for s, k in best[:10]] for q, best in expected.items()}


def test_products_beyond_double_precision(spark):
    rows = [(k, [2.0 ** 30 + k, 3.0, 2.0 ** 29 - 1], "") for k in range(12)]
    found = ranked(inner_products.top_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0, k=3))
    product = lambda k: sum(int(a) * int(b) for a, b in zip(rows[0][1], rows[k][1]))
    assert found == {0: [(k, product(k)) for k in (11, 10, 9)]}


def test_neighbours_reach_recall_and_order_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 60)
    monkeypatch.setattr(neighbours, "LONGEST", 50)
    rows = some_vectors(1500)
    vectors = {k: v for k, v in usable(rows).items() if v.any()}
    found = ranked(neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0))
    hits = total = 0
    for q in (k for k in vectors if k % 10 == 0):
        cosine = {k: float(v @ vectors[q] / math.sqrt(v @ v) / math.sqrt(vectors[q] @ vectors[q]))
                  for k, v in vectors.items() if k != q}
        best = sorted(cosine, key=lambda k: (-round(cosine[k], 12), k))[:5]
        assert len(found[q]) == 5 and all(abs(s - cosine[k]) < 1e-12 for k, s in found[q])
        hits, total = hits + len(set(best) & {k for k, _ in found[q]}), total + 5
    assert hits / total >= 0.9
    copies = [k for k in range(1500, 1540)]
    assert [k for k, _ in found[1510]] == [3, *copies[:4]]


def test_products_leave_out_embeddings_that_are_not_finite(spark, tmp_path):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [math.nan, 9.0]), (3, [math.inf, 1.0]), (4, [-math.inf, 1.0]),
            (5, [None, 9.0]), (6, None), (100, [math.nan, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert ranked(jobs.largest_products(spark, str(tmp_path))) == {0: [(1, 5 * 1024 ** 2)]}


def test_unlabelled_documents_stay_in_the_corpus(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !", None), (4, "", None), (5, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[4]]


def test_recall_with_many_more_lists_than_the_beam(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 20)  # 512 lists
    vectors = neighbours.unit(np.random.default_rng(1).normal(size=(10_000, 64)))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = ranked(neighbours.nearest_neighbours(rows, F.col("vec_id") % 200 == 0))
    best = {q: set(np.argsort(-(vectors @ vectors[q]))[1:6].tolist()) for q in range(0, 10_000, 200)}
    assert sum(len(b & {k for k, _ in found[q]}) for q, b in best.items()) / (5 * len(best)) >= 0.9


def test_graph_finds_the_lists_within_the_ratio():
    draw = np.random.default_rng(2)
    centroids, asked = (neighbours.unit(draw.normal(size=(n, 16))) for n in (900, 70))
    asked[0] = centroids[5]
    graph = neighbours.CentroidGraph.build(centroids)
    for ratio, least in ((1.05, 1), (1.35, 8), (5.0, 1)):
        hits = total = 0
        for own, q in zip(graph.within(asked * 3, ratio, least).to_pylist(), asked):
            distance = np.sqrt(np.maximum(0, 2 - 2 * centroids @ q))
            near = set(np.flatnonzero(distance <= ratio * distance.min() + 1e-9)) | set(np.argsort(distance)[:least])
            assert [x["distance"] for x in own] == sorted(x["distance"] for x in own)
            assert np.allclose([x["distance"] for x in own], distance[[x["list"] for x in own]], atol=1e-6)
            hits, total = hits + len(near & {x["list"] for x in own}), total + len(near)
        assert hits >= 0.98 * total


def test_far_lists_are_left_out_and_queries_are_shared_out(spark, monkeypatch):
    for name, value in {"LIST": 20, "FIRST": 1, "SHARE": 3, "LONGEST": 15}.items():
        monkeypatch.setattr(neighbours, name, value)
    draw = np.random.default_rng(3)
    middles = neighbours.unit(draw.normal(size=(12, 8)))
    vectors = np.repeat(middles, 50, axis=0) + 0.05 * draw.normal(size=(600, 8))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = ranked(neighbours.nearest_neighbours(rows, F.col("vec_id") % 5 == 0))
    cosine = neighbours.unit(vectors) @ neighbours.unit(vectors).T - 3 * np.eye(600)
    best = {q: set(np.argsort(-cosine[q])[:5].tolist()) for q in range(0, 600, 5)}
    assert all(len(found[q]) == 5 for q in best)
    assert sum(len(b & {k for k, _ in found[q]}) for q, b in best.items()) / (5 * len(best)) >= 0.9


def test_searches_of_few_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    two = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [2.0, 4.0], "")], VECTORS)
    for search in (inner_products.top_products, neighbours.nearest_neighbours):
        assert search(none, F.lit(True)).count() == 0
        assert {q: [k for k, _ in b] for q, b in ranked(search(two, F.lit(True))).items()} == {0: [1], 1: [0]}


PAGES = [(5, "http://a.example/", "<p>one</p>", 1), (3, "http://b.example/", "<p>one</p>", 2), (9, None, None, 3),
         (2, "http://c.example/é\r\nX: y", "", 4), (7, "http://d.example/", "<p>é\r\n\r\nWARC/1.1</p>", 5),
         (8, "http://e.example/", "<p>one</p>", 6)]


def parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and block of a record, read by the rules of WARC 1.1."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    pairs = [re.fullmatch(r"([A-Za-z-]+): *(.*)", line).groups() for line in lines]
    fields = dict(pairs)
    assert len(fields) == len(pairs) and {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= set(fields)
    assert re.fullmatch(r"<[a-z]+:[^<>\s]+>", fields["WARC-Record-ID"])
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
    size = int(fields["Content-Length"])
    assert rest[size:] == b"\r\n\r\n"
    return fields, rest[:size]


@pytest.mark.parametrize("least", [0, 5])
def test_archive_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int").repartition(3)
    folder = str(tmp_path / "archive")
    warc.write_archive(pages, folder, least)
    payloads = {k: (html or "").encode() for k, _, html, _ in PAGES}
    index = {r.page_id: r for r in warc.describe_records(warc.read_records(spark, folder)).collect()}
    assert len(index) == len(PAGES)
    for k, payload in payloads.items():
        first = min(j for j, p in payloads.items() if p == payload)
        refers = first if first != k and len(payload) >= least else None
        assert index[k].payload_bytes == len(payload) and index[k].refers_to == refers
        assert index[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert index[k].record_type == ("response" if refers is None else "revisit")
    ids = set()
    for r in warc.read_records(spark, folder).collect():
        assert r.payload == payloads[r.page_id]
        fields, block = parsed(bytes(r.record))
        ids.add(fields["WARC-Record-ID"])
        revisit = index[r.page_id].record_type == "revisit"
        assert block == (b"" if revisit else payloads[r.page_id])
        assert fields["WARC-Payload-Digest"] == f"sha1:{index[r.page_id].payload_digest}"
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == revisit
    assert len(ids) == len(PAGES)
    assert spark.read.parquet(f"{folder}/payloads").count() == len(set(payloads.values()))


def filled(sizes: dict, weights: dict, epochs: int) -> dict:
    """Plain water-filling, one source at a time."""
    target, left, free = {}, float(sum(sizes.values())), set(sizes)
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > epochs * sizes[s]}
        if not over:
            return target | {s: weights[s] * level for s in free}
        for s in over:
            target[s] = epochs * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_mix_meets_targets(spark):
    draw = random.Random(8)
    rows = [(k, "w " * draw.randint(0, 90), draw.choice(["a", "b", "b", "b", "b", "é", None, "tiny"] if k % 9 else ["b"]), k)
            for k in range(900)] + [(1000, "w " * 20000, "b", 1), (1000, "w " * 20000, "b", 1), (1001, None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    mixed = mixing.mix(docs, (5.0, 2.0, 1.0)).collect()
    assert len(mixed) == len(rows)
    names = sorted({r[2] for r in rows} - {None}) + [None]
    sizes = {s: sum((r[1] or "").count("w") for r in rows if r[2] == s) for s in names}
    expected = filled(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}, 3)
    for s in names:
        own = [r for r in mixed if r.source == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(expected[s]) for r in own)
        assert sum(r.taken for r in own) == pytest.approx(expected[s], abs=1)
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    again = mixing.mix(docs.repartition(7), (5.0, 2.0, 1.0)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix(docs.limit(0), (5.0, 2.0)).count() == 0
    assert mixing.repeat_documents(mixing.mix(docs, (5.0, 2.0, 1.0))).columns == ["doc_id", "text", "source"]


def test_pipeline_keeps_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, odd).cache()
        assert kept.columns == docs.columns
        if name == "language":
            lost = before.join(kept, "doc_id", "left_anti")
            assert lost.filter(F.regexp_count("text", F.lit(r"\p{L}")) > 0).count() == 0
    assert kept.filter(F.col("text").rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{24}")).count() == 0
    assert kept.groupBy("doc_id").count().filter("count > 1").count() == 0
    pieces = corpus_pipeline.run(spark, odd)
    total = pieces.agg(F.sum("length"), F.max("sequence_id")).first()
    assert total[0] > 0 and total[1] == (total[0] - 1) // 1024


def test_stages_accept_no_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    assert [stage(spark, docs, odd).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
