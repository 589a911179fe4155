"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's 64-bit fingerprint is the bitwise majority of its shingles' hashes.
Two fingerprints that differ in at most three bits agree in one of four equal
bands, so each distinct fingerprint is sent to four groups, one per band, with
that band rotated to the front.  Within a group the codes are sorted by Gray
rank.  Runs of neighbours that share their leading bits form the nodes of a
hierarchy; pairs of nodes are compared from the top, adding up the differences
of the newly shared bits, and a pair beyond the limit is dropped with all codes
below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrina.llm.common import prepare_workers, settle
from vitrina.llm.components import connected_components

#: Codes in a group above which it is divided by further bands.
CROWDED = 1_000_000

#: Bits that each level of the hierarchy adds.
STEP = 8

#: Node pairs compared at once.
PAIRS = 1 << 21


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    Words are lower-cased (A-Z) and lie between ASCII white space.  A bit is
    set if it is set in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle, len(words))
    grams = [joined[a:b - 1] for a, b in zip([0, *ends], ends[size - 1:])]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(seed)), ">u8", len(grams))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(grams)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    prepare_workers(docs)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """Place of a code in the Gray sequence: each bit is the parity of the bits from it upwards."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def by_next_band(codes: DataFrame, fixed: int) -> tuple[DataFrame, int]:
    """One row per code and band: the bits after the first ``fixed`` form four bands,
    each in turn rotated to stand right behind the fixed ones."""
    rest = 64 - fixed
    width = rest // 4
    mask = F.lit((1 << rest) - 1 if fixed else -1)
    low = F.col("code").bitwiseAND(mask)
    turned = [low] + [
        F.shiftleft(low, k * width).bitwiseOR(F.shiftrightunsigned(low, rest - k * width)).bitwiseAND(mask)
        for k in (1, 2, 3)]
    rows = F.explode(F.array(*[
        F.struct((F.col("turn") * 4 + k).alias("turn"),
                 F.col("code").bitwiseAND(F.bitwise_not(mask)).bitwiseOR(t).alias("code"))
        for k, t in enumerate(turned)]))
    return codes.select(rows.alias("band"), "node").select("band.*", "node"), fixed + width


class GrayIndex:
    """Hierarchy over codes in Gray order; ``groups`` numbers the groups to search in."""

    def __init__(self, groups: np.ndarray, codes: np.ndarray, fixed: int) -> None:
        self.groups, self.codes = groups, codes
        new = np.r_[True, groups[1:] != groups[:-1]]
        self.depths = [fixed, *range(fixed + STEP, 64, STEP), 64]
        self.starts = []
        for depth in self.depths:
            top = codes >> np.uint64(64 - depth)
            self.starts.append(np.flatnonzero(new | np.r_[True, top[1:] != top[:-1]]))

    def pairs(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all code pairs of a group that differ in at most ``most`` bits."""
        roots = np.arange(len(self.starts[0]))
        todo = [(0, roots, roots, np.zeros(len(roots), np.int64))]
        while todo:
            level, a, b, apart = todo.pop()
            if level == len(self.depths) - 1:
                yield self.starts[level][a[a != b]], self.starts[level][b[a != b]]
                continue
            below = self.starts[level + 1]
            first = np.r_[np.searchsorted(below, self.starts[level]), len(below)]
            wide = first[b + 1] - first[b]
            n = (first[a + 1] - first[a]) * wide
            total = np.cumsum(n)
            if total[-1] > PAIRS and len(a) > 1:
                cut = min(max(1, int(np.searchsorted(total, total[-1] // 2))), len(a) - 1)
                todo += [(level, a[:cut], b[:cut], apart[:cut]), (level, a[cut:], b[cut:], apart[cut:])]
                continue
            pair = np.repeat(np.arange(len(a)), n)
            k = np.arange(total[-1]) - np.repeat(total - n, n)
            i, j = first[a][pair] + k // wide[pair], first[b][pair] + k % wide[pair]
            once = (a[pair] != b[pair]) | (i <= j)
            pair, i, j = pair[once], i[once], j[once]
            fresh = np.uint64((1 << (64 - self.depths[level])) - (1 << (64 - self.depths[level + 1])))
            differ = np.bitwise_count((self.codes[below[i]] ^ self.codes[below[j]]) & fresh)
            apart = apart[pair] + differ
            near = apart <= most
            if near.any():
                todo.append((level + 1, i[near], j[near], apart[near]))


def spanning_links(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what ``pairs`` connect: every item to its group's first."""
    label = np.arange(size)
    for i, j in pairs:
        while True:
            x, y = label[i], label[j]
            if (x == y).all():
                break
            low = np.minimum(x, y)
            np.minimum.at(label, x, low)
            np.minimum.at(label, y, low)
            while (label[label] != label).any():
                label = label[label]
    joined = np.flatnonzero(label != np.arange(size))
    return joined, label[joined]


def search_groups(codes: DataFrame, fixed: int, most: int) -> DataFrame:
    """Links (a, b) that connect the near codes of each group of equal ``fixed`` leading bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            index = GrayIndex(rows[0], rows[1].view(np.uint64), fixed)
            i, j = spanning_links(rows.shape[1], index.pairs(most))
            return pa.RecordBatch.from_arrays([pa.array(rows[2][i]), pa.array(rows[2][j])], ["a", "b"])

        for batch in batches:
            if len(batch):
                held.append(np.stack([c.to_numpy() for c in batch.columns]))
            if sum(h.shape[1] for h in held) >= 200_000:
                rows = np.concatenate(held, axis=1)
                top = rows[1].view(np.uint64) >> np.uint64(64 - fixed)
                cuts = np.flatnonzero((top[1:] != top[:-1]) | (rows[0][1:] != rows[0][:-1]))
                held = [rows]
                if len(cuts):
                    held = [rows[:, cuts[-1] + 1:]]
                    yield links(np.ascontiguousarray(rows[:, :cuts[-1] + 1]))
        if held:
            yield links(np.concatenate(held, axis=1))

    key = F.shiftrightunsigned("code", 64 - fixed)
    return (codes.select(F.col("turn").cast("long").alias("turn"), "code", "node")
            .repartition("turn", key).sortWithinPartitions("turn", gray_rank(F.col("code")))
            .mapInArrow(run, "a long, b long"))


def near_links(nodes: DataFrame, most: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between the nodes of ``nodes`` (code, node) whose codes differ in
    at most ``most`` (up to 3) bits, as far as needed to connect them.

    A group with more than ``crowded`` codes is divided by the next four bands
    of its remaining bits, which again loses no pair.
    """
    if not 0 <= most <= 3:
        raise ValueError("four bands find differences of up to 3 bits")
    prepare_workers(nodes)
    rows, fixed, found = nodes.select(F.lit(0).alias("turn"), "code", "node"), 0, None
    while True:
        rows, fixed = by_next_band(rows, fixed)
        key = F.shiftrightunsigned("code", 64 - fixed).alias("key")
        large = None
        if fixed < 43:  # beyond, a group has at most 2 ** 21 distinct codes
            large = settle(rows.groupBy("turn", key).count().filter(F.col("count") > crowded).drop("count"))
            large = None if large.isEmpty() else large
        here = rows if large is None else rows.withColumn("key", key).join(large, ["turn", "key"], "left_anti")
        links = search_groups(here, fixed, most)
        found = links if found is None else found.union(links)
        if large is None:
            return found
        rows = rows.withColumn("key", key).join(large, ["turn", "key"], "left_semi").select("turn", "code", "node")


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Group the documents (doc_id, text) whose fingerprints are linked.

    Two fingerprints link when at most ``most`` bits differ; groups are closed
    under links.  Returns doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group.  Texts without words have
    fingerprint zero and link like any other.  Every row is judged by its own text,
    also if others share its doc_id; a NULL doc_id takes no part and has a NULL
    component_id.  Other columns are ignored.
    """
    prints = settle(fingerprints(docs, shingle))
    nodes = settle(prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_links(nodes.filter("node IS NOT NULL"), most, crowded))
    labels = settle(nodes.join(groups, "node", "left")
                    .select(F.col("code").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")))
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """One row of every group of near duplicates among the rows of ``docs`` (doc_id, text).

    Rows are grouped by their texts alone, as in ``near_duplicates``.  The row with
    the smallest doc_id stays, one without a doc_id only if all are; the rest is
    decided by digests of the row, so that reruns agree.  NULL, empty and wordless
    texts form one group.  All columns are kept as they are.
    """
    prepare_workers(docs)

    @F.arrow_udf("bigint")
    def code(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text"),
                   F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("others"))
    prints = settle(docs.select(row.alias("row"), code("text").alias("code")).groupBy("code").agg(F.min("row").alias("row")))
    groups = connected_components(near_links(prints.select("code", F.col("code").alias("node")), most))
    first = settle(prints.join(groups, F.col("code") == F.col("node"), "left")
                   .groupBy(F.coalesce("component", "code")).agg(F.min("row").alias("row")).select("row"))
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row.alias("row")).join(
        first, "row", "left_semi").dropDuplicates(["row"])
    return kept.select(*[F.col("doc")[c].alias(c) for c in docs.columns])
