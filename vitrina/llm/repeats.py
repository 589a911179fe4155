"""Remove long strings that occur more than once in a corpus, by suffix sorting.

A byte is removed if it lies in a string of ``length`` bytes that also starts
somewhere else.  Sorting every suffix of a large corpus is not needed to find
these strings.  Every text is marked at anchors: places where the hash of the
next ``GRAM`` bytes is the smallest in some window.  The choice depends on the
window's bytes alone, so two equal strings of the full length have an anchor at
the same distance from their starts.  Only the surroundings of anchors that occur
more than once have to be compared.

The surroundings are sorted twice, by what follows the anchor and by what comes
before it, read backwards.  Sorting is deep-shallow: a multikey quicksort, eight
bytes at a time, orders the suffixes to a shallow depth; groups that still share
a long prefix are ordered by a blind trie, which looks only at the bytes where
its branches part.  From the two orders and their common prefix lengths follows
for every start before an anchor whether the string there occurs again.

The surroundings of a very common anchor are too many to sort in one task.  They
are compared through hashes that Spark counts: a range of starts is settled as a
whole when the bytes of all its strings occur again, given up when not even the
bytes that they share do, and divided otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import prepare_workers, written

#: Bytes hashed at an anchor.
GRAM = 100

#: Bytes of a text that are marked at once.
PIECE = 1 << 21

#: Bytes that the multikey quicksort looks at.
SHALLOW = 16

#: Suffixes sorted together.
TOGETHER = 8_000

#: Places of an anchor above which its surroundings are not sorted in one task: sorting moves
#: fewer bytes than counting hashes, and takes about 5 KB of a task's memory for each place.
CROWDED = 50_000

#: Parts that an undecided range of starts is divided into.
PARTS = 8

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hasher:
    """Hashes of any byte ranges of a text, from running sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, text: bytes) -> None:
        if len(self.powers) <= len(text):
            size = 2 * len(text) + 1
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(Hasher, name, np.multiply.accumulate(steps))
        data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(data * self.powers[:len(text)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def sliding(values: np.ndarray, width: int, kind: np.ufunc, filler: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values."""
    n = len(values)
    rows = np.full(-(-n // width) * width, filler, np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    ahead = kind.accumulate(rows, axis=1).ravel()
    behind = kind.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return kind(behind[:n - width + 1], ahead[width - 1:n])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, hashes of their grams, and of their surroundings.

    A long text is marked piece by piece.  A piece is read with its margins, on
    which the choice of its anchors and their surroundings depend.
    """
    found = []
    for at in range(0, max(1, len(text)), PIECE):
        begin = max(0, at - 2 * length)
        places, *hashes = marks(text[begin:at + PIECE + 2 * length], length)
        own = (places >= at - begin) & (places < at - begin + PIECE)
        found.append((places[own] + np.int32(begin), *(h[own] for h in hashes)))
    return tuple(np.concatenate(x) for x in zip(*found))


def marks(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchors`` of a text in one piece."""
    if len(text) < length:
        empty = np.zeros(0, np.uint64)
        return empty.astype(np.int32), empty, empty
    hasher, window = Hasher(text), length - GRAM + 1
    at = np.arange(len(text) - GRAM + 1)
    grams = hasher.ranges(at, at + GRAM)
    least = sliding(grams, window, np.minimum, (1 << 64) - 1)
    padded = np.zeros(len(grams) + window - 1, np.uint64)
    padded[window - 1:window - 1 + len(least)] = least
    chosen = np.flatnonzero(sliding(padded, window, np.maximum, 0) == grams)
    start, end = np.maximum(0, chosen - length + GRAM), np.minimum(len(text), chosen + length)
    around = mixed(hasher.ranges(start, end) + (chosen - start).astype(np.uint64) * BASE)
    return chosen.astype(np.int32), grams[chosen], around


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Branch:
    """Inner node of a blind trie: the depth of a byte, and where each of its values leads."""

    def __init__(self, depth: int, to: dict) -> None:
        self.depth, self.to = depth, to


def blind_trie(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Order of the strings, and what each shares with the one before it.

    Leaves are lists of equal strings.  The bytes between two branches are not
    stored: a new string first follows its bytes at the branches down to any
    leaf, and what it shares with that leaf tells where it belongs.
    """

    def byte(string: bytes, depth: int) -> int:
        return string[depth] if depth < len(string) else -1

    def leaf(node: Branch | list[int], string: bytes = b"") -> list[int]:
        while isinstance(node, Branch):
            node = node.to.get(byte(string, node.depth)) or next(iter(node.to.values()))
        return node

    root: Branch | list[int] = [0]
    for k, string in enumerate(strings[1:], 1):
        near = leaf(root, string)
        if strings[near[0]] == string:
            near.append(k)
            continue
        shared = common(string, strings[near[0]])
        above, node = None, root
        while isinstance(node, Branch) and node.depth < shared:
            above, node = node, node.to[byte(string, node.depth)]
        if isinstance(node, Branch) and node.depth == shared:
            node.to[byte(string, shared)] = [k]
            continue
        split = Branch(shared, {byte(strings[leaf(node)[0]], shared): node, byte(string, shared): [k]})
        if above is None:
            root = split
        else:
            above.to[byte(string, above.depth)] = split

    order, lcp, todo = [], [], [(root, 0)]
    while todo:
        node, before = todo.pop()
        if isinstance(node, Branch):
            children = [node.to[b] for b in sorted(node.to)]
            todo += [(c, node.depth) for c in children[:0:-1]] + [(children[0], before)]
        else:
            order += node
            lcp += [before] + [len(strings[node[0]])] * (len(node) - 1)
    return order, lcp


def deep_shallow(groups: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings within ``groups``, and what each shares with the one before it.

    The common length is -1 where a group begins.
    """
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8")
    heads = heads.reshape(len(strings), -1).astype(np.uint64)
    order = np.lexsort([*heads.T[::-1], groups])
    new_group = np.r_[True, groups[order][1:] != groups[order][:-1]]
    new_head = new_group | np.r_[True, (heads[order][1:] != heads[order][:-1]).any(axis=1)]
    shared = np.full(len(strings), -1)
    starts = np.flatnonzero(new_head).tolist()
    for start, end in zip(starts, [*starts[1:], len(strings)]):
        if end - start > 1:
            own = order[start:end]
            inner, lcp = blind_trie([strings[k] for k in own])
            order[start:end] = own[inner]
            shared[start:end] = lcp
        shared[start] = -1 if new_group[start] else common(strings[order[start - 1]], strings[order[start]])
    return order, shared


def classes(groups: np.ndarray, strings: list[bytes], depth: int) -> np.ndarray:
    """For every string and length up to ``depth``, a number that equal prefixes of a group share; -1 if too short."""
    order, shared = deep_shallow(groups, strings)
    lengths = np.arange(depth + 1)
    out = np.empty((len(strings), depth + 1), np.int32)
    out[order] = np.cumsum(shared[:, None] < lengths, axis=0, dtype=np.int32)
    out[np.array([len(s) for s in strings])[:, None] < lengths] = -1
    return out


def repeated_starts(groups: np.ndarray, before: list[bytes], after: list[bytes], often: np.ndarray,
                    reach: int) -> np.ndarray:
    """Whether the string that starts 0 to ``reach`` bytes before each anchor occurs again.

    ``before`` holds the bytes before the anchors, backwards, ``after`` those
    behind their grams; ``often`` marks surroundings that occur more than once.
    """
    left, right = classes(groups, before, reach), classes(groups, after, reach)[:, ::-1]
    present = (left >= 0) & (right >= 0)
    rows = len(groups)
    found = present & often[:, None]
    for step in range(reach + 1):
        key = left[:, step].astype(np.int64) * (rows + 1) + right[:, step]
        _, place, count = np.unique(np.where(present[:, step], key, -1), return_inverse=True, return_counts=True)
        found[:, step] |= present[:, step] & (count[place] > 1)
    return found


def runs(starts: np.ndarray, length: int) -> list[list[int]]:
    """Byte ranges relative to the anchor that repeated strings cover; ``starts`` by distance before it."""
    edges = np.flatnonzero(np.diff(np.r_[0, starts.astype(np.int8), 0]))
    return [[int(-last + 1), int(-first + length)] for first, last in zip(edges[::2], edges[1::2])]


def compare(contexts: DataFrame, length: int) -> DataFrame:
    """Ranges (lo, hi) around each anchor that strings repeated elsewhere cover."""
    reach = length - GRAM

    def solve(rows: list[dict]) -> pa.RecordBatch:
        _, groups = np.unique(np.array([r["gram"] for r in rows]), return_inverse=True)
        found = repeated_starts(groups, [r["before"] for r in rows], [r["after"] for r in rows],
                                np.array([r["often"] for r in rows]), reach)
        return pa.RecordBatch.from_arrays(
            [pa.array([r["gram"] for r in rows], pa.int64()), pa.array([r["around"] for r in rows], pa.int64()),
             pa.array([runs(f, length) for f in found], pa.list_(pa.list_(pa.int32())))],
            ["gram", "around", "ranges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["gram"], row["around"]) == (held[-1]["gram"], held[-1]["around"]):
                    continue
                if len(held) >= TOGETHER and row["gram"] != held[-1]["gram"]:
                    yield solve(held)
                    held = []
                held.append(row)
        if held:
            yield solve(held)

    return (contexts.repartition("gram").sortWithinPartitions("gram", "around")
            .mapInArrow(run, "gram long, around long, ranges array<array<int>>"))


def compare_crowded(contexts: DataFrame, length: int) -> DataFrame:
    """The result of ``compare``, without gathering the surroundings of an anchor in one task."""
    reach = length - GRAM
    lo, hi = F.col("span.lo"), F.col("span.hi")
    first = lambda name, n: F.substring(F.col(name), F.lit(1), n)
    key = lambda before, after: F.xxhash64("gram", lo, hi, first("before", before), first("after", after))
    open_spans = contexts.withColumn("spans", F.array(F.struct(F.lit(0).alias("lo"), F.lit(reach).alias("hi"))))
    width, found = reach + 1, []
    while width > 1:
        width = -(-width // PARTS)
        divided = F.flatten(F.transform("spans", lambda s: F.transform(
            F.sequence(s["lo"], s["hi"], F.lit(width)),
            lambda x: F.struct(x.alias("lo"), F.least(s["hi"], x + width - 1).alias("hi")))))
        complete = (F.length("before") >= hi) & (F.length("after") >= reach - lo)
        parts = written(open_spans.withColumn("span", F.explode(divided))
                       .filter((F.length("before") >= lo) & (F.length("after") >= reach - hi))
                       .select("gram", "around", "span", F.when(F.col("often"), 2).otherwise(1).alias("weight"),
                               key(lo, reach - hi).alias("core"), F.when(complete, key(hi, reach - lo)).alias("hull")))

        def again(name: str) -> DataFrame:
            return written(parts.filter(F.col(name).isNotNull()).groupBy(name)
                          .agg(F.sum("weight").alias("n"), F.min("around").alias("witness"))
                          .filter("n > 1").drop("n"))

        parts = written(parts.join(again("core").drop("witness"), "core").join(again("hull"), "hull", "left")
                       .select("gram", "around", "span", "witness"))
        found.append(parts.filter("witness IS NOT NULL")
                     .select("gram", "around", F.array(-hi, length - lo).alias("range")))
        # One of the settled surroundings stays, as others may share some of its strings.
        spans = parts.filter("witness IS NULL OR witness = around").groupBy("gram", "around").agg(F.collect_list("span").alias("spans"))
        open_spans = contexts.join(spans, ["gram", "around"])
    # All ranges of an anchor hold its gram, so together they are one range.
    return reduce(DataFrame.union, found).groupBy("gram", "around").agg(
        F.array(F.array(F.min(F.col("range")[0]), F.max(F.col("range")[1]))).alias("ranges"))


def merged(ranges: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def repeated_ranges(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges of every text that repeated strings cover: text_key and ranges.

    ``docs`` has doc_id, text (not NULL) and text_key, a digest of the text.
    Texts without such ranges are missing.
    """
    reach = length - GRAM

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode() for t in batch.column(2)]
            found = [anchors(t, length) for t in texts]
            lists = [pa.array([len(t) for t in texts], pa.int32())]
            lists += [pa.array([f[0] for f in found], pa.list_(pa.int32()))]
            lists += [pa.array([f[k].view(np.int64) for f in found], pa.list_(pa.int64())) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists],
                                             ["text_key", "doc_id", "n_bytes", "at", "gram", "around"])

    marked = (docs.select("text_key", "doc_id", "text").filter(F.octet_length("text") >= length)
              .mapInArrow(mark, "text_key binary, doc_id long, n_bytes int, at array<int>, gram array<long>, "
                                "around array<long>"))
    # Copies of a text are marked alike: keep one and their number.
    texts = written(marked.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_bytes").alias("n_bytes"),
        F.first("at").alias("at"), F.first("gram").alias("gram"), F.first("around").alias("around"))
        .withColumn("text_id", F.monotonically_increasing_id()))
    keys = texts.select("text_id", "text_key", "doc_id")
    places = (texts.select("text_id", "copies", "n_bytes", F.explode(F.arrays_zip("at", "gram", "around")).alias("a"))
              .select("text_id", "copies", "n_bytes", "a.*"))
    grams = written(places.groupBy("gram").agg(
        F.sum("copies").alias("n"), (F.min("around") != F.max("around")).alias("varied"),
        (F.count("*") > CROWDED).alias("crowded"))
        .filter("n > 1").select("gram", "varied", "crowded"))
    repeated = written(places.join(grams, "gram"))

    # Where all surroundings of an anchor are equal, they are repeated as a whole.
    start, end = F.greatest(F.lit(0), F.col("at") - reach), F.least("n_bytes", F.col("at") + length)
    alike = (repeated.filter("NOT varied").select("text_id", start.alias("lo"), end.alias("hi"))
             .filter(F.col("hi") - F.col("lo") >= length))

    # Elsewhere one example of each kind of surroundings is compared with the others.
    varied = repeated.filter("varied").select("text_id", "copies", "at", "gram", "around", "crowded")
    examples = (varied.groupBy("gram", "around", "crowded")
                .agg((F.sum("copies") > 1).alias("often"), F.min(F.struct("text_id", "at")).alias("example"))
                .select("example.text_id", F.struct("example.at", "gram", "around", "often", "crowded").alias("place"))
                .groupBy("text_id").agg(F.collect_list("place").alias("places"))
                .join(keys, "text_id").drop("text_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "around", "often", "crowded", "before", "after"]
        kind = pa.schema([("gram", pa.int64()), ("around", pa.int64()), ("often", pa.bool_()), ("crowded", pa.bool_()),
                          ("before", pa.binary()), ("after", pa.binary())])
        for batch in batches:
            for part in range(0, len(batch), 200):
                rows = []
                for row in batch.slice(part, 200).to_pylist():
                    text = row["text"].encode()
                    for p in row["places"]:
                        at = p["at"]
                        rows.append((p["gram"], p["around"], p["often"], p["crowded"],
                                     text[max(0, at - reach):at][::-1], text[at + GRAM:at + length]))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], kind)

    same = (docs["text_key"] == examples["text_key"]) & docs["doc_id"].eqNullSafe(examples["doc_id"])
    contexts = docs.join(examples, same).select("text", "places").mapInArrow(
        cut, "gram long, around long, often boolean, crowded boolean, before binary, after binary")
    if grams.filter("varied AND crowded").isEmpty():
        covered = compare(contexts, length)
    else:
        contexts = written(contexts)
        covered = compare(contexts.filter("NOT crowded"), length).union(
            compare_crowded(contexts.filter("crowded"), length))
    covered = written(covered.filter(F.size("ranges") > 0))
    differing = (varied.join(covered, ["gram", "around"])
                 .select("text_id", "at", F.explode("ranges").alias("r"))
                 .select("text_id", (F.col("at") + F.col("r")[0]).alias("lo"), (F.col("at") + F.col("r")[1]).alias("hi")))
    return (alike.union(differing).groupBy("text_id").agg(F.collect_set(F.array("lo", "hi")).alias("ranges"))
            .join(keys, "text_id").select("text_key", "ranges"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every repeated string of at least ``length`` bytes out of the texts.

    ``docs`` needs doc_id and text.  Texts are UTF-8 bytes, NULL an empty one;
    matches never cross documents, may overlap, and are judged on the input.
    Rows that share a doc_id are separate documents, and so are copies, which
    lose all their bytes if long enough.  Returns doc_id, n_bytes, removed (the
    cut byte ranges, merged) and kept (the remaining bytes).
    """
    if length <= GRAM:
        raise ValueError(f"strings must be longer than {GRAM} bytes")
    prepare_workers(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.unhex(F.md5("text")))
    ranges = written(repeated_ranges(texts, length))

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                removed, kept, size = [], [], []
                for text, found in zip(rows.column(1), rows.column(2)):
                    text = text.as_py().encode()
                    spans = merged(found.as_py() or [])
                    edges = [0, *[x for s in spans for x in s], len(text)]
                    removed.append(spans)
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    size.append(len(text))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(size, pa.int64()),
                     pa.array(removed, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(ranges, "text_key", "left").select("doc_id", "text", "ranges").mapInArrow(
        trim, "doc_id long, n_bytes long, removed array<array<int>>, kept binary")
