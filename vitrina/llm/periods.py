"""Periodic runs: stretches of a text whose words repeat with a fixed period.

Two words of a run that lie one period apart start equal stretches, so runs are
found by asking how far two positions of a text agree (their common extension).
An index answers that in constant time: only the suffixes at the places of a
difference cover are sorted, any two positions reach two of these places in the
same few steps, and a sparse table holds the shortest agreement between
neighbours in sorted order.  For every period a grid of positions is tried whose
width makes sure that a run contains one of them; over all periods that is about
n log n positions for n words.

The index holds a bounded number of words of whole texts at a time; a longer text
is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import prepare_workers, without

#: Every difference of two positions occurs between these places modulo COVER.
COVER, PLACES = 13, np.array([0, 1, 3, 9])
#: Shortest run in words.
SHORTEST = 12
#: Words indexed together, and grid positions tried together.
WORDS, TRIED = 1 << 18, 1 << 21

_PLACE = np.full(COVER, -1)
_PLACE[PLACES] = np.arange(len(PLACES))
#: Steps after which positions with these remainders are both at sampled places.
_STEPS = np.array([[next(s for s in range(COVER) if _PLACE[(a + s) % COVER] >= 0 and _PLACE[(b + s) % COVER] >= 0)
                    for b in range(COVER)] for a in range(COVER)])

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Extensions:
    """How far the words from two positions on agree; ``texts`` numbers the text of each word.

    Every text must end with a code of its own, so that no agreement crosses its end.
    """

    def __init__(self, codes: np.ndarray, texts: np.ndarray) -> None:
        self.codes = np.r_[codes, -1 - np.arange(2 * COVER)]
        places = np.arange(len(codes) + COVER)
        places = places[_PLACE[places % COVER] >= 0]
        ranks = self._sorted_starts(places, np.r_[texts, np.full(COVER, texts[-1] + 1)])
        levels, width = [ranks], len(PLACES)
        while ranks.max() + 1 < len(places):  # twice as many words each time, until no two suffixes are equal
            after = np.zeros(len(places), np.int64)
            after[:-width] = ranks[width:] + 1
            ranks = np.unique(ranks * (len(places) + 1) + after, return_inverse=True)[1]
            levels.append(ranks)
            width *= 2
        order = np.empty(len(places), np.int64)
        order[ranks] = np.arange(len(places))
        self.ranks = ranks
        self.shortest = [self._neighbours(order[:-1], order[1:], levels, places)]
        while 2 ** len(self.shortest) <= len(places) - 1:
            last, half = self.shortest[-1], 2 ** (len(self.shortest) - 1)
            self.shortest.append(np.minimum(last[:-half], last[half:]))

    def _sorted_starts(self, places: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Ranks of the places by their text and their first COVER words."""
        codes = self.codes - self.codes.min()
        bits = int(codes.max()).bit_length()
        keys = [texts[places].astype(np.int64)]
        for first in range(0, COVER, 62 // bits):
            key = np.zeros(len(places), np.int64)
            for step in range(first, min(COVER, first + 62 // bits)):
                key = (key << bits) | codes[places + step]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(places), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        ranks = np.empty(len(places), np.int64)
        ranks[order] = np.cumsum(new)
        return ranks

    def _neighbours(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Words on which neighbours in sorted order agree."""
        total = np.zeros(len(a), np.int64)
        for level in reversed(range(len(levels))):
            step = np.where(levels[level][a] == levels[level][b], len(PLACES) << level, 0)
            a, b = a + step, b + step
            total += step // len(PLACES) * COVER
        return total + self._compare(places[a], places[b], np.full(len(a), COVER))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words on which two positions agree, by looking at up to ``most`` of them."""
        agreed, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(COVER):
            left = left[most[left] > step]
            left = left[self.codes[a[left] + step] == self.codes[b[left] + step]]
            if not len(left):
                break
            agreed[left] += 1
        return agreed

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that agree from the positions ``a`` and ``b`` on; a differs from b."""
        steps = _STEPS[a % COVER, b % COVER]
        agreed = self._compare(a, b, steps)
        far = np.flatnonzero(agreed == steps)
        if len(far):
            a, b = a[far] + steps[far], b[far] + steps[far]
            a = self.ranks[a // COVER * len(PLACES) + _PLACE[a % COVER]]
            b = self.ranks[b // COVER * len(PLACES) + _PLACE[b % COVER]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                table = self.shortest[k]
                agreed[far[at]] += np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return agreed


def grid(starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, period, grid width and position of all grid positions, in bounded groups."""
    periods = np.where(lengths >= SHORTEST, lengths // 2, 0)
    text = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum(period, SHORTEST - period)
    count = (lengths[text] - period - 1) // width + 1
    total = np.cumsum(count)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + TRIED, "right")))
        own = np.repeat(np.arange(first, last), count[first:last])
        place = np.arange(len(own)) - np.repeat(total[first:last] - count[first:last] - (total[first - 1] if first else 0),
                                                count[first:last])
        yield text[own], period[own], width[own], starts[text[own]] + place * width[own]
        first = last


def runs_of(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order.

    ``codes`` holds the texts' words one after another, each text closed by a code of its own.
    """
    found = [np.empty((0, 4), np.int64)]
    agree = None
    for text, period, width, at in grid(starts, lengths):
        same = np.flatnonzero(codes[at] == codes[at + period])
        if not len(same):
            continue
        if agree is None:
            agree = Extensions(codes, np.repeat(np.arange(len(lengths)), lengths + 1))
        text, period, width, at = text[same], period[same], width[same], at[same]
        right = agree(at, at + period)
        # So many words before the position must belong to the run as well.
        back = np.maximum(0, np.maximum(SHORTEST, 2 * period) - period - right)
        keep = np.flatnonzero((back < width) & (at - back >= starts[text]))
        text, period, width, at, right, back = (x[keep] for x in (text, period, width, at, right, back))
        within = agree(at - back, at - back + period) >= back
        before = np.maximum(at - width, starts[text])
        earlier = (at - width >= starts[text]) & (agree(before, before + period) >= width)  # its first position counts
        keep = np.flatnonzero(within & ~earlier)
        text, period, width, at, right, low = (x[keep] for x in (text, period, width, at, right, back))
        high = np.minimum(width - 1, at - starts[text])
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = agree(at - middle, at - middle + period) >= middle
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        found.append(np.stack([text, at - low - starts[text], low + period + right, period], axis=1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the smallest period gives the same stretch again.
    first = np.r_[True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1)][:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def groups(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """Words of whole texts, about WORDS of them at a time."""
    group, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if group and size + len(words) > WORDS:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def collapse(texts: list[list[bytes]]) -> tuple[np.ndarray, list[bytes]]:
    """Runs of the texts, and the texts without the repetitions in them."""
    lengths = np.array([len(words) for words in texts])
    codes = np.empty(lengths.sum() + len(texts), np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    is_word = np.ones(len(codes), bool)
    is_word[starts + lengths] = False
    flat = np.empty(lengths.sum(), object)
    flat[:] = [word for words in texts for word in words]
    codes[is_word], known = pd.factorize(flat)
    codes[~is_word] = len(known) + np.arange(len(texts))
    runs = runs_of(codes, starts, lengths)
    change = np.zeros(len(codes) + 1, np.int64)
    begin = starts[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    dropped = np.cumsum(change) > 0
    kept = []
    repeating = set(runs[:, 0].tolist())
    for k, words in enumerate(texts):
        if k in repeating:
            words = [w for w, gone in zip(words, dropped[starts[k]:starts[k] + lengths[k]].tolist()) if not gone]
        kept.append(b" ".join(words))
    return runs, kept


def find_runs(docs: DataFrame) -> DataFrame:
    """Add the periodic runs of ``text`` and the text without their repetitions to ``docs``.

    A run is a stretch of at least 12 words, and of at least twice its smallest
    period, that no neighbouring word continues.  Words lie between ASCII white
    space.  ``runs`` (start, length, period in words; by start, then period) lists
    all of them; ``collapsed`` joins the words outside of every run's repetitions,
    that is all behind its first period, by single spaces.  NULL and empty texts
    have no runs and an empty ``collapsed``.  Every row counts by itself, repeated
    ones too; existing columns of these names are replaced.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        sizes, values, kept = [], [np.empty((0, 3), np.int64)], []
        for group in groups(texts.cast(pa.binary()).to_pylist()):
            runs, texts_left = collapse(group)
            sizes.append(np.bincount(runs[:, 0], minlength=len(group)))
            values.append(runs[:, 1:])
            kept += texts_left
        columns = [pa.array(column) for column in np.concatenate(values).T]
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(RUNS.value_type)))
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    prepare_workers(docs)
    others = without(docs, ["runs", "collapsed"])
    return docs.select(*[F.col(f"`{c}`") for c in others], found("text").alias("found")).select(
        *[F.col(f"`{c}`") for c in others], "found.runs", "found.collapsed")
