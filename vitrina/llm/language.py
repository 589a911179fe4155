"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit tells the
languages with a 1 from those with a 0 by the letter n-grams of a text.  A text
gets the language whose codeword fits the classifiers' answers with the least
loss, each bit weighing as much as its classifier separates; a text that fits
two codewords about equally well is flagged as ambiguous.

The classifiers are fitted from n-gram counts of all labelled texts, added up by
Spark; the counts have a fixed number of slots per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import prepare_workers, without

#: Slots that n-grams are hashed to.
SLOTS = 1 << 16

#: Predicted for texts without a letter.
UNDETERMINED = "und"

RESULT = ("lang_pred", "score", "ambiguous")


def ngram_slots(text: str) -> np.ndarray:
    """Slots of the 2- and 3-byte sequences of a text, lower-cased and set in blanks."""
    b = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    two = b[:-1] << np.uint32(8) | b[1:]
    three = (two[:-1] << np.uint32(8) | b[2:]) + np.uint32(1 << 24)
    return np.concatenate([two, three]) * np.uint32(2654435769) >> np.uint32(16)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def codewords(count: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``count`` languages.

    Up to seven languages have every distinct split into two sides as a bit;
    more languages have the best spread of a few seeded random codes.
    """
    if count <= 7:
        splits = np.arange(1, 1 << max(0, count - 1))
        return np.where(splits >> np.arange(count)[:, None] & 1, 1, -1)
    draw = np.random.default_rng(5)
    bits = 12 * int(np.ceil(np.log2(count)))

    def spread(code: np.ndarray) -> int:
        return int((code @ code.T - bits * 2 * np.eye(count)).max())

    return min((draw.choice([-1, 1], (count, bits)) for _ in range(50)), key=spread)


@dataclass
class LanguageModel:
    """Languages, their codewords, and a weight per slot and bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    gap: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """From n-gram counts, one row per language.  Languages weigh alike, whatever their share."""
        code = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
        weights = (np.log(share.T @ ones / np.maximum(1, ones.sum(axis=0)) + 1e-12)
                   - np.log(share.T @ zeros / np.maximum(1, zeros.sum(axis=0)) + 1e-12))
        typical = share @ weights
        high = np.where(code > 0, typical, np.inf).min(axis=0, initial=np.inf)
        low = np.where(code < 0, typical, -np.inf).max(axis=0, initial=-np.inf)
        return cls(languages, code, weights.astype(np.float32), (high + low) / 2, np.maximum(1e-6, (high - low) / 2))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether a second language fits about as well."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        slots = ngram_slots(text)
        total = sum(self.weights[slots[k:k + 65536]].sum(axis=0, dtype=float) for k in range(0, len(slots), 65536))
        margin = np.clip((total / len(slots) - self.middle) / self.gap, -4, 4)
        loss = np.log1p(np.exp(-2 * self.code * margin)) @ (self.gap / self.gap.sum())
        fit = np.exp(-8 * (loss - loss.min()))
        best = int(loss.argmin())
        second = float(np.sort(fit)[-2])
        return self.languages[best], float(fit[best] / fit.sum()), second > 0.8


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit the classifiers on all rows of ``labelled`` (text, lang) with both values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                text, lang = text.as_py(), lang.as_py()
                if has_letter(text):
                    slots = counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                    slots += np.bincount(ngram_slots(text), minlength=SLOTS)
        for lang, slots in counts.items():
            used = np.flatnonzero(slots)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(slots[used])], ["lang", "slot", "n"])

    prepare_workers(labelled)
    sums = (labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(run, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), SLOTS))
    counts[np.searchsorted(languages, sums["lang"]), sums["slot"]] = sums["n"]
    return LanguageModel.fit(languages, counts)


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter."""

    @F.arrow_udf("boolean")
    def lettered(texts: pa.Array) -> pa.Array:
        return pa.array([has_letter(t.as_py()) for t in texts], pa.bool_())

    prepare_workers(docs)
    return docs.filter(lettered("text"))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to ``docs``, judging by the text alone.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text under a model that saw no labels.  Columns of those names are replaced.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double,ambiguous:boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        columns = zip(*(model.predict(t.as_py()) for t in texts)) if len(texts) else ([], [], [])
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], RESULT)

    # Spark would otherwise judge a text again for every filter on the result.
    judge = judge.asNondeterministic()
    prepare_workers(docs)
    kept = without(docs, RESULT)
    return docs.select(*kept, judge("text").alias("judged_language")).select(*kept, "judged_language.*")
