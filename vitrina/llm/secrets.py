"""Find secrets in texts: known shapes, and strings that pass for random.

Three patterns give the base findings: assignments to a password-like name,
access keys of a known prefix, and long hexadecimal strings.  A battery of
randomness tests adds strings of other shapes.  For each long unbroken string it
infers the encoding (the smallest alphabet that holds it) and tests its
characters for uniform use (chi-squared), for the number of runs above and below
the middle of the alphabet, and for correlation between neighbours.  A string
that no test rejects is compared with ordinary writing, which uses letters like
the rest of the document and seldom changes between upper case, lower case and
digits: how likely would it look as random?  The false-discovery rate among the
strings compared is held at a fixed level in each document.
"""

from __future__ import annotations

import re
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import prepare_workers, without

#: Base findings: kind, pattern, and the fewest characters of the last group.
PATTERNS = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]{16,})"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)

#: Strings the battery looks at.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Encodings from the smallest alphabet to the largest.
ALPHABETS = (DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, DIGITS + UPPER + LOWER,
             UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_")

#: Percent of each letter from a to z in English writing; a prior for short documents.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
           6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)

#: Chance in ordinary long strings, such as paths and names in code, that a lower-case letter,
#: an upper-case letter, a digit or another character (rows) is followed by one of each (columns).
FOLLOWS = np.array([[0.80, 0.10, 0.03, 0.07], [0.40, 0.50, 0.04, 0.06], [0.10, 0.05, 0.70, 0.15], [0.55, 0.20, 0.20, 0.05]])

#: A string is random unless a test rejects that at this level.
REJECT = 0.01

#: Expected share of ordinary strings among a document's findings by the battery.
FALSE_DISCOVERIES = 0.01


def base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern, least in PATTERNS:
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least]
    return spans


def two_sided(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def randomness(places: np.ndarray, size: int) -> float:
    """Smallest p-value of the battery, times the number of tests, for alphabet places below ``size``."""
    n = len(places)
    counts = np.bincount(places, minlength=size)
    chi = size / n * float((counts ** 2).sum()) - n
    mean, var = size - 1, 2 * (size - 1) * (n - 1) / n
    free = 2 * mean ** 2 / var  # the gamma distribution with the exact mean and variance
    z = ((chi / mean) ** (1 / 3) - (1 - 2 / (9 * free))) / sqrt(2 / (9 * free))
    uniform = erfc(z / sqrt(2)) / 2

    high = places >= size // 2
    ones = int(high.sum())
    both = 2 * ones * (n - ones)
    if not both:
        return 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    runs_var = both * (both - n) / (n * n * (n - 1))
    runs_p = two_sided((runs - 1 - both / n) / sqrt(runs_var)) if runs_var > 0 else 1.0

    x = places - places.mean()
    serial = two_sided(float((x[1:] * x[:-1]).sum() / (x * x).sum()) * sqrt(n))
    return 3 * min(uniform, runs_p, serial)


def kinds_of(token: str) -> np.ndarray:
    """0 for a lower-case letter, 1 for an upper-case one, 2 for a digit, 3 for another character."""
    return np.array([0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in token])


def ordinary(token: str, size: int, letters: np.ndarray) -> float:
    """Bound on the chance that ordinary writing looks as random as ``token``.

    It is the likelihood of the token as ordinary writing, with ``letters`` as the
    shares of a to z, over that as random characters of an alphabet of ``size``.
    By Markov's inequality, ordinary writing falls below a ratio with at most that
    chance; the number of alphabets pays for the choice among them.
    """
    kinds = kinds_of(token)
    own = np.array([letters[ord(c) - ord("a")] if c.isalpha() else 0.1 if c.isdigit() else 0.25 for c in token.lower()])
    likelihood = np.log(own).sum() + np.log(FOLLOWS[kinds[:-1], kinds[1:]]).sum() + np.log(0.25)
    return float(np.exp(min(0.0, likelihood + len(token) * np.log(size) + np.log(len(ALPHABETS)))))


def random_spans(text: str) -> list[tuple[str, int, int]]:
    """Strings of a text that pass the battery, at the set false-discovery rate."""
    found = [(m.start(), m.end(), m.group().rstrip("=")) for m in CANDIDATE.finditer(text)]
    passed = []
    for start, end, token in found:
        if not token.isdigit():  # plain numbers are not secrets
            alphabet = next(a for a in ALPHABETS if set(token) <= set(a))
            if randomness(np.array([alphabet.index(c) for c in token]), len(alphabet)) >= REJECT:
                passed.append((start, end, token, len(alphabet)))
    if not passed:
        return []
    use = letter_counts(text) + LETTERS
    for _, _, token in found:
        use -= letter_counts(token)
    use = np.maximum(use, 0.05)
    chances = sorted((ordinary(token, size, use / use.sum()), start, end) for start, end, token, size in passed)
    good = [k for k, (p, _, _) in enumerate(chances, 1) if p <= FALSE_DISCOVERIES * k / len(chances)]
    return [("random", start, end) for _, start, end in chances[:max(good, default=0)]]


def letter_counts(text: str) -> np.ndarray:
    """How often each letter from a to z occurs, in either case."""
    counts = np.bincount(np.frombuffer(text.encode("ascii", "ignore"), np.uint8), minlength=128)
    return (counts[ord("a"):ord("z") + 1] + counts[ord("A"):ord("Z") + 1]).astype(float)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All findings as (kind, start, end) in code points, by start and then kind."""
    if not text:
        return []
    base = base_spans(text)
    more = [s for s in random_spans(text) if not any(b[1] <= s[1] and s[2] <= b[2] for b in base)]
    kinds = {kind: k for k, kind in enumerate([p[0] for p in PATTERNS] + ["random"])}
    return sorted(base + more, key=lambda s: (s[1], kinds[s[0]], s[2]))


def mask(text: str | None, word: str = "[SECRET]") -> str | None:
    """The text with every finding replaced by ``word``."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], word]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``docs``: kind, start and end of every finding in the whole text.

    A NULL or empty text has none.  An existing column ``secrets`` is replaced.
    """
    names = ("kind", "start", "end")

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(names, s)) for s in secret_spans(t.as_py())] for t in texts], kind)

    prepare_workers(docs)
    return docs.select(*without(docs, ["secrets"]), spans("text").alias("secrets"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder.

    NULL and empty texts stay as they are; every row is masked by itself.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) for t in texts], pa.string())

    prepare_workers(docs)
    return docs.withColumn("text", masked("text"))
