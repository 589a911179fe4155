"""Pack documents into fixed-length token sequences: concatenate and cut.

The documents' tokens form one long stream, cut into windows of equal length.
A first pass tokenizes every document once and stores the ids; the token totals
of its partitions, summed up in order, give each partition its place in the
stream.  A second pass walks through each partition from that place and cuts at
the window borders.  A document that crosses a border leaves one record on
either side.  Only the last sequence can need padding.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm.common import prepare_workers, settle

#: How the byte-level tokenizer splits a text before it merges bytes, but for white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"

#: The last blank before a word belongs to the word.
SPACES = r"\s+(?!\S)|\s+"

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long, padded_length long")


class Encoder:
    """Token ids of texts by a byte-level BPE vocabulary, given as a file of ranks.

    The tokenizers file of the same name, beside it, has the added tokens; it
    encodes the texts that contain one, and those with very long white space, on
    which the faster encoder's pattern runs out of stack.  Texts without two
    white-space characters in a row are split by a simpler, faster pattern that
    gives the same pieces.
    """

    DOUBLE, LONG = re.compile(r"\s\s"), re.compile(r"\s{5000}")

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.exact, self.simple = (
            tiktoken.Encoding(name, pat_str=SPLIT + spaces, mergeable_ranks=ranks, special_tokens={})
            for name, spaces in (("exact", SPACES), ("simple", r"\s+")))
        self.whole_path = os.path.splitext(path)[0] + ".json"
        with open(self.whole_path, encoding="utf-8") as whole:
            added = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.kind = np.dtype("<u2" if max([*ranks.values(), *added.values()]) < 1 << 16 else "<u4")

    @cached_property
    def whole(self) -> Tokenizer:
        return Tokenizer.from_file(self.whole_path)

    def encode(self, text: str) -> np.ndarray:
        double = self.DOUBLE.search(text)
        if self.added.search(text) or (double and self.LONG.search(text)):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, self.kind)
        chosen = self.exact if double else self.simple
        return np.array(chosen.encode_ordinary(text), self.kind)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, tokens (count) and ids (binary) of every document, ``end_id`` last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        end = np.array([end_id], encoder.kind).tobytes()
        width = encoder.kind.itemsize
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                ids = [encoder.encode(t or "").tobytes() + end for t in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(i) // width for i in ids], pa.int64()),
                     pa.array([width] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                    ["doc_id", "tokens", "width", "ids"])

    prepare_workers(docs)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, tokens long, width int, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the concatenated tokens of ``docs`` into sequences of ``length``.

    ``docs`` needs doc_id and text; other columns are ignored.  ``tokenizer`` is a
    file of ranks with the tokenizers file (.json) beside it.  A NULL or empty
    text is just the end token.  Returns one row per piece of a document:
    doc_id, start (its document's tokens before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset (in the sequence) and
    padded_length: the length to pad the sequence to, which is ``length``
    unless the sequence's own is a power of two.  Repeated rows are packed
    separately; an empty table gives no rows.
    """
    stored = settle(tokenize(docs, tokenizer, end_id)).withColumn("part", F.spark_partition_id())
    totals = sorted(stored.groupBy("part").agg(F.sum("tokens")).collect())
    ends = list(accumulate(t for _, t in totals))
    starts = {p: e - t for (p, t), e in zip(totals, ends)}
    total = ends[-1] if ends else 0
    last, rest = divmod(total, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for row in batch.slice(first, 500).to_pylist():
                    at = starts[row["part"]] if at is None else at
                    ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                    done = 0
                    while done < len(ids):
                        sequence, offset = divmod(at, length)
                        n = min(length - offset, len(ids) - done)
                        padded = rest if sequence == last and rest & (rest - 1) == 0 else length
                        rows.append((row["doc_id"], done, n, ids[done:done + n].tobytes(), len(ids),
                                     sequence, offset, padded))
                        done, at = done + n, at + n
                names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
                kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return stored.mapInArrow(run, PIECE_SCHEMA)
