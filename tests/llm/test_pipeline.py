"""Steps of the corpus pipeline on made-up documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitrina.llm.jobs import tokenizer_file
from vitrina.llm.packing import Encoder

A = "the river runs past the old mill and down to the quiet sea where boats wait for the evening tide"
B = "every morning she opened the small shop on the corner and set fresh bread in the bright front window"


def test_every_text_survives_shared_ids(spark):
    rows = [(1, A, "x"), (5, A, "x"), (5, B, "x"), (7, B, "x"), (None, A, "x"), (None, "lone text", None), (9, None, "x"),
            (8, " ", "x"), (7, "twice the same", "x"), (7, "twice the same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, A, "x"), (5, B, "x"), (None, "lone text", None), (8, " ", "x"), (7, "twice the same", "x")], key=str)


def test_columns_of_any_name_pass_every_step(spark):
    names = ["score", "lang_pred", "size", "repetition", "source_size", "target", "taken", "row", "document", "code", "draw"]
    docs = spark.createDataFrame([(k, t, "en", "s", *[-7.5] * len(names)) for k, t in enumerate((A, B))],
                                 "doc_id long, text string, lang string, source string, "
                                 + ", ".join(f"{n} double" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert docs.columns[4:] == names
    assert sorted(tuple(r) for r in docs.collect()) == [(k, t, "en", "s", *[-7.5] * len(names)) for k, t in enumerate((A, B))]


def test_steps_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


@pytest.mark.parametrize("text", [" " * 1_200_000 + "x", "a\n" + "\n" * 1_200_000, "x  y" + "\t " * 600_000, "ab " * 700_000])
def test_very_long_white_space_is_encoded_like_the_tokenizer_file(text):
    encoder = Encoder(tokenizer_file())
    assert encoder.encode(text).tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


def test_long_texts_pass_every_step(spark):
    texts = [f"{A} " * 30_000 + B, A + " " * 1_100_000 + B, "plain words of one more document"]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert {r.doc_id for r in docs.select(F.col("doc_id")).distinct().collect()} == {0, 1, 2}
