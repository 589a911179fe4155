"""Prepare the documents of a folder for training, from raw texts to packed tokens.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept, and the folder of the tables; its result is written and
read back as the next step's input.  Every step but the last returns the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import language, mixing, packing, secrets, simhash
from vitrina.llm.common import word_count
from vitrina.llm.jobs import SOURCE_WEIGHTS, tokenizer_file
from vitrina.session import job_dir
from vitrina.tables import read_table


def whole_rows(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, so that none clashes with what a step adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the identified language into ``lang`` and drop texts that have none (no letter, or NULL).

    Without any labelled text to learn from, ``lang`` stays as it is.  Repeated
    rows are judged alike; an empty table stays empty.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return language.with_letters(docs)
    found = language.identify(docs.select(whole_rows(docs), "text"), model).filter(
        F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*[(F.col("lang_pred") if c == "lang" else F.col("document")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id.

    Every row is judged by its own text, so a text stays even if its doc_id is
    used twice.  Texts without words, NULL included, form one group.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, most=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a placeholder and count ``n_chars`` anew.

    All documents stay; NULL and empty texts stay as they are, repeated rows are masked alike.
    """
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A NULL source is one of its own.  NULL and empty texts have no words to take
    and are left out; repeated rows are separate documents.
    """
    # Documents are drawn by id and text, so that reruns agree even where an id is used twice.
    sized = docs.select(whole_rows(docs), F.xxhash64("doc_id", "text").alias("doc_id"), "source",
                        word_count(F.col("text")).alias("words"))
    mixed = mixing.repeat_documents(mixing.mix(sized, SOURCE_WEIGHTS, size=F.col("words")))
    return mixed.select(*[F.col("document")[c].alias(c) for c in docs.columns])


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 1,024.

    A NULL or empty text gives its end token only; repeated rows are packed separately.
    """
    return packing.pack(docs, tokenizer_file(), length=1024, end_id=0)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
