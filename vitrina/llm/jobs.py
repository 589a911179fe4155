"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.centroids import LARGEST, cluster_vectors
from vitrina.llm.common import word_count
from vitrina.llm.contamination import find_items
from vitrina.llm.inner_products import top_products, usable
from vitrina.llm.language import fit_languages, identify
from vitrina.llm.mixing import mix
from vitrina.llm.neighbours import nearest_neighbours
from vitrina.llm.packing import pack
from vitrina.llm.periods import find_runs
from vitrina.llm.pitman_yor import fit, score
from vitrina.llm.repeats import remove_repeats
from vitrina.llm.secrets import find_secrets
from vitrina.llm.simhash import near_duplicates
from vitrina.llm.warc import describe_records, read_records, write_archive
from vitrina.session import job_dir
from vitrina.tables import read_table

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def remainder(doc_id: str, modulus: int) -> Column:
    """Fold of a document: CRC-32 of its id, written as text, by ``modulus``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus, F.lit(0))


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the pattern findings."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", written), ",").alias("spans"), count("random").alias("n_random"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, most=3)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes of every document."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix(sized, SOURCE_WEIGHTS, size=F.col("words")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from fitting."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", remainder("doc_id", 4) == 2)
    model = fit_languages(docs.filter("NOT held_out"))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from fitting."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    model = fit(docs.withColumn("learn", ~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    trimmed = remove_repeats(read_table(spark, tables_dir, "documents"), length=400)
    return trimmed.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, payloads once, rebuild their records, and report what these hold."""
    folder = job_dir(spark, "web_archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return describe_records(read_records(spark, folder))


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others, in whole numbers."""
    # As whole numbers, NaN and infinity would pass for finite.
    vectors = read_table(spark, tables_dir, "embeddings").filter(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth, by cosine."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_file(), length=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padded_length")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items, and a digest of these items."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings in whole numbers, with each vector's distance to its centroid."""
    # As whole numbers, NaN and infinity would pass for finite.
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * 1024, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    vectors = read_table(spark, tables_dir, "embeddings").filter(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", whole).alias("vector"))
    found = cluster_vectors(vectors, k=8, rounds=10, dimensions=64, seed=3)
    digests = spark.createDataFrame(list(enumerate(found.centroids)), "cluster int, centroid array<long>").select(
        "cluster", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    inertia = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    about = F.broadcast(digests.join(inertia, "cluster").crossJoin(total))  # a row for each centroid
    return found.vectors.join(about, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def repetition_report(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without repetitions."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    found = find_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
