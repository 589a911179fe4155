"""Passages of benchmark items in documents, found through an inverted index of word positions.

Of every stretch of item words the rarest word in the documents leads the search:
only such words are indexed, each occurrence with its position and the words around
it.  The list of the rarest word is first intersected with that of the next rarest,
then with all others, each shifted by its place in the stretch.  All steps are
DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import written

#: A word: digits, letters from a to z in either case, and anything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Words of a text that are indexed together.
BLOCK = 64
#: Most indexed words, and most stretches of item words, that are broadcast at a time.
MOST_WORDS, MOST_PHRASES = 2_000_000, 500_000


def lower(text: Column) -> Column:
    """Lower-case A to Z, and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def phrases(items: DataFrame, length: int) -> DataFrame:
    """Every stretch of ``length`` words of the items, or all words of a shorter item: item, phrase."""
    split = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                         words(lower(F.col("text"))).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return split.select("item", F.explode(F.transform(starts, lambda k: F.slice("words", k, length))).alias("phrase")).distinct()


def rarest_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The phrases whose words all occur in ``docs``, with the rarest word (``word``, at ``place``) and the next rarest."""
    count = docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").count()
    terms = wanted.select("phrase", F.posexplode("phrase").alias("place", "word"))
    count = (count.select(lower(F.col("word")).alias("word"), "count")
             .join(terms.select("word").distinct(), "word").groupBy("word").agg(F.sum("count").alias("count")))
    ranked = (terms.join(count, "word").groupBy("phrase")
              .agg(F.array_sort(F.collect_list(F.struct("count", "word", "place"))).alias("ranked"))
              .filter(F.size("ranked") == F.size("phrase")))
    others = F.filter("ranked", lambda x: x["word"] != F.col("ranked")[0]["word"])
    return ranked.select("phrase", F.col("ranked")[0]["word"].alias("word"), F.col("ranked")[0]["place"].alias("place"),
                         F.coalesce(F.get(others, F.lit(0)), F.col("ranked")[0])["word"].alias("next"))


def parts(table: DataFrame, key: str, most: int) -> Iterator[DataFrame]:
    """``table`` in broadcast parts of about ``most`` rows."""
    number = -(-table.count() // most)
    for k in range(number):
        yield F.broadcast(table.filter(F.pmod(F.xxhash64(key), F.lit(number)) == k))


def union(tables: list[DataFrame]) -> DataFrame:
    first, *rest = tables
    for table in rest:
        first = first.union(table)
    return first


def row_key() -> Column:
    """Digest of a document's text and id; rows that share it have the same matches."""
    return F.concat(F.md5(F.coalesce("text", F.lit(""))), F.lit(":"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))


def postings(docs: DataFrame, indexed: DataFrame, reach: int) -> DataFrame:
    """Every occurrence of the indexed words: key, word, position, the words ``around`` it, how many of them lie ``before``."""
    split = docs.select(row_key().alias("key"), words(lower(F.col("text"))).alias("words"))
    begin = lambda start: F.greatest(start - reach, F.lit(0))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK)))
    blocks = F.transform(starts, lambda start: F.struct(
        start.alias("start"), F.slice("words", begin(start) + 1, start + BLOCK + reach - begin(start)).alias("words")))
    block = split.select("key", F.explode(blocks).alias("block")).select("key", "block.*")
    own = F.slice("words", F.col("start") - begin(F.col("start")) + 1, BLOCK)
    found = block.select("key", "start", "words", F.posexplode(own).alias("step", "word")).join(indexed, "word")
    position = F.col("start") + F.col("step")
    return found.select("key", "word", position.alias("position"), F.least(position, F.lit(reach)).alias("before"),
                        F.slice("words", begin(position) - begin(F.col("start")) + 1,
                                F.least(position, F.lit(reach)) + 1 + reach).alias("around"))


def find_phrases(docs: DataFrame, wanted: DataFrame, reach: int) -> DataFrame:
    """Matches of the phrases: key, phrase, start (of exact ones; else of the rarest word), exact."""
    ranked = written(rarest_words(docs, wanted))
    found = [postings(docs, part, reach) for part in parts(ranked.select("word").distinct(), "word", MOST_WORDS)]
    if not found:
        return docs.sparkSession.createDataFrame([], "key string, phrase array<string>, start int, exact boolean")
    index = written(union(found))
    pairs = index.select("*", F.explode(F.array_distinct("around")).alias("next"))
    at = F.col("before") - F.col("place") + 1
    exact = F.when(at > 0, F.slice("around", F.greatest(at, F.lit(1)), F.size("phrase")) == F.col("phrase")).otherwise(False)
    near = F.size(F.array_except("phrase", "around")) == 0
    return written(union([
        pairs.join(part, ["word", "next"]).withColumn("exact", exact).filter(F.col("exact") | near)
        .select("key", "phrase", F.when(F.col("exact"), F.col("position") - F.col("place"))
                .otherwise(F.col("position")).alias("start"), "exact")
        for part in parts(ranked, "phrase", MOST_PHRASES)]))


def find_items(docs: DataFrame, items: DataFrame, length: int = 10, reach: int = 20) -> DataFrame:
    """Which words of ``docs`` (doc_id, text) belong to passages of ``items`` (item_id, text).

    A passage is ``length`` consecutive words of an item, or all words of a shorter
    one.  Returns for each row doc_id, n_words, n_hit (words inside passages), items
    (ids of the items with passages there, sorted as strings) and near_items (those
    without, of which all words of a passage lie within ``reach`` words of its rarest).
    A NULL or empty text has no words.  Item rows with the same id are one item; a
    NULL id reads ''.  Repeated documents count each.  Other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    by_item = written(phrases(items, length))
    matches = find_phrases(docs, by_item.select("phrase").distinct(), max(reach, length - 1))

    stretches = matches.filter("exact").groupBy("key", "start").agg(F.max(F.size("phrase")).alias("size"))
    end = F.col("start") + F.col("size")
    earlier = Window.partitionBy("key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    hits = stretches.select("key", fresh.alias("fresh")).groupBy("key").agg(F.sum("fresh").alias("n_hit"))

    found = (matches.groupBy("key", "phrase").agg(F.max("exact").alias("exact")).join(by_item, "phrase")
             .groupBy("key", "item").agg(F.max("exact").alias("exact"))
             .groupBy("key").agg(F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"),
                                 F.array_sort(F.collect_list(F.when(~F.col("exact"), F.col("item")))).alias("near_items")))
    none = F.array().cast("array<string>")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.select("doc_id", row_key().alias("key"), n_words.alias("n_words"))
            .join(hits.join(found, "key", "full"), "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))
