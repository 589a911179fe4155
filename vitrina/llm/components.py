"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (columns a and b, long).

    Alternates two steps until every component is a star around its smallest
    node: every node hands its larger neighbours, then its smaller ones, over to
    the smallest node it knows.  Each step is an aggregate and a join, so a node
    with very many links is summed up before the shuffle and its join partition
    can be split.  Returns (node, component); the component's smallest node
    itself and nodes without links are not listed.  Self-links, repeated links
    and NULLs have no effect.
    """
    edges = settle(links.filter("a != b")
                   .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    while True:
        both = edges.select(F.inline(F.array(F.struct("node", "to"),
                                             F.struct(F.col("to").alias("node"), F.col("node").alias("to")))))
        smallest = settle(both.groupBy("node")
                          .agg(F.min("to").alias("least"), F.count_if(F.expr("to < node")).alias("below"),
                               F.count("*").alias("links"))
                          .select("node", F.least("node", "least").alias("least"),
                                  F.expr("below > 0 AND links > 1").alias("unfinished")))
        if not smallest.agg(F.max("unfinished")).first()[0]:
            return edges.withColumnRenamed("to", "component")
        upward = settle(both.join(smallest, "node").filter("to > node")
                        .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        smallest = settle(upward.groupBy("node").agg(F.min("to").alias("least")))
        edges = settle(upward.join(smallest, "node").filter("to != least")
                       .select(F.col("to").alias("node"), F.col("least").alias("to"))
                       .union(smallest).distinct())
