"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.work import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``, both long.

    ``component`` is the smallest node reachable.  Each round points all larger
    neighbours of a node at its smallest neighbour, then all smaller ones, so
    trees flatten in about log(n) rounds.  Nodes with very many links are joined
    to one minimum, never gathered into a list.  Rows with a null end or with
    equal ends link nothing.  The table is written after every round.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(large.where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        ends = small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select("b", "m"))
        new = staged(ends.distinct())
        # Finished when every node points at one root and no root points on.
        unfinished = new.groupBy("a").count().where("count > 1").select("a").union(
            new.select(F.col("b").alias("a")).join(new.select("a"), "a", "left_semi"))
        if unfinished.isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select("b", "b").distinct())
        edges = new
