"""Connected components of a link table, by repeated contraction towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b), root being its smallest node.

    Each round links a node's larger neighbours to its smallest one, then its smaller ones. The
    links end up as stars around the roots. A node with very many links is aggregated before it
    is shuffled, and its join is split by adaptive execution. Rounds are cut with checkpoints
    in the shared folder.
    """
    shared_dir(links.sparkSession)
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m"))).where("a <> b").distinct().checkpoint()
        last, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            roots = now.select(F.col("b").alias("node")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", "node"))
