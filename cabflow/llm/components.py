"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it can reach) for every linked node but the roots themselves.

    ``links`` has two columns of comparable ids. Each round hangs the neighbours
    of a node below the smallest of them, first the larger and then the smaller
    neighbours, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain. A round keeps at most as many rows as it
    got and is written to the session's checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b))
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state[0] == 0 or state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (
            both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        hung = larger.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = hung.unionByName(low.withColumnRenamed("low", "root")).distinct().checkpoint()
