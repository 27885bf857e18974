"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every end of the links ``a``, ``b``.

    Two steps alternate: each node hands its smallest neighbour first to its
    larger neighbours, then to its smaller ones.  Chains shorten by about half
    each time, and the links never grow in number.  At the end every node is
    linked with the smallest one of its component alone.
    """
    down = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct(), "links")
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        lower = larger.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        down = stored(lower.unionByName(least.withColumnRenamed("least", "v")).distinct(), "links")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = down.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
