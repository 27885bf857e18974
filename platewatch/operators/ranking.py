"""Ranks within scopes of any size, without one task that sorts a whole scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_above(rows: DataFrame, scope: str, value: str, buckets: int = 1000) -> DataFrame:
    """For each ``scope`` and ``value``: ``above``, the scope's rows with a strictly higher value, and ``total``, all its rows.

    Rows are counted by value first.  Approximate quantiles cut the values into
    ranges, so that a scope with all rows is ranked range by range in many
    tasks; sums over the ranges, at most ``buckets`` per scope, give the rest.
    """
    counts = rows.groupBy(scope, value).agg(F.count("*").alias("_n"))
    cuts = sorted(set(counts.approxQuantile(value, [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))))
    ranged = counts.withColumn("_range", F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c < F.col(value))))

    def higher(keys, order):
        before = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(before), F.lit(0))

    ranges = ranged.groupBy(scope, "_range").agg(F.sum("_n").alias("_n")).select(
        scope, "_range", higher([scope], "_range").alias("_beyond"), F.sum("_n").over(Window.partitionBy(scope)).alias("total"))
    return (ranged.withColumn("_within", higher([scope, "_range"], value)).join(ranges, [scope, "_range"])
            .select(scope, value, (F.col("_within") + F.col("_beyond")).alias("above"), "total"))
