"""Many text searches at once over a table of names, by an inverted index of character n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

GRAM = 3


def grams(text: Column, length: int) -> Column:
    """The distinct pieces of ``length`` characters of a text; none if it is shorter."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    return F.when(F.length(text) >= length, F.array_distinct(
        F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))).otherwise(F.array().cast("array<string>"))


def answer_searches(names: DataFrame, searches: DataFrame, name: str = "name", search: str = "search",
                    limit: int = 10) -> DataFrame:
    """For each search text: rows that start with it, rows that contain it, and the first ``limit`` matching names.

    Case doesn't matter, and no character is a wildcard.  Names come in code-point
    order, as stored and as often as they occur.  Null names never match; searches
    must be distinct and not empty.

    Each distinct name is filed under its pieces of one to three characters.  A
    search looks up one piece only, the one that fewest names hold (itself, if it
    is that short), and the whole text is then compared.
    """
    texts = stored(names.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_name"))
                   .agg(F.count(F.lit(1)).alias("_rows")).withColumn("_lower", F.lower("_name")), "searched-names")
    wanted = stored(searches.select(F.col(search).alias("search")).withColumn("_key", F.lower("search")), "searches")
    all_grams = F.flatten(F.array(*[grams(F.col("_lower"), n) for n in range(1, GRAM + 1)]))
    index = stored(texts.select("_name", "_rows", "_lower", F.explode(all_grams).alias("_gram")), "name-index")
    frequency = index.groupBy("_gram").agg(F.count(F.lit(1)).alias("_holders"))
    own = F.when(F.length("_key") <= GRAM, F.array("_key")).otherwise(grams(F.col("_key"), GRAM))
    rarest = (wanted.select("search", "_key", F.explode(own).alias("_gram")).join(frequency, "_gram", "left")
              .groupBy("search", "_key").agg(F.min(F.struct(F.coalesce("_holders", F.lit(0)), "_gram")).alias("_least"))
              .select("search", "_key", F.col("_least._gram").alias("_gram")))
    found = stored(rarest.join(index, "_gram").where(F.col("_lower").contains(F.col("_key")))
                   .select("search", "_name", "_rows", F.col("_lower").startswith(F.col("_key")).alias("_begins")), "found-names")
    counts = found.groupBy("search").agg(F.sum(F.when(F.col("_begins"), F.col("_rows")).otherwise(0)).alias("prefix_rows"),
                                         F.sum("_rows").alias("matching_rows"))
    place = F.row_number().over(Window.partitionBy("search").orderBy("_name"))
    top = (found.withColumn("_place", place).where(F.col("_place") <= limit).groupBy("search")
           .agg(F.array_sort(F.collect_list(F.struct("_name", "_rows"))).alias("_top")))
    repeated = F.flatten(F.transform("_top", lambda t: F.array_repeat(t["_name"], F.least(t["_rows"], F.lit(limit)).cast("int"))))
    return wanted.join(counts, "search", "left").join(top, "search", "left").select(
        "search", F.coalesce("prefix_rows", F.lit(0)).cast("bigint").alias("prefix_rows"),
        F.coalesce("matching_rows", F.lit(0)).cast("bigint").alias("matching_rows"),
        F.coalesce(F.slice(repeated, 1, limit), F.array().cast("array<string>")).alias("names"))
