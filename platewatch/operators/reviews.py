"""Review selection: flattening, joining to permits, top-k per business and labelling pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ascii_only, sanitize_text

JOINED_COLUMNS = ("lv_id", "yelp_id", "name", "vio_per_year", "four_scale_stars", "five_scale_stars",
                  "review_text", "useful", "review_id")


def flatten_reviews(reviews: DataFrame) -> DataFrame:
    """Lift ``votes.useful`` beside the identifiers and text; other columns unchanged."""
    return reviews.select("review_id", "business_id", "user_id", "stars", "date", "text",
                          F.col("votes")["useful"].alias("useful"))


def attach_reviews(links: DataFrame, clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Links joined to their clean permit and to every review of the business (inner joins).

    The permit side is one row per linked permit, so the planner can broadcast
    it; a business holding a large share of the reviews then causes no skewed
    shuffle partition.
    """
    permits = clean.select(F.col("id").alias("lv_id"), F.col("short_name").alias("name"), "vio_per_year",
                           "four_scale_stars", "five_scale_stars")
    linked = links.select("lv_id", "yelp_id").join(permits, "lv_id")
    revs = reviews.select(F.col("business_id").alias("yelp_id"), F.col("text").alias("review_text"),
                          F.col("votes")["useful"].alias("useful"), "review_id")
    return linked.join(revs, "yelp_id").select(*JOINED_COLUMNS)


def top_per_group(df: DataFrame, key: str, k: int = 10, useful: str = "useful", rid: str = "review_id") -> DataFrame:
    """The k most useful distinct reviews per ``key`` (useful desc, then review_id asc), with ``rank``.

    Repeated review rows are identical, so they share one dense rank; the rank
    filter is applied before removing repeats, which lets Spark cut every group
    to its local top k ahead of the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(useful).desc(), F.col(rid).asc())
    ranked = df.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    return ranked.dropDuplicates([key, rid])


def most_useful(reviews: DataFrame, k: int = 10, min_useful: int = 0) -> DataFrame:
    """Raw reviews cut to the k most useful of each business before any join.

    Only texts with more than ``min_useful`` votes count.  Every partition drops
    what can't be in the top k, so a business with a large share of all reviews
    sends few texts through the shuffle.
    """
    rated = reviews.withColumn("_useful", F.col("votes")["useful"])
    rated = rated.where(F.col("text").isNotNull() & (F.col("_useful") > min_useful))
    return top_per_group(rated, "business_id", k, "_useful").drop("_useful", "rank")


def first_reviews(reviews: DataFrame, n: int = 2, min_useful: int = 0) -> DataFrame:
    """Raw useful reviews cut to the n smallest review ids of each business before any join."""
    smallest = Window.partitionBy("business_id").orderBy("review_id")
    return (reviews.where(F.col("text").isNotNull() & (F.col("votes")["useful"] > min_useful))
            .withColumn("_r", F.dense_rank().over(smallest)).where(F.col("_r") <= n).drop("_r"))


def first_two(df: DataFrame, key: str, rid: str, text: str) -> DataFrame:
    """For each key, the texts of its two smallest distinct review ids as (rev1, rev2); fewer gives no row."""
    w = Window.partitionBy(key).orderBy(F.col(rid).asc())
    two = df.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= 2).dropDuplicates([key, rid])
    return (two.groupBy(key)
            .agg(F.max(F.when(F.col("_r") == 1, F.col(text))).alias("rev1"),
                 F.max(F.when(F.col("_r") == 2, F.col(text))).alias("rev2"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 2)
            .select(key, sanitize_text("rev1").alias("rev1"), sanitize_text("rev2").alias("rev2")))


def with_rev_id(df: DataFrame, rid: str = "review_id") -> DataFrame:
    return df.withColumn("rev_id", ascii_only(rid))
