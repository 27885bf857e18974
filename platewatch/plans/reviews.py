"""Review jobs for both cities: flattening, deduplication, top reviews and labelling tasks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.linkage import one_to_one
from ..operators.reviews import (
    JOINED_COLUMNS,
    attach_reviews,
    first_reviews,
    first_two,
    flatten_reviews,
    most_useful,
    top_per_group,
    with_rev_id,
)
from ..session import work_path
from ..sources.readers import read_table
from ..sources.writers import write_csv_shards, write_parquet
from .establishments import clean_table

log = logging.getLogger(__name__)

TOP_K = 10
FIRST_CITY_MIN_USEFUL = 0
SECOND_CITY_MIN_USEFUL = 2

TOP_COLUMNS = ("rev_id", "lv_id", "yelp_id", "name", "vio_per_year", "four_scale_stars", "five_scale_stars",
               "review_text", "useful", "review_id", "rank")
SECOND_TOP_COLUMNS = ("rev_id", "yid", "vio_per_year", "four_star", "five_star", "review_text", "useful",
                      "review_id", "rank")


def flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_reviews(read_table(spark, data_dir, "reviews"))


def dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review id (repeated deliveries are identical)."""
    return read_table(spark, data_dir, "reviews").dropDuplicates(["review_id"])


def linked_reviews(spark: SparkSession, data_dir: str, choose=lambda reviews: reviews) -> DataFrame:
    """Reviews of linked businesses with their permit's name, rate and bands.

    ``choose`` may cut the raw reviews before they are joined.
    """
    links = one_to_one(read_table(spark, data_dir, "verified_pairs"))
    return attach_reviews(links, clean_table(spark, data_dir), choose(read_table(spark, data_dir, "reviews")))


def qualifying(joined: DataFrame, min_useful: int = FIRST_CITY_MIN_USEFUL) -> DataFrame:
    """Joined reviews without nulls in any of the nine columns and with useful votes above ``min_useful``."""
    return joined.dropna(how="any", subset=list(JOINED_COLUMNS)).where(F.col("useful") > min_useful)


def top_reviews(joined: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most useful qualifying reviews of each linked business."""
    return with_rev_id(top_per_group(qualifying(joined), "yelp_id", k)).select(*TOP_COLUMNS)


def select_top_reviews(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the first city's top reviews for scoring and read them back; the log tells how many rows there were before."""
    before = Observation()
    counted = lambda reviews: most_useful(reviews.observe(before, F.count(F.lit(1)).alias("rows")))
    kept = write_parquet(top_reviews(linked_reviews(spark, data_dir, counted)), out_path)
    log.info("top reviews: kept %d of %d review rows", kept, before.get.get("rows", 0))
    return spark.read.parquet(out_path)


def top_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_top_reviews(spark, data_dir, work_path(spark, "top_reviews"))


def second_city_top(reviews: DataFrame, rates: DataFrame, k: int = TOP_K,
                    min_useful: int = SECOND_CITY_MIN_USEFUL) -> DataFrame:
    """The k most useful complete reviews of each business with a supplied second-city rate."""
    complete = most_useful(reviews.dropna(how="any"), k, min_useful).withColumn("useful", F.col("votes")["useful"])
    joined = complete.join(rates.withColumnRenamed("yid", "business_id"), "business_id") \
        .withColumnRenamed("business_id", "yid").withColumnRenamed("text", "review_text")
    return with_rev_id(top_per_group(joined, "yid", k)).select(*SECOND_TOP_COLUMNS)


def second_city_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-city top reviews, written as a table for scoring and read back."""
    out = work_path(spark, "second_city_top_reviews")
    write_parquet(second_city_top(read_table(spark, data_dir, "reviews"),
                                  read_table(spark, data_dir, "second_city_rates")), out)
    return spark.read.parquet(out)


def review_pairs(joined: DataFrame) -> DataFrame:
    """Two sanitised review texts per linked business for human labelling."""
    return first_two(qualifying(joined), "yelp_id", "review_id", "review_text")


def review_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_pairs(linked_reviews(spark, data_dir, first_reviews))


def labelling_tasks(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, dict]:
    """Review pairs written as three comma-separated and three semicolon-separated headerless shards."""
    write_parquet(review_pairs(linked_reviews(spark, data_dir, first_reviews)), f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs")
    counts = {"comma": write_csv_shards(pairs, f"{out_dir}/comma", 3, ","),
              "semicolon": write_csv_shards(pairs, f"{out_dir}/semicolon", 3, ";")}
    return pairs, counts


def labelling_tasks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling_tasks(spark, data_dir, work_path(spark, "labelling_tasks"))[0]


def stage_row_counts(joined: DataFrame, top: DataFrame) -> DataFrame:
    """Rows kept by each stage of review selection, from one pass over the joined rows."""
    complete = F.lit(True)
    for c in JOINED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    useful = complete & (F.col("useful") > FIRST_CITY_MIN_USEFUL)
    counts = joined.agg(F.count(F.lit(1)).alias("joined"), F.count(F.when(complete, 1)).alias("complete"),
                        F.count(F.when(useful, 1)).alias("useful"),
                        F.count_distinct(F.when(useful, F.col("yelp_id"))).alias("businesses"))
    stages = counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
        for s in ("joined", "complete", "useful", "businesses")])).alias("s")).select("s.*")
    return stages.unionByName(top.agg(F.lit("top").alias("stage"), F.count(F.lit(1)).alias("rows")))


def stage_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = linked_reviews(spark, data_dir)
    return stage_row_counts(joined, top_reviews(joined))
