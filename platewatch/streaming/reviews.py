"""Top reviews and review counts per business kept current over a review stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reviews import top_per_group
from ..session import work_path
from ..sources.versioned import BucketedTable
from .common import bucketed_sink, run_available, stream_source, table_files

TOP_SCHEMA = "business_id string, rank int, review_id string, useful bigint, text string"
COUNT_SCHEMA = ("business_id string, reviews bigint, useful_reviews bigint, useful_votes bigint, "
                "first_date string, last_date string")


def _rerank(k: int):
    def combine(rows: DataFrame) -> DataFrame:
        return (top_per_group(rows.drop("rank"), "business_id", k)
                .select("business_id", F.col("rank").cast("int").alias("rank"), "review_id", "useful", "text"))
    return combine


def _unranked(batch: DataFrame) -> DataFrame:
    return batch.select("business_id", F.lit(None).cast("int").alias("rank"), "review_id", "useful", "text")


def stream_top_reviews(spark: SparkSession, folder: str, target_root: str, checkpoint: str, k: int = 10,
                       glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each business's k most useful reviews over the stream (useful desc, review_id asc).

    The top k of a union is the top k of the stored top k and the new rows, so
    each batch only re-ranks the stored rows of the businesses' buckets it
    touches together with the batch; a business with a large share of the
    reviews keeps at most k rows in the table.
    """
    src = stream_source(spark, folder, "reviews", glob, max_files_per_trigger)
    rows = (src.select("business_id", "review_id", F.col("votes")["useful"].alias("useful"), "text")
            .where(F.col("text").isNotNull() & (F.col("useful") > 0)))
    sink = bucketed_sink(target_root, checkpoint, "business_id", _rerank(k), TOP_SCHEMA, prepare=_unranked)
    run_available(rows, sink, checkpoint, output_mode="append")
    return BucketedTable(spark, target_root, "business_id").read(TOP_SCHEMA)


def streaming_top_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "streaming_top_reviews")
    folder, glob = table_files(spark, data_dir, "reviews")
    return stream_top_reviews(spark, folder, f"{root}/table", f"{root}/checkpoint", glob=glob)


def _batch_counts(batch: DataFrame) -> DataFrame:
    useful = F.col("useful")
    return batch.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(F.when(useful > 0, 1)).alias("useful_reviews"),
        F.sum(F.coalesce(useful, F.lit(0))).alias("useful_votes"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_id").agg(
        F.sum("reviews").alias("reviews"), F.sum("useful_reviews").alias("useful_reviews"),
        F.sum("useful_votes").alias("useful_votes"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))


def stream_review_counts(spark: SparkSession, folder: str, target_root: str, checkpoint: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-business counts over distinct reviews; re-sent reviews count once.

    Streaming deduplication keeps every seen review id in the state store (no
    watermark, since deliveries may come in any order) and emits each review
    the first time it is seen.  The sink adds each batch's per-business counts,
    vote sums and date range to the stored ones; all of them are mergeable.
    """
    src = stream_source(spark, folder, "reviews", glob, max_files_per_trigger)
    first_seen = (src.dropDuplicates(["review_id"])
                  .select("business_id", "review_id", "date", F.col("votes")["useful"].alias("useful")))
    sink = bucketed_sink(target_root, checkpoint, "business_id", _add_counts, COUNT_SCHEMA, prepare=_batch_counts)
    run_available(first_seen, sink, checkpoint, output_mode="append")
    return BucketedTable(spark, target_root, "business_id").read(COUNT_SCHEMA)


def streaming_review_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "streaming_review_counts")
    folder, glob = table_files(spark, data_dir, "reviews")
    return stream_review_counts(spark, folder, f"{root}/table", f"{root}/checkpoint", glob=glob)
