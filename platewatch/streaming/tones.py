"""First-city tone profiles kept current over a stream of scoring responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.reviews import most_useful
from ..operators.tones import latest_responses, parsed_scores, tone_profiles
from ..plans.reviews import linked_reviews, top_reviews
from ..session import work_path
from ..sources.schemas import schema_of
from ..sources.versioned import BucketedTable, VersionedTable
from ..sources.writers import write_parquet
from .common import batch_tag, run_available, stream_source, table_files

PROFILE_SCHEMA = ("lv_id string, avg_anger double, avg_disgust double, avg_fear double, avg_joy double, "
                  "avg_sadness double, avg_agree double, avg_emotion double, reviews_scored bigint")


def stream_tone_profiles(spark: SparkSession, folder: str, top: DataFrame, root: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep tone profiles of the static ``top`` reviews current as responses arrive.

    Each batch first merges its responses into the current-response table,
    rewriting only the review-id buckets it touches (latest ``scored_at``
    wins, so a later response replaces an earlier one),
    then recomputes the profiles of only the permits whose reviews it touched.
    Both tables record the batch id, so a replayed batch changes nothing.
    """
    responses_root, profiles_root = f"{root}/responses", f"{root}/profiles"
    resp_schema = schema_of("tone_responses")
    review_ids = top.select("review_id", "lv_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, f"{root}/checkpoint", batch_id)
        resp_table = BucketedTable(spark, responses_root, "review_id")
        prof_table = VersionedTable(spark, profiles_root)
        relevant = batch.join(review_ids.select("review_id"), "review_id", "left_semi").persist()
        try:
            resp_table.merge(relevant, tag, latest_responses, resp_schema)
            if tag not in prof_table.applied():
                responses = resp_table.read(resp_schema)
                touched = review_ids.join(relevant.select("review_id"), "review_id", "left_semi") \
                    .select("lv_id").distinct()
                scored = parsed_scores(responses, keep=("review_id",))
                fresh = tone_profiles(review_ids.join(touched, "lv_id", "left_semi").join(scored, "review_id"),
                                      "lv_id", ())
                current = prof_table.read(PROFILE_SCHEMA)
                new = fresh if current is None else \
                    current.join(touched, "lv_id", "left_anti").unionByName(fresh)
                prof_table.commit(new, tag)
        finally:
            relevant.unpersist()

    src = stream_source(spark, folder, "tone_responses", glob, max_files_per_trigger)
    run_available(src, sink, f"{root}/checkpoint", output_mode="append")
    return VersionedTable(spark, profiles_root).read(PROFILE_SCHEMA)


def streaming_tone_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the response table of ``data_dir`` against the first city's static top reviews."""
    root = work_path(spark, "streaming_tone_profiles")
    write_parquet(top_reviews(linked_reviews(spark, data_dir, most_useful)).select("review_id", "lv_id"), f"{root}/top")
    top = spark.read.parquet(f"{root}/top")
    folder, glob = table_files(spark, data_dir, "tone_responses")
    return stream_tone_profiles(spark, folder, top, root, glob=glob)


