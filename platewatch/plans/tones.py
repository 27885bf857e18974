"""Tone jobs: batch merging, current responses, parsed scores, lexicon scoring and tone profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tones import TONE_NAMES, flatten_tone_response, is_complete
from ..operators.relational import latest_per_key, union_batches
from ..operators.lookups import fits_in_map
from ..operators.tones import (enrich_text, latest_responses, lexicon_scores, lexicon_weights, parsed_scores,
                               tone_document, tone_profiles)
from ..session import stored, work_path
from ..sources.readers import read_table
from ..sources.schemas import schema_of
from ..sources.versioned import BucketedTable, fingerprint
from ..sources.writers import write_parquet
from ..operators.reviews import most_useful
from .reviews import linked_reviews, second_city_top, select_top_reviews, top_reviews

FIRST_CITY_CARRY = ("yelp_id", "name", "vio_per_year", "four_scale_stars", "five_scale_stars")
SECOND_CITY_CARRY = ("vio_per_year", "four_star", "five_star")
PROFILE_TONES = ("avg_anger", "avg_disgust", "avg_fear", "avg_joy", "avg_sadness", "avg_agree", "avg_emotion")
# Positions (0-based) of the profile tones in a lexicon score list.
LEXICON_SLOTS = {"anger": 0, "disgust": 1, "fear": 2, "joy": 3, "sadness": 4, "agreeableness": 11,
                 "emotional_range": 12}


def merge_batches(spark: SparkSession, batches: list[DataFrame], out_path: str) -> DataFrame:
    """The rows of all ``batches`` as one table in ``out_path``, repeats included; a rerun replaces it."""
    write_parquet(union_batches(*batches), out_path, mode="overwrite")
    return spark.read.parquet(out_path)


def merge_batches_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The merged scored-review table of all batches, which arrive in one table and are read in one scan."""
    responses = read_table(spark, data_dir, "tone_responses")
    return merge_batches(spark, [responses], out_path or work_path(spark, "merged_tone_batches"))


def profiles_by_name(replies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean score of each business and tone, where replies list their tones in any order.

    A review's latest reply counts, if it has all its items; an earlier one never
    stands in for it.  Items without a readable score are left out.
    """
    latest = latest_per_key(replies, "review_id", F.struct("replied_at", "reply_id")).where(is_complete("tones"))
    items = latest.select("review_id", F.explode("tones").alias("item")).where(F.instr("item", ":") > 0).select(
        "review_id", F.substring_index("item", ":", 1).alias("tone"),
        F.regexp_extract("item", r"(?s)^[^:]*:(.*)$", 1).try_cast("double").alias("score")).where("score IS NOT NULL")
    owners = reviews.select("review_id", "business_id").distinct()
    return items.join(owners, "review_id").groupBy("business_id", "tone").agg(
        F.avg("score").alias("avg_score"), F.count_distinct("review_id").alias("reviews_scored"))


def profiles_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_path(spark, "tone_profiles_by_name")
    write_parquet(profiles_by_name(read_table(spark, data_dir, "tone_replies"), read_table(spark, data_dir, "reviews")), out)
    return spark.read.parquet(out)


def compare_scorers(hosted: DataFrame, local: DataFrame) -> DataFrame:
    """How the hosted and the local scores of the same reviews agree, tone by tone.

    A tone without reviews keeps its row, with 0 and nulls.  The correlation is
    null where one side has a single value only.
    """
    names = {"anger": "anger", "disgust": "disgust", "fear": "fear", "joy": "joy", "sadness": "sadness",
             "agree": "agreeableness", "emotion": "emotional_range"}
    scores = parsed_scores(hosted, keep=("review_id",)).join(local.where(F.size("tones") > 0), "review_id")
    sides = F.array(*[F.struct(F.lit(out).alias("tone"), F.col(tone).alias("h"), F.col("tones")[LEXICON_SLOTS[tone]].cast("double").alias("l"))
                      for out, tone in names.items()])
    varied = (F.min("h") < F.max("h")) & (F.min("l") < F.max("l"))
    found = scores.select(F.inline(sides)).where("h IS NOT NULL").groupBy("tone").agg(
        F.count("*").alias("reviews"), F.avg("h").alias("hosted_mean"), F.avg("l").alias("local_mean"),
        F.avg(F.abs(F.col("h") - F.col("l"))).alias("mean_abs_difference"), F.when(varied, F.corr("h", "l")).alias("correlation"))
    tones = hosted.sparkSession.createDataFrame([(n,) for n in names], "tone string")
    return tones.join(found, "tone", "left").withColumn("reviews", F.coalesce("reviews", F.lit(0)))


def compare_scorers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of both scorers; the local scores are stored, because each tone would otherwise score the texts anew."""
    local = stored(lexicon_scores_job(spark, data_dir), "lexicon-scores")
    return compare_scorers(latest_responses(read_table(spark, data_dir, "tone_responses")), local)


def merge_responses(spark: SparkSession, target_root: str, delivery: DataFrame,
                    delivery_id: str | None = None, buckets: int = 64) -> DataFrame:
    """Merge scoring responses into a target keyed by review_id; the kept response wins (see latest_responses).

    Only the hash buckets of review_id that the delivery touches are rewritten.
    """
    table = BucketedTable(spark, target_root, "review_id", buckets)
    schema = schema_of("tone_responses")
    delivery = delivery.select(*schema.fieldNames())
    delivery_id = delivery_id or fingerprint(delivery.withColumn("tones", F.array_join("tones", "|", "")))
    return table.merge(delivery, delivery_id, latest_responses, schema)


def upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current response per review after merging all responses into an empty target."""
    return merge_responses(spark, work_path(spark, "current_tone_responses"),
                           read_table(spark, data_dir, "tone_responses"))


def review_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven numeric tones per complete response; failed and partial scorings removed."""
    return parsed_scores(read_table(spark, data_dir, "tone_responses"))


def lexicon_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """13 lexicon tone scores per distinct review."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "text").dropDuplicates(["review_id"])
    return lexicon_scores(reviews, read_table(spark, data_dir, "tone_lexicon")).select("review_id", "tones")


def profiles_from_responses(top: DataFrame, responses: DataFrame, key: str, carry: tuple[str, ...]) -> DataFrame:
    """Mean tones of each key's top reviews, each scored by its kept complete response."""
    kept = parsed_scores(latest_responses(responses), keep=("review_id",))
    return tone_profiles(top.join(kept, "review_id"), key, carry)


def lv_profiles(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """First-city job: write the top reviews, score them by their responses, write the profiles."""
    top = select_top_reviews(spark, data_dir, f"{out_dir}/top_reviews")
    profiles = profiles_from_responses(top, read_table(spark, data_dir, "tone_responses"), "lv_id", FIRST_CITY_CARRY)
    write_parquet(profiles, f"{out_dir}/profiles")
    return spark.read.parquet(f"{out_dir}/profiles")


def lv_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lv_profiles(spark, data_dir, work_path(spark, "lv_tone_profiles"))


def lv_profiles_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-city profiles as a lazy plan, for jobs that build on them."""
    top = top_reviews(linked_reviews(spark, data_dir, most_useful))
    return profiles_from_responses(top, read_table(spark, data_dir, "tone_responses"), "lv_id", FIRST_CITY_CARRY)


def second_city_profiles_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    top = second_city_top(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "second_city_rates"))
    return profiles_from_responses(top, read_table(spark, data_dir, "tone_responses"), "yid", SECOND_CITY_CARRY)


def second_city_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-city job: write the top reviews, score them by their responses, write the profiles."""
    out_dir = work_path(spark, "second_city_tone_profiles")
    write_parquet(second_city_top(read_table(spark, data_dir, "reviews"),
                                  read_table(spark, data_dir, "second_city_rates")), f"{out_dir}/top_reviews")
    top = spark.read.parquet(f"{out_dir}/top_reviews")
    profiles = profiles_from_responses(top, read_table(spark, data_dir, "tone_responses"), "yid", SECOND_CITY_CARRY)
    write_parquet(profiles, f"{out_dir}/profiles")
    return spark.read.parquet(f"{out_dir}/profiles")


def lexicon_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-city profiles scored by the local lexicon scorer, all inside the cluster."""
    top = top_reviews(linked_reviews(spark, data_dir, most_useful))
    scored = lexicon_scores(top.select("review_id", "review_text").dropDuplicates(["review_id"]),
                            read_table(spark, data_dir, "tone_lexicon"), text="review_text")
    scored = scored.where(F.size("tones") > 0).select(
        "review_id", *[F.col("tones")[i].alias(name) for name, i in LEXICON_SLOTS.items()])
    return tone_profiles(top.join(scored, "review_id"), "lv_id", FIRST_CITY_CARRY)


class LexiconToneService:
    """A local stand-in for a hosted tone service: answers in the service's JSON shape.

    Scores are min(1, matched weight / token count) per tone, computed from a
    word -> 13 weights dictionary.  Used as the default scorer of the external
    scoring job so that it runs without network access.
    """

    def __init__(self, weights: dict[str, list[int]]):
        self.weights = weights

    def __call__(self, text: str) -> str:
        import regex
        tokens = regex.findall(r"\p{L}+", text.lower())
        if not tokens:
            return "{}"
        total = [0] * 13
        for t in tokens:
            for i, w in enumerate(self.weights.get(t, ())):
                total[i] += w
        return tone_document([min(1.0, w / len(tokens)) for w in total])


def _lexicon_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local service's answers from a lexicon too large to hand to each task: words meet it in a join."""
    top = top_reviews(linked_reviews(spark, data_dir, most_useful)).select("review_id", "review_text")
    scored = lexicon_scores(top.dropDuplicates(["review_id"]), read_table(spark, data_dir, "tone_lexicon"), text="review_text")
    items = F.transform(F.arrays_zip(F.array(*map(F.lit, TONE_NAMES)).alias("n"), F.col("tones").alias("s")),
                        lambda t: F.concat(t["n"], F.lit(":"), t["s"].cast("string")))
    out = work_path(spark, "external_tone_responses")
    tones = F.when(F.size("tones") > 0, items).otherwise(F.array().cast("array<string>"))
    write_parquet(top.select("review_id").join(scored, "review_id").select(
        "review_id", F.current_timestamp().alias("scored_at"), tones.alias("tones")), out)
    return spark.read.parquet(out)


def external_scoring(spark: SparkSession, data_dir: str, scorer_factory=None, pause_s: float = 0.0) -> DataFrame:
    """Score the first city's top reviews with a caller-supplied service; keep parsed response items.

    Without a ``scorer_factory`` the local lexicon service is used.  The
    responses are written once, so later actions never call the service again.
    """
    if scorer_factory is None:
        weights = lexicon_weights(read_table(spark, data_dir, "tone_lexicon"))
        if not fits_in_map(weights):
            return _lexicon_responses(spark, data_dir)
        table = {r["token"]: list(r["weights"]) for r in weights.collect()}

        def scorer_factory():
            return LexiconToneService(table)
    top = top_reviews(linked_reviews(spark, data_dir, most_useful)).select("review_id", "review_text")
    answers = enrich_text(top.repartition(spark.sparkContext.defaultParallelism), "review_id", "review_text",
                          scorer_factory, pause_s)
    out = work_path(spark, "external_tone_responses")
    write_parquet(answers.select("review_id", "scored_at", flatten_tone_response("response").alias("tones")), out)
    return spark.read.parquet(out)


def external_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttled scoring of the first city's top reviews by the local service."""
    return external_scoring(spark, data_dir, pause_s=0.001)
