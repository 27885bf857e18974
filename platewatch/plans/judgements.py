"""Jobs on the crowd's risk judgements: one settled label per business, and the words that mark each risk class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import letter_tokens
from ..session import stored
from ..sources.readers import read_table

RISKS = (0, 1, 2)


def settle_labels(labels: DataFrame, rounds: int = 20) -> DataFrame:
    """One risk class per business, where workers count by how far their answers agree with the others'.

    A class's support is its judgements' share of the business's summed worker
    weights.  All weights start at 1; each round sets a worker's weight to
    ``(1 + S) / (1 + N)``, N being the worker's judgements of businesses with
    two or more, and S the support of the classes that they name.  Classes
    within a millionth of the best one tie, and the highest of them wins.
    """
    judged = stored(labels.where(F.col("risk").isin(*RISKS)).select("yelp_id", "worker_id", "risk").distinct(), "judgements")

    def supports(weighted: DataFrame) -> DataFrame:
        sums = weighted.groupBy("yelp_id").agg(F.count("*").alias("judgements"), F.array(
            *[F.sum(F.when(F.col("risk") == r, F.col("weight")).otherwise(0.0)) for r in RISKS]).alias("sums"))
        total = F.aggregate("sums", F.lit(0.0), lambda a, b: a + b)
        return sums.select("yelp_id", "judgements", F.transform("sums", lambda s: s / total).alias("supports"))

    found = supports(judged.withColumn("weight", F.lit(1.0)))
    for _ in range(rounds):
        shared = F.col("judgements") > 1
        # The supports grow with the businesses, so they are shuffled: a broadcast would send them through the driver each round.
        weights = judged.join(found.hint("merge"), "yelp_id").groupBy("worker_id").agg(
            ((1 + F.sum(F.when(shared, F.get("supports", F.col("risk"))).otherwise(0.0)))
             / (1 + F.count_if(shared))).alias("weight"))
        found = stored(supports(judged.join(weights, "worker_id")), "supports")
    best = F.array_max("supports")
    risk = F.array_max(F.filter(F.array(*map(F.lit, RISKS)), lambda r: F.get("supports", r) >= best - 0.000001))
    return found.select("yelp_id", risk.alias("risk"), F.get("supports", risk).alias("support"), "judgements")


def settle_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return settle_labels(read_table(spark, data_dir, "crowd_labels"))


def class_words(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """How strongly each word of the reviews marks each risk class: the log ratio of its shares inside and outside the class.

    A business belongs to every class that some judgement gives it.  One grouping
    by word counts all classes together, after partial counts in each task, so
    very common words don't gather in one place.
    """
    classes = labels.where(F.col("risk").isin(*RISKS)).groupBy(F.col("yelp_id").alias("business_id")).agg(
        *[F.max((F.col("risk") == r).cast("int")).alias(f"in{r}") for r in RISKS])
    texts = stored(reviews.select("review_id", "business_id", "text").join(classes, "business_id").dropDuplicates(["review_id"])
                   .select(F.array_distinct(letter_tokens("text")).alias("words"), *[f"in{r}" for r in RISKS])
                   .where(F.size("words") > 0), "class_reviews")
    counts = [F.count("*").alias("n"), *[F.sum(f"in{r}").alias(f"in{r}") for r in RISKS]]
    totals = texts.agg(*counts).first()
    words = texts.withColumn("word", F.explode("words")).groupBy("word").agg(*counts)
    sides = F.array(*[F.struct(F.lit(r).alias("risk"), F.col(f"in{r}").alias("inside"), (F.col("n") - F.col(f"in{r}")).alias("outside"),
                               F.lit((totals[f"in{r}"] or 0) + 1).alias("all_inside"),
                               F.lit(totals["n"] - (totals[f"in{r}"] or 0) + 1).alias("all_outside")) for r in RISKS])
    ratio = ((F.col("inside") + 0.5) / F.col("all_inside")) / ((F.col("outside") + 0.5) / F.col("all_outside"))
    return words.select("word", F.inline(sides)).where("inside > 0").select(
        "risk", "word", "inside", "outside", F.round(F.log(ratio), 6).alias("weight"))


def class_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_words(read_table(spark, data_dir, "crowd_labels"), read_table(spark, data_dir, "reviews"))
