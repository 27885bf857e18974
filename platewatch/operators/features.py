"""Feature vectors and their statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature order of the risk model: business rating, five-band, four-band, then six mean tones.
FEATURE_NAMES = ("stars", "five_band", "four_band", "disgust", "agree", "emotion", "sadness", "anger", "joy")
PROFILE_TONE_ORDER = ("avg_disgust", "avg_agree", "avg_emotion", "avg_sadness", "avg_anger", "avg_joy")


def feature_array(stars: Column | str, five: Column | str, four: Column | str) -> Column:
    """The nine features as ``array<double>`` in training order (fear and the raw rate left out)."""
    parts = [stars, five, four, *PROFILE_TONE_ORDER]
    return F.array(*[(F.col(p) if isinstance(p, str) else p).cast("double") for p in parts])


def all_present(features: Column | str) -> Column:
    """True when no item of the feature list is null."""
    return F.forall(F.col(features) if isinstance(features, str) else features, lambda x: x.isNotNull())


def feature_stats(df: DataFrame, features: str = "features", names=FEATURE_NAMES) -> DataFrame:
    """Mean, sample variance and row count per feature position, over rows without null items."""
    exploded = df.where(all_present(features)).select(F.posexplode(features).alias("position", "value"))
    stats = exploded.groupBy("position").agg(F.avg("value").alias("mean"), F.var_samp("value").alias("variance"),
                                             F.count(F.lit(1)).alias("n"))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position") + 1)
    return stats.select(F.col("position").cast("int").alias("position"), name.alias("feature"), "mean",
                        "variance", "n")


def nearest_centre_cost(points: DataFrame, centres: DataFrame, features: str = "features", coordinates: str = "centre",
                        chunk: int = 1000) -> DataFrame:
    """One row: the number of points, and the sums of their plain and squared distances to the nearest centre.

    Equal points are measured once.  Centres are compared in chunks of about
    ``chunk``, so their number is free.  Without points all three are 0; without
    centres the sums are null.
    """
    chunks = max(1, -(-centres.count() // chunk))
    packed = (centres.select(F.col(coordinates).cast("array<double>").alias("_c")).distinct()
              .groupBy(F.pmod(F.xxhash64("_c"), F.lit(chunks)).cast("int").alias("_chunk")).agg(F.collect_list("_c").alias("_centres")))
    distinct = points.groupBy(F.col(features).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    measured = (distinct.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).join(packed, "_chunk", "left")
                .withColumn("_d", F.array_min(F.transform("_centres", lambda c: euclidean(F.col("_p"), c))))
                .groupBy("_p", "_n").agg(F.min("_d").alias("_d")))
    sums = measured.agg(F.sum("_n").alias("points"), F.sum(F.col("_n") * F.col("_d")).alias("distance_sum"),
                        F.sum(F.col("_n") * F.col("_d") * F.col("_d")).alias("squared_sum"))
    return sums.select(F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), *[
        F.when(F.col("points").isNull(), 0.0).otherwise(F.col(c)).alias(c) for c in ("distance_sum", "squared_sum")])


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length double arrays."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v))
