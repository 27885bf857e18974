"""Where to inspect next: forecasts of the demerits at each restaurant's coming visit."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.linkage import one_to_one
from ..operators.models import with_vector
from ..operators.ranking import count_above
from ..session import stored, work_path
from ..sources.readers import read_table
from ..sources.writers import write_parquet
from .visits import current_visits, outcome_history

COMING = dt.date(9999, 12, 31)  # stands for the date of a visit that is still to come


def visit_features(links: DataFrame, inspections: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every visit of a linked permit, and its coming one, with ``features`` known before it.

    These are the number, mean and last value of earlier demerits, and the
    number and mean stars of the reviews since the visit before and of all
    earlier reviews.  -1 stands for what doesn't exist.
    """
    coming = links.select(F.col("lv_id").alias("permit"), F.lit(COMING).alias("inspection_date"), F.lit(None).cast("int").alias("demerits"))
    visits = outcome_history(links, current_visits(inspections).unionByName(coming), reviews)
    by_date = Window.partitionBy("lv_id").orderBy("inspection_date")
    before, so_far = by_date.rowsBetween(Window.unboundedPreceding, -1), by_date.rowsBetween(Window.unboundedPreceding, 0)
    all_reviews = F.sum("reviews").over(so_far)
    known = [F.count("demerits").over(before), F.avg("demerits").over(before), F.last("demerits", ignorenulls=True).over(before),
             F.col("reviews"), F.col("mean_stars"), all_reviews,
             F.try_divide(F.sum(F.col("mean_stars") * F.col("reviews")).over(so_far), all_reviews)]
    return visits.select("lv_id", "yelp_id", "inspection_date", "demerits",
                         F.array(*[F.coalesce(k.cast("double"), F.lit(-1.0)) for k in known]).alias("features"))


def training_end(visits: DataFrame, percent: int = 70) -> dt.date | None:
    """The earliest date by which ``percent`` of the visits have taken place.  Only a count per day reaches the driver."""
    days = sorted(tuple(r) for r in visits.groupBy("inspection_date").count().collect())
    total, seen = sum(n for _, n in days), 0
    for day, n in days:
        seen += n
        if 100 * seen >= percent * total:
            return day
    return None


def forecast_inspections(links: DataFrame, inspections: DataFrame, reviews: DataFrame, out_dir: str) -> DataFrame:
    """Forecast demerits of every visit, and of each permit's coming one with its priority; 1 is the most urgent.

    A random forest learns from the earlier visits alone (``split`` 'train').
    ``out_dir`` receives the fitted ``model``, the ``errors`` on the later
    visits beside those of always forecasting the mean, and ``coming_visits``.
    Without any visit to learn from there is no model, and forecasts are null.
    """
    rows = stored(visit_features(links, inspections, reviews), "visit_features")
    coming = F.col("inspection_date") == F.lit(COMING)
    end = training_end(rows.where(~coming & F.col("demerits").isNotNull()))
    split = F.when(coming, "next").when(F.col("inspection_date") <= F.lit(end), "train").otherwise("test")
    rows = with_vector(rows.where(coming | F.col("demerits").isNotNull()).withColumn("split", split))
    train = rows.where("split = 'train'")
    if end is None:
        forecasts = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model = RandomForestRegressor(featuresCol="vec", labelCol="demerits", numTrees=40, maxDepth=5, minInstancesPerNode=20,
                                      seed=0).fit(train)
        model.save(f"{out_dir}/model")
        forecasts = model.transform(rows)
    forecasts = stored(forecasts.select("lv_id", "yelp_id", "split", F.when(~coming, F.col("inspection_date")).alias("inspection_date"),
                                        "demerits", F.col("prediction").alias("expected_demerits")), "forecasts")
    usual = F.lit(train.agg(F.avg("demerits")).first()[0]).cast("double")
    write_parquet(forecasts.where("split = 'test'").agg(
        F.count("*").alias("visits"), *[F.sqrt(F.avg((F.col("demerits") - guess) ** 2)).alias(name) for name, guess in (
            ("model_error", F.col("expected_demerits")), ("mean_error", usual))]), f"{out_dir}/errors")
    ranks = count_above(forecasts.where("split = 'next' AND expected_demerits IS NOT NULL"), "split", "expected_demerits")
    ranked = forecasts.join(ranks, ["split", "expected_demerits"], "left").select(
        *forecasts.columns, F.when(F.col("split") == "next", F.coalesce("above", F.lit(0)) + 1).alias("priority"))
    write_parquet(ranked.where("split = 'next'"), f"{out_dir}/coming_visits")
    return ranked


def forecast_inspections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_inspections(one_to_one(read_table(spark, data_dir, "verified_pairs")), read_table(spark, data_dir, "inspections"),
                                read_table(spark, data_dir, "reviews"), work_path(spark, "inspection_forecasts"))
