"""Modelling jobs: feature vectors, clustering, risk classifiers, evaluation and second-city transfer."""

from __future__ import annotations

import logging

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.features import all_present, euclidean, feature_array, feature_stats, nearest_centre_cost
from ..operators.models import (assign_clusters, confusion, evaluate, fit_boosted, fit_forest, fit_kmeans,
                                fit_naive_bayes, fit_tree, hash_split, majority_error, predict, with_vector)
from ..session import made_once, work_path
from ..sources.readers import read_table, table_path
from ..sources.writers import write_lines, write_parquet
from .tones import lv_profiles_plan, second_city_profiles_plan

log = logging.getLogger(__name__)

FLAT_FEATURES = ("yelp_score", "sum_anger", "sum_happy", "sum_conf", "sum_disgust", "no_vio")
# What the labelled feature vectors are made of.
LABELLED_TABLES = ("verified_pairs", "establishments", "inspections", "abbreviations", "reviews", "tone_responses",
                   "businesses", "crowd_labels")


def feature_vectors(profiles: DataFrame, businesses: DataFrame) -> DataFrame:
    """Nine-feature vector per profiled restaurant with the business's rating (inner join)."""
    stars = businesses.select(F.col("business_id").alias("yelp_id"), "stars")
    return profiles.join(stars, "yelp_id").select(
        "lv_id", "yelp_id", "name", feature_array("stars", "five_scale_stars", "four_scale_stars").alias("features"))


def feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_vectors(lv_profiles_plan(spark, data_dir), read_table(spark, data_dir, "businesses"))


def feature_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample variance of each feature over all profiled restaurants."""
    return feature_stats(feature_vectors_job(spark, data_dir))


def cluster_restaurants(spark: SparkSession, data_dir: str, out_path: str, k: int = 3) -> tuple[DataFrame, dict]:
    """k-means over complete feature vectors; writes the clustered table and returns it with reports."""
    vectors = with_vector(feature_vectors_job(spark, data_dir).where(all_present("features")))
    out_tmp = f"{out_path}_input"
    write_parquet(vectors.drop("vec"), out_tmp)
    vectors = with_vector(spark.read.parquet(out_tmp)).cache()
    model = fit_kmeans(vectors, k=k)
    clustered = assign_clusters(vectors, model).drop("vec")
    write_parquet(clustered.select("lv_id", "yelp_id", "name", "features", "cluster", "distance"), out_path)
    vectors.unpersist()
    result = spark.read.parquet(out_path)
    summary = cluster_summary(result)
    reports = {"feature_stats": [r.asDict() for r in feature_stats(result).orderBy("position").collect()],
               "clusters": [r.asDict() for r in summary.orderBy("cluster").collect()]}
    log.info("clustering reports: %s", reports)
    return result, reports


def cluster_restaurants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_restaurants(spark, data_dir, work_path(spark, "clustered"))[0]


def cluster_summary(clustered: DataFrame, samples: int = 4) -> DataFrame:
    """Size, member-mean centre, both cost sums and the smallest ``samples`` permit ids per cluster."""
    n = len(clustered.select("features").first()[0]) if clustered.take(1) else 0
    centres = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(n)]).alias("centre"))
    dist = (clustered.join(F.broadcast(centres.select("cluster", "centre")), "cluster")
            .withColumn("_d", euclidean(F.col("features"), F.col("centre")))
            .groupBy("cluster").agg(F.sum("_d").alias("distance_sum"), F.sum(F.col("_d") * F.col("_d")).alias("squared_sum")))
    w = Window.partitionBy("cluster").orderBy("lv_id")
    firsts = (clustered.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= samples)
              .groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", "lv_id"))),
                                                  lambda x: x["lv_id"]).alias("samples")))
    return (centres.join(dist, "cluster").join(firsts, "cluster")
            .select("cluster", "size", "centre", "distance_sum", "squared_sum", "samples"))


def cluster_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_summary(cluster_restaurants_job(spark, data_dir))


def cluster_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering cost of the profiled restaurants for the given centres, which aren't moved."""
    points = feature_vectors_job(spark, data_dir).where(all_present("features"))
    centres = read_table(spark, data_dir, "cluster_centres")
    return nearest_centre_cost(points, centres.select(F.array(*[F.col(c) for c in centres.columns[1:]]).alias("centre")))


def second_city_vectors(profiles: DataFrame, businesses: DataFrame) -> DataFrame:
    """Second-city features in training order (five-band before four-band)."""
    stars = businesses.select(F.col("business_id").alias("yid"), "stars")
    return profiles.join(stars, "yid").select(
        F.col("yid").alias("yelp_id"), feature_array("stars", "five_star", "four_star").alias("features"))


def second_city_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_city_vectors(second_city_profiles_plan(spark, data_dir), read_table(spark, data_dir, "businesses"))


def labelled_vectors(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows joined with every label row of the business; no voting."""
    return vectors.join(labels.select("yelp_id", "risk", "worker_id"), "yelp_id").select(
        "lv_id", "yelp_id", "name", "features", "risk", "worker_id")


def labelled_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_vectors(feature_vectors_job(spark, data_dir), read_table(spark, data_dir, "crowd_labels"))


def split_rows(labelled: DataFrame) -> DataFrame:
    """Usable labels (0, 1, 2) with a reproducible 70/30 train/test split."""
    usable = labelled.where(F.col("risk").isin(0, 1, 2))
    return hash_split(usable, ["lv_id", "yelp_id", "risk", "worker_id"])


def split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(labelled_vectors_job(spark, data_dir)).select("lv_id", "yelp_id", "risk", "worker_id", "split")


def model_rows(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Split labelled rows with complete features, written once and cached for fitting."""
    rows = split_rows(labelled_vectors_job(spark, data_dir)).where(all_present("features"))
    write_parquet(rows, out_path)
    rows = spark.read.parquet(out_path)
    return with_vector(rows).withColumn("label_d", F.col("risk").cast("double")).cache()


def _predictions(model, rows: DataFrame) -> DataFrame:
    return (predict(model, rows)
            .select("lv_id", "yelp_id", "name", F.col("features")[0].alias("stars"), "split",
                    F.col("risk").alias("label"), "prediction"))


def _report(name: str, predictions: DataFrame) -> dict:
    reports = {"metrics": [r.asDict() for r in evaluate(predictions).collect()],
               "confusion": [r.asDict() for r in confusion(predictions).collect()],
               "majority_error": majority_error(predictions)}
    log.info("%s reports: %s", name, reports)
    return reports


def train_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Fit the risk tree on the train rows; return (model, predictions of every row, reports).

    The model is kept in ``out_dir/model``, for scoring later or elsewhere.
    """
    out_dir = out_dir or work_path(spark, "risk_tree")
    rows = model_rows(spark, data_dir, f"{out_dir}/rows")
    model = fit_tree(rows.where(F.col("split") == "train"))
    model.write().save(f"{out_dir}/model")
    write_parquet(_predictions(model, rows), f"{out_dir}/predictions")
    rows.unpersist()
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    return model, predictions, _report("risk tree", predictions)


def stored_tree(spark: SparkSession, data_dir: str) -> str:
    """The folder of a risk tree and its predictions, fitted once for the tables as they are."""
    return made_once(spark, "risk_tree", [table_path(data_dir, t) for t in LABELLED_TABLES],
                     lambda folder: train_tree(spark, data_dir, folder))


def train_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_tree(spark, data_dir)[1]


def prediction_lines(predictions: DataFrame) -> DataFrame:
    """The exported text line of each prediction, beside the columns that it is made of.

    Fields are parted by a comma and a space and never quoted.  Line breaks in a
    name become spaces, so each row is one line; a missing name or rating is empty.
    """
    fields = ["yelp_id", F.translate("name", "\r\n", "  "), "stars", "label", F.col("prediction").cast("double")]
    texts = [F.coalesce((F.col(f) if isinstance(f, str) else f).cast("string"), F.lit("")) for f in fields]
    return predictions.select("yelp_id", "name", "stars", "label", "prediction", F.concat_ws(", ", *texts).alias("line"))


def forest_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the forest's text export holds, with the columns behind them."""
    return prediction_lines(train_forest_job(spark, data_dir))


def train_forest(spark: SparkSession, data_dir: str, out_dir: str):
    """Fit the three-tree forest; write predictions as one text file; return (model, predictions, reports)."""
    rows = model_rows(spark, data_dir, f"{out_dir}/rows")
    model = fit_forest(rows.where(F.col("split") == "train"))
    write_parquet(_predictions(model, rows), f"{out_dir}/predictions")
    rows.unpersist()
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    write_lines(prediction_lines(predictions), "line", f"{out_dir}/predictions_text")
    return model, predictions, _report("risk forest", predictions)


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_forest(spark, data_dir, work_path(spark, "risk_forest"))[1]


def flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat model table as (yelp_id, split, label, vec, label_d), split 70/30 by yelp_id."""
    flat = read_table(spark, data_dir, "risk_features")
    rows = hash_split(flat, ["yelp_id"]).withColumn("features", F.array(*[F.col(c) for c in FLAT_FEATURES]))
    return with_vector(rows).withColumn("label", F.col("risk_rating")).withColumn("label_d", F.col("label").cast("double"))


def train_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, one per class against the rest, on the flat model table."""
    rows = flat_rows(spark, data_dir).cache()
    model = fit_boosted(rows.where(F.col("split") == "train"))
    predictions = predict(model, rows).select("yelp_id", "split", "label", "prediction")
    out = work_path(spark, "risk_boosted")
    write_parquet(predictions, out)
    rows.unpersist()
    result = spark.read.parquet(out)
    _report("boosted trees", result)
    return result


def train_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on the flat model table; labels keep their own values.

    Spark's naive Bayes numbers classes 0..k-1, so the training labels are
    indexed first and predictions are mapped back: a class absent from the
    training rows is never predicted in another class's name.
    """
    rows = flat_rows(spark, data_dir).cache()
    train = rows.where(F.col("split") == "train")
    labels = sorted(r[0] for r in train.select("label").distinct().collect())
    to_index = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(float(i)))])
    to_label = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(i), F.lit(v))])
    model = fit_naive_bayes(train.withColumn("label_d", F.element_at(to_index, F.col("label"))))
    predictions = (predict(model, rows).withColumn("prediction", F.element_at(to_label, F.col("prediction")))
                   .select("yelp_id", "split", "label", "prediction"))
    out = work_path(spark, "risk_naive_bayes")
    write_parquet(predictions, out)
    rows.unpersist()
    result = spark.read.parquet(out)
    _report("naive Bayes", result)
    return result


def evaluate_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(spark.read.parquet(f"{stored_tree(spark, data_dir)}/predictions"))


def confusion_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion(spark.read.parquet(f"{stored_tree(spark, data_dir)}/predictions"))


def load_tree(folder: str) -> DecisionTreeClassificationModel:
    return DecisionTreeClassificationModel.load(f"{folder}/model")


def score_restaurants(spark: SparkSession, data_dir: str, tree: str, out_path: str) -> DataFrame:
    """Every profiled restaurant of both cities, scored by the tree stored in the folder ``tree``.

    Nothing is fitted here and no label is read.  Restaurants with a missing
    feature can't be scored and are left out.
    """
    vectors = (feature_vectors_job(spark, data_dir).select(F.lit("first").alias("city"), "yelp_id", "features")
               .unionByName(second_city_vectors_job(spark, data_dir).select(F.lit("second").alias("city"), "yelp_id", "features")))
    scored = predict(load_tree(tree), with_vector(vectors.where(all_present("features"))))
    write_parquet(scored.select("city", "yelp_id", F.col("features")[0].alias("stars"), F.col("prediction").alias("risk")),
                  out_path)
    return spark.read.parquet(out_path)


def score_restaurants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_restaurants(spark, data_dir, stored_tree(spark, data_dir), work_path(spark, "restaurant_scores"))


def transfer_second_city(spark: SparkSession, data_dir: str, out_path: str, model=None) -> DataFrame:
    """Score second-city businesses with the first city's tree; write and return ``(yelp_id, risk)``."""
    model = model or load_tree(stored_tree(spark, data_dir))
    vectors = with_vector(second_city_vectors_job(spark, data_dir).where(all_present("features")))
    write_parquet(predict(model, vectors).select("yelp_id", F.col("prediction").alias("risk")), out_path)
    return spark.read.parquet(out_path)


def transfer_second_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfer_second_city(spark, data_dir, work_path(spark, "second_city_risk"))


def transfer_per_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-review second-city scoring: each review's own rating replaces the business rating."""
    model = load_tree(stored_tree(spark, data_dir))
    profiles = second_city_profiles_plan(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviews").select(F.col("business_id").alias("yid"), "review_id",
                                                            F.col("stars").alias("review_stars"))
    rows = (profiles.join(reviews, "yid")
            .select(F.col("yid").alias("yelp_id"), "review_id",
                    feature_array("review_stars", "five_star", "four_star").alias("features"))
            .where(all_present("features")))
    return (predict(model, with_vector(rows))
            .select("yelp_id", "review_id", F.col("features")[0].alias("stars"), F.col("prediction").alias("risk")))
