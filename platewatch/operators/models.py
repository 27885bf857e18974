"""Model fitting, prediction and evaluation on top of ``pyspark.ml``."""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, NaiveBayes, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .features import euclidean

SEED = 42
TRAIN_SHARE = 0.7


def hash_split(df: DataFrame, cols: list[str], seed: int = SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of ``cols``.

    The split depends only on the row's values and the seed, never on
    partitioning or order, so reruns agree.
    """
    u = F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(u < train_share, F.lit("train")).otherwise(F.lit("test")))


def with_vector(df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def fit_tree(train: DataFrame, seed: int = SEED):
    """Three-class decision tree: entropy impurity, depth at most 10, at most 32 bins."""
    return DecisionTreeClassifier(featuresCol="vec", labelCol="label_d", impurity="entropy", maxDepth=10,
                                  maxBins=32, seed=seed).fit(train)


def fit_forest(train: DataFrame, seed: int = SEED):
    """Random forest of three trees: entropy impurity, depth at most 4."""
    return RandomForestClassifier(featuresCol="vec", labelCol="label_d", numTrees=3, impurity="entropy",
                                  maxDepth=4, seed=seed).fit(train)


def fit_boosted(train: DataFrame, seed: int = SEED):
    """Boosted trees (3 rounds, depth 3, step 0.1), one model per class against the rest."""
    gbt = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.1, seed=seed)
    return OneVsRest(classifier=gbt, featuresCol="vec", labelCol="label_d").fit(train)


def fit_naive_bayes(train: DataFrame):
    """Multinomial naive Bayes with additive smoothing 1."""
    return NaiveBayes(featuresCol="vec", labelCol="label_d", smoothing=1.0, modelType="multinomial").fit(train)


def predict(model, df: DataFrame) -> DataFrame:
    """``df`` with an integer ``prediction``; model helper columns removed."""
    out = model.transform(df).withColumn("prediction", F.col("prediction").cast("int"))
    return out.drop(*[c for c in ("rawPrediction", "probability") if c in out.columns])


def evaluate(predictions: DataFrame, scopes=("test", "all")) -> DataFrame:
    """Error and micro precision, recall and F1 (each 1 - error) per scope; null metrics for no rows."""
    spark = predictions.sparkSession
    tagged = predictions.select(
        F.explode(F.array(F.lit("all"), F.when(F.col("split") == "test", F.lit("test")))).alias("scope"),
        (F.col("label") != F.col("prediction")).cast("double").alias("wrong")).where(F.col("scope").isNotNull())
    agg = tagged.groupBy("scope").agg(F.count(F.lit(1)).alias("rows"), F.avg("wrong").alias("error"))
    names = spark.createDataFrame([(s,) for s in scopes], "scope string")
    joined = names.join(agg, "scope", "left")
    acc = 1 - F.col("error")
    return joined.select("scope", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "error",
                         acc.alias("precision"), acc.alias("recall"), acc.alias("f1"))


def confusion(predictions: DataFrame) -> DataFrame:
    """Counts by (scope, true label, predicted class); rows are indexed by the true label."""
    tagged = predictions.select(
        F.explode(F.array(F.lit("all"), F.when(F.col("split") == "test", F.lit("test")))).alias("scope"),
        "label", "prediction").where(F.col("scope").isNotNull())
    return tagged.groupBy("scope", "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def majority_error(predictions: DataFrame) -> float | None:
    """Test error of always predicting the most frequent training label."""
    train = predictions.where(F.col("split") == "train").groupBy("label").count()
    top = train.orderBy(F.desc("count"), F.asc("label")).first()
    test = predictions.where(F.col("split") == "test")
    if top is None:
        return None
    row = test.agg(F.avg((F.col("label") != F.lit(top["label"])).cast("double"))).first()
    return row[0]


def fit_kmeans(df: DataFrame, k: int = 3, max_iter: int = 100, seed: int = SEED):
    """k-means with squared Euclidean distance on the raw feature vectors."""
    return KMeans(featuresCol="vec", predictionCol="_cluster", k=k, maxIter=max_iter, seed=seed, tol=0.0).fit(df)


def renumbered_clusters(spark: SparkSession, model) -> Column:
    """A map from the model's cluster ids to ids ordered by centre (first coordinate, then the next)."""
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    mapping = {old: new for new, old in enumerate(order)}
    return F.create_map(*[x for old, new in mapping.items() for x in (F.lit(old), F.lit(new))])


def assign_clusters(df: DataFrame, model, features: str = "features") -> DataFrame:
    """Each row's renumbered cluster and its Euclidean distance to the mean of its cluster's members."""
    mapping = renumbered_clusters(df.sparkSession, model)
    clustered = (model.transform(df).withColumn("cluster", F.element_at(mapping, F.col("_cluster")).cast("int"))
                 .drop("_cluster"))
    n = len(model.clusterCenters()[0])
    centres = (clustered.groupBy("cluster")
               .agg(F.array(*[F.avg(F.col(features)[i]) for i in range(n)]).alias("_centre")))
    return (clustered.join(F.broadcast(centres), "cluster")
            .withColumn("distance", euclidean(F.col(features), F.col("_centre"))).drop("_centre"))
