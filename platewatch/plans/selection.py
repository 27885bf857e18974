"""Choice of the risk classifier by cross-validation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, NaiveBayes, OneVsRest,
                                       RandomForestClassifier)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.models import SEED, with_vector
from ..session import stored, work_path
from ..sources.writers import write_parquet
from .modelling import flat_rows

COLUMNS = {"featuresCol": "vec", "labelCol": "label_d"}


def boosted(rounds: int, depth: int, step: float) -> OneVsRest:
    return OneVsRest(classifier=GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=step, seed=SEED), **COLUMNS)


#: Each algorithm with the settings of its own training job first, then others.
CANDIDATES: dict[tuple[str, str], Callable] = {
    ("tree", "depth=10"): lambda: DecisionTreeClassifier(impurity="entropy", maxDepth=10, maxBins=32, seed=SEED, **COLUMNS),
    ("tree", "depth=4"): lambda: DecisionTreeClassifier(impurity="entropy", maxDepth=4, maxBins=32, seed=SEED, **COLUMNS),
    ("forest", "trees=3, depth=4"): lambda: RandomForestClassifier(numTrees=3, impurity="entropy", maxDepth=4, seed=SEED, **COLUMNS),
    ("forest", "trees=20, depth=6"): lambda: RandomForestClassifier(numTrees=20, impurity="entropy", maxDepth=6, seed=SEED, **COLUMNS),
    ("boosted", "rounds=3, depth=3, step=0.1"): lambda: boosted(3, 3, 0.1),
    ("boosted", "rounds=5, depth=3, step=0.3"): lambda: boosted(5, 3, 0.3),
    ("naive_bayes", "smoothing=1"): lambda: NaiveBayes(smoothing=1.0, modelType="multinomial", **COLUMNS),
    ("naive_bayes", "smoothing=10"): lambda: NaiveBayes(smoothing=10.0, modelType="multinomial", **COLUMNS),
}


def fitted(estimator, train: DataFrame) -> tuple[object, list[int]]:
    """The model and its classes: class ``i`` stands for the ``i``-th label that occurs in ``train``."""
    labels = sorted(r[0] for r in train.select("label").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    # A copy leaves the training summary behind, which holds the session and can't be sent to tasks.
    return estimator.fit(train.withColumn("label_d", number.cast("double"))).copy(), labels


def error_of(model: tuple[object, list[int]] | int, rows: DataFrame) -> float | None:
    """The share of rows whose label the model misses; null without rows.  A number is a model that always says it."""
    if isinstance(model, int):
        predicted = F.lit(model)
    else:
        rows = model[0].transform(rows)
        predicted = F.element_at(F.array(*map(F.lit, model[1])), (F.col("prediction") + 1).cast("int"))
    return rows.agg(F.avg((F.col("label") != predicted).cast("double"))).first()[0]


def choose_model(rows: DataFrame, out_dir: str, folds: int = 3, candidates: dict[tuple[str, str], Callable] = CANDIDATES) -> DataFrame:
    """Compare ``candidates`` on ``rows`` (``yelp_id``, ``split``, ``label``, ``features``) and store the best one.

    A hash of the id puts every training row into one of ``folds`` parts, the
    same for all candidates.  The model with the smallest mean error over the
    parts, each predicted by a model of the others, is chosen; of equals, the
    first.  Test rows only show how each does on unseen data.  The chosen model
    goes to ``out_dir/model`` and the labels of its classes to ``out_dir/classes``.
    """
    spark = rows.sparkSession
    fold = F.pmod(F.xxhash64("yelp_id", F.lit(SEED + 1)), F.lit(folds))
    rows = with_vector(stored(rows.select("yelp_id", "split", "label", "features").withColumn("fold", fold), "model-rows")).cache()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    results, models = [], []
    for (algorithm, settings), make in candidates.items():
        errors = []
        for part in range(folds):
            others = train.where(F.col("fold") != part)
            kinds = [r[0] for r in others.select("label").distinct().limit(2).collect()]
            if kinds:
                errors.append(error_of(fitted(make(), others) if len(kinds) > 1 else kinds[0], train.where(F.col("fold") == part)))
        errors = [e for e in errors if e is not None]
        models.append(fitted(make(), train))
        results.append((algorithm, settings, sum(errors) / len(errors) if errors else 1.0, error_of(models[-1], test)))
    best = min(range(len(results)), key=lambda i: results[i][2])
    models[best][0].write().save(f"{out_dir}/model")
    write_parquet(spark.createDataFrame(list(enumerate(models[best][1])), "class int, label int"), f"{out_dir}/classes")
    rows.unpersist()
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(results)],
                                 "algorithm string, settings string, cv_error double, test_error double, chosen boolean")


def choose_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every candidate on the flat model table; the chosen model is stored."""
    return choose_model(flat_rows(spark, data_dir), work_path(spark, "chosen_model"))
