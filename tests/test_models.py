"""Fitted models: one prediction per row, reproducible splits, quality floors and metric arithmetic."""

from pyspark.sql import functions as F

from platewatch.operators.features import euclidean
from platewatch.operators.models import confusion, evaluate, hash_split, majority_error
from platewatch.plans import modelling


def test_metrics_arithmetic(spark):
    # Made-up labels and predictions for the test.
    rows = [(0, 0, "test"), (0, 0, "test"), (0, 1, "test"), (1, 1, "test"), (2, 1, "test"), (2, 2, "test")]
    df = spark.createDataFrame(rows, "label int, prediction int, split string")
    got = {r["scope"]: r for r in evaluate(df).collect()}
    assert abs(got["test"]["error"] - 1 / 3) < 1e-12 and abs(got["test"]["f1"] - 2 / 3) < 1e-12
    cm = {(r["label"], r["prediction"]): r["rows"] for r in confusion(df).where("scope = 'test'").collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 1): 1, (2, 1): 1, (2, 2): 1}
    empty = evaluate(df.where("split = 'train'")).collect()
    assert all(r["rows"] == 0 and r["error"] is None for r in empty if r["scope"] == "test")


def test_cluster_cost_sums(spark):
    pts = spark.createDataFrame([([float(x)],) for x in (0, 4, 100, 104, 200, 204)], "features array<double>")
    centres = F.array(F.lit(2.0)), F.array(F.lit(102.0)), F.array(F.lit(202.0))
    d = pts.select(F.least(*[euclidean(F.col("features"), c) for c in centres]).alias("d"))
    got = d.agg(F.sum("d"), F.sum(F.col("d") * F.col("d"))).first()
    assert (got[0], got[1]) == (12.0, 24.0)


def test_split_is_reproducible_and_partition_free(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    a = hash_split(df, ["k"]).repartition(7)
    b = hash_split(df.repartition(3), ["k"])
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'train'").count() / 5000
    assert abs(share - 0.7) < 0.02


def test_tree_and_transfer(spark, data_root):
    data = f"{data_root}/sf0.01"
    model, predictions, reports = modelling.train_tree(spark, data)
    labelled = modelling.split_rows(modelling.labelled_vectors_job(spark, data))
    assert predictions.count() == labelled.where(modelling.all_present("features")).count()
    assert set(r[0] for r in predictions.select("prediction").distinct().collect()) <= {0, 1, 2}
    again = modelling.train_tree(spark, data)[1]
    key = lambda df: sorted((r["lv_id"], r["worker_id"] if "worker_id" in r else "", r["prediction"]) for r in df.collect())
    assert key(predictions) == key(again)
    test = predictions.where("split = 'test'")
    error = test.where("label <> prediction").count() / test.count()
    assert error <= reports["majority_error"]
    risk = modelling.transfer_second_city(spark, data, f"{spark.sparkContext.getCheckpointDir()}/t-risk", model)
    assert risk.count() == risk.select("yelp_id").distinct().count()


def test_naive_bayes_keeps_label_values(spark, data_root):
    out = modelling.train_naive_bayes_job(spark, f"{data_root}/sf0.01")
    train_labels = {r[0] for r in out.where("split = 'train'").select("label").distinct().collect()}
    test = out.where("split = 'test'")
    assert test.where("label <> prediction").count() / test.count() <= majority_error(out)
    assert {r[0] for r in out.select("prediction").distinct().collect()} <= train_labels


def test_clusters_are_valid(spark, data_root):
    clustered = modelling.cluster_restaurants_job(spark, f"{data_root}/sf0.01")
    summary = {r["cluster"]: r for r in modelling.cluster_summary(clustered).collect()}
    assert set(summary) == {0, 1, 2}
    centres = [summary[i]["centre"] for i in range(3)]
    assert centres == sorted(centres)
    for r in clustered.collect():
        d = [sum((a - b) ** 2 for a, b in zip(r["features"], c)) for c in centres]
        assert d[r["cluster"]] <= min(d) + 1e-9
