"""Choice of a model by cross-validation."""

from platewatch.plans import modelling, selection


def test_chosen_model(spark, data_root, scratch):
    few = {k: v for k, v in selection.CANDIDATES.items() if k[0] in ("tree", "naive_bayes")}
    rows = modelling.flat_rows(spark, f"{data_root}/sf0.01")
    found = selection.choose_model(rows, f"{scratch}/a", candidates=few).collect()
    assert [(r.algorithm, r.settings) for r in found] == list(few)
    (best,) = (r for r in found if r.chosen)
    assert best.cv_error == min(r.cv_error for r in found) and all(0 <= r.test_error <= 1 for r in found)
    # Wrong labels on the test rows change their errors alone.
    broken = rows.selectExpr("yelp_id", "split", "features", "if(split = 'test', 2 - label, label) as label")
    again = selection.choose_model(broken, f"{scratch}/b", candidates=few).collect()
    assert [(r.cv_error, r.chosen) for r in again] == [(r.cv_error, r.chosen) for r in found]
    assert spark.read.parquet(f"{scratch}/a/classes").count() == 3


def test_labels_keep_their_values(spark):
    """A class that the training rows lack is never predicted in another's name; made-up rows."""
    rows = modelling.with_vector(spark.createDataFrame(
        [("a", [float(9 * (i % 2)), 1.0], 2 * (i % 2)) for i in range(20)], "yelp_id string, features array<double>, label int"))
    for name, make in selection.CANDIDATES.items():
        if name[0] != "boosted":
            model = selection.fitted(make(), rows)
            assert model[1] == [0, 2] and selection.error_of(model, rows) == 0
