"""Jobs that build on stored models and reports, against brute force and against the rows they came from."""

import math

from pyspark.sql import functions as F

from platewatch.operators.features import nearest_centre_cost
from platewatch.operators.search import answer_searches
from platewatch.plans import modelling
from platewatch.session import made_once


def test_results_are_made_once_until_an_input_changes(spark, scratch):
    made = []
    spark.range(3).write.parquet(f"{scratch}/in")
    again = lambda: made_once(spark, "result", [f"{scratch}/in"], made.append)
    assert again() == again() and len(made) == 1
    spark.range(4).write.mode("overwrite").parquet(f"{scratch}/in")
    assert again() == made[1] != made[0]


def test_searches_equal_brute_force(spark):
    # Made-up names with wildcards, repeats and other cases.
    names = ["Casa", "casa", "Casa", "100% Deli", "a_b", "axb", "", None, "Élan", "élan vital", "Ca", *[f"Cafe {i % 15}" for i in range(40)]]
    searches = ["ca", "c", "casa", "%", "_", "a_b", "0%", "élan", "cafe 1", "none such", "fe 1", "É"]
    report = spark.createDataFrame([(n, 1) for n in names], "name string, score int")
    found = answer_searches(report, spark.createDataFrame([(s,) for s in searches], "search string")).collect()
    assert len(found) == len(searches)
    for r in found:
        hits = sorted(n for n in names if n is not None and r.search.lower() in n.lower())
        begins = sum(n.lower().startswith(r.search.lower()) for n in hits)
        assert (r.prefix_rows, r.matching_rows, r.names) == (begins, len(hits), hits[:10])


def test_cost_of_given_centres(spark):
    points = [[0.0, 0.0], [0.0, 0.0], [3.0, 4.0], [10.0, 0.0]]
    centres = [[0.0, 1.0], [9.0, 0.0], [9.0, 0.0], [50.0, 50.0]]
    best = [min(math.dist(p, c) for c in centres) for p in points]
    frame = spark.createDataFrame([(p,) for p in points], "features array<double>")
    table = spark.createDataFrame([(c,) for c in centres], "centre array<double>")
    for chunk in (1000, 1):
        row = nearest_centre_cost(frame, table, chunk=chunk).first()
        assert row.points == 4 and math.isclose(row.distance_sum, sum(best))
        assert math.isclose(row.squared_sum, sum(d * d for d in best))
    assert tuple(nearest_centre_cost(frame.limit(0), table).first()) == (0, 0.0, 0.0)


def test_stored_tree_scores_without_labels(spark, data_root, scratch):
    """Scores follow the stored tree, even where the labels have changed since."""
    data = f"{data_root}/sf0.01"
    tree = modelling.stored_tree(spark, data)
    assert modelling.stored_tree(spark, data) == tree
    for name in (*modelling.LABELLED_TABLES, "second_city_rates"):
        rows = modelling.read_table(spark, data, name)
        rows = rows.withColumn("risk", F.lit(0)) if name == "crowd_labels" else rows
        rows.write.parquet(f"{scratch}/tables/{name}.parquet")
    first = modelling.score_restaurants(spark, data, tree, f"{scratch}/a")
    changed = modelling.score_restaurants(spark, f"{scratch}/tables", tree, f"{scratch}/b")
    assert sorted(first.collect()) == sorted(changed.collect())
    assert {r.city for r in first.select("city").distinct().collect()} == {"first", "second"}
    given = spark.read.parquet(f"{tree}/predictions").select("yelp_id", "prediction").distinct()
    both = given.join(first.where("city = 'first'"), "yelp_id")
    assert both.count() == given.count() > 0 and both.where("prediction != risk").count() == 0


def test_prediction_lines(spark):
    # Made-up predictions, one with a line break and a comma in its name.
    rows = [("b1", "Joe's, \nGrill", 4.5, 1, 2), ("b2", None, 3.0, 0, 0)]
    found = modelling.prediction_lines(spark.createDataFrame(
        rows, "yelp_id string, name string, stars double, label int, prediction int"))
    assert [r.line for r in found.collect()] == ["b1, Joe's,  Grill, 4.5, 1, 2.0", "b2, , 3.0, 0, 0.0"]
