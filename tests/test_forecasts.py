"""Forecasts of coming inspections: splits, priorities, errors, and that later events change nothing before them."""

from pyspark.sql import functions as F

from platewatch.operators.linkage import one_to_one
from platewatch.plans import forecasts
from platewatch.sources.readers import read_table


def inputs(spark, folder):
    return (one_to_one(read_table(spark, folder, "verified_pairs")), read_table(spark, folder, "inspections"),
            read_table(spark, folder, "reviews"))


def test_forecasts(spark, data_root, scratch):
    links, inspections, reviews = inputs(spark, f"{data_root}/sf0.01")
    found = forecasts.forecast_inspections(links, inspections, reviews, f"{scratch}/f").collect()
    visits = sorted(r.inspection_date for r in found if r.split != "next")
    end = visits[-(-7 * len(visits) // 10) - 1]
    assert all(r.split == ("train" if r.inspection_date <= end else "test") for r in found if r.split != "next")
    coming = [r for r in found if r.split == "next"]
    assert sorted(r.lv_id for r in coming) == sorted(r.lv_id for r in links.collect())
    for r in coming:
        assert r.inspection_date is None and r.demerits is None
        assert r.priority == 1 + sum(o.expected_demerits > r.expected_demerits for o in coming)
    assert all(r.priority is None for r in found if r.split != "next")
    errors = spark.read.parquet(f"{scratch}/f/errors").first()
    assert errors.visits == sum(r.split == "test" for r in found) and errors.model_error <= errors.mean_error
    assert spark.read.parquet(f"{scratch}/f/coming_visits").count() == len(coming)


def test_features_know_the_past_only(spark, small):
    links, inspections, reviews = inputs(spark, small)
    day = "2012-01-01"
    every = forecasts.visit_features(links, inspections, reviews).where(F.col("inspection_date") <= day)
    past = forecasts.visit_features(links, inspections.where(F.substring("DATE", 1, 10) <= day), reviews.where(F.col("date") < day))
    rows = {tuple(map(str, r)) for r in every.collect()}
    assert rows and rows == {tuple(map(str, r)) for r in past.where(F.col("inspection_date") <= day).collect()}


def test_nothing_to_learn_from(spark, small, scratch):
    links, inspections, reviews = inputs(spark, small)
    found = forecasts.forecast_inspections(links, inspections.limit(0), reviews, f"{scratch}/f").collect()
    assert len(found) == links.count() and {(r.split, r.expected_demerits, r.priority) for r in found} == {("next", None, 1)}
