"""Scalar functions and small rate cases with expected answers."""

import datetime as dt

from pyspark.sql import functions as F

from platewatch.functions.bands import FIVE_BAND_CUTS, FOUR_BAND_CUTS, five_band, four_band
from platewatch.functions.labels import risk_label
from platewatch.functions.text import ascii_only, last_zip_in, normalize_address, sanitize_text, zip5
from platewatch.functions.tones import item_score
from platewatch.operators.lookups import clean_dictionary
from platewatch.operators.rates import inspection_rates


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_address_normalisation(spark):
    m = F.create_map(F.lit("N"), F.lit("NORTH"), F.lit("ST"), F.lit("STREET"))
    assert one(spark, normalize_address("v", m), " 1 n\nmain st. st ") == "1 NORTH MAIN ST. STREET"
    assert one(spark, normalize_address("v", m), "   ") == ""
    assert one(spark, normalize_address("v", m), None) is None


def test_dictionary_last_row_wins_and_trims(spark):
    raw = spark.createDataFrame([(" ANX", " ANNEX", 1), ("ANX", "ANEX ", 2), ("  ", "X", 3), ("Blvd", "B", 4)],
                                "SHORT string, FULL string, _row int")
    got = {r["short"]: r["full"] for r in clean_dictionary(raw).collect()}
    assert got == {"ANX": "ANEX", "Blvd": "B"}


def test_zip_and_text_helpers(spark):
    assert one(spark, zip5("v"), "89109-1234") == "89109"
    assert one(spark, last_zip_in("v"), "23082 S Main\nLas Vegas, NV 89109-1234") == "89109"
    assert one(spark, last_zip_in("v"), "1 Main St") is None
    assert one(spark, sanitize_text("v"), 'a\nb,"c";d') == "a b cd"
    assert one(spark, ascii_only("v"), "abcé1") == "abc1"


def test_bands_at_and_around_cut_points(spark):
    for cuts, fn in ((FOUR_BAND_CUTS, four_band), (FIVE_BAND_CUTS, five_band)):
        top = len(cuts) + 1
        for i, cut in enumerate(cuts):
            assert one(spark, fn("v"), cut, "v double") == top - i - 1
            assert one(spark, fn("v"), cut - 1e-9, "v double") == top - i
        assert one(spark, fn("v"), None, "v double") is None


def test_rate_cases(spark):
    # Made-up inspection dates for the test.
    rows = []
    cases = {"p1": ["2015-03-10"], "p2": ["2015-03-01", "2015-03-15", "2015-03-31"],
             "p3": ["2015-01-31", "2015-02-01"],
             "p4": ["2010-01-31", "2011-01-01", "2011-05-05", "2012-01-01", "2012-07-01 10:00:00"],
             "p5": [None, "0000-00-00 00:00:00"]}
    for p, dates in cases.items():
        rows += [(p, d) for d in dates]
    df = spark.createDataFrame(rows, "RESTAURANT_PERMIT string, DATE string")
    got = {r["permit"]: r for r in inspection_rates(df).collect()}
    assert (got["p1"]["vio_per_year"], got["p1"]["four_band"], got["p1"]["five_band"]) == (1.0, 4, 5)
    assert (got["p2"]["vio_per_year"], got["p2"]["four_band"], got["p2"]["five_band"]) == (3.0, 1, 2)
    assert abs(got["p3"]["vio_per_year"] - 24.0) < 1e-9 and got["p3"]["five_band"] == 1
    assert (got["p4"]["span_years"], got["p4"]["vio_per_year"], got["p4"]["four_band"]) == (2.5, 2.0, 2)
    assert got["p4"]["first_date"] == dt.date(2010, 1, 31)
    assert got["p5"]["inspections"] == 2 and got["p5"]["vio_per_year"] is None and got["p5"]["four_band"] is None


def test_tone_items_and_risk_words(spark):
    ddl = "v array<string>"
    assert one(spark, item_score("v", 2), ["Anger:0.1", "Disgust:0.25"], ddl) == 0.25
    assert one(spark, item_score("v", 2), ["Anger:0.1", "Disgust:"], ddl) is None
    assert one(spark, item_score("v", 2), ["Anger:0.1", "Disgust"], ddl) is None
    assert one(spark, item_score("v", 3), ["Anger:0.1"], ddl) is None
    words = [one(spark, risk_label("v"), c, "v int") for c in (0, 1, 2, 7, None)]
    assert words == ["Low", "Medium", "High", "High", "High"]


def test_relational_helpers(spark):
    from platewatch.operators.relational import count_within, restrict_to_ids
    from platewatch.sources.readers import run_sql
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    assert sorted((r["k"], r["n"]) for r in count_within(df, "k").collect()) == [("a", 2), ("a", 2), ("b", 1)]
    ids = spark.createDataFrame([("a",), ("a",)], "k string")
    assert restrict_to_ids(df, ids, "k").count() == 2
    assert run_sql(spark, "SELECT sum(v) AS s FROM {t}", t=df).first()["s"] == 10


def test_flatten_tone_response_and_external_scorer(spark):
    from platewatch.functions.tones import flatten_tone_response
    from platewatch.operators.tones import enrich_text, tone_document
    answer = tone_document([i / 20 for i in range(13)])
    items = one(spark, flatten_tone_response("v"), answer)
    assert len(items) == 13 and items[0] == "Anger:0.0" and items[12] == "Emotional Range:0.6"
    assert one(spark, flatten_tone_response("v"), "{}") == []

    def factory():
        def score(text):
            if "fail" in text:
                raise RuntimeError("service error")
            return tone_document([0.5] * 13)
        return score

    # Made-up review texts for the test.
    df = spark.createDataFrame([("r1", "good food"), ("r2", "   "), ("r3", None), ("r4", "fail now")],
                               "review_id string, text string")
    out = enrich_text(df, "review_id", "text", factory).select("review_id", flatten_tone_response("response").alias("t"))
    sizes = {r["review_id"]: len(r["t"]) for r in out.collect()}
    assert sizes == {"r1": 13, "r2": 0, "r3": 0, "r4": 0}


def test_tone_comparison_scores_each_text_once(spark):
    import os

    from platewatch.plans.tones import compare_scorers_job
    plan = compare_scorers_job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all(lower(" not in plan
