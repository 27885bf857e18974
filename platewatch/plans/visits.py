"""Jobs on inspection visits: what preceded each visit, which visits are overdue, and how permits and chains compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import leading_date
from ..operators.linkage import one_to_one
from ..operators.ranking import count_above
from ..operators.rates import inspection_rates
from ..operators.relational import latest_per_key
from ..session import work_path
from ..sources.readers import read_table
from ..sources.writers import write_parquet


def current_visits(inspections: DataFrame) -> DataFrame:
    """``permit``, ``inspection_date`` and the highest ``demerits`` of every day with a valid, current record."""
    latest = latest_per_key(inspections, "SERIAL_NUMBER", F.col("RECORD_UPDATED")).withColumn("inspection_date", leading_date("DATE"))
    return (latest.where(F.col("inspection_date").isNotNull()).groupBy(F.col("RESTAURANT_PERMIT").alias("permit"), "inspection_date")
            .agg(F.max("INSPECTION_DEMERITS").alias("demerits")))


def outcome_history(links: DataFrame, visits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each visit of a linked permit beside the reviews written since the visit before.

    ``visits`` are those of ``current_visits``.  A review counts for the first
    visit after its date, so no visit sees a later review and none is counted
    twice.  Reviews are added up by business and day before they meet the
    visits, so a business with very many reviews brings at most one row per
    day.  The days of a permit's visits travel as one sorted list.
    """
    visits = links.join(visits, F.col("lv_id") == F.col("permit")).drop("permit")
    before = F.lag("inspection_date").over(Window.partitionBy("lv_id").orderBy("inspection_date"))
    visits = visits.withColumn("previous_date", before)
    days = (reviews.dropDuplicates(["review_id"]).withColumn("day", leading_date("date")).where("day IS NOT NULL")
            .groupBy(F.col("business_id").alias("yelp_id"), "day")
            .agg(F.count("*").alias("n"), F.sum("stars").alias("stars"), F.sum(F.coalesce("votes.useful", F.lit(0))).alias("useful")))
    calendar = visits.groupBy("lv_id", "yelp_id").agg(F.array_sort(F.collect_set("inspection_date")).alias("dates"))
    following = F.try_element_at(F.filter("dates", lambda d: d > F.col("day")), F.lit(1))
    seen = (days.join(calendar, "yelp_id").select("lv_id", following.alias("inspection_date"), "n", "stars", "useful")
            .where("inspection_date IS NOT NULL").groupBy("lv_id", "inspection_date")
            .agg(F.sum("n").alias("reviews"), (F.sum("stars") / F.sum("n")).alias("mean_stars"), F.sum("useful").alias("useful_votes")))
    return visits.join(seen, ["lv_id", "inspection_date"], "left").select(
        "lv_id", "yelp_id", "inspection_date", "previous_date", "demerits", F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "mean_stars", F.coalesce("useful_votes", F.lit(0)).alias("useful_votes"))


def outcome_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training history for predicting inspection outcomes, written as a table."""
    out = work_path(spark, "outcome_history")
    write_parquet(outcome_history(one_to_one(read_table(spark, data_dir, "verified_pairs")),
                                  current_visits(read_table(spark, data_dir, "inspections")), read_table(spark, data_dir, "reviews")), out)
    return spark.read.parquet(out)


def missed_inspections(permits: DataFrame, inspections: DataFrame) -> DataFrame:
    """Every permit with its usual days between visits, and whether its next visit is overdue on the latest day on record."""
    days = inspections.select(F.col("RESTAURANT_PERMIT").alias("permit"), leading_date("DATE").alias("day")).where("day IS NOT NULL")
    visits = days.distinct().groupBy("permit").agg(F.count("*").alias("visits"), F.min("day").alias("first"), F.max("day").alias("last_date"))
    today = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    known = permits.select(F.col("PERMIT_NUMBER").alias("permit")).join(visits, "permit", "left")
    gap = F.when(F.col("visits") > 1, F.date_diff("last_date", "first") / (F.col("visits") - 1))
    since = F.date_diff(today, "last_date")
    return known.select("permit", F.coalesce("visits", F.lit(0)).alias("visits"), "last_date", gap.alias("usual_gap_days"),
                        since.alias("days_since"), F.when(F.col("visits").isNull(), True).otherwise(since > gap).alias("missed"))


def missed_inspections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missed_inspections(read_table(spark, data_dir, "establishments"), read_table(spark, data_dir, "inspections"))


def rated_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits with an inspection rate, beside their attributes."""
    rates = inspection_rates(read_table(spark, data_dir, "inspections")).where("vio_per_year IS NOT NULL")
    return read_table(spark, data_dir, "establishments").join(
        rates.select(F.col("permit").alias("PERMIT_NUMBER"), "vio_per_year", "four_band"), "PERMIT_NUMBER")


def share_above(rows: DataFrame, scope: str, value: str) -> DataFrame:
    """``scope``, ``value`` and ``share``: how many of the scope's other rows have a strictly higher value; null for an only row."""
    return count_above(rows, scope, value).select(
        scope, value, F.when(F.col("total") > 1, F.col("above") / (F.col("total") - 1)).alias("share"))


def restaurant_standing(permits: DataFrame) -> DataFrame:
    """Each permit's share of other permits, and of others of its category, with a higher (worse) rate."""
    rated = permits.select(F.col("PERMIT_NUMBER").alias("permit"), F.col("LOCATION_NAME").alias("name"),
                           F.col("CATEGORY_NAME").alias("category"), "vio_per_year",
                           F.round("vio_per_year", 6).alias("rate"), F.lit("city").alias("city"))
    city = share_above(rated, "city", "rate").withColumnRenamed("share", "city_share")
    category = share_above(rated.where("category IS NOT NULL"), "category", "rate").withColumnRenamed("share", "category_share")
    return rated.join(city, ["city", "rate"]).join(category, ["category", "rate"], "left").select(
        "permit", "name", "category", "vio_per_year", "city_share", "category_share")


def restaurant_standing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurant_standing(rated_permits(spark, data_dir))


def chain_comparison(permits: DataFrame) -> DataFrame:
    """The spread of inspection rates over the branches of every name with two or more."""
    rate = F.col("vio_per_year")
    chains = permits.groupBy(F.trim(F.lower("LOCATION_NAME")).alias("chain")).agg(
        F.count("*").alias("branches"), F.avg(rate).alias("mean_rate"), F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate"),
        F.round(F.stddev_samp(rate), 6).alias("rate_stddev"), F.min("four_band").alias("worst_band"), F.max("four_band").alias("best_band"))
    same = F.when(F.col("min_rate") == F.col("max_rate"), 0.0).otherwise(F.col("rate_stddev"))
    return chains.where("branches > 1").withColumn("rate_stddev", same)


def chain_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain_comparison(rated_permits(spark, data_dir))
