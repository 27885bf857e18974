"""Inspection-history jobs: summaries, rates, bands, parsing, merging and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import leading_date
from ..operators.rates import RATE_COLUMNS, inspection_rates, inspection_summary, merge_summaries
from ..operators.relational import latest_per_key
from ..session import work_path
from ..sources.readers import read_table
from ..sources.schemas import schema_of
from ..sources.versioned import BucketedTable, VersionedTable, fingerprint
from ..sources.writers import write_parquet

RATE_SCHEMA = ("permit string, inspections bigint, first_date date, last_date date, span_years double, "
               "vio_per_year double, four_band int, five_band int")

CUTPOINT_PROBABILITIES = (0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8)


def summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, first and last valid inspection date per permit."""
    return inspection_summary(read_table(spark, data_dir, "inspections"))


def rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly inspection-record rate with four-band and five-band scores per permit."""
    return inspection_rates(read_table(spark, data_dir, "inspections"))


def band_counts(rates: DataFrame) -> DataFrame:
    """Permits per (scale, band), null bands included."""
    four = rates.select(F.lit("four").alias("scale"), F.col("four_band").alias("band"))
    five = rates.select(F.lit("five").alias("scale"), F.col("five_band").alias("band"))
    return four.unionByName(five).groupBy("scale", "band").agg(F.count(F.lit(1)).alias("permits"))


def band_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of permits in each four-band and five-band class."""
    return band_counts(rates_job(spark, data_dir))


def rate_cutpoints(rates: DataFrame, probabilities=CUTPOINT_PROBABILITIES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the yearly rate (relative rank error 1/accuracy) with the exact n.

    One global aggregation of mergeable quantile sketches: each task summarises
    its partition and only the sketches are combined.
    """
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = (rates.where(F.col("vio_per_year").isNotNull())
           .agg(F.percentile_approx("vio_per_year", ps, accuracy).alias("q"), F.count(F.lit(1)).alias("n")))
    return (agg.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("rate"))).alias("z"), "n")
            .select(F.col("z.p").alias("p"), F.col("z.rate").alias("rate"), "n"))


def cutpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile and quintile cut points of the yearly rate, to review the fixed band thresholds."""
    return rate_cutpoints(rates_job(spark, data_dir))


def parse_history(inspections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw inspection rows into parsed rows and quarantined rows with a reason.

    Parsed rows get ``inspection_date`` and a trimmed ``violations`` array; rows
    with a null or invalid date are quarantined with reason 'bad_date'.
    """
    dated = inspections.withColumn("inspection_date", leading_date("DATE"))
    codes = F.when(F.col("VIOLATIONS").isNull(), F.array().cast("array<string>")).otherwise(
        F.transform(F.split("VIOLATIONS", ","), lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")))
    kept = dated.where(F.col("inspection_date").isNotNull()).select(
        F.col("SERIAL_NUMBER").alias("serial_number"), F.col("RESTAURANT_PERMIT").alias("permit"),
        "inspection_date", F.col("INSPECTION_TYPE").alias("inspection_type"),
        F.col("INSPECTION_DEMERITS").alias("demerits"), F.col("GRADE").alias("grade"),
        codes.alias("violations"), F.col("RECORD_UPDATED").alias("record_updated"))
    quarantined = (dated.where(F.col("inspection_date").isNull()).drop("inspection_date")
                   .withColumn("reason", F.lit("bad_date")))
    return kept, quarantined


def load_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Parse the inspection history, write parsed and quarantined rows, and report the counts."""
    out_dir = out_dir or work_path(spark, "inspection_history")
    raw = read_table(spark, data_dir, "inspections")
    kept, quarantined = parse_history(raw)
    counts = {"kept": write_parquet(kept, f"{out_dir}/history"),
              "quarantined": write_parquet(quarantined, f"{out_dir}/quarantine")}
    counts["read"] = counts["kept"] + counts["quarantined"]
    return spark.read.parquet(f"{out_dir}/history"), counts


def load_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed inspection rows with a valid date (bad dates are set aside in a quarantine table)."""
    return load_history(spark, data_dir)[0]


def merge_inspections(spark: SparkSession, target_root: str, delivery: DataFrame,
                      delivery_id: str | None = None, buckets: int = 64) -> DataFrame:
    """Merge an inspection delivery into the target keyed by SERIAL_NUMBER; newer RECORD_UPDATED wins.

    The merged result is idempotent (re-applying any rows changes nothing) and
    order-free (batches in any order give the same table).  Only the hash
    buckets of SERIAL_NUMBER that the delivery touches are rewritten.  A commit
    is all or nothing, so a stopped run leaves the previous version in place.
    """
    table = BucketedTable(spark, target_root, "SERIAL_NUMBER", buckets)
    schema = schema_of("inspections")
    delivery = delivery.select(*schema.fieldNames())
    delivery_id = delivery_id or fingerprint(delivery)
    return table.merge(delivery, delivery_id,
                       lambda rows: latest_per_key(rows, "SERIAL_NUMBER", F.col("RECORD_UPDATED")), schema)


def upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per inspection serial after merging the inspection table into an empty target."""
    return merge_inspections(spark, work_path(spark, "inspections_current"), read_table(spark, data_dir, "inspections"))


def refresh_rates(spark: SparkSession, store_root: str, delivery: DataFrame,
                  delivery_id: str | None = None) -> DataFrame:
    """Apply an inspection delivery to a stored rate table, recomputing only the permits it touches.

    Count, first and last date are mergeable, so a touched permit's new row is
    its stored summary combined with the delivery's summary.  Untouched permits
    keep their rows unchanged.  A delivery already in the ledger is skipped.
    """
    table = VersionedTable(spark, store_root)
    delivery_id = delivery_id or fingerprint(delivery)
    stored = table.read(RATE_SCHEMA)
    if delivery_id in table.applied():
        return stored
    delta = inspection_summary(delivery).withColumnRenamed("n", "inspections")
    if stored is None:
        new = merge_summaries(delta.limit(0), delta)
    else:
        touched = delta.select("permit")
        untouched = stored.join(touched, "permit", "left_anti")
        changed = merge_summaries(stored.join(touched, "permit", "left_semi"), delta)
        new = untouched.select(*RATE_COLUMNS).unionByName(changed)
    table.commit(new, delivery_id)
    return table.read(RATE_SCHEMA)

