"""Inspection counts, observed spans, yearly rates and quality bands per permit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import five_band, four_band
from ..functions.dates import leading_date, per_year, year_span

RATE_COLUMNS = ("permit", "inspections", "first_date", "last_date", "span_years", "vio_per_year",
                "four_band", "five_band")


def inspection_summary(inspections: DataFrame, key: str = "RESTAURANT_PERMIT", date: str = "DATE") -> DataFrame:
    """Rows, first and last valid date per permit: ``(permit, n, first_date, last_date)``.

    Every row counts, whatever its grade or date; unusable dates are ignored by
    the minimum and maximum.  One hash aggregation with map-side partial
    aggregation, so a permit with very many rows does not overload one task.
    """
    d = leading_date(date)
    return inspections.groupBy(F.col(key).alias("permit")).agg(
        F.count(F.lit(1)).alias("n"), F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def with_rates(summary: DataFrame, n: str = "n", first: str = "first_date", last: str = "last_date") -> DataFrame:
    """Add ``span_years``, ``vio_per_year`` and both bands to a per-permit summary."""
    return (summary
            .withColumn("span_years", year_span(first, last))
            .withColumn("vio_per_year", per_year(n, "span_years"))
            .withColumn("four_band", four_band("vio_per_year"))
            .withColumn("five_band", five_band("vio_per_year")))


def inspection_rates(inspections: DataFrame, key: str = "RESTAURANT_PERMIT", date: str = "DATE") -> DataFrame:
    """Yearly inspection-record rate and both bands per permit (columns ``RATE_COLUMNS``)."""
    summary = inspection_summary(inspections, key, date).withColumnRenamed("n", "inspections")
    return with_rates(summary, n="inspections").select(*RATE_COLUMNS)


def merge_summaries(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two per-permit summaries (count, first, last): counts add, dates take min and max.

    Both inputs have ``permit, inspections, first_date, last_date``.  Permits in
    only one input pass through unchanged.
    """
    s = stored.select("permit", "inspections", "first_date", "last_date").alias("s")
    d = delta.select("permit", "inspections", "first_date", "last_date").alias("d")
    merged = s.join(d, "permit", "full_outer").select(
        "permit",
        (F.coalesce(F.col("s.inspections"), F.lit(0)) + F.coalesce(F.col("d.inspections"), F.lit(0)))
        .alias("inspections"),
        F.least("s.first_date", "d.first_date").alias("first_date"),
        F.greatest("s.last_date", "d.last_date").alias("last_date"),
    )
    return with_rates(merged, n="inspections").select(*RATE_COLUMNS)
