"""Per-permit inspection rates kept current over a stream of inspection records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rates import RATE_COLUMNS, inspection_summary, with_rates
from ..plans.inspections import RATE_SCHEMA
from ..session import work_path
from ..sources.versioned import BucketedTable
from .common import bucketed_sink, run_available, stream_source, table_files


def _batch_rates(batch: DataFrame) -> DataFrame:
    summary = inspection_summary(batch).withColumnRenamed("n", "inspections")
    return with_rates(summary, n="inspections").select(*RATE_COLUMNS)


def _add_rates(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("permit").agg(F.sum("inspections").alias("inspections"),
                                        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    return with_rates(merged, n="inspections").select(*RATE_COLUMNS)


def stream_rates(spark: SparkSession, folder: str, target_root: str, checkpoint: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the rate stream over the files available in ``folder``; return the current rate table.

    Count, first and last valid date are mergeable, so each micro-batch is
    summarised per permit and added to the stored rows of the permits' buckets;
    the stored table is the only state.  No row is ever dropped for arriving
    late (there is no watermark), and the batch ledger makes a replayed batch
    count nothing twice.
    """
    src = stream_source(spark, folder, "inspections", glob, max_files_per_trigger)
    rows = src.select("RESTAURANT_PERMIT", "DATE")
    sink = bucketed_sink(target_root, checkpoint, "permit", _add_rates, RATE_SCHEMA, prepare=_batch_rates)
    run_available(rows, sink, checkpoint, output_mode="append")
    return BucketedTable(spark, target_root, "permit").read(RATE_SCHEMA)


def streaming_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inspection table of ``data_dir`` into a fresh rate table."""
    root = work_path(spark, "streaming_rates")
    folder, glob = table_files(spark, data_dir, "inspections")
    return stream_rates(spark, folder, f"{root}/table", f"{root}/checkpoint", glob=glob)
