"""Stream sources and the idempotent per-batch merge sink."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import schema_of
from ..sources.versioned import BucketedTable


def stream_source(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet delivery files of ``table`` in ``folder``.

    ``glob`` selects file names (default: every file of the folder); the
    declared schema of the table is used, so no inference runs on the stream.
    """
    reader = spark.readStream.schema(schema_of(table))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_files(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file-name pattern that give a stream the files of one table, stored as a file or as a folder."""
    name = f"{table}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return f"{data_dir}/{name}", None
    return data_dir, name


def batch_tag(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """The ledger's name for a batch.  A new checkpoint is a new query, whose batches count from 0 again."""
    query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{query}-{batch_id}"


def run_available(df: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Process every file available now in micro-batches, then stop; progress is kept in ``checkpoint``."""
    query = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def bucketed_sink(target_root: str, checkpoint: str, key: str, combine: Callable[[DataFrame], DataFrame], schema: str,
                  prepare: Callable[[DataFrame], DataFrame] | None = None, buckets: int = 64):
    """A ``foreachBatch`` function merging each batch into a bucketed table exactly once.

    ``prepare`` turns a batch into rows of the target's schema; ``combine``
    folds stored and new rows of the touched buckets into the new rows.  Only
    the key buckets present in the batch are rewritten.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = BucketedTable(spark, target_root, key, buckets)
        tag = batch_tag(spark, checkpoint, batch_id)
        if tag in table.applied():
            return
        rows = (prepare(batch) if prepare else batch).persist()
        try:
            table.merge(rows, tag, combine, schema)
        finally:
            rows.unpersist()
    return sink
