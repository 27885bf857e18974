"""Import of downloaded files into typed tables, with unreadable records set aside."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import stored
from ..sources.readers import UNREADABLE, read_exact_csv, read_exact_json
from ..sources.schemas import schema_of
from ..sources.writers import write_parquet


def import_files(spark: SparkSession, path: str, name: str, out_dir: str,
                 read: Callable[[SparkSession, str, StructType], DataFrame]) -> tuple[DataFrame, dict[str, int]]:
    """Read the downloads of table ``name`` once and write ``out_dir/name`` and ``out_dir/name-unreadable``.

    Returns the imported table and how many records went where.  The second
    folder keeps the text of every record that doesn't fit the declared types.
    """
    rows = stored(read(spark, path, StructType(list(schema_of(name)))), f"{name}-downloads")
    fits = F.col(UNREADABLE).isNull()
    counts = {"imported": write_parquet(rows.where(fits).drop(UNREADABLE), f"{out_dir}/{name}"),
              "unreadable": write_parquet(rows.where(~fits).select(F.col(UNREADABLE).alias("record")), f"{out_dir}/{name}-unreadable")}
    return spark.read.schema(schema_of(name)).parquet(f"{out_dir}/{name}"), counts


def import_city(spark: SparkSession, downloads: str, out_dir: str) -> dict[str, DataFrame]:
    """The health district's permits and inspections from the CSV folders of those names below ``downloads``."""
    return {name: import_files(spark, f"{downloads}/{name}", name, out_dir, read_exact_csv)[0]
            for name in ("establishments", "inspections")}


def import_review_site(spark: SparkSession, downloads: str, out_dir: str) -> dict[str, DataFrame]:
    """The review site's reviews and businesses from the JSON folders of those names below ``downloads``."""
    return {name: import_files(spark, f"{downloads}/{name}", name, out_dir, read_exact_json)[0]
            for name in ("reviews", "businesses")}
