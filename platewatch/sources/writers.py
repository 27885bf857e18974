"""Writers for stage outputs and exports.

Single-file exports use ``repartition(1)`` rather than ``coalesce(1)`` so the
stage that computes the rows keeps its parallelism and only the final write
runs as one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .schemas import REPORT_SCHEMA

#: Texts keep the white space at their ends.
EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
EMPTY = "\x00empty"


MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: CSV files that give every value back: quotes are doubled, times keep their microseconds, and an empty text is
#: quoted while a null is not.
EXACT_CSV = {"header": True, "escape": '"', **MICROSECONDS, **EXACT}


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line from which ``read_exact_csv`` restores every value."""
    df.write.options(**EXACT_CSV).csv(path)


def write_exact_json(df: DataFrame, path: str) -> None:
    """Write ``df`` with one JSON object per line, null fields included."""
    df.write.options(ignoreNullFields=False, **MICROSECONDS).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet (``mode`` 'errorifexists' or 'overwrite'); return the row count.

    The count is gathered with an Observation during the write, so it costs no
    second pass over the data.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", header: bool = False) -> int:
    """Write ``df`` as one headerless CSV file in the folder ``path``; return the row count."""
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).repartition(1)
       .write.mode(mode).options(header=header, sep=sep, **EXACT).csv(path))
    return int(obs.get["rows"])


def write_csv_shards(df: DataFrame, path: str, n: int = 3, sep: str = ",", mode: str = "overwrite") -> int:
    """Write ``df`` as ``n`` headerless CSV shards for annotators; return the row count."""
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).repartition(n)
       .write.mode(mode).options(header=False, sep=sep, **EXACT).csv(path))
    return int(obs.get["rows"])


def write_lines(df: DataFrame, line_col: str, path: str, mode: str = "overwrite") -> int:
    """Write one column of ready-made text lines as one plain text file; return the line count."""
    obs = Observation()
    (df.select(F.col(line_col).alias("value")).observe(obs, F.count(F.lit(1)).alias("rows"))
       .repartition(1).write.mode(mode).text(path))
    return int(obs.get["rows"])


def load_report(spark: SparkSession, csv_path: str, table_path: str, mode: str = "append") -> DataFrame:
    """Load a headerless four-column report CSV into the serving table at ``table_path``.

    Columns are taken by position (name, yelp_star, violations, risk).  ``mode``
    is 'append' (the default) or 'overwrite'.  Returns the serving table.  Names
    may hold line breaks; a quoted empty name stays empty, a missing one is null.
    """
    report = spark.read.schema(REPORT_SCHEMA).options(header=False, multiLine=True, emptyValue=EMPTY, **EXACT).csv(csv_path)
    report = report.replace(EMPTY, "")
    report.write.mode(mode).parquet(table_path)
    return spark.read.schema(REPORT_SCHEMA).parquet(table_path)
