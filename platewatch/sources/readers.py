"""Readers for the raw tables and for files written by earlier stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .schemas import schema_of
from .writers import EMPTY, EXACT_CSV, MICROSECONDS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_table_in_order(spark: SparkSession, data_dir: str, name: str, order_col: str = "_row") -> DataFrame:
    """Read a raw table with a column holding each row's position in its file.

    The position comes from the Parquet file itself (file path, row index), so
    it does not depend on how the scan is split into partitions.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    return df.withColumn(
        order_col,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None, header: bool = True, sep: str = ",",
             multi_line: bool = True) -> DataFrame:
    """CSV with a header. A declared schema is preferred; without one types are inferred.

    Quoted fields may span lines (street addresses carry newlines), so records are parsed multi-line
    by default.  Turn ``multi_line`` off for files without them: Spark can then split each file between tasks.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines, nested fields kept as structs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


UNREADABLE = "_unreadable"  # holds the text of a record that doesn't fit the schema


def read_exact_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV files with a header line, read with declared types; ``UNREADABLE`` is null for records that fit them.

    Null and empty texts stay apart, and so do white space, line breaks, commas
    and quotes inside a field.  As a field may span lines, each file is one task.
    """
    rows = (spark.read.schema(schema.add(UNREADABLE, "string")).options(**EXACT_CSV, multiLine=True, emptyValue=EMPTY)
            .option("columnNameOfCorruptRecord", UNREADABLE).csv(path))
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return rows.replace(EMPTY, "", subset=texts)


def read_exact_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files of one JSON object per line, read with declared nested types; ``UNREADABLE`` as in ``read_exact_csv``."""
    return (spark.read.schema(schema.add(UNREADABLE, "string"))
            .options(columnNameOfCorruptRecord=UNREADABLE, **MICROSECONDS).json(path))


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """SQL over named DataFrames: ``run_sql(spark, "SELECT * FROM {t}", t=df)``."""
    return spark.sql(query, **tables)
