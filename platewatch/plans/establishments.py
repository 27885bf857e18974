"""Establishment jobs: street-word dictionary, address normalisation and the clean permit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import last_zip_in, match_key
from ..operators.addresses import normalize_column
from ..operators.lookups import clean_dictionary
from ..operators.rates import inspection_rates
from ..session import work_path
from ..sources.readers import read_table, read_table_in_order
from ..sources.writers import write_parquet

FIRST_CITY = "Las Vegas"
FIRST_STATE = "NV"

CLEAN_COLUMNS = ("id", "long_name", "short_name", "address", "lat", "long", "district", "zip", "grade",
                 "demerits", "search_text", "vio_per_year", "four_scale_stars", "five_scale_stars")


def dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street-word lookup: trimmed keys and words, one word per key, last row winning."""
    return clean_dictionary(read_table_in_order(spark, data_dir, "abbreviations"))


def normalize_addresses(establishments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(permit, raw_address, address)`` for every establishment."""
    out = normalize_column(establishments, "ADDRESS", dictionary, "_address", row_id="PERMIT_NUMBER")
    return out.select(F.col("PERMIT_NUMBER").alias("permit"), F.col("ADDRESS").alias("raw_address"),
                      F.col("_address").alias("address"))


def normalize_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every permit's street address, upper-cased and with whole street words expanded."""
    return normalize_addresses(read_table(spark, data_dir, "establishments"), dictionary_job(spark, data_dir))


def clean_establishments(establishments: DataFrame, inspections: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The clean permit table: attributes, normalised address, rate and bands of inspected permits.

    Never-inspected permits drop out through the inner join with the rates.
    """
    rates = inspection_rates(inspections).select(
        F.col("permit").alias("PERMIT_NUMBER"), "vio_per_year",
        F.col("four_band").alias("four_scale_stars"), F.col("five_band").alias("five_scale_stars"))
    joined = establishments.join(rates, "PERMIT_NUMBER", "inner")
    joined = normalize_column(joined, "ADDRESS", dictionary, "_address", row_id="PERMIT_NUMBER")
    return joined.select(
        F.col("PERMIT_NUMBER").alias("id"), F.col("NAME").alias("long_name"),
        F.col("LOCATION_NAME").alias("short_name"), F.col("_address").alias("address"), F.col("LATITUDE").alias("lat"),
        F.col("LONGITUDE").alias("long"), F.col("CITY_NAME").alias("district"), F.col("ZIP_CODE").alias("zip"),
        F.col("CURRENT_GRADE").alias("grade"), F.col("CURRENT_DEMERITS").alias("demerits"),
        F.col("SEARCH_TEXT").alias("search_text"), "vio_per_year", "four_scale_stars", "five_scale_stars")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean permit table as a lazy plan over the raw inputs."""
    return clean_establishments(read_table(spark, data_dir, "establishments"),
                                read_table(spark, data_dir, "inspections"), dictionary_job(spark, data_dir))


def build_clean(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> tuple[DataFrame, int]:
    """Write the clean permit table as Parquet (mode 'errorifexists' or 'overwrite'); return it and its row count."""
    rows = write_parquet(clean_table(spark, data_dir), out_path, mode)
    return spark.read.parquet(out_path), rows


def clean_establishments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and read back the clean permit table."""
    return build_clean(spark, data_dir, work_path(spark, "clean_establishments"))[0]


def local_businesses(businesses: DataFrame, dictionary: DataFrame, city: str = FIRST_CITY) -> DataFrame:
    """Businesses of ``city`` (exact match) with normalised address, match key and ZIP."""
    local = businesses.where(F.col("city") == F.lit(city))
    local = normalize_column(local, "full_address", dictionary, "_address", row_id="business_id")
    local = local.withColumn("address", F.col("_address"))
    return local.select("business_id", "name", "address", match_key("name", "address").alias("match_key"),
                        last_zip_in("full_address").alias("zip5"))


def local_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-city businesses with their name-and-address match key, the right side of linkage."""
    return local_businesses(read_table(spark, data_dir, "businesses"), dictionary_job(spark, data_dir))
