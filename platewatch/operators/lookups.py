"""Small lookup tables: the street-word dictionary and the tone lexicon.

A lookup is turned into a map literal only after its size is checked; beyond
``MAX_LOOKUP_ENTRIES`` the callers switch to a join-based path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LOOKUP_ENTRIES = 50_000


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` only removes spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_dictionary(raw: DataFrame, key: str = "SHORT", value: str = "FULL", order: str = "_row") -> DataFrame:
    """Trimmed ``(short, full)`` pairs, one per trimmed key; the last row in table order wins.

    Keys keep their case.  Rows whose trimmed key is empty are dropped.
    """
    trimmed = raw.select(strip_ws(key).alias("short"), strip_ws(value).alias("full"), F.col(order))
    return (trimmed.where(F.col("short") != "")
            .groupBy("short").agg(F.max_by("full", order).alias("full")))


def fits_in_map(df: DataFrame, limit: int = MAX_LOOKUP_ENTRIES) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most ``limit + 1`` rows)."""
    return df.limit(limit + 1).count() <= limit


def map_literal(df: DataFrame, key: str, value: str) -> Column:
    """A map literal of a small, size-checked lookup table (raises beyond MAX_LOOKUP_ENTRIES)."""
    if not fits_in_map(df):
        raise ValueError(f"lookup table exceeds {MAX_LOOKUP_ENTRIES} entries; use the join-based path")
    rows = df.select(key, value).collect()
    if not rows:
        return F.create_map().cast(f"map<string,{df.schema[value].dataType.simpleString()}>")
    keys = F.array(*[F.lit(r[0]) for r in rows])
    values = F.array(*[F.lit(r[1]) for r in rows])
    return F.map_from_arrays(keys, values)
