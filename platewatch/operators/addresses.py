"""Address normalisation against a street-word dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import address_tokens, normalize_address
from .lookups import fits_in_map, map_literal


def normalize_column(df: DataFrame, addr: Column | str, dictionary: DataFrame, out: str,
                     row_id: str | None = None) -> DataFrame:
    """Add ``out``, the normalised form of ``addr``, using a ``(short, full)`` dictionary.

    A dictionary within the size limit becomes a map literal and the work is a
    single projection.  A larger one is applied by a join on the tokens: each
    address is exploded with token positions, left-joined to the dictionary,
    and reassembled in order per ``row_id`` (required on that path).
    """
    addr = F.col(addr) if isinstance(addr, str) else addr
    if fits_in_map(dictionary):
        return df.withColumn(out, normalize_address(addr, map_literal(dictionary, "short", "full")))
    if row_id is None:
        raise ValueError("a dictionary beyond the map size limit needs a row_id column")
    tokens = df.select(row_id, F.posexplode(address_tokens(addr)).alias("_pos", "_tok"))
    replaced = (tokens.join(dictionary.withColumnRenamed("short", "_tok"), "_tok", "left")
                .select(row_id, "_pos", F.coalesce("full", "_tok").alias("_w")))
    rebuilt = replaced.groupBy(row_id).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_w"))), lambda x: x["_w"]), " ")
        .alias(out))
    empty = F.when(addr.isNotNull(), F.lit(""))
    return (df.join(rebuilt, row_id, "left")
            .withColumn(out, F.when(F.col(out).isNotNull(), F.col(out)).otherwise(empty)))
