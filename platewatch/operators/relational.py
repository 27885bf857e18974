"""Generic relational helpers: key counts, uniqueness, top-k, ties and latest versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows per key (map-side combined), as ``(key..., n)``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def keep_unique(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs in exactly one row of ``df`` (null keys never match).

    A partial aggregation counts keys, then a left-semi join keeps the singles.
    """
    singles = key_counts(df.where(F.col(key).isNotNull()), key).where(F.col("n") == 1).select(key)
    return df.join(singles, key, "left_semi").select(*df.columns)


def number_within(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], k: int | None = None,
                  name: str = "rank") -> DataFrame:
    """Row number per group in ``order``; with ``k``, keep numbers 1..k.

    A ``row_number() <= k`` filter lets Spark trim each group to k rows before
    the shuffle (WindowGroupLimit), so a business holding a large share of the
    rows only ships its local top k from each partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(name) <= k)
    return out


def argmin_with_ties(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """All rows of each group that are smallest in ``order``; ties kept."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (a struct orders field by field).

    ``max_by`` is a hash aggregation with partial aggregation, so hot keys are
    combined map-side instead of being sorted in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys).agg(F.max_by(packed, order).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def count_within(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Each row with the number of rows sharing its key; rows with a null key are dropped first."""
    return df.where(F.col(key).isNotNull()).withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(key)))


def restrict_to_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Full rows of ``df`` whose ``key`` appears in ``ids`` (a left-semi join, no duplication)."""
    return df.join(ids.select(key), key, "left_semi")


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; no row is removed."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
