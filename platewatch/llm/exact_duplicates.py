"""Exact deduplication by content hash, with a comparison of the texts themselves.

Rows are grouped by a 128-bit hash of the text without white space.  Every row
of a group is then compared with the text of the row that stays, so two texts
whose hashes collide are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .common import table


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def best(*more: Column) -> Column:
    """The row that stays: the one with the most characters, then the smallest id."""
    return F.min(F.struct(F.col("minus_chars"), F.col("id"), *more))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_of=content_hash) -> DataFrame:
    """``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``documents``.

    Texts are equal when they are identical without ASCII white space.  Of equal
    texts the longest original stays, then the smallest id.  Null and empty
    texts are equal.  Ids must be unique; a null id sorts first.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    plain = without_space(F.col("text"))
    keys = stored(texts.select("id", (-F.length(F.coalesce("text", F.lit("")))).alias("minus_chars"),
                               hash_of(plain).alias("hash"), F.unhex(F.sha2(plain, 256)).alias("sha256")), "text-hashes")
    groups = keys.groupBy("hash").agg(best().alias("top"), F.count("*").alias("size"))
    members = stored(keys.join(groups, "hash").select(*keys.columns, F.col("top.id").alias("keep_id"), "size"),
                     "copies")
    doubtful = members.where("size > 1").select("id", "keep_id")
    copies = stored(texts.select("id", plain.alias("plain")).join(doubtful.hint("shuffle_hash"), "id"), "copied-texts")
    keepers = copies.where("id = keep_id").select("keep_id", F.col("plain").alias("kept_plain"))
    collided = stored(copies.join(keepers, "keep_id").where("plain != kept_plain").select("id", "plain"), "collisions")
    # Rows whose hash lied are grouped by their text; there are none unless the hash is weak.
    apart = collided.join(members.drop("keep_id", "size"), "id")
    regrouped = apart.groupBy("plain").agg(best().alias("top"), F.count("*").alias("size"))
    moved = (apart.join(regrouped, "plain")
             .select("id", F.col("top.id").alias("new_keep_id"), F.col("size").alias("new_size")))
    lost = (collided.join(members.select("id", "hash"), "id").groupBy("hash").agg(F.count("*").alias("lost")))
    if not collided.isEmpty():
        members = (members.join(moved, "id", "left").join(lost, "hash", "left")
                   .withColumn("keep_id", F.coalesce("new_keep_id", "keep_id"))
                   .withColumn("size", F.coalesce("new_size", F.col("size") - F.coalesce("lost", F.lit(0)))))
    return members.select(F.col("id").alias(id_col), "keep_id", F.col("size").alias("group_size"),
                          F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.lower(F.hex("sha256")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays."""
    return exact_duplicates(table(spark, folder, "documents"))
