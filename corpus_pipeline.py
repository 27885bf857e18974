"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept.  All but the last
return rows of ``documents`` with all their columns.  A row with a null
``doc_id`` can't be named as a copy or a leak, so those stages keep it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm import decontamination, exact_duplicates, language, near_duplicates, packing
from platewatch.session import stored


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``."""
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts whose language can be told; null texts and texts without letters go.

    Where the documents name no language to learn from, all texts with letters stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.identify(rows, model, ["row"])
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0)).select("row.*")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without(docs, exact_duplicates.exact_duplicates(docs).where("not kept"))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, decontamination.find_items(docs, benchmark, ["doc_id"]).distinct())


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two, none across documents."""
    return packing.pack(docs, ["doc_id"], os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder, each stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
