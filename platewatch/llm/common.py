"""Helpers shared by the text operators: reading tables, labelled samples and batch-wise scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import ship_package

FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids that models never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, max_chars: int,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, object]]:
    """At most ``rows`` pairs of text and label, chosen by a hash of the id, for fitting on the driver.

    ``labels`` holds ``id_col`` and ``label``.  Held-out ids and null labels are
    left out.  Of a longer text a passage of ``max_chars`` characters counts,
    from a place that the id's hash picks.  Both bounds together limit what the
    driver receives.
    """
    chosen = (labels.where(F.col("label").isNotNull() & ~held_out(id_col)).select(id_col, "label")
              .orderBy(F.xxhash64(id_col), id_col).limit(rows))
    room = F.greatest(F.length(text_col) - max_chars, F.lit(0))
    begin = (1 + F.pmod(F.xxhash64(id_col), room + 1)).cast("int")
    passage = F.substring(F.col(text_col), begin, F.lit(max_chars))
    found = (documents.select(id_col, passage.alias("_text")).join(F.broadcast(chosen), id_col)
             .where(F.col("_text").isNotNull()).orderBy(F.xxhash64(id_col), id_col, "_text")
             .select("_text", "label").limit(rows).toArrow())
    return list(zip(found["_text"].to_pylist(), found["label"].to_pylist(), strict=True))


def map_texts(df: DataFrame, text_col: str | list[str], keep: list[str], fields: str,
              prepare: Callable[[], Callable[[list[str | None]], list]], explode: bool = False) -> DataFrame:
    """Columns ``keep`` of ``df`` beside new columns computed from the texts, batch by batch in Arrow.

    ``prepare`` runs once per task and returns a function from a list of texts
    to one list per column of ``fields`` (a DDL string); of several text columns
    it gets one list each.  A kept column whose
    name clashes with a new one gives way to it.  With ``explode`` the function
    returns first the row number that each of its output rows belongs to.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c.lower() not in {n.lower() for n in new.names}]
    schema = StructType([df.schema[c] for c in keep] + new.fields)
    arrow = to_arrow_schema(new)
    texts = [text_col] if isinstance(text_col, str) else text_col
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch):
                kept = part.columns[:len(keep)]
                columns = compute(*[c.to_pylist() for c in part.columns[len(keep):]])
                if explode:
                    rows, *columns = columns
                    at = pa.array(rows, pa.int64())
                    kept = [c.take(at) for c in kept]
                made = [c if isinstance(c, pa.Array) else pa.array(c, f.type)
                        for c, f in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(kept + made, names=schema.names)

    return df.select(*keep, *[F.col(c).alias(f"_text_{i}") for i, c in enumerate(texts)]).mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch of about ``limit`` bytes, so that memory follows bytes and not rows."""
    step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)
