"""Secret scanning with a ledger of blobs.

Every text version is addressed by the SHA-256 of its content.  The ledger
holds what each pair of blob and rule version gave, so a text that was scanned
before, under whatever path, is never scanned again by the same rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .common import map_texts, table

RULE_VERSION = 1
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Kinds in the order of their spans: assigned values, access key ids, long hexadecimal strings, private key blocks.
BASE_KINDS = ("assign", "access", "hex")
RUNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
    "key_block": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
}
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(text: str) -> list[dict]:
    """Spans in code points, the end exclusive, by start and then in the order of the kinds."""
    found = [("assign", m.start(), m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    for kind, pattern in RUNS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text)]
    order = ["assign", *RUNS]
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(found, key=lambda x: (x[1], order.index(x[0])))]


def scan_history(versions: DataFrame, ledger: str, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path_col`` and ``spans`` for every row of ``versions``; new blobs are scanned and added to ``ledger``.

    ``ledger`` is a folder in shared storage, created on first use, with one
    writer at a time.  A null text counts as empty.  Rows with a null path are
    scanned like others, and repeated rows are repeated in the result.
    """
    spark = versions.sparkSession
    schema = f"blob binary, rule_version int, spans {SPANS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(F.col(path_col).alias("_path"), F.unhex(F.sha2(text, 256)).alias("blob"))
    known = spark.read.schema(schema).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
    unseen = (blobs.groupBy("blob").agg(F.min("_path").alias("_first"))
              .join(known.select("blob"), "blob", "left_anti"))
    texts = versions.select(F.col(path_col).alias("_path"), text.alias("_text"),
                            F.unhex(F.sha2(text, 256)).alias("_blob"))
    to_scan = texts.join(unseen.hint("shuffle_hash"),
                         (texts["_blob"] == unseen["blob"]) & texts["_path"].eqNullSafe(unseen["_first"]))
    (map_texts(to_scan, "_text", ["blob"], f"spans {SPANS}", lambda: lambda texts: [[find_secrets(t) for t in texts]])
     .dropDuplicates(["blob"]).select("blob", F.lit(RULE_VERSION).alias("rule_version"), "spans")
     .write.mode("append").parquet(ledger))
    known = spark.read.schema(schema).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
    return blobs.join(known, "blob").select(F.col("_path").alias(path_col), "spans")


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def joined(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, spans and a digest of the spans of possible secrets in every document, with a ledger of its own."""
    found = scan_history(table(spark, folder, "documents"), work_path(spark, "secret-ledger"), "doc_id")
    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
