"""A folder of numbered table versions with all-or-nothing commits.

Each commit writes a new folder ``v=<n>``; Spark's job commit writes its
``_SUCCESS`` marker only after every file is in place, so a version without
the marker (a stopped run) is ignored and its number is never reused.  Readers
take the highest committed version.  A side ledger of applied delivery ids is
written into the same version folder, so a delivery counts once even if its
job is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory()]

    def _committed(self, n: int) -> bool:
        base = f"{self.root}/v={n:08d}"
        return (self._fs.exists(self._Path(f"{base}/data/_SUCCESS"))
                and self._fs.exists(self._Path(f"{base}/ledger/_SUCCESS")))

    def versions(self) -> list[int]:
        nums = sorted(int(n[2:]) for n in self._names() if n.startswith("v=") and n[2:].isdigit())
        return [n for n in nums if self._committed(n)]

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, schema=None) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/v={v:08d}/data")

    def applied(self) -> set[str]:
        v = self.current_version()
        if v is None:
            return set()
        ledger = self.spark.read.parquet(f"{self.root}/v={v:08d}/ledger")
        return {r[0] for r in ledger.select("delivery_id").collect()}

    def commit(self, df: DataFrame, delivery_id: str) -> int:
        """Write ``df`` as the next version and record ``delivery_id`` as applied."""
        nums = [int(n[2:]) for n in self._names() if n.startswith("v=") and n[2:].isdigit()]
        nxt = (max(nums) + 1) if nums else 1
        base = f"{self.root}/v={nxt:08d}"
        df.write.mode("errorifexists").parquet(f"{base}/data")
        ledger = sorted(self.applied() | {delivery_id})
        self.spark.createDataFrame([(d,) for d in ledger], "delivery_id string").repartition(1) \
            .write.mode("errorifexists").parquet(f"{base}/ledger")
        return nxt


def fingerprint(df: DataFrame) -> str:
    """An order-independent content id of a delivery: row count and sum of row hashes."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{row['h']}"


class BucketedTable(VersionedTable):
    """A versioned table split into hash buckets of a key; a merge rewrites only the buckets it touches.

    Each version writes the rewritten buckets under ``v=<n>/data/bucket=<b>``
    and a manifest of where every bucket currently lives, so a small delivery
    against a large history rewrites a few buckets instead of the whole table.
    The manifest has one row per bucket (at most ``buckets`` rows) and holds the
    number of buckets, so an existing table keeps the number it was made with.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        super().__init__(spark, root)
        self.key = key
        self.buckets = buckets
        if (version := self.current_version()) is not None:
            stored = self.spark.read.parquet(f"{self.root}/v={version:08d}/manifest").first()
            self.buckets = stored["buckets"] if stored else buckets

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def _committed(self, n: int) -> bool:
        return super()._committed(n) and self._fs.exists(self._Path(f"{self.root}/v={n:08d}/manifest/_SUCCESS"))

    def manifest(self) -> dict[int, str]:
        v = self.current_version()
        if v is None:
            return {}
        rows = self.spark.read.parquet(f"{self.root}/v={v:08d}/manifest").collect()
        return {r["bucket"]: r["path"] for r in rows}

    def read(self, schema=None) -> DataFrame | None:
        if self.current_version() is None:
            return None
        paths = sorted(self.manifest().values())
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if not paths:
            return reader.parquet(f"{self.root}/v={self.current_version():08d}/data")
        return reader.parquet(*paths)

    def merge(self, delivery: DataFrame, delivery_id: str, combine, schema) -> DataFrame:
        """Apply ``combine`` (rows -> merged rows) to the touched buckets and commit a new version."""
        if delivery_id in self.applied():
            return self.read(schema)
        tagged = delivery.withColumn("bucket", self.bucket_of())
        touched = sorted(r[0] for r in tagged.select("bucket").distinct().collect())
        manifest = self.manifest()
        paths = [manifest[b] for b in touched if b in manifest]
        rows = tagged.drop("bucket")
        if paths:
            rows = self.spark.read.schema(schema).parquet(*paths).unionByName(rows)
        nums = [int(n[2:]) for n in self._names() if n.startswith("v=") and n[2:].isdigit()]
        nxt = (max(nums) + 1) if nums else 1
        base = f"{self.root}/v={nxt:08d}"
        # One writer per bucket: rows are hash-partitioned by bucket before the partitioned write.
        (combine(rows).withColumn("bucket", self.bucket_of()).repartition("bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(f"{base}/data"))
        manifest.update({b: f"{base}/data/bucket={b}" for b in touched})
        places = [(bucket, path, self.buckets) for bucket, path in sorted(manifest.items())]
        self.spark.createDataFrame(places, "bucket int, path string, buckets int").repartition(1) \
            .write.mode("errorifexists").parquet(f"{base}/manifest")
        ledger = sorted(self.applied() | {delivery_id})
        self.spark.createDataFrame([(d,) for d in ledger], "delivery_id string").repartition(1) \
            .write.mode("errorifexists").parquet(f"{base}/ledger")
        return self.read(schema)
