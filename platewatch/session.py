"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "platewatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and the
    driver can reach.  Only a local-mode session without the setting gets a
    fresh temporary folder, so tests and laptops work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running platewatch jobs")
        root = tempfile.mkdtemp(prefix="platewatch-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared work folder for one job output."""
    return f"{checkpoint_root(spark)}/platewatch/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table below the shared work folder and read it back.

    This cuts lineage in a way that survives lost executors: later steps read
    the table and never recompute what led to it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_made: dict[tuple, str] = {}


def made_once(spark: SparkSession, name: str, inputs: list[str], make: Callable[[str], object]) -> str:
    """The folder that ``make(folder)`` filled from the files of ``inputs``.

    Later calls in the same application get the same folder, so jobs share a
    fitted model or a published table.  A change of any input file (its name,
    size or time) makes a new one.  Only the files' listing is read here.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(inputs)
             .agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first())
    key = (spark.sparkContext.applicationId, name, *inputs, *files)
    if key not in _made:
        folder = work_path(spark, name)
        make(folder)
        _made[key] = folder
    return _made[key]


def ship_package() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
