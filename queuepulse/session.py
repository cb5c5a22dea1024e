"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "queuepulse",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if master.startswith("local"):  # the driver is the only executor
        conf["spark.driver.memory"] = "4g"
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  Only
    a local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="queuepulse-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes its table ``name``: ``out_dir`` if given, else under the checkpoint root."""
    base = out_dir or spark.conf.get("queuepulse.output.dir", None)
    if not base:
        base = f"{checkpoint_root(spark).rstrip('/')}/tables"
    return f"{base.rstrip('/')}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run's scratch output."""
    return f"{checkpoint_root(spark).rstrip('/')}/scratch/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on whatever storage Spark reads it from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.exists(target) and storage.getFileStatus(target).isDirectory()
