"""Session settings and the shared work folder.

Intermediate tables (checkpoints, staged feeds, stand-in files, streaming
state) go to the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. Only a local session (a laptop or a test) may have
none; a fresh local folder is then created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for. Adaptive execution re-plans joins from
# measured sizes (broadcasting a small side, splitting skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Heap for single-machine runs; clusters size their executors themselves.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8, app: str = "ledgerlink") -> SparkSession:
    """A session with the recommended settings.

    ``master=None`` keeps whatever the launcher (``spark-submit``) chose, and
    ``shuffle_partitions=None`` keeps the cluster's setting.
    """
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver's heap is the only memory Spark has.
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; registers a fresh local one if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if re.fullmatch(r"local(\[.*\])?", sc.master) is None:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="ledgerlink-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerlink/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder that all runs of ``job`` share, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerlink/{job}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared checkpoint folder and read back.

    The lineage is cut like ``DataFrame.checkpoint`` does, but the rows are
    stored columnar and compressed instead of as serialized objects, which is
    much faster for wide or large intermediate tables. Partitioning is not
    preserved; callers keep whatever they need as columns. The table is
    removed when the session's process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/ledgerlink-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.parquet(path)
