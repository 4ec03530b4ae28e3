"""Spark session and shared-folder helpers.

Jobs that write intermediate tables, stream checkpoints or model artefacts
place them under the cluster's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster must be a shared file system. A folder of our own is made
only when the setting is missing and Spark runs in local mode.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "16g",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
}


def local_session(cores: int = 8, app_name: str = "shopfloor", **conf: str) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**LOCAL_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).
    When neither is set and the master is local, a fresh folder is created and
    registered as the checkpoint dir; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if ctx_dir.isDefined():
        return ctx_dir.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work-{uuid.uuid4().hex}"
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialise(df, job: str):
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Used before iterative work: later passes read files instead of replaying
    the lineage, and a lost executor costs a re-read, not a recomputation.
    """
    path = f"{run_dir(df.sparkSession, job)}/data"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
