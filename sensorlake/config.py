"""Where jobs put the files they write, and the tuned session for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage visible to every executor,
    so it is read from the session.  Only a local session without one gets a
    fresh temporary folder, which is then also used for checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="sensorlake-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared work root."""
    return f"{work_root(spark)}/sensorlake/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under the work root and read back, for rows that are used several times."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """Session tuned for a single machine (tests and timing runs)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sensorlake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Let adaptive execution coalesce partitions of persisted plans too;
        # several jobs persist an intermediate result they read more than once.
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
