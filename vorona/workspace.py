"""Where jobs keep the folders they write.

Jobs that must write (labels, centroids, quarantine tables, stream state)
place their output under one shared base folder.  The base is taken from the
session: ``spark.vorona.workDir`` when set, else the checkpoint folder of the
SparkContext (``spark.checkpoint.dir``), which on a cluster names shared
storage.  Only a local-mode session without either setting gets a fresh
temporary folder, so tests run anywhere; a cluster session without a shared
folder is an error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.vorona.workDir"


def base_dir(spark: SparkSession) -> str:
    """Shared folder under which this session's jobs write."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vorona-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir or spark.vorona.workDir"
    )


def new_dir(spark: SparkSession, name: str) -> str:
    """A folder path that no other run uses (it is not created here)."""
    return f"{base_dir(spark)}/vorona/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to use."""
    if not spark.sparkContext.getCheckpointDir():
        base_dir(spark)


def sized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that Spark knows its true size.

    For tables much smaller than what they are made from, such as one row per file of
    a folder.  Spark would guess their size from that of their source and move the
    large side of a join with them; knowing it, it sends the small side to all tasks
    as long as it is small.
    """
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
