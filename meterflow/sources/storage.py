"""Where jobs put the tables they write when the caller names no location.

The cluster names a shared folder in ``spark.checkpoint.dir``; jobs write
under it, each run in a fresh folder of its own, so a run never touches
output that it did not make.  When that setting is absent the session's
warehouse folder is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/meterflow/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at the shared root if it is unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/meterflow/checkpoints")
    return sc.getCheckpointDir()


def materialized(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh folder of ``job`` and read back.

    For a table that one job reads several times: it is computed once, and
    the reads start from the written files, which cuts the lineage, so a
    lost executor costs a re-read rather than a recomputation from the raw
    files.  Unlike an eager ``checkpoint()`` of an uncached plan, nothing is
    computed twice.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
