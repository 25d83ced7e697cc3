"""Tables stored by month, in which writing a month again supersedes it.

Each write adds a folder ``month=<first day>/run=<number>`` with the whole month.  Once all parts
of a run are written, :func:`finish_run` notes it in a log.  Readers take every month from its newest
run in that log, so a rewritten month replaces its earlier content and no other month's, a run
that broke off changes nothing, and nothing stored is ever removed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LOG = "run long"


def new_run() -> int:
    """A run number greater than those of earlier runs."""
    return time.time_ns()


def store_months(df: DataFrame, path: str, run: int) -> None:
    """Store all rows of the months in ``df`` (column ``month``) as run number ``run``."""
    (df.withColumn("run", F.lit(run).cast("bigint")).write.mode("append")
     .partitionBy("month", "run").parquet(path))


def finish_run(spark: SparkSession, log: str, run: int) -> None:
    """Note in the table ``log`` that all parts of ``run`` are stored, which shows them to readers."""
    spark.createDataFrame([(run,)], RUN_LOG).coalesce(1).write.mode("append").parquet(log)


def read_runs(spark: SparkSession, path: str, schema: T.StructType, log: str) -> DataFrame:
    """All finished runs stored under ``path``, with their ``run``; none if nothing is stored yet.

    ``schema`` is that of the stored rows, ``month`` included; ``log`` is the table of finished runs.
    """
    full = T.StructType([*schema.fields, T.StructField("run", T.LongType())])
    # Makes the folders on first use; does nothing to those that exist.
    (spark.createDataFrame([], full).write.mode("ignore").partitionBy("month", "run")
     .parquet(path))
    spark.createDataFrame([], RUN_LOG).write.mode("ignore").parquet(log)
    finished = spark.read.schema(RUN_LOG).parquet(log)
    return spark.read.schema(full).parquet(path).join(finished, "run", "left_semi").select(*full.names)


def newest(runs: DataFrame) -> DataFrame:
    """The rows of each month's newest run."""
    last = runs.groupBy("month").agg(F.max("run").alias("run"))
    return runs.join(last, ["month", "run"]).select(*[c for c in runs.columns if c != "run"])
