"""Keep one current reading per site and time as files arrive.

Each landed line becomes a candidate carrying its file's arrival (the
earliest notification; files never notified arrive after all notified
ones).  Merging keeps, per (site, time), the candidate from the latest
arriving file, then the greatest file name, then the greatest line.  The
choice is a ``max`` over an ordering struct, so merging is associative,
commutative and idempotent: files merged one at a time in arrival order, or
all at once, give the same table, and re-merging a file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.paths import site_id_from_path
from meterflow.functions.units import canonical_kwh
from meterflow.operators.readings import select_timed
from meterflow.sources.monthly import finish_run, new_run, newest, read_runs, store_months

MERGED_COLUMNS = ["nmi_id", "aest_time", "quantity_kwh", "source_file_name", "line_no"]

# Rows of the stored table: the merged columns with their ordering key and month.
STORED = T.StructType([
    T.StructField("nmi_id", T.StringType()),
    T.StructField("aest_time", T.TimestampNTZType()),
    T.StructField("quantity_kwh", T.DoubleType()),
    T.StructField("source_file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("_rank", T.StructType([
        T.StructField("late", T.BooleanType()),
        T.StructField("arrival", T.TimestampNTZType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.LongType()),
    ])),
    T.StructField("month", T.DateType()),
])

# Energy is summed in this type where readings are added and later taken off again,
# so that what is left does not carry rounding errors.
EXACT_KWH = "decimal(38,12)"


def file_arrivals(landing: DataFrame) -> DataFrame:
    """Earliest arrival of each notified file."""
    return landing.groupBy("source_file_name").agg(F.min("arrived_at").alias("arrival"))


def candidates(readings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Timed lines with the ordering key ``_rank`` used to pick the current value."""
    rows = select_timed(readings, site_id_from_path("source_file_name").alias("nmi_id"),
                        canonical_kwh("Quantity", "Unit").alias("quantity_kwh"),
                        "source_file_name", "line_no")
    j = rows.join(arrivals, "source_file_name", "left")
    rank = F.struct(F.col("arrival").isNull().alias("late"), F.col("arrival").alias("arrival"),
                    F.col("source_file_name").alias("file"), F.col("line_no").alias("line"))
    return j.select(*MERGED_COLUMNS, rank.alias("_rank"))


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge candidate rows into the current table keyed by (nmi_id, aest_time).

    Both sides carry ``_rank``; the result does too, so it can be merged
    again.  Use :func:`published` to drop it.
    """
    both = current.unionByName(incoming)
    best = F.max(F.struct("_rank", *[F.col(c) for c in MERGED_COLUMNS[2:]])).alias("w")
    g = both.groupBy("nmi_id", "aest_time").agg(best)
    return g.select("nmi_id", "aest_time", *[F.col(f"w.{c}").alias(c) for c in MERGED_COLUMNS[2:]],
                    F.col("w._rank").alias("_rank"))


def published(merged: DataFrame) -> DataFrame:
    """The merged table without its ordering key."""
    return merged.select(*MERGED_COLUMNS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return newest(read_runs(spark, f"{path}/rows", STORED, f"{path}/runs"))


def merge_into(spark: SparkSession, path: str, incoming: DataFrame) -> None:
    """Merge candidate rows into the table stored under ``path``, made on first use.

    Only the months that ``incoming`` touches are read and written anew (see
    ``sources.monthly``).
    """
    month = F.trunc("aest_time", "month").alias("month")
    touched = incoming.select(month).distinct()
    current = _stored(spark, path).join(touched, "month", "left_semi")
    merged = merge_latest(current.drop("month"), incoming)
    run = new_run()
    store_months(merged.select("*", month), f"{path}/rows", run)
    finish_run(spark, f"{path}/runs", run)


def current_readings(spark: SparkSession, path: str) -> DataFrame:
    """The current reading of each site and time in the table stored under ``path``."""
    return published(_stored(spark, path))


def monthly_revisions(rows: DataFrame) -> DataFrame:
    """How each file changed its site's monthly energy when it was merged.

    ``rows`` are candidates.  A file's value at a time replaces the one before it in merge
    order, so its effect is the difference of the two.  Those differences are found per
    site and time, summed per file and month, and only these sums are accumulated
    along the site's files.
    """
    per_file = (rows.groupBy("nmi_id", "aest_time", "source_file_name")
                .agg(F.max(F.struct("_rank", "quantity_kwh")).alias("w"))
                .select("nmi_id", "aest_time", "source_file_name", F.col("w.quantity_kwh").alias("kwh"),
                        F.struct("w._rank.late", "w._rank.arrival", "source_file_name").alias("order")))
    before = F.lag(F.struct("kwh")).over(Window.partitionBy("nmi_id", "aest_time").orderBy("order"))

    def exact(column: str):
        return F.coalesce(F.col(column).cast(EXACT_KWH), F.lit(0).cast(EXACT_KWH))

    new = F.col("before").isNull()
    changes = (per_file.withColumn("before", before)
               .groupBy("nmi_id", F.trunc("aest_time", "month").alias("month"), "source_file_name")
               .agg(F.min("order").alias("order"),
                    F.sum(exact("kwh") - exact("before.kwh")).alias("change"),
                    F.count_if(new).alias("added"),
                    F.count_if(~new & ~F.col("kwh").eqNullSafe(F.col("before.kwh"))).alias("changed")))
    so_far = Window.partitionBy("nmi_id", "month").orderBy("order")
    return changes.select("nmi_id", "month", "source_file_name",
                          F.row_number().over(so_far).alias("revision"),
                          F.sum("change").over(so_far).cast("double").alias("energy_kwh"),
                          "added", "changed")
