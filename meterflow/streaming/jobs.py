"""Structured Streaming jobs over landing folders of reading files.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating a file, and each
file's rows enter in exactly one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.paths import site_id_from_path
from meterflow.functions.timestamps import parse_reading_time
from meterflow.functions.units import canonical_kwh
from meterflow.operators import profiles as P
from meterflow.operators import readings as R
from meterflow.sources.schemas import METER_READINGS

ENRICHED_COLUMNS = ["source_file_name", "line_no", "AESTTime", "nmi_id", "aest_time",
                    "quantity_kwh", "new_Unit", "hour", "Nmi", "State", "Interval"]
#: Volume of files that a micro-batch takes when the caller sets no number of files.
BATCH_BYTES = 1 << 30


def reading_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed reading lines as a stream: one Parquet file per delivered reading file.

    Files are taken oldest first (by modification time, i.e. arrival): ``max_files_per_trigger``
    at a time, else about ``BATCH_BYTES``.  Every micro-batch has a fixed cost, so a backlog of many
    small files is read in as few of them as its volume needs.
    """
    reader = (spark.readStream.schema(METER_READINGS).option("latestFirst", False)
              .option("maxFileAge", "36500d"))
    limit = (("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
             else ("maxBytesPerTrigger", BATCH_BYTES))
    return reader.option(*limit).parquet(landing_dir)


def _run(writer, available_now: bool, stop_after_batches: int | None):
    if available_now and not stop_after_batches:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    q = writer.trigger(processingTime="0 seconds").start()
    while True:
        progress = q.recentProgress
        done = [p for p in progress if p.get("numInputRows", 0) > 0]
        if stop_after_batches and len(done) >= stop_after_batches:
            break
        if not q.isActive:
            break
        q.awaitTermination(0.5)
        if not q.status["isDataAvailable"] and not q.status["isTriggerActive"] and progress:
            break
    q.stop()
    return q


def ingest_enriched(spark: SparkSession, landing_dir: str, registry: DataFrame,
                    target_path: str, checkpoint_path: str,
                    max_files_per_trigger: int | None = None,
                    stop_after_batches: int | None = None) -> None:
    """Append newly landed reading files to the enriched readings table.

    Runs until every landed file is loaded (or after ``stop_after_batches``
    micro-batches, to stop part way).  The Parquet file sink commits each
    micro-batch atomically through its metadata log, and the checkpoint
    records which files were read, so runs can be repeated and resumed
    without loading any file twice or in part.
    """
    stream = reading_stream(spark, landing_dir, max_files_per_trigger)
    enriched = R.enrich_with_sites(R.job_readings(stream), registry).select(*ENRICHED_COLUMNS)
    writer = (enriched.writeStream.format("parquet").option("path", target_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    _run(writer, True, stop_after_batches)


def hourly_profile_stream(spark: SparkSession, landing_dir: str, registry: DataFrame,
                          state_path: str, profile_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None,
                          stop_after_batches: int | None = None) -> None:
    """Keep the hourly median profile current while reading files land.

    Each micro-batch is reduced to counts per (hour, site, value) and added to the counts
    of the batch before; the sum is stored under ``state_path`` in a folder named by the
    batch id, so a batch reads one compacted table and a replayed one overwrites only
    its own.  The complete profile (an exact weighted median) goes to a folder of
    its own under ``profile_path``, so readers of :func:`latest_profile` never see a
    half-written one.  No reading is dropped for being late.
    """
    stream = reading_stream(spark, landing_dir, max_files_per_trigger)
    timed = R.where_present(R.job_readings(stream), "hour")
    keys = ["hour", "nmi_id", "quantity_kwh"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        if batch_id:
            counts = (counts.unionByName(session.read.parquet(f"{state_path}/batch={batch_id - 1}"))
                      .groupBy(*keys).agg(F.sum("n").alias("n")))
        counts.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")
        profile = profile_from_counts(session.read.parquet(f"{state_path}/batch={batch_id}"), registry)
        profile.write.mode("overwrite").parquet(f"{profile_path}/batch={batch_id}")

    writer = (timed.writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    _run(writer, True, stop_after_batches)


def latest_profile(spark: SparkSession, profile_path: str) -> DataFrame:
    """The profile that :func:`hourly_profile_stream` published last."""
    published = spark.read.parquet(profile_path)
    last = published.agg(F.max("batch").alias("batch"))
    return published.join(last, "batch").drop("batch")


def profile_from_counts(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Hourly median profile from (hour, site, value, count) rows."""
    nn = F.when(F.col("quantity_kwh").isNotNull(), F.col("n"))
    profile = (counts.groupBy("hour", "nmi_id")
               .agg(F.percentile("quantity_kwh", 0.5, nn).alias(P.PROFILE_VALUE)))
    return (P.with_states(profile, registry)
            .select("hour", "nmi_id", "State", P.PROFILE_VALUE))


def site_freshness_stream(spark: SparkSession, landing_dir: str, updates_path: str,
                          checkpoint_path: str, max_files_per_trigger: int | None = None,
                          stop_after_batches: int | None = None) -> None:
    """Track each site's latest reading time and volume as lines stream in.

    A stateful streaming aggregation per (site, file) runs in update mode;
    each batch's updated rows are stored under their batch id.  Counts and
    maxima only grow, so the latest update of a key holds its full value.
    """
    stream = reading_stream(spark, landing_dir, max_files_per_trigger)
    t = parse_reading_time("AESTTime")
    per_file = (stream.select(site_id_from_path("source_file_name").alias("nmi_id"),
                              "source_file_name", t.alias("t"))
                .groupBy("nmi_id", "source_file_name")
                .agg(F.max("t").alias("last_reading_time"), F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(F.col("t").isNull(), 1)).alias("bad_time_lines")))

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{updates_path}/batch={batch_id}"))

    writer = (per_file.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint_path))
    _run(writer, True, stop_after_batches)


def site_freshness(updates: DataFrame) -> DataFrame:
    """Current freshness per site from the stored update rows."""
    latest = (updates.groupBy("nmi_id", "source_file_name")
              .agg(F.max_by(F.struct("last_reading_time", "lines", "bad_time_lines"),
                            "batch_id").alias("v")))
    return latest.groupBy("nmi_id").agg(
        F.max("v.last_reading_time").alias("last_reading_time"),
        F.sum("v.lines").cast("bigint").alias("lines"),
        F.sum("v.bad_time_lines").cast("bigint").alias("bad_time_lines"),
        F.count(F.lit(1)).alias("files"))


def daily_energy_watermark_stream(spark: SparkSession, landing_dir: str, output_path: str,
                                  state_path: str, checkpoint_path: str, delay_days: int = 2,
                                  max_files_per_trigger: int | None = None,
                                  stop_after_batches: int | None = None) -> None:
    """Daily energy per site, emitted once the site's watermark closes the day.

    Each site has a watermark of its own, ``delay_days`` behind the latest reading in
    the files that arrived so far: files hold whole periods of one site, so a
    common one would close days whose files are still to come.  A file's readings
    count if their day was open when it arrived, and of repeated (site, time)
    readings the first counts, so the result does not depend on how many files a
    micro-batch takes.

    Between batches only the readings of open days and each site's latest time are
    stored, under ``state_path``.  A replayed batch overwrites its own folders.
    """
    stream = reading_stream(spark, landing_dir, max_files_per_trigger)
    rows = (R.select_timed(stream, site_id_from_path("source_file_name").alias("nmi_id"),
                           canonical_kwh("Quantity", "Unit").alias("kwh"), "source_file_name",
                           "line_no", F.col("_metadata.file_modification_time").alias("arrived"))
            .where(F.col("kwh").isNotNull()))
    day_end = F.date_add(F.to_date("aest_time"), 1).cast("timestamp_ntz")
    delay = F.make_dt_interval(days=F.lit(delay_days))
    order = F.struct("arrived", "source_file_name", "line_no")
    earlier = (Window.partitionBy("nmi_id").orderBy("arrived", "source_file_name")
               .rowsBetween(Window.unboundedPreceding, -1))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        old = f"{state_path}/batch={batch_id - 1}"
        # Parsed once for the latest times and the readings, which are merged once for open and closed days.
        batch = batch.persist()
        files = (batch.groupBy("nmi_id", "source_file_name", "arrived")
                 .agg(F.max("aest_time").alias("latest")))
        if batch_id:
            before = session.read.parquet(f"{old}/sites").withColumnRenamed("latest", "known")
            files = files.join(before, "nmi_id", "full")
        else:
            files = files.withColumn("known", F.lit(None).cast("timestamp_ntz"))
        files = files.withColumn("seen", F.greatest("known", F.max("latest").over(earlier))).persist()
        sites = files.groupBy("nmi_id").agg(F.greatest(F.max("known"), F.max("latest"))
                                            .alias("latest"))
        sites.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}/sites")
        kept = (batch.join(files.select("nmi_id", "source_file_name", "seen"),
                           ["nmi_id", "source_file_name"])
                .where(F.col("seen").isNull() | (day_end > F.col("seen") - delay))
                .select("nmi_id", "aest_time", "kwh", order.alias("order")))
        if batch_id:
            kept = kept.unionByName(session.read.parquet(f"{old}/readings"))
        current = session.read.parquet(f"{state_path}/batch={batch_id}/sites")
        readings = (kept.groupBy("nmi_id", "aest_time")
                    .agg(F.min_by("kwh", "order").alias("kwh"), F.min("order").alias("order"))
                    .join(current, "nmi_id").withColumn("closed", day_end <= F.col("latest") - delay)).persist()
        (readings.where("NOT closed").drop("latest", "closed").write.mode("overwrite")
         .parquet(f"{state_path}/batch={batch_id}/readings"))
        (readings.where("closed").groupBy("nmi_id", F.to_date("aest_time").alias("reading_date"))
         .agg(F.sum("kwh").alias("energy_kwh"), F.count(F.lit(1)).alias("readings"))
         .write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}"))
        for stored in (readings, files, batch):
            stored.unpersist()

    writer = rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_path)
    _run(writer, True, stop_after_batches)


def daily_energy(spark: SparkSession, output_path: str) -> DataFrame:
    """The closed days that :func:`daily_energy_watermark_stream` has emitted so far."""
    return spark.read.parquet(output_path).drop("batch")
