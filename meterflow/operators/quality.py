"""Data-quality checks on landed reading lines, the registry and the manifest.

Per-file summaries first reduce the readings to one row per file (or per
file and line), so joins with the manifest and the registry work on small
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.paths import is_versioned_file, site_id_from_path
from meterflow.functions.timestamps import epoch_seconds, parse_day_first, parse_reading_time
from meterflow.functions.units import canonical_kwh, is_recognised_unit
from meterflow.operators.readings import select_timed
from meterflow.operators.sequences import chunked_running, line_block

_WHITE_SPACE = " \t\n\r\f\u000b"


def normal_key(c: str | Column) -> Column:
    """A site key with surrounding white space removed and letters upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col, F.lit(_WHITE_SPACE)))


def file_quality(readings: DataFrame) -> DataFrame:
    """Per file: lines, repeats, unparseable times, NULL quantities, unknown units, span."""
    t = parse_reading_time("AESTTime")
    return readings.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeated_lines"),
        F.count(F.when(t.isNull(), 1)).alias("bad_time_lines"),
        F.count(parse_day_first("AESTTime")).alias("day_first_lines"),
        F.count(F.when(F.col("Quantity").isNull(), 1)).alias("null_quantity_lines"),
        F.count(F.when(~is_recognised_unit("Unit"), 1)).alias("unknown_unit_lines"),
        F.min(t).alias("first_time"), F.max(t).alias("last_time"))


def duplicate_slot_conflicts(readings: DataFrame) -> DataFrame:
    """Site time slots with two or more reading lines, and whether their values disagree.

    Lines are first counted per slot, file and value, so copies collapse before the
    shuffle.  Within a slot a file or value is then new where its row is the first of
    its kind, which two ranks over the slot's sorted rows tell without holding a set
    of them.  ``+ 0.0`` turns -0.0 into 0.0, so the two zeros count as one value.
    """
    rows = select_timed(readings, site_id_from_path("source_file_name").alias("nmi_id"),
                        (canonical_kwh("Quantity", "Unit") + F.lit(0.0)).alias("kwh"), "source_file_name")
    slot = ["nmi_id", "aest_time"]
    counted = rows.groupBy(*slot, "source_file_name", "kwh").agg(F.count(F.lit(1)).alias("n"))

    def kinds(column: str):
        return F.dense_rank().over(Window.partitionBy(*slot).orderBy(F.asc_nulls_last(column)))

    g = (counted.withColumn("_file", kinds("source_file_name")).withColumn("_value", kinds("kwh"))
         .groupBy(*slot).agg(
             F.sum("n").alias("lines"), F.max("_file").cast("bigint").alias("files"),
             F.coalesce(F.max(F.when(F.col("kwh").isNotNull(), F.col("_value"))), F.lit(0))
             .cast("bigint").alias("distinct_values"),
             F.min("kwh").alias("min_kwh"), F.max("kwh").alias("max_kwh")))
    return (g.where(F.col("lines") >= 2)
             .withColumn("conflicting", F.col("distinct_values") > 1))


def out_of_order_lines(readings: DataFrame) -> DataFrame:
    """Per file, lines whose time goes back before a time seen on an earlier line."""
    lines = (select_timed(readings, "source_file_name", "line_no", name="t").distinct()
             .withColumn("_block", line_block()))
    run = chunked_running(lines, ["source_file_name"], "_block", ["line_no"], "t", "max",
                          "_seen", inclusive=False)
    late = run.where(F.col("_seen") > F.col("t"))
    return late.groupBy("source_file_name").agg(
        F.count_distinct("line_no").alias("out_of_order"),
        F.min("line_no").alias("first_line_no"), F.min("t").alias("earliest_time"))


def registry_key_hygiene(registry: DataFrame) -> DataFrame:
    """Registry keys that differ from their normal form (trimmed, upper case)."""
    keys = registry.groupBy("Nmi").agg(F.count(F.lit(1)).alias("rows"))
    odd = (keys.withColumn("normal_key", normal_key("Nmi"))
           .where(F.col("normal_key") != F.col("Nmi")))
    exact = keys.select(F.col("Nmi").alias("_k"), F.lit(True).alias("_exists"))
    return (odd.join(exact, F.col("normal_key") == F.col("_k"), "left")
            .select("Nmi", "normal_key", F.coalesce("_exists", F.lit(False)).alias("canonical_exists"),
                    "rows"))


def site_lines(readings: DataFrame) -> DataFrame:
    """Lines and files per site id, via a per-file count (one row per file)."""
    per_file = readings.groupBy("source_file_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_file.groupBy(site_id_from_path("source_file_name").alias("nmi_id"))
            .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files")))


def unregistered_sites(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Site ids with no exact registry key, with a hint when only case or spacing differs."""
    sites = site_lines(readings)
    keys = registry.select("Nmi").distinct()
    missing = sites.join(keys, F.col("nmi_id") == F.col("Nmi"), "left_anti")
    near = keys.select(normal_key("Nmi").alias("_nk")).distinct().withColumn("_near", F.lit(True))
    return (missing.join(near, normal_key("nmi_id") == F.col("_nk"), "left")
            .select("nmi_id", F.col("lines").cast("bigint").alias("lines"), "files",
                    F.coalesce("_near", F.lit(False)).alias("near_match")))


def sites_without_readings(readings: DataFrame, resolved: DataFrame) -> DataFrame:
    """Registry keys that name no reading file's site."""
    seen = (readings.select("source_file_name").distinct()
            .select(site_id_from_path("source_file_name").alias("nmi_id")).distinct())
    return (resolved.join(seen, F.col("Nmi") == F.col("nmi_id"), "left_anti")
            .select("Nmi", "State", "registry_rows"))


def unit_mix(readings: DataFrame) -> DataFrame:
    """Unit spellings per site, with whether each rule recognises them."""
    per_file = readings.groupBy("source_file_name", "Unit").agg(F.count(F.lit(1)).alias("n"))
    g = (per_file.groupBy(site_id_from_path("source_file_name").alias("nmi_id"), "Unit")
         .agg(F.sum("n").cast("bigint").alias("lines")))
    return g.select("nmi_id", "Unit", "lines", is_recognised_unit("Unit").alias("recognised"),
                    F.coalesce(F.col("Unit") == "Mwh", F.lit(False)).alias("scaled_by_job"))


def quarantine_labels(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every line labelled with the first check it fails, or clean.

    Checks in order: ``bad_time``, ``no_quantity``, ``bad_unit``,
    ``unregistered``.  Site registration is looked up on the distinct
    registry keys, one row per key.
    """
    keys = registry.select(F.col("Nmi").alias("_k")).distinct().withColumn("_reg", F.lit(True))
    rows = readings.withColumn("_site", site_id_from_path("source_file_name"))
    j = rows.join(keys, F.col("_site") == F.col("_k"), "left")
    reason = (F.when(parse_reading_time("AESTTime").isNull(), "bad_time")
              .when(F.col("Quantity").isNull(), "no_quantity")
              .when(~is_recognised_unit("Unit"), "bad_unit")
              .when(F.col("_reg").isNull(), "unregistered"))
    return j.select(*readings.columns, reason.alias("reason"), reason.isNull().alias("is_clean"))


def file_manifest_reconciliation(readings: DataFrame, landing: DataFrame) -> DataFrame:
    """Per file in either the manifest or the readings: notifications, lines, status."""
    notes = landing.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("notifications"), F.min("arrived_at").alias("first_arrival"),
        (F.max("line_count") - 1).alias("declared_lines"))
    landed = readings.groupBy("source_file_name").agg(
        F.count_distinct("line_no").alias("landed_lines"))
    j = notes.join(landed, "source_file_name", "full")
    n = F.coalesce("notifications", F.lit(0))
    ll = F.coalesce("landed_lines", F.lit(0))
    status = (F.when(n == 0, "not_notified").when(ll == 0, "not_landed")
              .when(ll < F.col("declared_lines"), "short")
              .when(ll > F.col("declared_lines"), "extra").otherwise("ok"))
    return j.select("source_file_name", n.cast("bigint").alias("notifications"), "first_arrival",
                    "declared_lines", ll.cast("bigint").alias("landed_lines"),
                    status.alias("status"))


def delivery_batch_summary(readings: DataFrame, landing: DataFrame) -> DataFrame:
    """Per delivery batch: notifications, files, arrival span, declared and landed lines."""
    per_file = landing.groupBy("delivery_id", "source_file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("a0"),
        F.max("arrived_at").alias("a1"), F.max("line_count").alias("lc"))
    landed = readings.groupBy("source_file_name").agg(
        F.count_distinct("line_no").alias("landed"))
    j = per_file.join(landed, "source_file_name", "left")
    return j.groupBy("delivery_id").agg(
        F.sum("n").cast("bigint").alias("notifications"), F.count(F.lit(1)).alias("files"),
        F.min("a0").alias("first_arrival"), F.max("a1").alias("last_arrival"),
        F.sum(F.col("lc") - 1).cast("bigint").alias("declared_lines"),
        F.coalesce(F.sum("landed"), F.lit(0)).cast("bigint").alias("landed_lines"),
        F.count(F.when(F.col("landed").isNull(), 1)).alias("missing_files"))


def late_arriving_files(readings: DataFrame, landing: DataFrame,
                        max_delay_hours: float = 168.0) -> DataFrame:
    """Files that landed more than ``max_delay_hours`` after their last reading."""
    last = (readings.select("source_file_name", parse_reading_time("AESTTime").alias("t"))
            .groupBy("source_file_name").agg(F.max("t").alias("last_time"))
            .where(F.col("last_time").isNotNull()))
    first = landing.groupBy("source_file_name").agg(F.min("arrived_at").alias("first_arrival"))
    j = last.join(first, "source_file_name")
    fraction = F.date_part(F.lit("SECOND"), F.col("first_arrival")) - F.second("first_arrival")
    delay = (epoch_seconds("first_arrival") - epoch_seconds("last_time") + fraction) / 3600
    return (j.withColumn("delay_hours", delay.cast("double"))
             .where(F.col("delay_hours") > max_delay_hours))


def redelivery_diff(readings: DataFrame) -> DataFrame:
    """Readings present in both a re-delivered (versioned) file and an original file."""
    rows = (select_timed(readings, site_id_from_path("source_file_name").alias("nmi_id"),
                         canonical_kwh("Quantity", "Unit").alias("kwh"),
                         "source_file_name", "line_no",
                         is_versioned_file("source_file_name").alias("v"))
            .where(F.col("kwh").isNotNull()))
    order = F.struct("source_file_name", "line_no")
    g = rows.groupBy("nmi_id", "aest_time").agg(
        F.max_by(F.when(~F.col("v"), F.col("kwh")), F.when(~F.col("v"), order)).alias("original_kwh"),
        F.max_by(F.when(F.col("v"), F.col("kwh")), F.when(F.col("v"), order)).alias("revised_kwh"),
        F.max(F.col("v").cast("int")).alias("_any_v"), F.min(F.col("v").cast("int")).alias("_any_o"))
    both = g.where((F.col("_any_v") == 1) & (F.col("_any_o") == 0))
    return both.select("nmi_id", "aest_time", "original_kwh", "revised_kwh",
                       (F.col("original_kwh") != F.col("revised_kwh")).alias("changed"))
