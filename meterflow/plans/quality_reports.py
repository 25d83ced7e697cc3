"""Data-quality reports: files, registry keys, manifest reconciliation, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import merge as M
from meterflow.operators import quality as Q
from meterflow.operators import readings as R
from meterflow.plans import common
from meterflow.plans.sql import (
    CANONICAL_KWH,
    NORMAL_UNIT,
    PARSED_TIME,
    REGISTRY_RESOLVED,
    SITE_ID,
)
from meterflow.sources import files, storage

_DAY_FIRST = """CASE WHEN regexp_full_match(AESTTime,
  '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  THEN try_strptime(AESTTime, '%d/%m/%Y %H:%M:%S') END"""
_RECOGNISED = f"coalesce({NORMAL_UNIT} IN ('wh', 'kwh', 'mwh'), false)"
_NORMAL_KEY = "upper(trim({c}, ' \t\n\r' || chr(12) || chr(11)))"


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each landed reading file."""
    return Q.file_quality(common.raw_readings(spark, data_dir))


FILE_QUALITY_SQL = f"""
SELECT source_file_name, count(*) AS lines, count(*) - count(DISTINCT line_no) AS repeated_lines,
       count(*) FILTER (WHERE t IS NULL) AS bad_time_lines,
       count(*) FILTER (WHERE d IS NOT NULL) AS day_first_lines,
       count(*) FILTER (WHERE Quantity IS NULL) AS null_quantity_lines,
       count(*) FILTER (WHERE NOT rec) AS unknown_unit_lines,
       min(t) AS first_time, max(t) AS last_time
FROM (SELECT *, {PARSED_TIME} AS t, {_DAY_FIRST} AS d, {_RECOGNISED} AS rec FROM meter_readings)
GROUP BY source_file_name"""


def duplicate_slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site time slots with more than one line, and whether values disagree."""
    return Q.duplicate_slot_conflicts(common.raw_readings(spark, data_dir))


DUPLICATE_SLOTS_SQL = f"""
SELECT nmi_id, aest_time, count(*) AS lines, count(DISTINCT source_file_name) AS files,
       count(DISTINCT kwh) AS distinct_values, min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       count(DISTINCT kwh) > 1 AS conflicting
FROM (SELECT {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time, {CANONICAL_KWH} AS kwh,
             source_file_name FROM meter_readings)
WHERE aest_time IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, lines whose time goes back before an earlier line's time."""
    return Q.out_of_order_lines(common.raw_readings(spark, data_dir))


OUT_OF_ORDER_SQL = f"""
WITH l AS (SELECT DISTINCT source_file_name, line_no, {PARSED_TIME} AS t FROM meter_readings)
, r AS (SELECT *, max(t) OVER (PARTITION BY source_file_name ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM l WHERE t IS NOT NULL)
SELECT source_file_name, count(*) AS out_of_order, min(line_no) AS first_line_no,
       min(t) AS earliest_time
FROM r WHERE seen > t GROUP BY source_file_name"""


def registry_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """One registry row per exact key, flagging conflicting registrations."""
    return common.resolved(spark, data_dir)


REGISTRY_RESOLVED_SQL = REGISTRY_RESOLVED


def registry_key_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry keys that differ from a canonical key only by spacing or case."""
    return Q.registry_key_hygiene(common.raw_registry(spark, data_dir))


REGISTRY_KEY_HYGIENE_SQL = f"""
WITH k AS (SELECT Nmi, count(*) AS rows FROM site_registry GROUP BY Nmi)
SELECT Nmi, {_NORMAL_KEY.format(c="Nmi")} AS normal_key,
       {_NORMAL_KEY.format(c="Nmi")} IN (SELECT Nmi FROM k) AS canonical_exists, rows
FROM k WHERE {_NORMAL_KEY.format(c="Nmi")} <> Nmi"""


def unregistered_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ids of reading files with no exact registry key."""
    return Q.unregistered_sites(common.raw_readings(spark, data_dir),
                                common.raw_registry(spark, data_dir))


UNREGISTERED_SITES_SQL = f"""
WITH s AS (SELECT {SITE_ID} AS nmi_id, count(*) AS lines, count(DISTINCT source_file_name) AS files
           FROM meter_readings GROUP BY ALL)
SELECT nmi_id, lines, files,
       {_NORMAL_KEY.format(c="nmi_id")} IN
         (SELECT {_NORMAL_KEY.format(c="Nmi")} FROM site_registry) AS near_match
FROM s WHERE nmi_id NOT IN (SELECT Nmi FROM site_registry)"""


def sites_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered keys for which no reading file has arrived."""
    return Q.sites_without_readings(common.raw_readings(spark, data_dir),
                                    common.resolved(spark, data_dir))


SITES_WITHOUT_READINGS_SQL = f"""
SELECT Nmi, min(State) AS State, count(*) AS registry_rows FROM site_registry
WHERE Nmi NOT IN (SELECT {SITE_ID} FROM meter_readings) GROUP BY Nmi"""


def unit_mix_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit spellings used by each site's files."""
    return Q.unit_mix(common.raw_readings(spark, data_dir))


UNIT_MIX_SQL = f"""
SELECT {SITE_ID} AS nmi_id, Unit, count(*) AS lines, any_value({_RECOGNISED}) AS recognised,
       coalesce(Unit = 'Mwh', false) AS scaled_by_job
FROM meter_readings GROUP BY nmi_id, Unit"""


def readings_quarantine(spark: SparkSession, data_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Label every line clean or with its first failed check, and store both sides.

    One pass writes clean lines to ``<output>/lines/is_clean=true`` and failed lines, with their
    reason, to ``<output>/lines/is_clean=false``.  The row count per reason, taken from
    the stored lines, goes to ``<output>/reason_counts``.  Returns the labels of all
    stored lines.
    """
    root = output_path or storage.new_run_dir(spark, "readings_quarantine")
    labelled = Q.quarantine_labels(common.raw_readings(spark, data_dir),
                                   common.raw_registry(spark, data_dir))
    files.write_parquet(labelled, f"{root}/lines", partition_by=["is_clean"])
    stored = spark.read.schema(labelled.schema).parquet(f"{root}/lines")
    counts = stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    files.write_parquet(counts, f"{root}/reason_counts")
    return stored.select("source_file_name", "line_no", "reason", "is_clean")


READINGS_QUARANTINE_SQL = f"""
SELECT source_file_name, line_no, reason, reason IS NULL AS is_clean
FROM (SELECT source_file_name, line_no,
        CASE WHEN {PARSED_TIME} IS NULL THEN 'bad_time'
             WHEN Quantity IS NULL THEN 'no_quantity'
             WHEN NOT {_RECOGNISED} THEN 'bad_unit'
             WHEN {SITE_ID} NOT IN (SELECT Nmi FROM site_registry) THEN 'unregistered' END AS reason
      FROM meter_readings)"""


def file_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing manifest with the landed lines, per file."""
    return Q.file_manifest_reconciliation(common.raw_readings(spark, data_dir),
                                          common.landing(spark, data_dir))


MANIFEST_RECONCILIATION_SQL = """
WITH n AS (SELECT source_file_name, count(*) AS notifications, min(arrived_at) AS first_arrival,
                  max(line_count) - 1 AS declared_lines FROM landing_files GROUP BY ALL)
, l AS (SELECT source_file_name, count(DISTINCT line_no) AS landed_lines FROM meter_readings
        GROUP BY ALL)
SELECT coalesce(n.source_file_name, l.source_file_name) AS source_file_name,
       coalesce(notifications, 0) AS notifications, first_arrival, declared_lines,
       coalesce(landed_lines, 0) AS landed_lines,
       CASE WHEN coalesce(notifications, 0) = 0 THEN 'not_notified'
            WHEN coalesce(landed_lines, 0) = 0 THEN 'not_landed'
            WHEN landed_lines < declared_lines THEN 'short'
            WHEN landed_lines > declared_lines THEN 'extra' ELSE 'ok' END AS status
FROM n FULL JOIN l ON n.source_file_name = l.source_file_name"""


def delivery_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: notifications, arrivals, declared and landed lines."""
    return Q.delivery_batch_summary(common.raw_readings(spark, data_dir),
                                    common.landing(spark, data_dir))


DELIVERY_BATCH_SQL = """
WITH f AS (SELECT delivery_id, source_file_name, count(*) AS n, min(arrived_at) AS a0,
                  max(arrived_at) AS a1, max(line_count) AS lc FROM landing_files GROUP BY ALL)
, l AS (SELECT source_file_name, count(DISTINCT line_no) AS landed FROM meter_readings GROUP BY ALL)
SELECT delivery_id, CAST(sum(n) AS BIGINT) AS notifications, count(*) AS files,
       min(a0) AS first_arrival, max(a1) AS last_arrival,
       CAST(sum(lc - 1) AS BIGINT) AS declared_lines,
       CAST(coalesce(sum(landed), 0) AS BIGINT) AS landed_lines,
       count(*) FILTER (WHERE landed IS NULL) AS missing_files
FROM f LEFT JOIN l USING (source_file_name) GROUP BY delivery_id"""


def late_arriving_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than seven days after their last reading."""
    return Q.late_arriving_files(common.raw_readings(spark, data_dir),
                                 common.landing(spark, data_dir))


LATE_FILES_SQL = f"""
WITH l AS (SELECT source_file_name, max({PARSED_TIME}) AS last_time FROM meter_readings GROUP BY ALL)
, a AS (SELECT source_file_name, min(arrived_at) AS first_arrival FROM landing_files GROUP BY ALL)
SELECT source_file_name, last_time, first_arrival,
       epoch_us(first_arrival - last_time) / 3.6e9 AS delay_hours
FROM l JOIN a USING (source_file_name)
WHERE last_time IS NOT NULL AND epoch_us(first_arrival - last_time) / 3.6e9 > 168"""


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of re-delivered files next to the original files' values."""
    return Q.redelivery_diff(common.raw_readings(spark, data_dir))


REDELIVERY_DIFF_SQL = f"""
WITH r AS (SELECT {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time, {CANONICAL_KWH} AS kwh,
                  source_file_name, line_no,
                  regexp_matches(regexp_extract(source_file_name, '[^/]*$'), '\\.v[0-9]+\\.') AS v
           FROM meter_readings)
SELECT nmi_id, aest_time,
       arg_max(kwh, (source_file_name, line_no)) FILTER (WHERE NOT v) AS original_kwh,
       arg_max(kwh, (source_file_name, line_no)) FILTER (WHERE v) AS revised_kwh,
       arg_max(kwh, (source_file_name, line_no)) FILTER (WHERE NOT v)
         <> arg_max(kwh, (source_file_name, line_no)) FILTER (WHERE v) AS changed
FROM r WHERE aest_time IS NOT NULL AND kwh IS NOT NULL
GROUP BY ALL HAVING bool_or(v) AND bool_or(NOT v)"""


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.candidates(common.raw_readings(spark, data_dir),
                        M.file_arrivals(common.landing(spark, data_dir)))


def readings_upsert_latest(spark: SparkSession, data_dir: str,
                           output_path: str | None = None) -> DataFrame:
    """Merge the landed files into the stored table of current readings and return it.

    There is one reading per site and time, later-arriving files winning.  The table
    under ``output_path`` may hold earlier merges; files merged before change nothing.
    """
    path = output_path or storage.new_run_dir(spark, "readings_upsert")
    M.merge_into(spark, path, _candidates(spark, data_dir))
    return M.current_readings(spark, path)


READINGS_UPSERT_SQL = f"""
WITH a AS (SELECT source_file_name, min(arrived_at) AS arrival FROM landing_files GROUP BY ALL)
, r AS (SELECT {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time, {CANONICAL_KWH} AS quantity_kwh,
               source_file_name, line_no FROM meter_readings)
SELECT nmi_id, aest_time,
       arg_max_null(quantity_kwh, (arrival IS NULL, arrival, source_file_name, line_no))
         AS quantity_kwh,
       arg_max(source_file_name, (arrival IS NULL, arrival, source_file_name, line_no))
         AS source_file_name,
       arg_max(line_no, (arrival IS NULL, arrival, source_file_name, line_no)) AS line_no
FROM r LEFT JOIN a USING (source_file_name)
WHERE aest_time IS NOT NULL GROUP BY ALL"""


def monthly_energy_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivered file changed its site's monthly energy."""
    return M.monthly_revisions(_candidates(spark, data_dir))


MONTHLY_REVISIONS_SQL = f"""
WITH a AS (SELECT source_file_name, min(arrived_at) AS arrival FROM landing_files GROUP BY ALL)
, r AS (SELECT {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time, {CANONICAL_KWH} AS q,
               source_file_name, line_no FROM meter_readings)
, f AS (SELECT nmi_id, aest_time, source_file_name, arrival, arg_max_null(q, line_no) AS q
        FROM r LEFT JOIN a USING (source_file_name) WHERE aest_time IS NOT NULL GROUP BY ALL)
, p AS (SELECT *, lag(q) OVER w AS before, row_number() OVER w AS i FROM f
        WINDOW w AS (PARTITION BY nmi_id, aest_time ORDER BY arrival NULLS LAST, source_file_name))
, m AS (SELECT nmi_id, CAST(date_trunc('month', aest_time) AS DATE) AS month, source_file_name, arrival,
               sum(CAST(coalesce(q, 0) AS DECIMAL(28,12)) - CAST(coalesce(before, 0) AS DECIMAL(28,12))) AS d,
               count(*) FILTER (WHERE i = 1) AS added,
               count(*) FILTER (WHERE i > 1 AND q IS DISTINCT FROM before) AS changed
        FROM p GROUP BY ALL)
SELECT nmi_id, month, source_file_name, CAST(row_number() OVER w AS INTEGER) AS revision,
       CAST(sum(d) OVER w AS DOUBLE) AS energy_kwh, added, changed
FROM m WINDOW w AS (PARTITION BY nmi_id, month ORDER BY arrival NULLS LAST, source_file_name)"""


def canonical_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line in kWh under the canonical unit rule."""
    return R.canonical_kwh_rows(common.raw_readings(spark, data_dir))


CANONICAL_KWH_SQL = f"""
SELECT source_file_name, line_no, {CANONICAL_KWH} AS quantity_kwh,
       CASE WHEN {_RECOGNISED} THEN 'kWh' END AS new_Unit
FROM meter_readings"""
