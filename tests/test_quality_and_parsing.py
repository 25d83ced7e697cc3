import pytest
from pyspark.sql import functions as F

from meterflow.operators import merge as M
from meterflow.plans import common
from meterflow.plans import parsing_reports as PR
from meterflow.plans import quality_reports as Q

from compare import assert_rows_close, assert_same

CASES = [
    (Q.file_quality_report, Q.FILE_QUALITY_SQL),
    (Q.duplicate_slot_conflicts, Q.DUPLICATE_SLOTS_SQL),
    (Q.out_of_order_lines, Q.OUT_OF_ORDER_SQL),
    (Q.registry_resolved, Q.REGISTRY_RESOLVED_SQL),
    (Q.registry_key_hygiene, Q.REGISTRY_KEY_HYGIENE_SQL),
    (Q.unregistered_sites, Q.UNREGISTERED_SITES_SQL),
    (Q.sites_without_readings, Q.SITES_WITHOUT_READINGS_SQL),
    (Q.unit_mix_per_site, Q.UNIT_MIX_SQL),
    (Q.readings_quarantine, Q.READINGS_QUARANTINE_SQL),
    (Q.file_manifest_reconciliation, Q.MANIFEST_RECONCILIATION_SQL),
    (Q.delivery_batch_summary, Q.DELIVERY_BATCH_SQL),
    (Q.late_arriving_files, Q.LATE_FILES_SQL),
    (Q.redelivery_diff, Q.REDELIVERY_DIFF_SQL),
    (Q.readings_upsert_latest, Q.READINGS_UPSERT_SQL),
    (Q.monthly_energy_revisions, Q.MONTHLY_REVISIONS_SQL),
    (Q.canonical_kwh, Q.CANONICAL_KWH_SQL),
    (PR.parse_mixed_timestamps, PR.PARSE_MIXED_SQL),
    (PR.parse_timestamp, PR.PARSE_TIMESTAMP_SQL),
    (PR.epoch_roundtrip, PR.EPOCH_ROUNDTRIP_SQL),
    (PR.timestamp_format_match, PR.TIMESTAMP_FORMAT_MATCH_SQL),
    (PR.format_date, PR.FORMAT_DATE_SQL),
    (PR.site_id_from_path, PR.SITE_ID_SQL),
    (PR.interval_shift, PR.INTERVAL_SHIFT_SQL),
    (PR.distinct_count, PR.DISTINCT_COUNT_SQL),
    (PR.global_mean, PR.GLOBAL_MEAN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_merging_files_in_turn_equals_all_at_once(spark, odd, scratch_dir):
    """Files go into the stored table in three parts, the first one twice."""
    rows = M.candidates(common.raw_readings(spark, odd), M.file_arrivals(common.landing(spark, odd)))
    for part in (0, 1, 2, 0):
        M.merge_into(spark, scratch_dir, rows.where(F.crc32("source_file_name") % 3 == part))
    once = sorted(Q.readings_upsert_latest(spark, odd).collect(), key=repr)
    assert sorted(M.current_readings(spark, scratch_dir).collect(), key=repr) == once


def test_last_revisions_are_the_current_energy(spark, odd):
    revisions = Q.monthly_energy_revisions(spark, odd)
    last = revisions.groupBy("nmi_id", "month").agg(F.max_by("energy_kwh", "revision").alias("kwh"))
    current = (Q.readings_upsert_latest(spark, odd).groupBy("nmi_id", F.trunc("aest_time", "month"))
               .agg(F.coalesce(F.sum("quantity_kwh"), F.lit(0.0))))
    assert_rows_close([tuple(r) for r in last.collect()], [tuple(r) for r in current.collect()])
