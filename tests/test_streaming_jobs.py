"""How much a micro-batch takes of a backlog of reading files."""

import os

from meterflow.sources.schemas import METER_READINGS
from meterflow.streaming import jobs


def test_a_backlog_is_read_by_volume(spark, scratch_dir, monkeypatch):
    landing = f"{scratch_dir}/landing"
    rows = [(f"file:/r/{site}.csv", 1, "2024-05-01 00:00:00", 1.0, "kWh") for site in "abcdef"]
    spark.createDataFrame(rows, METER_READINGS).repartition(6).write.parquet(landing)
    files = [f for f in os.listdir(landing) if f.endswith(".parquet")]
    size = max(os.path.getsize(f"{landing}/{f}") for f in files)

    def batches(name, volume):
        monkeypatch.setattr(jobs, "BATCH_BYTES", volume)
        jobs.site_freshness_stream(spark, landing, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}_checkpoint")
        found = spark.read.parquet(f"{scratch_dir}/{name}")
        assert jobs.site_freshness(found).count() == len(set(r[0] for r in rows))
        return found.select("batch").distinct().count()

    assert batches("at_once", len(files) * size) == 1
    assert batches("in_parts", 2 * size) > 1


def test_daily_energy_reads_a_batch_once(spark, scratch_dir, monkeypatch):
    rows = [("file:/r/S1.csv", i, f"2024-05-{i:02d} 10:00:00", 1.0, "kWh") for i in range(1, 11)]
    spark.createDataFrame(rows, METER_READINGS).coalesce(1).write.parquet(f"{scratch_dir}/landing")
    runs, run = [], jobs._run
    monkeypatch.setattr(jobs, "_run", lambda *args: runs.append(run(*args)))
    jobs.daily_energy_watermark_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/daily",
                                       f"{scratch_dir}/state", f"{scratch_dir}/checkpoint")
    assert jobs.daily_energy(spark, f"{scratch_dir}/daily").count() == 7
    assert sum(p["numInputRows"] for p in runs[0].recentProgress) == len(rows)
