import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meterflow.operators import models as M
from meterflow.plans import analytics_reports as A
from meterflow.plans import common
from meterflow.plans import profile_reports as P

from compare import assert_same, duck, normalise


def _clean_pd(spark, d):
    return common.clean(spark, d).selectExpr("nmi_id", "aest_time", "kwh",
                                             "hour(aest_time) AS hour").toPandas()


def test_approx_quantiles_within_rank_error(spark, odd):
    got = A.approx_hourly_quantiles(spark, odd).toPandas()
    clean = _clean_pd(spark, odd)
    groups = {k: np.sort(g.kwh.to_numpy()) for k, g in clean.groupby(["nmi_id", "hour"])}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        vals = groups[(r.nmi_id, r.hour)]
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.1, r.p10_kwh), (0.5, r.p50_kwh), (0.9, r.p90_kwh)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks), "value must come from the group"
            target = math.ceil(q * n)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_approx_distinct_sites_within_error(spark, odd):
    got = {(r.State, r.reading_date): r for r in
           A.approx_distinct_sites_per_state_day(spark, odd).collect()}
    cols, exact = duck(odd, """
        WITH c AS (""" + __import__("meterflow.plans.sql", fromlist=["x"]).CLEAN_READINGS + """),
        reg AS (""" + __import__("meterflow.plans.sql", fromlist=["x"]).REGISTRY_RESOLVED + """)
        SELECT reg.State, CAST(aest_time AS DATE) AS d, count(DISTINCT c.nmi_id), count(*)
        FROM c LEFT JOIN reg ON c.nmi_id = reg.Nmi GROUP BY ALL""")
    assert len(got) == len(exact)
    within = 0
    for state, d, sites, readings in exact:
        r = got[(state, d)]
        assert r.readings == readings
        err = abs(r.approx_sites - sites)
        assert err <= 0.15 * sites + 1
        within += err <= 0.05 * sites + 1
    assert within >= 0.95 * len(exact)


def test_heavy_sites(spark, sf001):
    assert_same(A.approx_heavy_sites(spark, sf001), sf001, A.HEAVY_SITES_SQL)


def test_stratified_sample(spark, odd):
    sample = A.stratified_site_sample(spark, odd)
    again = A.stratified_site_sample(spark, odd)
    assert sorted(sample.collect()) == sorted(again.collect())
    clean = common.clean_with_state(spark, odd)
    chosen = sample.select("nmi_id").distinct()
    expect = clean.join(chosen, "nmi_id").select("State", "nmi_id", "aest_time", "kwh")
    assert sorted(expect.collect()) == sorted(sample.collect())
    sites = clean.select("State", "nmi_id").distinct().toPandas()
    picked = set(r.nmi_id for r in chosen.collect())
    for _, g in sites.groupby("State", dropna=False):
        n = len(g)
        k = sum(1 for s in g.nmi_id if s in picked)
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_nearest_profile_site_exact(spark, sf001):
    assert_same(A.nearest_profile_site(spark, sf001), sf001, A.NEAREST_PROFILE_SQL)


def test_nearest_profile_site_odd(spark, odd):
    assert_same(A.nearest_profile_site(spark, odd), odd, A.NEAREST_PROFILE_SQL)


def test_similar_pairs_recall_and_precision(spark, sf001):
    got = {(r.nmi_id, r.other_nmi_id): r.similarity
           for r in A.approx_similar_sites(spark, sf001).collect()}
    _, truth = duck(sf001, A.SIMILAR_PAIRS_SQL)
    true_pairs = {(a, b): s for a, b, s in truth}
    assert all(k in true_pairs and abs(v - true_pairs[k]) < 1e-9 for k, v in got.items())
    if true_pairs:
        assert len(got) >= 0.9 * len(true_pairs)


def test_clusters_assign_every_site_once(spark, sf001):
    got = A.site_profile_clusters(spark, sf001).toPandas()
    assert got.nmi_id.is_unique
    assert set(got.cluster_label) <= {"always_on", "night", "extended", "business_hours"}
    assert got.cluster.nunique() <= 4


def test_forecast_beats_flat_baseline_on_held_out_day(spark, sf001):
    clean = common.clean(spark, sf001)
    last = clean.groupBy("nmi_id").agg(F.max(F.to_date("aest_time")).alias("last_d"))
    history = clean.join(last, "nmi_id").where(F.to_date("aest_time") < F.col("last_d"))
    held = (clean.join(last, "nmi_id").where(F.to_date("aest_time") == F.col("last_d"))
            .groupBy("nmi_id", F.hour("aest_time").alias("hour")).agg(F.sum("kwh").alias("actual")))
    fc = M.next_day_load_forecast(history.drop("last_d"))
    flat = (history.groupBy("nmi_id", F.to_date("aest_time").alias("d"), F.hour("aest_time").alias("h"))
            .agg(F.sum("kwh").alias("e")).groupBy("nmi_id").agg(F.avg("e").alias("flat")))
    j = held.join(fc, ["nmi_id", "hour"]).join(flat, "nmi_id").toPandas()
    assert len(j) > 0
    mae_fc = (j.actual - j.forecast_kwh).abs().mean()
    mae_flat = (j.actual - j.flat).abs().mean()
    assert mae_fc < mae_flat


def test_load_anomaly_model_matches_sql(spark, odd):
    assert_same(A.load_anomaly_model(spark, odd), odd, A.LOAD_ANOMALY_SQL)


def test_schedule_changes_brute_force(spark, odd):
    daily = P.daily_operating_window(spark, odd)
    got = normalise([tuple(r) for r in M.schedule_changes(daily).collect()])
    d = daily.where("status = 'ok'").toPandas()
    d["day_type"] = ["weekend" if pd.Timestamp(x).dayofweek >= 5 else "weekday"
                     for x in d.reading_date]
    want = []
    for (site, dt), g in d.sort_values("reading_date").groupby(["nmi_id", "day_type"]):
        runs = []
        for r in g.itertuples(index=False):
            w = (r.open_hour, r.close_hour)
            if runs and runs[-1][0] == w:
                runs[-1][2] += 1
            else:
                runs.append([w, r.reading_date, 1])
        stable = [x for x in runs if x[2] >= 3]
        for prev, cur in zip(stable, stable[1:]):
            if prev[0] != cur[0]:
                want.append((site, dt, cur[1], prev[0][0], prev[0][1], cur[0][0], cur[0][1], cur[2]))
    assert got == normalise(want)


def test_clusters_compute_their_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def shape(site):
        computed.add(1)
        return [1.0 + (site + hour) % 5 for hour in range(24)]

    vectors = spark.range(12).select(
        F.col("id").cast("string").alias("nmi_id"), F.udf(shape, "array<double>")("id").alias("vec")).withColumn(
        "norm", F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, v: total + v * v)))
    assert M.site_profile_clusters(vectors).count() == 12
    assert computed.value == 12
