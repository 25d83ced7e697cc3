import numpy as np
import pandas as pd
import pytest

from meterflow.plans import common
from meterflow.plans import energy_reports as E
from meterflow.plans import profile_jobs as J
from meterflow.plans import profile_reports as P

from compare import assert_rows_close, assert_same

CASES = [
    (P.hour_of_day_profile, P.HOUR_OF_DAY_PROFILE_SQL),
    (P.profile_pivot_24h, P.PROFILE_PIVOT_SQL),
    (P.weekday_weekend_profile, P.WEEKDAY_WEEKEND_SQL),
    (P.local_time_hourly_profile, P.LOCAL_TIME_PROFILE_SQL),
    (P.state_hourly_profile, P.STATE_HOURLY_PROFILE_SQL),
    (J.operating_hours, P.OPERATING_HOURS_SQL),
    (P.operating_hours_by_weekday, P.OPERATING_HOURS_BY_WEEKDAY_SQL),
    (P.holiday_adjusted_operating_hours, P.HOLIDAY_ADJUSTED_HOURS_SQL),
    (P.daily_operating_window, P.DAILY_OPERATING_WINDOW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_profile_report_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_operating_hours_at_sf001(spark, sf001):
    assert_same(J.operating_hours(spark, sf001), sf001, P.OPERATING_HOURS_SQL)


def test_local_time_does_not_depend_on_session_zone(spark, odd):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(P.local_time_hourly_profile(spark, odd).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        b = sorted(P.local_time_hourly_profile(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b


def _brute_clip(x: np.ndarray):
    keep = list(x)
    rounds = 0
    while True:
        rounds += 1
        m = sum(keep) / len(keep)
        s = (sum((v - m) ** 2 for v in keep) / len(keep)) ** 0.5
        nxt = [v for v in keep if abs(v - m) <= 3 * s]
        if len(nxt) == len(keep):
            break
        keep = nxt
    m = sum(keep) / len(keep)
    s = (sum((v - m) ** 2 for v in keep) / len(keep)) ** 0.5
    return rounds, len(keep), len(x) - len(keep), m, s


def test_sigma_clip_against_brute_force(spark, odd):
    got = P.iterative_sigma_clip(spark, odd).collect()
    pdf = (common.clean(spark, odd).selectExpr("nmi_id", "hour(aest_time) AS hour", "kwh")
           .toPandas())
    want = []
    for (site, hour), g in pdf.groupby(["nmi_id", "hour"]):
        r, k, rm, m, s = _brute_clip(g["kwh"].to_numpy())
        want.append((site, int(hour), r, k, rm, m, s))
    assert_rows_close([tuple(r) for r in got], want)


def test_after_hours_share_brute_force(spark, odd):
    got = E.after_hours_energy_share(spark, odd).toPandas()
    hours = J.operating_hours(spark, odd).toPandas()
    clean = common.clean(spark, odd).selectExpr("nmi_id", "hour(aest_time) AS h", "kwh").toPandas()
    ok = hours[hours.status == "ok"].sort_values("State", na_position="last")
    ok = ok.drop_duplicates("nmi_id")
    rows = []
    for _, r in ok.iterrows():
        c = clean[clean.nmi_id == r.nmi_id]
        o, e = int(r.open_hour), int(r.close_hour)
        inside = ((c.h >= o) & (c.h < e)) if o < e else ((c.h >= o) | (c.h < e))
        total = float(c.kwh.sum())
        after = float(c.kwh[~inside].sum())
        rows.append((r.nmi_id, o, e, total, after, after / total if total > 0 else None))
    assert_rows_close([tuple(x) for x in got.itertuples(index=False)], rows)
    assert len(got) > 0
    assert pd.Series(got.share.dropna() <= 1.0).all()


def test_sigma_clip_small_groups(spark):
    from meterflow.operators.clipping import sigma_clip
    # Group a needs several rounds (a far spike, then a milder one); group b
    # repeats one value; group c has one value; group d holds only NULLs and
    # equal values, so nothing is ever removed.
    a = [1.0, 1.1, 0.9, 1.0, 1.05, 0.95, 1.0, 1.02, 0.98, 1.01, 0.99, 1.0, 1.03, 0.97,
         1.0, 1.04, 0.96, 1.0, 1.0, 1.0, 2.5, 40.0]
    rows = ([("a", x) for x in a] + [("b", 2.0)] * 5 + [("b", 7.0)]
            + [("c", 3.0)] + [("d", None), ("d", 5.0), ("d", 5.0)])
    df = spark.createDataFrame(rows, "g string, x double")
    got = sorted(tuple(r) for r in sigma_clip(df, ["g"], "x").collect())
    want = []
    for g in "abcd":
        xs = np.array([x for k, x in rows if k == g and x is not None])
        want.append((g, *_brute_clip(xs)))
    assert_rows_close(got, want)
    assert got[0][1] >= 3
