"""Energy and demand reports over clean readings.

Inputs are clean readings (``nmi_id, aest_time, kwh``), with ``step`` (the
site's metering interval in minutes) or ``State`` added where a report needs
them.  Demand in kW of a reading is ``kwh * 60 / step``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timestamps import epoch_seconds, from_epoch_seconds
from meterflow.operators.quantiles import exact_percentiles, median_and_mad
from meterflow.operators.ranking import global_rank
from meterflow.operators.readings import with_site_state
from meterflow.sources.storage import materialized


def demand_kw(kwh: str = "kwh", step: str = "step"):
    """Average demand over the interval, kW."""
    return F.col(kwh) * 60 / F.col(step)


def month_start(ts: str = "aest_time"):
    """First day of the calendar month of a time, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def daily_energy(clean: DataFrame) -> DataFrame:
    """Energy per site and AEST calendar day, negative readings included."""
    return (clean.groupBy("nmi_id", F.to_date("aest_time").alias("reading_date"))
            .agg(F.sum("kwh").alias("energy_kwh"), F.count(F.lit(1)).alias("readings")))


def rolling_7day_energy(daily: DataFrame) -> DataFrame:
    """Energy over the trailing seven calendar days, for each day with data.

    A range frame over the day number, so days without readings add nothing.
    The window is per site over at most one row per day.
    """
    w = (Window.partitionBy("nmi_id").orderBy(F.unix_date("reading_date"))
         .rangeBetween(-6, 0))
    return daily.select("nmi_id", "reading_date",
                        F.sum("energy_kwh").over(w).alias("energy_7d_kwh"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"))


def monthly_energy(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("nmi_id", month_start().alias("month"))
            .agg(F.sum("kwh").alias("energy_kwh")))


def month_over_month_change(clean: DataFrame) -> DataFrame:
    """Each site's monthly energy next to the immediately preceding month's."""
    m = monthly_energy(clean)
    w = Window.partitionBy("nmi_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months("month", -1), F.lag("energy_kwh").over(w))
    out = m.select("nmi_id", "month", "energy_kwh", prev.alias("prev_energy_kwh"))
    ratio = F.when(F.col("prev_energy_kwh") != 0,
                   (F.col("energy_kwh") - F.col("prev_energy_kwh")) / F.col("prev_energy_kwh"))
    return out.withColumn("change_ratio", ratio)


def site_energy(clean: DataFrame) -> DataFrame:
    return clean.groupBy("nmi_id").agg(F.sum("kwh").alias("energy_kwh"))


def top_sites_by_energy_per_state(site_totals_with_state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest energy users per state; ties share a rank.

    ``rank() <= k`` lets Spark keep only each state's local top ``k`` before
    the shuffle (a window group limit), so the state windows stay small.
    """
    w = Window.partitionBy("State").orderBy(F.desc("energy_kwh"))
    ranked = site_totals_with_state.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("State", "nmi_id", "energy_kwh", "rank")


def night_load_ratio_rank(clean: DataFrame) -> DataFrame:
    """Overnight (00-05) over midday (10-15) mean load per site, ranked high to low."""
    h = F.hour("aest_time")
    per_site = clean.groupBy("nmi_id").agg(
        F.avg(F.when(h.between(0, 5), F.col("kwh"))).alias("night_mean"),
        F.avg(F.when(h.between(10, 15), F.col("kwh"))).alias("day_mean"))
    ratio = F.when(F.col("day_mean") > 0, F.col("night_mean") / F.col("day_mean"))
    sites = per_site.withColumn("ratio", ratio).where(F.col("ratio").isNotNull())
    return global_rank(sites, "ratio", "rank", descending=True)


def peak_demand_per_month(clean_step: DataFrame) -> DataFrame:
    """Largest demand per site and month, with the earliest time it occurred."""
    d = clean_step.select("nmi_id", month_start().alias("month"), "aest_time",
                          demand_kw().alias("demand_kw"))
    best = F.min(F.struct((-F.col("demand_kw")).alias("neg"), F.col("aest_time").alias("t")))
    g = d.groupBy("nmi_id", "month").agg(best.alias("b"), F.count(F.lit(1)).alias("readings"))
    return g.select("nmi_id", "month", (-F.col("b.neg")).alias("peak_kw"),
                    F.col("b.t").alias("peak_time"), "readings")


def load_factor(clean_step: DataFrame) -> DataFrame:
    """Average over peak demand per site; NULL when the peak is not positive."""
    g = clean_step.groupBy("nmi_id").agg(F.avg(demand_kw()).alias("avg_kw"),
                                         F.max(demand_kw()).alias("peak_kw"),
                                         F.count(F.lit(1)).alias("readings"))
    lf = F.when(F.col("peak_kw") > 0, F.col("avg_kw") / F.col("peak_kw"))
    return g.select("nmi_id", "avg_kw", "peak_kw", lf.alias("load_factor"), "readings")


def baseload(clean_step: DataFrame) -> DataFrame:
    """10th percentile (base load) and median of demand per site, exact."""
    d = clean_step.select("nmi_id", demand_kw().alias("demand_kw"))
    return exact_percentiles(d, ["nmi_id"], "demand_kw", {"base_kw": 0.1, "median_kw": 0.5},
                             count_col="readings", pre_aggregate=False)


def demand_duration_curve(clean_step: DataFrame) -> DataFrame:
    """Demand at every tenth percentile per site: 11 rows per site."""
    d = clean_step.select("nmi_id", demand_kw().alias("demand_kw"))
    pcts = {f"p{p}": p / 100 for p in range(0, 101, 10)}
    wide = exact_percentiles(d, ["nmi_id"], "demand_kw", pcts, pre_aggregate=False)
    stacked = F.explode(F.array(*[F.struct(F.lit(p).alias("pct"), F.col(f"p{p}").alias("v"))
                                  for p in range(0, 101, 10)]))
    return (wide.select("nmi_id", stacked.alias("c"))
            .select("nmi_id", F.col("c.pct").cast("int").alias("pct"),
                    F.col("c.v").alias("demand_kw")))


def negative_export_energy(clean: DataFrame) -> DataFrame:
    """Exported (negative) and imported (positive) energy per site and month."""
    k = F.col("kwh")
    g = clean.groupBy("nmi_id", month_start().alias("month")).agg(
        (-F.sum(F.when(k < 0, k))).alias("export_kwh"),
        F.coalesce(F.sum(F.when(k > 0, k)), F.lit(0.0)).alias("import_kwh"),
        F.count(F.when(k < 0, 1)).alias("export_readings"))
    return g.where(F.col("export_readings") > 0)


def monthly_energy_by_state_rollup(clean_state: DataFrame) -> DataFrame:
    """Energy by state and month with state subtotals and a grand total.

    Readings are first reduced to one row per (state, month, site), so the
    rollup and its distinct site count work on that small table.
    """
    per_site = (clean_state.groupBy("State", month_start().alias("month"), "nmi_id")
                .agg(F.sum("kwh").alias("e"), F.count(F.lit(1)).alias("n")))
    r = per_site.rollup("State", "month").agg(
        F.grouping_id().alias("gid"), F.sum("e").alias("energy_kwh"),
        F.count_distinct("nmi_id").alias("sites"), F.sum("n").alias("readings"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return r.select(level.cast("int").alias("level"), "State", "month", "energy_kwh",
                    "sites", F.col("readings").cast("bigint").alias("readings"))


def state_hour_cube(clean_state: DataFrame) -> DataFrame:
    """Energy over every combination of state and hour, with all subtotals."""
    per = (clean_state.groupBy("State", F.hour("aest_time").alias("hour"))
           .agg(F.sum("kwh").alias("e"), F.count(F.lit(1)).alias("n")))
    c = per.cube("State", "hour").agg(
        F.grouping("State").alias("gs"), F.grouping("hour").alias("gh"),
        F.sum("e").alias("energy_kwh"), F.sum("n").alias("readings"))
    return c.select("State", "hour", (F.col("gs") == 1).alias("all_states"),
                    (F.col("gh") == 1).alias("all_hours"), "energy_kwh",
                    F.col("readings").cast("bigint").alias("readings"))


def demand_histogram_by_state(clean_step_state: DataFrame) -> DataFrame:
    """Readings and distinct sites per state and 1 kW demand bin."""
    per = (clean_step_state
           .groupBy("State", F.floor(demand_kw()).cast("bigint").alias("bin_kw"), "nmi_id")
           .agg(F.count(F.lit(1)).alias("n")))
    return (per.groupBy("State", "bin_kw")
            .agg(F.sum("n").cast("bigint").alias("readings"), F.count(F.lit(1)).alias("sites")))


def site_coverage(clean_step: DataFrame) -> DataFrame:
    """First and last reading, days with data and share of expected slots per site."""
    g = clean_step.groupBy("nmi_id").agg(
        F.min("aest_time").alias("first_time"), F.max("aest_time").alias("last_time"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.to_date("aest_time")).alias("days_with_data"),
        F.first("step").alias("step"))
    span = epoch_seconds("last_time") - epoch_seconds("first_time")
    expected = (F.floor(span / (F.col("step") * 60)) + 1).cast("bigint")
    return (g.withColumn("expected", expected)
             .select("nmi_id", "first_time", "last_time", "readings", "days_with_data",
                     "expected", (F.col("readings") / F.col("expected")).alias("coverage")))


def site_day_completeness(clean_step: DataFrame) -> DataFrame:
    """Readings against expected readings for every day of each site's active period.

    Each site's calendar is built from its first and last day (at most one
    row per day), and joined to the daily counts on (site, day).
    """
    days = (clean_step.groupBy("nmi_id", F.to_date("aest_time").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.first("step").alias("step")))
    span = days.groupBy("nmi_id").agg(F.min("reading_date").alias("d0"),
                                      F.max("reading_date").alias("d1"),
                                      F.first("step").alias("step"))
    cal = span.select("nmi_id", "step",
                      F.explode(F.sequence("d0", "d1")).alias("reading_date"))
    out = cal.join(days.select("nmi_id", "reading_date", "readings"),
                   ["nmi_id", "reading_date"], "left")
    expected = F.greatest(F.floor(F.lit(1440) / F.col("step")), F.lit(1)).cast("int")
    return out.select("nmi_id", "reading_date",
                      F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
                      expected.alias("expected"),
                      (F.coalesce("readings", F.lit(0)) / expected).cast("double")
                      .alias("completeness"))


def half_hourly_aligned(clean_step: DataFrame) -> DataFrame:
    """Energy per site on a common 30-minute grid, with completeness per slot."""
    slot = from_epoch_seconds(F.floor(epoch_seconds("aest_time") / 1800) * 1800)
    g = (clean_step.groupBy("nmi_id", slot.alias("slot_start"))
         .agg(F.sum("kwh").alias("energy_kwh"), F.count(F.lit(1)).alias("readings"),
              F.first("step").alias("step")))
    expected = F.greatest(F.floor(F.lit(30) / F.col("step")), F.lit(1)).cast("int")
    return g.select("nmi_id", "slot_start", "energy_kwh", "readings",
                    expected.alias("expected"),
                    (F.col("readings") == expected).alias("complete"))


def half_hourly_energy(readings: DataFrame) -> DataFrame:
    """Energy per site and half hour."""
    slot = from_epoch_seconds(F.floor(epoch_seconds("aest_time") / 1800) * 1800)
    return readings.groupBy("nmi_id", slot.alias("slot_start")).agg(F.sum("kwh").alias("energy_kwh"))


def off_grid_readings(clean_step: DataFrame) -> DataFrame:
    """Readings whose time is not on the site's metering grid."""
    # An interval below a minute cannot be told apart at whole minutes.
    step = F.greatest(F.floor("step"), F.lit(1)).cast("int")
    minute_of_day = F.hour("aest_time") * 60 + F.minute("aest_time")
    off = (F.second("aest_time") != 0) | (minute_of_day % step != 0)
    return clean_step.where(off).select("nmi_id", "aest_time", step.alias("step_minutes"))


def scored_days(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Every day with its site's median day ``m``, the ``mad`` and ``is_anomalous``.

    A day is anomalous if its energy departs from the median by more than
    ``threshold`` median absolute deviations.  The daily totals are read three times
    (median, deviations, the final join), so they are written once and read back
    rather than recomputed from the raw readings each time.
    """
    daily = materialized(daily.select("nmi_id", "reading_date", "energy_kwh"), "scored_days")
    dist = F.abs(F.col("energy_kwh") - F.col("m"))
    return (daily.join(median_and_mad(daily, ["nmi_id"], "energy_kwh"), "nmi_id")
            .withColumn("is_anomalous", (F.col("mad") > 0) & (dist > threshold * F.col("mad"))))


def anomalous_days(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The anomalous days of :func:`scored_days` with their signed deviation in MADs."""
    return (scored_days(daily, threshold).where("is_anomalous")
            .select("nmi_id", "reading_date", "energy_kwh", F.col("m").alias("median_daily_kwh"),
                    ((F.col("energy_kwh") - F.col("m")) / F.col("mad")).alias("deviation")))


def scored_readings(clean: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Every reading with its site-hour median ``m``, the ``mad`` and ``is_outlier``.

    An outlier is more than ``threshold`` MADs from the median.  The readings are
    written once and read back, for the reason given in :func:`scored_days`.
    """
    rows = materialized(clean.select("nmi_id", "aest_time", F.hour("aest_time").alias("hour"),
                                     "kwh"), "scored_readings")
    dist = F.abs(F.col("kwh") - F.col("m"))
    return (rows.join(median_and_mad(rows, ["nmi_id", "hour"], "kwh"), ["nmi_id", "hour"])
            .withColumn("is_outlier", (F.col("mad") > 0) & (dist > threshold * F.col("mad"))))


def value_outliers_mad(clean: DataFrame, threshold: float = 5.0) -> DataFrame:
    """The outliers of :func:`scored_readings` with their distance in MADs."""
    return (scored_readings(clean, threshold).where("is_outlier")
            .select("nmi_id", "aest_time", "kwh", F.col("m").alias("median_kwh"),
                    F.col("mad").alias("mad_kwh"),
                    (F.abs(F.col("kwh") - F.col("m")) / F.col("mad")).alias("score")))


def coincident_peaks(clean: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each site's part in the monthly peak of its state, in half-hour demand.

    Outlying readings are left out, so that a meter spike sets no peak.  A state's peak
    is its slot of greatest total demand, the earliest of equal ones (totals are
    compared at nine decimals).  Only sites with a reading in that slot have a row;
    sites without a state have none.
    """
    slot = from_epoch_seconds(F.floor(epoch_seconds("aest_time") / 1800) * 1800)
    demand = (scored_readings(clean).where("not is_outlier")
              .groupBy("nmi_id", slot.alias("slot")).agg((F.sum("kwh") * 2).alias("site_kw")))
    # Read twice: for the totals and for the sites' parts in the peaks.
    demand = materialized(with_site_state(demand, resolved).where("State is not null"),
                          "coincident_peaks")
    highest = F.min_by(F.struct("slot", "state_kw"),
                       F.struct(-F.round("state_kw", 9), F.col("slot"))).alias("p")
    peaks = (demand.groupBy("State", "slot").agg(F.sum("site_kw").alias("state_kw"))
             .groupBy("State", month_start("slot").alias("month")).agg(highest)
             .select("State", "month", F.col("p.slot").alias("slot"), "p.state_kw"))
    return demand.join(peaks, ["State", "slot"]).select(
        "State", "month", "nmi_id", F.col("slot").alias("peak_slot"), "site_kw", "state_kw",
        F.when(F.col("state_kw") > 0, F.col("site_kw") / F.col("state_kw")).alias("share"))


def mean_temperatures(weather: DataFrame) -> DataFrame:
    """Mean temperature per state and day over all its stations; repeated rows count once.

    Averaged as decimals, so that rounding does not depend on the order of summation.
    """
    return (weather.dropDuplicates(["station_id", "observed_at"])
            .groupBy("state", F.to_date("observed_at").alias("reading_date"))
            .agg(F.round(F.avg(F.col("air_temp").cast("decimal(12,6)")), 3)
                 .cast("double").alias("mean_temp")))


def weather_normalised(daily: DataFrame, resolved: DataFrame, weather: DataFrame,
                       base_temp: float = 18.0) -> DataFrame:
    """Daily energy as it would have been at ``base_temp`` degrees.

    Per site, least squares fit the energy to heating and cooling degrees (how far the
    day's mean lies below and above the base) over days with a temperature that are
    not anomalous.  Their effect is then taken off every day.  A slope is 0 where the
    fitted days have none of its degrees, and both are 0 with fewer than three
    different temperatures.  The fit runs in one window per site, of one row per day.
    """
    temps = mean_temperatures(weather)
    days = (with_site_state(scored_days(daily), resolved)
            .join(temps, ["state", "reading_date"], "left")
            .withColumn("heating", F.greatest(base_temp - F.col("mean_temp"), F.lit(0.0)))
            .withColumn("cooling", F.greatest(F.col("mean_temp") - base_temp, F.lit(0.0))))
    site = Window.partitionBy("nmi_id")

    def fitted(column: str):
        return F.when(~F.col("is_anomalous") & F.col("mean_temp").isNotNull(), F.col(column))

    def cov(a: str, b: str):
        return F.covar_pop(fitted(a), fitted(b)).over(site)

    h, c, y = "heating", "cooling", "energy_kwh"
    fits = days.select(
        "nmi_id", "reading_date", y, "mean_temp", h, c, cov(h, h).alias("hh"), cov(c, c).alias("cc"),
        cov(h, c).alias("hc"), cov(h, y).alias("hy"), cov(c, y).alias("cy"),
        (F.max(fitted(h)).over(site) > 0).alias("heats"), (F.max(fitted(c)).over(site) > 0).alias("cools"),
        (F.size(F.collect_set(fitted("mean_temp")).over(site)) >= 3).alias("enough"))
    det = F.expr("hh * cc - hc * hc")
    heat_slope = (F.when(~F.col("enough") | ~F.col("heats"), 0.0)
                  .when(~F.col("cools"), F.expr("try_divide(hy, hh)"))
                  .otherwise(F.try_divide(F.expr("hy * cc - cy * hc"), det)))
    cool_slope = (F.when(~F.col("enough") | ~F.col("cools"), 0.0)
                  .when(~F.col("heats"), F.expr("try_divide(cy, cc)"))
                  .otherwise(F.try_divide(F.expr("cy * hh - hy * hc"), det)))
    normal = F.col(y) - heat_slope * F.col(h) - cool_slope * F.col(c)
    return fits.select("nmi_id", "reading_date", y, "mean_temp",
                       F.when(F.col("mean_temp").isNotNull(), normal).alias("normalised_kwh"))


def after_hours_energy_share(clean: DataFrame, hours: DataFrame) -> DataFrame:
    """Share of each site's energy used outside its estimated operating hours.

    ``hours`` is an operating-hours table; only ``ok`` rows count, and for a
    site listed under several states the smallest state wins.
    """
    ok = hours.where(F.col("status") == "ok")
    pick = (ok.groupBy("nmi_id")
            .agg(F.min_by(F.struct("open_hour", "close_hour"),
                          F.struct(F.col("State").isNull(), F.col("State"))).alias("w")))
    sites = pick.select("nmi_id", F.col("w.open_hour").alias("open_hour"),
                        F.col("w.close_hour").alias("close_hour"))
    h = F.hour("aest_time")
    o, c = F.col("open_hour"), F.col("close_hour")
    inside = F.when(o < c, (h >= o) & (h < c)).otherwise((h >= o) | (h < c))
    j = clean.join(sites, "nmi_id")
    g = j.groupBy("nmi_id", "open_hour", "close_hour").agg(
        F.sum("kwh").alias("total_kwh"),
        F.coalesce(F.sum(F.when(~inside, F.col("kwh"))), F.lit(0.0)).alias("after_hours_kwh"))
    share = F.when(F.col("total_kwh") > 0, F.col("after_hours_kwh") / F.col("total_kwh"))
    return g.withColumn("share", share)
