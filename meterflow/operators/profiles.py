"""Hour-of-day load profiles and the operating-hours rule.

A profile has at most 24 rows per site (or per site and weekday, or per site
and day), so every step after the first aggregation works on small data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.quantiles import exact_median
from meterflow.operators.readings import enrich_with_sites, where_present

PROFILE_VALUE = "median_energy_consumption_per_hour"

# Australian civil time zone of each state, for local-time profiles.
STATE_TIME_ZONES = {
    "QLD": "Australia/Brisbane",
    "NSW": "Australia/Sydney",
    "VIC": "Australia/Melbourne",
    "WA": "Australia/Perth",
}

# Decimal places at which the operating-hours rule compares load values.
# Readings carry a few decimals, so a value that sits exactly on the threshold
# must not flip with the order in which a mean's doubles were summed.
COMPARE_DECIMALS = 9

# Reading times are wall-clock AEST: a fixed UTC+10 with no daylight saving.
AEST_OFFSET_HOURS = 10


def hourly_median(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Exact median reading per (hour, site, state), over all days pooled.

    Readings are reduced to 24 rows per site before these meet the registry, so a
    site with very many readings is never gathered for the join.  A site
    registered under several states has its profile under each.

    This is the median of single readings, not of hourly totals: at equal
    load a 15-minute site shows half the value of a 30-minute site.  NULL
    quantities are ignored (an all-NULL group gives NULL), a NULL state is a
    group of its own, repeated readings all count, and rows without an hour
    are dropped.  Hours are AEST for every site.
    """
    timed = where_present(readings, "hour")
    prof = exact_median(timed, ["hour", "nmi_id"], "quantity_kwh", PROFILE_VALUE)
    return with_states(prof, registry).select("hour", "nmi_id", "State", PROFILE_VALUE)


def with_states(profile: DataFrame, registry: DataFrame) -> DataFrame:
    """A per-site table with each different state that the site is registered under."""
    return enrich_with_sites(profile, registry.select("Nmi", "State").distinct())


def hour_of_day_profile(timed: DataFrame, value: str = "quantity_kwh") -> DataFrame:
    """Count and mean of each site's readings by hour of day, all days pooled."""
    return (timed.groupBy("nmi_id", F.hour("aest_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(value).alias("mean_kwh")))


def profile_pivot_24h(clean: DataFrame) -> DataFrame:
    """One wide row per site: mean kWh per hour of day in ``h00`` .. ``h23``.

    Written as 24 conditional averages in a single aggregation, so the whole
    pivot is one shuffle with map-side partial aggregation.
    """
    hour = F.hour("aest_time")
    cols = [F.avg(F.when(hour == h, F.col("kwh"))).alias(f"h{h:02d}") for h in range(24)]
    return clean.groupBy("nmi_id").agg(*cols, F.count(F.lit(1)).alias("readings"))


def weekday_weekend_profile(clean: DataFrame) -> DataFrame:
    """Exact median kWh per site, day type (weekday or weekend) and hour."""
    day_type = F.when(F.dayofweek(F.to_date("aest_time")).isin(1, 7), "weekend").otherwise("weekday")
    rows = clean.select("nmi_id", day_type.alias("day_type"),
                        F.hour("aest_time").alias("hour"), "kwh")
    return exact_median(rows, ["nmi_id", "day_type", "hour"], "kwh", "median_kwh",
                        count_col="readings", pre_aggregate=False)


def local_time(aest_time: str | Column, state: str | Column) -> Column:
    """The civil time, in the state's own zone, of a wall-clock AEST reading.

    AEST is a fixed UTC+10, so the instant is ``aest_time - 10 h`` in UTC;
    ``convert_timezone`` then applies the state's zone rules, daylight saving
    included.  No session time zone is involved.
    """
    t = F.col(aest_time) if isinstance(aest_time, str) else aest_time
    s = F.col(state) if isinstance(state, str) else state
    zone = None
    for st, tz in STATE_TIME_ZONES.items():
        zone = F.when(s == st, F.lit(tz)) if zone is None else zone.when(s == st, F.lit(tz))
    utc = t - F.make_dt_interval(hours=F.lit(AEST_OFFSET_HOURS))
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def local_time_hourly_profile(clean_with_state: DataFrame) -> DataFrame:
    """Exact median kWh per site and hour of its own local civil time.

    Sites without a known state (or a state with no known zone) are left out.
    """
    rows = (clean_with_state.where(F.col("State").isin(*STATE_TIME_ZONES))
            .select("nmi_id", "State", F.hour(local_time("aest_time", "State")).alias("local_hour"),
                    "kwh"))
    return exact_median(rows, ["nmi_id", "State", "local_hour"], "kwh", "median_kwh",
                        count_col="readings", pre_aggregate=False)


def state_hourly_profile(clean_with_state: DataFrame) -> DataFrame:
    """Median across a state's sites of their hourly median kWh, per state and hour."""
    rows = (clean_with_state.where(F.col("State").isNotNull())
            .select("nmi_id", "State", F.hour("aest_time").alias("hour"), "kwh"))
    site = exact_median(rows, ["nmi_id", "State", "hour"], "kwh", "site_median",
                        pre_aggregate=False)
    return exact_median(site, ["State", "hour"], "site_median", "median_of_sites_kwh",
                        count_col="sites", pre_aggregate=False)


def operating_window(hourly: DataFrame, keys: Sequence[str], value: str,
                     hour: str = "hour", min_contrast: float = 0.2,
                     level: float = 0.5) -> DataFrame:
    """Estimate opening hours from per-hour load values of each group.

    Per group (``keys``) the at most 24 hourly values are gathered into one
    small array, and the rule runs as array expressions in a single
    projection:

    1. ``base`` and ``peak`` are the lowest and highest non-NULL values;
       ``hours_observed`` counts them.  With none the status is ``no_data``.
    2. If ``peak - base <= min_contrast * |peak|`` the load is ``flat``: load
       alone cannot tell always-open from always-closed, so no hours are given.
    3. Otherwise (``ok``) an hour is active when its value exceeds
       ``base + level * (peak - base)``; a missing hour is inactive.  Both
       tests compare at ``COMPARE_DECIMALS`` places, so an exact tie stays a
       tie whatever the order of summation behind a mean.
    4. The longest run of active hours on the 24-hour circle wins (a run may
       cross midnight); among equally long runs the earliest start wins.

    Returns ``keys`` plus ``status, open_hour, close_hour, hours_open,
    hours_observed``; the hours are NULL unless the status is ``ok``;
    ``close_hour`` is exclusive, modulo 24.
    """
    keys = list(keys)
    pts = F.collect_list(F.when(F.col(value).isNotNull(),
                                F.struct(F.col(hour).cast("int").alias("h"),
                                         F.col(value).cast("double").alias("v"))))
    g = hourly.groupBy(*keys).agg(pts.alias("_pts"))

    p = F.col("_pts")
    vals = F.transform(p, lambda x: x["v"])
    base, peak = F.array_min(vals), F.array_max(vals)
    n = F.size(p)
    thr = F.round(base + F.lit(level) * (peak - base), COMPARE_DECIMALS)
    hours = F.sequence(F.lit(0), F.lit(23))
    active = F.transform(hours, lambda h: F.exists(
        p, lambda x: (x["h"] == h) & (F.round(x["v"], COMPARE_DECIMALS) > thr)))

    def run_length(s: Column) -> Column:
        ahead = F.transform(F.sequence(F.lit(1), F.lit(24)),
                            lambda k: F.get(F.col("_act"), (s + k) % 24))
        first_off = F.array_position(ahead, False)
        return F.when(~F.get(F.col("_act"), s), F.lit(0)).otherwise(
            F.when(first_off == 0, F.lit(24)).otherwise(first_off.cast("int")))

    best = F.array_max(F.transform(hours, lambda s: F.struct(run_length(s).alias("len"),
                                                              (-s).alias("neg_start"))))
    status = (F.when(n == 0, "no_data")
              .when(F.round(peak - base, COMPARE_DECIMALS)
                    <= F.round(F.lit(min_contrast) * F.abs(peak), COMPARE_DECIMALS), "flat")
              .otherwise("ok"))
    ok = F.col("status") == "ok"
    open_h = -F.col("_best.neg_start")
    return (g.withColumn("status", status)
             .withColumn("_act", active)
             .withColumn("_best", best)
             .select(*keys, "status",
                     F.when(ok, open_h).cast("int").alias("open_hour"),
                     F.when(ok, (open_h + F.col("_best.len")) % 24).cast("int").alias("close_hour"),
                     F.when(ok, F.col("_best.len")).cast("int").alias("hours_open"),
                     n.cast("int").alias("hours_observed")))


def operating_hours(profile: DataFrame, min_contrast: float = 0.2, level: float = 0.5) -> DataFrame:
    """Opening and closing hour per (site, state) from the hourly median profile."""
    return operating_window(profile, ["nmi_id", "State"], PROFILE_VALUE,
                            min_contrast=min_contrast, level=level)


def operating_hours_by_weekday(clean: DataFrame, min_contrast: float = 0.2,
                               level: float = 0.5) -> DataFrame:
    """Operating hours per site and ISO weekday (1 Monday .. 7 Sunday)."""
    weekday = ((F.dayofweek(F.to_date("aest_time")) + 5) % 7) + 1
    rows = clean.select("nmi_id", weekday.alias("weekday"),
                        F.hour("aest_time").alias("hour"), "kwh")
    med = exact_median(rows, ["nmi_id", "weekday", "hour"], "kwh", "median_kwh",
                       pre_aggregate=False)
    return operating_window(med, ["nmi_id", "weekday"], "median_kwh",
                            min_contrast=min_contrast, level=level)


def holiday_adjusted_hours(clean: DataFrame, resolved: DataFrame, holidays: DataFrame) -> DataFrame:
    """Operating hours per site for business days and for days off.

    Saturdays, Sundays and the public holidays of the site's state are ``weekend``, other
    days ``weekday``.  Holidays are first listed per site, so readings meet them by
    site and day.
    """
    days_off = (resolved.join(holidays.select("holiday_date", F.col("state").alias("_state")).distinct(),
                              F.col("State") == F.col("_state"))
                .select(F.col("Nmi").alias("nmi_id"), F.col("holiday_date").alias("reading_date"),
                        F.lit(True).alias("holiday")))
    off = F.col("holiday").isNotNull() | (F.weekday("reading_date") >= 5)
    rows = (clean.withColumn("reading_date", F.to_date("aest_time"))
            .join(days_off, ["nmi_id", "reading_date"], "left")
            .select("nmi_id", F.when(off, "weekend").otherwise("weekday").alias("day_type"),
                    F.hour("aest_time").alias("hour"), "kwh"))
    med = exact_median(rows, ["nmi_id", "day_type", "hour"], "kwh", "median_kwh",
                       pre_aggregate=False)
    return operating_window(med, ["nmi_id", "day_type"], "median_kwh")


def daily_operating_window(clean: DataFrame, min_contrast: float = 0.2,
                           level: float = 0.5) -> DataFrame:
    """Operating hours per site and calendar day, from that day's hourly mean kWh."""
    hourly = (clean.groupBy("nmi_id", F.to_date("aest_time").alias("reading_date"),
                            F.hour("aest_time").alias("hour"))
              .agg(F.avg("kwh").alias("mean_kwh")))
    return operating_window(hourly, ["nmi_id", "reading_date"], "mean_kwh",
                            min_contrast=min_contrast, level=level)
