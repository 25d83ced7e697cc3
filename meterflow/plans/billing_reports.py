"""Billing reports over a data folder, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import billing
from meterflow.plans import common
from meterflow.plans.series_reports import INTERPOLATE_GAPS_SQL, interpolate_gaps_linear
from meterflow.plans.sql import with_clean
from meterflow.sources import storage
from meterflow.sources.tables import read_table

_TARIFFS = """
, a AS (SELECT DISTINCT Nmi, valid_from, tariff_id FROM site_tariffs)
, t AS (SELECT DISTINCT * FROM tariffs)
"""


def _priced(source: str) -> str:
    return _TARIFFS + f"""
, own AS (SELECT c.*, (SELECT arg_max(a.tariff_id, a.valid_from) FROM a
                       WHERE a.Nmi = c.nmi_id AND a.valid_from <= CAST(c.aest_time AS DATE)) AS tariff_id,
                 CAST(date_trunc('month', aest_time) AS DATE) AS month
          FROM {source} c)
, priced AS (SELECT own.*, t.band, t.energy_rate, t.demand_rate FROM own LEFT JOIN t
             ON t.tariff_id = own.tariff_id AND t.weekday = isodow(aest_time) AND t.hour = hour(aest_time))
"""


def tariff_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy cost per site and time-of-use band."""
    return billing.energy_cost(common.clean(spark, data_dir),
                               read_table(spark, data_dir, "site_tariffs"),
                               read_table(spark, data_dir, "tariffs"))


TARIFF_ENERGY_COST_SQL = with_clean(_priced("clean") + """
SELECT nmi_id, month, band, sum(kwh) AS energy_kwh, sum(kwh * energy_rate) AS cost,
       count(*) AS readings
FROM priced GROUP BY ALL""")


def demand_charge_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly peak demand per site inside its tariff's demand window, with its charge."""
    return billing.demand_charges(common.clean(spark, data_dir), common.resolved(spark, data_dir),
                                  read_table(spark, data_dir, "site_tariffs"),
                                  read_table(spark, data_dir, "tariffs"))


DEMAND_CHARGE_PEAKS_SQL = with_clean(_priced("clean") + """
, d AS (SELECT p.*, kwh * 60 / coalesce(reg.Interval, 30.0) AS kw
        FROM priced p LEFT JOIN reg ON p.nmi_id = reg.Nmi WHERE demand_rate IS NOT NULL)
, r AS (SELECT *, row_number() OVER (PARTITION BY nmi_id, month ORDER BY kw DESC, aest_time) AS i,
               count(*) OVER (PARTITION BY nmi_id, month) AS readings FROM d)
SELECT nmi_id, month, tariff_id, kw AS peak_kw, aest_time AS peak_time, demand_rate,
       CASE WHEN kw < 0 THEN 0 ELSE kw * demand_rate END AS demand_charge, readings
FROM r WHERE i = 1""", registry=True)


def tariff_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's cost on every tariff that its network offers, the cheapest ranked first."""
    return billing.tariff_comparison(common.clean(spark, data_dir), common.resolved(spark, data_dir),
                                     read_table(spark, data_dir, "site_tariffs"),
                                     read_table(spark, data_dir, "tariffs"))


TARIFF_COMPARISON_SQL = with_clean(_TARIFFS + """
, own AS (SELECT Nmi, arg_max(tariff_id, valid_from) AS own_id FROM a GROUP BY Nmi)
, choice AS (SELECT DISTINCT Nmi, own_id, y.tariff_id FROM own JOIN t x ON x.tariff_id = own_id
             JOIN t y ON y.network_id = x.network_id)
, p AS (SELECT c.nmi_id, own_id, choice.tariff_id, date_trunc('month', aest_time) AS month, aest_time,
               kwh, kwh * 60 / coalesce(reg.Interval, 30.0) AS kw, energy_rate, demand_rate
        FROM clean c JOIN choice ON choice.Nmi = c.nmi_id LEFT JOIN reg ON reg.Nmi = c.nmi_id
        LEFT JOIN t ON t.tariff_id = choice.tariff_id AND t.weekday = isodow(aest_time)
                       AND t.hour = hour(aest_time))
, e AS (SELECT nmi_id, own_id, tariff_id, sum(kwh * energy_rate) AS energy_cost
        FROM p GROUP BY ALL HAVING count(*) = count(energy_rate))
, m AS (SELECT nmi_id, tariff_id, month, greatest(max(kw), 0) * arg_min(demand_rate, (-kw, aest_time)) AS charge
        FROM p WHERE demand_rate IS NOT NULL GROUP BY ALL)
, d AS (SELECT nmi_id, tariff_id, sum(charge) AS charge FROM m GROUP BY ALL)
, c AS (SELECT nmi_id, tariff_id, energy_cost, coalesce(charge, 0) AS demand_charge,
               energy_cost + coalesce(charge, 0) AS total_cost, tariff_id = own_id AS is_current
        FROM e LEFT JOIN d USING (nmi_id, tariff_id))
SELECT *, CAST(rank() OVER (PARTITION BY nmi_id ORDER BY round(total_cost, 6)) AS INTEGER) AS rank
FROM c""", registry=True)


def monthly_bill_run(spark: SparkSession, data_dir: str,
                     output_path: str | None = None) -> DataFrame:
    """Bill every site for every month, store the bills and return the stored ones.

    Missing readings are billed as estimates.  See ``billing.store_bills`` for the layout
    under ``output_path`` and for months that are billed again.
    """
    path = output_path or storage.new_run_dir(spark, "monthly_bill_run")
    billing.store_bills(billing.monthly_bills(interpolate_gaps_linear(spark, data_dir),
                                              common.resolved(spark, data_dir),
                                              read_table(spark, data_dir, "site_tariffs"),
                                              read_table(spark, data_dir, "tariffs")), path)
    return billing.current_bills(spark, path)


MONTHLY_BILL_RUN_SQL = with_clean(f"""
, filled AS (SELECT nmi_id, slot_time AS aest_time, kwh, is_interpolated FROM ({INTERPOLATE_GAPS_SQL}))
{_priced("filled")}
, d AS (SELECT p.*, kwh * 60 / coalesce(reg.Interval, 30.0) AS kw
        FROM priced p LEFT JOIN reg ON p.nmi_id = reg.Nmi)
, b AS (SELECT nmi_id, month, count(*) = count(energy_rate) AS ok, sum(kwh) AS energy_kwh,
               coalesce(sum(kwh) FILTER (WHERE is_interpolated), 0) AS estimated_kwh,
               sum(kwh * energy_rate) AS cost,
               coalesce(greatest(max(kw) FILTER (WHERE demand_rate IS NOT NULL), 0)
                 * arg_min(demand_rate, (-kw, aest_time)) FILTER (WHERE demand_rate IS NOT NULL), 0) AS charge
        FROM d GROUP BY ALL)
SELECT nmi_id, month, CASE WHEN ok THEN 'billed' ELSE 'held' END AS status, energy_kwh, estimated_kwh,
       CASE WHEN ok THEN cost END AS energy_cost, CASE WHEN ok THEN charge END AS demand_charge,
       CASE WHEN ok THEN cost + charge END AS total_cost
FROM b""", registry=True)
