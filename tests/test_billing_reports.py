from datetime import date

import pytest

from meterflow.operators import billing
from meterflow.plans import billing_reports as B

from compare import assert_same

CASES = [(B.tariff_energy_cost, B.TARIFF_ENERGY_COST_SQL),
         (B.demand_charge_peaks, B.DEMAND_CHARGE_PEAKS_SQL),
         (B.tariff_comparison, B.TARIFF_COMPARISON_SQL),
         (B.monthly_bill_run, B.MONTHLY_BILL_RUN_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_billing_report_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_billing_a_month_again_replaces_only_that_month(spark, scratch_dir):
    july, august = date(2023, 7, 1), date(2023, 8, 1)

    def bills(*rows):
        return spark.createDataFrame(rows, billing.BILLS)

    first = [("A", july, "billed", 5.0, 0.0, 1.0, 0.0, 1.0), ("B", july, "held", 2.0, 0.0, None, None, None),
             ("A", august, "billed", 6.0, 0.0, 2.0, 0.0, 2.0)]
    again = [("A", july, "held", 5.0, 0.0, None, None, None), ("B", july, "held", 2.0, 0.0, None, None, None)]
    billing.store_bills(bills(*first), scratch_dir)
    assert {tuple(r) for r in billing.current_bills(spark, scratch_dir).collect()} == set(first)
    billing.store_bills(bills(*again), scratch_dir)
    assert {tuple(r) for r in billing.current_bills(spark, scratch_dir).collect()} == {*again, first[2]}
