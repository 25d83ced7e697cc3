"""Intermediate tables written under the shared folder."""

import datetime as dt
from urllib.parse import urlparse

import pytest

from meterflow.operators import billing
from meterflow.sources import monthly, storage


def _local_path(uri: str) -> str:
    return urlparse(uri).path if uri.startswith("file:") else uri


def test_materialized_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    first = storage.materialized(df, "round_trip")
    second = storage.materialized(df, "round_trip")
    assert sorted(first.collect()) == sorted(df.collect())
    paths = {f for d in (first, second) for f in d.inputFiles()}
    root = storage.shared_root(spark)
    assert all(_local_path(f).startswith(_local_path(root)) for f in paths)
    # Each call writes to a fresh folder of its own.
    assert not set(first.inputFiles()) & set(second.inputFiles())


def test_runs_that_broke_off_are_not_read(spark, scratch_dir):
    january = dt.date(2024, 1, 1)
    bills = lambda *sites: spark.createDataFrame(
        [(s, january, status, 1.0, 0.0, None, None, None) for s, status in sites], billing.BILLS)
    billing.store_bills(bills(("a", "billed"), ("b", "held")), scratch_dir)
    # The next run stores its billed part only.
    monthly.store_months(bills(("a", "billed"), ("b", "billed")), f"{scratch_dir}/billed", monthly.new_run())
    current = lambda: sorted((r.nmi_id, r.status) for r in billing.current_bills(spark, scratch_dir).collect())
    assert current() == [("a", "billed"), ("b", "held")]
    billing.store_bills(bills(("a", "held"), ("b", "billed")), scratch_dir)
    assert current() == [("a", "held"), ("b", "billed")]
