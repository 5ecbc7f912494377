"""Date-range sketches, forecasts and match suggestions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from samples import AS_OF, AT, SF

from strata import jobs
from strata.plans import audits


def test_forecast_beats_the_month_before(spark):
    rows = jobs.product_demand_forecast(spark, SF, at=AT, as_of=AS_OF).collect()
    actual = {(r.product_number, r.month): r.actual_quantity for r in rows}
    sold = {}
    for r in jobs.silver_sales(spark, SF, at=AT).where(F.col("sls_order_dt") <= AS_OF).groupBy("sls_prd_key", F.trunc("sls_order_dt", "month").alias("m")).agg(F.sum("sls_quantity").alias("q")).collect():
        sold[r.sls_prd_key, r.m] = r.q or 0
    own = naive = 0
    for r in rows:
        if r.actual_quantity is not None:
            assert actual[r.product_number, r.month] == sold.get((r.product_number, r.month), 0)
            before = (r.month - dt.timedelta(1)).replace(day=1)
            own += (r.forecast_quantity - r.actual_quantity) ** 2
            naive += (sold.get((r.product_number, before), 0) - r.actual_quantity) ** 2
    assert own <= 0.75 * naive


def test_spelling_doesnt_change_a_form(spark):
    keys = ["KC-001", "nas kc001", "NASNASKC001", "kc 0-0-1", "KC0011", "éKC001", "NAS", "", None]
    found = [r.f for r in spark.createDataFrame([(k,) for k in keys], "k string").select(audits.compare_form("k").alias("f")).collect()]
    assert found == ["KC001"] * 4 + ["KC0011", "KC001", None, None, None]
