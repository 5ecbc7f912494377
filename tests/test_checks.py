"""Every quality check fires on a small table that breaks its rule, and stays quiet on one that does not."""

import datetime as dt

import pytest

from strata.plans import checks

D = dt.date
AS_OF = D(2026, 1, 1)

CUSTOMERS = "cst_id bigint, cst_key string"
PRODUCTS = "prd_id bigint, prd_nm string, prd_cost int, prd_start_dt date, prd_end_dt date"
SALES = "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity int, sls_price double"
DEMOGRAPHICS = "bdate date"
CATEGORIES = "id string, cat string, subcat string, maintenance string"
DIM = "k bigint"

CASES = [
    # check, schema, bad rows, good rows, expected violations on the bad rows
    ("customer_id", CUSTOMERS, [(1, "a"), (1, "b"), (None, "c")], [(1, "a"), (2, "b")], 2),
    ("customer_key_spaces", CUSTOMERS, [(1, " a"), (2, "b "), (3, "\tc")], [(1, "a"), (2, None)], 2),
    ("product_id", PRODUCTS, [(1, "a", 1, None, None), (1, "b", 1, None, None)], [(1, "a", 1, None, None)], 1),
    ("product_name_spaces", PRODUCTS, [(1, "a ", 1, None, None)], [(1, "a", 1, None, None), (2, None, 1, None, None)], 1),
    ("product_cost", PRODUCTS, [(1, "a", -1, None, None), (2, "b", None, None, None)], [(1, "a", 0, None, None)], 2),
    ("product_dates", PRODUCTS, [(1, "a", 1, D(2020, 2, 1), D(2020, 1, 31))],
     [(1, "a", 1, D(2020, 2, 1), D(2020, 2, 1)), (2, "b", 1, None, D(2020, 1, 1))], 1),
    ("sales_dates", SALES, [(D(2020, 1, 2), D(2020, 1, 1), None, 1, 1, 1.0), (D(2020, 1, 2), None, D(2020, 1, 1), 1, 1, 1.0)],
     [(D(2020, 1, 1), D(2020, 1, 1), D(2020, 1, 2), 1, 1, 1.0), (None, D(2019, 1, 1), None, 1, 1, 1.0)], 2),
    ("sales_amounts", SALES, [(None, None, None, 7, 25, 7 / 25), (None, None, None, 0, 1, 0.0), (None, None, None, None, 1, 1.0)],
     [(None, None, None, 20, 2, 10.0)], 3),
    ("birthdates", DEMOGRAPHICS, [(D(1923, 12, 31),), (D(2026, 1, 2),), (D(1923, 12, 31),)],
     [(D(1924, 1, 1),), (AS_OF,), (None,)], 2),
    ("category_spaces", CATEGORIES, [("a", "x ", "y", "Yes"), ("b", None, " y", None)], [("a", "x", "y", None)], 2),
]


@pytest.mark.parametrize("name, schema, bad, good, expected", CASES, ids=[c[0] for c in CASES])
def test_check_fires_only_on_violations(spark, name, schema, bad, good, expected):
    fn = getattr(checks, name)
    args = (AS_OF,) if name == "birthdates" else ()
    assert fn(spark.createDataFrame(bad, schema), *args).count() == expected
    assert fn(spark.createDataFrame(good, schema), *args).count() == 0


def test_dimension_key_checks(spark):
    dim = spark.createDataFrame([(1,), (1,), (2,)], "customer_key bigint")
    assert [tuple(r) for r in checks.dim_customer_key(dim).collect()] == [(1, 2)]
    pdim = spark.createDataFrame([(5,), (5,), (5,)], "product_key bigint")
    assert [tuple(r) for r in checks.dim_product_key(pdim).collect()] == [(5, 3)]
    assert checks.dim_product_key(spark.createDataFrame([(1,), (2,)], "product_key bigint")).count() == 0


def test_fact_connectivity_reports_null_and_absent_keys(spark):
    fact = spark.createDataFrame(
        [("o1", 1, 1), ("o2", 99, 1), ("o3", None, 1), ("o4", 1, 7), ("o4", 1, 7), ("o5", 1, None)],
        "order_number string, product_key bigint, customer_key bigint",
    )
    customers = spark.createDataFrame([(1,)], "customer_key bigint")
    products = spark.createDataFrame([(1,), (1,)], "product_key bigint")
    got = sorted(r[0] for r in checks.fact_connectivity(fact, customers, products).collect())
    assert got == ["o2", "o3", "o4", "o4", "o5"]
