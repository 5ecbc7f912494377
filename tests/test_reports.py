"""Reports and builders over small made-up tables, with results worked out by hand."""

import datetime as dt
import json
import random

import pytest
from samples import AS_OF, AT, SMALL

import strata.jobs as jobs
from strata.operators.ranges import assign_surrogate_key, count_lower
from strata.plans import analytics, audits, gold, reports
from strata.plans.schemas import CATEGORIES, SOURCES
from strata.plans.warehouse import RunSettings, Warehouse
from strata.sources.files import add_lineage, read_source
from strata.sources.store import LayerStore

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity int, sls_price double"


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def sale(order, product="P1", customer=1, on=0, amount=10):
    when = None if on is None else day(on)
    return (order, product, customer, when, when, when, amount, 1, 10.0)


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_products_bought_together(spark):
    sales = spark.createDataFrame([sale("A", "x"), sale("A", "y"), sale("A", "y"), sale("B", "x"), sale("B", "y"), sale("B", "z"), sale("C", "z"), sale("D", None)], SALES)
    assert rows(analytics.products_bought_together(sales)) == [("x", "y", 2, 2, 2, 2.0), ("x", "z", 1, 2, 2, 1.0), ("y", "z", 1, 2, 2, 1.0)]


def test_customer_scores(spark):
    sales = spark.createDataFrame([sale("A", customer=1, on=5), sale("B", customer=1, on=1), sale("C", customer=2, on=5, amount=None), sale("D", customer=3, on=None, amount=20), sale("E", customer=9)], SALES)
    customers = spark.createDataFrame([(1,), (2,), (3,), (4,)], "cst_id bigint")
    found = analytics.customer_rfm_scores(sales, customers)
    assert found.columns == ["cst_id", "last_order_date", "orders", "revenue", "recency_score", "frequency_score", "revenue_score"]
    assert rows(found) == [(1, day(5), 2, 20, 2, 4, 2), (2, day(5), 1, None, 2, 1, 1), (3, None, 1, 20, 1, 1, 2)]


@pytest.mark.parametrize("per_range", [1_000, 7])
def test_count_lower(spark, per_range):
    draw = random.Random(8)
    values = [draw.choice([None, *range(40)]) for _ in range(300)]
    found = count_lower(spark.createDataFrame([(v,) for v in values], "v int"), "v", "below", per_range).collect()
    key = lambda v: -1 if v is None else v
    assert len(found) == 300 and all(r.below == sum(key(x) < key(r.v) for x in values) for r in found)


def test_sales_layers_reconciled(spark):
    bronze = spark.createDataFrame([("A", 20250105, 10), ("B", 20250105, None), (None, 20250301, 7), ("C", 0, 3)], "sls_ord_num string, sls_order_dt int, sls_sales int")
    silver = spark.createDataFrame([sale("A", on=4), sale("B", on=4), sale("C", on=None, amount=None)], SALES)
    fact = spark.createDataFrame([(day(4), 10), (day(4), 10), (day(4), 10), (None, None)], "order_date date, sales_amount bigint")
    found = analytics.reconcile_sales_layers(bronze, silver, fact)
    wanted = found.select("order_month", "bronze_lines", "silver_lines", "fact_lines", "bronze_amount", "silver_amount", "fact_amount")
    assert rows(wanted) == [(None, 1, 1, 1, 3, None, None), (day(0), 2, 2, 3, 10, 20, 30), (dt.date(2025, 3, 1), 1, 0, 0, 7, None, None)]


def test_fact_points_at_the_version_of_its_day(spark):
    versions = spark.createDataFrame([(2, "P1", day(10), None), (1, "P1", day(0), day(9)), (3, "P2", None, None)], "prd_id int, prd_key string, prd_start_dt date, prd_end_dt date")
    versions = assign_surrogate_key(versions, gold.VERSION_ORDER, "product_version_key")
    customers = spark.createDataFrame([(7, 1), (8, 1)], "customer_key bigint, customer_id bigint")
    sales = spark.createDataFrame([sale("A", on=3), sale("B", on=10, customer=2), sale("C", on=-1, customer=2), sale("D", "P2", 2), sale("E", on=None, customer=2)], SALES)
    found = gold.fact_sales_at_version(sales, versions, customers)
    assert rows(found.select("order_number", "product_version_key", "customer_key")) == [("A", 2, 7), ("A", 2, 8), ("B", 3, None), ("C", None, None), ("D", None, None), ("E", None, None)]


def test_star_schema_by_hand(spark):
    customers = spark.createDataFrame([(2, "K2", "Bo", "Li", "n/a", "n/a", day(0)), (1, "K1", "Ann", "Ode", "Single", "Female", day(1))], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date")
    demographics = spark.createDataFrame([("K2", day(-9000), "Male"), ("K1", None, "Male")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("K2", "Spain"), ("K2", "France")], "cid string, cntry string")
    dim = gold.dim_customers(customers, demographics, locations)
    assert rows(dim) == [
        (1, 1, "K1", "Ann", "Ode", None, "Single", "Female", None, day(1)),
        (2, 2, "K2", "Bo", "Li", "France", "n/a", "Male", day(-9000), day(0)), (3, 2, "K2", "Bo", "Li", "Spain", "n/a", "Male", day(-9000), day(0)),
    ]
    products = spark.createDataFrame([(5, "C1", "P1", "Tent", 3, "Road", day(1), None), (4, "C1", "P1", "Tent", 2, "Road", day(0), day(0)), (6, "C9", "P0", "Rope", 1, "n/a", day(1), None)], "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date")
    categories = spark.createDataFrame([("C1", "Camp", "Tents", "No")], "id string, cat string, subcat string, maintenance string")
    items = gold.dim_products(products, categories)
    assert rows(items.select("product_key", "product_id", "product_number", "category")) == [(1, 6, "P0", None), (2, 5, "P1", "Camp")]
    fact = gold.fact_sales(spark.createDataFrame([sale("A", customer=2), sale("B", "P7", 1)], SALES), items, dim)
    assert rows(fact.select("order_number", "product_key", "customer_key", "sales_amount")) == [("A", 2, 2, 10), ("A", 2, 3, 10), ("B", None, 1, 10)]
    counted = {r.check_name: (r.violations, r.passed) for r in reports.run_checks(spark, reports.gold_checks(dim, items, fact))[0].collect()}
    assert counted == {"check_dim_customer_key": (0, True), "check_dim_product_key": (0, True), "check_fact_connectivity": (1, False)}


def test_only_the_last_record_of_a_customer_is_current(spark):
    raw = [(1, "K", "a", None, "S", "M", None), (1, "K", "b", None, "S", "M", None), (2, "L", "c", None, "S", "M", day(0)), (2, "L", "d", None, "S", "M", day(5))]
    schema = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
    for per_range in (1_000, 1):
        found = gold.customer_history(spark.createDataFrame(raw, schema), per_range)
        assert rows(found.select("first_name", "valid_to", "is_current")) == [("a", None, False), ("b", None, True), ("c", day(4), False), ("d", None, True)]


def test_profile_of_an_empty_table(spark):
    found = audits.column_null_profile({"t": spark.createDataFrame([], "a int, b string"), "u": spark.createDataFrame([(" ",), (None,)], "c string")})
    assert rows(found) == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0), ("u", "c", 2, 1, 1, 1)]


def test_json_extracts_bind_by_name(spark, tmp_path):
    (tmp_path / "c.json").write_text(json.dumps({"id": "AB_CD", "subcat": "Road", "cat": "Bikes"}))
    assert tuple(read_source(spark, str(tmp_path / "c.json"), CATEGORIES, "json").first()) == ("AB_CD", "Bikes", "Road", None)


def test_default_load_time_is_now_in_any_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamped = add_lineage(spark.range(1), RunSettings.now().at, "x").selectExpr("unix_timestamp(ingestion_timestamp) AS s").first().s
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(stamped - time.time()) < 60


@pytest.mark.parametrize("job,table", [("bronze_customers", "crm_cust_info"), ("bronze_products", "crm_prd_info"), ("bronze_demographics", "erp_cust_az12"), ("bronze_locations", "erp_loc_a101"), ("bronze_categories", "erp_px_cat_g1v2")])
def test_bronze_tables_keep_every_row(spark, job, table):
    landed, raw = getattr(jobs, job)(spark, SMALL, at=AT), spark.read.parquet(f"{SMALL}/{table}.parquet")
    assert landed.columns == [*raw.columns, "ingestion_timestamp", "source"]
    assert rows(landed) == rows(raw.selectExpr("*", f"TIMESTAMP'{AT}'", f"'{SMALL}/{table}.parquet'"))


def test_silver_row_counts(spark):
    found = {r.table_name: r.row_count for r in jobs.silver_transform_all(spark, SMALL, at=AT, as_of=AS_OF).collect()}
    raw = {t: spark.read.parquet(f"{SMALL}/{t}.parquet") for t in SOURCES}
    want = {t: df.count() for t, df in raw.items()}
    want["crm_cust_info"] = raw["crm_cust_info"].where("cst_id IS NOT NULL").select("cst_id").distinct().count()
    want["crm_sales_details"] = raw["crm_sales_details"].where("sls_ord_num IS NOT NULL").count()
    assert found == want


def test_a_run_stopped_between_report_and_samples_writes_both(spark, warehouse_dir, monkeypatch):
    def warehouse():
        return Warehouse(spark, SMALL, LayerStore(spark, warehouse_dir), RunSettings(at=AT, as_of=AS_OF))

    first = warehouse()
    first.load_bronze(), first.transform_silver()
    write = first.store.write

    def stops(df, layer, table, *rest):
        if table == "quality_silver_samples":
            raise RuntimeError("stopped")
        return write(df, layer, table, *rest)

    monkeypatch.setattr(first.store, "write", stops)
    with pytest.raises(RuntimeError):
        first.check_silver()
    second = warehouse()
    second.refresh(resume=True)
    assert second.store.table("reports", "quality_silver_samples").count() > 0
    assert second.store.table("reports", "quality_silver").count() == 10
