"""Physical plans: built-in expressions only, pruned scans, limits before shuffles."""

import contextlib
import io

import pytest
from samples import AS_OF, AT, SMALL

import strata.jobs as jobs
from strata.plans import gold

READ_ONLY = [
    "check_customer_id", "check_customer_key_spaces", "check_product_id", "check_product_name_spaces",
    "check_product_cost", "check_product_dates", "check_sales_dates", "check_sales_amounts", "check_birthdates",
    "check_category_spaces", "check_dim_customer_key", "check_dim_product_key", "check_fact_connectivity",
    "profile_country", "sample_sales_violations", "revenue_by_category", "revenue_by_category_country",
    "monthly_revenue_by_product_line", "top_products_by_revenue", "top_customers_by_country",
    "customer_order_summary", "daily_revenue", "order_totals", "shipping_lead_time_by_line",
    "approx_distinct_customers_by_country", "approx_order_value_quantiles", "approx_top_products",
    "sales_at_product_version", "product_history_dim", "duplicate_sales_lines", "erp_duplicate_keys",
    "erp_unmatched_customers", "fact_orphan_keys", "sales_amount_repair_audit", "column_null_profile",
    "parse_landing_sales", "parse_landing_customers", "customer_history_dim", "margin_by_category_month",
    "customer_cohort_retention", "quarantine_summary", "late_delivered_sales",
]

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, name):
    text = plan(getattr(jobs, name)(spark, SMALL, at=AT, as_of=AS_OF))
    assert not any(node in text for node in PYTHON_NODES)


def test_report_reads_only_needed_sales_columns(spark):
    text = plan(jobs.revenue_by_category(spark, SMALL, at=AT, as_of=AS_OF))
    sales_scans = [block for block in text.split("Scan parquet") if "crm_sales_details" in block]
    assert sales_scans
    for block in sales_scans:
        schema = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
        assert "sls_ship_dt" not in schema and "sls_due_dt" not in schema
        assert "sls_sales" in schema


def test_filters_reach_the_scan(spark):
    text = plan(jobs.check_customer_key_spaces(spark, SMALL, at=AT, as_of=AS_OF))
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


def test_top_k_limits_before_the_shuffle(spark):
    text = plan(jobs.top_customers_by_country(spark, SMALL, at=AT, as_of=AS_OF))
    assert text.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["duplicate_sales_lines", "customer_cohort_retention"])
def test_sales_are_scanned_once(spark, name):
    text = plan(getattr(jobs, name)(spark, SMALL, at=AT, as_of=AS_OF))
    assert sum("crm_sales_details" in block for block in text.split("Scan parquet")[1:]) <= 2  # once in the outline's details
    assert text.split("\n\n")[0].count("crm_sales_details") <= 1


def test_lines_move_to_customer_records_without_their_product_number(spark, capsys):
    sales = spark.range(3).selectExpr(
        "string(id) AS sls_ord_num", "string(id) AS sls_prd_key", "id AS sls_cust_id", "date'2025-01-02' AS sls_order_dt", "date'2025-01-03' AS sls_ship_dt",
        "date'2025-01-04' AS sls_due_dt", "id AS sls_sales", "id AS sls_quantity", "id AS sls_price",
    )
    products = spark.range(3).selectExpr("string(id) AS product_number", "id + 10 AS product_key")
    records = spark.range(2).selectExpr("id AS customer_id", "date'2025-01-01' AS valid_from", "date(null) AS valid_to", "id + 20 AS customer_record_key")
    fact = gold.customer_history_fact(sales, products, records, broadcast_bytes=0)
    fact.explain()
    plan = capsys.readouterr().out
    # The last step is at the top of a plan.
    assert plan.index("hashpartitioning(sls_cust_id") < plan.index("hashpartitioning(sls_prd_key")
    assert sorted(map(tuple, fact.select("order_number", "product_key", "customer_record_key").collect())) == [("0", 10, 20), ("1", 11, 21), ("2", 12, None)]
