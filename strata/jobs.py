"""Runnable jobs: one function per warehouse job or report, each ``(spark, source_dir)``.

``source_dir`` holds the six extracts (``<table>.parquet`` by default, or CSV
with ``fmt="csv"``) and, for the delivery jobs, ``landing_lines``. Jobs that
write tables take ``warehouse_dir``; without it they write under a fresh folder
of the session's ``spark.checkpoint.dir``. ``at`` (load time) and ``as_of`` (run
date) default to now, once per call.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import analytics, audits, checks, incremental, insights
from strata.plans import gold as gold_builders
from strata.plans.schemas import LANDING_LAYOUTS
from strata.plans.changes import CHANGES_LAYER
from strata.plans.warehouse import (
    RunSettings,
    Warehouse,
    checkpointed,
    derive_bronze,
    derive_gold,
    derive_silver,
    forgotten_files,
    read_sources,
)
from strata.operators.joins import remembered_sizes
from strata.operators.ranges import DEFAULT_ROWS_PER_RANGE, assign_surrogate_key
from strata.operators.topk import top_k
from strata.sources import landing as landing_io
from strata.sources.store import LayerStore, scratch_root


def _job(fn):
    """Run ``fn`` with size measurements shared across its joins."""

    @functools.wraps(fn)
    def run(*args, **kwargs):
        with remembered_sizes():
            return fn(*args, **kwargs)

    return run


def _settings(at=None, as_of=None, **kw) -> RunSettings:
    return RunSettings.now(at=at, as_of=as_of, **kw)


def _store(spark: SparkSession, warehouse_dir: str | None) -> LayerStore:
    return LayerStore(spark, warehouse_dir or scratch_root(spark))


def _silver(spark, source_dir, settings) -> dict[str, DataFrame]:
    return derive_silver(read_sources(spark, source_dir, settings.fmt), settings)


def _gold(spark, source_dir, settings) -> dict[str, DataFrame]:
    return derive_gold(_silver(spark, source_dir, settings), settings, materialize=checkpointed)


def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/landing_lines.parquet")


# -- bronze -------------------------------------------------------------------


def _bronze_one(table: str):
    def job(spark: SparkSession, source_dir: str, at=None, warehouse_dir=None, **kw) -> DataFrame:
        settings = _settings(at=at, **kw)
        frame = derive_bronze(read_sources(spark, source_dir, settings.fmt), settings, source_dir)[table]
        written, _, _ = _store(spark, warehouse_dir).publish(frame, "bronze", table, "single")
        return written

    job.__name__ = f"bronze_{table}"
    job.__doc__ = f"Land ``{table}`` unchanged with load time and source lineage; writes ``bronze.{table}``."
    return _job(job)


bronze_customers = _bronze_one("crm_cust_info")
bronze_products = _bronze_one("crm_prd_info")
bronze_sales = _bronze_one("crm_sales_details")
bronze_demographics = _bronze_one("erp_cust_az12")
bronze_locations = _bronze_one("erp_loc_a101")
bronze_categories = _bronze_one("erp_px_cat_g1v2")


@_job
def bronze_load_all(spark: SparkSession, source_dir: str, at=None, warehouse_dir=None, **kw) -> DataFrame:
    """Land all six extracts with one load time; one row count per bronze table."""
    wh = Warehouse(spark, source_dir, _store(spark, warehouse_dir), _settings(at=at, **kw))
    wh.load_bronze()
    return wh.counts(["bronze"]).select("table_name", "row_count")


# -- silver -------------------------------------------------------------------


def _silver_one(table: str):
    def job(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
        settings = _settings(at=at, as_of=as_of, **kw)
        frame = _silver(spark, source_dir, settings)[table]
        store = _store(spark, warehouse_dir)
        written, rows, path = store.write(frame, "silver", table, "single")
        store.record([("single", "silver", table, path, rows), *forgotten_files(store, "single", [table])])
        return written

    job.__name__ = f"silver_{table}"
    job.__doc__ = f"Cleanse ``{table}`` into the silver layer; writes ``silver.{table}``."
    return _job(job)


silver_customers = _silver_one("crm_cust_info")
silver_products = _silver_one("crm_prd_info")
silver_sales = _silver_one("crm_sales_details")
silver_demographics = _silver_one("erp_cust_az12")
silver_locations = _silver_one("erp_loc_a101")
silver_categories = _silver_one("erp_px_cat_g1v2")


@_job
def silver_transform_all(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Land bronze, then cleanse every stored bronze table; one row count per silver table."""
    wh = Warehouse(spark, source_dir, _store(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw))
    wh.load_bronze()
    wh.transform_silver()
    return wh.counts(["silver"]).select("table_name", "row_count")


# -- gold ---------------------------------------------------------------------


@_job
def gold_dim_customers(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Build and store the customer dimension."""
    settings = _settings(at=at, as_of=as_of, **kw)
    s = _silver(spark, source_dir, settings)
    dim = gold_builders.dim_customers(
        s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], settings.rows_per_range, settings.broadcast_bytes
    )
    return _store(spark, warehouse_dir).publish(dim, "gold", "dim_customers", "single")[0]


@_job
def gold_dim_products(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Build and store the product dimension."""
    settings = _settings(at=at, as_of=as_of, **kw)
    s = _silver(spark, source_dir, settings)
    dim = gold_builders.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings.rows_per_range, settings.broadcast_bytes)
    return _store(spark, warehouse_dir).publish(dim, "gold", "dim_products", "single")[0]


def _gold_stored(spark, source_dir, settings, store) -> dict[str, DataFrame]:
    s = _silver(spark, source_dir, settings)
    run = "single"
    dc = store.publish(
        gold_builders.dim_customers(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], settings.rows_per_range, settings.broadcast_bytes
        ),
        "gold", "dim_customers", run,
    )
    dp = store.publish(
        gold_builders.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings.rows_per_range, settings.broadcast_bytes),
        "gold", "dim_products", run,
    )
    fact = store.publish(
        gold_builders.fact_sales(s["crm_sales_details"], dp[0], dc[0], settings.broadcast_bytes), "gold", "fact_sales", run
    )
    return {"dim_customers": dc, "dim_products": dp, "fact_sales": fact}


@_job
def gold_fact_sales(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Store both dimensions, then build and store the fact keyed to them."""
    settings = _settings(at=at, as_of=as_of, **kw)
    return _gold_stored(spark, source_dir, settings, _store(spark, warehouse_dir))["fact_sales"][0]


@_job
def gold_build_all(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Store dimensions, then the fact; one row count per gold table."""
    settings = _settings(at=at, as_of=as_of, **kw)
    built = _gold_stored(spark, source_dir, settings, _store(spark, warehouse_dir))
    rows = [(t, built[t][1]) for t in ("dim_customers", "dim_products", "fact_sales")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# -- whole runs and reports ---------------------------------------------------


@_job
def refresh_warehouse(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Full refresh of bronze, silver and gold with both quality reports; 15 row counts."""
    wh = Warehouse(spark, source_dir, _store(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw))
    return wh.refresh()


@_job
def resume_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str, at, as_of, **kw) -> DataFrame:
    """Finish a refresh with these parameters that stopped part-way; 15 row counts.

    Tables the earlier attempt committed are kept; every other table is built from
    the stored tables of the layer before, so the result equals one uninterrupted
    refresh however often the job is restarted.
    """
    wh = Warehouse(spark, source_dir, LayerStore(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw))
    return wh.refresh(resume=True)


@_job
def quality_report_silver(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Silver from the extracts, then the ten silver checks: one pass/fail row per check, stored."""
    wh = Warehouse(spark, source_dir, _store(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw))
    wh.transform_silver(from_sources=True)
    return wh.check_silver()


@_job
def quality_report_gold(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Gold from the extracts, then the three gold checks: one pass/fail row per check, stored."""
    settings = _settings(at=at, as_of=as_of, **kw)
    wh = Warehouse(spark, source_dir, _store(spark, warehouse_dir), settings)
    wh.build_gold(_silver(spark, source_dir, settings))
    return wh.check_gold()


# -- checks and profiles (read only) -----------------------------------------


def _silver_check(fn, table: str, *extra):
    def job(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
        settings = _settings(at=at, as_of=as_of, **kw)
        s = _silver(spark, source_dir, settings)
        args = [settings.as_of if e == "as_of" else e for e in extra]
        return fn(s[table], *args)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return _job(job)


check_customer_id = _silver_check(checks.customer_id, "crm_cust_info")
check_customer_key_spaces = _silver_check(checks.customer_key_spaces, "crm_cust_info")
check_product_id = _silver_check(checks.product_id, "crm_prd_info")
check_product_name_spaces = _silver_check(checks.product_name_spaces, "crm_prd_info")
check_product_cost = _silver_check(checks.product_cost, "crm_prd_info")
check_product_dates = _silver_check(checks.product_dates, "crm_prd_info")
check_sales_dates = _silver_check(checks.sales_dates, "crm_sales_details")
check_sales_amounts = _silver_check(checks.sales_amounts, "crm_sales_details")
check_birthdates = _silver_check(checks.birthdates, "erp_cust_az12", "as_of")
check_category_spaces = _silver_check(checks.category_spaces, "erp_px_cat_g1v2")
profile_marital_status = _silver_check(checks.marital_status_values, "crm_cust_info")
profile_product_line = _silver_check(checks.product_line_values, "crm_prd_info")
profile_gender = _silver_check(checks.gender_values, "erp_cust_az12")
profile_country = _silver_check(checks.country_values, "erp_loc_a101")
profile_maintenance = _silver_check(checks.maintenance_values, "erp_px_cat_g1v2")


@_job
def sample_sales_violations(spark: SparkSession, source_dir: str, at=None, as_of=None, n: int = 20, **kw) -> DataFrame:
    """The first ``n`` violating amount triples in the sales check's order, ranked 1..n."""
    s = _silver(spark, source_dir, _settings(at=at, as_of=as_of, **kw))
    triples = checks.sales_amounts(s["crm_sales_details"])
    order = [F.col(c).asc_nulls_first() for c in ("sls_sales", "sls_quantity", "sls_price")]
    ranked = top_k(triples, order, n)
    return ranked.select(F.col("rank").cast("int"), "sls_sales", "sls_quantity", "sls_price")


@_job
def check_dim_customer_key(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Customer surrogate keys occurring more than once in the built dimension."""
    return checks.dim_customer_key(_gold(spark, source_dir, _settings(at=at, as_of=as_of, **kw))["dim_customers"])


@_job
def check_dim_product_key(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Product surrogate keys occurring more than once in the built dimension."""
    return checks.dim_product_key(_gold(spark, source_dir, _settings(at=at, as_of=as_of, **kw))["dim_products"])


@_job
def check_fact_connectivity(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Fact rows missing their customer or product in the built dimensions."""
    g = _gold(spark, source_dir, _settings(at=at, as_of=as_of, **kw))
    return checks.fact_connectivity(g["fact_sales"], g["dim_customers"], g["dim_products"])


# -- reports over the star schema ---------------------------------------------


def _gold_report(fn, *tables: str):
    def job(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
        g = _gold(spark, source_dir, _settings(at=at, as_of=as_of, **kw))
        return fn(*[g[t] for t in tables])

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return _job(job)


revenue_by_category = _gold_report(analytics.revenue_by_category, "fact_sales", "dim_products")
customer_cohort_retention = _gold_report(analytics.customer_cohort_retention, "fact_sales")
revenue_by_category_country = _gold_report(
    analytics.revenue_by_category_country, "fact_sales", "dim_products", "dim_customers"
)
monthly_revenue_by_product_line = _gold_report(analytics.monthly_revenue_by_product_line, "fact_sales", "dim_products")
top_products_by_revenue = _gold_report(analytics.top_products_by_revenue, "fact_sales", "dim_products")
top_customers_by_country = _gold_report(analytics.top_customers_by_country, "fact_sales", "dim_customers")
customer_order_summary = _gold_report(analytics.customer_order_summary, "fact_sales")
daily_revenue = _gold_report(analytics.daily_revenue, "fact_sales")
order_totals = _gold_report(analytics.order_totals, "fact_sales")
shipping_lead_time_by_line = _gold_report(analytics.shipping_lead_time_by_line, "fact_sales", "dim_products")
approx_distinct_customers_by_country = _gold_report(
    analytics.approx_distinct_customers_by_country, "fact_sales", "dim_customers"
)
approx_top_products = _gold_report(analytics.approx_top_products, "fact_sales")


@_job
def approx_order_value_quantiles(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per order year."""
    g = _gold(spark, source_dir, _settings(at=at, as_of=as_of, **kw))
    return analytics.approx_order_value_quantiles(analytics.order_totals(g["fact_sales"]))


@_job
def margin_by_category_month(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Revenue, cost and margin per order month and category id, costed as of the order date."""
    settings = _settings(at=at, as_of=as_of, **kw)
    s = _silver(spark, source_dir, settings)
    return audits.margin_by_category_month(s["crm_sales_details"], s["crm_prd_info"], settings.broadcast_bytes)


@_job
def product_history_dim(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Every product version with its validity range and category."""
    settings = _settings(at=at, as_of=as_of, **kw)
    s = _silver(spark, source_dir, settings)
    return gold_builders.product_history(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings.broadcast_bytes)


@_job
def customer_history_dim(spark: SparkSession, source_dir: str, fmt: str = "parquet", rows_per_range=None, **kw) -> DataFrame:
    """Every distinct CRM record of each customer with its validity range."""
    raw = read_sources(spark, source_dir, fmt)["crm_cust_info"]
    return gold_builders.customer_history(raw, rows_per_range or DEFAULT_ROWS_PER_RANGE)


@_job
def sales_at_product_version(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Each sales line with the product version valid on its order date."""
    settings = _settings(at=at, as_of=as_of, **kw)
    s = _silver(spark, source_dir, settings)
    return audits.sales_at_product_version(s["crm_sales_details"], s["crm_prd_info"], settings.broadcast_bytes)


# -- audits -------------------------------------------------------------------


@_job
def duplicate_sales_lines(spark: SparkSession, source_dir: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Raw sales lines delivered more than once, with their copies."""
    return audits.duplicate_sales_lines(read_sources(spark, source_dir, fmt)["crm_sales_details"])


@_job
def column_null_profile(spark: SparkSession, source_dir: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every column of the six extracts."""
    return audits.column_null_profile(read_sources(spark, source_dir, fmt))


@_job
def sales_amount_repair_audit(spark: SparkSession, source_dir: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Sales lines whose amount or price the silver repair changed."""
    return audits.sales_amount_repair_audit(read_sources(spark, source_dir, fmt)["crm_sales_details"])


@_job
def erp_duplicate_keys(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Natural keys repeated in the cleansed ERP lookups."""
    s = _silver(spark, source_dir, _settings(at=at, as_of=as_of, **kw))
    return audits.erp_duplicate_keys(s["erp_cust_az12"], s["erp_loc_a101"], s["erp_px_cat_g1v2"])


@_job
def erp_unmatched_customers(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Cleansed ERP customer ids that match no CRM customer number."""
    s = _silver(spark, source_dir, _settings(at=at, as_of=as_of, **kw))
    return audits.erp_unmatched_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


@_job
def fact_orphan_keys(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Sales natural keys resolving to no dimension row, with lines and revenue."""
    settings = _settings(at=at, as_of=as_of, **kw)
    s = _silver(spark, source_dir, settings)
    g = derive_gold(s, settings, materialize=checkpointed)
    return audits.fact_orphan_keys(s["crm_sales_details"], g["dim_products"], g["dim_customers"])


# -- deliveries -----------------------------------------------------------------


@_job
def parse_landing_sales(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Delivered sales files, as raw lines, parsed into typed sales rows."""
    prefix, schema = LANDING_LAYOUTS["crm_sales_details"]
    return landing_io.parse_lines(_landing(spark, source_dir), prefix, schema)


@_job
def parse_landing_customers(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Delivered customer files, as raw lines, parsed into typed customer rows."""
    prefix, schema = LANDING_LAYOUTS["crm_cust_info"]
    return landing_io.parse_lines(_landing(spark, source_dir), prefix, schema)


@_job
def quarantine_landing_lines(spark: SparkSession, source_dir: str, warehouse_dir=None, **kw) -> DataFrame:
    """Delivered lines that do not fit their layout, with the reason; stored beside tables of the lines that do."""
    store, landing = _store(spark, warehouse_dir), _landing(spark, source_dir)
    for table, (prefix, schema) in LANDING_LAYOUTS.items():
        store.publish(landing_io.good_lines(landing, prefix, schema), "bronze", f"delivered_{table}", "single")
    bad = landing_io.quarantine(landing, dict(LANDING_LAYOUTS.values()))
    return store.publish(bad, "bronze", "quarantined_lines", "single")[0]


@_job
def quarantine_summary(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Per delivered file and reason: quarantined lines and their share of the file's data lines."""
    return landing_io.quarantine_summary(_landing(spark, source_dir), dict(LANDING_LAYOUTS.values()))


@_job
def late_delivered_sales(spark: SparkSession, source_dir: str, late_after_days: int = 30, **kw) -> DataFrame:
    """Per first delivery of each sales file: lines, and how far their order dates lag the arrival."""
    prefix, schema = LANDING_LAYOUTS["crm_sales_details"]
    firsts = landing_io.first_deliveries(_landing(spark, source_dir).filter(F.col("file_name").startswith(prefix)))
    return landing_io.delivery_lateness(landing_io.parse_lines(firsts, prefix, schema), late_after_days)


def _loader(spark: SparkSession, source_dir: str, store: LayerStore, settings: RunSettings, table: str) -> incremental.DeliveryLoader:
    """A loader over ``store``, whose bronze and silver ``table`` are first built from the extract if they don't exist."""
    if ("silver", table) not in store.committed():
        raw = read_sources(spark, source_dir, settings.fmt)
        bronze = derive_bronze(raw, settings, source_dir)[table]
        store.publish(bronze, "bronze", table, "initial")
        store.publish(derive_silver(raw, settings)[table], "silver", table, "initial")
    return incremental.DeliveryLoader(store, settings)


@_job
def upsert_customers_from_landing(
    spark: SparkSession, source_dir: str, at=None, warehouse_dir=None, **kw
) -> DataFrame:
    """Stored silver customers with every first-delivered customer file merged in, each once."""
    store, settings = _store(spark, warehouse_dir), _settings(at=at, **kw)
    _loader(spark, source_dir, store, settings, "crm_cust_info").merge_customers(_landing(spark, source_dir))
    return store.table("silver", "crm_cust_info")


@_job
def append_sales_from_landing(spark: SparkSession, source_dir: str, at=None, warehouse_dir=None, **kw) -> DataFrame:
    """Stored silver sales with every first-delivered sales file appended, each once."""
    store, settings = _store(spark, warehouse_dir), _settings(at=at, **kw)
    _loader(spark, source_dir, store, settings, "crm_sales_details").append_sales(_landing(spark, source_dir))
    return store.table("silver", "crm_sales_details")


@_job
def customer_changes_from_landing(spark: SparkSession, source_dir: str, at=None, warehouse_dir=None, **kw) -> DataFrame:
    """What the last load of customer files changed in silver customers: one row per customer and attribute.

    Loads pending files first. The changes are stored with the load, so a job that stops before it has used them can ask again.
    """
    store, settings = _store(spark, warehouse_dir), _settings(at=at, **kw)
    loader = _loader(spark, source_dir, store, settings, "crm_cust_info")
    loader.merge_customers(_landing(spark, source_dir))
    before = store.table("silver", "crm_cust_info").limit(0)
    found = store.committed().get((CHANGES_LAYER, "crm_cust_info"))
    return store.read(found) if found else incremental.customer_changes(before, before)


def _load_deliveries(spark: SparkSession, source_dir: str, store: LayerStore, settings: RunSettings) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, source_dir, store, settings)
    if ("gold", "fact_sales") not in store.committed():
        warehouse.refresh()
    loader, landing = incremental.DeliveryLoader(store, settings), _landing(spark, source_dir)
    loader.merge_customers(landing)
    loader.append_sales(landing)
    return warehouse.follow_silver()


@_job
def load_deliveries_into_warehouse(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Bring delivered customer and sales files into the warehouse and its star schema; returns the stored fact.

    A warehouse that doesn't exist yet is first built from the extracts. Files already
    loaded are skipped, and tables are rebuilt only if silver has changed since.
    """
    return _load_deliveries(spark, source_dir, _store(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw))[0]


@_job
def gold_changes_from_landing(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """The fact rows that a load of delivered files adds or removes, for tools that keep a copy of the star schema.

    The changes of the fact and of both dimensions are stored with the tables they lead to.
    """
    return _load_deliveries(spark, source_dir, _store(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw))[1]


@_job
def withdraw_delivery(spark: SparkSession, source_dir: str, files=None, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Take faulty delivered files out of the loaded warehouse, as if they had never arrived; returns the corrected fact.

    ``files`` are their names, by default the sales file and the customer file that arrived last.
    Without a warehouse, one is built and loaded first. A corrected file may come under the same name.
    """
    store, settings = _store(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw)
    if ("gold", "fact_sales") not in store.committed():
        _load_deliveries(spark, source_dir, store, settings)
    incremental.DeliveryLoader(store, settings).withdraw(files if files is not None else incremental.latest_files(_landing(spark, source_dir)))
    return Warehouse(spark, source_dir, store, settings).follow_silver()[0]


# -- reports over several tables --------------------------------------------------


@_job
def fact_sales_at_version(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """The sales fact keyed to a stored product dimension with one key per version."""
    store, settings = _store(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw)
    s = _silver(spark, source_dir, settings)
    versions = assign_surrogate_key(s["crm_prd_info"], gold_builders.VERSION_ORDER, "product_version_key", settings.rows_per_range)
    versions, _, _ = store.publish(versions, "gold", "dim_product_versions", "single")
    customers, _, _ = store.publish(derive_gold(s, settings)["dim_customers"], "gold", "dim_customers", "single")
    fact = gold_builders.fact_sales_at_version(s["crm_sales_details"], versions, customers, settings.broadcast_bytes)
    return store.publish(fact, "gold", "fact_sales_at_version", "single")[0]


@_job
def reconcile_sales_layers(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Sales lines and revenue of bronze, silver and gold per order month, over the tables of one refresh."""
    store = _store(spark, warehouse_dir)
    Warehouse(spark, source_dir, store, _settings(at=at, as_of=as_of, **kw)).refresh()
    return analytics.reconcile_sales_layers(store.table("bronze", "crm_sales_details"), store.table("silver", "crm_sales_details"), store.table("gold", "fact_sales"))


@_job
def products_bought_together(spark: SparkSession, source_dir: str, at=None, **kw) -> DataFrame:
    """Every two products that share an order, with how often, and whether more often than chance."""
    return analytics.products_bought_together(_silver(spark, source_dir, _settings(at=at, **kw))["crm_sales_details"])


@_job
def customer_rfm_scores(spark: SparkSession, source_dir: str, at=None, **kw) -> DataFrame:
    """Buying customers scored from 1 to 5 on recency, frequency and revenue."""
    s = _silver(spark, source_dir, _settings(at=at, **kw))
    return analytics.customer_rfm_scores(s["crm_sales_details"], s["crm_cust_info"])


@_job
def customer_history_fact(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """The sales fact keyed to a stored history of customer records, to split revenue by what customers were like when they bought."""
    store, settings = _store(spark, warehouse_dir), _settings(at=at, as_of=as_of, **kw)
    raw = read_sources(spark, source_dir, settings.fmt)
    s = derive_silver(raw, settings)
    records, _, _ = store.publish(gold_builders.customer_records(raw["crm_cust_info"], settings.rows_per_range), "gold", "dim_customer_records", "single")
    products, _, _ = store.publish(derive_gold(s, settings)["dim_products"], "gold", "dim_products", "single")
    fact = gold_builders.customer_history_fact(s["crm_sales_details"], products, records, settings.broadcast_bytes)
    return store.publish(fact, "gold", "customer_history_fact", "single")[0]


@_job
def revenue_cube(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Revenue, lines, orders and customers by category, country and month, with every subtotal."""
    g = _gold(spark, source_dir, _settings(at=at, as_of=as_of, **kw))
    return insights.revenue_cube(g["fact_sales"], g["dim_products"], g["dim_customers"])


@_job
def approx_active_customers(spark: SparkSession, source_dir: str, at=None, as_of=None, warehouse_dir=None, **kw) -> DataFrame:
    """Approximate number of customers who bought in the last 30 and 365 days, per day, from summaries stored for any range of dates."""
    fact = _gold(spark, source_dir, _settings(at=at, as_of=as_of, **kw))["fact_sales"]
    summaries, _, _ = _store(spark, warehouse_dir).publish(insights.customer_summaries(fact), "gold", "customer_summaries", "single")
    return insights.active_customers_by_day(summaries)


@_job
def product_demand_forecast(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Each product's forecast for the coming month, beside what earlier months sold and would have been forecast."""
    settings = _settings(at=at, as_of=as_of, **kw)
    return insights.product_demand_forecast(_silver(spark, source_dir, settings)["crm_sales_details"], settings.as_of)


@_job
def customer_buying_streaks(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """Each customer's longest run of months with orders, to find the loyal ones."""
    return insights.customer_buying_streaks(_gold(spark, source_dir, _settings(at=at, as_of=as_of, **kw))["fact_sales"])


@_job
def erp_match_suggestions(spark: SparkSession, source_dir: str, at=None, as_of=None, **kw) -> DataFrame:
    """For ERP customer ids that match no customer, the customers whose number differs only in spelling."""
    s = _silver(spark, source_dir, _settings(at=at, as_of=as_of, **kw))
    return audits.erp_match_suggestions(audits.erp_unmatched_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]), s["crm_cust_info"])
