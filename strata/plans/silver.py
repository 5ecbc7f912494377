"""Silver layer: cleansed copies of the six sources.

Each builder takes the bronze (or raw) table and returns the cleansed table;
bronze lineage columns are replaced by ``dwh_create_date`` = the run's load time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.dedup import keep_latest
from strata.operators.ordering import asc, desc
from strata.operators.ranges import DEFAULT_ROWS_PER_RANGE, close_validity
from strata.operators.rows import require_keys, restamp_audit

# Code vocabularies. Keys are matched after trimming; the first three also after
# upper-casing, the country list exactly as written.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "n/a"
CUSTOMER_PREFIX = "NAS"


def customers(bronze: DataFrame, at: _dt.datetime) -> DataFrame:
    """One cleansed record per customer id: the latest by creation date.

    Rows without ``cst_id`` are dropped. Per id the row with the latest
    ``cst_create_date`` wins, NULL dates last; ties go to the smallest raw
    ``(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr)``,
    NULL smallest. Names are trimmed and codes decoded; ``cst_key`` is kept as is.
    """
    raw = require_keys(
        bronze.select(
            "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"
        ),
        ["cst_id"],
    )
    latest = keep_latest(
        raw,
        keys=["cst_id"],
        order=[
            desc("cst_create_date", nulls_last=True),
            asc("cst_key"),
            asc("cst_firstname"),
            asc("cst_lastname"),
            asc("cst_marital_status"),
            asc("cst_gndr"),
        ],
    )
    cleansed = latest.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_codes("cst_marital_status", MARITAL_STATUS, UNKNOWN).alias("cst_marital_status"),
        C.decode_codes("cst_gndr", CRM_GENDER, UNKNOWN).alias("cst_gndr"),
        "cst_create_date",
    )
    return restamp_audit(cleansed, at)


def products(bronze: DataFrame, at: _dt.datetime, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Every product version, with the key split and the validity range rebuilt.

    ``cat_id`` is the key's first five characters with '-' made '_'; ``prd_key``
    becomes the key from character 7. Cost NULL becomes 0; the line code is
    decoded. The source's end date is discarded: within each new ``prd_key``,
    ordered by start date then ``prd_id`` (NULLs first), a version ends the day
    before the next one starts, and the last version stays open.
    """
    shaped = bronze.select(
        "prd_id",
        C.key_suffix("prd_key", 7, 100).alias("prd_key"),
        "prd_nm",
        C.fill_default("prd_cost", 0).alias("prd_cost"),
        C.decode_codes("prd_line", PRODUCT_LINE, UNKNOWN).alias("prd_line"),
        "prd_start_dt",
        F.lit(None).cast("date").alias("prd_end_dt"),
        C.category_id("prd_key", 5).alias("cat_id"),
    )
    rebuilt = close_validity(
        shaped, keys=["prd_key"], start="prd_start_dt", tiebreak=["prd_id"], end="prd_end_dt",
        rows_per_range=rows_per_range,
    )
    return restamp_audit(rebuilt.select(*shaped.columns), at)


def sales(bronze: DataFrame, at: _dt.datetime) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts; lines without order number dropped.

    Repeated lines are kept. The amount is repaired first, then a missing or
    non-positive price is derived from the repaired amount.
    """
    src = require_keys(bronze, ["sls_ord_num"])
    amount = C.repair_amount("sls_sales", "sls_quantity", "sls_price")
    repaired = src.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        amount.alias("sls_sales"),
        "sls_quantity",
        F.col("sls_price").alias("__raw_price"),
    )
    priced = repaired.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_ship_dt",
        "sls_due_dt",
        "sls_sales",
        "sls_quantity",
        C.derive_unit_price("sls_sales", "sls_quantity", "__raw_price").alias("sls_price"),
    )
    return restamp_audit(priced, at)


def demographics(bronze: DataFrame, at: _dt.datetime, as_of: _dt.date) -> DataFrame:
    """ERP demographics: 'NAS' id prefix removed, future birth dates nulled, gender decoded."""
    cleansed = bronze.select(
        C.strip_prefix("cid", CUSTOMER_PREFIX, 99).alias("cid"),
        C.null_future_dates("bdate", as_of).alias("bdate"),
        C.decode_codes("gen", ERP_GENDER, UNKNOWN).alias("gen"),
    )
    return restamp_audit(cleansed, at)


def locations(bronze: DataFrame, at: _dt.datetime) -> DataFrame:
    """ERP locations: dashes removed from ids, country spellings normalised."""
    cleansed = bronze.select(
        C.strip_separators("cid", "-").alias("cid"),
        C.normalize_aliases("cntry", COUNTRY, UNKNOWN).alias("cntry"),
    )
    return restamp_audit(cleansed, at)


def categories(bronze: DataFrame, at: _dt.datetime) -> DataFrame:
    """Category lookup passed through unchanged, with a fresh audit timestamp."""
    return restamp_audit(bronze.select("id", "cat", "subcat", "maintenance"), at)


# Cross-check statements in DuckDB SQL over the raw source tables, used by the tests
# to cross-check the builders above. ``__AT__`` and ``__AS_OF__`` stand for the
# load-time and run-date literals.
SILVER_CTES = """
silver_customers AS (
  SELECT cst_id, cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
      AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
    cst_create_date,
    __AT__ AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
  WHERE rn = 1
),
silver_products AS (
  SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
    lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) - 1
      AS prd_end_dt,
    cat_id,
    __AT__ AS dwh_create_date
  FROM (
    SELECT prd_id, substr(prd_key, 7, 100) AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
      CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring'
        WHEN 'S' THEN 'Other Sales' ELSE 'n/a' END AS prd_line,
      prd_start_dt, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id
    FROM crm_prd_info) shaped
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, od AS sls_order_dt, sd AS sls_ship_dt, dd AS sls_due_dt,
    amt AS sls_sales, sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
      THEN CAST(amt AS DOUBLE) / NULLIF(CAST(sls_quantity AS DOUBLE), 0)
      ELSE CAST(sls_price AS DOUBLE) END AS sls_price,
    __AT__ AS dwh_create_date
  FROM (
    SELECT *,
      CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
        ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS od,
      CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
        ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sd,
      CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
        ELSE CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS dd,
      CASE WHEN sls_sales IS NULL OR sls_sales <= 0
             OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
        THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
        ELSE CAST(sls_sales AS BIGINT) END AS amt
    FROM crm_sales_details WHERE sls_ord_num IS NOT NULL) parsed
),
silver_demographics AS (
  SELECT CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4, 99) ELSE cid END AS cid,
    CASE WHEN bdate > __AS_OF__ THEN NULL ELSE bdate END AS bdate,
    CASE upper(trim(gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' WHEN 'F' THEN 'Female'
      WHEN 'FEMALE' THEN 'Female' ELSE 'n/a' END AS gen,
    __AT__ AS dwh_create_date
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
      WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
      WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
      ELSE trim(cntry, ' ') END AS cntry,
    __AT__ AS dwh_create_date
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT id, cat, subcat, maintenance, __AT__ AS dwh_create_date FROM erp_px_cat_g1v2
)
"""

SILVER_CUSTOMERS_SQL = "WITH " + SILVER_CTES + "SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = "WITH " + SILVER_CTES + "SELECT * FROM silver_products"
SILVER_SALES_SQL = "WITH " + SILVER_CTES + "SELECT * FROM silver_sales"
SILVER_DEMOGRAPHICS_SQL = "WITH " + SILVER_CTES + "SELECT * FROM silver_demographics"
SILVER_LOCATIONS_SQL = "WITH " + SILVER_CTES + "SELECT * FROM silver_locations"
SILVER_CATEGORIES_SQL = "WITH " + SILVER_CTES + "SELECT * FROM silver_categories"
