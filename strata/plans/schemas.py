"""Declared schemas of the six source extracts and of the landing file layouts.

Sources are bound by position: a header line, if any, is skipped and never matched
against these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.DateType()),
        T.StructField("prd_end_dt", T.DateType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]
)

DEMOGRAPHICS = T.StructType(
    [
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]
)

# Source table name -> declared schema, in load order.
SOURCES: dict[str, T.StructType] = {
    "crm_cust_info": CUSTOMERS,
    "crm_prd_info": PRODUCTS,
    "crm_sales_details": SALES,
    "erp_cust_az12": DEMOGRAPHICS,
    "erp_loc_a101": LOCATIONS,
    "erp_px_cat_g1v2": CATEGORIES,
}

# Raw lines of delivered CSV files, one row per physical line.
LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Folder prefix of each delivered file layout, and the schema its lines bind to.
LANDING_LAYOUTS: dict[str, tuple[str, T.StructType]] = {
    "crm_sales_details": ("landing/sales_details/", SALES),
    "crm_cust_info": ("landing/cust_info/", CUSTOMERS),
}
