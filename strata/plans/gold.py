"""Gold layer: the customer and product dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import decode_codes, prefer_source, trim_spaces
from strata.operators.joins import broadcast_if_small, lookup_join
from strata.operators.ordering import desc
from strata.operators.ranges import DEFAULT_ROWS_PER_RANGE, assign_surrogate_key, close_validity
from strata.operators.rows import conform_columns, current_versions, require_keys
from strata.plans.silver import CRM_GENDER, MARITAL_STATUS, SILVER_CTES

UNKNOWN = "n/a"
FACT_MEASURES = {
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """CRM customers merged with ERP demographics and country, with a dense key.

    Every silver customer is kept and left-joined to both ERP tables on exact
    ``cst_key = cid``; k matching ERP rows give k dimension rows. Gender comes from
    CRM unless unknown, then from ERP. ``customer_key`` numbers the rows 1..N by
    customer id, country, gender and birth date, NULLs first.
    """
    demo = demographics.select(F.col("cid").alias("d_cid"), F.col("bdate").alias("d_bdate"), F.col("gen").alias("d_gen"))
    loc = locations.select(F.col("cid").alias("l_cid"), F.col("cntry").alias("l_cntry"))
    merged = lookup_join(customers, demo, {"cst_key": "d_cid"}, limit=broadcast_bytes)
    merged = lookup_join(merged, loc, {"cst_key": "l_cid"}, limit=broadcast_bytes)
    shaped = conform_columns(
        merged,
        {
            "customer_id": "cst_id",
            "customer_number": "cst_key",
            "first_name": "cst_firstname",
            "last_name": "cst_lastname",
            "country": "l_cntry",
            "marital_status": "cst_marital_status",
            "gender": prefer_source("cst_gndr", "d_gen", unknown=UNKNOWN),
            "birthdate": "d_bdate",
            "create_date": "cst_create_date",
        },
    )
    return assign_surrogate_key(
        shaped, ["customer_id", "country", "gender", "birthdate"], "customer_key", rows_per_range
    )


def dim_products(
    products: DataFrame,
    categories: DataFrame,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Current product versions with their category, with a dense key.

    Keeps versions whose rebuilt end date is NULL and left-joins the category on
    ``cat_id = id``. ``product_key`` numbers the rows 1..N by start date, product
    number, product id and subcategory, NULLs first.
    """
    current = current_versions(products, "prd_end_dt")
    cats = categories.select(
        F.col("id").alias("k_id"), F.col("cat").alias("k_cat"), F.col("subcat").alias("k_subcat"),
        F.col("maintenance").alias("k_maintenance"),
    )
    merged = lookup_join(current, cats, {"cat_id": "k_id"}, limit=broadcast_bytes)
    shaped = conform_columns(
        merged,
        {
            "product_id": "prd_id",
            "product_number": "prd_key",
            "product_name": "prd_nm",
            "category_id": "cat_id",
            "category": "k_cat",
            "subcategory": "k_subcat",
            "maintenance": "k_maintenance",
            "cost": "prd_cost",
            "product_line": "prd_line",
            "start_date": "prd_start_dt",
        },
    )
    return assign_surrogate_key(
        shaped, ["start_date", "product_number", "product_id", "subcategory"], "product_key", rows_per_range
    )


def fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Every cleansed sales line with both surrogate keys and its three measures.

    Natural keys resolve to the stored dimensions: ``sls_prd_key = product_number``
    (the current version, whatever the order date) and ``sls_cust_id =
    customer_id``. Unmatched lines stay with a NULL key; k matching rows give k
    lines. Each dimension is broadcast only when its measured size allows, so the
    fact, which is skewed towards a few products, is not shuffled.
    """
    prod = dim_products.select(F.col("product_number").alias("p_number"), "product_key")
    cust = dim_customers.select(F.col("customer_id").alias("c_id"), "customer_key")
    keyed = lookup_join(sales, prod, {"sls_prd_key": "p_number"}, limit=broadcast_bytes, bound_by=dim_products)
    keyed = lookup_join(keyed, cust, {"sls_cust_id": "c_id"}, limit=broadcast_bytes, bound_by=dim_customers)
    return conform_columns(
        keyed,
        {
            "order_number": "sls_ord_num",
            "product_key": "product_key",
            "customer_key": "customer_key",
        }
        | FACT_MEASURES,
    )


def with_valid_version(sales: DataFrame, versions: DataFrame, broadcast_bytes: int | None = None, key: str = "sls_prd_key") -> DataFrame:
    """Every sales line with the other columns of the version of ``key`` valid on its order date, NULL if none is.

    ``versions`` has ``v_key``, ``v_start`` and ``v_end``. An equi-join on the key
    with the closed validity range as a join condition. Versions are few per product, so they
    are broadcast when their measured size allows; otherwise a shuffle join with adaptive
    skew splitting handles a product that holds a large share of the lines.
    """
    order_dt = F.col("sls_order_dt")
    valid = (F.col(key) == F.col("v_key")) & (F.col("v_start") <= order_dt) & (F.col("v_end").isNull() | (order_dt <= F.col("v_end")))
    return sales.join(broadcast_if_small(versions, broadcast_bytes), valid, "left").drop("v_key", "v_start", "v_end")


VERSION_ORDER = ["prd_start_dt", "prd_key", "prd_id", "prd_end_dt"]


def fact_sales_at_version(sales: DataFrame, dim_versions: DataFrame, dim_customers: DataFrame, broadcast_bytes: int | None = None) -> DataFrame:
    """Every cleansed sales line keyed to the product version valid on its order date.

    ``dim_versions`` has a row and a ``product_version_key`` for every silver product version. Validity
    ranges don't overlap, so a line has one version at most; without one its key is NULL. The
    customer key and the measures are those of ``fact_sales``.
    """
    versions = dim_versions.selectExpr("prd_key AS v_key", "prd_start_dt AS v_start", "prd_end_dt AS v_end", "product_version_key")
    keyed = with_valid_version(sales, versions, broadcast_bytes)
    cust = dim_customers.select(F.col("customer_id").alias("c_id"), "customer_key")
    keyed = lookup_join(keyed, cust, {"sls_cust_id": "c_id"}, limit=broadcast_bytes, bound_by=dim_customers)
    names = {"order_number": "sls_ord_num", "product_version_key": "product_version_key", "customer_key": "customer_key"}
    return conform_columns(keyed, names | FACT_MEASURES)


def customer_history(raw_customers: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Every distinct CRM record of each customer with the range in which it was valid.

    Records without a customer id are dropped and exact repeats kept once. Per
    customer, records are ordered by creation date (NULL first) and then by their
    raw values; a record is valid from its creation date to the day before the
    next record's; the last record is the current one. Names are trimmed and codes
    decoded as in silver. The ranges are rebuilt by the same range-split operator
    as product versions, so a customer with very many records is not one task.
    """
    raw_cols = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    records = require_keys(
        raw_customers.select("cst_id", *raw_cols, "cst_create_date"), ["cst_id"]
    ).distinct().withColumn("valid_to", F.lit(None).cast("date"))
    ranged = close_validity(
        records, keys=["cst_id"], start="cst_create_date", tiebreak=raw_cols, end="valid_to",
        rows_per_range=rows_per_range, last="is_last",
    )
    return ranged.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        trim_spaces("cst_firstname").alias("first_name"),
        trim_spaces("cst_lastname").alias("last_name"),
        decode_codes("cst_marital_status", MARITAL_STATUS, UNKNOWN).alias("marital_status"),
        decode_codes("cst_gndr", CRM_GENDER, UNKNOWN).alias("gender"),
        F.col("cst_create_date").alias("valid_from"),
        "valid_to",
        F.col("is_last").alias("is_current"),
    )


def customer_records(raw_customers: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Every distinct CRM record of each customer with a dense key and the range in which it was valid.

    Records follow one another by creation date. Of those created on one day, the one that silver
    customers keeps comes last. The last record of a customer stays open.
    """
    raw_cols = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    records = require_keys(raw_customers.select("cst_id", *raw_cols, "cst_create_date"), ["cst_id"]).distinct()
    tiebreak = [desc(c) for c in raw_cols]
    ranged = close_validity(records, ["cst_id"], "cst_create_date", tiebreak, "valid_to", rows_per_range)
    keyed = assign_surrogate_key(ranged, ["cst_id", "cst_create_date", *tiebreak], "customer_record_key", rows_per_range)
    return keyed.select(
        "customer_record_key", F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        trim_spaces("cst_firstname").alias("first_name"), trim_spaces("cst_lastname").alias("last_name"),
        decode_codes("cst_marital_status", MARITAL_STATUS, UNKNOWN).alias("marital_status"), decode_codes("cst_gndr", CRM_GENDER, UNKNOWN).alias("gender"),
        F.col("cst_create_date").alias("valid_from"), "valid_to",
    )


def customer_history_fact(sales: DataFrame, dim_products: DataFrame, records: DataFrame, broadcast_bytes: int | None = None) -> DataFrame:
    """Every cleansed sales line keyed to the customer record valid on its order date, NULL if there is none.

    A line has one record at most. The product key and the measures are those of ``fact_sales``.
    """
    # Products come first: their short keys, not their numbers, then move with the lines to the customers.
    prod = dim_products.select(F.col("product_number").alias("p_number"), "product_key")
    keyed = lookup_join(sales, prod, {"sls_prd_key": "p_number"}, limit=broadcast_bytes, bound_by=dim_products)
    versions = records.selectExpr("customer_id AS v_key", "valid_from AS v_start", "valid_to AS v_end", "customer_record_key")
    keyed = with_valid_version(keyed, versions, broadcast_bytes, key="sls_cust_id")
    names = {"order_number": "sls_ord_num", "product_key": "product_key", "customer_record_key": "customer_record_key"}
    return conform_columns(keyed, names | FACT_MEASURES)


def product_history(products: DataFrame, categories: DataFrame, broadcast_bytes: int | None = None) -> DataFrame:
    """Every product version with its validity range and category, current or not."""
    cats = categories.select(
        F.col("id").alias("k_id"), F.col("cat").alias("k_cat"), F.col("subcat").alias("k_subcat")
    )
    merged = lookup_join(products, cats, {"cat_id": "k_id"}, limit=broadcast_bytes)
    return merged.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("k_cat").alias("category"),
        F.col("k_subcat").alias("subcategory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )


# Cross-check statements in DuckDB SQL over the raw source tables, used by the tests
# to cross-check the builders above (see ``silver.SILVER_CTES`` for placeholders).
GOLD_CTES = """
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, country ASC NULLS FIRST,
      gender ASC NULLS FIRST, birthdate ASC NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
      c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
      coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
      c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON c.cst_key = d.cid
    LEFT JOIN silver_locations l ON c.cst_key = l.cid) merged
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
      product_id ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS BIGINT) AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
      p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
      p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_products p LEFT JOIN silver_categories k ON p.cat_id = k.id
    WHERE p.prd_end_dt IS NULL) merged
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""

_WITH = "WITH " + SILVER_CTES + "," + GOLD_CTES

GOLD_DIM_CUSTOMERS_SQL = _WITH + "SELECT * FROM dim_customers"
GOLD_DIM_PRODUCTS_SQL = _WITH + "SELECT * FROM dim_products"
GOLD_FACT_SALES_SQL = _WITH + "SELECT * FROM fact_sales"
PRODUCT_HISTORY_DIM_SQL = _WITH + """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
  k.cat AS category, k.subcat AS subcategory, p.prd_cost AS cost, p.prd_line AS product_line,
  p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to, p.prd_end_dt IS NULL AS is_current
FROM silver_products p LEFT JOIN silver_categories k ON p.cat_id = k.id
"""
CUSTOMER_HISTORY_DIM_SQL = """
WITH records AS (
  SELECT DISTINCT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
  FROM crm_cust_info WHERE cst_id IS NOT NULL
)
SELECT cst_id AS customer_id, cst_key AS customer_number,
  trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
    AS marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS gender,
  cst_create_date AS valid_from,
  lead(cst_create_date) OVER w - 1 AS valid_to,
  lead(1) OVER w IS NULL AS is_current
FROM records
WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST, cst_key ASC NULLS FIRST,
  cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST,
  cst_gndr ASC NULLS FIRST)
"""
FACT_SALES_AT_VERSION_SQL = (
    "WITH " + SILVER_CTES + "," + GOLD_CTES + """, versions AS (
  SELECT *, row_number() OVER (ORDER BY prd_start_dt NULLS FIRST, prd_key NULLS FIRST, prd_id NULLS FIRST,
    prd_end_dt NULLS FIRST)::BIGINT AS product_version_key FROM silver_products
)
SELECT s.sls_ord_num AS order_number, v.product_version_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
  s.sls_price AS price
FROM silver_sales s
LEFT JOIN versions v ON v.prd_key = s.sls_prd_key AND v.prd_start_dt <= s.sls_order_dt
  AND (v.prd_end_dt IS NULL OR s.sls_order_dt <= v.prd_end_dt)
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id"""
)
CUSTOMER_HISTORY_FACT_SQL = (
    "WITH " + SILVER_CTES + "," + GOLD_CTES + """, records AS (
  SELECT *, row_number() OVER (ORDER BY cst_id, cst_create_date NULLS FIRST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
      cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST)::BIGINT AS customer_record_key
  FROM (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL) once
), history AS (
  SELECT *, lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY customer_record_key) - 1 AS valid_to FROM records
)
SELECT s.sls_ord_num AS order_number, p.product_key, h.customer_record_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
  s.sls_price AS price
FROM silver_sales s
LEFT JOIN history h ON h.cst_id = s.sls_cust_id AND h.cst_create_date <= s.sls_order_dt
  AND (h.valid_to IS NULL OR s.sls_order_dt <= h.valid_to)
LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key"""
)
