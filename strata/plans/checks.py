"""Quality checks and value profiles over the silver and gold tables.

A check returns its violations as a DataFrame: empty means it passes. A profile
lists the values present, for a person to review.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import is_padded
from strata.operators.joins import missing_references
from strata.operators.quality import distinct_values, duplicate_keys
from strata.plans.gold import GOLD_CTES
from strata.plans.silver import SILVER_CTES

OLDEST_BIRTHDATE = _dt.date(1924, 1, 1)


# Rules on single rows: true for a row that breaks the rule.


def padded_key() -> Column:
    return is_padded("cst_key")


def padded_name() -> Column:
    return is_padded("prd_nm")


def bad_cost() -> Column:
    return F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)


def ends_before_start() -> Column:
    return F.col("prd_end_dt") < F.col("prd_start_dt")


def ordered_late() -> Column:
    return F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False)) | F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False))


def padded_category() -> Column:
    return F.coalesce(is_padded("cat"), F.lit(False)) | F.coalesce(is_padded("subcat"), F.lit(False)) | F.coalesce(is_padded("maintenance"), F.lit(False))


def customer_id(customers: DataFrame) -> DataFrame:
    """Silver customer ids that are NULL or repeated, with their row counts."""
    return duplicate_keys(customers, ["cst_id"], flag_nulls=True)


def customer_key_spaces(customers: DataFrame) -> DataFrame:
    """Customer numbers with leading or trailing spaces, one row per silver row."""
    return customers.filter(padded_key()).select("cst_key")


def product_id(products: DataFrame) -> DataFrame:
    """Product version ids that are NULL or repeated, with their row counts."""
    return duplicate_keys(products, ["prd_id"], flag_nulls=True)


def product_name_spaces(products: DataFrame) -> DataFrame:
    """Product names with leading or trailing spaces, one row per silver row."""
    return products.filter(padded_name()).select("prd_nm")


def product_cost(products: DataFrame) -> DataFrame:
    """Product costs that are NULL or negative; zero passes."""
    return products.filter(bad_cost()).select("prd_cost")


def product_dates(products: DataFrame) -> DataFrame:
    """Product versions whose end date is before their start date."""
    return products.filter(ends_before_start())


def sales_dates(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after they were shipped or due; NULL dates do not count."""
    return sales.filter(ordered_late())


def sales_amount_rule():
    """True for a line whose amount, quantity or price is missing, non-positive or inconsistent."""
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (
        a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
        | (a.cast("double") != q.cast("double") * p)
    )


def sales_amounts(sales: DataFrame) -> DataFrame:
    """Distinct violating (amount, quantity, price) triples, sorted with NULLs first.

    The product is compared exactly, so a derived price whose product with the
    quantity is not exactly the amount is reported.
    """
    bad = sales.filter(sales_amount_rule()).select("sls_sales", "sls_quantity", "sls_price")
    return distinct_values(bad, ["sls_sales", "sls_quantity", "sls_price"], order=["sls_sales", "sls_quantity", "sls_price"])


def birthdates(demographics: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the run date; NULL not reported."""
    b = F.col("bdate")
    return demographics.filter((b < F.lit(OLDEST_BIRTHDATE)) | (b > F.lit(as_of))).select("bdate").distinct()


def category_spaces(categories: DataFrame) -> DataFrame:
    """Category rows whose category, subcategory or maintenance text is padded."""
    return categories.filter(padded_category())


def dim_customer_key(dim: DataFrame) -> DataFrame:
    """Customer surrogate keys occurring more than once."""
    return duplicate_keys(dim, ["customer_key"])


def dim_product_key(dim: DataFrame) -> DataFrame:
    """Product surrogate keys occurring more than once."""
    return duplicate_keys(dim, ["product_key"])


def fact_connectivity(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key is NULL or absent from its dimension."""
    return missing_references(
        fact,
        [("customer_key", dim_customers, "customer_key"), ("product_key", dim_products, "product_key")],
    )


def marital_status_values(customers: DataFrame) -> DataFrame:
    """Distinct marital status values of silver customers."""
    return distinct_values(customers, ["cst_marital_status"])


def product_line_values(products: DataFrame) -> DataFrame:
    """Distinct product line values of silver products."""
    return distinct_values(products, ["prd_line"])


def gender_values(demographics: DataFrame) -> DataFrame:
    """Distinct gender values of silver ERP demographics."""
    return distinct_values(demographics, ["gen"])


def country_values(locations: DataFrame) -> DataFrame:
    """Distinct country values of silver locations, sorted with NULL first."""
    return distinct_values(locations, ["cntry"], order=["cntry"])


def maintenance_values(categories: DataFrame) -> DataFrame:
    """Distinct maintenance flags of silver categories, as stored."""
    return distinct_values(categories, ["maintenance"])


# Cross-check statements in DuckDB SQL over the raw source tables, used by the tests
# to cross-check the checks above (see ``silver.SILVER_CTES`` for placeholders).
def _over(body: str) -> str:
    return "WITH " + SILVER_CTES + "," + GOLD_CTES + body


CHECK_CUSTOMER_ID_SQL = _over(
    "SELECT cst_id, count(*) AS count FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"
)
CHECK_CUSTOMER_KEY_SPACES_SQL = _over("SELECT cst_key FROM silver_customers WHERE cst_key <> trim(cst_key, ' ')")
CHECK_PRODUCT_ID_SQL = _over(
    "SELECT prd_id, count(*) AS count FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"
)
CHECK_PRODUCT_NAME_SPACES_SQL = _over("SELECT prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm, ' ')")
CHECK_PRODUCT_COST_SQL = _over("SELECT prd_cost FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0")
CHECK_PRODUCT_DATES_SQL = _over("SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt")
CHECK_SALES_DATES_SQL = _over(
    "SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)
CHECK_SALES_AMOUNTS_SQL = _over(
    """SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS DOUBLE) <> CAST(sls_quantity AS DOUBLE) * sls_price
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"""
)
CHECK_BIRTHDATES_SQL = _over(
    "SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > __AS_OF__"
)
CHECK_CATEGORY_SPACES_SQL = _over(
    """SELECT * FROM silver_categories
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')"""
)
CHECK_DIM_CUSTOMER_KEY_SQL = _over(
    "SELECT customer_key, count(*) AS count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1"
)
CHECK_DIM_PRODUCT_KEY_SQL = _over(
    "SELECT product_key, count(*) AS count FROM dim_products GROUP BY product_key HAVING count(*) > 1"
)
CHECK_FACT_CONNECTIVITY_SQL = _over(
    """SELECT f.* FROM fact_sales f
WHERE f.customer_key IS NULL OR f.product_key IS NULL
   OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
   OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)"""
)
PROFILE_MARITAL_STATUS_SQL = _over("SELECT DISTINCT cst_marital_status FROM silver_customers")
PROFILE_PRODUCT_LINE_SQL = _over("SELECT DISTINCT prd_line FROM silver_products")
PROFILE_GENDER_SQL = _over("SELECT DISTINCT gen FROM silver_demographics")
PROFILE_COUNTRY_SQL = _over("SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry NULLS FIRST")
PROFILE_MAINTENANCE_SQL = _over("SELECT DISTINCT maintenance FROM silver_categories")
SAMPLE_SALES_VIOLATIONS_SQL = _over(
    """SELECT CAST(row_number() OVER (ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST,
    sls_price NULLS FIRST) AS INTEGER) AS rank, sls_sales, sls_quantity, sls_price
FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
      WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
         OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
         OR CAST(sls_sales AS DOUBLE) <> CAST(sls_quantity AS DOUBLE) * sls_price) v
QUALIFY rank <= 20"""
)
