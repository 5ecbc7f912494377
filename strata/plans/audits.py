"""Audits of source dirt and of what the warehouse does with it."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import cleanse as C
from strata.operators.dedup import repeated_rows
from strata.operators.joins import broadcast_if_small, unmatched_keys
from strata.plans.gold import GOLD_CTES, with_valid_version
from strata.plans.silver import CUSTOMER_PREFIX, SILVER_CTES


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Raw sales lines present more than once, identical in every column, with their copies."""
    return repeated_rows(sales, "copies")


def erp_duplicate_keys(demographics: DataFrame, locations: DataFrame, categories: DataFrame) -> DataFrame:
    """Natural keys repeated in the cleansed ERP lookups.

    ``count`` is the key's number of rows and ``variants`` the number of distinct
    combinations of the other cleansed columns (audit time excluded), so exact
    repeats give 1. Both counts come from one grouping per table.
    """
    parts = []
    for source, df, key in (
        ("erp_cust_az12", demographics, "cid"),
        ("erp_loc_a101", locations, "cid"),
        ("erp_px_cat_g1v2", categories, "id"),
    ):
        others = [c for c in df.columns if c not in (key, "dwh_create_date")]
        # One row per (key, variant) first, then per key; NULL equals NULL in grouping.
        per_variant = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("__n"))
        per_key = per_variant.groupBy(key).agg(
            F.sum("__n").alias("count"), F.count(F.lit(1)).alias("variants")
        )
        parts.append(
            per_key.filter(F.col("count") > 1).select(
                F.lit(source).alias("source"), F.col(key).alias("key_value"), "count", "variants"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def erp_unmatched_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed ERP customer ids equal to no silver ``cst_key``, with their row counts."""
    parts = []
    for source, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        missing = unmatched_keys(df.select("cid"), "cid", customers, "cst_key")
        parts.append(
            missing.groupBy("cid").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(source).alias("source"), "cid", "rows"
            )
        )
    return parts[0].unionByName(parts[1])


def compare_form(key: str) -> Column:
    """A customer number without what only differs by spelling: case, separators and leading prefixes. NULL if nothing is left."""
    plain = F.regexp_replace(F.translate(key, ascii_lowercase, ascii_uppercase), "[^A-Z0-9]", "")
    return F.nullif(F.regexp_replace(plain, f"^(?:{CUSTOMER_PREFIX})+", ""), F.lit(""))


def erp_match_suggestions(unmatched: DataFrame, customers: DataFrame) -> DataFrame:
    """For unmatched ERP ids, the silver customers whose number has the same ``compare_form``.

    Customer numbers are consecutive, so ids that differ in a letter or digit never match.
    Few ids are unmatched, so they are broadcast to the customers if their measured size allows.
    """
    wrong = broadcast_if_small(unmatched.withColumn("form", compare_form("cid")).where("form IS NOT NULL"))
    right = customers.select("cst_id", "cst_key", compare_form("cst_key").alias("__form"))
    return right.join(wrong, F.col("form") == F.col("__form")).select("source", "cid", "rows", "cst_id", "cst_key")


def fact_orphan_keys(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales natural keys that resolve to no dimension row, with their lines and revenue.

    Sales are pre-aggregated per natural key before the anti join, so the join
    sees one row per key instead of one per line.
    """
    parts = []
    for dimension, key, dim, dim_key in (
        ("product", "sls_prd_key", dim_products, "product_number"),
        ("customer", "sls_cust_id", dim_customers, "customer_id"),
    ):
        per_key = sales.groupBy(key).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("revenue")
        )
        missing = unmatched_keys(per_key, key, dim, dim_key)
        parts.append(
            missing.select(
                F.lit(dimension).alias("dimension"),
                F.col(key).cast("string").alias("natural_key"),
                "lines",
                "revenue",
            )
        )
    return parts[0].unionByName(parts[1])


def sales_amount_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """Sales lines whose amount or unit price the silver repair changed, raw beside repaired."""
    src = raw_sales.filter(F.col("sls_ord_num").isNotNull())
    amount = C.repair_amount("sls_sales", "sls_quantity", "sls_price")
    repaired = src.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_quantity").alias("raw_quantity"),
        F.col("sls_price").alias("raw_price"),
        amount.alias("sls_sales"),
    ).withColumn("sls_price", C.derive_unit_price("sls_sales", "raw_quantity", "raw_price"))
    changed = repaired.withColumns(
        {
            "amount_changed": ~F.col("sls_sales").eqNullSafe(F.col("raw_sales").cast("bigint")),
            "price_changed": ~F.col("sls_price").eqNullSafe(F.col("raw_price").cast("double")),
        }
    )
    return changed.filter(F.col("amount_changed") | F.col("price_changed"))


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, blank strings and distinct non-NULL values.

    Each table is unpivoted to ``(column, value)`` and grouped twice: first per
    distinct value (combined map-side, so only distinct values are shuffled), then
    per column over those few rows. One job covers every table.
    """
    parts = []
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    for name, df in tables.items():
        strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        cells = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"`{c}`").cast("string").alias("value"),
                            F.lit(c in strings).alias("is_string"),
                        )
                        for c in df.columns
                    ]
                )
            ).alias("cell")
        ).select(F.lit(name).alias("table_name"), "cell.*")
        parts.append(cells)
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    per_value = cells.groupBy("table_name", "column_name", "is_string", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_string") & F.col("value").isNotNull() & (F.trim(F.col("value")) == "")
    found = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    # An empty table has columns too.
    return names.join(found, ["table_name", "column_name"], "left").fillna(0)


_RANGE = ("prd_key AS v_key", "prd_start_dt AS v_start", "prd_end_dt AS v_end")


def sales_at_product_version(sales: DataFrame, products: DataFrame, broadcast_bytes: int | None = None) -> DataFrame:
    """Each sales line joined to the product version valid on its order date."""
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales")
    return with_valid_version(lines, products.selectExpr(*_RANGE, "prd_id", "prd_nm", "prd_cost", "cat_id"), broadcast_bytes)


def margin_by_category_month(sales: DataFrame, products: DataFrame, broadcast_bytes: int | None = None) -> DataFrame:
    """Revenue, cost and margin per order month and category id, costed as of the order date.

    Each line takes the cost of the product version valid on its order date; the
    rebuilt validity ranges do not overlap, so one version matches unless a version
    row is repeated. cost = quantity x that version's cost. Lines with no valid
    version keep their revenue, with NULL cost and category id. Sums combine
    map-side per month and category id.
    """
    versions = products.selectExpr(*_RANGE, "prd_cost AS v_cost", "cat_id AS v_cat")
    lines = with_valid_version(sales.select("sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"), versions, broadcast_bytes)
    cost = F.col("sls_quantity").cast("bigint") * F.col("v_cost").cast("bigint")
    out = lines.groupBy(F.trunc("sls_order_dt", "month").alias("month"), F.col("v_cat").alias("category_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").alias("revenue"),
        F.sum(cost).alias("cost"),
    )
    return out.withColumn("margin", F.col("revenue") - F.col("cost"))


# Cross-check statements in DuckDB SQL over the raw source tables, used by the tests
# to cross-check the audits above (see ``silver.SILVER_CTES`` for placeholders).
def _over(body: str) -> str:
    return "WITH " + SILVER_CTES + "," + GOLD_CTES + body


DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
  sls_price, count(*)::BIGINT AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""
ERP_DUPLICATE_KEYS_SQL = _over(
    """SELECT 'erp_cust_az12' AS source, cid AS key_value, count(*)::BIGINT AS count,
  count(DISTINCT (bdate, gen))::BIGINT AS variants
FROM silver_demographics GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'erp_loc_a101', cid, count(*)::BIGINT, count(DISTINCT (cntry,))::BIGINT
FROM silver_locations GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'erp_px_cat_g1v2', id, count(*)::BIGINT, count(DISTINCT (cat, subcat, maintenance))::BIGINT
FROM silver_categories GROUP BY id HAVING count(*) > 1"""
)
ERP_UNMATCHED_CUSTOMERS_SQL = _over(
    """SELECT 'erp_cust_az12' AS source, cid, count(*)::BIGINT AS rows FROM silver_demographics
WHERE cid NOT IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL) GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101', cid, count(*)::BIGINT FROM silver_locations
WHERE cid NOT IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL) GROUP BY cid"""
)
_FORM = "regexp_replace(regexp_replace(translate({0}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g'), '^(NAS)+', '')"
ERP_MATCH_SUGGESTIONS_SQL = _over(
    f"""SELECT u.*, c.cst_id, c.cst_key FROM (
  SELECT 'erp_cust_az12' AS source, cid, count(*)::BIGINT AS rows FROM silver_demographics GROUP BY cid
  UNION ALL SELECT 'erp_loc_a101', cid, count(*)::BIGINT FROM silver_locations GROUP BY cid) u
JOIN silver_customers c ON {_FORM.format('u.cid')} = {_FORM.format('c.cst_key')} AND {_FORM.format('u.cid')} <> ''
WHERE u.cid NOT IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)"""
)
FACT_ORPHAN_KEYS_SQL = _over(
    """SELECT 'product' AS dimension, sls_prd_key AS natural_key, count(*)::BIGINT AS lines,
  sum(sls_sales)::BIGINT AS revenue
FROM silver_sales s WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = s.sls_prd_key)
GROUP BY sls_prd_key
UNION ALL
SELECT 'customer', CAST(sls_cust_id AS VARCHAR), count(*)::BIGINT, sum(sls_sales)::BIGINT
FROM silver_sales s WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
GROUP BY sls_cust_id"""
)
SALES_AMOUNT_REPAIR_AUDIT_SQL = """
WITH repaired AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales AS raw_sales, sls_quantity AS raw_quantity,
    sls_price AS raw_price,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0
           OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
      THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
      ELSE CAST(sls_sales AS BIGINT) END AS sls_sales
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL
), priced AS (
  SELECT *, CASE WHEN raw_price IS NULL OR raw_price <= 0
      THEN CAST(sls_sales AS DOUBLE) / NULLIF(CAST(raw_quantity AS DOUBLE), 0)
      ELSE CAST(raw_price AS DOUBLE) END AS sls_price
  FROM repaired
)
SELECT *, sls_sales IS DISTINCT FROM CAST(raw_sales AS BIGINT) AS amount_changed,
  sls_price IS DISTINCT FROM CAST(raw_price AS DOUBLE) AS price_changed
FROM priced
WHERE sls_sales IS DISTINCT FROM CAST(raw_sales AS BIGINT) OR sls_price IS DISTINCT FROM CAST(raw_price AS DOUBLE)
"""
SALES_AT_PRODUCT_VERSION_SQL = _over(
    """SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales, p.prd_id, p.prd_nm,
  p.prd_cost, p.cat_id
FROM silver_sales s LEFT JOIN silver_products p
  ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)"""
)
MARGIN_BY_CATEGORY_MONTH_SQL = _over(
    """SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS month, p.cat_id AS category_id,
  count(*)::BIGINT AS lines, sum(s.sls_sales)::BIGINT AS revenue,
  sum(CAST(s.sls_quantity AS BIGINT) * CAST(p.prd_cost AS BIGINT))::BIGINT AS cost,
  (sum(s.sls_sales) - sum(CAST(s.sls_quantity AS BIGINT) * CAST(p.prd_cost AS BIGINT)))::BIGINT AS margin
FROM silver_sales s LEFT JOIN silver_products p
  ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
GROUP BY 1, 2"""
)
