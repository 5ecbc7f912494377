"""Reports over the star schema.

Every function takes the gold tables as DataFrames. Aggregations combine
map-side before their shuffle, so a product or customer holding a large share
of the sales lines does not skew a task. Dimensions are joined through
``lookup_join``, which broadcasts them only when their measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import parse_int_date
from strata.operators.joins import lookup_join
from strata.operators.ranges import count_lower
from strata.operators.topk import top_k, top_k_per_group
from strata.plans.gold import GOLD_CTES
from strata.plans.silver import SILVER_CTES


def _with_product(fact: DataFrame, dim_products: DataFrame, *cols: str) -> DataFrame:
    dim = dim_products.select(F.col("product_key").alias("__pk"), *cols)
    return lookup_join(fact, dim, {"product_key": "__pk"}, bound_by=dim_products)


def _with_customer(fact: DataFrame, dim_customers: DataFrame, *cols: str) -> DataFrame:
    dim = dim_customers.select(F.col("customer_key").alias("__ck"), *cols)
    return lookup_join(fact, dim, {"customer_key": "__ck"}, bound_by=dim_customers)


def revenue_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, quantity and line count per product category (NULL for unmatched lines)."""
    joined = _with_product(fact, dim_products, "category")
    return joined.groupBy("category").agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_category_country(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue and line count per product category and customer country."""
    joined = _with_customer(_with_product(fact, dim_products, "category"), dim_customers, "country")
    return joined.groupBy("category", "country").agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def monthly_revenue_by_product_line(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, quantity, distinct orders and lines per order month and product line."""
    joined = _with_product(fact, dim_products, "product_line")
    return joined.groupBy(F.trunc("order_date", "month").alias("month"), "product_line").agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def _product_revenue(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("sales_amount").alias("revenue"))
    )


def top_products_by_revenue(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue; ties by product key, NULL revenue last."""
    ranked = top_k(
        _product_revenue(fact), [F.col("revenue").desc_nulls_last(), F.col("product_key").asc()], k
    )
    names = dim_products.select(
        F.col("product_key").alias("__pk"), "product_number", "product_name"
    )
    out = lookup_join(ranked, names, {"product_key": "__pk"}, bound_by=dim_products)
    return out.select(F.col("rank").cast("int"), "product_key", "product_number", "product_name", "revenue")


def top_customers_by_country(fact: DataFrame, dim_customers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue customers of each country, ties by customer key.

    Revenue is summed per customer first (combined map-side), then ranked within
    each country with a per-group limit applied before the shuffle.
    """
    per_customer = (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").alias("revenue"))
    )
    dim = dim_customers.select(
        F.col("customer_key").alias("__ck"), "customer_number", "country"
    )
    joined = lookup_join(per_customer, dim, {"customer_key": "__ck"}, how="inner", bound_by=dim_customers)
    ranked = top_k_per_group(
        joined, ["country"], [F.col("revenue").desc_nulls_last(), F.col("customer_key").asc()], k
    )
    return ranked.select("country", F.col("rank").cast("int"), "customer_key", "customer_number", "revenue")


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, revenue and first and last order dates."""
    return (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per order date (NULL dates form one group)."""
    return fact.groupBy("order_date").agg(
        F.sum("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """One header row per order number: lines, amount, quantity, customer and order date."""
    return fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("amount"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min("customer_key").alias("customer_key"),
        F.count_distinct("customer_key").alias("customer_keys"),
        F.min("order_date").alias("order_date"),
    )


def shipping_lead_time_by_line(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Days from order to shipment, and lines shipped after their due date, per product line."""
    joined = _with_product(fact, dim_products, "product_line").filter(
        F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
    )
    days = F.datediff("shipping_date", "order_date")
    late = F.col("due_date").isNotNull() & (F.col("due_date") < F.col("shipping_date"))
    return joined.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(late).alias("late_lines"),
    )


def approx_distinct_customers_by_country(fact: DataFrame, dim_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per country, with HyperLogLog++ sketches.

    Each task builds a fixed-size sketch per country and only sketches are
    shuffled, so the cost does not grow with the number of customers. ``rsd`` is
    the relative standard deviation of the estimate.
    """
    joined = lookup_join(
        fact.filter(F.col("customer_key").isNotNull()),
        dim_customers.select(F.col("customer_key").alias("__ck"), "country"),
        {"customer_key": "__ck"},
        how="inner",
        bound_by=dim_customers,
    )
    return joined.groupBy("country").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per order year.

    ``percentile_approx`` keeps a bounded summary per task; its rank error is at
    most 1/``accuracy`` of the group's size.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        totals.filter(F.col("amount").isNotNull())
        .groupBy(F.year("order_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "year",
            "orders",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def approx_top_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all sales lines, with their line counts.

    One pass over the fact: per-product counts combine map-side into at most one
    row per product per task. The per-product table, bounded by the product
    dimension rather than by the fact, is kept in memory; the grand total is
    summed from it and only that scalar reaches the driver.
    """
    counts = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines")).persist()
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return counts.filter(F.col("product_key").isNotNull() & (F.col("lines") >= F.lit(total * share))).select(
        "product_key", F.col("lines").cast("double").alias("approx_lines")
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many order again each later month.

    The fact is first reduced to one row per (customer, month) with an order, so
    a customer holds at most one row per month whatever their line count; the
    first month per customer is then a window over those few rows. Output per
    cohort month and months since it: ordering customers, the cohort's size and
    their share.
    """
    active = (
        fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_key"))
    with_cohort = active.withColumn("cohort_month", first)
    offset = (F.months_between("month", "cohort_month")).cast("int")
    counts = with_cohort.groupBy("cohort_month", offset.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    in_first_month = F.max(F.when(F.col("months_since") == 0, F.col("customers")))
    sized = counts.withColumn("cohort_size", in_first_month.over(Window.partitionBy("cohort_month")))
    return sized.withColumn("share", F.col("customers") / F.col("cohort_size"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """For every two products that share an order: the orders with both and with each, and the lift.

    A product counts once per order. ``lift`` above 1 means more often together than chance
    would have it, over all orders, those without a product included.
    """
    orders = sales.select("sls_ord_num").distinct().count()
    baskets = sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).where("product IS NOT NULL").distinct().checkpoint()
    one, two = (baskets.select("order", F.col("product").alias(p)) for p in ("product_a", "product_b"))
    pairs = one.join(two, "order").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    alone = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        counts = alone.select(F.col("product").alias("__product"), F.col("orders").alias(f"orders_{side}"))
        pairs = lookup_join(pairs, counts, {f"product_{side}": "__product"})
    return pairs.withColumn("lift", F.col("orders_together") * float(orders) / (F.col("orders_a").cast("double") * F.col("orders_b")))


def customer_rfm_scores(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying customers scored from 1 to 5 by latest order, number of orders and revenue.

    A score is one more than the fifths of all buying customers that rank strictly
    lower; a NULL value ranks lowest. Sales are summed up by customer before the join.
    """
    bought = sales.groupBy(F.col("sls_cust_id").alias("__id")).agg(
        F.max("sls_order_dt").alias("last_order_date"), F.count_distinct("sls_ord_num").alias("orders"), F.sum("sls_sales").alias("revenue")
    )
    rated = customers.select("cst_id").join(bought, F.col("cst_id") == F.col("__id")).drop("__id").checkpoint()
    total = rated.count()
    for value, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        rated = count_lower(rated, value, "__lower").withColumn(score, F.expr(f"int(1 + 5 * __lower div {max(total, 1)}L)")).drop("__lower")
    return rated


def reconcile_sales_layers(bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and revenue of the sales tables per order month, one row for every month of any layer.

    Each layer is summed up by month before the layers meet.
    """
    layers = {
        "bronze": (bronze, parse_int_date("sls_order_dt"), "sls_sales"),
        "silver": (silver, F.col("sls_order_dt"), "sls_sales"),
        "fact": (fact, F.col("order_date"), "sales_amount"),
    }
    parts = [
        df.groupBy(F.trunc(date, "month").alias("order_month")).agg(F.count(F.lit(1)).alias(f"{name}_lines"), F.sum(amount).alias(f"{name}_amount"))
        for name, (df, date, amount) in layers.items()
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.groupBy("order_month").agg(
        *[F.coalesce(F.sum(f"{name}_lines"), F.lit(0)).cast("bigint").alias(f"{name}_lines") for name in layers],
        *[F.sum(f"{name}_amount").alias(f"{name}_amount") for name in layers],
    )


# Cross-check statements in DuckDB SQL over the raw source tables, used by the tests
# to cross-check the reports above (see ``silver.SILVER_CTES`` for placeholders).
def _over(body: str) -> str:
    return "WITH " + SILVER_CTES + "," + GOLD_CTES + body


REVENUE_BY_CATEGORY_SQL = _over(
    """SELECT p.category, sum(f.sales_amount)::BIGINT AS revenue, sum(f.quantity)::BIGINT AS quantity,
  count(*)::BIGINT AS lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category"""
)
REVENUE_BY_CATEGORY_COUNTRY_SQL = _over(
    """SELECT p.category, c.country, sum(f.sales_amount)::BIGINT AS revenue, count(*)::BIGINT AS lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY p.category, c.country"""
)
MONTHLY_REVENUE_BY_PRODUCT_LINE_SQL = _over(
    """SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.product_line,
  sum(f.sales_amount)::BIGINT AS revenue, sum(f.quantity)::BIGINT AS quantity,
  count(DISTINCT f.order_number)::BIGINT AS orders, count(*)::BIGINT AS lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2"""
)
TOP_PRODUCTS_BY_REVENUE_SQL = _over(
    """SELECT CAST(r.rank AS INTEGER) AS rank, r.product_key, p.product_number, p.product_name, r.revenue
FROM (SELECT product_key, revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_key) AS rank
      FROM (SELECT product_key, sum(sales_amount)::BIGINT AS revenue FROM fact_sales
            WHERE product_key IS NOT NULL GROUP BY product_key) t) r
LEFT JOIN dim_products p ON r.product_key = p.product_key WHERE r.rank <= 10"""
)
TOP_CUSTOMERS_BY_COUNTRY_SQL = _over(
    """SELECT country, CAST(rank AS INTEGER) AS rank, customer_key, customer_number, revenue FROM (
  SELECT c.country, t.customer_key, c.customer_number, t.revenue,
    row_number() OVER (PARTITION BY c.country ORDER BY t.revenue DESC NULLS LAST, t.customer_key) AS rank
  FROM (SELECT customer_key, sum(sales_amount)::BIGINT AS revenue FROM fact_sales
        WHERE customer_key IS NOT NULL GROUP BY customer_key) t
  JOIN dim_customers c ON t.customer_key = c.customer_key) r
WHERE rank <= 3"""
)
CUSTOMER_ORDER_SUMMARY_SQL = _over(
    """SELECT customer_key, count(DISTINCT order_number)::BIGINT AS orders, count(*)::BIGINT AS lines,
  sum(sales_amount)::BIGINT AS revenue, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key"""
)
DAILY_REVENUE_SQL = _over(
    """SELECT order_date, sum(sales_amount)::BIGINT AS revenue, count(*)::BIGINT AS lines,
  count(DISTINCT order_number)::BIGINT AS orders
FROM fact_sales GROUP BY order_date"""
)
ORDER_TOTALS_SQL = _over(
    """SELECT order_number, count(*)::BIGINT AS lines, sum(sales_amount)::BIGINT AS amount,
  sum(quantity)::BIGINT AS quantity, min(customer_key) AS customer_key,
  count(DISTINCT customer_key)::BIGINT AS customer_keys, min(order_date) AS order_date
FROM fact_sales GROUP BY order_number"""
)
SHIPPING_LEAD_TIME_BY_LINE_SQL = _over(
    """SELECT p.product_line, count(*)::BIGINT AS lines, avg(f.shipping_date - f.order_date) AS avg_days,
  CAST(max(f.shipping_date - f.order_date) AS INTEGER) AS max_days,
  count(*) FILTER (WHERE f.due_date IS NOT NULL AND f.due_date < f.shipping_date)::BIGINT AS late_lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL GROUP BY p.product_line"""
)
CUSTOMER_COHORT_RETENTION_SQL = _over(
    """, active AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
  SELECT customer_key, month, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM active
), counts AS (
  SELECT cohort_month,
    CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
    count(*)::BIGINT AS customers
  FROM cohorts GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, c.customers, s.customers AS cohort_size,
  c.customers / s.customers AS share
FROM counts c LEFT JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0"""
)
PRODUCTS_BOUGHT_TOGETHER_SQL = _over(
    """, baskets AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM silver_sales WHERE sls_prd_key IS NOT NULL),
alone AS (SELECT p, count(*)::BIGINT AS n FROM baskets GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*)::BIGINT AS orders_together
  FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
  orders_together::DOUBLE * (SELECT count(DISTINCT sls_ord_num) FROM silver_sales) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN alone x ON x.p = product_a JOIN alone y ON y.p = product_b"""
)
CUSTOMER_RFM_SCORES_SQL = _over(
    """, rated AS (
  SELECT c.cst_id, max(s.sls_order_dt) AS last_order_date, count(DISTINCT s.sls_ord_num)::BIGINT AS orders,
    sum(s.sls_sales)::BIGINT AS revenue
  FROM silver_customers c JOIN silver_sales s ON s.sls_cust_id = c.cst_id GROUP BY c.cst_id
)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM rated"""
)
