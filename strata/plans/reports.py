"""Quality reports: one pass/fail row per check, plus sample violations."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quality import count_violations
from strata.plans import checks

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

SAMPLE_ROWS = 20


@dataclass(frozen=True)
class Check:
    layer: str
    table_name: str
    check_name: str
    violations: DataFrame
    # For a rule on single rows: the table and the rule, so that one pass counts all rules of a table.
    table: DataFrame | None = None
    rule: Column | None = None


class QualityCheckFailed(RuntimeError):
    """Raised by ``raise_if_failed`` when a check found violations."""


def silver_checks(
    customers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    demographics: DataFrame,
    categories: DataFrame,
    as_of: _dt.date,
) -> list[Check]:
    """The ten silver checks, in report order."""
    return [
        Check("silver", "crm_cust_info", "check_customer_id", checks.customer_id(customers)),
        Check("silver", "crm_cust_info", "check_customer_key_spaces", checks.customer_key_spaces(customers), customers, checks.padded_key()),
        Check("silver", "crm_prd_info", "check_product_id", checks.product_id(products)),
        Check("silver", "crm_prd_info", "check_product_name_spaces", checks.product_name_spaces(products), products, checks.padded_name()),
        Check("silver", "crm_prd_info", "check_product_cost", checks.product_cost(products), products, checks.bad_cost()),
        Check("silver", "crm_prd_info", "check_product_dates", checks.product_dates(products), products, checks.ends_before_start()),
        Check("silver", "crm_sales_details", "check_sales_dates", checks.sales_dates(sales), sales, checks.ordered_late()),
        Check("silver", "crm_sales_details", "check_sales_amounts", checks.sales_amounts(sales)),
        Check("silver", "erp_cust_az12", "check_birthdates", checks.birthdates(demographics, as_of)),
        Check("silver", "erp_px_cat_g1v2", "check_category_spaces", checks.category_spaces(categories), categories, checks.padded_category()),
    ]


def gold_checks(dim_customers: DataFrame, dim_products: DataFrame, fact: DataFrame) -> list[Check]:
    """The three gold checks, in report order."""
    return [
        Check("gold", "dim_customers", "check_dim_customer_key", checks.dim_customer_key(dim_customers)),
        Check("gold", "dim_products", "check_dim_product_key", checks.dim_product_key(dim_products)),
        Check("gold", "fact_sales", "check_fact_connectivity", checks.fact_connectivity(fact, dim_customers, dim_products)),
    ]


SAMPLE_SCHEMA = "layer string, table_name string, check_name string, row string"


def _counts(to_run: Sequence[Check]) -> dict[str, int]:
    """Violations per check. The row rules of a table are counted in one pass over it."""
    by_table: dict[str, list[Check]] = {}
    for c in to_run:
        by_table.setdefault(c.table_name if c.rule is not None else c.check_name, []).append(c)

    def count(own: list[Check]) -> dict[str, int]:
        if own[0].rule is None:
            return {own[0].check_name: own[0].violations.count()}
        return count_violations(own[0].table, {c.check_name: c.rule for c in own})

    # The passes don't depend on each other; running them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=max(1, len(by_table))) as pool:
        return {name: n for part in pool.map(count, by_table.values()) for name, n in part.items()}


def run_checks(spark: SparkSession, to_run: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """Count each check's violations; returns the report and sample violation rows.

    The report has one row per check with its true status. Samples hold up to 20
    rows of each failed check, each row as JSON text.
    """
    counts = _counts(to_run)
    rows = [(c.layer, c.table_name, c.check_name, counts[c.check_name], counts[c.check_name] == 0) for c in to_run]
    samples = spark.createDataFrame([], SAMPLE_SCHEMA)
    for c in to_run:
        if counts[c.check_name]:
            labels = [F.lit(v).alias(n) for n, v in (("layer", c.layer), ("table_name", c.table_name), ("check_name", c.check_name))]
            row = F.to_json(F.struct(*[F.col(f"`{x}`") for x in c.violations.columns])).alias("row")
            samples = samples.unionByName(c.violations.limit(SAMPLE_ROWS).select(*labels, row))
    return spark.createDataFrame(rows, REPORT_SCHEMA), samples


def raise_if_failed(report: DataFrame) -> None:
    """Raise ``QualityCheckFailed`` naming the report's failed checks, if there are any."""
    failed = [r["check_name"] for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise QualityCheckFailed(f"checks failed: {', '.join(failed)}")
