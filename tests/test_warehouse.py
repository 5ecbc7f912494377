"""Bronze landing, quality reports, refreshes and the approximate reports."""

import math

import pandas as pd
import pytest
from samples import AS_OF, AT, DATA_DIR, SF, SMALL
from pyspark.sql import functions as F

import strata.jobs as jobs
from strata.plans import checks, reports
from strata.plans.schemas import SOURCES
from strata.sources.store import LayerStore, stored


def test_bronze_keeps_every_row_and_adds_lineage(spark, warehouse_dir):
    df = jobs.bronze_sales(spark, SF, at=AT, warehouse_dir=warehouse_dir)
    raw = spark.read.parquet(f"{SF}/crm_sales_details.parquet")
    assert df.columns == raw.columns + ["ingestion_timestamp", "source"]
    assert df.drop("ingestion_timestamp", "source").exceptAll(raw).count() == 0
    assert raw.exceptAll(df.drop("ingestion_timestamp", "source")).count() == 0
    lineage = df.select("ingestion_timestamp", "source").distinct().collect()
    assert [tuple(r) for r in lineage] == [(AT, f"{SF}/crm_sales_details.parquet")]


def test_bronze_load_all_counts(spark, warehouse_dir):
    got = {r[0]: r[1] for r in jobs.bronze_load_all(spark, SMALL, at=AT, warehouse_dir=warehouse_dir).collect()}
    want = {t: spark.read.parquet(f"{SMALL}/{t}.parquet").count() for t in SOURCES}
    assert got == want


def test_csv_sources_bind_by_position(spark, tmp_path):
    # Made-up extract: header names differ from the schema, one short row, one long row, padding kept.
    path = tmp_path / "cats.csv"
    path.write_text("ID,CAT,SUB,MAINT\r\nAB_CD, Bikes ,Road,Yes\r\nXY_ZZ,Parts\r\nQQ_RR,A,B,No,extra\r\n")
    from strata.plans.schemas import CATEGORIES
    from strata.sources.files import read_source

    rows = [tuple(r) for r in read_source(spark, str(path), CATEGORIES, "csv").collect()]
    assert rows == [("AB_CD", " Bikes ", "Road", "Yes"), ("XY_ZZ", "Parts", None, None), ("QQ_RR", "A", "B", "No")]


def test_silver_report_is_truthful(spark, warehouse_dir):
    report = jobs.quality_report_silver(spark, SF, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir)
    rows = {r["check_name"]: r for r in report.collect()}
    assert len(rows) == 10
    s = jobs._silver(spark, SF, jobs._settings(at=AT, as_of=AS_OF))
    assert rows["check_sales_amounts"]["violations"] == checks.sales_amounts(s["crm_sales_details"]).count()
    assert rows["check_product_dates"]["table_name"] == "crm_prd_info"
    for r in rows.values():
        assert r["passed"] == (r["violations"] == 0)
        assert r["layer"] == "silver"


def test_checks_fire_on_injected_duplicates_and_can_raise(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "customer_key bigint, x string")
    assert [tuple(r) for r in checks.dim_customer_key(dim).collect()] == [(1, 2)]
    cust = spark.createDataFrame([(1,), (1,), (None,)], "cst_id bigint")
    assert sorted(checks.customer_id(cust).collect(), key=lambda r: r[0] or 0) == [(None, 1), (1, 2)]
    failing = [reports.Check("gold", "dim_customers", "check_dim_customer_key", checks.dim_customer_key(dim))]
    report, samples = reports.run_checks(spark, failing)
    assert [tuple(r) for r in report.collect()] == [("gold", "dim_customers", "check_dim_customer_key", 1, False)]
    assert samples.count() == 1
    with pytest.raises(reports.QualityCheckFailed):
        reports.raise_if_failed(report)


def test_refresh_twice_gives_the_same_tables(spark, warehouse_dir):
    first = {(r[0], r[1]): r[2] for r in jobs.refresh_warehouse(spark, SMALL, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir).collect()}
    second = {(r[0], r[1]): r[2] for r in jobs.refresh_warehouse(spark, SMALL, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir).collect()}
    assert len(first) == 15 and first == second
    from strata.sources.store import LayerStore

    store = LayerStore(spark, warehouse_dir)
    fact = store.table("gold", "fact_sales")
    assert fact.count() == first[("gold", "fact_sales")]
    assert store.table("reports", "quality_gold").count() == 3


def test_gold_build_all_keys_fact_to_stored_dimensions(spark, warehouse_dir):
    counts = {r[0]: r[1] for r in jobs.gold_build_all(spark, SMALL, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir).collect()}
    silver_sales = jobs.silver_sales(spark, SMALL, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir).count()
    assert counts["fact_sales"] >= silver_sales
    assert set(counts) == {"dim_customers", "dim_products", "fact_sales"}


def _gold(spark):
    return jobs._gold(spark, SF, jobs._settings(at=AT, as_of=AS_OF))


def test_approx_distinct_customers_within_five_percent(spark):
    g = _gold(spark)
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_country(spark, SF, at=AT, as_of=AS_OF).collect()}
    exact = (
        g["fact_sales"].join(g["dim_customers"], "customer_key").groupBy("country")
        .agg(F.countDistinct("customer_key")).collect()
    )
    assert set(got) == {r[0] for r in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark):
    totals = jobs.order_totals(spark, SF, at=AT, as_of=AS_OF).filter(F.col("amount").isNotNull()).toPandas()
    totals["year"] = pd.to_datetime(totals["order_date"]).dt.year
    got = jobs.approx_order_value_quantiles(spark, SF, at=AT, as_of=AS_OF).toPandas()
    for _, row in got.iterrows():
        group = totals[totals["year"].isna()] if pd.isna(row["year"]) else totals[totals["year"] == row["year"]]
        amounts = sorted(group["amount"])
        n = len(amounts)
        assert row["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_products_thresholds(spark):
    fact = _gold(spark)["fact_sales"]
    n = fact.count()
    counts = {r[0]: r[1] for r in fact.groupBy("product_key").count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in jobs.approx_top_products(spark, SF, at=AT, as_of=AS_OF).collect()}
    for key, c in counts.items():
        if c >= 0.011 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n


def test_column_null_profile_matches_pandas(spark):
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.column_null_profile(spark, SF).collect()}
    for table in SOURCES:
        pdf = pd.read_parquet(f"{SF}/{table}.parquet")
        for col in pdf.columns:
            s = pdf[col]
            nulls = int(s.isna().sum())
            is_str = s.dtype == object and all(isinstance(v, str) for v in s.dropna())
            blanks = int(s.dropna().map(lambda v: v.strip(" ") == "").sum()) if is_str else 0
            assert got[(table, col)] == (len(pdf), nulls, blanks, int(s.dropna().nunique())), (table, col)


def test_failed_check_can_stop_the_refresh_before_gold(spark, warehouse_dir):
    from strata.sources.store import LayerStore

    with pytest.raises(reports.QualityCheckFailed):
        jobs.refresh_warehouse(spark, f"{DATA_DIR}/odd", at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir, on_failure="raise")
    store = LayerStore(spark, warehouse_dir)
    assert {layer for layer, _ in store.committed()} == {"bronze", "silver", "reports"}
    report = store.table("reports", "quality_silver")
    assert report.count() == 10 and report.where("NOT passed").count() > 0
    assert store.table("reports", "quality_silver_samples").count() > 0


def test_results_do_not_depend_on_partitioning(spark):
    from strata.operators.ranges import assign_surrogate_key
    from strata.plans import silver

    raw = spark.read.parquet(f"{SF}/crm_cust_info.parquet")
    baseline = sorted(map(tuple, silver.customers(raw, AT).collect()), key=str)
    shuffled = raw.repartition(7, F.rand(11))
    assert sorted(map(tuple, silver.customers(shuffled, AT).collect()), key=str) == baseline
    one = sorted(map(tuple, assign_surrogate_key(raw.select("cst_id", "cst_key"), ["cst_id", "cst_key"], "k", 500).collect()), key=str)
    many = sorted(
        map(tuple, assign_surrogate_key(shuffled.select("cst_id", "cst_key"), ["cst_id", "cst_key"], "k", 500).collect()), key=str
    )
    assert [r[0] for r in sorted(one, key=lambda r: r[0])] == list(range(1, len(one) + 1))
    ordered = [r[1:] for r in sorted(one, key=lambda r: r[0])]
    ordered_many = [r[1:] for r in sorted(many, key=lambda r: r[0])]
    assert ordered == ordered_many


def test_csv_extracts_give_the_same_warehouse(spark, warehouse_dir, tmp_path):
    from strata.plans.warehouse import RunSettings, derive_silver, read_sources

    csv_dir = tmp_path / "csv"
    for table in SOURCES:
        (
            spark.read.parquet(f"{SMALL}/{table}.parquet")
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(str(csv_dir / f"{table}.csv"))
        )
    settings = RunSettings(at=AT, as_of=AS_OF)
    from_csv = derive_silver(read_sources(spark, str(csv_dir), "csv"), settings)
    from_parquet = derive_silver(read_sources(spark, SMALL), settings)
    for table in SOURCES:
        a, b = from_csv[table], from_parquet[table]
        assert a.schema == b.schema
        # CSV cannot tell an empty string from NULL; compare with empty strings read as NULL.
        blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                         for c, t in b.dtypes]
        assert a.select(*blank_to_null).exceptAll(b.select(*blank_to_null)).count() == 0, table
        assert b.select(*blank_to_null).exceptAll(a.select(*blank_to_null)).count() == 0, table


def test_committed_tables_can_be_queried_with_sql(spark, warehouse_dir):
    from strata.sources.store import LayerStore, register_views

    jobs.refresh_warehouse(spark, SMALL, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir)
    names = register_views(LayerStore(spark, warehouse_dir))
    assert {"gold_fact_sales", "gold_dim_products", "silver_crm_sales_details", "reports_quality_silver"} <= set(names)
    total = spark.sql("SELECT sum(sales_amount) FROM gold_fact_sales").first()[0]
    expected = jobs.gold_fact_sales(spark, SMALL, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir).agg(F.sum("sales_amount")).first()[0]
    assert total == expected


def test_stored_tables_are_packed_with_zstd(spark, warehouse_dir):
    table, _, _ = LayerStore(spark, warehouse_dir).publish(spark.range(5), "gold", "numbers", "run")
    assert all(f.endswith(".zstd.parquet") for f in table.inputFiles())
    assert all(f.endswith(".zstd.parquet") for f in stored(spark.range(5)).inputFiles())


def test_partitioned_publish_prunes_folders(spark, warehouse_dir):
    from strata.sources.store import LayerStore

    df = spark.createDataFrame(
        [(1, "2024-01"), (2, "2024-01"), (3, "2024-02"), (4, None)], "id int, month string"
    )
    written, rows, path = LayerStore(spark, warehouse_dir).publish(df, "gold", "t", "run", partition_by=["month"])
    assert rows == 4 and written.columns == ["id", "month"]
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        written.filter(F.col("month") == "2024-02").explain()
    assert "PartitionFilters: [isnotnull(month" in buf.getvalue()


def test_partitioned_jdbc_scan_needs_bounds(spark):
    from strata.sources.jdbc import read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:postgresql://db.invalid/warehouse", "gold.fact_sales", partition_column="order_id")
