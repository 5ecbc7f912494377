"""Cleansing expressions on hand-made edge cases."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.plans import silver

# (amount, quantity, price) -> (repaired amount, derived price)
REPAIRS = [
    ((20, 2, 10), (20, 10.0)),
    ((None, 2, 10), (20, 10.0)),
    ((-20, 2, 10), (20, 10.0)),
    ((25, 2, 10), (20, 10.0)),
    ((20, 2, -10), (20, 10.0)),
    ((20, 2, None), (20, 10.0)),
    ((10, 4, None), (10, 2.5)),
    ((20, 2, 0), (0, 0.0)),
    ((None, 2, None), (None, None)),
    ((-20, 2, None), (None, None)),
    ((20, 0, 10), (0, 10.0)),
    ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10.0)),
    ((20, None, -10), (20, None)),
    ((20, -2, 10), (-20, 10.0)),
    ((1, 2147483647, 2), (2147483647 * 2, 2.0)),
]


def test_amount_and_price_repair(spark):
    rows = [(i, *inp) for i, (inp, _) in enumerate(REPAIRS)]
    df = spark.createDataFrame(rows, "i int, a int, q int, p int")
    amount = C.repair_amount("a", "q", "p")
    out = df.select("i", amount.alias("amt"), "q", "p").select(
        "i", "amt", C.derive_unit_price("amt", "q", "p").alias("price")
    )
    got = {r["i"]: (r["amt"], r["price"]) for r in out.collect()}
    # The last case needs 64-bit arithmetic: the product does not wrap at 32 bits.
    for i, (_, want) in enumerate(REPAIRS):
        assert got[i] == want, (REPAIRS[i], got[i])


@pytest.mark.parametrize(
    "value, expected",
    [
        (20120229, dt.date(2012, 2, 29)),
        (20130228, dt.date(2013, 2, 28)),
        (20000229, dt.date(2000, 2, 29)),
        (19000229, None),
        (0, None),
        (5489, None),
        (2013011, None),
        (20131345, None),
        (20130230, None),
        (20130431, None),
        (20131231, dt.date(2013, 12, 31)),
        (-2013011, None),
        (None, None),
        (99991231, dt.date(9999, 12, 31)),
        (10000101, dt.date(1000, 1, 1)),
    ],
)
def test_parse_int_date(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v int")
    assert df.select(C.parse_int_date("v")).first()[0] == expected


def test_parse_int_date_agrees_with_text_parsing(spark):
    # Every day of two years around a leap day plus invalid neighbours, against try_to_date.
    df = spark.range(20110000, 20130000).select(F.col("id").cast("int").alias("v"))
    a = C.parse_int_date("v")
    b = F.try_to_date(F.col("v").cast("string"), "yyyyMMdd")
    assert df.filter(~a.eqNullSafe(b)).count() == 0


def test_dates_leave_reports_short_enough_to_compile(spark, capsys, tmp_path):
    # The JVM interprets methods of more than 8,000 bytes, which takes many times as long.
    columns = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
    spark.range(10).select(*[F.col("id").cast("string" if i < 2 else "int").alias(c) for i, c in enumerate(columns)]).write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    shipped = silver.sales(lines, dt.datetime(2026, 1, 1)).where("sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL")
    shipped.selectExpr("sls_prd_key", "datediff(sls_ship_dt, sls_order_dt)", "sls_due_dt IS NOT NULL AND sls_due_dt < sls_ship_dt").explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize: ?(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_vocabularies(spark):
    df = spark.createDataFrame(
        [(" f ", "Male", " DE"), ("Male", "m", "USA "), ("", "U", "de"), (None, None, " "), ("m", " female", None)],
        "crm string, erp string, cntry string",
    )
    out = df.select(
        C.decode_codes("crm", silver.CRM_GENDER).alias("crm"),
        C.decode_codes("erp", silver.ERP_GENDER).alias("erp"),
        C.normalize_aliases("cntry", silver.COUNTRY).alias("cntry"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("Female", "Male", "Germany"),
        ("n/a", "Male", "United States"),
        ("n/a", "n/a", "de"),
        ("n/a", "n/a", "n/a"),
        ("Male", "Female", "n/a"),
    ]


def test_key_split_prefix_and_separators(spark):
    df = spark.createDataFrame(
        [("AB-CD-XY-100", "NASCU1", "C-U-1"), ("AB", "NASNAS1", "--"), (None, "nasCU1", None)],
        "k string, cid string, loc string",
    )
    out = df.select(
        C.category_id("k"), C.key_suffix("k"), C.strip_prefix("cid", "NAS"), C.strip_separators("loc")
    ).collect()
    assert [tuple(r) for r in out] == [
        ("AB_CD", "XY-100", "CU1", "CU1"),
        ("AB", "", "NAS1", ""),
        (None, None, "nasCU1", None),
    ]


def test_future_dates_and_trim(spark):
    as_of = dt.date(2026, 1, 1)
    df = spark.createDataFrame(
        [(dt.date(2026, 1, 2), " a\t"), (as_of, " b "), (dt.date(1923, 12, 31), None)], "d date, s string"
    )
    out = df.select(C.null_future_dates("d", as_of), C.trim_spaces("s"), C.is_padded("s"), C.is_blank("s")).collect()
    assert [tuple(r) for r in out] == [
        (None, "a\t", True, False),
        (as_of, " b", True, False),
        (dt.date(1923, 12, 31), None, None, False),
    ]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "a string, b string")
    assert [r[0] for r in df.select(C.prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a", "Male"]
