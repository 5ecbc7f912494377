"""Delivered-file parsing, quarantine and incremental loads against a plain-Python reading."""

import csv
import datetime as dt
import re

import pytest
from samples import AS_OF, AT, DATA_DIR, SF, SMALL

import strata.jobs as jobs
from strata.plans import silver
from strata.plans.schemas import LANDING_LAYOUTS, SOURCES
from strata.plans.warehouse import RunSettings, checkpointed, derive_gold
from strata.sources.store import LayerStore

INT_RE = re.compile(r"^-?[0-9]+$")
DATE_RE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")
LIMITS = {"int": 2**31, "bigint": 2**63}


def _value(text, kind):
    """(ok, value) for one field; empty text is NULL and ok."""
    if text is None or text == "":
        return True, None
    if kind == "string":
        return True, text
    if kind in LIMITS:
        if INT_RE.match(text) and -LIMITS[kind] <= int(text) < LIMITS[kind]:
            return True, int(text)
        return False, None
    m = DATE_RE.match(text)
    if m:
        try:
            return True, dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            pass
    return False, None


def _brute(landing_rows, prefix, schema):
    kinds = [f.dataType.simpleString() for f in schema.fields]
    parsed, bad = [], []
    for file_name, line_no, line, received_at in landing_rows:
        if not file_name.startswith(prefix) or line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader([text]))
        values, broken = [], False
        for i, kind in enumerate(kinds):
            ok, v = _value(fields[i] if i < len(fields) else None, kind)
            values.append(v)
            broken |= not ok
        parsed.append((file_name, received_at, line_no, *values))
        if len(fields) != len(kinds):
            bad.append((file_name, received_at, line_no, text, "field_count"))
        elif broken:
            bad.append((file_name, received_at, line_no, text, "bad_value"))
    return parsed, bad


def _landing(spark, source):
    rows = spark.read.parquet(f"{source}/landing_lines.parquet").select("file_name", "line_no", "line", "received_at")
    return [tuple(r) for r in rows.collect()]


def _key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("source", [SF, f"{DATA_DIR}/odd"], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("layout", ["crm_sales_details", "crm_cust_info"])
def test_parse_matches_plain_python(spark, source, layout):
    prefix, schema = LANDING_LAYOUTS[layout]
    want, _ = _brute(_landing(spark, source), prefix, schema)
    job = jobs.parse_landing_sales if layout == "crm_sales_details" else jobs.parse_landing_customers
    got = [tuple(r) for r in job(spark, source).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


@pytest.mark.parametrize("source", [SF, f"{DATA_DIR}/odd"], ids=["sf0.01", "odd"])
def test_quarantine_matches_plain_python(spark, source, warehouse_dir):
    rows = _landing(spark, source)
    want = []
    for layout in ("crm_sales_details", "crm_cust_info"):
        prefix, schema = LANDING_LAYOUTS[layout]
        want += _brute(rows, prefix, schema)[1]
    got = [tuple(r) for r in jobs.quarantine_landing_lines(spark, source, warehouse_dir=warehouse_dir).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    assert {r[4] for r in got} <= {"field_count", "bad_value"}


def _first_delivery_rows(spark, source, prefix, schema):
    rows = _landing(spark, source)
    firsts = {}
    for file_name, _, _, received_at in rows:
        if file_name.startswith(prefix):
            firsts[file_name] = min(firsts.get(file_name, received_at), received_at)
    kept = [r for r in rows if r[0].startswith(prefix) and firsts[r[0]] == r[3]]
    return [r[3:] for r in _brute(kept, prefix, schema)[0]]


def test_append_sales_loads_each_file_once(spark, warehouse_dir):
    prefix, schema = LANDING_LAYOUTS["crm_sales_details"]
    first = jobs.append_sales_from_landing(spark, SF, at=AT, warehouse_dir=warehouse_dir)
    base = silver.sales(spark.read.parquet(f"{SF}/crm_sales_details.parquet"), AT)
    delivered = _first_delivery_rows(spark, SF, prefix, schema)
    delivered_df = spark.createDataFrame(delivered, schema)
    want = base.unionByName(silver.sales(delivered_df, AT))
    assert sorted(map(tuple, first.collect()), key=_key) == sorted(map(tuple, want.collect()), key=_key)

    # A second run over the same deliveries adds nothing.
    again = jobs.append_sales_from_landing(spark, SF, at=AT, warehouse_dir=warehouse_dir)
    assert again.count() == first.count()


def test_quarantine_summary_matches_plain_python(spark):
    rows = _landing(spark, SF)
    bad, totals = {}, {}
    for layout in ("crm_sales_details", "crm_cust_info"):
        prefix, schema = LANDING_LAYOUTS[layout]
        parsed, quarantined = _brute(rows, prefix, schema)
        for r in parsed:
            totals[(r[0], r[1])] = totals.get((r[0], r[1]), 0) + 1
        for r in quarantined:
            bad[(r[0], r[1], r[4])] = bad.get((r[0], r[1], r[4]), 0) + 1
    want = sorted((f, t, reason, n, totals[(f, t)], n / totals[(f, t)]) for (f, t, reason), n in bad.items())
    got = sorted(tuple(r) for r in jobs.quarantine_summary(spark, SF).collect())
    assert got == want


def test_late_delivered_sales_matches_plain_python(spark):
    prefix, schema = LANDING_LAYOUTS["crm_sales_details"]
    rows = _landing(spark, SF)
    firsts = {}
    for file_name, _, _, received_at in rows:
        if file_name.startswith(prefix):
            firsts[file_name] = min(firsts.get(file_name, received_at), received_at)
    kept = [r for r in rows if r[0].startswith(prefix) and firsts[r[0]] == r[3]]
    per = {}
    for r in _brute(kept, prefix, schema)[0]:
        v = r[6]
        order = None
        if v is not None and 10000101 <= v <= 99991231:
            try:
                order = dt.date(v // 10000, v // 100 % 100, v % 100)
            except ValueError:
                order = None
        lag = None if order is None else (r[1].date() - order).days
        per.setdefault((r[0], r[1]), []).append(lag)
    want = {}
    for key, lags in per.items():
        dated = [x for x in lags if x is not None]
        want[key] = (len(lags), len(dated), sum(x > 30 for x in dated), max(dated, default=None),
                     round(sum(dated) / len(dated), 6) if dated else None)
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5], None if r[6] is None else round(r[6], 6))
           for r in jobs.late_delivered_sales(spark, SF).collect()}
    assert got == want


LINES = "file_name string, line_no bigint, line string, received_at timestamp"
DAY = dt.datetime(2025, 7, 1)


def _lines(name, *lines, at=DAY):
    """Made-up deliveries: a header line and the given ones."""
    return [(name, i, line, at) for i, line in enumerate(["header", *lines], 1)]


def _sale(order, day="20250101"):
    return f"{order},P1,1,{day},{day},{day},10,1,10"


def test_warehouse_follows_its_deliveries(spark, warehouse_dir):
    fact = jobs.load_deliveries_into_warehouse(spark, SMALL, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir)
    store = LayerStore(spark, warehouse_dir)
    settings = RunSettings(at=AT, as_of=AS_OF)
    tables = {t: store.table("silver", t) for t in SOURCES}
    want = derive_gold(tables, settings, materialize=checkpointed)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        assert sorted(map(tuple, store.table("gold", name).collect()), key=_key) == sorted(map(tuple, want[name].collect()), key=_key)
    alone = jobs.append_sales_from_landing(spark, SMALL, at=AT)
    assert sorted(map(tuple, tables["crm_sales_details"].collect()), key=_key) == sorted(map(tuple, alone.collect()), key=_key)
    assert fact.count() > spark.read.parquet(f"{SMALL}/crm_sales_details.parquet").count()
    before = store.committed()
    jobs.load_deliveries_into_warehouse(spark, SMALL, at=AT, as_of=AS_OF, warehouse_dir=warehouse_dir)
    assert store.committed() == before


def _stored(store):
    """Every silver and gold table as sorted rows, without the load time."""
    out = {}
    for (layer, table) in store.committed():
        if layer in ("silver", "gold"):
            df = store.table(layer, table)
            out[table] = sorted(map(tuple, df.drop("dwh_create_date").collect()), key=_key)
    return out


def _minus(rows, gone):
    left = list(rows)
    for r in gone:
        left.remove(r)
    return left
