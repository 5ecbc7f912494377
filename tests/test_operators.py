"""Operators against brute-force versions on small, deliberately awkward inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.dedup import keep_latest, repeated_rows
from strata.operators.joins import broadcast_if_small, lookup_join, measured_size, missing_references
from strata.operators.ordering import asc, desc
from strata.operators.quality import count_violations, duplicate_keys
from strata.operators.ranges import assign_surrogate_key, close_validity, split_in_ranges
from strata.operators.topk import top_k, top_k_per_group

D0 = dt.date(2020, 1, 1)


def _sort_key(v):
    return (v is not None, v)


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holds about a third of the rows.
        key = 0 if rnd.random() < 0.33 else rnd.randint(1, 40)
        d = None if rnd.random() < 0.1 else D0 + dt.timedelta(days=rnd.randint(0, 20))
        name = None if rnd.random() < 0.1 else rnd.choice(["a", "b", " b", "B", "é", ""])
        out.append((key, d, name, i))
    return out


def test_keep_latest_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, d date, name string, i int").repartition(5)
    got = {r["k"]: tuple(r) for r in keep_latest(df, ["k"], [desc("d", nulls_last=True), asc("name"), asc("i")]).collect()}
    want = {}
    for r in rows:
        rank = ((r[1] is None), -(r[1] - D0).days if r[1] else 0, _sort_key(r[2]), r[3])
        if r[0] not in want or rank < want[r[0]][0]:
            want[r[0]] = (rank, r)
    assert got == {k: v[1] for k, v in want.items()}


def test_surrogate_key_is_dense_and_ordered_across_ranges(spark):
    rows = [(r[0], r[1], r[2]) for r in _rows(n=300)]
    df = spark.createDataFrame(rows, "k int, d date, name string")
    keyed = assign_surrogate_key(df, ["k", "d", "name"], "sk", rows_per_range=17).collect()
    assert split_in_ranges(df, ["k", "d", "name"], 17)[1] == 18
    keys = sorted(r["sk"] for r in keyed)
    assert keys == list(range(1, len(rows) + 1))
    by_key = [tuple(r)[1:] for r in sorted(keyed, key=lambda r: r["sk"])]
    expected = sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))
    assert by_key == expected


def test_surrogate_key_single_range(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (1,)], "x int")
    out = sorted((r["sk"], r["x"]) for r in assign_surrogate_key(df, ["x"], "sk").collect())
    assert out == [(1, None), (2, 1), (3, 1), (4, 3)]


def _brute_validity(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, versions in by_key.items():
        versions.sort(key=lambda r: (_sort_key(r[1]), _sort_key(r[2])))
        for a, b in zip(versions, versions[1:] + [None]):
            nxt = None if b is None or b[1] is None else b[1] - dt.timedelta(days=1)
            out[a[2]] = nxt
    return out


def test_close_validity_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(500):
        key = "HOT" if i % 3 == 0 else f"K{rnd.randint(1, 60)}"
        start = None if rnd.random() < 0.05 else D0 + dt.timedelta(days=rnd.randint(0, 30))
        rows.append((key, start, i))
    df = spark.createDataFrame(rows, "k string, s date, id int").withColumn("e", F.lit(None).cast("date"))
    want = _brute_validity(rows)
    for per_range in (10_000, 23):
        got = close_validity(df, ["k"], "s", ["id"], "e", rows_per_range=per_range)
        assert got.columns == ["k", "s", "id", "e"]
        assert {r["id"]: r["e"] for r in got.collect()} == want


def test_lookup_join_multiplies_and_keeps_misses(spark):
    base = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z"), (1, "x")], "k int, v string")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "lk int, attr string")
    for limit in (0, 1 << 30):
        out = lookup_join(base, lookup, {"k": "lk"}, limit=limit)
        assert out.columns == ["k", "v", "attr"]
        got = [tuple(r) for r in out.collect()]
        want = sorted([(1, "x", "a"), (1, "x", "b"), (1, "x", "a"), (1, "x", "b"), (2, "y", None), (None, "z", None)],
                      key=lambda r: tuple(_sort_key(v) for v in r))
        assert sorted(got, key=lambda r: tuple(_sort_key(v) for v in r)) == want


def test_broadcast_only_when_measured_small(spark):
    df = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "i int, s string")
    rows, size = measured_size(df)
    assert rows == 100 and size == 100 * (4 + 10 + 8)
    assert "strategy=broadcast" not in _plan(broadcast_if_small(df, limit=size - 1), extended=True)
    assert "strategy=broadcast" in _plan(broadcast_if_small(df, limit=size), extended=True)


def _plan(df, extended=False):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(extended=extended)
    return buf.getvalue()


def test_missing_references_reports_null_and_absent_keys_once(spark):
    fact = spark.createDataFrame([(1, 1), (99, 1), (None, 1), (99, 1), (1, 7)], "a int, b int")
    dim_a = spark.createDataFrame([(1,), (1,)], "k int")
    dim_b = spark.createDataFrame([(1,)], "k int")
    out = missing_references(fact, [("a", dim_a, "k"), ("b", dim_b, "k")])
    got = sorted((tuple(r) for r in out.collect()), key=lambda r: tuple(_sort_key(v) for v in r))
    assert got == [(None, 1), (1, 7), (99, 1), (99, 1)]


def test_duplicate_keys_and_rules(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "k int")
    assert sorted((tuple(r) for r in duplicate_keys(df, ["k"]).collect())) == [(1, 2), (3, 3)]
    flagged = duplicate_keys(df, ["k"], flag_nulls=True).collect()
    assert sorted(tuple(r) for r in flagged if r[0] is not None) == [(1, 2), (3, 3)]
    assert [tuple(r) for r in flagged if r[0] is None] == [(None, 1)]
    counts = count_violations(df, {"big": F.col("k") > 1, "null": F.col("k").isNull()})
    assert counts == {"big": 4, "null": 1}


def test_repeated_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [("1", None), ("1", None), ("1", "a"), ("2", "a"), ("2", "a"), ("2", "a "), (None, "b"), ("b", None)],
        "x string, s string",
    )
    # (NULL, "b") and ("b", NULL) may share a hash; they are still different rows.
    out = [tuple(r) for r in repeated_rows(df).collect()]
    assert sorted(r for r in out if r[1] is None) == [("1", None, 2)]
    assert sorted(r for r in out if r[1] is not None) == [("2", "a", 2)]


def test_top_k_per_group_and_overall(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", None]), i, rnd.choice([None, 1, 2, 3, 4])) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 3).collect() if r[0] is not None)
    want = []
    for g in ("x", "y"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))[:3]
        want += [(g, r[1], r[2], i + 1) for i, r in enumerate(members)]
    assert got == sorted(want)
    overall = [tuple(r) for r in top_k(df, order, 4).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))[:4]
    assert overall == [(*r, i + 1) for i, r in enumerate(expected)]
    assert "WindowGroupLimit" in _plan(top_k_per_group(df, ["g"], order, 3))


def test_a_large_lookup_is_hashed_and_nothing_is_sorted(spark):
    sales = spark.range(100).selectExpr("id % 7 AS product", "id")
    products = spark.range(5).selectExpr("id AS number", "id * 2 AS key")
    joined = lookup_join(sales, products, {"product": "number"}, limit=1)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert {(r.product, r.key) for r in joined.collect()} == {(n, n * 2 if n < 5 else None) for n in range(7)}


def test_a_few_columns_of_a_wide_table_are_broadcast_if_they_fit(spark):
    sales = spark.range(100).selectExpr("id % 7 AS product")
    products = spark.range(5).selectExpr("id AS number", "id * 2 AS key", "repeat('x', 1000) AS text")
    joined = lookup_join(sales, products.select("number", "key"), {"product": "number"}, limit=100, bound_by=products)
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_tells_rows_with_equal_hashes_apart(spark):
    # A row's hash skips NULLs, so the first two rows have the same one.
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c"), (None, None), (None, None), (None, None)]
    found = repeated_rows(spark.createDataFrame(rows, "x string, y string"))
    assert {tuple(r) for r in found.collect()} == {("b", "c", 2), (None, None, 3)}


def test_dense_keys_are_checked_without_moving_the_fact(spark):
    fact = spark.createDataFrame([(1, 1), (2, 3), (None, 2), (4, 1), (0, 1), (3, None)], "a bigint, b bigint")
    dense = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "k bigint")
    gaps = spark.createDataFrame([(1,), (3,), (3,)], "k bigint")
    found = missing_references(fact, [("a", dense, "k"), ("b", dense, "k")], limit=0)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, found.collect())) == sorted(map(str, fact.where("a IS NULL OR a IN (0, 4) OR b IS NULL").collect()))
    found = missing_references(fact, [("a", dense, "k"), ("b", gaps, "k")], limit=0)
    assert sorted(map(str, found.collect())) == sorted(map(str, fact.where("a IS NULL OR a IN (0, 4) OR b IS NULL OR b = 2").collect()))
