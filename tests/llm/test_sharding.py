from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.llm.sharding import interleave_shards


def place(df, shards=8, **options):
    return [r.asDict() for r in interleave_shards(df, shards, F.col("source"), F.col("doc_id"), **options).collect()]


def test_shards_are_even_gapless_and_hold_the_mixture(spark):
    df = spark.range(5003).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN NULL ELSE concat('s', id % 40) END AS source", "'x' AS shard")
    rows = place(df)
    assert sorted(r["doc_id"] for r in rows) == list(range(5003))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {625, 626}
    total = Counter(r["source"] for r in rows)
    for shard in range(8):
        own = Counter(r["source"] for r in rows if r["shard"] == shard)
        assert all(abs(own[s] - n / 8) <= 1.5 for s, n in total.items())
    # Every stretch of a shard holds the mixture too.
    start = Counter(r["source"] for r in rows if r["shard"] == 3 and r["slot"] < 60)
    assert abs(start["hot"] - 20) <= 2
    assert rows and place(df.repartition(5)) and {(r["doc_id"], r["shard"], r["slot"]) for r in place(df.repartition(5))} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_repeated_rows_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, source string")
    rows = place(df)
    assert len(rows) == 3 and len({r["shard"] for r in rows}) == 3 and {r["slot"] for r in rows} == {0}
    assert place(df.limit(0)) == []
    assert place(df, seed=1, shards=1)[0]["shard"] == 0
