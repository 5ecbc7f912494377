import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import vectors


def brute(queries, rows, k):
    out = set()
    for q, a in queries:
        scores = sorted((-sum(int(x) * int(y) for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(queries, rows, k):
    return {tuple(r) for r in vectors.top_inner_products(queries, rows, k).collect()}


@pytest.mark.parametrize("spread", [1, 40])
def test_equals_brute_force_with_ties(spark, monkeypatch, spread):
    monkeypatch.setattr(vectors, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 20)
    draw = np.random.default_rng(5)
    centres = draw.integers(-3, 4, (6, 24)) * spread
    rows = [(i, (centres[i % 6] + draw.integers(-1, 2, 24)).tolist()) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    asked = [r for r in rows if r[0] % 10 == 0]
    assert found(df.where("id % 10 = 0"), df, 7) == brute(asked, rows, 7)


def test_bounds_rule_out_most_pairs_of_vectors_with_few_main_directions():
    draw = np.random.default_rng(3)
    main = draw.normal(size=(12, 64)) * 30
    rows = np.floor(draw.normal(size=(3000, 12)) @ main + draw.normal(size=(3000, 64))).astype(np.int64)
    ids = np.arange(3000)
    asked = ids % 20 == 0
    query, to, score, compared = vectors.best_of_block(ids[asked], rows[asked], ids, rows, 20)
    assert compared < 0.1 * asked.sum() * len(rows)
    every = rows[asked] @ rows.T
    every[np.arange(asked.sum()), ids[asked]] = np.iinfo(np.int64).min
    assert (score.reshape(-1, 20) == np.sort(every, axis=1)[:, :-21:-1]).all()


@pytest.mark.parametrize("length", [0, 1, 5, 24, 64])
def test_turns_keep_inner_products(length):
    turn = vectors.segment_turn(np.diag(np.arange(length) + 1.0))
    assert np.allclose(turn @ turn.T, np.eye(length))


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    raw = [(0, [0.5, 1.0]), (1, [1.0, -0.01]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, []), (None, [1.0, 1.0]), (8, [0.5, 1.0])]
    rows = spark.createDataFrame(raw, "id long, embedding array<float>").withColumn("score", F.lit("kept out")).withColumn("vector", vectors.scaled(F.col("embedding"), 64))
    assert found(rows, rows, 20) == {(0, 1, 8, 5120), (0, 2, 1, 1984), (1, 1, 0, 1984), (1, 2, 8, 1984), (8, 1, 0, 5120), (8, 2, 1, 1984)}
    assert found(rows.limit(0), rows, 20) == set() == found(rows, rows.limit(0), 20)


def test_large_components_stay_exact(spark):
    rows = [(0, [2**31, 3]), (1, [2**31, 5]), (2, [2**40, 1])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    assert found(df.where("id < 2"), df.where("id < 2"), 5) == brute(rows[:2], rows[:2], 5)
    assert (2, 1, 0, 2**63 - 1) in found(df, df, 1)  # clipped to a long, the tie to the smaller id
