"""Exact nearest neighbours by inner product, with bounds from segment statistics.

A vector is cut into segments. With the mean and the deviation (the length of what is
left after taking off the mean) of each segment, the inner product of two vectors is at
most the sum over segments of size * mean * mean + deviation * deviation; in terms of
distance this is the usual lower bound. Few wide segments give a cheap, loose bound, more
and narrower ones a tighter bound. Candidates pass from coarse to fine, and only those
that may still reach the k best so far are scored exactly.

The bounds are tight where the means say much about a vector. Turning all vectors the same
way keeps their inner products, so they are turned for the bounds: the directions in which
the rows differ most become the means of the coarse segments, the next ones those of the
finer segments. Vectors without such directions can't be told apart by any few numbers.

Queries and candidates meet in blocks of bounded size; every pair of blocks is one task's
work, whose k best per query are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4_096
ROWS_PER_BLOCK = 8_192
SEGMENTS = (2, 8, 16)
AT_ONCE = 256
FOUND = "query_id long, id long, score long"


def scaled(vector: Column, factor: int) -> Column:
    """``vector`` times ``factor``, rounded down to integers; NULL unless every component is finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def segment_turn(moments: np.ndarray) -> np.ndarray:
    """An orthogonal matrix that takes the directions with the largest ``moments`` to segment means, coarse segments first."""
    length = len(moments)
    if not length:
        return moments
    parts = [p for count in SEGMENTS for p in np.array_split(np.arange(length), min(count, length))]
    steps = np.zeros((length, len(parts) + length))
    for i, part in enumerate(parts):
        steps[part, i] = 1
    steps[:, len(parts) :] = np.eye(length)
    basis = np.zeros((length, 0))
    for step in steps.T:
        left = step - basis @ (basis.T @ step)
        left -= basis @ (basis.T @ left)
        size = np.linalg.norm(left)
        if size > 1e-6 * np.linalg.norm(step) and basis.shape[1] < length:
            basis = np.column_stack([basis, left / size])
    return np.linalg.eigh(moments)[1][:, ::-1] @ basis.T


class Segments:
    """Segment means and deviations of vectors, weighted so that a bound is one matrix product."""

    def __init__(self, vectors: np.ndarray, count: int):
        parts = np.array_split(vectors, min(count, max(1, vectors.shape[1])), axis=1)
        means = [p.mean(axis=1) if p.shape[1] else np.zeros(len(p)) for p in parts]
        left = [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for p, m in zip(parts, means)]
        self.table = np.stack([m * np.sqrt(p.shape[1]) for p, m in zip(parts, means)] + left, axis=1)

    def bound(self, own: slice, other: Segments, columns: np.ndarray) -> np.ndarray:
        """At least the inner products; rounding is allowed for."""
        raw = self.table[own] @ other.table[columns].T
        size = np.linalg.norm(self.table[own], axis=1)[:, None] * np.linalg.norm(other.table[columns], axis=1)
        return raw + 1e-9 * size + 1e-9


def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows. Floating point is used where it is exact; what exceeds 64 bits is clipped."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if most < 2**62:
        return a @ b.T
    long = np.iinfo(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, long.min, long.max).astype(np.int64)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query ids, ids and scores of each query's ``k`` highest scores among ``rows``, ties to smaller ids; and how many pairs no bound ruled out."""
    wide = rows.astype(float)
    turn = segment_turn(wide.T @ wide)
    levels = [(Segments(queries @ turn, n), Segments(wide @ turn, n)) for n in SEGMENTS]
    found, compared = [], 0
    for start in range(0, len(queries), AT_ONCE):
        own = slice(start, min(start + AT_ONCE, len(queries)))
        columns = np.arange(len(rows))
        other = query_ids[own][:, None] != ids[None, :]
        least = np.full((own.stop - start, 1), -np.inf)
        for level, (of_queries, of_rows) in enumerate(levels):
            bound = np.where(other, of_queries.bound(own, of_rows, columns), -np.inf)
            if not level and len(rows) > 2 * k:
                # The k-th best score among promising rows: what is surely below it can't be among the k best.
                first = np.unique(np.argpartition(-bound, k, axis=1)[:, :k])
                scores = np.where(other[:, first], exact(queries[own], rows[first]), np.iinfo(np.int64).min)
                if len(first) > k:
                    least = np.partition(scores, len(first) - k, axis=1)[:, [len(first) - k]]
            alive = (bound >= least) & other
            kept = alive.any(axis=0)
            columns, other = columns[kept], alive[:, kept]
        compared += int(other.sum())
        scores = exact(queries[own], rows[columns])
        row, column = np.nonzero(other & (scores >= least))
        score, to = scores[row, column], ids[columns[column]]
        order = np.lexsort((to, -score.astype(float) if np.abs(score).max(initial=0) < 2**53 else ~score, row))
        row, to, score = row[order], to[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = rank < k
        found.append((query_ids[own][row[top]], to[top], score[top]))
    return *(np.concatenate(x) for x in zip(*found)), compared


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table["vector"].combine_chunks()
    return table["id"].to_numpy(), lists.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1) if len(lists.flatten()) else np.zeros((len(table), 0), np.int64)


def top_inner_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best rows.

    Both inputs have ``id`` (long) and ``vector`` (integers); further columns are ignored.
    A row is never a match of the query with its own id. Ties go to the smaller id. Rows
    with a NULL id or vector take no part, and vectors only meet those of equal length. A query
    has fewer than ``k`` matches only where there are no more, and none without any.
    """
    sides = []
    for side, size in ((queries, QUERIES_PER_BLOCK), (rows, ROWS_PER_BLOCK)):
        side = side.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL")
        blocks = side.count() // size + 1
        sides.append((side.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")), blocks))
    (asked, ask_blocks), (given, give_blocks) = sides
    asked = asked.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(give_blocks - 1)))).selectExpr("id", "vector", "length", "block AS q", "CAST(with AS long) AS r")
    given = given.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(ask_blocks - 1)))).selectExpr("id", "vector", "length", "CAST(with AS long) AS q", "block AS r")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best_of_block(*_matrix(left), *_matrix(right), k)[:3] if len(left) and len(right) else (np.empty(0, np.int64),) * 3
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    keys = ("length", "q", "r")
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
