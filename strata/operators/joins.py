"""Lookup joins with a measured broadcast decision, and orphan detection.

A dimension or lookup grows with the business, so it is broadcast only after
its size has been measured against a limit. Otherwise both sides are shuffled and each
task hashes its share of the lookup. The large side is never sorted, so a task's memory
follows the lookup, and adaptive execution splits skewed partitions of the large side.
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def _width(c: str, dtype: T.DataType) -> Column:
    for kind, size in _FIXED_WIDTH.items():
        if isinstance(dtype, kind):
            return F.lit(size)
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(c)), F.lit(0)) + F.lit(8)
    return F.coalesce(F.octet_length(F.to_json(F.struct(F.col(c)))), F.lit(0))


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Row count and approximate in-memory bytes, measured with one aggregate pass."""
    widths = [_width(f.name, f.dataType) for f in df.schema.fields] or [F.lit(0)]
    row = widths[0]
    for w in widths[1:]:
        row = row + w
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row.cast("bigint")).alias("b")).first()
    return int(r["n"]), int(r["b"] or 0)


def broadcast_limit(df: DataFrame, limit: int | None = None) -> int:
    """The broadcast size limit: ``limit`` or the session's auto-broadcast threshold."""
    if limit is not None:
        return limit
    conf = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = conf.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(text[: -len(suffix)]) * units[suffix]
    return int(text)


class _SizeMemo:
    """Measured sizes remembered while a job runs, keyed by the measured plan."""

    def __init__(self):
        self.lock = threading.Lock()
        self.depth = 0
        self.entries: dict[int, list[tuple[DataFrame, int]]] = {}


_MEMO = _SizeMemo()


@contextlib.contextmanager
def remembered_sizes():
    """Within this block, a plan is measured once however many joins read it.

    Sizes are forgotten when the outermost block ends, so a later job measures
    the data as it is then.
    """
    with _MEMO.lock:
        _MEMO.depth += 1
    try:
        yield
    finally:
        with _MEMO.lock:
            _MEMO.depth -= 1
            if _MEMO.depth == 0:
                _MEMO.entries.clear()


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory bytes of ``df`` (see ``measured_size``), remembered within a job."""
    if _MEMO.depth == 0:
        return measured_size(df)[1]
    key = df.semanticHash()
    with _MEMO.lock:
        for other, size in _MEMO.entries.get(key, []):
            if other.sameSemantics(df):
                return size
    size = measured_size(df)[1]
    with _MEMO.lock:
        _MEMO.entries.setdefault(key, []).append((df, size))
    return size


def broadcast_if_small(df: DataFrame, limit: int | None = None, bound_by: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when its measured size is within ``limit`` bytes, else as the side to hash in a shuffle join.

    ``bound_by`` is a table that ``df`` is a projection or filter of; measuring it
    gives an upper bound that many lookups into the same table can share. Only if that
    is above the limit, ``df`` itself is measured.
    """
    cap = broadcast_limit(df, limit)
    if cap <= 0:
        return df.hint("shuffle_hash")
    size = measured_bytes(bound_by if bound_by is not None else df)
    if size > cap and bound_by is not None:
        size = measured_bytes(df)
    return F.broadcast(df) if size <= cap else df.hint("shuffle_hash")


def lookup_join(
    base: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    how: str = "left",
    limit: int | None = None,
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``base`` on ``base[k] == lookup[v]`` for each pair in ``on``.

    Keeps every base row for a left join; k matching lookup rows give k rows and
    a NULL key matches nothing. The lookup's join columns are dropped, so its other
    column names must not clash with the base's. ``bound_by`` is the table the
    lookup was projected from, measured instead of the lookup itself.
    """
    small = broadcast_if_small(lookup, limit, bound_by).alias("__lookup")
    big = base.alias("__base")
    cond = [F.col(f"__base.`{b}`") == F.col(f"__lookup.`{s}`") for b, s in on.items()]
    joined = big.join(small, on=cond, how=how)
    return joined.select(
        *[F.col(f"__base.`{c}`") for c in base.columns],
        *[F.col(f"__lookup.`{c}`") for c in lookup.columns if c not in on.values()],
    )


def _span(dim: DataFrame, key: str) -> tuple[int, int] | None:
    """The lowest and highest ``key`` if it is a whole number and none in between is missing, as with dense surrogate keys."""
    if not isinstance(dim.schema[key].dataType, T.IntegralType):
        return None
    low, high, n = dim.agg(F.min(key), F.max(key), F.count_distinct(key)).first()
    return (low, high) if n and high - low + 1 == n else None


def missing_references(
    fact: DataFrame,
    references: Sequence[tuple[str, DataFrame, str]],
    limit: int | None = None,
) -> DataFrame:
    """Fact rows whose key is NULL or absent from its dimension, for any of ``references``.

    Each reference is ``(fact_column, dimension, dimension_column)``. Each violating
    row appears once however many references it misses; repeated rows stay repeated.
    Keys without gaps are told by their lowest and highest, so the fact isn't shuffled
    for them however large the dimension. Other dimension keys are de-duplicated before they are
    joined, so a repeated one cannot multiply fact rows.
    """
    out = fact.alias("__fact")
    flags: list[Column] = []
    for i, (fact_col, dim, dim_col) in enumerate(references):
        span = _span(dim, dim_col) if isinstance(fact.schema[fact_col].dataType, T.IntegralType) else None
        if span:
            key = F.col(f"__fact.`{fact_col}`")
            flags.append(key.isNull() | ~key.between(*span))
            continue
        marker = f"__found{i}"
        keys = dim.select(F.col(dim_col).alias(f"__key{i}")).where(F.col(f"__key{i}").isNotNull()).distinct()
        keys = broadcast_if_small(keys.withColumn(marker, F.lit(True)), limit, bound_by=dim).alias(f"__keys{i}")
        out = out.join(keys, on=F.col(f"__fact.`{fact_col}`") == F.col(f"__keys{i}.__key{i}"), how="left")
        flags.append(F.col(f"__keys{i}.{marker}").isNull())
    missing = flags[0]
    for f in flags[1:]:
        missing = missing | f
    return out.filter(missing).select(*[F.col(f"__fact.`{c}`") for c in fact.columns])


def unmatched_keys(base: DataFrame, key: str, dim: DataFrame, dim_key: str, limit: int | None = None) -> DataFrame:
    """Rows of ``base`` whose ``key`` equals no ``dim_key`` (a left anti join); NULL keys included."""
    keys = dim.select(F.col(dim_key).alias("__dk")).where(F.col("__dk").isNotNull()).distinct()
    keys = broadcast_if_small(keys, limit, bound_by=dim).alias("__dim")
    return base.alias("__base").join(keys, on=F.col(f"__base.`{key}`") == F.col("__dim.__dk"), how="left_anti")
