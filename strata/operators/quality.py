"""Data-quality primitives: repeated keys, value lists, rule counts and samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import sort_columns


def duplicate_keys(df: DataFrame, keys: Sequence[str], flag_nulls: bool = False) -> DataFrame:
    """One ``(keys..., count)`` row per key occurring more than once.

    With ``flag_nulls`` a key with a NULL part is reported even when it occurs once.
    The count combines map-side, so a hot key does not skew the shuffle.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    cond = F.col("count") > 1
    if flag_nulls:
        for k in keys:
            cond = cond | F.col(k).isNull()
    return counted.filter(cond)


def distinct_values(df: DataFrame, cols: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Distinct values or tuples of ``cols``, NULL included, optionally sorted."""
    out = df.select(*cols).distinct()
    return out.orderBy(*sort_columns(order)) if order else out


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> dict[str, int]:
    """Number of rows breaking each rule, all rules of one table in a single pass.

    A rule is a predicate that is true for an offending row; a NULL result is not
    a violation.
    """
    if not rules:
        return {}
    row = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in rules.items()]).first()
    return {n: int(row[n]) for n in rules}


def sample_violations(df: DataFrame, n: int = 20, order: Sequence | None = None) -> DataFrame:
    """At most ``n`` offending rows, the first ``n`` in ``order`` when given (a top-k)."""
    return (df.orderBy(*sort_columns(order)) if order else df).limit(n)
