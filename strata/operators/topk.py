"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based ``rank``.

    A ``row_number`` filtered to ``<= k`` lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most ``k`` rows per group and
    a group holding most of the data is not sorted in one task. ``order`` must be
    total for the result to be deterministic.
    """
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, ranked 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps ``k`` rows);
    the rank is then numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank, F.row_number().over(w))
