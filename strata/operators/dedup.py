"""Keep one row per key, and find rows delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.ordering import rank_fields


def keep_latest(df: DataFrame, keys: Sequence[str], order) -> DataFrame:
    """One whole row per key: the first row in ``order``.

    Written as a grouped ``min`` over a struct of the sort keys and the row, not as
    a window: the aggregate combines map-side, so a key that holds a large share
    of all rows is reduced to one row per input partition before the shuffle and
    never lands whole in one task. Ties on every sort key are broken by the
    remaining columns, so the result does not depend on partitioning.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ranks = rank_fields(df, order)
    best = F.min(F.struct(*ranks, *[F.col(c) for c in payload])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each distinct row that occurs more than once, with its number of copies.

    Grouping treats NULL as equal to NULL and compares strings exactly. Counts
    combine map-side, so a row copied a huge number of times does not skew a task.
    Most rows occur once; they are told by the hash of the row, and only rows whose
    hash occurs again are grouped whole.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    code = F.xxhash64(*columns)
    again = df.groupBy(code.alias("__code")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__code").checkpoint()
    rows = df.join(broadcast_if_small(again), code == F.col("__code"), "left_semi")
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)
