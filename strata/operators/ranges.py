"""Order-dependent operators that stay distributed: dense numbering, ranks and validity ranges.

A global ``row_number()`` or a ``lead`` over one huge key moves every row of the
window into a single task. These operators let Spark partition the rows by range
of their sort order, store them with the number of their range, work inside each
range in parallel, and stitch the ranges together with one small row per range. The
stored ranges don't change when an executor is lost and tasks run again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.ordering import sort_columns

#: Rows that one range holds, and so one task sorts, on average. Rows that share one
#: complete sort key stay together.
DEFAULT_ROWS_PER_RANGE = 1_000_000


def split_in_ranges(df: DataFrame, cols: Sequence[str], rows_per_range: int) -> tuple[DataFrame, int]:
    """``df`` stored with ``__range``, its range in the order of ``cols`` (ascending, NULLs first), and the number of ranges.

    ``df`` is computed once. Only its row count reaches the driver.
    """
    stored = df.checkpoint()
    ranges = math.ceil(stored.count() / rows_per_range)
    if ranges <= 1:
        return stored.withColumn("__range", F.lit(0)), 1
    parts = stored.repartitionByRange(ranges, *sort_columns(cols))
    return parts.withColumn("__range", F.spark_partition_id()).checkpoint(), ranges


def _rows_before(ranged: DataFrame, size) -> DataFrame:
    """For each range, the total ``size`` of the ranges before it: as many rows as there are ranges."""
    sizes = ranged.groupBy("__range").agg(size.alias("__size"))
    before = F.sum("__size").over(Window.orderBy("__range")) - F.col("__size")
    return F.broadcast(sizes.select("__range", before.alias("__before")))


def assign_surrogate_key(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Prepend a dense ``bigint`` key 1..N following ``order`` (ascending, NULLs first).

    Rows are numbered inside each range with ``row_number`` and shifted by the
    number of rows in earlier ranges. Rows equal in every ``order`` column may get
    their keys in either order.
    """
    ranged, ranges = split_in_ranges(df, order, rows_per_range)
    number = F.row_number().over(Window.partitionBy("__range").orderBy(*sort_columns(order))).cast("bigint")
    if ranges > 1:
        ranged = ranged.join(_rows_before(ranged, F.count(F.lit(1))), "__range")
        number = number + F.col("__before")
    return ranged.select(number.alias(name), *[F.col(f"`{c}`") for c in df.columns])


def count_lower(df: DataFrame, value: str, name: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Append the number of rows of ``df`` with a strictly lower ``value``; NULL is the lowest.

    Works on the distinct values with their counts, so equal values are one row however many there are.
    """
    ranged, ranges = split_in_ranges(df.groupBy(value).agg(F.count(F.lit(1)).alias("__n")), [value], rows_per_range)
    lower = F.sum("__n").over(Window.partitionBy("__range").orderBy(*sort_columns([value]))) - F.col("__n")
    if ranges > 1:
        ranged = ranged.join(_rows_before(ranged, F.sum("__n")), "__range")
        lower = lower + F.col("__before")
    values = broadcast_if_small(ranged.select(F.col(value).alias("__value"), lower.alias(name)))
    return df.join(values, F.col(value).eqNullSafe(F.col("__value")), "left").drop("__value")


def close_validity(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    tiebreak: Sequence[str],
    end: str,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    last: str | None = None,
) -> DataFrame:
    """Set ``end`` to the day before the next version's ``start`` within each key.

    Versions are ordered by ``start`` then ``tiebreak``, ascending with NULLs first.
    The last version of a key, and a version whose successor has a NULL start,
    get a NULL end; ``last`` may name a column to append that is true for the last
    version alone. A key holding more rows than one range is split over several
    ranges; the last version of a key inside a range takes its successor from the
    first version of the same key in the next range.
    """
    keys, within = list(keys), [start, *tiebreak]
    ranged, ranges = split_in_ranges(df, [*keys, *within], rows_per_range)
    w = Window.partitionBy("__range", *keys).orderBy(*sort_columns(within))
    following, final = F.lead(start).over(w), F.lead(F.lit(1)).over(w).isNull()
    local = ranged.withColumns({"__next": following, "__last": final})
    if ranges > 1:
        firsts = ranged.groupBy("__range", *keys).agg(F.min(F.struct(start)).alias("__first"))
        firsts = firsts.select(
            (F.col("__range") - 1).alias("__prev_range"), *[F.col(k).alias(f"__k_{k}") for k in keys], "__first"
        )
        same = [F.col("__range") == F.col("__prev_range")] + [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
        local = local.join(firsts, same, "left").withColumns(
            {
                "__next": F.when(F.col("__last"), F.col(f"__first.{start}")).otherwise(F.col("__next")),
                "__last": F.col("__last") & F.col("__first").isNull(),
            }
        )
    closed = F.date_sub("__next", 1).alias(end)
    return local.select(
        *[closed if c == end else F.col(f"`{c}`") for c in df.columns],
        *([] if end in df.columns else [closed]),
        *([F.col("__last").alias(last)] if last else []),
    )
