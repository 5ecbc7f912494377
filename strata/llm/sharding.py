"""Shards that all hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash within their source. The row of rank r among n gets
the fractional rank (r - phase) / n, so each source is spread evenly over [0, 1). Sorted
by that fraction, any stretch of the corpus holds the sources in proportion, and cutting
the order into equal counts gives shards with the mixture.

Both rankings number rows within ranges of a uniform value (the hash, then the fraction)
and add the counts of the ranges before. No source, however large, is ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 200_000


def interleave_shards(rows: DataFrame, shards: int, source: Column, key: Column, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by one row at most. NULL is a source of its own. Rows with the same
    ``key`` are ordered by all their columns; only identical rows are interchangeable.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced. An empty input gives none.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    spark = rows.sparkSession
    keyed = rows.select(
        F.struct(*[rows[c] for c in rows.columns if c.lower() not in ("shard", "slot")]).alias("row"),
        F.xxhash64(source.isNull(), source).alias("source"),
        F.xxhash64(F.lit(seed), key).alias("order"),
    )
    total = rows.count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 4, total // ROWS_PER_RANGE)
    bits = ranges.bit_length()
    keyed = keyed.withColumn("range", F.shiftrightunsigned("order", 64 - bits))

    counts = keyed.groupBy("source", "range").agg(F.count("*").alias("n"))
    own = Window.partitionBy("source")
    counts = counts.select(
        F.col("source").alias("of"), F.col("range").alias("at"),
        (F.sum("n").over(own.orderBy("range")) - F.col("n")).alias("before"), F.sum("n").over(own).alias("size"),
    )
    tie = F.xxhash64("row")
    rank = F.row_number().over(Window.partitionBy("source", "range").orderBy("order", tie))
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("source")), 12) / F.lit(float(1 << 52))
    spread = (
        keyed.withColumn("rank", rank)
        .join(counts, (F.col("source") == F.col("of")) & (F.col("range") == F.col("at")))
        .select("row", "source", ((F.col("before") + F.col("rank") - phase) / F.col("size")).alias("fraction"))
        .withColumn("range", F.floor(F.col("fraction") * ranges))
    )

    # One row per range: few enough for one task at any size of the corpus.
    starts = spread.groupBy("range").agg(F.count("*").alias("n")).select(
        F.col("range").alias("at"), (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before")
    )
    rank = F.row_number().over(Window.partitionBy("range").orderBy("fraction", "source"))
    place = (F.col("before") + F.col("rank") - 1).alias("place")
    numbered = spread.withColumn("rank", rank).join(starts, F.col("range") == F.col("at")).select("row", place)
    shard = F.expr(f"(place * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return numbered.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
