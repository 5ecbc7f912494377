"""Relational databases over JDBC: partitioned table scans and full-table replacement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Scan ``table`` over JDBC.

    Without a partition column the scan is one task. With ``partition_column`` and
    its bounds the range is split into ``num_partitions`` strides read in parallel
    (rows outside the bounds still land in the first or last stride). Filters and
    column pruning on the result are pushed into the SQL sent to the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC scan needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def partition_bounds(spark: SparkSession, url: str, table: str, column: str, properties=None) -> tuple[int, int]:
    """Minimum and maximum of a numeric column, pushed down as one aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = read_jdbc(spark, url, query, properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
    truncate: bool = False,
) -> None:
    """Replace ``table`` with ``df``: drop (or truncate), create and insert.

    Each task inserts its partition in batches over its own connection;
    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (
        out.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", str(truncate).lower())
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
