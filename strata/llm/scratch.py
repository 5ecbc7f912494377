"""Tables that a job needs only while it runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def scratch_table(spark: SparkSession, prefix: str) -> Iterator[str]:
    """A fresh table name; the table stored under it is dropped at the end, also after a failure."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
