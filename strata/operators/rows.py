"""Row-level operators: projections and filters that need no shuffle."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("ingestion_timestamp", "source")


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from ``cols``; other columns untouched."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (pushed down to the scan when possible)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each column by its default; other values, negatives included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def restamp_audit(df: DataFrame, at: _dt.datetime, drop: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Drop the bronze lineage columns and append ``dwh_create_date = at``."""
    kept = [c for c in df.columns if c not in drop and c != "dwh_create_date"]
    return df.select(*kept, F.lit(at).cast("timestamp").alias("dwh_create_date"))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions whose validity range is still open (NULL end)."""
    return df.filter(F.col(end).isNull())


def conform_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename to business names: ``{new_name: source column or expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])
