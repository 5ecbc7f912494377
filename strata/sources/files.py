"""Typed scans of source extracts, bound to a declared schema by position."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Headered CSV scan with a declared schema, in permissive mode.

    The header is skipped, never matched: fields bind by position. Empty or
    unparsable fields become NULL, short rows are padded with NULL, extra fields
    are dropped and padding inside strings is kept.
    """
    opts = {
        "header": "true",
        "mode": "PERMISSIVE",
        "enforceSchema": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
    }
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.schema(schema).options(**opts).csv(path)


def bind_positional(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast ``df``'s columns, by position, to ``schema``.

    Missing trailing columns become NULL and extra columns are dropped, as a
    positional CSV scan would do.
    """
    cols = df.columns
    out = []
    for i, field in enumerate(schema.fields):
        src = F.col(f"`{cols[i]}`") if i < len(cols) else F.lit(None)
        out.append(src.cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_source(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read one extract in ``fmt`` ('csv', 'parquet', 'orc' or 'json') with ``schema``."""
    if fmt == "csv":
        return read_csv(spark, path, schema, **options)
    if fmt == "json":  # fields have names and no order
        return spark.read.schema(schema).options(**options).json(path)
    return bind_positional(spark.read.options(**options).format(fmt).load(path), schema)


def add_lineage(df: DataFrame, at: _dt.datetime, source: str) -> DataFrame:
    """Append the load time and the configured location of the extract.

    Every row gets the same two values: ``ingestion_timestamp = at`` and
    ``source`` = the label, not the path of each file.
    """
    return df.withColumns(
        {
            "ingestion_timestamp": F.lit(at).cast("timestamp"),
            "source": F.lit(source).cast("string"),
        }
    )
