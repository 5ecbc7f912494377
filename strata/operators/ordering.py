"""Sort specifications shared by the window, dedup and numbering operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class By:
    """One sort key: a column name, its direction and where NULLs go."""

    name: str
    descending: bool = False
    nulls_last: bool = False

    def sort_column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def asc(name: str, nulls_last: bool = False) -> By:
    return By(name, False, nulls_last)


def desc(name: str, nulls_last: bool = True) -> By:
    return By(name, True, nulls_last)


def as_by(spec: By | str) -> By:
    return spec if isinstance(spec, By) else By(spec)


def sort_columns(specs) -> list[Column]:
    return [as_by(s).sort_column() for s in specs]


def _negated(c: Column, dtype: T.DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("decimal(38,0)") - F.unix_micros(c.cast("timestamp")).cast("decimal(38,0)")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(0).cast("decimal(38,0)") - c.cast("decimal(38,0)")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, T.BooleanType):
        return ~c
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported here")


def rank_fields(df: DataFrame, specs, prefix: str = "__r") -> list[Column]:
    """Struct fields whose ascending, NULL-first struct order equals the sort ``specs``.

    Spark orders structs field by field with NULL smallest; each key becomes a
    NULL-placement flag followed by the (possibly negated) value.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    for i, spec in enumerate(as_by(s) for s in specs):
        c = F.col(spec.name)
        flag = c.isNull() if spec.nulls_last else c.isNotNull()
        value = _negated(c, types[spec.name]) if spec.descending else c
        out.append(flag.alias(f"{prefix}{i}n"))
        out.append(value.alias(f"{prefix}{i}v"))
    return out
