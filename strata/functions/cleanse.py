"""Column expressions that cleanse raw values.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so the work stays inside whole-stage code generation. None of them
raise under ANSI mode: invalid input becomes NULL instead.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def is_padded(c: ColumnOrName) -> Column:
    """True when the value has a leading or trailing space; NULL stays NULL."""
    c = _col(c)
    return c != F.trim(c)


def is_blank(c: ColumnOrName) -> Column:
    """True for an empty or all-space string, False otherwise (NULL gives False)."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(False))


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Closed vocabulary: trim, upper-case and look the code up.

    Anything that is not a key of ``mapping``, NULL included, becomes ``default``.
    Several codes may share one label.
    """
    code = F.upper(F.trim(_col(c)))
    out = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def normalize_aliases(c: ColumnOrName, mapping: Mapping[str, str], blank: str = "n/a") -> Column:
    """Open vocabulary: trim, then a case-sensitive lookup.

    Blank or NULL becomes ``blank``; a value that is not a key passes through trimmed.
    """
    t = F.trim(_col(c))
    out = F.when(t.isNull() | (t == F.lit("")), F.lit(blank))
    for key, label in mapping.items():
        out = out.when(t == F.lit(key), F.lit(label))
    return out.otherwise(t)


def category_id(key: ColumnOrName, length: int = 5) -> Column:
    """Category id from a composite product key: its first characters, '-' made '_'."""
    return F.regexp_replace(F.substring(_col(key), 1, length), "-", "_")


def key_suffix(key: ColumnOrName, start: int = 7, length: int = 100) -> Column:
    """Product number from a composite key: up to ``length`` characters from ``start``."""
    return F.substring(_col(key), start, length)


def fill_default(c: ColumnOrName, value) -> Column:
    """NULL becomes ``value``; every other value, negatives included, is kept."""
    return F.coalesce(_col(c), F.lit(value))


def parse_int_date(c: ColumnOrName) -> Column:
    """Date written as a yyyyMMdd integer such as 20120229.

    0, a number that does not have eight digits, or an impossible date (month 13,
    30 February) gives NULL. Integer arithmetic on the first day of the month, so no
    text is formatted or parsed per row. The expression is short because reports repeat it in
    filters, and the JVM leaves methods interpreted that have grown too long.
    """
    v = _col(c).cast("int")
    month = (F.floor(v / F.lit(100)) % 100).cast("int")
    first = F.make_date(F.floor(v / F.lit(10000)).cast("int"), F.when(month.between(1, 12), month), F.lit(1))
    day = v % 100
    valid = v.between(10000101, 99991231) & (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.date_add(first, day - 1))


def repair_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Line amount made consistent with quantity and price.

    If the amount is NULL, not positive, or differs from ``qty * abs(price)``, it
    becomes ``qty * abs(price)`` (NULL when either is NULL). A comparison with NULL
    counts as no difference, so a positive amount survives a NULL quantity or price.
    The product is computed in 64 bits, so it never overflows.
    """
    a = _col(amount).cast("bigint")
    expected = _col(qty).cast("bigint") * F.abs(_col(price).cast("bigint"))
    return F.when(
        a.isNull() | (a <= F.lit(0)) | (a != expected),
        expected,
    ).otherwise(a)


def derive_unit_price(repaired_amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Unit price as a double: the given price, or ``amount / qty`` when it is NULL or not positive.

    Takes the amount already repaired by ``repair_amount``. A quantity of 0 gives NULL.
    """
    p = _col(price)
    return F.when(
        p.isNull() | (p <= F.lit(0)),
        F.try_divide(_col(repaired_amount).cast("double"), _col(qty).cast("double")),
    ).otherwise(p.cast("double"))


def strip_prefix(c: ColumnOrName, prefix: str, keep: int = 99) -> Column:
    """Remove one leading, case-sensitive ``prefix``, keeping at most ``keep`` characters."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, keep)).otherwise(c)


def strip_separators(c: ColumnOrName, chars: str = "-") -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def null_future_dates(c: ColumnOrName, as_of: _dt.date) -> Column:
    """A date after ``as_of`` becomes NULL; ``as_of`` itself and older dates are kept."""
    c = _col(c)
    return F.when(c <= F.lit(as_of), c)


def prefer_source(primary: ColumnOrName, *fallbacks: ColumnOrName, unknown: str = "n/a") -> Column:
    """First value that is known: ``primary`` unless it is NULL or ``unknown``, then each fallback."""
    return F.coalesce(
        F.nullif(_col(primary), F.lit(unknown)),
        *[_col(f) for f in fallbacks],
        F.lit(unknown),
    )
