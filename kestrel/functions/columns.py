"""Scalar column functions, all composed from built-in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_unit(key: str | Column, prefix: str = "0:") -> Column:
    """A reproducible number in [0, 1) from a key.

    The first 8 hex digits of md5(prefix || key), read as an unsigned 32-bit
    integer and divided by 2^32. It depends only on the key, so a row keeps its
    value however the table is partitioned or grown.
    """
    text = F.concat(F.lit(prefix), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def string_length(c: str | Column) -> Column:
    """Length in characters; null stays null."""
    return F.length(_col(c))


def map_codes(c: str | Column, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Maps fixed values to integer codes; other values and null take ``default``."""
    expr = None
    for value, code in mapping.items():
        cond = _col(c) == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def contains_flag(c: str | Column, needle: str) -> Column:
    """1 when the text contains ``needle``, else 0; null text gives 0."""
    return F.coalesce(_col(c).contains(needle), F.lit(False)).cast("int")


def epoch_seconds_to_ntz(c: str | Column) -> Column:
    """Epoch seconds (UTC) as a timestamp without time zone, independent of the session time zone."""
    return F.timestamp_add("SECOND", _col(c), _epoch_ntz())


def ntz_to_epoch_seconds(c: str | Column) -> Column:
    """Timestamp without time zone back to whole epoch seconds."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(c))


def epoch_seconds_to_date(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional seconds for timestamps without time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def parse_dates(c: str | Column, fmt: str = "d/M/yyyy") -> Column:
    """Types a date string; text that does not fit the format gives null."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(fmt)))


def is_half_star(c: str | Column) -> Column:
    """True for a rating on the half-star scale 0.5, 1.0, ..., 5.0."""
    x = _col(c)
    return x.isNotNull() & (x >= 0.5) & (x <= 5.0) & ((x * 2) == F.floor(x * 2))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clips a number to [lo, hi]."""
    return F.least(F.greatest(_col(c), F.lit(lo)), F.lit(hi))


def vector_dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length numeric arrays, in double precision."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance of two equal-length numeric arrays, in double precision."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
