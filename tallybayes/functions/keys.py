"""Expressions for the '@'-joined compound keys and values of the key/value layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "@"

# Largest value a 32-bit signed integer holds, and the span a wrapped count lost.
INT32_MAX = 2147483647
INT32_SPAN = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_first_at(c: Column | str) -> Column:
    """Text before the first '@', or the whole text when there is none."""
    return F.substring_index(_col(c), KEY_SEPARATOR, 1)


def after_first_at(c: Column | str) -> Column:
    """Text after the first '@', or NULL when there is none."""
    x = _col(c)
    pos = F.instr(x, KEY_SEPARATOR)
    return F.when(pos > 0, F.substr(x, pos + 1))


def after_first_at_or_empty(c: Column | str) -> Column:
    """Text after the first '@', or '' when there is none."""
    return F.coalesce(after_first_at(c), F.lit(""))


def before_last_at(c: Column | str) -> Column:
    """Text before the last '@', or the whole text when there is none."""
    x = _col(c)
    tail = F.substring_index(x, KEY_SEPARATOR, -1)
    return F.when(
        F.instr(x, KEY_SEPARATOR) > 0,
        F.substr(x, F.lit(1), F.length(x) - F.length(tail) - 1),
    ).otherwise(x)


def after_last_at(c: Column | str) -> Column:
    """Text after the last '@', or NULL when there is none."""
    x = _col(c)
    return F.when(F.instr(x, KEY_SEPARATOR) > 0, F.substring_index(x, KEY_SEPARATOR, -1))


def join_at(*cols: Column | str) -> Column:
    """Join parts with '@'."""
    return F.concat_ws(KEY_SEPARATOR, *[_col(c) for c in cols])


def unwrap_int32(c: Column | str) -> Column:
    """Read a count stored as a 32-bit integer that may have wrapped past 2^31-1."""
    x = _col(c).cast("bigint")
    return F.when(x < 0, x + F.lit(INT32_SPAN)).otherwise(x)
