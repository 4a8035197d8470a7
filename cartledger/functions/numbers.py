"""Number parsing with a zero fallback, record order and money rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: no spaces, points or other scripts.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# A floating literal as a JVM double parser accepts it: decimal digits with an
# optional point and exponent, or a hexadecimal significand with a binary
# exponent, each with an optional d/D/f/F suffix; or NaN or Infinity.
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEXADECIMAL = r"0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
FLOAT_TEXT = rf"\A[+-]?(?:NaN|Infinity|(?:{_DECIMAL}|{_HEXADECIMAL})[fFdD]?)\z"

# Leading and trailing characters up to U+0020, which the double parser ignores.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edge_controls(text: Column | str) -> Column:
    """Text without the leading and trailing characters up to U+0020."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def is_float_literal(text: Column | str) -> Column:
    """Whether text, edge controls ignored, is a floating literal (NULL for NULL)."""
    return strip_edge_controls(text).rlike(FLOAT_TEXT)


def int_or_zero(text: Column | str) -> Column:
    """A 32-bit integer, or 0 for blank, padded, fractional, overflowing or
    non-ASCII-digit text. Leading zeros and a sign are allowed."""
    t = _col(text)
    return F.coalesce(F.when(t.rlike(INTEGER_TEXT), t.try_cast("int")), F.lit(0))


def double_or_zero(text: Column | str) -> Column:
    """A double, or 0.0 for anything that is not a floating literal.

    Surrounding control characters and spaces are ignored. ``1.5e3``,
    ``0x1p3`` and ``12d`` parse; ``inf``, ``nan``, ``n/a`` and blank give 0.0,
    while the exact spellings ``NaN`` and ``Infinity`` are kept.
    """
    t = strip_edge_controls(text)
    return F.coalesce(F.when(t.rlike(FLOAT_TEXT), t.try_cast("double")), F.lit(0.0))


def whole_number(text: Column | str) -> Column:
    """A signed 64-bit whole number, or NULL when the text is not one."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def round_money(amount: Column | str) -> Column:
    """Round money to cents as the reports do: the exact binary value half up to
    ten places, then half up to two. NaN, infinite and over-long amounts give NULL.

    A cast to decimal would round the printed form instead, so the amount is split
    into whole numbers, each of them exact.
    """
    a = _col(amount)
    size = F.when(F.abs(a) < 1e28, F.abs(a))
    high = F.floor(size / 2.0 ** 53)
    rest = size - high * F.lit(2.0 ** 53)
    whole = F.floor(rest)
    part = rest - whole
    # A part rounds up to the next cent from 0.00499999995 above the last one.
    below = F.floor(part * 100)
    scaled = (part * 2.0 ** 60).cast("bigint").cast("decimal(19,0)") * F.lit(Decimal(2 * 10 ** 10))
    limit = (below.cast("decimal(5,0)") * F.lit(Decimal(2 * 10 ** 8))
             + F.lit(Decimal(10 ** 8 - 1))) * F.lit(Decimal(2 ** 60))
    cents = (below + (scaled >= limit).cast("int")).cast("decimal(3,0)") * F.lit(Decimal("0.01"))
    units = (high.cast("decimal(13,0)") * F.lit(Decimal(2 ** 53)) + whole.cast("decimal(16,0)"))
    money = (units.cast("decimal(28,0)") + cents).cast("decimal(31,2)")
    return F.when(a < 0, -money).otherwise(money)
