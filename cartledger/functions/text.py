"""Text expressions for sale lines and stored strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """Split a sale line into its comma-separated fields.

    Every comma splits; quotes are ordinary characters and nothing is trimmed.
    Trailing empty fields are dropped, so ``a,b,,`` has two fields, a value
    without a comma is a one-element list of itself (even when empty), and a
    value of commas only is an empty list. NULL stays NULL.
    """
    v = _col(value)
    return (F.when(v.rlike(r"\A,+\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(v, r",+\z", ""), ",", -1)))


def field(fields: Column | str, position: int) -> Column:
    """The field at a 0-based position, or NULL past the end of the line."""
    return F.get(_col(fields), position)


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def bounded(text: Column | str, length: int) -> Column:
    """Text cut to a declared length in Unicode code points; NULL stays NULL."""
    return F.substring(_col(text), 1, length)
