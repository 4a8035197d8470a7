"""Byte encodings of the per-user store's cells, as native expressions.

Integers are 4-byte and longs 8-byte big-endian two's complement, doubles
the 8 big-endian bytes of their IEEE 754 bits, and text its UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_long(value: Column | str) -> Column:
    """8 big-endian bytes of a 64-bit integer."""
    return F.unhex(F.lpad(F.hex(_col(value).cast("bigint")), 16, "0"))


def encode_int(value: Column | str) -> Column:
    """4 big-endian bytes of a 32-bit integer."""
    return F.unhex(F.substring(F.lpad(F.hex(_col(value).cast("bigint")), 16, "0"), 9, 8))


def encode_double(value: Column | str) -> Column:
    """8 big-endian bytes of a double's IEEE 754 bits."""
    bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"),
                           _col(value).cast("double"))
    return F.when(_col(value).isNotNull(), encode_long(bits.cast("bigint")))


def encode_text(value: Column | str) -> Column:
    """UTF-8 bytes of a string."""
    return _col(value).cast("binary")


def decode_int(data: Column | str) -> Column:
    """A 4-byte big-endian signed integer; NULL for any other length."""
    d = _col(data)
    unsigned = F.conv(F.hex(d), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(d) == 4, signed.cast("int"))


def decode_long(data: Column | str) -> Column:
    """An 8-byte big-endian signed integer; NULL for any other length."""
    d = _col(data)
    return F.when(F.octet_length(d) == 8, F.conv(F.hex(d), 16, -10).cast("bigint"))


def decode_double(data: Column | str) -> Column:
    """An 8-byte big-endian IEEE 754 double; NULL for any other length."""
    d = _col(data)
    bits = F.conv(F.hex(d), 16, -10).cast("bigint")
    value = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits)
    return F.when(F.octet_length(d) == 8, value.cast("double"))


def decode_text(data: Column | str) -> Column:
    """The whole cell read as UTF-8 text."""
    return _col(data).cast("string")
