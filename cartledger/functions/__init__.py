"""Scalar Column expressions: line splitting, number parsing, money rounding,
declared-length text and the byte encodings of the per-user store.

Every function here builds a native Spark expression, so it runs inside
whole-stage code generation on the executors and works the same on batch and
streaming DataFrames.
"""

from cartledger.functions.cells import (decode_double, decode_int, decode_long, decode_text,
                                        encode_double, encode_int, encode_long, encode_text)
from cartledger.functions.numbers import double_or_zero, int_or_zero, round_money, whole_number
from cartledger.functions.text import bounded, field, split_fields, strip_carriage_return

__all__ = [
    "bounded", "decode_double", "decode_int", "decode_long", "decode_text", "double_or_zero",
    "encode_double", "encode_int", "encode_long", "encode_text", "field", "int_or_zero",
    "round_money", "split_fields", "strip_carriage_return", "whole_number",
]
