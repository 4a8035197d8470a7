"""Scalar expressions: splitting, number parsing, rounding, declared lengths, cell bytes."""

from __future__ import annotations

import decimal
import math

import pytest
from pyspark.sql import functions as F

from cartledger.functions import (bounded, decode_double, decode_int, decode_long, double_or_zero,
                                  encode_double, encode_int, encode_long, int_or_zero,
                                  round_money, split_fields, strip_carriage_return, whole_number)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value, fields", [
    ("a,b,c", ["a", "b", "c"]),
    ("a,b,,", ["a", "b"]),
    ("a,,b", ["a", "", "b"]),
    ("", [""]),
    ("abc", ["abc"]),
    (",,,", []),
    (",a", ["", "a"]),
    ('1,"P,Q",F', ["1", '"P', 'Q"', "F"]),
    ("a,b,\r", ["a", "b", "\r"]),
    ("x, ", ["x", " "]),
])
def test_split_fields(spark, value, fields):
    assert one(spark, split_fields, value) == fields


def test_split_fields_null(spark):
    assert one(spark, split_fields, None) is None


@pytest.mark.parametrize("text, number", [
    ("+5", 5), ("007", 7), ("-12", -12), (" 5", 0), ("5 ", 0), ("5.0", 0), ("", 0), ("4+", 0),
    ("2147483647", 2147483647), ("2147483648", 0), ("-2147483648", -2147483648),
    ("1e3", 0), ("٥", 0), ("abc", 0), (None, 0),
])
def test_int_or_zero(spark, text, number):
    assert one(spark, int_or_zero, text) == number


@pytest.mark.parametrize("text, amount", [
    ("+5", 5.0), ("007", 7.0), (" 5", 5.0), ("5 \t", 5.0), ("5.0", 5.0), ("", 0.0), ("4+", 0.0),
    ("2147483648", 2147483648.0), ("1e3", 1000.0), ("12d", 12.0), ("0x1p3", 8.0),
    ("1.5e3", 1500.0), ("nan", 0.0), ("inf", 0.0), ("n/a", 0.0), ("NULL", 0.0),
    ("٥", 0.0), ("-20", -20.0), ("1.", 1.0), (".5", 0.5), ("1.1f", 1.1),
    ("0X1.8P1", 3.0), ("Infinity", math.inf), ("-Infinity", -math.inf),
])
def test_double_or_zero(spark, text, amount):
    assert one(spark, double_or_zero, text) == amount


def test_double_or_zero_nan(spark):
    assert math.isnan(one(spark, double_or_zero, "NaN"))


@pytest.mark.parametrize("text, seq", [("1", 1), ("+7", 7), ("-3", -3), ("x", None),
                                       (" 1", None), ("99999999999999999999", None)])
def test_whole_number(spark, text, seq):
    assert one(spark, whole_number, text) == seq


@pytest.mark.parametrize("amount, money", [
    (1.005, "1.01"), (5000000.005, "5000000.00"), (-2.0 ** 80, f"-{2 ** 80}.00"), (-1.005, "-1.01"), (1.00499999999999, "1.01"), (2.675, "2.68"),
    (130.25, "130.25"), (0.0, "0.00"), (float("nan"), None), (float("inf"), None), (None, None),
])
def test_round_money(spark, amount, money):
    got = one(spark, round_money, amount, "v double")
    assert got == (None if money is None else decimal.Decimal(money))


def test_round_money_type(spark):
    df = spark.createDataFrame([(1.0,)], "v double").select(round_money("v").alias("m"))
    assert df.schema["m"].dataType.simpleString() == "decimal(31,2)"


@pytest.mark.parametrize("text, n, cut", [("10 years", 5, "10 ye"), ("4+ ", 5, "4+ "),
                                          ("éééééé", 5,
                                           "ééééé"), (None, 5, None)])
def test_bounded(spark, text, n, cut):
    assert one(spark, lambda c: bounded(c, n), text) == cut


def test_strip_carriage_return(spark):
    assert one(spark, strip_carriage_return, "a,b\r") == "a,b"
    assert one(spark, strip_carriage_return, "a\r\r") == "a\r"
    assert one(spark, strip_carriage_return, "a") == "a"


@pytest.mark.parametrize("value", [0, 1, -1, 2147483647, -2147483648, 1000001])
def test_int_cells_round_trip(spark, value):
    df = spark.createDataFrame([(value,)], "v int").select(encode_int("v").alias("b"))
    row = df.select("b", decode_int("b").alias("back")).first()
    assert bytes(row.b) == value.to_bytes(4, "big", signed=True)
    assert row.back == value


@pytest.mark.parametrize("value", [0, 7, -1, 2 ** 62, -(2 ** 63)])
def test_long_cells_round_trip(spark, value):
    df = spark.createDataFrame([(value,)], "v bigint").select(encode_long("v").alias("b"))
    row = df.select("b", decode_long("b").alias("back")).first()
    assert bytes(row.b) == value.to_bytes(8, "big", signed=True)
    assert row.back == value


@pytest.mark.parametrize("value", [0.0, 1.5, -130.25, 1e300, 5e-324, math.inf])
def test_double_cells_round_trip(spark, value):
    import struct
    df = spark.createDataFrame([(value,)], "v double").select(encode_double("v").alias("b"))
    row = df.select("b", decode_double("b").alias("back")).first()
    assert bytes(row.b) == struct.pack(">d", value)
    assert row.back == value


def test_wrong_length_cells_are_null(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x01\x02"),)], "b binary")
    row = df.select(decode_int("b").alias("i"), decode_long("b").alias("l"),
                    decode_double("b").alias("d")).first()
    assert (row.i, row.l, row.d) == (None, None, None)
