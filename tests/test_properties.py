"""Properties checked against brute-force Python versions of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartledger.functions import double_or_zero, int_or_zero, split_fields
from cartledger.operators import cells, users
from cartledger.sources import tables

ALPHABET = "0123456789+-.,eExXpPdDfFaANnIity \t٥"

FLOAT_LITERAL = re.compile(
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)")


def split_like_the_line_parser(value: str) -> list[str]:
    """Cut at every comma and drop trailing empty fields; no comma keeps the value."""
    if "," not in value:
        return [value]
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int_like_the_line_parser(text: str) -> int:
    if re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        number = int(text)
        if -2 ** 31 <= number < 2 ** 31:
            return number
    return 0


def double_like_the_line_parser(text: str) -> float:
    core = text.strip("".join(chr(c) for c in range(0x21)))
    if not FLOAT_LITERAL.fullmatch(core):
        return 0.0
    body = core.rstrip("fFdD") if not core.endswith(("NaN", "Infinity")) else core
    sign = -1.0 if body.startswith("-") else 1.0
    unsigned = body.lstrip("+-")
    if unsigned == "NaN":
        return math.nan
    if unsigned == "Infinity":
        return sign * math.inf
    if unsigned[:2] in ("0x", "0X"):
        return sign * float.fromhex(unsigned)
    return float(body)


def evaluate(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.r for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=60))
def test_split_fields_matches_brute_force(spark, values):
    assert evaluate(spark, split_fields, values) == [split_like_the_line_parser(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=ALPHABET, max_size=12),
                          st.integers(-2 ** 33, 2 ** 33).map(str)), min_size=1, max_size=60))
def test_int_or_zero_matches_brute_force(spark, values):
    assert evaluate(spark, int_or_zero, values) == [int_like_the_line_parser(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=ALPHABET, max_size=12),
                          st.floats(allow_nan=False).map(repr),
                          st.floats(allow_nan=False).map(float.hex)), min_size=1, max_size=60))
def test_double_or_zero_matches_brute_force(spark, values):
    got = evaluate(spark, double_or_zero, values)
    want = [double_like_the_line_parser(v) for v in values]
    for g, w, v in zip(got, want, values):
        assert (math.isnan(g) and math.isnan(w)) or g == w, v


def test_cells_round_trip_exactly(spark, odd):
    """Exporting rows as cells and importing them gives the rows back."""
    rows = tables.user_summary(spark, odd)
    # The store stamps each written cell with a version; one write, one version.
    back = cells.cells_to_rows(cells.rows_to_cells(rows).withColumn("version", F.lit(1)))
    original = rows.withColumn("user_id", F.col("user_id").cast("int"))
    # Users whose every column is NULL leave no cell, so they cannot come back.
    has_cell = F.lit(False)
    for c in original.columns[1:]:
        has_cell = has_cell | F.col(c).isNotNull()
    original = original.where(has_cell)
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_last_running_total_equals_user_totals(spark, sf001):
    sales = tables.sale_details(spark, sf001)
    running = users.running_user_totals(sales)
    last = running.groupBy("user_id").agg(F.max_by(F.struct("money_spend", "no_of_purchase"),
                                                   "seq").alias("t"))
    totals = users.user_totals(sales)
    joined = last.join(totals, "user_id")
    assert joined.count() == totals.count()
    assert joined.where((F.abs(F.col("t.money_spend") - F.col("money_spend")) > 1e-6)
                        | (F.col("t.no_of_purchase") != F.col("no_of_purchase"))).count() == 0


def round_like_the_reports(amount: float):
    """Exact binary value, half up to ten places, then half up to cents."""
    from decimal import ROUND_HALF_UP, Decimal
    if math.isnan(amount) or math.isinf(amount):
        return None
    ten = Decimal(amount).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
    return ten.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.floats(-1e12, 1e12),
                          st.integers(-10 ** 9, 10 ** 9).map(lambda c: c / 1000),
                          st.sampled_from([math.nan, math.inf, -math.inf])),
                min_size=1, max_size=60))
def test_round_money_matches_exact_decimal_rounding(spark, amounts):
    from cartledger.functions import round_money
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "i int, v double")
    got = [r.r for r in df.select("i", round_money("v").alias("r")).orderBy("i").collect()]
    for amount, value in zip(amounts, got):
        assert value == round_like_the_reports(amount), amount


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(
    st.integers(-2 ** 31, 2 ** 31 - 1),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    st.one_of(st.none(), st.integers(-2 ** 63, 2 ** 63 - 1))),
    min_size=1, max_size=30, unique_by=lambda r: r[0]))
def test_cells_round_trip_generated_rows(spark, generated):
    rows = [(uid, text, text, num, text, text, num, money, count)
            for uid, text, num, money, count in generated]
    schema = ("user_id int, gender string, age string, occupation int, city_category string, "
              "stay_in_current_city_years string, marital_status int, money_spend double, "
              "no_of_purchase bigint")
    df = spark.createDataFrame(rows, schema)
    back = {r.user_id: r for r in cells.cells_to_rows(
        cells.rows_to_cells(df).withColumn("version", F.lit(1))).collect()}
    for row in rows:
        if all(v is None for v in row[1:]):
            assert row[0] not in back
            continue
        got = back[row[0]]
        for want, have in zip(row, got):
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(have)
            elif isinstance(want, float):
                assert have == want and math.copysign(1, have) == math.copysign(1, want)
            else:
                assert have == want


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([1, 2, 3]), st.just(7)),
                          st.integers(0, 10 ** 6), st.integers(-50, 50)),
                min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 9))
def test_chunked_running_aggregates_match_brute_force(spark, rows, chunks):
    """Random keys (a hot one and NULL among them) over a random number of chunks."""
    from cartledger.operators.ordered import previous_in_group, running_aggregates
    df = spark.createDataFrame(rows, "k int, o bigint, v bigint")
    sums = {(r.k, r.o): (r.s, r.n) for r in running_aggregates(
        df, ["k"], ["o"], {"s": ("sum", "v"), "n": ("count", None)}, True, chunks).collect()}
    maxes = {(r.k, r.o): r.m for r in running_aggregates(
        df, ["k"], ["o"], {"m": ("max", "v")}, False, chunks).collect()}
    prev = {(r.k, r.o): r.p for r in previous_in_group(df, ["k"], ["o"], "v", "p",
                                                       chunks).collect()}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, items in by_key.items():
        items.sort()
        total, earlier_max, last = 0, None, None
        for i, (o, v) in enumerate(items):
            total += v
            assert sums[(k, o)] == (total, i + 1)
            assert maxes[(k, o)] == earlier_max
            assert prev[(k, o)] == last
            earlier_max = v if earlier_max is None else max(earlier_max, v)
            last = v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["F", "M", "f"]),
                          st.sampled_from(["0-17", "26-35"]), st.floats(-100, 100)),
                min_size=1, max_size=60))
def test_user_totals_match_brute_force(spark, sales):
    rows = [(seq, u, g, a, 1, "A", "1", 0, p) for seq, (u, g, a, p) in enumerate(sales)]
    schema = ("seq bigint, user_id int, gender string, age string, occupation int, "
              "city_category string, stay_in_current_city_years string, marital_status int, "
              "purchase double")
    got = {r.user_id: r for r in users.user_totals(spark.createDataFrame(rows, schema)).collect()}
    for user in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == user]
        latest = max(mine, key=lambda r: r[0])
        assert got[user].no_of_purchase == len(mine)
        assert math.isclose(got[user].money_spend, sum(r[8] for r in mine), abs_tol=1e-9)
        assert (got[user].gender, got[user].age) == (latest[2], latest[3])
