"""The hand-checked feed through parsing, per-user totals and every report."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cartledger.operators import parse, reports, users
from tests.fixtures import GOLDEN_RUNNING, GOLDEN_USERS, golden_messages


@pytest.fixture(scope="module")
def sales(spark):
    return parse.parse_sales(golden_messages(spark))


@pytest.fixture(scope="module")
def user_table(sales):
    return users.user_totals(sales)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parse(sales):
    got = {r.seq: r for r in sales.collect()}
    assert len(got) == 8
    assert got[1].product_category_2 == 0 and got[1].purchase == 100.0
    assert got[6].occupation == 0 and got[6].purchase == 0.0 and got[6].user_id == 104
    assert got[8].purchase == -20.0


def test_user_sales(user_table):
    assert rows(user_table) == GOLDEN_USERS


def test_latest_profile_is_taken_whole(sales):
    got = rows(users.latest_user_profile(sales))
    assert got == [u[:7] for u in GOLDEN_USERS]


def test_running_totals(sales):
    assert rows(users.running_user_totals(sales, partitions=3)) == GOLDEN_RUNNING


def test_sql_reports(user_table):
    assert rows(reports.users_by_gender(user_table)) == [("F", 2), ("M", 2)]
    assert rows(reports.users_by_age_gender(user_table)) == [
        ("0-17", "F", 1), ("26-35", "M", 2), ("55+", "F", 1)]
    assert rows(reports.spend_by_age(user_table)) == [
        ("0-17", Decimal("130.25"), 1), ("26-35", Decimal("450.00"), 2), ("55+", Decimal("0.00"), 1)]
    assert rows(reports.spend_by_city(user_table)) == [
        ("A", Decimal("130.25"), 1), ("B", Decimal("450.00"), 2), ("C", Decimal("0.00"), 1)]
    assert rows(reports.spend_by_marital_status(user_table)) == [
        (0, 2, Decimal("280.25"), 2), (1, 2, Decimal("300.00"), 2)]
    assert rows(reports.spend_by_stay_years(user_table)) == [
        ("0", Decimal("300.00"), 1), ("1", Decimal("150.00"), 1), ("2", Decimal("130.25"), 1),
        ("4+", Decimal("0.00"), 1)]


def test_worksheets(user_table):
    assert rows(reports.view_age_money(user_table)) == [
        ("0-17", 130.25), ("26-35", 450.0), ("55+", 0.0)]
    assert rows(reports.view_city_age_money(user_table)) == [
        ("A", "0-17", 130.25), ("B", "26-35", 450.0), ("C", "55+", 0.0)]
    assert rows(reports.view_city_money(user_table)) == [("A", 130.25), ("B", 450.0), ("C", 0.0)]
    assert rows(reports.view_marital_age_gender_purchases(user_table)) == [
        (0, "0-17", "F", 3), (0, "26-35", "M", 2), (1, "26-35", "M", 2), (1, "55+", "F", 1)]
    assert rows(reports.view_stay_purchases(user_table)) == [
        ("0", 2), ("1", 2), ("2", 3), ("4+", 1)]


def test_dashboard_panels_equal_the_worksheets(user_table):
    board = reports.dashboard(user_table)
    by_panel = {}
    for r in board.collect():
        by_panel.setdefault(r.panel, []).append(r)
    assert sorted((r.age, r.money_spend) for r in by_panel["age_money"]) == rows(
        reports.view_age_money(user_table))
    assert sorted((r.city_category, r.age, r.money_spend) for r in by_panel["city_age_money"]) \
        == rows(reports.view_city_age_money(user_table))
    assert sorted((r.city_category, r.money_spend) for r in by_panel["city_money"]) == rows(
        reports.view_city_money(user_table))
    assert sorted((r.marital_status, r.age, r.gender, r.no_of_purchase)
                  for r in by_panel["marital_age_gender_purchases"]) == rows(
        reports.view_marital_age_gender_purchases(user_table))


def test_valid_plus_rejected_is_every_message(spark):
    lines = ["1,P,F,55+,1,A,1,0,1,2,3,", "1,P,F", "", "1,P,F,55+,1,A,1,0,1,2,3, ",
             "1,P,F,55+,1,A,1,0,1,2,3,9,extra", None]
    messages = golden_messages(spark, lines)
    parsed = parse.parse_sales(messages).count()
    rejected = {r.offset: r.reason for r in parse.reject_short_lines(messages).collect()}
    assert parsed + len(rejected) == len(lines)
    assert rejected == {0: "short_line", 1: "short_line", 2: "short_line", 5: "null_value"}


def test_strict_mode_fails_on_a_short_line(spark):
    from pyspark.errors import PySparkException
    with pytest.raises(PySparkException):
        parse.parse_sales(golden_messages(spark, ["1,P,F"]), strict=True).collect()


def test_running_totals_keep_a_null_key_whole(spark):
    from cartledger.operators.ordered import running_totals
    # Made-up rows: a NULL key and a hot key, both spread over several chunks.
    rows = [(None, i, 1.0) for i in range(40)] + [(7, i, 2.0) for i in range(40)]
    df = spark.createDataFrame(rows, "user_id int, seq bigint, purchase double")
    out = running_totals(df, ["user_id"], ["seq"], {"spend": "purchase"}, ["n"], partitions=6)
    got = {(r.user_id, r.seq): (r.spend, r.n) for r in out.collect()}
    assert all(got[(None, i)] == (float(i + 1), i + 1) for i in range(40))
    assert all(got[(7, i)] == (2.0 * (i + 1), i + 1) for i in range(40))
