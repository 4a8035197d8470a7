"""Baskets, offers, profile periods and sessions against brute force, with heavy buyers."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartledger.operators import products, users
from cartledger.operators.learning import spend_drivers
from cartledger.plans import user_reports
from cartledger.session import new_run_folder, table_path

SALES = ("seq bigint, user_id int, product_id string, gender string, age string, occupation int, "
         "city_category string, stay_in_current_city_years string, marital_status int, purchase double")


def sale(seq, user_id, product="P1", city="A", purchase=1.0, age="26-35"):
    return (seq, user_id, product, "F", age, 1, city, "2", 0, purchase)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sets(st.integers(0, 10), min_size=1), min_size=1, max_size=12), st.integers(1, 5))
def test_pair_counts_in_blocks_of_any_size(baskets, at_once):
    whole, products.AT_ONCE = products.AT_ONCE, at_once
    try:
        found = Counter()
        for part in products._pair_counts([np.array(list(basket)) for basket in baskets], 11):
            for a, b, buyers in part.itertuples(index=False):
                found[a, b] += buyers
    finally:
        products.AT_ONCE = whole
    assert found == Counter(pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2))


def test_a_pair_at_exactly_the_share_is_found(spark):
    # 50 users: four percent are two. One buys everything.
    rows = [(i, i, "common") for i in range(1, 51)] + [(100 + i, 7, f"P{i:04}") for i in range(3000)]
    rows += [(5000 + i, i % 2 + 7, f"pair {i // 2}") for i in range(4)] + [(6000, 0, "common"), (6001, 0, "P0001")]
    sales = spark.createDataFrame(rows, "seq bigint, user_id int, product_id string")
    found = products.products_bought_together(sales, 0.04).collect()
    assert {(r.product_a, r.product_b, r.buyers, r.buyers_a, r.buyers_b) for r in found} == {
        ("common", "pair 0", 2, 50, 2), ("common", "pair 1", 2, 50, 2), ("pair 0", "pair 1", 2, 2, 2)}
    assert {r.lift for r in found} == {1.0, 25.0}
    assert products.products_bought_together(sales.where("user_id = 0")).collect() == []


def test_offers_skip_what_each_user_has(spark):
    random.seed(5)
    rows = [sale(i, random.randrange(1, 30), f"P{min(random.randrange(40), random.randrange(40))}",
                 random.choice("AB")) for i in range(600)]
    rows += [sale(1000 + i, 99, f"P{i}") for i in range(60)]  # owns all that anybody bought
    rows += [sale(2000, 50, "P1", age="55+")]  # alone in a group
    latest, owned = {}, defaultdict(set)
    for row in sorted(rows):
        latest[row[1]] = (row[3], row[4], row[6])
        owned[row[1]].add(row[2])
    counts = defaultdict(Counter)
    for buyer, group in latest.items():
        counts[group].update(owned[buyer])
    want = set()
    for buyer, group in latest.items():
        ranked = sorted((-n, p) for p, n in counts[group].items() if p not in owned[buyer])
        want |= {(buyer, place + 1, p, -n) for place, (n, p) in enumerate(ranked[:10])}
    found = products.product_offers(spark.createDataFrame(rows, SALES)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_profile_periods_go_on_over_chunks(spark, partitions):
    random.seed(partitions)
    rows = [sale(i, 7 if i % 4 else i % 3, city="AAAAAAAAB"[random.randrange(9)], purchase=float(i))
            for i in range(300)]
    rows += [sale(1000 + i, 8, purchase=2.0) for i in range(300)]  # one period over many chunks
    want = []
    for buyer in {r[1] for r in rows}:
        own = sorted(r for r in rows if r[1] == buyer)
        for period, (city, run) in enumerate(itertools.groupby(own, key=lambda r: r[6]), 1):
            run = list(run)
            want.append((buyer, period, run[0][0], run[-1][0], city, sum(r[-1] for r in run), len(run)))
    found = users.user_profile_history(spark.createDataFrame(rows, SALES), partitions).select(
        "user_id", "period", "first_seq", "last_seq", "city_category", "money_spend", "no_of_purchase").collect()
    assert sorted(map(tuple, found)) == sorted(want)


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_sessions_go_on_over_chunks(spark, partitions):
    random.seed(9)
    start = dt.datetime(2026, 11, 27)
    minutes = list(itertools.accumulate(random.choice([0, 1, 5, 29, 30, 31]) for _ in range(400)))
    rows = [(7 if i % 5 else 8, start + dt.timedelta(minutes=m), f"P{i % 6}", 1.0) for i, m in enumerate(minutes)]
    rows += [(9, start + dt.timedelta(minutes=m), "P1", 1.0) for m in range(300)]  # one long session
    random.shuffle(rows)
    want = []
    for buyer in (7, 8, 9):
        session = []
        for row in sorted(r for r in rows if r[0] == buyer) + [None]:
            if session and (row is None or row[1] - session[-1][1] >= dt.timedelta(minutes=30)):
                want.append((buyer, session[0][1], session[-1][1], len(session), len({r[2] for r in session}),
                             float(len(session))))
                session = []
            session.append(row)
    sales = spark.createDataFrame(rows, "user_id int, timestamp timestamp, product_id string, purchase double")
    found = users.shopping_sessions(sales, partitions=partitions).collect()
    assert sorted(map(tuple, found)) == sorted(want)


@pytest.mark.parametrize("partitions", [1, 6])
def test_limit_breaches_of_heavy_buyers(spark, partitions):
    random.seed(3)
    start = dt.datetime(2026, 11, 27)
    rows = [(7, "P1", start + dt.timedelta(hours=random.randrange(90))) for _ in range(200)]
    rows += [(8, "P2", start + dt.timedelta(hours=h)) for h in (0, 12, 24, 36)]  # two in any 24 hours
    rows += [(9, "P2", start + dt.timedelta(hours=h)) for h in (0, 23, 23, 40)]
    want = set()
    for buyer in (7, 8, 9):
        times = sorted(r[2] for r in rows if r[0] == buyer)
        most, early = max((sum(t <= u < t + dt.timedelta(hours=24) for u in times), -t.timestamp()) for t in times)
        if most > 2:
            want.add((buyer, most, -early))
    sales = spark.createDataFrame(rows, "user_id int, product_id string, timestamp timestamp")
    found = users.purchase_limit_breaches(sales, partitions=partitions).collect()
    assert {(r.user_id, r.purchases, r.window_start.timestamp()) for r in found} == want


def test_spend_drivers_solve_the_penalised_fit(spark):
    random.seed(8)
    cities = ["A", "B", None]
    rows = [(i, random.choice("FM"), "26-35" if i % 3 else "55+", i % 4, random.choice(cities), "1", i % 2,
             random.gauss(100 * (i % 2), 10) + 50 * (i % 3 == 0), 1) for i in range(90)]
    names = ["user_id", "gender", "age", "occupation", "city_category", "stay_in_current_city_years",
             "marital_status", "money_spend", "no_of_purchase"]
    odd = [(100, "F", "55+", 1, "A", "1", 0, spend, 1) for spend in (None, float("nan"), float("inf"))]
    types = "int, string, string, int, string, string, int, double, bigint".split(", ")
    table = spark.createDataFrame(rows + odd, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
    features = sorted({(a, row[a]) for row in rows for a in range(1, 7)}, key=repr)
    marks = np.array([[1.0] + [row[a] == v for a, v in features] for row in rows], dtype=float)
    spend = np.array([row[7] for row in rows])
    # The penalty is a further equation for each effect, but not for the base.
    fit = np.linalg.lstsq(np.vstack([marks, np.sqrt(2.0) * np.eye(len(features) + 1)[1:]]),
                          np.concatenate([spend, np.zeros(len(features))]), rcond=None)[0]
    found = {(r.attribute, r.value): r for r in spend_drivers(table, penalty=2.0).collect()}
    assert len(found) == len(features)
    for a, value in features:
        changed = marks.copy()
        for place, (b, other) in enumerate(features, 1):
            if b == a:
                changed[:, place] = other == value
        row = found[names[a], None if value is None else str(value)]
        own = spend[[r[a] == value for r in rows]]
        assert row.users == len(own) and np.isclose(row.average_spend, own.mean())
        assert np.isclose(row.adjusted_spend, (changed @ fit).mean())
    assert spend_drivers(table.where("false")).collect() == []


def test_spend_drivers_read_the_stored_users(spark):
    folder = new_run_folder(spark, "stored_users")
    users = spark.createDataFrame(
        [(i, "FM"[i % 2], "26-35", i % 3, "A", "1", 0, 10.0 * i, 1) for i in range(12)],
        "user_id int, gender string, age string, occupation int, city_category string, "
        "stay_in_current_city_years string, marital_status int, money_spend double, no_of_purchase bigint")
    users.write.parquet(table_path(folder, "user_summary"))
    found = user_reports.spend_drivers(spark, folder).collect()
    assert {(r.attribute, r.value) for r in found if r.users < 12} == {
        ("gender", "F"), ("gender", "M"), ("occupation", "0"), ("occupation", "1"), ("occupation", "2")}
    for attribute in {r.attribute for r in found}:
        # Weighted by users, the values of an attribute average to the mean spend of all.
        assert np.isclose(sum(r.users * r.adjusted_spend for r in found if r.attribute == attribute) / 12, 55.0)


def test_spend_drivers_leave_out_stored_users_without_a_finite_spend(spark):
    folder = new_run_folder(spark, "stored_users")
    spark.createDataFrame(
        [(1, None, 10.0), (2, "F", 30.0), (3, "F", None), (4, "M", float("inf")), (5, "M", float("nan"))],
        "user_id int, gender string, money_spend double").selectExpr(
        "user_id", "gender", "'55+' AS age", "1 AS occupation", "'A' AS city_category",
        "'4+' AS stay_in_current_city_years", "0 AS marital_status", "money_spend", "1L AS no_of_purchase"
    ).write.parquet(table_path(folder, "user_summary"))
    found = {(r.attribute, r.value): (r.users, r.average_spend) for r in
             user_reports.spend_drivers(spark, folder).collect()}
    assert found == {("gender", None): (1, 10.0), ("gender", "F"): (1, 30.0)} | {
        pair: (2, 20.0) for pair in [("age", "55+"), ("occupation", "1"), ("city_category", "A"),
                                     ("stay_in_current_city_years", "4+"), ("marital_status", "0")]}
