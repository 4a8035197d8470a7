"""Approximate aggregates stay within their stated error; models beat their baselines."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartledger.operators import sketches
from cartledger.plans import sale_jobs, user_reports
from cartledger.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.city_category: r.approx_users
           for r in sale_jobs.approx_distinct_users_by_city(spark, data_dir).collect()}
    exact = {r.city_category: r.n for r in tables.read_table(spark, data_dir, "sale_details")
             .groupBy("city_category").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for city, n in exact.items():
        if n < 100:
            assert got[city] == n
        else:
            assert abs(got[city] - n) <= 0.05 * n


def test_small_distinct_counts_are_exact(spark):
    rows = [(g, u) for g in range(1, 120) for u in range(g) for _ in range(2)]
    df = spark.createDataFrame(rows, "city_category int, user_id int")
    got = {r.city_category: r.approx_users
           for r in sketches.approx_distinct(df, "city_category", "user_id").collect()}
    assert got == {g: g for g in range(1, 120)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = user_reports.approx_spend_quantiles_by_age(spark, data_dir).collect()
    users = tables.user_summary(spark, data_dir).toPandas()
    users = users[users.money_spend.notna() & users.money_spend.abs().lt(float("inf"))]
    for r in got:
        group = users[users.age == r.age] if r.age is not None else users[users.age.isna()]
        values = sorted(group.money_spend)
        n = len(values)
        assert r.users == n
        for value, p in ((r.p50, 0.5), (r.p90, 0.9)):
            assert value in values
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sales = tables.sale_details(spark, data_dir)
    n = sales.count()
    exact = {r.product_id: r["count"] for r in sales.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_purchases
           for r in sale_jobs.approx_top_products(spark, data_dir).collect()}
    for product, count in exact.items():
        if count >= 0.005 * n:
            assert product in got
        if count < 0.0025 * n:
            assert product not in got
    for product, estimate in got.items():
        assert abs(estimate - exact[product]) <= 0.001 * n


def test_heavy_hitters_with_many_partitions(spark):
    # One hot item holding a third of the rows, spread over many partitions.
    rows = [("hot",)] * 3000 + [(f"p{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "product_id string").repartition(16)
    got = {r.product_id: r.approx_purchases
           for r in sketches.heavy_hitters(df, "product_id").collect()}
    assert abs(got["hot"] - 3000) <= 9
    assert all(k == "hot" for k in got)


def test_purchase_model_beats_the_mean(spark, sf001):
    result = sale_jobs.purchase_amount_model(spark, sf001).first()
    assert result.test_rows > 0
    assert result.rmse < 0.8 * result.baseline_rmse


def test_spend_segments_cover_every_finite_user(spark, sf001):
    segments = user_reports.user_spend_clusters(spark, sf001)
    users = tables.user_summary(spark, sf001).where(
        F.col("money_spend").isNotNull() & ~F.isnan("money_spend")
        & F.col("no_of_purchase").isNotNull())
    assert segments.count() == users.count()
    assert segments.select("segment").distinct().count() == 4


def test_spend_segments_are_a_settled_k_means_partition(spark, sf001):
    """Brute force: every user sits in the segment whose centre (the mean of
    its members, in standardised units) is nearest."""
    import numpy as np
    seg = user_reports.user_spend_clusters(spark, sf001).toPandas()
    x = seg[["money_spend", "no_of_purchase"]].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    centres = np.stack([z[seg.segment.to_numpy() == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == seg.segment.to_numpy()).mean() > 0.99


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([f"p{i}" for i in range(40)]),
                          st.integers(1, 400)), min_size=1, max_size=40),
       st.integers(1, 12))
def test_heavy_hitters_bounds_on_generated_streams(spark, counts, partitions):
    rows = [(item,) for item, n in counts for _ in range(n)]
    df = spark.createDataFrame(rows, "product_id string").repartition(partitions)
    n = len(rows)
    exact = {}
    for (item,) in rows:
        exact[item] = exact.get(item, 0) + 1
    got = {r.product_id: r.approx_purchases
           for r in sketches.heavy_hitters(df, "product_id").collect()}
    for item, count in exact.items():
        if count >= 0.005 * n:
            assert item in got
        if count < 0.0025 * n:
            assert item not in got
    for item, estimate in got.items():
        assert exact[item] - 0.001 * n <= estimate <= exact[item]
