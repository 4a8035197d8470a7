"""Product-level measures over sale rows."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartledger.operators.users import latest_user_profile
from cartledger.session import materialize

# The counting steps run on executors; shipping this module's functions by value means that
# executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USERS_PER_PART = 100_000
AT_ONCE = 1024  # users, and products, of one matrix product


def product_popularity(sales: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and spend per product.

    Distinct buyers are counted by first reducing to (product, user) pairs,
    which Spark partially aggregates map-side.
    """
    pairs = sales.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("purchase").alias("_spend"))
    return pairs.groupBy("product_id").agg(
        F.sum("_n").alias("purchases"), F.count(F.lit(1)).alias("buyers"),
        F.sum("_spend").alias("money_spend"))


def category_purchases_by_age(sales: DataFrame) -> DataFrame:
    """Purchases and spend per age band (of the sale's own profile) and main category."""
    return sales.groupBy("age", "product_category_1").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("purchase").alias("money_spend"))


def _pair_counts(baskets: list[np.ndarray], products: int) -> Iterator[pd.DataFrame]:
    """How many baskets hold both products of each pair (a, b), a before b.

    Baskets are rows of zeros and ones. The product of one block of columns with another
    counts all their pairs at once.
    """
    users = np.repeat(np.arange(len(baskets)), [len(basket) for basket in baskets])
    held = np.concatenate(baskets)

    def marks(first: int, start: int) -> np.ndarray:
        here = slice(*np.searchsorted(users, [first, first + AT_ONCE]))
        inside = (held[here] >= start) & (held[here] < start + AT_ONCE)
        block = np.zeros((AT_ONCE, min(AT_ONCE, products - start)), dtype=np.float32)
        block[users[here][inside] - first, held[here][inside] - start] = 1
        return block

    for left in range(0, products, AT_ONCE):
        for right in range(left, products, AT_ONCE):
            # Sums up to AT_ONCE are exact in single precision.
            counts = sum((marks(first, left).T @ marks(first, right)).astype(np.int64)
                         for first in range(0, len(baskets), AT_ONCE))
            a, b = np.nonzero(np.triu(counts, 1) if left == right else counts)
            yield pd.DataFrame({"a": a + left, "b": b + right, "buyers": counts[a, b]})


def products_bought_together(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_share`` of the users bought both of.

    Products that too few users bought are dropped first: both products of a pair have at
    least its buyers. As a user has only some products on average, at most that number
    divided by ``min_share`` are left, however many users there are. Their pairs are counted
    by matrix products over parts of the users, so that a user with very many products
    costs as much as any other and nobody's pairs are written out one by one.

    ``lift`` tells how much more often than by chance both are bought. Sales of user 0
    (unreadable ids) are left out.
    """
    bought = materialize(sales.where(F.col("user_id") != 0).select("user_id", "product_id").distinct(),
                         "bought_together")
    users = bought.select("user_id").distinct().count()
    # Rounded first, so that a share met exactly isn't missed by the last bit.
    least = math.ceil(round(min_share * users, 6))
    frequent = materialize(
        bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least)
        .withColumn("place", F.row_number().over(Window.orderBy("product_id")) - 1), "bought_together")
    products = frequent.count()

    def count(batches):
        baskets = [np.array(places) for batch in batches for places in batch["places"]]
        if baskets:
            yield from _pair_counts(baskets, products)

    baskets = (bought.join(frequent, "product_id").groupBy("user_id").agg(F.collect_list("place").alias("places"))
               .where(F.size("places") > 1).repartition(users // USERS_PER_PART + 1, "user_id").select("places"))
    pairs = (baskets.mapInPandas(count, "a bigint, b bigint, buyers bigint").groupBy("a", "b")
             .agg(F.sum("buyers").alias("buyers")).where(F.col("buyers") >= least))

    def named(which: str) -> DataFrame:
        return frequent.select(F.col("place").cast("bigint").alias(which), F.col("product_id").alias(f"product_{which}"),
                               F.col("buyers").alias(f"buyers_{which}"))

    lift = F.col("buyers") * F.lit(float(users)) / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select(
        "product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))


def product_offers(sales: DataFrame, offers: int = 10) -> DataFrame:
    """For each user, the products most bought in their group that they have not bought.

    A group is the users whose latest profile has the same gender, age band and city
    category. Its products are ranked once, by buyers, then product_id. A user's own
    products leave gaps in that ranking, and the gaps tell at which places the user's
    offers stand: the i-th offer comes i places down, plus one for each own product above
    it. So only the offers themselves are looked up, never all products for all users.
    """
    group = ["gender", "age", "city_category"]
    known = sales.where(F.col("user_id") != 0)
    members = latest_user_profile(known).select("user_id", *group)
    bought = known.select("user_id", "product_id").distinct()
    owned = materialize(bought.join(members, "user_id"), "product_offers")
    ranking = materialize(
        owned.groupBy(*group, "product_id").agg(F.count(F.lit(1)).alias("group_buyers"))
        .withColumn("place", F.row_number().over(
            Window.partitionBy(*group).orderBy(F.desc("group_buyers"), "product_id"))), "product_offers")
    # Of the products not bought, this many stand above each product that was.
    own = Window.partitionBy("user_id").orderBy("place")
    above = (owned.join(ranking, [*group, "product_id"])
             .select("user_id", (F.col("place") - F.row_number().over(own)).alias("above"))
             .where(F.col("above") < offers).groupBy("user_id", "above").agg(F.count(F.lit(1)).alias("own")))
    gaps = above.groupBy("user_id").agg(F.collect_list(F.struct("above", "own")).alias("gaps"))
    ranks = F.explode(F.sequence(F.lit(1), F.lit(offers)))
    passed = F.aggregate(F.filter("gaps", lambda gap: gap["above"] < F.col("rank")), F.lit(0).cast("bigint"),
                         lambda total, gap: total + gap["own"])
    wanted = (members.join(gaps, "user_id", "left").select("user_id", *group, "gaps", ranks.alias("rank"))
              .withColumn("place", (F.col("rank") + F.coalesce(passed, F.lit(0))).cast("int")))
    return wanted.join(ranking, [*group, "place"]).select("user_id", "rank", "product_id", "group_buyers")
