"""Jobs over parsed sale rows kept by the detail writer (one row per sale)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.operators import learning, parse, products, sketches, users
from cartledger.schema import PROFILE
from cartledger.session import materialize
from cartledger.sources import tables
from cartledger.sources.tables import sale_details


def user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend, purchase count and latest profile per user."""
    return users.user_totals(sale_details(spark, data_dir, ["user_id", *PROFILE, "purchase"]))


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user, taken whole from the user's latest sale."""
    return users.latest_user_profile(sale_details(spark, data_dir, ["user_id", *PROFILE]))


def running_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's cumulative spend and purchase count after each sale."""
    return users.running_user_totals(sale_details(spark, data_dir, ["user_id", "purchase"]))


def user_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose profile changed between consecutive sales, with how often."""
    return users.user_profile_changes(sale_details(spark, data_dir, ["user_id", *PROFILE]))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's periods of one unchanged profile, with the spend made under it."""
    return users.user_profile_history(sale_details(spark, data_dir, ["user_id", *PROFILE, "purchase"]))


def products_bought_together(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_share`` of the users bought both of."""
    return products.products_bought_together(
        sale_details(spark, data_dir, ["user_id", "product_id"]), min_share)


def product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each user that others of the same group buy most."""
    return products.product_offers(sale_details(spark, data_dir, ["user_id", "product_id", *PROFILE]))


def nest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale as a user part and a product part."""
    return parse.nest_sales(sale_details(spark, data_dir))


def purchase_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's user profile with its amount and a count of one."""
    return parse.purchase_measures(sale_details(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, distinct buyers and spend per product."""
    return products.product_popularity(
        sale_details(spark, data_dir, ["product_id", "user_id", "purchase"]))


def category_purchases_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per age band and main product category."""
    return products.category_purchases_by_age(
        sale_details(spark, data_dir, ["age", "product_category_1", "purchase"]))


def spend_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and spend written by each micro-batch of the detail writer."""
    return sale_details(spark, data_dir, ["batch_time", "purchase"]).groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("purchase").alias("money_spend"))


def approx_distinct_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per city category. Repeated rows cannot
    change a sketch, so the detail rows are read without removing copies."""
    raw = tables.read_table(spark, data_dir, "sale_details")
    return sketches.approx_distinct(raw, "city_category", "user_id")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter products: at least 0.5% of sales, counts within 0.1%."""
    return sketches.heavy_hitters(sale_details(spark, data_dir, ["product_id"]), "product_id")


def purchase_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a purchase amount model against the mean baseline.

    Sales whose seq is divisible by 10 are held out for testing.
    """
    # Training passes over the sales several times; copies are removed once.
    sales = materialize(sale_details(spark, data_dir, [*learning.MODEL_FEATURES, "purchase"]), "purchase-amounts")
    return learning.purchase_amount_model(sales, F.col("seq") % 10 == 0)


# ---- Reference SQL (DuckDB) over the landed tables, used to test the jobs ----

# One row per sale: rows repeating a seq are copies.
UNIQUE_SALES_SQL = "(SELECT DISTINCT * FROM sale_details)"

USER_SALES_SQL = f"""SELECT user_id, p.gender, p.age, p.occupation, p.city_category,
  p.stay_in_current_city_years, p.marital_status, money_spend, no_of_purchase
FROM (SELECT user_id, arg_max(struct_pack(gender := gender, age := age,
    occupation := occupation, city_category := city_category,
    stay_in_current_city_years := stay_in_current_city_years,
    marital_status := marital_status), seq) AS p,
  sum(purchase) AS money_spend, count(*) AS no_of_purchase
  FROM {UNIQUE_SALES_SQL} s GROUP BY user_id) g"""

LATEST_USER_PROFILE_SQL = f"""SELECT user_id, gender, age, occupation, city_category,
  stay_in_current_city_years, marital_status FROM ({USER_SALES_SQL}) u"""

RUNNING_USER_TOTALS_SQL = f"""SELECT seq, user_id,
  sum(purchase) OVER w AS money_spend, count(*) OVER w AS no_of_purchase
FROM {UNIQUE_SALES_SQL} s
WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

USER_PROFILE_CHANGES_SQL = f"""WITH p AS (SELECT user_id, seq, struct_pack(g := gender, a := age,
    o := occupation, c := city_category, y := stay_in_current_city_years, m := marital_status)
    AS profile FROM {UNIQUE_SALES_SQL} s),
w AS (SELECT *, lag(profile) OVER (PARTITION BY user_id ORDER BY seq) AS previous FROM p)
SELECT user_id, count(DISTINCT profile) AS profiles,
  count(*) FILTER (WHERE previous IS NOT NULL AND profile <> previous) AS changes
FROM w GROUP BY user_id
HAVING count(*) FILTER (WHERE previous IS NOT NULL AND profile <> previous) >= 1"""

NEST_SALES_SQL = f"""SELECT seq, struct_pack(user_id := user_id, gender := gender, age := age,
  occupation := occupation, city_category := city_category,
  stay_in_current_city_years := stay_in_current_city_years,
  marital_status := marital_status) AS "user",
  struct_pack(product_id := product_id, product_category_1 := product_category_1,
  product_category_2 := product_category_2, product_category_3 := product_category_3,
  purchase := purchase) AS buy FROM {UNIQUE_SALES_SQL} s"""

PURCHASE_MEASURES_SQL = f"""SELECT seq, user_id, gender, age, occupation, city_category,
  stay_in_current_city_years, marital_status, purchase, CAST(1 AS BIGINT) AS one
FROM {UNIQUE_SALES_SQL} s"""

PRODUCT_POPULARITY_SQL = f"""SELECT product_id, count(*) AS purchases,
  count(DISTINCT user_id) AS buyers, sum(purchase) AS money_spend
FROM {UNIQUE_SALES_SQL} s GROUP BY product_id"""

CATEGORY_PURCHASES_BY_AGE_SQL = f"""SELECT age, product_category_1, count(*) AS purchases,
  sum(purchase) AS money_spend FROM {UNIQUE_SALES_SQL} s GROUP BY age, product_category_1"""

SPEND_PER_BATCH_SQL = f"""SELECT batch_time, count(*) AS sales, sum(purchase) AS money_spend
FROM {UNIQUE_SALES_SQL} s GROUP BY batch_time"""

EXACT_DISTINCT_USERS_BY_CITY_SQL = f"""SELECT city_category, count(DISTINCT user_id) AS approx_users
FROM sale_details GROUP BY city_category"""

EXACT_PRODUCT_SALES_SQL = f"""SELECT product_id, count(*) AS approx_purchases
FROM {UNIQUE_SALES_SQL} s GROUP BY product_id"""

USER_PROFILE_HISTORY_SQL = f"""WITH p AS (SELECT *, struct_pack(g := gender, a := age, o := occupation,
    c := city_category, y := stay_in_current_city_years, m := marital_status) AS profile
  FROM (SELECT DISTINCT * EXCLUDE batch_time FROM sale_details) s),
n AS (SELECT *, CASE WHEN profile = lag(profile) OVER w THEN 0 ELSE 1 END AS new FROM p
  WINDOW w AS (PARTITION BY user_id ORDER BY seq)),
r AS (SELECT *, CAST(sum(new) OVER (PARTITION BY user_id ORDER BY seq) AS BIGINT) AS period FROM n)
SELECT user_id, period, min(seq) AS first_seq, max(seq) AS last_seq, any_value(gender) AS gender,
  any_value(age) AS age, any_value(occupation) AS occupation, any_value(city_category) AS city_category,
  any_value(stay_in_current_city_years) AS stay_in_current_city_years,
  any_value(marital_status) AS marital_status, sum(purchase) AS money_spend, count(*) AS no_of_purchase
FROM r GROUP BY user_id, period"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH b AS (SELECT DISTINCT user_id, product_id FROM sale_details WHERE user_id <> 0),
n AS (SELECT count(DISTINCT user_id) AS users FROM b),
p AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS buyers,
  any_value(pa.buyers) AS buyers_a, any_value(pb.buyers) AS buyers_b,
  count(*) * CAST(any_value(n.users) AS DOUBLE) / (any_value(pa.buyers) * any_value(pb.buyers)) AS lift
FROM n, b x JOIN b y ON x.user_id = y.user_id AND x.product_id < y.product_id
JOIN p pa ON pa.product_id = x.product_id JOIN p pb ON pb.product_id = y.product_id
WHERE pa.buyers * 100 >= n.users AND pb.buyers * 100 >= n.users
GROUP BY ALL HAVING count(*) * 100 >= any_value(n.users)"""

PRODUCT_OFFERS_SQL = f"""WITH u AS (SELECT user_id, gender, age, city_category FROM ({LATEST_USER_PROFILE_SQL}) l
  WHERE user_id <> 0),
b AS (SELECT DISTINCT user_id, product_id FROM sale_details WHERE user_id <> 0),
g AS (SELECT gender, age, city_category, product_id, count(*) AS group_buyers
  FROM u JOIN b USING (user_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY group_buyers DESC, product_id)
  AS INTEGER) AS rank, product_id, group_buyers
FROM u JOIN g USING (gender, age, city_category) ANTI JOIN b USING (user_id, product_id)
QUALIFY rank <= 10"""
