"""Reports over the per-user totals table as read from the store.

Text is compared whole, except for years in the city and for gender in its own
report, which are read through their declared lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.functions import numbers as money
from cartledger.operators import learning, parse, reports, sketches
from cartledger.sources.tables import user_summary


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's per-user rows, years in the city read through their declared length."""
    return reports.read_through_declared_lengths(user_summary(spark, data_dir),
                                                 "stay_in_current_city_years")


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per gender."""
    return reports.users_by_gender(reports.read_through_declared_lengths(
        user_summary(spark, data_dir), "gender"))


def users_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per age band and gender."""
    return reports.users_by_age_gender(_users(spark, data_dir))


def spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which age range spends more: rounded spend and user count per age band."""
    return reports.spend_by_age(_users(spark, data_dir))


def spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded spend and user count per city category."""
    return reports.spend_by_city(_users(spark, data_dir))


def spend_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether single or married users spend more: users, rounded spend and user count."""
    return reports.spend_by_marital_status(_users(spark, data_dir))


def spend_by_stay_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded spend and user count per years in the current city."""
    return reports.spend_by_stay_years(_users(spark, data_dir))


def spend_by_city_and_stay_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded spend and user count per city category and years in the city."""
    return reports.spend_by_city_and_stay_years(_users(spark, data_dir))


def view_age_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: unrounded spend per age band."""
    return reports.view_age_money(_users(spark, data_dir))


def view_city_age_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: unrounded spend per city category and age band."""
    return reports.view_city_age_money(_users(spark, data_dir))


def view_city_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: unrounded spend per city category."""
    return reports.view_city_money(_users(spark, data_dir))


def view_marital_age_gender_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: purchases per marital status, age band and gender."""
    return reports.view_marital_age_gender_purchases(_users(spark, data_dir))


def view_stay_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worksheet: purchases per years in the current city."""
    return reports.view_stay_purchases(_users(spark, data_dir))


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard panels as one dataset from one read of the table."""
    return reports.dashboard(_users(spark, data_dir))


def number_of_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by gender and city category."""
    return reports.number_of_records(_users(spark, data_dir), "gender", "city_category")


def ordered_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city-by-age spend worksheet in label order with positions."""
    return reports.ordered_view(reports.view_city_age_money(_users(spark, data_dir)),
                                "city_category", "age")


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, spend and purchases for every subset of gender, age and city, totals included."""
    return reports.demographic_cube(_users(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred users who spent the most."""
    return reports.top_spenders(_users(spark, data_dir))


def top_spenders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten biggest spenders of each city category."""
    return reports.top_spenders_by_city(_users(spark, data_dir))


def spend_share_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (age, gender) group's spend and share of all spend."""
    return reports.spend_share_by_age_gender(_users(spark, data_dir))


def average_spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average spend and purchase count per user in each age band."""
    return reports.average_spend_by_age(_users(spark, data_dir))


def user_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and spend per spend band of ten thousand."""
    return reports.user_spend_histogram(_users(spark, data_dir))


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's spend rounded to cents the way the reports round it."""
    return user_summary(spark, data_dir).select("user_id", money.round_money("money_spend")
                                                .alias("money"))


def bounded_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text columns of the per-user table cut to their declared lengths."""
    users = reports.read_through_declared_lengths(user_summary(spark, data_dir))
    return users.select("user_id", "gender", "age", "city_category",
                        "stay_in_current_city_years")


def flatten_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each user row into profile and totals parts, then flatten it back."""
    return parse.flatten_user_summary(parse.nest_user_summary(user_summary(spark, data_dir)))


def approx_spend_quantiles_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of per-user spend per age band."""
    return sketches.approx_quantiles(_users(spark, data_dir), "age", "money_spend",
                                     {"p50": 0.5, "p90": 0.9})


def spend_drivers(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """What each profile attribute does to a user's spend when the other five are held equal."""
    return learning.spend_drivers(user_summary(spark, data_dir), penalty)


def user_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending segments of users by total spend and purchase count."""
    return learning.spend_segments(user_summary(spark, data_dir))


# ---- Reference SQL (DuckDB) over the landed tables, used to test the jobs ----

# The per-user table as reports read it: years in the city cut to their declared length.
DECLARED_USERS_SQL = """(SELECT user_id, gender, age, occupation, city_category,
  substring(stay_in_current_city_years, 1, 5) AS stay_in_current_city_years, marital_status,
  money_spend, no_of_purchase FROM user_summary)"""

ROUNDED_SPEND_SQL = ("CAST(round(TRY_CAST(sum(money_spend) AS DECIMAL(38,10)), 2) "
                     "AS DECIMAL(31,2))")

USERS_BY_GENDER_SQL = f"""SELECT gender, count(gender) AS count
FROM {DECLARED_USERS_SQL} u GROUP BY gender"""

USERS_BY_AGE_GENDER_SQL = f"""SELECT age, gender, count(age) AS age_count
FROM {DECLARED_USERS_SQL} u GROUP BY age, gender"""


def spend_by_sql(dimension: str) -> str:
    """Rounded spend and user count per value of one dimension."""
    return f"""SELECT {dimension}, {ROUNDED_SPEND_SQL} AS money_spend,
  count(no_of_purchase) AS item_purchase FROM {DECLARED_USERS_SQL} u GROUP BY {dimension}"""


SPEND_BY_AGE_SQL = spend_by_sql("age")
SPEND_BY_CITY_SQL = spend_by_sql("city_category")
SPEND_BY_STAY_YEARS_SQL = spend_by_sql("stay_in_current_city_years")
SPEND_BY_CITY_AND_STAY_YEARS_SQL = f"""SELECT city_category, stay_in_current_city_years,
  {ROUNDED_SPEND_SQL} AS money_spend, count(no_of_purchase) AS item_purchase
FROM {DECLARED_USERS_SQL} u GROUP BY city_category, stay_in_current_city_years"""
SPEND_BY_MARITAL_STATUS_SQL = f"""SELECT marital_status,
  count(marital_status) AS marital_status_count, {ROUNDED_SPEND_SQL} AS money_spend,
  count(no_of_purchase) AS item_purchase FROM {DECLARED_USERS_SQL} u GROUP BY marital_status"""

VIEW_AGE_MONEY_SQL = f"""SELECT age, sum(money_spend) AS money_spend
FROM {DECLARED_USERS_SQL} u GROUP BY age"""
VIEW_CITY_AGE_MONEY_SQL = f"""SELECT city_category, age, sum(money_spend) AS money_spend
FROM {DECLARED_USERS_SQL} u GROUP BY city_category, age"""
VIEW_CITY_MONEY_SQL = f"""SELECT city_category, sum(money_spend) AS money_spend
FROM {DECLARED_USERS_SQL} u GROUP BY city_category"""
VIEW_MARITAL_AGE_GENDER_PURCHASES_SQL = f"""SELECT marital_status, age, gender,
  CAST(sum(no_of_purchase) AS BIGINT) AS no_of_purchase
FROM {DECLARED_USERS_SQL} u GROUP BY marital_status, age, gender"""
VIEW_STAY_PURCHASES_SQL = f"""SELECT stay_in_current_city_years,
  CAST(sum(no_of_purchase) AS BIGINT) AS no_of_purchase
FROM {DECLARED_USERS_SQL} u GROUP BY stay_in_current_city_years"""

DASHBOARD_SQL = f"""
SELECT 'age_money' AS panel, age, NULL::VARCHAR AS city_category, NULL::INTEGER AS marital_status,
  NULL::VARCHAR AS gender, sum(money_spend) AS money_spend, NULL::BIGINT AS no_of_purchase
FROM {DECLARED_USERS_SQL} u GROUP BY age
UNION ALL
SELECT 'city_age_money', age, city_category, NULL, NULL, sum(money_spend), NULL
FROM {DECLARED_USERS_SQL} u GROUP BY city_category, age
UNION ALL
SELECT 'city_money', NULL, city_category, NULL, NULL, sum(money_spend), NULL
FROM {DECLARED_USERS_SQL} u GROUP BY city_category
UNION ALL
SELECT 'marital_age_gender_purchases', age, NULL, marital_status, gender, NULL,
  CAST(sum(no_of_purchase) AS BIGINT)
FROM {DECLARED_USERS_SQL} u GROUP BY marital_status, age, gender"""

NUMBER_OF_RECORDS_SQL = f"""SELECT gender, city_category, count(*) AS number_of_records
FROM {DECLARED_USERS_SQL} u GROUP BY gender, city_category"""

ORDERED_VIEW_SQL = f"""SELECT row_number() OVER (ORDER BY city_category NULLS FIRST,
  age NULLS FIRST) AS position, city_category, age, money_spend
FROM ({VIEW_CITY_AGE_MONEY_SQL}) v"""

DEMOGRAPHIC_CUBE_SQL = f"""SELECT CAST(grouping(city_category, age, gender) AS INTEGER) AS grouping,
  gender, age, city_category, count(*) AS users, sum(money_spend) AS money_spend,
  CAST(sum(no_of_purchase) AS BIGINT) AS no_of_purchase
FROM {DECLARED_USERS_SQL} u GROUP BY CUBE (city_category, age, gender)"""

TOP_SPENDERS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY money_spend DESC, user_id) AS INTEGER)
  AS rank, user_id, money_spend, no_of_purchase
FROM {DECLARED_USERS_SQL} u WHERE money_spend IS NOT NULL AND NOT isnan(money_spend)
ORDER BY money_spend DESC, user_id LIMIT 100"""

TOP_SPENDERS_BY_CITY_SQL = f"""SELECT city_category, CAST(rank AS INTEGER) AS rank, user_id,
  money_spend FROM (SELECT city_category, user_id, money_spend, row_number() OVER (
    PARTITION BY city_category ORDER BY money_spend DESC, user_id) AS rank
  FROM {DECLARED_USERS_SQL} u WHERE city_category IS NOT NULL AND money_spend IS NOT NULL
    AND NOT isnan(money_spend)) r WHERE rank <= 10"""

SPEND_SHARE_BY_AGE_GENDER_SQL = f"""SELECT age, gender, money_spend,
  CASE WHEN sum(money_spend) OVER () <> 0 THEN money_spend / sum(money_spend) OVER () END AS share
FROM (SELECT age, gender, sum(money_spend) AS money_spend FROM {DECLARED_USERS_SQL} u
      GROUP BY age, gender) g"""

AVERAGE_SPEND_BY_AGE_SQL = f"""SELECT age, count(*) AS users, avg(money_spend) AS avg_spend,
  avg(no_of_purchase) AS avg_purchases FROM {DECLARED_USERS_SQL} u GROUP BY age"""

USER_SPEND_HISTOGRAM_SQL = f"""SELECT CAST(floor(money_spend / 10000) * 10000 AS BIGINT)
  AS bucket_start, count(*) AS users, sum(money_spend) AS money_spend
FROM {DECLARED_USERS_SQL} u
WHERE money_spend IS NOT NULL AND NOT isnan(money_spend) AND NOT isinf(money_spend)
GROUP BY 1"""

ROUND_MONEY_SQL = """SELECT user_id,
  CAST(round(TRY_CAST(money_spend AS DECIMAL(38,10)), 2) AS DECIMAL(31,2)) AS money
FROM user_summary"""

BOUNDED_STRINGS_SQL = f"""SELECT user_id, gender, age, city_category, stay_in_current_city_years
FROM {DECLARED_USERS_SQL} u"""

FLATTEN_USER_SUMMARY_SQL = """SELECT user_id, gender, age, occupation, city_category,
  stay_in_current_city_years, marital_status, money_spend, no_of_purchase FROM user_summary"""

# The per-user table written from the store's rows and read back by name.
USER_SALES_TABLE_SQL = f"""SELECT CAST(user_id AS INTEGER) AS user_id, gender, age, occupation,
  city_category, stay_in_current_city_years, marital_status, money_spend, no_of_purchase
FROM {DECLARED_USERS_SQL} u"""

APPROX_SPEND_QUANTILES_BY_AGE_USERS_SQL = f"""SELECT age, count(*) AS users,
  quantile_disc(money_spend, 0.5) AS p50, quantile_disc(money_spend, 0.9) AS p90
FROM {DECLARED_USERS_SQL} u
WHERE money_spend IS NOT NULL AND NOT isnan(money_spend) AND NOT isinf(money_spend)
GROUP BY age"""
