"""Demographic reports, worksheet data and dashboard panels over the per-user table.

The per-user table has one row per user, so every report here counts users
unless it sums ``no_of_purchase``. Grouping keeps NULL as its own group and
compares text exactly. Money in the six SQL reports is rounded to cents
(:func:`cartledger.functions.round_money`); worksheet and dashboard sums are
not rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.functions import bounded, round_money
from cartledger.schema import DECLARED_LENGTHS


def read_through_declared_lengths(users: DataFrame, *columns: str) -> DataFrame:
    """Text of the per-user table cut to its declared length, in all columns or the named ones."""
    cut = columns or DECLARED_LENGTHS
    return users.select(*[bounded(c, DECLARED_LENGTHS[c]).alias(c) if c in cut
                          else F.col(c) for c in users.columns])


def _money(col: str = "money_spend") -> Column:
    return round_money(F.sum(col)).alias("money_spend")


def users_by_gender(users: DataFrame) -> DataFrame:
    """Number of users per gender (the NULL group counts 0)."""
    return users.groupBy("gender").agg(F.count("gender").alias("count"))


def users_by_age_gender(users: DataFrame) -> DataFrame:
    """Number of users per age band and gender, counting non-NULL ages."""
    return users.groupBy("age", "gender").agg(F.count("age").alias("age_count"))


def spend_by(users: DataFrame, dimension: str) -> DataFrame:
    """Rounded total spend and number of users (non-NULL purchase counts) per value."""
    return users.groupBy(dimension).agg(_money(), F.count("no_of_purchase").alias("item_purchase"))


def spend_by_age(users: DataFrame) -> DataFrame:
    """Which age range spends more: rounded spend and user count per age band."""
    return spend_by(users, "age")


def spend_by_city(users: DataFrame) -> DataFrame:
    """Rounded spend and user count per city category."""
    return spend_by(users, "city_category")


def spend_by_marital_status(users: DataFrame) -> DataFrame:
    """Single or married: users, rounded spend and user count per marital status."""
    return users.groupBy("marital_status").agg(
        F.count("marital_status").alias("marital_status_count"), _money(),
        F.count("no_of_purchase").alias("item_purchase"))


def spend_by_stay_years(users: DataFrame) -> DataFrame:
    """Rounded spend and user count per length of residence in the city."""
    return spend_by(users, "stay_in_current_city_years")


def spend_by_city_and_stay_years(users: DataFrame) -> DataFrame:
    """Rounded spend and user count per city category and years in the city,
    the two residence dimensions together."""
    return users.groupBy("city_category", "stay_in_current_city_years").agg(
        _money(), F.count("no_of_purchase").alias("item_purchase"))


def money_view(users: DataFrame, *dimensions: str) -> DataFrame:
    """Worksheet data: unrounded total spend per combination of dimensions."""
    return users.groupBy(*dimensions).agg(F.sum("money_spend").alias("money_spend"))


def purchases_view(users: DataFrame, *dimensions: str) -> DataFrame:
    """Worksheet data: total number of purchases per combination of dimensions."""
    return users.groupBy(*dimensions).agg(F.sum("no_of_purchase").alias("no_of_purchase"))


def view_age_money(users: DataFrame) -> DataFrame:
    """Unrounded spend per age band (dashboard panel)."""
    return money_view(users, "age")


def view_city_age_money(users: DataFrame) -> DataFrame:
    """Unrounded spend per city category and age band (dashboard panel)."""
    return money_view(users, "city_category", "age")


def view_city_money(users: DataFrame) -> DataFrame:
    """Unrounded spend per city category (dashboard panel)."""
    return money_view(users, "city_category")


def view_marital_age_gender_purchases(users: DataFrame) -> DataFrame:
    """Purchases per marital status, age band and gender (dashboard panel)."""
    return purchases_view(users, "marital_status", "age", "gender")


def view_stay_purchases(users: DataFrame) -> DataFrame:
    """Purchases per years in the current city (worksheet)."""
    return purchases_view(users, "stay_in_current_city_years")


# The dashboard's four panels, keyed by the grouping id Spark assigns to each
# grouping set over (age, city_category, marital_status, gender): a bit is set
# for every column the panel does not group by.
DASHBOARD_PANELS = {
    7: "age_money",
    3: "city_age_money",
    11: "city_money",
    4: "marital_age_gender_purchases",
}


# The columns that each demographic report groups by.
DEMOGRAPHIC_REPORTS = {
    "users_by_gender": ["gender"],
    "users_by_age_gender": ["age", "gender"],
    "spend_by_age": ["age"],
    "spend_by_city": ["city_category"],
    "spend_by_marital_status": ["marital_status"],
    "spend_by_stay_years": ["stay_in_current_city_years"],
}


def by_panel(users: DataFrame, *measures: Column) -> DataFrame:
    """Measures of every group of the four dashboard panels, from one scan and one exchange.

    Panels are grouping sets of a single aggregation, so they always agree. Columns that a
    panel does not group by are NULL.
    """
    dims = ["age", "city_category", "marital_status", "gender"]
    grouped = users.groupingSets(
        [[F.col("age")], [F.col("city_category"), F.col("age")], [F.col("city_category")],
         [F.col("marital_status"), F.col("age"), F.col("gender")]],
        *dims).agg(F.grouping_id(*dims).alias("_gid"), *measures)
    panel = F.lit(None).cast("string")
    for gid, name in DASHBOARD_PANELS.items():
        panel = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(panel)
    return grouped.withColumn("panel", panel).select(
        "panel", *dims, *[c for c in grouped.columns if c not in ("_gid", *dims)])


def dashboard(users: DataFrame) -> DataFrame:
    """The four dashboard panels; each equals its separate worksheet view."""
    groups = by_panel(users, F.sum("money_spend").alias("_money"), F.sum("no_of_purchase").alias("_purchases"))
    counts = F.col("panel") == "marital_age_gender_purchases"
    return groups.select(
        "panel", "age", "city_category", "marital_status", "gender",
        F.when(~counts, F.col("_money")).alias("money_spend"),
        F.when(counts, F.col("_purchases")).alias("no_of_purchase"))


def demographic_reports(users: DataFrame) -> DataFrame:
    """The six demographic reports from one scan, one row per report and group.

    Columns that a report does not group by are NULL, and so is ``money_spend`` in the
    reports that only count users.
    """
    dims = ["gender", "age", "city_category", "marital_status", "stay_in_current_city_years"]
    grouped = users.groupingSets([[F.col(c) for c in by] for by in DEMOGRAPHIC_REPORTS.values()], *dims).agg(
        F.grouping_id(*dims).alias("_gid"), F.count(F.lit(1)).alias("users"), _money())
    report = F.lit(None).cast("string")
    for name, by in DEMOGRAPHIC_REPORTS.items():
        # A bit is set for every column that the report does not group by.
        gid = int("".join("0" if c in by else "1" for c in dims), 2)
        report = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(report)
    return grouped.withColumn("report", report).select(
        "report", *dims, "users",
        F.when(~F.col("report").startswith("users_"), F.col("money_spend")).alias("money_spend"))


def number_of_records(users: DataFrame, *dimensions: str) -> DataFrame:
    """Row count per combination of any dimensions (a constant-one measure)."""
    return users.groupBy(*dimensions).agg(F.sum(F.lit(1)).cast("bigint")
                                          .alias("number_of_records"))


def ordered_view(view: DataFrame, *dimensions: str) -> DataFrame:
    """A worksheet's rows in ascending label order, outer dimension first,
    numbered from 1. Text sorts by code point with NULL first.

    The view is already aggregated, so the numbering window sees one row
    per label combination, not per sale.
    """
    order = [F.col(d).asc_nulls_first() for d in dimensions]
    return view.select(F.row_number().over(Window.orderBy(*order)).cast("bigint")
                       .alias("position"), *view.columns).orderBy("position")


def demographic_cube(users: DataFrame) -> DataFrame:
    """Users, spend and purchases for every subset of gender, age and city
    category, subtotals and grand total included, in one aggregation.

    ``grouping`` adds 1 when gender is rolled up, 2 for age and 4 for city.
    """
    # grouping_id() sets the highest bit for the first cube column.
    return users.cube("city_category", "age", "gender").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.count(F.lit(1)).alias("users"),
        F.sum("money_spend").alias("money_spend"),
        F.sum("no_of_purchase").alias("no_of_purchase"),
    ).select("grouping", "gender", "age", "city_category", "users", "money_spend",
             "no_of_purchase")


def _ranked_money(users: DataFrame) -> DataFrame:
    return users.where(F.col("money_spend").isNotNull() & ~F.isnan("money_spend"))


def top_spenders(users: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users who spent the most, ties by user id, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of ``n`` rows per partition, so no task sees all users.
    """
    top = (_ranked_money(users).select("user_id", "money_spend", "no_of_purchase")
           .orderBy(F.col("money_spend").desc(), F.col("user_id").asc()).limit(n))
    ranking = Window.orderBy(F.col("money_spend").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "user_id",
                      "money_spend", "no_of_purchase")


def top_spenders_by_city(users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders of each city category.

    The rank filter lets Spark keep only the top ``n`` per city in each task
    before the shuffle, so a city holding most users is not sorted whole.
    """
    ranking = Window.partitionBy("city_category").orderBy(F.col("money_spend").desc(),
                                                          F.col("user_id").asc())
    ranked = (_ranked_money(users).where(F.col("city_category").isNotNull())
              .select("city_category", "user_id", "money_spend",
                      F.row_number().over(ranking).alias("rank")))
    return ranked.where(F.col("rank") <= n).select(
        "city_category", F.col("rank").cast("int"), "user_id", "money_spend")


def spend_share_by_age_gender(users: DataFrame) -> DataFrame:
    """Each (age, gender) group's spend and its share of total spend."""
    groups = users.groupBy("age", "gender").agg(F.sum("money_spend").alias("money_spend"))
    # The total is taken over the aggregated groups, one row per (age, gender).
    total = F.sum("money_spend").over(Window.partitionBy())
    return groups.select("age", "gender", "money_spend",
                         F.when(total != 0, F.col("money_spend") / total).alias("share"))


def average_spend_by_age(users: DataFrame) -> DataFrame:
    """Average spend and purchase count per user in each age band."""
    return users.groupBy("age").agg(F.count(F.lit(1)).alias("users"),
                                    F.avg("money_spend").alias("avg_spend"),
                                    F.avg("no_of_purchase").alias("avg_purchases"))


def user_spend_histogram(users: DataFrame, width: int = 10000) -> DataFrame:
    """Users and spend per spend band of ``width``; negative totals fall in
    negative bands. NULL, NaN and infinite totals are left out."""
    finite = users.where(F.col("money_spend").isNotNull() & ~F.isnan("money_spend")
                         & (F.abs("money_spend") != F.lit(float("inf"))))
    band = F.try_multiply(F.floor(F.col("money_spend") / width), F.lit(width))
    return finite.groupBy(band.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("money_spend").alias("money_spend"))

