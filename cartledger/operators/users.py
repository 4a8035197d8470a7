"""Per-user state: totals, latest profile, running totals and profile changes.

A user's profile is taken whole from their latest sale (highest record
order), never mixed across sales. All per-user aggregates here are
partial-aggregated before the shuffle, so a user who owns a large share of
the sales adds only one row per map task to the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions import double_or_zero, field, int_or_zero, whole_number
from cartledger.operators.ordered import number_runs, running_aggregates, running_totals
from cartledger.operators.parse import FIELDS, reject_reason, with_fields
from cartledger.schema import PROFILE, SALE_FIELDS, USER_SALES_COLUMNS


def latest_profile(order: Column) -> Column:
    """The six profile fields of the row with the greatest ``order``."""
    return F.max_by(F.struct(*PROFILE), order)


def user_totals(sales: DataFrame, order_cols: list[str] | tuple[str, ...] = ("seq",),
                purchases: str | None = None) -> DataFrame:
    """Total spend, purchase count and latest profile per user.

    Every row counts, including zero and negative amounts and repeated lines. A row stands
    for one purchase, or for as many as the column ``purchases`` says. The profile comes
    from the row that is greatest in ``order_cols``.
    """
    order = F.struct(*order_cols)
    return (sales.groupBy("user_id")
            .agg(latest_profile(order).alias("_p"),
                 F.sum("purchase").alias("money_spend"),
                 (F.sum(purchases) if purchases else F.count(F.lit(1))).alias("no_of_purchase"))
            .select("user_id", "_p.*", "money_spend", "no_of_purchase")
            .select(*USER_SALES_COLUMNS))


def latest_user_profile(sales: DataFrame,
                        order_cols: list[str] | tuple[str, ...] = ("seq",)) -> DataFrame:
    """One profile per user, all six attributes from the user's latest sale."""
    return (sales.groupBy("user_id").agg(latest_profile(F.struct(*order_cols)).alias("_p"))
            .select("user_id", "_p.*"))


def running_user_totals(sales: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each user's cumulative spend and purchase count after each sale, by ``seq``."""
    return running_totals(sales.select("seq", "user_id", "purchase"), ["user_id"], ["seq"],
                          {"money_spend": "purchase"}, ["no_of_purchase"],
                          partitions).select("seq", "user_id", "money_spend", "no_of_purchase")


def user_profile_changes(sales: DataFrame, partitions: int | None = None) -> DataFrame:
    """Users whose profile changed between consecutive sales, with how often.

    ``changes`` counts sales whose profile differs from the user's previous
    sale (in ``seq`` order); ``profiles`` is the number of distinct profiles.
    """
    runs = number_runs(sales.select("user_id", "seq", F.struct(*PROFILE).alias("profile")), ["user_id"], ["seq"],
                       F.col("profile"), lambda before, now: ~before.eqNullSafe(now), "period", partitions)
    # Each step adds up in every task first, so a heavy buyer's sales are never in one place.
    periods = runs.groupBy("user_id", "profile", "period").agg(F.count(F.lit(1)).alias("sales"))
    return (periods.groupBy("user_id", "profile").agg(F.count(F.lit(1)).alias("periods"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles"), (F.sum("periods") - 1).alias("changes"))
            .where("changes >= 1"))


def user_profile_history(sales: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each user's periods of one unchanged profile, with the spend made under it.

    A period is a longest run of sales, in ``seq`` order, with the same six profile fields;
    a profile that comes back later starts a new period. Periods are numbered from 1.
    """
    runs = number_runs(sales.select("user_id", "seq", *PROFILE, "purchase"), ["user_id"], ["seq"],
                       F.struct(*PROFILE), lambda before, now: ~before.eqNullSafe(now), "period", partitions)
    return (runs.groupBy("user_id", "period")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.max_by(F.struct(*PROFILE), "seq").alias("_p"),
                 F.sum("purchase").alias("money_spend"), F.count(F.lit(1)).alias("no_of_purchase"))
            .select("user_id", "period", "first_seq", "last_seq", "_p.*", "money_spend", "no_of_purchase"))


def shopping_sessions(sales: DataFrame, gap: str = "30 minutes", partitions: int | None = None) -> DataFrame:
    """Each user's shopping sessions by message time, however late messages arrived.

    A session ends where the next message is at least ``gap`` later. Returns its first and
    last time, purchases, different products and spend. A session of very many purchases is
    first added up by product.
    """
    runs = number_runs(
        sales.select("user_id", "timestamp", "product_id", "purchase"), ["user_id"], ["timestamp"],
        F.col("timestamp"), lambda before, now: before + F.expr(f"INTERVAL {gap}") <= now, "session", partitions)
    by_product = runs.groupBy("user_id", "session", "product_id").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("purchases"), F.sum("purchase").alias("money_spend"))
    return by_product.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("products"),
        F.sum("money_spend").alias("money_spend")).drop("session")


def purchase_limit_breaches(sales: DataFrame, limit: int = 2, partitions: int | None = None) -> DataFrame:
    """Users who bought more than ``limit`` of one product within 24 hours.

    ``sales`` has user_id, product_id and the timestamp of each piece bought. The pieces
    bought from a time on, within 24 hours, are those before the end of that span less those
    before its start, so two running counts give them, also for a buyer with very many pieces.
    Returns the largest number and the earliest time from which it was bought.
    """
    key = ["user_id", "product_id"]
    times = sales.groupBy(*key, F.col("timestamp").alias("start")).agg(F.count(F.lit(1)).alias("pieces"))
    day = F.expr("INTERVAL 24 HOURS")
    # At equal times, an end comes before a purchase: the span leaves its last moment out.
    marks = times.select(*key, "start", F.explode(F.array(
        F.struct((F.col("start") + day).alias("at"), F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("pieces")),
        F.struct(F.col("start").alias("at"), F.lit(1).alias("kind"), F.col("pieces")))).alias("mark")).select(
        *key, "start", "mark.*")
    counted = running_aggregates(marks, key, ["at", "kind"], {"before": ("sum", "pieces")},
                                 include_current=False, partitions=partitions)
    before = F.coalesce(F.col("before"), F.lit(0))
    spans = counted.groupBy(*key, "start").agg(
        F.sum(F.when(F.col("kind") == 0, before).otherwise(-before)).alias("purchases"))
    most = F.max(F.struct("purchases", (-F.unix_micros("start")).alias("early"))).alias("most")
    return (spans.groupBy(*key).agg(most).where(F.col("most.purchases") > limit)
            .select(*key, "most.purchases", F.timestamp_micros(-F.col("most.early")).alias("window_start")))


AGE_BANDS = ["0-17", "18-25", "26-35", "36-45", "46-50", "51-55", "55+"]


def uniform_user_totals(messages: DataFrame) -> DataFrame:
    """Per-user totals whose profile text has one spelling per value.

    Spaces and tabs around a value, case, kinds of dash and the long forms of the genders
    don't matter. The profile comes whole from the user's latest message in which all six
    fields can be read; it is NULL if there is none. Spend and purchases cover all messages.
    """
    split = with_fields(messages).where(reject_reason().isNull())
    text = {name: F.upper(F.translate(F.regexp_replace(field(FIELDS, place), "^[ \\t]+|[ \\t]+$", ""),
                                      "\u2010\u2011\u2012\u2013\u2014\u2015", "------"))
            for place, name in enumerate(SALE_FIELDS) if name in PROFILE}
    gender = F.when(text["gender"] == "FEMALE", "F").when(text["gender"] == "MALE", "M").otherwise(text["gender"])
    # A NULL stands for a number that can't be read; bad numbers elsewhere count as zero.
    occupation, marital = (whole_number(field(FIELDS, SALE_FIELDS.index(name))).try_cast("int")
                           for name in ("occupation", "marital_status"))
    profile = F.struct(
        gender.alias("gender"), text["age"].alias("age"), occupation.alias("occupation"),
        text["city_category"].alias("city_category"),
        text["stay_in_current_city_years"].alias("stay_in_current_city_years"), marital.alias("marital_status"))
    readable = (gender.isin("F", "M") & text["age"].isin(AGE_BANDS) & text["city_category"].isin("A", "B", "C")
                & text["stay_in_current_city_years"].isin("0", "1", "2", "3", "4+")
                & occupation.between(0, 20) & marital.isin(0, 1))
    sales = split.select(
        int_or_zero(field(FIELDS, 0)).alias("user_id"), double_or_zero(field(FIELDS, 11)).alias("purchase"),
        profile.alias("profile"),
        F.when(readable, F.struct(whole_number("key").alias("seq"), "partition", "offset")).alias("order"))
    # Rows without an order never give the profile.
    return (sales.where("user_id <> 0").groupBy("user_id")
            .agg(F.max_by("profile", "order").alias("p"), F.sum("purchase").alias("money_spend"),
                 F.count(F.lit(1)).alias("no_of_purchase"))
            .select("user_id", "p.*", "money_spend", "no_of_purchase"))
