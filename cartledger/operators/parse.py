"""From keyed text messages to typed sale rows.

A sale line has twelve positional fields. Numbers that do not parse become
zero rather than NULL, so a header line or a damaged amount still counts as a
purchase (of 0.0, by user 0 for a header). Lines with fewer than twelve
fields, or a NULL value, cannot be parsed at all: they are separated out as
rejects (or, in strict mode, fail the job).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cartledger.functions import (double_or_zero, field, int_or_zero, split_fields,
                                  whole_number)
from cartledger.functions.numbers import INTEGER_TEXT, is_float_literal
from cartledger.schema import (INT_POSITIONS, MIN_FIELDS, PRODUCT, PROFILE, SALE_COLUMNS,
                               SALE_FIELDS, USER_SALES_COLUMNS)

FIELDS = "_fields"


def message_payload(messages: DataFrame) -> DataFrame:
    """Each message's value with its key kept as a numeric record order ``seq``."""
    return messages.select(whole_number("key").alias("seq"), "value")


def with_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the split fields of each value as ``_fields``."""
    return df.withColumn(FIELDS, split_fields(F.col(value_col)))


def reject_reason(value_col: str = "value") -> Column:
    """Why a message cannot be parsed, or NULL when it can."""
    return (F.when(F.col(value_col).isNull(), F.lit("null_value"))
            .when(F.size(FIELDS) < MIN_FIELDS, F.lit("short_line")))


def typed_fields() -> list[Column]:
    """The twelve fields of a split line, typed, with the zero fallback."""
    columns = []
    for position, name in enumerate(SALE_FIELDS):
        text = field(FIELDS, position)
        if position in INT_POSITIONS:
            columns.append(int_or_zero(text).alias(name))
        elif name == "purchase":
            columns.append(double_or_zero(text).alias(name))
        else:
            columns.append(text.alias(name))
    return columns


def parse_messages(messages: DataFrame, keep: list[str] | tuple[str, ...] = (),
                   strict: bool = False) -> DataFrame:
    """Typed sale rows of the parsable messages, plus the ``keep`` columns.

    ``seq`` is the message key read as a whole number. With ``strict`` the
    job fails on the first message that cannot be parsed.
    """
    split = with_fields(messages).withColumn("_reject", reject_reason())
    if strict:
        split = split.withColumn("_reject", F.when(
            F.col("_reject").isNotNull(),
            F.raise_error(F.concat(F.lit("cannot parse message with key "),
                                   F.coalesce(F.col("key"), F.lit("NULL")),
                                   F.lit(": "), F.col("_reject")))))
    valid = split.where(F.col("_reject").isNull())
    return valid.select(*keep, whole_number("key").alias("seq"), *typed_fields())


def parse_sales(messages: DataFrame, strict: bool = False) -> DataFrame:
    """One typed sale row of twelve fields plus ``seq`` per parsable message."""
    return parse_messages(messages, strict=strict).select(*SALE_COLUMNS)


def reject_short_lines(messages: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, with the reason: ``null_value`` or ``short_line``.

    Together with :func:`parse_sales` this covers every message exactly once.
    """
    split = with_fields(messages).withColumn("reason", reject_reason())
    return split.where(F.col("reason").isNotNull()).select(
        "key", "partition", "offset", "value", "reason")


def split_lines(messages: DataFrame) -> DataFrame:
    """The split fields of every non-NULL message value."""
    return (messages.where(F.col("value").isNotNull())
            .select("partition", "offset", split_fields("value").alias("fields")))


def integer_fields(messages: DataFrame) -> DataFrame:
    """Each integer field of the parsable lines with its parsed value."""
    split = with_fields(messages.where(F.col("value").isNotNull()))
    split = split.where(F.size(FIELDS) >= MIN_FIELDS)
    positions = F.array(*[F.lit(p) for p in INT_POSITIONS])
    exploded = split.select("partition", "offset", F.explode(positions).alias("position"),
                            FIELDS)
    text = F.element_at(F.col(FIELDS), F.col("position") + 1)
    return exploded.select("partition", "offset", F.col("position").cast("int"),
                           text.alias("text"), int_or_zero(text).alias("number"))


def amount_field(messages: DataFrame) -> DataFrame:
    """The amount field of the parsable lines with its parsed double."""
    split = with_fields(messages.where(F.col("value").isNotNull()))
    split = split.where(F.size(FIELDS) >= MIN_FIELDS)
    text = field(FIELDS, 11)
    return split.select("partition", "offset", text.alias("text"),
                        double_or_zero(text).alias("amount"))


def nest_sales(sales: DataFrame) -> DataFrame:
    """Each sale separated into its ``user`` part and its ``buy`` part."""
    return sales.select("seq", F.struct("user_id", *PROFILE).alias("user"),
                        F.struct(*PRODUCT).alias("buy"))


def purchase_measures(sales: DataFrame) -> DataFrame:
    """Each sale's user profile with its amount and a count of one."""
    return sales.select("seq", "user_id", *PROFILE, "purchase",
                        F.lit(1).cast("bigint").alias("one"))


def nest_user_summary(users: DataFrame) -> DataFrame:
    """Per-user rows held as a profile part and a totals part."""
    return users.select("user_id", F.struct(*PROFILE).alias("profile"),
                        F.struct("money_spend", "no_of_purchase").alias("totals"))


def flatten_user_summary(nested: DataFrame) -> DataFrame:
    """The nine flat columns of the per-user table from nested parts."""
    return nested.select("user_id", "profile.*", "totals.*").select(*USER_SALES_COLUMNS)


def quality_counts(messages: DataFrame, quarantine: str) -> DataFrame:
    """Count messages per validation check, all nine checks always present.

    The messages are read once: they are counted while the rejected ones are written to
    the new folder ``quarantine``, with key, partition, offset, value and reason.
    ``null_value``, ``short_line`` and ``parsed`` partition the messages;
    among parsed ones, ``bad_*`` count fields that fell back to zero and
    ``extra_fields`` lines with more than twelve fields.
    """
    split = with_fields(messages).withColumn("reason", reject_reason())
    parsed = F.col("reason").isNull()

    def invalid_int(position: int) -> Column:
        text = field(FIELDS, position)
        valid = text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull()
        return ~F.coalesce(valid, F.lit(False))

    bad_amount = ~F.coalesce(is_float_literal(field(FIELDS, 11)), F.lit(False))
    bad_category = F.lit(False)
    for position in (8, 9, 10):
        text = field(FIELDS, position)
        bad_category = bad_category | ((F.length(text) > 0) & invalid_int(position))

    checks = {
        "null_value": F.col("reason") == "null_value",
        "short_line": F.col("reason") == "short_line",
        "parsed": parsed,
        "bad_user_id": parsed & invalid_int(0),
        "bad_occupation": parsed & invalid_int(4),
        "bad_marital_status": parsed & invalid_int(7),
        "bad_purchase": parsed & bad_amount,
        "bad_category": parsed & bad_category,
        "extra_fields": parsed & (F.size(FIELDS) > MIN_FIELDS),
    }
    counts = Observation()
    (split.observe(counts, *[F.count_if(check).alias(name) for name, check in checks.items()])
     .where(~parsed).select("key", "partition", "offset", "value", "reason")
     .write.parquet(quarantine))
    found = counts.get  # empty if there were no messages
    return messages.sparkSession.createDataFrame(
        [(name, found.get(name, 0)) for name in checks], "check string, messages bigint")
