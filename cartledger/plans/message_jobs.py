"""Jobs over the landed purchase topic (one row per message)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.operators import messages as checks
from cartledger.operators import parse, reports, users
from cartledger.session import new_run_folder
from cartledger.sources.tables import messages


def parse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed sale row (twelve fields plus record order) per parsable message."""
    return parse.parse_sales(messages(spark, data_dir, ["key", "value"]))


def message_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's value with its key read as the numeric record order."""
    return parse.message_payload(messages(spark, data_dir, ["key", "value"]))


def reject_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be parsed (NULL value or fewer than twelve fields), with the reason."""
    return parse.reject_short_lines(messages(spark, data_dir, ["key", "value"]))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comma-separated fields of every non-NULL message value."""
    return parse.split_lines(messages(spark, data_dir, ["value"]))


def int_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every integer field of the parsable lines with its value, zero when it does not parse."""
    return parse.integer_fields(messages(spark, data_dir, ["value"]))


def double_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount field of the parsable lines as a double, zero when it does not parse."""
    return parse.amount_field(messages(spark, data_dir, ["value"]))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than an earlier offset of their topic partition, and by how much."""
    return checks.late_messages(messages(spark, data_dir, ["key", "timestamp"]))


def shopping_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's shopping sessions by message time, ended by a pause of at least ``gap``."""
    parsed = parse.parse_messages(messages(spark, data_dir, ["key", "value", "timestamp"]), keep=["timestamp"])
    return users.shopping_sessions(parsed.where("user_id <> 0"), gap)


def purchase_limit_breaches(spark: SparkSession, data_dir: str, limit: int = 2) -> DataFrame:
    """Buyers of more than ``limit`` pieces of one product within 24 hours.

    Returns don't count, and a line that was sent again is the purchase it was first.
    """
    sent = messages(spark, data_dir, ["key", "value", "timestamp"]).groupBy("key", "value").agg(
        F.min("timestamp").alias("timestamp"))
    bought = parse.parse_messages(sent, keep=["timestamp"]).where("user_id <> 0 AND NOT purchase < 0")
    return users.purchase_limit_breaches(bought, limit)


def uniform_user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals with one spelling for each profile value."""
    return users.uniform_user_totals(messages(spark, data_dir, ["key", "value"]))


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line numbers sent more than once, with how many messages and distinct values carry them."""
    return checks.resent_lines(messages(spark, data_dir, ["key", "value", "timestamp"]))


def latest_profile_by_message_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile per user when producer time orders the messages."""
    parsed = parse.parse_messages(messages(spark, data_dir, ["key", "value", "timestamp"]),
                                  keep=["timestamp", "partition", "offset"])
    return users.latest_user_profile(parsed, ("timestamp", "partition", "offset"))


def user_totals_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals straight from the topic: ties on seq go to the later
    partition, then offset."""
    parsed = parse.parse_messages(messages(spark, data_dir, ["key", "value"]),
                                  keep=["partition", "offset"])
    return users.user_totals(parsed, ("seq", "partition", "offset"))


def entry_spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw topic messages to rounded spend and user count per age band."""
    return reports.spend_by_age(user_totals_from_messages(spark, data_dir))


def sale_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per validation check; rejected messages are quarantined."""
    return parse.quality_counts(messages(spark, data_dir, ["key", "value"]),
                                new_run_folder(spark, "sale_line_quality_report") + "/rejected")


def dedupe_landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic table with each message once and read it back."""
    target = new_run_folder(spark, "dedupe_landed_messages") + "/messages"
    messages(spark, data_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---- Reference SQL (DuckDB) over the landed tables, used to test the jobs ----

# One row per message: copies are identical rows.
UNIQUE_MESSAGES_SQL = "(SELECT DISTINCT * FROM sale_messages)"

# A value's fields: split at every comma, trailing empty fields dropped.
SPLIT_VALUE_SQL = ("CASE WHEN regexp_full_match(value, ',+') THEN []::VARCHAR[] "
                   "ELSE string_split(regexp_replace(value, ',+$', ''), ',') END")


def int_or_zero_sql(text: str) -> str:
    """A 32-bit integer of ASCII digits with optional sign, else 0."""
    return (f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
            f"THEN coalesce(TRY_CAST({text} AS INTEGER), 0) ELSE 0 END)")


def double_or_zero_sql(text: str) -> str:
    """A JVM-style floating literal (decimal or hexadecimal, optional d/f
    suffix, NaN, Infinity), surrounding control characters ignored, else 0.0."""
    t = f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    decimal = "[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)"
    hexa = "[+-]?0[xX]([0-9a-fA-F]+\\.?[0-9a-fA-F]*|\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    hex_value = (
        f"((CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END) * "
        f"TRY_CAST('0x' || replace(regexp_extract({t}, '0[xX]([0-9a-fA-F.]+)[pP]', 1), '.', '')"
        f" AS UBIGINT)::DOUBLE / pow(16, length(regexp_extract({t}, '\\.([0-9a-fA-F]*)[pP]', 1)))"
        f" * pow(2, TRY_CAST(regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)))")
    return (f"(CASE WHEN regexp_full_match({t}, '{decimal}') "
            f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '{hexa}') THEN {hex_value} ELSE 0.0 END)")


WHOLE_NUMBER_KEY_SQL = ("CASE WHEN regexp_full_match(key, '[+-]?[0-9]+') "
                        "THEN TRY_CAST(key AS BIGINT) END")

# Every parsable message (twelve fields or more) as a typed sale row, with its
# topic coordinates and producer time.
PARSED_MESSAGES_SQL = f"""(SELECT "partition", "offset", "timestamp", key, value,
  {WHOLE_NUMBER_KEY_SQL} AS seq,
  {int_or_zero_sql('f[1]')} AS user_id, f[2] AS product_id, f[3] AS gender, f[4] AS age,
  {int_or_zero_sql('f[5]')} AS occupation, f[6] AS city_category,
  f[7] AS stay_in_current_city_years, {int_or_zero_sql('f[8]')} AS marital_status,
  {int_or_zero_sql('f[9]')} AS product_category_1, {int_or_zero_sql('f[10]')} AS product_category_2,
  {int_or_zero_sql('f[11]')} AS product_category_3, {double_or_zero_sql('f[12]')} AS purchase
FROM (SELECT *, {SPLIT_VALUE_SQL} AS f FROM {UNIQUE_MESSAGES_SQL} m WHERE value IS NOT NULL) s
WHERE len(f) >= 12)"""

PARSE_SALES_SQL = f"""SELECT seq, user_id, product_id, gender, age, occupation, city_category,
  stay_in_current_city_years, marital_status, product_category_1, product_category_2,
  product_category_3, purchase FROM {PARSED_MESSAGES_SQL} p"""

MESSAGE_PAYLOAD_SQL = f"SELECT {WHOLE_NUMBER_KEY_SQL} AS seq, value FROM {UNIQUE_MESSAGES_SQL} m"

REJECT_SHORT_LINES_SQL = f"""SELECT key, "partition", "offset", value,
  CASE WHEN value IS NULL THEN 'null_value' ELSE 'short_line' END AS reason
FROM {UNIQUE_MESSAGES_SQL} m WHERE value IS NULL OR len({SPLIT_VALUE_SQL}) < 12"""

SPLIT_FIELDS_SQL = f"""SELECT "partition", "offset", {SPLIT_VALUE_SQL} AS fields
FROM {UNIQUE_MESSAGES_SQL} m WHERE value IS NOT NULL"""

INT_OR_ZERO_SQL = f"""SELECT "partition", "offset", position, f[position + 1] AS text,
  {int_or_zero_sql('f[position + 1]')} AS number
FROM (SELECT *, {SPLIT_VALUE_SQL} AS f FROM {UNIQUE_MESSAGES_SQL} m WHERE value IS NOT NULL) s,
  (SELECT unnest([0, 4, 7, 8, 9, 10]) AS position) p
WHERE len(f) >= 12"""

DOUBLE_OR_ZERO_SQL = f"""SELECT "partition", "offset", f[12] AS text,
  {double_or_zero_sql('f[12]')} AS amount
FROM (SELECT *, {SPLIT_VALUE_SQL} AS f FROM {UNIQUE_MESSAGES_SQL} m WHERE value IS NOT NULL) s
WHERE len(f) >= 12"""

LATE_MESSAGES_SQL = f"""SELECT "partition", "offset", key, "timestamp",
  epoch_us(latest) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM {UNIQUE_MESSAGES_SQL} m) w
WHERE "timestamp" < latest"""

RESENT_LINES_SQL = f"""SELECT key, count(*) AS messages,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS "values",
  min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM {UNIQUE_MESSAGES_SQL} m GROUP BY key HAVING count(*) > 1"""

PROFILE_STRUCT_SQL = ("struct_pack(gender := gender, age := age, occupation := occupation, "
                      "city_category := city_category, "
                      "stay_in_current_city_years := stay_in_current_city_years, "
                      "marital_status := marital_status)")

LATEST_PROFILE_BY_MESSAGE_TIME_SQL = f"""SELECT user_id, p.gender, p.age, p.occupation,
  p.city_category, p.stay_in_current_city_years, p.marital_status
FROM (SELECT user_id, arg_max({PROFILE_STRUCT_SQL},
  struct_pack(t := "timestamp", pa := "partition", o := "offset")) AS p
  FROM {PARSED_MESSAGES_SQL} m GROUP BY user_id) g"""

# Per-user totals from the topic: profile of the greatest (seq, partition, offset).
USER_TOTALS_FROM_MESSAGES_SQL = f"""SELECT user_id, p.gender, p.age, p.occupation,
  p.city_category, p.stay_in_current_city_years, p.marital_status, money_spend, no_of_purchase
FROM (SELECT user_id, arg_max({PROFILE_STRUCT_SQL},
  struct_pack(s := seq, pa := "partition", o := "offset")) AS p,
  sum(purchase) AS money_spend, count(*) AS no_of_purchase
  FROM {PARSED_MESSAGES_SQL} m GROUP BY user_id) g"""

ENTRY_SPEND_BY_AGE_SQL = f"""SELECT age,
  CAST(round(TRY_CAST(sum(money_spend) AS DECIMAL(38,10)), 2) AS DECIMAL(31,2)) AS money_spend,
  count(*) AS item_purchase FROM ({USER_TOTALS_FROM_MESSAGES_SQL}) u GROUP BY age"""

def valid_int_sql(text: str) -> str:
    """Whether a field is an optional sign and ASCII digits fitting 32 bits."""
    return (f"coalesce(regexp_full_match({text}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({text} AS INTEGER) IS NOT NULL, false)")


def valid_double_sql(text: str) -> str:
    """Whether a field, surrounding control characters ignored, is a floating literal."""
    t = f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    literal = ("[+-]?(NaN|Infinity|((([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
               "|0[xX]([0-9a-fA-F]+\\.?[0-9a-fA-F]*|\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?))")
    return f"coalesce(regexp_full_match({t}, '{literal}'), false)"


def present_but_invalid_sql(text: str) -> str:
    """Whether a field is non-empty but not a valid 32-bit integer."""
    return f"(length({text}) > 0 AND NOT {valid_int_sql(text)})"


SALE_LINE_QUALITY_REPORT_SQL = f"""WITH s AS (
  SELECT *, {SPLIT_VALUE_SQL} AS f FROM {UNIQUE_MESSAGES_SQL} m),
p AS (SELECT * FROM s WHERE value IS NOT NULL AND len(f) >= 12),
bad AS (SELECT
  NOT {valid_int_sql('f[1]')} AS u,
  NOT {valid_int_sql('f[5]')} AS o,
  NOT {valid_int_sql('f[8]')} AS ms,
  NOT {valid_double_sql('f[12]')} AS pu,
  {present_but_invalid_sql('f[9]')} OR {present_but_invalid_sql('f[10]')}
    OR {present_but_invalid_sql('f[11]')} AS c,
  len(f) > 12 AS x FROM p)
SELECT 'null_value' AS "check", (SELECT count(*) FROM s WHERE value IS NULL) AS messages
UNION ALL SELECT 'short_line', (SELECT count(*) FROM s WHERE value IS NOT NULL AND len(f) < 12)
UNION ALL SELECT 'parsed', (SELECT count(*) FROM p)
UNION ALL SELECT 'bad_user_id', (SELECT count(*) FROM bad WHERE u)
UNION ALL SELECT 'bad_occupation', (SELECT count(*) FROM bad WHERE o)
UNION ALL SELECT 'bad_marital_status', (SELECT count(*) FROM bad WHERE ms)
UNION ALL SELECT 'bad_purchase', (SELECT count(*) FROM bad WHERE pu)
UNION ALL SELECT 'bad_category', (SELECT count(*) FROM bad WHERE c)
UNION ALL SELECT 'extra_fields', (SELECT count(*) FROM bad WHERE x)"""

DEDUPE_LANDED_MESSAGES_SQL = f"""SELECT key, value, topic, "partition", "offset", "timestamp"
FROM {UNIQUE_MESSAGES_SQL} m"""

SHOPPING_SESSIONS_SQL = f"""WITH p AS (SELECT * FROM {PARSED_MESSAGES_SQL} m WHERE user_id <> 0),
n AS (SELECT *, CASE WHEN "timestamp" < lag("timestamp") OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY "timestamp"
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM n)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS purchases,
  count(DISTINCT product_id) AS products, sum(purchase) AS money_spend FROM s GROUP BY user_id, session"""

PURCHASE_LIMIT_BREACHES_SQL = f"""WITH b AS (SELECT user_id, product_id, min("timestamp") AS t
  FROM {PARSED_MESSAGES_SQL} m WHERE user_id <> 0 AND NOT purchase < 0 GROUP BY key, value, user_id, product_id),
n AS (SELECT user_id, product_id, t, count(*) OVER (PARTITION BY user_id, product_id ORDER BY t
  RANGE BETWEEN CURRENT ROW AND INTERVAL '23:59:59.999999' FOLLOWING) AS n FROM b)
SELECT user_id, product_id, max(n) AS purchases, arg_max(t, struct_pack(n := n, e := -epoch_us(t))) AS window_start
FROM n GROUP BY user_id, product_id HAVING max(n) > 2"""

_TIDY = "upper(translate(trim(f[{}], ' \t'), '\u2010\u2011\u2012\u2013\u2014\u2015', '------'))"

UNIFORM_USER_SALES_SQL = f"""WITH s AS (SELECT *, {SPLIT_VALUE_SQL} AS f FROM {UNIQUE_MESSAGES_SQL} m),
t AS (SELECT *, CASE {_TIDY.format(3)} WHEN 'FEMALE' THEN 'F' WHEN 'MALE' THEN 'M' ELSE {_TIDY.format(3)} END AS g,
  {_TIDY.format(4)} AS a, {_TIDY.format(6)} AS c, {_TIDY.format(7)} AS y,
  CASE WHEN {valid_int_sql('f[5]')} THEN TRY_CAST(f[5] AS INTEGER) END AS o,
  CASE WHEN {valid_int_sql('f[8]')} THEN TRY_CAST(f[8] AS INTEGER) END AS ms
  FROM s WHERE value IS NOT NULL AND len(f) >= 12),
p AS (SELECT CASE WHEN {valid_int_sql('f[1]')} THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
  TRY_CAST(key AS BIGINT) AS seq, "partition", "offset",
  struct_pack(gender := g, age := a, occupation := o, city_category := c, stay_in_current_city_years := y,
    marital_status := ms) AS profile
  FROM t WHERE g IN ('F', 'M') AND a IN ('0-17', '18-25', '26-35', '36-45', '46-50', '51-55', '55+')
    AND c IN ('A', 'B', 'C') AND y IN ('0', '1', '2', '3', '4+') AND o BETWEEN 0 AND 20 AND ms IN (0, 1)),
r AS (SELECT user_id, arg_max(profile, struct_pack(s := seq, pa := "partition", o := "offset")) AS p
  FROM p GROUP BY user_id)
SELECT u.user_id, p.gender, p.age, p.occupation, p.city_category, p.stay_in_current_city_years, p.marital_status,
  u.money_spend, u.no_of_purchase
FROM ({USER_TOTALS_FROM_MESSAGES_SQL}) u LEFT JOIN r USING (user_id) WHERE u.user_id <> 0"""
