"""Jobs that export, import, publish and rebuild stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.operators import cells, parse, reports
from cartledger.plans import message_jobs as message_sql
from cartledger.operators.users import user_totals
from cartledger.session import new_run_folder
from cartledger.sources import lines, tables
from cartledger.sources.topic import publish_messages as publish
from cartledger.sources.topic import publish_in_batches, read_topic
from cartledger.store.tables import user_sales_table

# The six demographic reports, as SQL over the per-user table. The user count
# column is named item_purchase because it counts non-NULL purchase counts,
# that is users, not purchases.
REPORT_SQL = {
    "users_by_gender":
        "SELECT gender, COUNT(gender) AS count FROM user_sales GROUP BY gender",
    "users_by_age_gender":
        "SELECT age, gender, COUNT(age) AS age_count FROM user_sales GROUP BY age, gender",
    "spend_by_age":
        "SELECT age, ROUND(TRY_CAST(SUM(money_spend) AS DECIMAL(38,10)), 2) AS money_spend, "
        "COUNT(no_of_purchase) AS item_purchase FROM user_sales GROUP BY age",
    "spend_by_city":
        "SELECT city_category, ROUND(TRY_CAST(SUM(money_spend) AS DECIMAL(38,10)), 2) "
        "AS money_spend, COUNT(no_of_purchase) AS item_purchase FROM user_sales "
        "GROUP BY city_category",
    "spend_by_marital_status":
        "SELECT marital_status, COUNT(marital_status) AS marital_status_count, "
        "ROUND(TRY_CAST(SUM(money_spend) AS DECIMAL(38,10)), 2) AS money_spend, "
        "COUNT(no_of_purchase) AS item_purchase FROM user_sales GROUP BY marital_status",
    "spend_by_stay_years":
        "SELECT stay_in_current_city_years, "
        "ROUND(TRY_CAST(SUM(money_spend) AS DECIMAL(38,10)), 2) AS money_spend, "
        "COUNT(no_of_purchase) AS item_purchase FROM user_sales "
        "GROUP BY stay_in_current_city_years",
}


# The first line of an export file that names its fields.
HEADER = ("User_ID,Product_ID,Gender,Age,Occupation,City_Category,Stay_In_Current_City_Years,"
          "Marital_Status,Product_Category_1,Product_Category_2,Product_Category_3,Purchase")


def _session_over_users(spark: SparkSession, data_dir: str, table: str | None) -> SparkSession:
    """A session in which ``user_sales`` means the given catalog table, or the landed users.

    Only this session sees the name that way; the catalog's own ``user_sales``, which an
    ingest may be writing to, stays registered as it is.
    """
    session = spark.newSession()
    users = session.table(table) if table else reports.read_through_declared_lengths(
        tables.user_summary(session, data_dir))
    users.createOrReplaceTempView("user_sales")
    return session


def sql_over_user_sales(spark: SparkSession, data_dir: str, sql: str = REPORT_SQL["spend_by_age"],
                        table: str | None = None, show: bool = False) -> DataFrame:
    """Run a caller-given SQL text against the per-user table and show the result.

    ``table`` names an existing table, such as the one a running ingest keeps; without it
    the landed per-user rows are queried.
    """
    result = _session_over_users(spark, data_dir, table).sql(sql)
    if show:
        result.show()
    return result


def demographic_reports(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Run the six reports over the per-user table (an existing one, if named), store each,
    and return them together: one row per report group with its key as JSON."""
    session = _session_over_users(spark, data_dir, table)
    folder = new_run_folder(spark, "demographic_reports")
    combined = None
    for name, sql in REPORT_SQL.items():
        session.sql(sql).write.parquet(f"{folder}/{name}")
        stored = spark.read.parquet(f"{folder}/{name}")
        measures = [c for c in stored.columns if c in ("money_spend",)]
        counts = [c for c in stored.columns if c in ("count", "age_count", "item_purchase")]
        keys = [c for c in stored.columns if c not in measures + counts
                and c != "marital_status_count"]
        row = stored.select(
            F.lit(name).alias("report"),
            F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}).alias("group"),
            (F.col("money_spend") if measures else F.lit(None).cast("decimal(31,2)"))
            .alias("money_spend"), F.col(counts[0]).alias("users"))
        combined = row if combined is None else combined.unionByName(row)
    return combined


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rows exported as binary store cells, one per non-NULL column."""
    return cells.rows_to_cells(tables.user_summary(spark, data_dir))


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed per-user rows rebuilt from the newest version of each store cell."""
    return cells.cells_to_rows(tables.user_sales_cells(spark, data_dir))


def store_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells to put or delete so that the store holds exactly the per-user table."""
    return cells.cell_corrections(tables.user_summary(spark, data_dir), tables.user_sales_cells(spark, data_dir))


def reload_user_sales_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the user_sales table with rows rebuilt from the cell export."""
    table = user_sales_table(spark, new_run_folder(spark, "reload_from_cells") + "/user_sales")
    rows = cells.cells_to_rows(tables.user_sales_cells(spark, data_dir))
    table.replace(rows)
    return table.latest()


def scan_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed export line as text, headers and malformed lines included."""
    return lines.scan_sale_lines(tables.export_lines(spark, data_dir))


def number_lines(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Every export line keyed by its position across all files, in file order."""
    return lines.number_lines(tables.export_lines(spark, data_dir), start)


def replay_exports_to_topic(spark: SparkSession, data_dir: str, start: int = 1,
                            max_messages_per_batch: int = 100_000) -> DataFrame:
    """Publish every export line, numbered in file order, to the purchases
    topic, at most ``max_messages_per_batch`` messages at a time."""
    topic = new_run_folder(spark, "replay_exports") + "/purchases"
    numbered = lines.number_lines(tables.export_lines(spark, data_dir), start)
    publish_in_batches(numbered, topic, batch_messages=max_messages_per_batch)
    return read_topic(spark, topic).select("key", "value")


def publish_messages(spark: SparkSession, data_dir: str, topic: str = "purchases_copy"
                     ) -> DataFrame:
    """Write every landed message's key and value to a topic; read it back."""
    path = new_run_folder(spark, "publish") + f"/{topic}"
    publish(tables.messages(spark, data_dir), path, topic=topic)
    return read_topic(spark, path).select("key", "value")


def without_headers(exported: DataFrame) -> DataFrame:
    """Export lines without the files' header lines, also behind a byte order mark."""
    text = F.regexp_replace("line", "^\uFEFF|\\r$", "")
    return exported.where(~((F.col("byte_offset") == 0) & text.eqNullSafe(F.lit(HEADER))))


def backfill_user_sales_from_exports(spark: SparkSession, data_dir: str,
                                     drop_headers: bool = False) -> DataFrame:
    """Rebuild the per-user table in one batch from the landed export files;
    rejected lines go to the table's quarantine folder. Header lines count
    as purchases of 0.0 by user 0 unless ``drop_headers`` removes them; a first
    line that is a sale always counts."""
    table = user_sales_table(spark, new_run_folder(spark, "backfill") + "/user_sales")
    exported = tables.export_lines(spark, data_dir)
    if drop_headers:
        exported = without_headers(exported)
    numbered = lines.number_lines(exported)
    table.replace(user_totals(parse.parse_messages(numbered)))
    quarantine_lines(numbered, table.quarantine_dir)
    return table.latest()


def quarantine_lines(numbered: DataFrame, path: str) -> None:
    """Store the numbered lines that cannot be parsed, with the reason."""
    split = parse.with_fields(numbered).withColumn("reason", parse.reject_reason())
    split.where(F.col("reason").isNotNull()).select("key", "value", "reason").write.parquet(path)


def header_free_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-user table from the export files without their header lines."""
    return backfill_user_sales_from_exports(spark, data_dir, drop_headers=True)


# ---- Reference SQL (DuckDB) over the landed tables, used to test the jobs ----

ROWS_TO_CELLS_SQL = """WITH u AS (SELECT (CAST(user_id AS INTEGER)::BIT)::BLOB AS row_key, * FROM user_summary)
SELECT row_key, 'fields' AS family, qualifier, value FROM (
  SELECT row_key, 'Gender' AS qualifier, encode(gender) AS value FROM u
  UNION ALL SELECT row_key, 'Age', encode(age) FROM u
  UNION ALL SELECT row_key, 'Occupation', (occupation::BIT)::BLOB FROM u
  UNION ALL SELECT row_key, 'City_Category', encode(city_category) FROM u
  UNION ALL SELECT row_key, 'Stay_In_Current_City_Years', encode(stay_in_current_city_years) FROM u
  UNION ALL SELECT row_key, 'Marital_Status', (marital_status::BIT)::BLOB FROM u
  UNION ALL SELECT row_key, 'Money_Spend', (money_spend::BIT)::BLOB FROM u
  UNION ALL SELECT row_key, 'No_of_Purchase', (no_of_purchase::BIT)::BLOB FROM u
) c WHERE value IS NOT NULL"""

CELLS_TO_ROWS_SQL = """WITH newest AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value FROM user_sales_cells
  WHERE family = 'fields' AND qualifier IN ('Gender', 'Age', 'Occupation', 'City_Category',
    'Stay_In_Current_City_Years', 'Marital_Status', 'Money_Spend', 'No_of_Purchase')
  GROUP BY row_key, qualifier),
wide AS (SELECT row_key,
  max(value) FILTER (WHERE qualifier = 'Gender') AS g,
  max(value) FILTER (WHERE qualifier = 'Age') AS a,
  max(value) FILTER (WHERE qualifier = 'Occupation') AS o,
  max(value) FILTER (WHERE qualifier = 'City_Category') AS c,
  max(value) FILTER (WHERE qualifier = 'Stay_In_Current_City_Years') AS y,
  max(value) FILTER (WHERE qualifier = 'Marital_Status') AS m,
  max(value) FILTER (WHERE qualifier = 'Money_Spend') AS s,
  max(value) FILTER (WHERE qualifier = 'No_of_Purchase') AS n
  FROM newest GROUP BY row_key)
SELECT CASE WHEN octet_length(row_key) = 4 THEN (row_key::BIT)::INTEGER END AS user_id,
  decode(g) AS gender, decode(a) AS age,
  CASE WHEN octet_length(o) = 4 THEN (o::BIT)::INTEGER END AS occupation,
  decode(c) AS city_category, decode(y) AS stay_in_current_city_years,
  CASE WHEN octet_length(m) = 4 THEN (m::BIT)::INTEGER END AS marital_status,
  CASE WHEN octet_length(s) = 8 THEN (s::BIT)::DOUBLE END AS money_spend,
  CASE WHEN octet_length(n) = 8 THEN (n::BIT)::BIGINT END AS no_of_purchase
FROM wide"""

# Export lines in file order, numbered from 1, one trailing carriage return removed.
NUMBER_LINES_SQL = """SELECT CAST(row_number() OVER (ORDER BY file_path, byte_offset) AS VARCHAR)
  AS key, regexp_replace(line, '\\r$', '') AS value FROM export_lines"""

SCAN_SALE_LINES_SQL = "SELECT regexp_replace(line, '\\r$', '') AS value FROM export_lines"

PUBLISH_MESSAGES_SQL = "SELECT key, value FROM (SELECT DISTINCT * FROM sale_messages) m"

BACKFILL_USER_SALES_FROM_EXPORTS_SQL = (
    message_sql.USER_TOTALS_FROM_MESSAGES_SQL
    .replace(message_sql.UNIQUE_MESSAGES_SQL,
             f"(SELECT key, value, 'exports' AS topic, 0 AS \"partition\", "
             f"CAST(key AS BIGINT) AS \"offset\", NULL::TIMESTAMP AS \"timestamp\" "
             f"FROM ({NUMBER_LINES_SQL}) n)"))

STORE_CORRECTIONS_SQL = f"""WITH wanted AS ({ROWS_TO_CELLS_SQL}),
stored AS (SELECT row_key, qualifier, arg_max(value, version) AS stored FROM user_sales_cells
  WHERE family = 'fields' AND qualifier IN ('Gender', 'Age', 'Occupation', 'City_Category',
    'Stay_In_Current_City_Years', 'Marital_Status', 'Money_Spend', 'No_of_Purchase')
  GROUP BY row_key, qualifier)
SELECT row_key, 'fields' AS family, qualifier, CASE WHEN value IS NULL THEN 'delete' ELSE 'put' END AS action, value
FROM wanted FULL JOIN stored USING (row_key, qualifier) WHERE value IS DISTINCT FROM stored"""
