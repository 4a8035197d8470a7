"""Streaming and table-writing jobs over the landed tables.

Each job works in a fresh run folder under the shared work folder
(``spark.checkpoint.dir``), streams the landed topic or detail rows to
completion, and returns the table it maintained, read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from cartledger.operators import parse, reports
from cartledger.plans import message_jobs as message_sql
from cartledger.plans import store_jobs as store_sql
from cartledger.plans import user_reports as user_sql
from cartledger.operators.users import user_totals
from cartledger.schema import MESSAGE_SCHEMA, SALE_DETAIL_SCHEMA
from cartledger.session import new_run_folder, table_path
from cartledger.plans.store_jobs import quarantine_lines
from cartledger.sources import lines, tables
from cartledger.sources.topic import (BATCH_BYTES, land_messages, publish_in_batches, publish_messages,
                                      stream_messages, stream_path)
from cartledger.store.changelog import ChangeLogTable
from cartledger.store.tables import sale_detail_table, user_sales_from_store, user_sales_table
from cartledger.streaming import ingest, live, start_stream
from cartledger.streaming.copies import once

# Every batch stores each partition of the stream state, which takes longer than the work on
# a few ten thousand messages, so streams with batches that small split it less.
SMALL_BATCH_STATE_PARTITIONS = 2


def _topic(spark: SparkSession, data_dir: str, **limits) -> DataFrame:
    """The landed purchase topic of a data folder as a stream."""
    return stream_messages(spark, table_path(data_dir, "sale_messages"), **limits)


def ingest_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchase topic into the upserted per-user table; return it
    after the whole input (text stored whole)."""
    table = user_sales_table(spark, new_run_folder(spark, "ingest") + "/user_sales")
    ingest.start_ingest(_topic(spark, data_dir), table, bounded=True).await_termination()
    return table.latest()


def live_demographic_reports(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The six demographic reports over the user_sales table that the stream maintains.

    ``table`` names a table that a running ingest keeps; it is only read. Without it the
    landed topic is ingested first. Each report is stored in a folder of its own.
    """
    folder = new_run_folder(spark, "live_reports")
    if table:
        users = spark.table(table)
    else:
        ingested = user_sales_table(spark, f"{folder}/user_sales")
        ingest.start_ingest(_topic(spark, data_dir), ingested, bounded=True).await_termination()
        users = reports.read_through_declared_lengths(ingested.latest())
    return store_reports(users, folder)


def store_reports(users: DataFrame, folder: str) -> DataFrame:
    """Store each of the six demographic reports in a folder of its own and read them back."""
    found = reports.demographic_reports(users)
    found.write.partitionBy("report").parquet(f"{folder}/reports")
    return users.sparkSession.read.schema(found.schema).parquet(f"{folder}/reports").select(*found.columns)


def files_to_live_reports(spark: SparkSession, data_dir: str, max_messages_per_batch: int = 100_000,
                          sql: str | None = None) -> DataFrame:
    """Publish the lines of text files, ingest them meanwhile, and report on the live table.

    Lines are published in file order, at most ``max_messages_per_batch`` at a time. ``sql``
    is run on ``user_sales`` and shown after that, while the ingest goes on.
    """
    folder = new_run_folder(spark, "files_to_reports")
    numbered = lines.number_lines(tables.export_lines(spark, data_dir))
    # An empty batch makes the topic, so that the stream has something to follow.
    publish_messages(numbered.limit(0), f"{folder}/purchases")
    table = user_sales_table(spark, f"{folder}/user_sales")
    run = ingest.start_ingest(stream_messages(spark, f"{folder}/purchases"), table)
    try:
        publish_in_batches(numbered, f"{folder}/purchases", batch_messages=max_messages_per_batch)
        if sql:
            spark.sql(sql).show()
    finally:
        run.drain()
    return store_reports(reports.read_through_declared_lengths(table.latest()), folder)


def ingest_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the per-user table from the export files, then keep it from the topic.

    The history is stored once and counts once, however often the ingest is restarted.
    """
    table = user_sales_table(spark, new_run_folder(spark, "ingest_with_history") + "/user_sales")
    numbered = lines.number_lines(tables.export_lines(spark, data_dir))
    quarantine_lines(numbered, f"{table.home}/rejected_history")
    history = ingest.stored_history(table, user_totals(parse.parse_messages(numbered)))
    ingest.start_ingest(_topic(spark, data_dir), table, history=history, bounded=True).await_termination()
    return table.latest()


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into user_sales and read back what the ingest
    quarantined: every message it could not parse, once, with the reason."""
    table = user_sales_table(spark, new_run_folder(spark, "quarantine") + "/user_sales")
    ingest.start_ingest(_topic(spark, data_dir), table, bounded=True).await_termination()
    return (spark.read.parquet(table.quarantine_dir)
            .select("key", "partition", "offset", "value", "reason"))


def stream_micro_batches(spark: SparkSession, data_dir: str,
                         interval: str = ingest.DEFAULT_INTERVAL) -> DataFrame:
    """Run the ingest on a processing-time trigger until the input is drained."""
    table = user_sales_table(spark, new_run_folder(spark, "micro_batches") + "/user_sales")
    ingest.start_ingest(_topic(spark, data_dir), table, interval=interval).drain()
    return table.latest()


def _segmented_topic(spark: SparkSession, data_dir: str, folder: str,
                     segment_messages: int) -> str:
    """The landed topic, in files of at most ``segment_messages`` messages.

    A stream reads whole files. Where one holds more, the topic is landed again in ``folder``.
    """
    landed = tables.read_table(spark, data_dir, "sale_messages")
    largest = landed.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    if (largest or 0) <= segment_messages:
        return table_path(data_dir, "sale_messages")
    land_messages(landed, f"{folder}/topic", segment_messages)
    return f"{folder}/topic"


def stream_rate_limited(spark: SparkSession, data_dir: str,
                        max_messages_per_batch: int = 50_000) -> DataFrame:
    """Ingest with at most ``max_messages_per_batch`` messages read per micro-batch."""
    folder = new_run_folder(spark, "rate_limited")
    topic = _segmented_topic(spark, data_dir, folder, max_messages_per_batch)
    table = user_sales_table(spark, folder + "/user_sales")
    source = stream_messages(spark, topic, max_files_per_batch=1)
    run = ingest.start_ingest(source, table, bounded=True, state_partitions=SMALL_BATCH_STATE_PARTITIONS)
    run.await_termination()
    largest = max((p["numInputRows"] for p in run.totals.recentProgress), default=0)
    if largest > max_messages_per_batch:
        raise RuntimeError(f"a micro-batch read {largest} messages, over the limit of "
                           f"{max_messages_per_batch}")
    return table.latest()


def compact_user_sales(spark: SparkSession, data_dir: str,
                       max_messages_per_batch: int = 20_000) -> DataFrame:
    """Ingest the topic in several micro-batches, then fold the batches of user_sales
    into one; the table reads the same."""
    folder = new_run_folder(spark, "compact")
    topic = _segmented_topic(spark, data_dir, folder, max_messages_per_batch)
    table = user_sales_table(spark, folder + "/user_sales")
    ingest.start_ingest(stream_messages(spark, topic, max_files_per_batch=1), table, bounded=True,
                        state_partitions=SMALL_BATCH_STATE_PARTITIONS).await_termination()
    table.fold()
    return table.latest()


def _drained(query: StreamingQuery) -> bool:
    """Whether the query has looked for input and found no more."""
    return bool(query.recentProgress) and not query.status["isDataAvailable"] \
        and not query.status["isTriggerActive"]


def stream_checkpoint_resume(spark: SparkSession, data_dir: str, restarts: int = 3,
                             segment_messages: int = 10_000) -> DataFrame:
    """Ingest that is stopped after a batch and resumed from its checkpoint,
    ``restarts`` times, then drained; the totals equal an uninterrupted run."""
    folder = new_run_folder(spark, "checkpoint_resume")
    topic = _segmented_topic(spark, data_dir, folder, segment_messages)
    table = user_sales_table(spark, folder + "/user_sales")
    for _ in range(restarts):
        stored = table.log.last_batch
        run = ingest.start_ingest(stream_messages(spark, topic, max_files_per_batch=1), table,
                                  interval="0 seconds")
        # Stop as soon as a further batch is stored, whether its end was recorded or not.
        while run.totals.isActive and table.log.last_batch == stored and not _drained(run.totals):
            time.sleep(0.1)
        run.stop()
    # Nothing stops the rest, so it needs no small batches.
    final = ingest.start_ingest(stream_messages(spark, topic), table, bounded=True)
    final.await_termination()
    return table.latest()


def stream_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic from its earliest offsets and keep every message once."""
    folder = new_run_folder(spark, "stream_messages")
    q = (once(_topic(spark, data_dir)).writeStream.format("parquet").option("path", f"{folder}/messages")
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True))
    q = start_stream(q, spark)
    q.awaitTermination()
    return (spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/messages")
            .select("key", "value", "partition", "offset", "timestamp"))


def _detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows as a stream, one row per sale."""
    return once(spark.readStream.schema(SALE_DETAIL_SCHEMA).option("maxBytesPerTrigger", str(BATCH_BYTES))
                .parquet(stream_path(spark, table_path(data_dir, "sale_details"))), ["seq"])


def _totals_from_details(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Per-user totals of the detail rows as a stream, upserted batch by batch."""
    table = user_sales_table(spark, new_run_folder(spark, job) + "/user_sales")
    table.create()
    updates = user_totals(_detail_stream(spark, data_dir))
    q = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", table.checkpoint_dir + "/totals")
         .foreachBatch(lambda batch, batch_id: table.write_batch(batch, batch_id))
         .trigger(availableNow=True))
    q = start_stream(q, spark)
    q.awaitTermination()
    return table.latest()


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user totals kept as stream state; the latest emitted row per user."""
    return _totals_from_details(spark, data_dir, "stream_user_totals")


def upsert_user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch's changed users into the per-user table; return the table."""
    return _totals_from_details(spark, data_dir, "upsert_user_sales")


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's user totals at that point of the purchase stream."""
    folder = new_run_folder(spark, "running_totals")
    writer = live.running_totals(_topic(spark, data_dir), folder)
    start_stream(writer.trigger(availableNow=True), spark).awaitTermination()
    return live.running_log(spark, folder).rows().drop("batch_id")


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products that gained most purchases in each hour over the hour before."""
    folder = new_run_folder(spark, "trending_products")
    writer = live.trending_products(_topic(spark, data_dir), folder)
    start_stream(writer.trigger(availableNow=True), spark).awaitTermination()
    return live.trends_table(spark, folder).latest().select("window_start", F.inline("products"))


def spend_per_hour_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live hourly spend per city, upserted per batch; the final table."""
    schema = StructType([StructField("window_start", TimestampType()),
                         StructField("city_category", StringType()),
                         StructField("money_spend", DoubleType()),
                         StructField("purchases", LongType())])
    table = ChangeLogTable(spark, "spend_per_hour_by_city",
                           new_run_folder(spark, "spend_per_hour") + "/table", schema,
                           ["window_start", "city_category"]).create()
    q = (live.spend_per_hour_by_city(_topic(spark, data_dir)).writeStream
         .outputMode("update").option("checkpointLocation", table.checkpoint_dir)
         .foreachBatch(lambda batch, batch_id: table.write_batch(batch, batch_id))
         .trigger(availableNow=True))
    q = start_stream(q, spark)
    q.awaitTermination()
    return table.latest()


def dashboard_from_stream(spark: SparkSession, data_dir: str,
                          max_messages_per_batch: int = 50_000) -> DataFrame:
    """Keep the four dashboard panels current while the stream updates user_sales.

    Each batch moves only the users it changed from their old groups to their new ones.
    Returns the panels after the last batch.
    """
    folder = new_run_folder(spark, "dashboard_stream")
    topic = _segmented_topic(spark, data_dir, folder, max_messages_per_batch)
    # Each batch looks up old rows in all batches since the last fold, so folds come often.
    table = user_sales_table(spark, folder + "/user_sales", fold_every=25)
    writer = live.dashboard(stream_messages(spark, topic, max_files_per_batch=1), table, folder)
    start_stream(writer.trigger(availableNow=True), spark, SMALL_BATCH_STATE_PARTITIONS).awaitTermination()
    return live.panels(spark, folder)


def append_sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the twelve parsed fields of every sale in the detail table keyed by seq."""
    table = sale_detail_table(spark, new_run_folder(spark, "sale_details") + "/details")
    # The table keeps one row per seq, so copies of a message need no stream state.
    ingest.start_detail_writer(_topic(spark, data_dir), table, bounded=True).awaitTermination()
    return table.latest()


def create_user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the per-user table if missing (twice: the second changes nothing),
    write the store's rows into it and read it back by name."""
    table = user_sales_from_store(spark, new_run_folder(spark, "create_user_sales")
                                  + "/user_sales", tables.user_summary(spark, data_dir))
    table.create()
    return spark.table("user_sales")


def scan_user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the store's rows as user_sales and read the table by name."""
    user_sales_from_store(spark, new_run_folder(spark, "scan_user_sales") + "/user_sales",
                          tables.user_summary(spark, data_dir))
    return spark.table("user_sales")


def reset_user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the table from the stream, reset it (rows, catalog entry and
    checkpoint together), then write the store's rows and read it back."""
    table = user_sales_table(spark, new_run_folder(spark, "reset_user_sales") + "/user_sales")
    ingest.start_ingest(_topic(spark, data_dir), table, bounded=True).await_termination()
    table.reset()
    users = tables.user_summary(spark, data_dir)
    table.write_batch(users.withColumn("user_id", F.col("user_id").cast("int")), 0)
    return spark.table("user_sales")


# ---- Reference SQL (DuckDB) over the landed tables, used to test the jobs ----
# A drained stream must equal the batch result over the whole table.

INGESTED_USER_SALES_SQL = message_sql.USER_TOTALS_FROM_MESSAGES_SQL

STREAMED_MESSAGES_SQL = f"""SELECT key, value, "partition", "offset", "timestamp"
FROM {message_sql.UNIQUE_MESSAGES_SQL} m"""

STREAM_RUNNING_TOTALS_SQL = f"""SELECT "partition", "offset", seq, user_id,
  sum(purchase) OVER w AS money_spend, count(*) OVER w AS no_of_purchase
FROM {message_sql.PARSED_MESSAGES_SQL} p
WINDOW w AS (PARTITION BY user_id ORDER BY seq, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SPEND_PER_HOUR_BY_CITY_SQL = f"""SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
  city_category, sum(purchase) AS money_spend, count(*) AS purchases
FROM {message_sql.PARSED_MESSAGES_SQL} p GROUP BY 1, 2"""

TRENDING_PRODUCTS_SQL = f"""WITH hourly AS (SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
    product_id, count(*) AS purchases FROM {message_sql.PARSED_MESSAGES_SQL} p GROUP BY 1, 2),
gains AS (SELECT h.*, coalesce(b.purchases, 0) AS previous_purchases FROM hourly h LEFT JOIN hourly b
  ON b.product_id = h.product_id AND b.window_start + INTERVAL 1 HOUR = h.window_start)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
    ORDER BY purchases - previous_purchases DESC, product_id) AS INTEGER) AS rank,
  product_id, purchases, previous_purchases
FROM gains WHERE purchases > previous_purchases QUALIFY rank <= 10"""

APPENDED_SALE_DETAILS_SQL = f"""SELECT seq, r.* FROM (SELECT seq, arg_max(struct_pack(
  user_id := user_id, product_id := product_id, gender := gender, age := age,
  occupation := occupation, city_category := city_category,
  stay_in_current_city_years := stay_in_current_city_years, marital_status := marital_status,
  product_category_1 := product_category_1, product_category_2 := product_category_2,
  product_category_3 := product_category_3, purchase := purchase),
  struct_pack(pa := "partition", o := "offset")) AS r
  FROM {message_sql.PARSED_MESSAGES_SQL} p GROUP BY seq) g"""

# The dashboard over the per-user table that the ingest leaves behind.
STREAM_DASHBOARD_SQL = user_sql.DASHBOARD_SQL.replace(
    "FROM user_summary)", f"FROM ({INGESTED_USER_SALES_SQL}) t)")



def reports_sql(users_sql: str) -> str:
    """The six demographic reports over a per-user query."""
    dims = ["gender", "age", "city_category", "marital_status", "stay_in_current_city_years"]
    bounded = f"""(SELECT * REPLACE (substring(stay_in_current_city_years, 1, 5) AS stay_in_current_city_years)
      FROM ({users_sql}) t)"""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, {', '.join(c if c in by else f'NULL AS {c}' for c in dims)}, count(*) AS users, "
        + ("NULL" if name.startswith("users_") else user_sql.ROUNDED_SPEND_SQL)
        + f" AS money_spend FROM {bounded} u GROUP BY {', '.join(by)}"
        for name, by in reports.DEMOGRAPHIC_REPORTS.items())


LIVE_REPORTS_SQL = reports_sql(INGESTED_USER_SALES_SQL)

FILE_REPORTS_SQL = reports_sql(store_sql.BACKFILL_USER_SALES_FROM_EXPORTS_SQL)

INGEST_WITH_HISTORY_SQL = f"""WITH h AS ({store_sql.BACKFILL_USER_SALES_FROM_EXPORTS_SQL}),
m AS ({INGESTED_USER_SALES_SQL})
SELECT user_id, CASE WHEN m.user_id IS NULL THEN h.gender ELSE m.gender END AS gender,
  CASE WHEN m.user_id IS NULL THEN h.age ELSE m.age END AS age,
  CASE WHEN m.user_id IS NULL THEN h.occupation ELSE m.occupation END AS occupation,
  CASE WHEN m.user_id IS NULL THEN h.city_category ELSE m.city_category END AS city_category,
  CASE WHEN m.user_id IS NULL THEN h.stay_in_current_city_years ELSE m.stay_in_current_city_years END
    AS stay_in_current_city_years,
  CASE WHEN m.user_id IS NULL THEN h.marital_status ELSE m.marital_status END AS marital_status,
  coalesce(h.money_spend, 0) + coalesce(m.money_spend, 0) AS money_spend,
  coalesce(h.no_of_purchase, 0) + coalesce(m.no_of_purchase, 0) AS no_of_purchase
FROM h FULL JOIN m USING (user_id)"""
