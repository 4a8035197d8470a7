"""The purchase topic: keyed string messages, as a stream or a landed table.

Two transports share one schema (key, value, topic, partition, offset,
timestamp). With brokers given, the Kafka source and sink are used. Without
them, a topic is a folder of Parquet segment files: publishing appends
segments of at most a fixed number of messages, and a stream reads whole
segments, so a per-batch file limit bounds the messages of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.schema import MESSAGE_SCHEMA
from cartledger.session import materialize
from cartledger.store.changelog import _fs, path_exists

# What a batch reads of a file topic at most, in whole files, so that the memory of its
# tasks does not grow with the topic.
BATCH_BYTES = 64 << 20


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: a folder as is, a single file as an
    exact-match glob (file streams only read folders and globs)."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_messages(spark: SparkSession, path: str | None = None, *,
                    brokers: str | None = None, topic: str = "purchases",
                    max_messages_per_batch: int | None = None,
                    max_files_per_batch: int | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest messages, key and value as strings.

    A batch of a file topic has at most ``max_files_per_batch`` files if given, else files of
    about ``BATCH_BYTES``.
    """
    if brokers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", brokers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        if max_messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_messages_per_batch))
        return reader.load().select(
            F.col("key").cast("string"), F.col("value").cast("string"), "topic",
            "partition", "offset", "timestamp")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(stream_path(spark, path))


def publish_messages(messages: DataFrame, path: str | None = None, *,
                     brokers: str | None = None, topic: str = "purchases",
                     segment_messages: int = 100_000) -> None:
    """Write keyed string messages to a topic (a NULL value is a tombstone).

    In the file transport each segment file holds at most ``segment_messages``
    messages. A message's partition is the task that wrote it and its offset
    counts up within that partition, continuing after the offsets already on
    the topic, so (topic, partition, offset) stays unique across appends.
    """
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if brokers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", brokers)
         .option("topic", topic).save())
        return
    spark = messages.sparkSession
    base = 0
    if path_exists(spark, path):
        last = read_topic(spark, path).agg(F.max("offset")).first()[0]
        base = 0 if last is None else last + 1
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    stamped = out.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (position + F.lit(base)).alias("offset"),
        F.current_timestamp().alias("timestamp"))
    (stamped.write.mode("append").option("maxRecordsPerFile", segment_messages)
     .parquet(path))


def publish_in_batches(numbered: DataFrame, path: str | None = None, *, brokers: str | None = None,
                       topic: str = "purchases", batch_messages: int = 100_000) -> int:
    """Publish keyed messages in key order, at most ``batch_messages`` at a time.

    Keys are whole numbers without gaps, as :func:`cartledger.sources.lines.number_lines`
    gives them. The messages are stored once, so that all batches see the same ones. Returns
    the number of batches.
    """
    rows = materialize(numbered.withColumn("position", F.col("key").cast("bigint")), "to_publish")
    first, last = rows.agg(F.min("position"), F.max("position")).first()
    if first is None:
        return 0
    starts = range(first, last + 1, batch_messages)
    for start in starts:
        publish_messages(rows.where(F.col("position").between(start, start + batch_messages - 1)), path,
                         brokers=brokers, topic=topic, segment_messages=batch_messages)
    return len(starts)


def land_messages(messages: DataFrame, path: str, segment_messages: int = 100_000) -> None:
    """Append landed messages, all six columns unchanged, to a file topic in
    segments of at most ``segment_messages`` messages."""
    (messages.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append")
     .option("maxRecordsPerFile", segment_messages).parquet(path))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A file topic read back as a table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
