"""Checks on the landed topic: late producer times and resent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.operators.ordered import running_aggregates


def late_messages(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Messages whose producer time is earlier than that of an earlier offset
    of the same topic partition, with the lateness in microseconds.

    The running maximum is computed per range chunk of (topic, partition,
    offset), so a topic with few partitions is still spread over all tasks.
    """
    latest = running_aggregates(
        messages.select("topic", "partition", "offset", "key", "timestamp"),
        ["topic", "partition"], ["offset"], {"_latest": ("max", "timestamp")},
        include_current=False, partitions=partitions)
    late = latest.where(F.col("timestamp") < F.col("_latest"))
    lateness = (F.unix_micros("_latest") - F.unix_micros("timestamp")).alias("lateness_us")
    return late.select("partition", "offset", "key", "timestamp", lateness)


def resent_lines(messages: DataFrame) -> DataFrame:
    """Keys held by more than one message, as after a producer restart.

    ``values`` counts distinct values with NULL counted as one value.
    """
    grouped = messages.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int")))
        .cast("bigint").alias("values"),
        F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent"))
    return grouped.where(F.col("messages") > 1)
