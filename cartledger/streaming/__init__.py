"""Structured Streaming jobs: topic ingest into the per-user table and live views."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartledger.session import STATE_CONF, STATE_PARTITIONS, STATE_PARTITIONS_SETTING


def start_stream(writer: DataStreamWriter, spark: SparkSession,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query with its state in RocksDB, split into ``state_partitions``.

    A stateful query fixes its number of state partitions in its checkpoint when it
    first starts, so the number comes from the session's
    ``spark.cartledger.statePartitions`` and never from the machines that happen to be
    there. The session's own settings are restored once the query has started.
    """
    n = state_partitions or spark.conf.get(STATE_PARTITIONS_SETTING, str(STATE_PARTITIONS))
    settings = {"spark.sql.shuffle.partitions": str(n), **STATE_CONF}
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
