"""A small hand-checked purchase feed.

The lines are made up for the tests. They cover blank categories (line 1), a
user who moves city (2, 5), bad numbers (6), an exact repeat (4, 7) and a
negative amount (8).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cartledger.schema import MESSAGE_SCHEMA

GOLDEN_LINES = [
    "101,P001,F,0-17,10,A,2,0,3,,,100",
    "102,P002,M,26-35,16,C,4+,1,1,6,14,250.50",
    "101,P003,F,0-17,10,A,2,0,12,14,,50.25",
    "103,P001,M,26-35,7,B,1,0,3,,,75",
    "102,P004,M,26-35,16,B,0,1,8,,,49.50",
    "104,P002,F,55+,x,C,4+,1,1,6,14,n/a",
    "103,P001,M,26-35,7,B,1,0,3,,,75",
    "101,P005,F,0-17,10,A,2,0,5,,,-20",
]

# Per-user totals after all eight lines.
GOLDEN_USERS = [
    (101, "F", "0-17", 10, "A", "2", 0, 130.25, 3),
    (102, "M", "26-35", 16, "B", "0", 1, 300.0, 2),
    (103, "M", "26-35", 7, "B", "1", 0, 150.0, 2),
    (104, "F", "55+", 0, "C", "4+", 1, 0.0, 1),
]

# Cumulative totals after each line: (seq, user_id, money_spend, no_of_purchase).
GOLDEN_RUNNING = [
    (1, 101, 100.0, 1), (2, 102, 250.5, 1), (3, 101, 150.25, 2), (4, 103, 75.0, 1),
    (5, 102, 300.0, 2), (6, 104, 0.0, 1), (7, 103, 150.0, 2), (8, 101, 130.25, 3),
]


def golden_messages(spark: SparkSession, lines=GOLDEN_LINES, first_key: int = 1,
                    partition: int = 0):
    start = dt.datetime(2026, 11, 27, 10, 0, 0)
    rows = [(str(first_key + i), line, "purchases", partition, first_key + i - 1,
             start + dt.timedelta(seconds=i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
