"""Raw export files: every line kept, numbered in file order across files."""

from __future__ import annotations

import os
import tempfile

from cartledger.functions import strip_carriage_return
from cartledger.sources import lines
from tests.fixtures import GOLDEN_LINES

HEADER = ("User_ID,Product_ID,Gender,Age,Occupation,City_Category,"
          "Stay_In_Current_City_Years,Marital_Status,Product_Category_1,Product_Category_2,"
          "Product_Category_3,Purchase")


def write_files(folder: str) -> list[str]:
    """Two made-up export files: one with a byte order mark and CRLF endings."""
    first = "﻿" + HEADER + "\r\n" + "\r\n".join(GOLDEN_LINES[:4]) + "\r\n"
    second = HEADER + "\n" + "\n".join(GOLDEN_LINES[4:]) + "\n\n"
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(first)
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(second)
    # The text reader drops a byte order mark at the start of a file.
    return [HEADER] + GOLDEN_LINES[:4] + [HEADER] + GOLDEN_LINES[4:] + [""]


def test_text_files_are_numbered_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    expected = write_files(folder)
    raw = lines.read_text_lines(spark, folder)
    numbered = lines.number_lines(raw, start=10, partitions=3,
                                  order_cols=["file_path", "split_start", "split_row"])
    got = sorted((int(r.key), r.value) for r in numbered.collect())
    assert got == list(enumerate(expected, start=10))


def test_scan_keeps_every_line(spark):
    rows = [("f1", 0, "a\r"), ("f1", 3, ""), ("f2", 0, "b")]
    df = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    assert sorted(r.value for r in lines.scan_sale_lines(df).collect()) == ["", "a", "b"]


def test_numbering_splits_one_large_file_over_many_tasks(spark):
    rows = [("big", i * 10, f"line {i}") for i in range(5000)] + \
        [("small", i, f"s {i}") for i in range(7)]
    df = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    numbered = lines.number_lines(df, partitions=8)
    got = {int(r.key): r.value for r in numbered.collect()}
    assert sorted(got) == list(range(1, 5008))
    assert got[1] == "line 0" and got[5000] == "line 4999" and got[5001] == "s 0"


def test_streamed_text_lines_keep_every_line(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    expected = write_files(folder)
    out = tempfile.mkdtemp(prefix="streamed-")
    q = (lines.stream_text_lines(spark, folder, max_files_per_batch=1)
         .select(strip_carriage_return("line").alias("value"))
         .writeStream.format("parquet").option("path", f"{out}/lines")
         .option("checkpointLocation", f"{out}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(f"{out}/lines").collect()) == \
        sorted(expected)
