"""Sale lines as text, and their numbering across files.

Numbering lines in file order is a global prefix count. It is done without
funnelling lines through one task or one file group: lines are range
partitioned on (file_path, byte_offset), which splits even a single huge file
over many tasks; each task numbers its own rows; and a per-partition row
count (one row per partition, so its size is bounded by the partition count)
gives every partition its starting number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartledger.functions import strip_carriage_return
from cartledger.session import materialize

# Row ids from monotonically_increasing_id() carry the partition index above
# this bit and the row's position within its partition below it.
_PARTITION_SHIFT = 33


def scan_sale_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every landed line as plain text, header and malformed lines included,
    with one trailing carriage return removed."""
    return lines.select(strip_carriage_return(F.col(line_col)).alias("value"))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files as (file_path, split_start, split_row, line) rows.

    Within one file split, rows come out in file order, so (file_path,
    split_start, split_row) sorts lines in file order without knowing their
    byte offsets. Pass these as ``order_cols`` to :func:`number_lines`.
    Spark's line reader drops a UTF-8 byte order mark at the start of a file;
    everything else in a line, a trailing carriage return included, is kept.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("split_row"),
        F.col("value").alias("line"))


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_batch: int | None = None) -> DataFrame:
    """New text files landing in a folder, as a stream of (file_path, line).

    Every line is kept as read (headers and malformed lines included); use
    :func:`scan_sale_lines` semantics downstream to drop a carriage return.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.text(path).select(F.col("_metadata.file_path").alias("file_path"),
                                    F.col("value").alias("line"))


def number_in_order(df: DataFrame, order_cols: list[str], start: int = 1,
                    partitions: int | None = None, name: str = "position") -> DataFrame:
    """Add a gap-free 1-based (or ``start``-based) position in ``order_cols`` order.

    The order columns must identify rows uniquely so the numbering is
    deterministic; the row ids are written to the shared folder before use,
    so a lost executor does not renumber anything.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so the row ids are fixed once in a
    # written table; the per-partition counts are then read from the same rows.
    ranged = materialize(df.repartitionByRange(n, *order_cols)
                         .sortWithinPartitions(*order_cols)
                         .withColumn("_row_id", F.monotonically_increasing_id()),
                         "line_numbers")
    ranged = ranged.withColumn("_part", F.shiftright("_row_id", _PARTITION_SHIFT))
    # Rows of one partition, and the number of rows before each partition.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"),
                                        F.min("_row_id").alias("_first_id"))
    before = sizes.select(
        "_part", "_first_id",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    return (ranged.join(F.broadcast(before), "_part")
            .withColumn(name, F.coalesce(F.col("_before"), F.lit(0))
                        + (F.col("_row_id") - F.col("_first_id")) + F.lit(start))
            .drop("_row_id", "_part", "_before", "_first_id"))


def number_lines(lines: DataFrame, start: int = 1, partitions: int | None = None,
                 order_cols: list[str] | None = None) -> DataFrame:
    """Key each line by its position across all files, as decimal text.

    Files are ordered by path (binary order) and lines by byte offset (or the
    given ``order_cols``); the key runs from ``start`` without gaps. The value
    is the line with one trailing carriage return removed.
    """
    order = order_cols or ["file_path", "byte_offset"]
    numbered = number_in_order(lines.select(*order, "line"), order, start, partitions)
    return numbered.select(F.col("position").cast("string").alias("key"),
                           strip_carriage_return("line").alias("value"))
