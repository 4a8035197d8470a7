"""Loaders for the landed tables, each returning one row per real record.

Landing can repeat rows. Each loader removes such copies by the table's
identity columns, which hash evenly (no hot key), so the shuffle stays
balanced even when one user owns a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.schema import MESSAGE_ID
from cartledger.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def _unique(df: DataFrame, identity: list[str], columns: list[str] | None) -> DataFrame:
    """One row per identity, keeping ``columns`` (all when None).

    Copies are identical rows, so a distinct over the identity plus the
    needed columns removes them. Unlike ``dropDuplicates`` it needs no
    ``first()`` buffers, so it runs as a hash aggregation (partial on the
    map side) and still lets the scan read only the needed columns.
    """
    wanted = df.columns if columns is None else \
        identity + [c for c in columns if c not in identity]
    return df.select(*wanted).distinct()


def unique_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message: copies share topic, partition and offset."""
    return _unique(messages, MESSAGE_ID, columns)


def unique_sales(details: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per sale: rows repeating a seq are copies of one sale."""
    return _unique(details, ["seq"], columns)


def messages(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The landed purchase topic, one row per message (``columns`` plus its identity)."""
    return unique_messages(read_table(spark, data_dir, "sale_messages"), columns)


def sale_details(spark: SparkSession, data_dir: str,
                 columns: list[str] | None = None) -> DataFrame:
    """Parsed sale rows of the detail writer, one row per sale."""
    return unique_sales(read_table(spark, data_dir, "sale_details"), columns)


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user totals as read from the store (one row per user)."""
    return read_table(spark, data_dir, "user_summary")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed export files, one row per text line."""
    return read_table(spark, data_dir, "export_lines")


def user_sales_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cell export of the per-user store, all versions."""
    return read_table(spark, data_dir, "user_sales_cells")
