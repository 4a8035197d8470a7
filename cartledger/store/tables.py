"""The per-user totals table and the sale detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartledger.schema import (DECLARED_LENGTHS, SALE_COLUMNS, SALE_DETAIL_SCHEMA,
                               USER_SALES_SCHEMA)
from cartledger.store.changelog import ChangeLogTable

# Text columns are stored whole and read through their declared lengths.
_DECLARED_VIEW = {c: f"substring(r.`{c}`, 1, {n})" for c, n in DECLARED_LENGTHS.items()}

# A parsed sale row: record order and the twelve typed fields.
SALE_DETAIL_TABLE_SCHEMA = StructType(
    [f for f in SALE_DETAIL_SCHEMA.fields if f.name in SALE_COLUMNS])


def user_sales_table(spark: SparkSession, location: str, name: str = "user_sales",
                     declared_lengths: bool = True, fold_every: int = 500) -> ChangeLogTable:
    """The per-user totals table: one row per user, replaced whole on update."""
    return ChangeLogTable(spark, name, location, USER_SALES_SCHEMA, ["user_id"],
                          view_columns=_DECLARED_VIEW if declared_lengths else None,
                          fold_every=fold_every)


def sale_detail_table(spark: SparkSession, location: str,
                      name: str = "sale_details") -> ChangeLogTable:
    """The sale detail table: one row per record order ``seq``; among writes of
    the same seq the one from the greatest (partition, offset) wins."""
    return ChangeLogTable(spark, name, location, SALE_DETAIL_TABLE_SCHEMA, ["seq"],
                          version=["partition", "offset"], fold_all=False)


def user_sales_from_store(spark: SparkSession, location: str, users: DataFrame) -> ChangeLogTable:
    """A user_sales table at ``location`` holding the given per-user rows as batch 0."""
    table = user_sales_table(spark, location).create()
    table.write_batch(users.withColumn("user_id", F.col("user_id").cast("int")), 0)
    return table
