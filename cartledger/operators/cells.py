"""Bulk export and import of per-user rows as binary store cells.

The per-user store keeps one cell per column under the row key (the user id
as 4 big-endian bytes), in column family ``fields``, with every write
versioned. Export turns rows into cells; import keeps the newest version of
each cell and rebuilds typed rows, with NULL for a missing cell or one of the
wrong byte length. Both are keyed by the row key, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.functions import cells as codec
from cartledger.schema import CELL_COLUMNS, CELL_FAMILY

_ENCODE = {"text": codec.encode_text, "int": codec.encode_int,
           "double": codec.encode_double, "long": codec.encode_long}
_DECODE = {"text": codec.decode_text, "int": codec.decode_int,
           "double": codec.decode_double, "long": codec.decode_long}


def rows_to_cells(users: DataFrame) -> DataFrame:
    """One cell per user and non-NULL column, in the store's byte encoding."""
    cells = F.array(*[F.struct(F.lit(qualifier).alias("qualifier"),
                               _ENCODE[kind](column).alias("value"))
                      for column, qualifier, kind in CELL_COLUMNS])
    exploded = users.select(codec.encode_int("user_id").alias("row_key"),
                            F.inline(cells))
    return exploded.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(CELL_FAMILY).alias("family"), "qualifier", "value")


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Typed per-user rows from cells: the newest version of each mapped cell wins."""
    qualifiers = [qualifier for _, qualifier, _ in CELL_COLUMNS]
    mapped = cells.where((F.col("family") == CELL_FAMILY) & F.col("qualifier").isin(qualifiers))
    newest = (mapped.groupBy("row_key").pivot("qualifier", qualifiers)
              .agg(F.max_by("value", "version")))
    return newest.select(codec.decode_int("row_key").alias("user_id"),
                         *[_DECODE[kind](F.col(qualifier)).alias(column)
                           for column, qualifier, kind in CELL_COLUMNS])


def cell_corrections(users: DataFrame, cells: DataFrame) -> DataFrame:
    """What to write to the store so that it holds exactly the cells of ``users``.

    Compares the newest version of each stored cell, byte by byte, with the wanted one.
    Returns a ``put`` with its value or a ``delete`` for each cell that is not right; cells
    that belong to no column of the table are left alone.
    """
    key = ["row_key", "qualifier"]
    stored = (cells.where((F.col("family") == CELL_FAMILY) & F.col("qualifier").isin([q for _, q, _ in CELL_COLUMNS]))
              .groupBy(*key).agg(F.max_by("value", "version").alias("stored"), F.lit(True).alias("there")))
    wanted = rows_to_cells(users).select(*key, F.col("value").alias("wanted"))
    both = stored.join(wanted, key, "full_outer")
    action = (F.when(F.col("wanted").isNull(), "delete")
              .when(F.col("there").isNull() | ~F.col("wanted").eqNullSafe(F.col("stored")), "put"))
    return both.withColumn("action", action).where("action IS NOT NULL").select(
        "row_key", F.lit(CELL_FAMILY).alias("family"), "qualifier", "action", F.col("wanted").alias("value"))
