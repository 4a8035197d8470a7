"""Ordered computations within groups that stay balanced under skew.

A window partitioned by user puts all of a user's rows in one task, and one
user may own a third of all sales. Instead, rows are range partitioned on
(key, order), which splits a hot key across many tasks; each row is tagged
with its range chunk; windows run per (key, chunk); and whatever crosses a
chunk boundary is carried over from a small table of per-chunk results.
Only the first key of a chunk can continue from an earlier chunk, so the
carried table has at most one row per chunk and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.session import materialize

CHUNK = "_chunk"


def chunk_by_range(df: DataFrame, key_cols: list[str], order_cols: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Range partition on key and order columns and tag rows with their chunk.

    The tagged rows are written to the shared folder, so the chunks stay the
    same for every later use and after the loss of an executor.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so the chunk ids are fixed once in a
    # written table in the shared folder, and every later branch reads them.
    return materialize(df.repartitionByRange(n, *key_cols, *order_cols)
                       .withColumn(CHUNK, F.spark_partition_id()), "ordered_chunks")


def _with_carry(rows: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join the small carry table on keys and chunk, NULL keys matching NULL."""
    renamed = carry.select(*[F.col(k).alias(f"_carry_key_{i}") for i, k in enumerate(keys)],
                           *[c for c in carry.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        term = F.col(k).eqNullSafe(F.col(f"_carry_key_{i}"))
        cond = term if cond is None else cond & term
    return (rows.join(F.broadcast(renamed), cond, "left")
            .drop(*[f"_carry_key_{i}" for i in range(len(keys))]))


_COMBINE = {"sum": F.sum, "count": F.count, "max": F.max}


def _measure(fn: str, col: str | None):
    return _COMBINE[fn](F.lit(1) if col is None else F.col(col))


def running_aggregates(df: DataFrame, key_cols: list[str], order_cols: list[str],
                       measures: dict[str, tuple[str, str | None]], include_current: bool = True,
                       partitions: int | None = None) -> DataFrame:
    """Running aggregates per key in order, over all earlier rows of the key.

    ``measures`` maps an output name to ``(function, column)`` with function
    ``sum``, ``count`` or ``max`` (a ``None`` column counts rows). With
    ``include_current`` the frame ends at the row itself, otherwise just
    before it.
    """
    chunked = chunk_by_range(df, key_cols, order_cols, partitions)
    end = Window.currentRow if include_current else -1
    local = Window.partitionBy(*key_cols, CHUNK).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, end)
    running = chunked.select("*", *[_measure(fn, col).over(local).alias(name)
                                    for name, (fn, col) in measures.items()])

    # Each (key, chunk)'s own aggregate, and the combination over earlier chunks.
    totals = chunked.groupBy(*key_cols, CHUNK).agg(
        *[_measure(fn, col).alias(name) for name, (fn, col) in measures.items()])
    earlier = Window.partitionBy(*key_cols).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = totals.select(
        *key_cols, CHUNK, F.count(F.lit(1)).over(earlier).alias("_earlier_chunks"),
        *[(F.max if fn == "max" else F.sum)(name).over(earlier).alias(f"_carry_{name}")
          for name, (fn, _) in measures.items()])
    carried = carried.where(F.col("_earlier_chunks") > 0).drop("_earlier_chunks")
    joined = _with_carry(running, carried, [*key_cols, CHUNK])
    for name, (fn, _) in measures.items():
        own, carry = F.col(name), F.col(f"_carry_{name}")
        if fn == "max":
            combined = F.greatest(own, carry)
        else:
            combined = F.coalesce(own, F.lit(0)) + F.coalesce(carry, F.lit(0))
            combined = F.when(own.isNull() & carry.isNull(), own).otherwise(combined)
        joined = joined.withColumn(name, combined)
    return joined.drop(CHUNK, *[f"_carry_{n}" for n in measures])


def running_totals(df: DataFrame, key_cols: list[str], order_cols: list[str],
                   sums: dict[str, str], counts: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Cumulative sums and row counts per key, up to and including each row."""
    measures = {name: ("sum", col) for name, col in sums.items()}
    measures.update({name: ("count", None) for name in counts})
    return running_aggregates(df, key_cols, order_cols, measures, True, partitions)


def previous_in_group(df: DataFrame, key_cols: list[str], order_cols: list[str],
                      value_col: str, name: str, partitions: int | None = None) -> DataFrame:
    """The value of the previous row of the same key in order (NULL for the first)."""
    chunked = chunk_by_range(df, key_cols, order_cols, partitions)
    local = Window.partitionBy(*key_cols, CHUNK).orderBy(*order_cols)
    with_prev = chunked.withColumn(name, F.lag(value_col).over(local)).withColumn(
        "_first", F.row_number().over(local) == 1)
    # The last value of each (key, chunk), handed to the next chunk of the key.
    order_struct = F.struct(*order_cols)
    lasts = chunked.groupBy(*key_cols, CHUNK).agg(
        F.max_by(F.col(value_col), order_struct).alias("_last"))
    handed = lasts.select(*key_cols, CHUNK, F.lag("_last").over(
        Window.partitionBy(*key_cols).orderBy(CHUNK)).alias("_handed"),
        F.lag(CHUNK).over(Window.partitionBy(*key_cols).orderBy(CHUNK)).alias("_prev_chunk"))
    handed = handed.where(F.col("_prev_chunk").isNotNull()).drop("_prev_chunk")
    joined = _with_carry(with_prev, handed, [*key_cols, CHUNK])
    return (joined.withColumn(name, F.when(F.col("_first"), F.col("_handed"))
                              .otherwise(F.col(name)))
            .drop(CHUNK, "_first", "_handed"))


def number_runs(df: DataFrame, key_cols: list[str], order_cols: list[str], value: Column,
                starts: Callable[[Column, Column], Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Number each key's runs of rows in order, from 1.

    ``starts`` takes the values of a row and of the row before it and tells whether a new
    run starts there. Runs are numbered inside each chunk first; one row per key and chunk,
    with its first and last value, then tells how the runs go on over chunk boundaries.
    """
    chunked = chunk_by_range(df.withColumn("_value", value), key_cols, order_cols, partitions)
    local = Window.partitionBy(*key_cols, CHUNK).orderBy(*order_cols)
    new = F.coalesce(starts(F.lag("_value").over(local), F.col("_value")).cast("int"), F.lit(0))
    placed = chunked.withColumn("_new", F.when(F.row_number().over(local) == 1, 0).otherwise(new))
    placed = placed.withColumn(name, F.sum("_new").over(local.rowsBetween(Window.unboundedPreceding, 0)))

    order = F.struct(*order_cols)
    ends = placed.groupBy(*key_cols, CHUNK).agg(
        F.min_by(F.struct("_value"), order).alias("_first"), F.max_by(F.struct("_value"), order).alias("_last"),
        F.sum("_new").alias("_news"))
    chunks = Window.partitionBy(*key_cols).orderBy(CHUNK)
    # The first row of a chunk starts a run unless it goes on with the last one of the chunk before.
    begins = F.when(F.lag("_last").over(chunks).isNull(), 1).otherwise(F.coalesce(
        starts(F.lag("_last").over(chunks)["_value"], F.col("_first")["_value"]).cast("int"), F.lit(0)))
    carried = ends.select(*key_cols, CHUNK, "_news", begins.alias("_begins"),
                          (F.row_number().over(chunks) > 1).alias("_continued")).select(
        *key_cols, CHUNK, "_continued",
        (F.sum(F.col("_begins") + F.col("_news")).over(chunks.rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_news")).alias("_before")).where("_continued").drop("_continued")
    return _with_carry(placed, carried, [*key_cols, CHUNK]).withColumn(
        name, (F.col(name) + F.coalesce("_before", F.lit(1))).cast("bigint")).drop("_value", "_new", "_before", CHUNK)
