"""Drops messages that a stream has already delivered.

A message is known by its source and offset. Offsets arrive almost without gaps, so what
was seen is kept as ranges: one short state entry for each block of offsets instead of one
entry for each message.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BinaryType, StructField, StructType, TimestampType

from cartledger.schema import MESSAGE_ID

# The step below runs on executors; shipping this module's functions by value means that
# executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_OFFSETS = 4096
BLOCK = "_block"
PACKED = "_packed"


def seen_ranges(seen: np.ndarray) -> bytes:
    """Starts and ends of the runs of marked places, as 32-bit numbers."""
    edges = np.diff(np.concatenate([[0], seen.astype(np.int8), [0]]))
    return np.flatnonzero(edges).astype("<i4").tobytes()


def seen_places(ranges: bytes) -> np.ndarray:
    """The marked places of a block, from their ranges."""
    edges = np.zeros(BLOCK_OFFSETS + 1, dtype=np.int8)
    edges[np.frombuffer(ranges, "<i4")[::2]] = 1
    edges[np.frombuffer(ranges, "<i4")[1::2]] = -1
    return np.cumsum(edges[:-1]).astype(bool)


def pack(rows: pa.Table) -> bytes:
    """Rows with their schema, compressed."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
        stream.write_table(rows)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    """The rows of :func:`pack`."""
    return pa.ipc.open_stream(packed).read_all()


def once(rows: DataFrame, identity: list[str] | tuple[str, ...] = tuple(MESSAGE_ID)) -> DataFrame:
    """The first row of each identity in a stream.

    The last identity column is a whole number that rises almost without gaps for equal
    values of the others. Rows where it is NULL are dropped. Rows of a block travel packed
    together, as moving each by itself takes most of the time of a batch.
    """
    *source, offset = identity

    def packed(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            places = table.select([*source, BLOCK]).append_column(PACKED, pa.array(np.arange(len(table))))
            blocks = places.group_by([*source, BLOCK], use_threads=False).aggregate([(PACKED, "list")])
            data = table.drop_columns([BLOCK])
            found = [pack(data.take(places.values)) for places in blocks[f"{PACKED}_list"]]
            yield from blocks.select([*source, BLOCK]).append_column(
                PACKED, pa.array(found, pa.binary())).to_batches()

    def first_ones(key, chunks, state):
        seen = seen_places(state.get[0]) if state.exists else np.zeros(BLOCK_OFFSETS, dtype=bool)
        for chunk in chunks:
            fresh = []
            for table in map(unpack, chunk[PACKED]):
                places = table[offset].to_numpy().astype(np.int64) - key[-1] * BLOCK_OFFSETS
                new = np.zeros(len(places), dtype=bool)
                new[np.unique(places, return_index=True)[1]] = True
                new &= ~seen[places]
                seen[places] = True
                if new.any():
                    fresh.append(pack(table.filter(pa.array(new))))
            yield pd.DataFrame({PACKED: fresh})
        state.update((seen_ranges(seen),))

    def unpacked(batches):
        for batch in batches:
            for rows_of_block in batch.column(0):
                yield from unpack(rows_of_block.as_py()).to_batches()

    # Times travel as whole numbers, so that no time zone can touch them.
    times = [f.name for f in rows.schema.fields if isinstance(f.dataType, TimestampType)]
    plain = rows.where(F.col(offset).isNotNull()).withColumns({t: F.unix_micros(t) for t in times})
    blocks = plain.withColumn(BLOCK, F.floor(F.col(offset) / BLOCK_OFFSETS))
    keys = StructType([blocks.schema[c] for c in [*source, BLOCK]])
    fresh = (blocks.mapInArrow(packed, StructType([*keys.fields, StructField(PACKED, BinaryType())]))
             .groupBy(*source, BLOCK)
             .applyInPandasWithState(first_ones, f"{PACKED} binary", "ranges binary", "append",
                                     GroupStateTimeout.NoTimeout)
             .mapInArrow(unpacked, plain.schema))
    return fresh.withColumns({t: F.timestamp_micros(t) for t in times})
