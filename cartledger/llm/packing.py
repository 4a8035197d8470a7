"""Packs tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for a good packing, so the plan
is made from a histogram with one count per length, whatever the corpus size. An
index holds the sums of single lengths, pairs and triples. For each length, longest
first, the planner looks up what fills exactly the gap that is left and takes as many
copies as all parts allow. What remains is packed by best fit. The pieces then take their places by
their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartledger.llm.tokens import END_ID, ID_BYTES, tokenizer_source, worker_encoder
from cartledger.session import materialize

Plan = list[tuple[tuple[int, ...], int]]  # lengths of one sequence, number of such sequences


class SumIndex:
    """Available lengths by what one, two or three of them add up to.

    For each number of parts and each sum, the index lists the lengths that can be the
    largest part. Counts only fall, so a listed length that is used up leaves for good.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        sums = range(len(counts))
        self._reached = {1: counts > 0}  # by parts: whether a sum can still be made
        self._largest: dict[int, list[np.ndarray]] = {}
        for parts in (2, 3):
            self._largest[parts] = [np.arange(total - parts + 1, -(-total // parts) - 1, -1)
                                    if total >= parts else np.arange(0) for total in sums]
            self._reached[parts] = np.ones(len(counts), dtype=bool)
            for total in sums:
                self._refresh(total, parts)

    def _refresh(self, total: int, parts: int) -> np.ndarray:
        largest = self._largest[parts][total]
        largest = largest[(self.counts[largest] > 0) & self._reached[parts - 1][total - largest]]
        self._largest[parts][total] = largest
        self._reached[parts][total] = len(largest) > 0
        return largest

    def find(self, total: int, parts: int, taken: tuple[int, ...]) -> tuple[int, ...] | None:
        """``parts`` lengths that sum to ``total`` while those in ``taken`` are in use."""
        if parts == 1:
            return (total,) if self.counts[total] > taken.count(total) else None
        if self._reached[parts][total]:
            for length in self._refresh(total, parts).tolist():
                if self.counts[length] > taken.count(length) and (
                        rest := self.find(total - length, parts - 1, (*taken, length))):
                    return length, *rest
        return None

    def take(self, plan: Plan, lengths: tuple[int, ...]) -> None:
        _take(self.counts, plan, lengths)
        self._reached[1][list(lengths)] = self.counts[list(lengths)] > 0


def _take(counts: np.ndarray, plan: Plan, lengths: tuple[int, ...]) -> None:
    """Plan as many sequences of these lengths as the counts allow."""
    copies = min(int(counts[n]) // lengths.count(n) for n in lengths)
    for n in lengths:
        counts[n] -= copies
    plan.append((lengths, copies))


def _fill_exactly(counts: np.ndarray, capacity: int, plan: Plan) -> None:
    index = SumIndex(counts)
    for first in range(capacity, 0, -1):
        while counts[first]:
            found = (index.find(capacity - first, parts, (first,)) for parts in (1, 2, 3))
            rest = () if first == capacity else next(filter(None, found), None)
            if rest is None:
                break
            index.take(plan, (first, *rest))


def _fill_best(counts: np.ndarray, capacity: int, plan: Plan) -> None:
    while len(left := np.flatnonzero(counts)):
        lengths, gap = [int(left[-1])], capacity - int(left[-1])
        while gap:
            fits = [n for n in left[:np.searchsorted(left, gap, "right")][::-1][:len(lengths) + 1]
                    if counts[n] > lengths.count(n)]
            if not fits:
                # The longest candidates are used up; look further down.
                fits = [n for n in left[:np.searchsorted(left, gap, "right")][::-1]
                        if counts[n] > lengths.count(n)][:1]
            if not fits:
                break
            lengths.append(int(fits[0]))
            gap -= int(fits[0])
        _take(counts, plan, tuple(lengths))


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Sequences for ``counts`` pieces of each length (1 to ``capacity``).

    Returns the plan with fewer sequences: exact complements first, or best fit
    alone, which can win on small inputs.
    """
    table = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        table[length] = n
    plans = []
    for exact in (True, False):
        plan: Plan = []
        left = table.copy()
        if exact:
            _fill_exactly(left, capacity, plan)
        _fill_best(left, capacity, plan)
        plans.append(plan)
    return min(plans, key=lambda p: sum(n for _, n in p))


def _slots(plan: Plan) -> dict[str, np.ndarray]:
    """One row per place in a pattern: the ranks of its length that go there."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, copies in plan:
        offset = 0
        for n in lengths:
            rank = taken.get(n, 0)
            rows.append((n, rank, sequence, offset))
            taken[n] = rank + copies
            offset += n
        sequence += copies
    rows.sort()
    length, rank, sequence, offset = np.array(rows, dtype=np.int64).reshape(-1, 4).T
    return {"key": (length << 44) + rank, "rank": rank, "sequence": sequence, "offset": offset}


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` and a ``part``.

    ``part`` is any split of the pieces into groups that one task can hold (the
    task that wrote them); ranks are counted within it and shifted by the counts
    of earlier parts. Repeated rows are separate pieces.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in
              sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity rows
    slots = spark.sparkContext.broadcast(_slots(plan_sequences(counts, capacity)))
    before = sizes.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("_before"))
    # Only equal pieces tie, so work that is done again gives each piece the same place.
    order = [c for c in pieces.columns if c not in ("length", "part")]
    ranked = (pieces
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy("length", "part").orderBy(*order)) - 1)
              .join(before, ["length", "part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before"))
              .drop("_before", "part"))
    kept = [f for f in ranked.schema.fields if f.name != "_rank"]
    schema = T.StructType([*kept, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def assign(batches):
        table = slots.value
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            at = np.searchsorted(table["key"], (length.astype(np.int64) << 44) + rank, "right") - 1
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(table["sequence"][at] + rank - table["rank"][at]),
                 pa.array(table["offset"][at])], names=schema.names)

    return ranked.mapInArrow(assign, schema)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Encode documents, close each with the end id and cut the ones over ``capacity``.

    The last pieces of a long document are full, so the first one may be shorter.
    Ids are kept as their CRC-32 (little-endian unsigned 32-bit integers).
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer_path))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")
    end = np.array([END_ID], dtype=ID_BYTES).tobytes()
    width = len(end)

    def cut(batches):
        encoder = worker_encoder(source.value)
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder.encode_column(batch.column("text"))):
                ids += end
                total, start, piece = len(ids) // width, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    part = ids[start * width:(start + length) * width]
                    out.append((doc_id, piece, start, length, zlib.crc32(part)))
                    start, piece = start + length, piece + 1
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(),
                        pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (its document's ids before it),
    length, ids_crc32, sequence_id and offset (its place there, without gaps). A
    NULL or empty text is the end id alone; repeated rows are packed each; a NULL
    doc_id is kept; other columns are ignored; no documents give no rows.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer_path, capacity)
                         .withColumn("part", F.spark_partition_id()), "packing")
    return place_pieces(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
