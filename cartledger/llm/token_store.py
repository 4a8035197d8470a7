"""Token ids in compressed shard files that answer queries without unpacking.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane of
bits per binary digit of the ids, highest first, each plane ordered by the planes
above it, with counts of ones before every block. That takes as many bits per token
as the largest id has, and finds a token by position, counts an id in a range and
lists its occurrences by following one bit per plane.

File layout, integers little-endian: the magic word, the length of a JSON header
(4 bytes), the header (tokens, planes, zeros per plane, bytes of the next part), an Arrow
stream of the documents (doc_id, end position), then the planes as packed bits.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartledger.llm.files import one_file_a_task, open_new, open_stored
from cartledger.llm.tokens import END_ID, ID_BYTES, tokenizer_source, worker_encoder
from cartledger.session import materialize, new_run_folder

MAGIC = b"WMTOKEN1"
BLOCK = 512  # bits between stored counts
DEALT = 1 << 15  # places that are dealt out at a time, so that their lists stay in the cache


def _dealt(bit: np.ndarray, zeros: int):
    """Where each place goes when those with a zero come first, both kinds in order.

    Yields a block of places, those of one kind in it, and the stretch they move to.
    """
    low, high = 0, zeros
    for at in range(0, len(bit), DEALT):
        block = slice(at, at + DEALT)
        places = np.flatnonzero(~bit[block])
        yield block, places, slice(low, low := low + len(places))
        places = np.flatnonzero(bit[block])
        yield block, places, slice(high, high := high + len(places))


class WaveletMatrix:
    """A sequence of non-negative integers as bit planes with rank and select."""

    def __init__(self, planes: list[np.ndarray], zeros: list[int], size: int):
        self.planes, self.zeros, self.size = planes, zeros, size
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros = [], []
        largest = int(ids.max()) if len(ids) else 0
        ids = ids.astype(np.min_scalar_type(largest))
        for digit in range(largest.bit_length() - 1, -1, -1):
            bit = ids & ids.dtype.type(1 << digit) != 0
            planes.append(np.packbits(bit, bitorder="little"))
            zeros.append(len(ids) - int(np.count_nonzero(bit)))
            lower = np.empty_like(ids)
            for block, places, moved in _dealt(bit, zeros[-1]):
                lower[moved] = ids[block][places]
            ids = lower
        return cls(planes, zeros, len(ids))

    def decode(self) -> np.ndarray:
        """All integers in order."""
        ids = np.zeros(self.size, dtype=np.min_scalar_type((1 << len(self.planes)) - 1))
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bit = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            upper = np.empty_like(ids)
            ids[zeros:] |= ids.dtype.type(1 << digit)
            for block, places, moved in _dealt(bit, zeros):
                upper[block][places] = ids[moved]
            ids = upper
        return ids

    def _rank(self, plane: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        if self._ranks is None:
            step = BLOCK // 8
            self._ranks = [np.concatenate([[0], np.cumsum(np.add.reduceat(
                np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), step)))])
                if len(p) else np.zeros(1, np.int64) for p in self.planes]
        block, bits = divmod(at, BLOCK)
        rest = self.planes[plane][block * BLOCK // 8:(at + 7) // 8]
        return int(self._ranks[plane][block]) + int(
            np.unpackbits(rest, count=bits, bitorder="little").sum() if bits else 0)

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) ``bit`` of a plane."""
        low, high = 0, self.size
        while high - low > 1:
            mid = (low + high) // 2
            ones = self._rank(plane, mid)
            if (ones if bit else mid - ones) <= k:
                low = mid
            else:
                high = mid
        return low

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for plane, zeros in enumerate(self.zeros):
            ones, bit = self._rank(plane, at), self.planes[plane][at // 8] >> (at % 8) & 1
            at = zeros + ones if bit else at - ones
            value = value * 2 + int(bit)
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value < 0 or value >> len(self.planes):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._rank(plane, start), self._rank(plane, end)
            if value >> (len(self.planes) - 1 - plane) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs in ``[start, end)``."""
        first, last = self._range(value, start, self.size if end is None else end)
        return last - first

    def positions(self, value: int) -> list[int]:
        """Where ``value`` occurs, in order."""
        found = []
        first, last = self._range(value, 0, self.size)
        for at in range(first, last):
            for plane in range(len(self.planes) - 1, -1, -1):
                bit = value >> (len(self.planes) - 1 - plane) & 1
                at = self._select(plane, bit, at - self.zeros[plane] if bit else at)
            found.append(at)
        return found


def write_shard(stream, ids: np.ndarray, docs: pa.RecordBatch) -> None:
    """Write the ids of all documents, which ``docs`` lists by doc_id and end position."""
    matrix = WaveletMatrix.build(ids)
    listed = pa.BufferOutputStream()
    with pa.ipc.new_stream(listed, docs.schema) as writer:
        writer.write_batch(docs)
    listed = listed.getvalue()
    header = json.dumps({"tokens": len(ids), "planes": len(matrix.planes),
                         "zeros": matrix.zeros, "docs_bytes": listed.size}).encode()
    stream.write(MAGIC + len(header).to_bytes(4, "little") + header)
    stream.write(listed)
    for plane in matrix.planes:
        stream.write(plane.tobytes())


def read_shard(stream) -> tuple[WaveletMatrix, pa.Table]:
    """The matrix of a shard and its documents: doc_id and end position."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token shard")
    header = json.loads(stream.read(int.from_bytes(stream.read(4), "little")))
    docs = pa.ipc.open_stream(stream.read(header["docs_bytes"])).read_all().combine_chunks()
    width = (header["tokens"] + 7) // 8
    planes = [np.frombuffer(stream.read(width), dtype=np.uint8) for _ in range(header["planes"])]
    return WaveletMatrix(planes, header["zeros"], header["tokens"]), docs


def write_token_shards(docs: DataFrame, tokenizer_path: str, folder: str,
                       shard_tokens: int = 1 << 24) -> DataFrame:
    """Write the ids of all documents to shard files, in ascending doc_id order.

    Returns the stored list of files: path, part and shard (their order), and tokens. A shard closes once it holds ``shard_tokens`` tokens, so a task holds
    one shard and one batch at a time. A NULL doc_id comes first; a NULL or empty
    text is the end id alone; repeated rows are written each.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer_path))
    end = np.array([END_ID], dtype=ID_BYTES).tobytes()

    def store(batches):
        encoder, shard = worker_encoder(source.value), 0
        parts, doc_ids, ends, size = [], [], [], 0

        def close():
            stream, path = open_new(folder, ".tokens")
            with stream:
                write_shard(stream, np.frombuffer(b"".join(parts), dtype=ID_BYTES),
                            pa.RecordBatch.from_arrays([pa.array(doc_ids, kind), pa.array(ends, pa.int64())],
                                                       names=["doc_id", "end"]))
            return pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([shard], pa.int32()), pa.array([size], pa.int64())],
                names=["path", "shard", "tokens"])

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder.encode_column(batch.column("text"))):
                parts += (ids, end)
                size += len(ids) // len(end) + 1
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= shard_tokens:
                    yield close()
                    shard, parts, doc_ids, ends, size = shard + 1, [], [], [], 0
        if ends:
            yield close()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(
        store, "path string, shard int, tokens bigint")
        .withColumn("part", F.spark_partition_id()), "token-shards")


def read_token_shards(shards: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Read shard files back: doc_id, start (ids of all documents before), n_tokens, ids_crc32.

    ``id_type`` is the SQL type of the doc_ids that were written.
    """
    # One row per file: the running total needs them in one order.
    starts = shards.select("path", (F.sum("tokens").over(
        Window.orderBy("part", "shard")) - F.col("tokens")).alias("first"))
    files = shards.select("path").join(starts, "path")

    def load(batches):
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                with open_stored(path) as stream:
                    matrix, docs = read_shard(stream)
                ends = docs.column("end").to_numpy()
                ids = memoryview(matrix.decode().astype(ID_BYTES)).cast("B")
                starts = np.concatenate([[0], ends[:-1]])
                width = np.dtype(ID_BYTES).itemsize
                crc = [zlib.crc32(ids[a * width:b * width])
                       for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [docs.column("doc_id").chunk(0), pa.array(starts + first), pa.array(ends - starts),
                     pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_file_a_task(files).mapInArrow(
        load, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_index(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Store all documents as token shards and return what the files say about each."""
    folder = new_run_folder(docs.sparkSession, "token-files")
    return read_token_shards(write_token_shards(docs, tokenizer_path, folder),
                             docs.schema["doc_id"].dataType.simpleString())
