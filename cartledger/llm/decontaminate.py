"""Finds benchmark passages in documents, also where a few characters differ.

If a passage of n bytes occurs with at most k edits, the two texts share at least
n + 1 - q * (k + 1) byte sequences of length q, and these lie on at most k + 1
neighbouring diagonals. Shared sequences are counted in overlapping bands of
diagonals; bands with too few are out, the others are aligned exactly.

Long items are searched piece by piece. A part of one that is quoted word for word is also
found where it spans no whole piece: it shows as an unbroken run of shared sequences.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8  # bytes of a shared sequence, which make one 64-bit integer
PASSAGE = 128  # longer items are searched as overlapping passages of this size
EDITS = 0.1  # of a passage's bytes
BLOCK_BYTES = 4 << 20  # benchmark text that is sent to the tasks at a time
FILTER_BITS = 22


def normalized(text: str | None) -> bytes:
    """Lower-cased text with single spaces, in UTF-8, with one space at each end.

    With these spaces, items of any size only match whole words.
    """
    words = (text or "").lower().split()
    return f" {' '.join(words)} ".encode() if words else b""


def grams(data: bytes) -> np.ndarray:
    """Each ``Q`` consecutive bytes as one integer."""
    size = len(data) - Q + 1
    if size < 1:
        return np.empty(0, dtype=np.uint64)
    return np.ndarray(size, dtype="<u8", buffer=data, strides=1).astype(np.uint64)


def edit_distance_within(passage: bytes, region: bytes, low: int, high: int, most: int) -> int:
    """Fewest edits that turn ``passage`` into a part of ``region``, or a number over ``most``.

    Only alignments on the diagonals ``low`` to ``high`` count. Letters left of or after
    the part are free.
    """
    width, big = high - low + 1, len(passage) + len(region) + 1
    text = np.full(len(passage) + width + 1, 256, dtype=np.int16)
    letters = np.frombuffer(region, dtype=np.uint8)
    first = max(0, -low)
    some = letters[max(0, low):max(0, low) + len(text) - first]
    text[first:first + len(some)] = some
    steps = np.arange(width)
    starts = low + steps
    row = np.where((starts >= 0) & (starts <= len(region)), 0, big)
    for i, letter in enumerate(passage):
        here = row + (text[i:i + width] != letter)
        here[:-1] = np.minimum(here[:-1], row[1:] + 1)
        row = np.minimum.accumulate(here - steps) + steps
        row[(starts + i + 1 < 0) | (starts + i + 1 > len(region))] = big
        # The least of a row never falls again.
        if i % 8 == 7 and row.min() > most:
            break
    return int(row.min())


class PassageIndex:
    """Passages of a block of benchmark items, found by their byte sequences."""

    def __init__(self, items: list[tuple]):
        self.ids, self.passages = [], []
        items_and_starts = []
        for number, (item_id, text) in enumerate(items):
            data = normalized(text)
            last = max(len(data) - PASSAGE, 0)
            for at in sorted({*range(0, last + 1, PASSAGE // 2), last}) if data else ():
                self.ids.append(item_id)
                self.passages.append(data[at:at + PASSAGE])
                items_and_starts.append((number, at))
        self.item, self.start = np.array(items_and_starts, dtype=np.int64).reshape(-1, 2).T
        sizes = np.array([len(p) for p in self.passages], dtype=np.int64)
        # No more edits than leave one shared sequence.
        self.budget = np.maximum(np.minimum((sizes * EDITS).astype(np.int64), sizes // Q - 1), 0)
        self.least = np.maximum(sizes + 1 - Q * (self.budget + 1), 1)
        found = [grams(p) for p in self.passages]
        keys = np.concatenate(found) if found else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.passage = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])[order]
        self.position = np.concatenate([np.arange(len(f), dtype=np.int32) for f in found]
                                       or [np.empty(0, np.int32)])[order]
        self.keys, self.first, self.times = np.unique(keys[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[self._slot(self.keys)] = True
        self.short = [i for i, p in enumerate(self.passages) if len(p) < Q]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)

    def _shared(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, position there and position in the text of each shared sequence."""
        keys = grams(data)
        at = np.flatnonzero(self.seen[self._slot(keys)]) if len(self.keys) else np.empty(0, np.int64)
        key = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[key] == keys[at]
        at, key = at[same], key[same]
        times = self.times[key]
        entry = np.repeat(self.first[key] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return self.passage[entry].astype(np.int64), self.position[entry], np.repeat(at, times)

    def _quoted(self, passage: np.ndarray, position: np.ndarray, at: np.ndarray) -> set[int]:
        """A passage of each item of which ``PASSAGE`` bytes in a row are in the text."""
        run = PASSAGE - Q + 1
        if len(at) < run:
            return set()
        # Hardly any text has so many shared sequences in a row, whatever their items.
        places = at[np.append(True, at[1:] != at[:-1])]
        if not np.any(places[run - 1:] - places[:1 - run] == run - 1):
            return set()
        # Neighbouring sequences of one item that lie on one diagonal follow each other here.
        place = self.start[passage] + position
        order = np.lexsort((at, at - place, self.item[passage]))
        item, diagonal, at = self.item[passage][order], (at - place)[order], at[order]
        # Passages overlap, so a sequence can come twice.
        once = np.append(True, (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(at) != 0))
        item, diagonal, at, order = item[once], diagonal[once], at[once], order[once]
        if len(at) < run:
            return set()
        whole = ((item[run - 1:] == item[:1 - run]) & (diagonal[run - 1:] == diagonal[:1 - run])
                 & (at[run - 1:] - at[:1 - run] == run - 1))
        return set(passage[order[:1 - run][whole]].tolist())

    def _bands(self, data: bytes, passage: np.ndarray, position: np.ndarray, at: np.ndarray):
        """Passage and first diagonal of each band with enough shared sequences."""
        if not len(at):
            return
        diagonal = at - position + PASSAGE
        band = diagonal // (self.budget[passage] + 1)
        code = passage * (len(data) + 2 * PASSAGE) + band
        codes, counts = np.unique(code, return_counts=True)
        # A band spans two steps, so any budget + 1 neighbouring diagonals lie in one.
        after = np.searchsorted(codes, codes + 1)
        joined = counts + np.where((np.append(codes, -1)[after] == codes + 1), np.append(counts, 0)[after], 0)
        passages, bands = np.divmod(codes, len(data) + 2 * PASSAGE)
        enough = np.flatnonzero(joined >= self.least[passages]).tolist()
        if enough:
            position, first = position[np.argsort(code, kind="stable")], np.cumsum(counts) - counts
        for k in enough:
            # A sequence of the passage that the text repeats counts once.
            if len(np.unique(position[first[k]:first[k] + joined[k]])) >= self.least[passages[k]]:
                yield int(passages[k]), int(bands[k] * (self.budget[passages[k]] + 1)) - PASSAGE

    def search(self, text: str | None) -> dict:
        """The fewest edits with which a passage of each item occurs in the text."""
        data, found = normalized(text), {}
        for k in self.short:
            if self.passages[k] in data:
                found[self.ids[k]] = 0
        shared = self._shared(data)
        found.update((self.ids[passage], 0) for passage in self._quoted(*shared))
        for passage, diagonal in self._bands(data, *shared):
            if found.get(self.ids[passage]) == 0:
                continue
            budget, wanted = int(self.budget[passage]), self.passages[passage]
            low, high = diagonal - budget, diagonal + 3 * budget + 1
            region = data[max(low, 0):high + len(wanted)]
            edits = 0 if wanted in region else edit_distance_within(
                wanted, region, low - max(low, 0), high - max(low, 0), budget)
            if edits <= budget:
                found[self.ids[passage]] = min(edits, found.get(self.ids[passage], edits))
        return found


class BenchmarkBlock:
    """Benchmark items sent to the tasks; a worker builds their index once for all its tasks."""

    def __init__(self, items: list[tuple]):
        self.items = items

    @functools.cached_property
    def index(self) -> PassageIndex:
        return PassageIndex(self.items)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that occur in documents (doc_id, text).

    Returns doc_id, item_id and edits, one row per document and item. Case and white
    space don't matter. Items match whole words; up to a tenth of their bytes may differ. Of
    an item over ``PASSAGE`` bytes, that much is enough if it is quoted word for word, and
    half as much again otherwise. NULL or empty texts match nothing; repeated documents are reported each; repeated items
    once. The benchmark is read in blocks of bounded size.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    kinds = {n: t.schema[n].dataType.simpleString() for t, n in ((docs, "doc_id"), (benchmark, "item_id"))}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, edits int"
    item_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(BenchmarkBlock([tuple(r) for r in rows]))

        def search(batches, sent=sent):
            passages = sent.value.index
            for batch in batches:
                out = [(doc, item, edits) for doc, text in zip(
                    batch.column("doc_id").to_pylist(), batch.column("text"))
                    for item, edits in passages.search(text.as_py()).items()]
                if out:
                    types = batch.schema.field("doc_id").type, item_type, pa.int32()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), types)],
                        names=["doc_id", "item_id", "edits"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Whole rows of the documents in which no benchmark passage occurs.

    Rows with a NULL doc_id always stay; rows that share a doc_id go together.
    """
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id",
                     "left_anti").select(docs.columns)
