"""Groups documents whose word shingles largely agree.

Texts with equal shingle sets form one node. Nodes are bucketed by bands of MinHash
values. In each bucket every node is compared with one pivot, and the links found are
joined into components. Only buckets that still hold several components need more
comparisons; those run in blocks of bounded size and pass on just the links that join
components. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cartledger.llm.components import connected_components
from cartledger.llm.words import mixed, split_words, window_hashes, word_hashes
from cartledger.session import materialize

BAND_ROWS = 5
MISSED = 1e-6  # chance that a pair just at the threshold shares no bucket
BLOCK = 256  # nodes of a bucket that are compared at once
COLUMNS = 4096  # shingles that are counted at once


def band_count(threshold: float) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - threshold ** BAND_ROWS))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words, A-Z lower-cased.

    A text with fewer words has one shingle of them all, a text without words none.
    """
    words = split_words(text, lower=True)
    length = min(size, len(words)) or 1
    return np.unique(window_hashes(word_hashes(words), length) + np.uint64(length))


def similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Whether two sets share at least ``threshold`` (in whole percent) of their union."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= round(threshold * 100) * (len(left) + len(right) - common)


class MinHasher:
    """Minima of universal hash functions, as band keys and as one byte each."""

    def __init__(self, bands: int):
        random = np.random.default_rng(20_240)
        self.bands = bands
        self.factors = random.integers(0, 2 ** 63, bands * BAND_ROWS, dtype=np.uint64) * 2 + 1
        self.terms = random.integers(0, 2 ** 63, bands * BAND_ROWS, dtype=np.uint64)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        for at in range(0, len(shingles), 1024):
            some = self.factors[:, None] * shingles[None, at:at + 1024]
            some += self.terms[:, None]
            np.minimum(least, some.min(axis=1), out=least)
        return mixed(least)

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        least = self.minima(shingles)
        keys = np.zeros(self.bands, dtype=np.uint64)
        for row in least.reshape(self.bands, BAND_ROWS).T:
            keys = mixed(keys ^ row) + row
        return (keys ^ mixed(np.arange(1, self.bands + 1, dtype=np.uint64))).view(np.int64), (
            least.astype(np.uint8).tobytes())


def _sketches(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, node (digest of the set), keys and signature."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches):
        hasher = MinHasher(bands)
        for batch in batches:
            counts, nodes, keys, signatures, memo = [], [], [], [], {}
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), size)
                counts.append(len(shingles))
                node = xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                if node and node not in memo:
                    memo[node] = hasher(shingles)
                key, signature = memo[node] if node else (None, None)
                nodes.append(node)
                keys.append(key)
                signatures.append(signature)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "node", "keys", "signature"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, f"doc_id {id_type}, text_hash bigint, n_shingles bigint, node binary, "
                "keys array<bigint>, signature binary")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Pairs (a, b) of nodes whose full shingle sets are similar enough."""
    rows = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))

    def confirm(batches):
        last, right = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch.column("b").to_pylist(), batch.column("text_a"),
                                         batch.column("text_b")):
                if b != last:
                    last, right = b, shingle_set(text_b.as_py(), size)
                left = shingle_set(text_a.as_py(), size)
                keep.append(similar(left, right, threshold))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a binary, b binary")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets, as products of membership matrices."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several sets get a column below the number of values.
    column = np.where(times > 1, np.cumsum(times > 1) - 1, len(values))[column]
    order = np.argsort(column, kind="stable")
    owner, column = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order], column[order]
    counts = np.zeros((len(sets), len(sets)))
    for first in range(0, int((times > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, min(first + COLUMNS, len(values))]))
        member = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        member[owner[part], column[part] - first] = 1
        counts += member @ member.T
    return counts


def _block_links(rows: pa.StructArray, bucket: int, same_block: bool, least: float, size: int,
                 threshold: float) -> list[tuple[int, int]]:
    """Links that join the components of two blocks of a bucket, as places in ``rows``.

    A pair is compared only in the first bucket that it shares, and rows of one block
    only when it meets itself.
    """
    table = np.frombuffer(b"".join(rows.field("signature").to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
    keys = rows.field("keys").flatten().to_numpy().reshape(len(rows), -1)
    keys = keys[:, :int(np.flatnonzero(keys[0] == bucket)[0])]
    _, group = np.unique([x.hex() for x in rows.field("label").to_pylist()], return_inverse=True)
    own = rows.field("own").to_numpy()
    near = np.zeros((len(rows), len(rows)), dtype=bool)
    for i in range(len(rows) - 1):
        at = np.flatnonzero((group[i + 1:] != group[i]) & (same_block | (own[i + 1:] != own[i]))) + i + 1
        at = at[(table[at] == table[i]).mean(axis=1) >= least]
        near[i, at[~(keys[at] == keys[i]).any(axis=1)]] = True
    used = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
    if not len(used):
        return []
    sets = [shingle_set(rows.field("text")[i].as_py(), size) for i in used.tolist()]
    common, sizes = common_counts(sets), np.array([len(s) for s in sets])
    linked = near[np.ix_(used, used)] & (
        100 * common >= round(threshold * 100) * (sizes[:, None] + sizes - common))
    links = []
    for a, b in zip(*(used[x].tolist() for x in np.nonzero(linked))):
        if group[a] != group[b]:
            group[group == group[b]] = group[a]
            links.append((a, b))
    return links


def _open_links(members: DataFrame, nodes: DataFrame, texts: DataFrame, found: DataFrame, size: int,
                threshold: float) -> DataFrame:
    """Links that join different components of one bucket.

    A task compares two blocks of a bucket: by signature, then on the full sets. It
    passes on only links between components that it has not joined yet.
    """
    labelled = members.join(found.withColumnRenamed("component", "label"), "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    open_buckets = materialize(
        labelled.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("label").alias("x"), F.max("label").alias("y"))
        .where("n > 2 AND x <> y")
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "near-copies")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (labelled.join(open_buckets, "bucket").join(nodes.select("node", "signature", "keys"), "node")
              .join(texts, "node").withColumn("own", own).withColumn("other", other)
              .groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list(F.struct("node", "label", "signature", "keys", "own", "text")).alias("rows")))
    # Five standard deviations below what a pair at the threshold shows.
    least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / (band_count(threshold) * BAND_ROWS))

    def compare(batches):
        for batch in batches:
            left, right = [], []
            for bucket, i, j, rows in zip(*(batch.column(n).to_pylist() for n in ("bucket", "i", "j")),
                                          batch.column("rows")):
                names = rows.values.field("node").to_pylist()
                for a, b in _block_links(rows.values, bucket, i == j, least, size, threshold):
                    left.append(names[a])
                    right.append(names[b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(left, pa.binary()), pa.array(right, pa.binary())], names=["a", "b"])

    return blocks.select("bucket", "i", "j", "rows").mapInArrow(compare, "a binary, b binary")


def group_near_copies(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents (doc_id, text) linked by a Jaccard similarity of at least ``threshold``.

    The threshold counts in whole percent. Returns one row per document: doc_id,
    n_shingles, component_id (the smallest doc_id that links reach, its own included)
    and kept (whether it is that document). A text without words is NULL's equal: no
    shingles, linked with nothing. Repeated rows share a group.
    """
    bands = band_count(threshold)
    rows = materialize(_sketches(docs, shingle_words, bands), "near-copies")
    nodes = materialize(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first(F.struct("doc_id", "text_hash", "keys", "signature")).alias("r")).select(
        "node", "r.*"), "near-copies")
    keys = nodes.select("node", F.explode("keys").alias("bucket"))
    most = nodes.count()
    # Joins with a stored table can split the rows of a hot bucket or group.
    shared = materialize(keys.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n"), "near-copies", most * bands)
    members = materialize(keys.join(shared, "bucket"), "near-copies", most * bands)
    sources = nodes.join(members.select("node").distinct(), "node", "left_semi").select(
        "node", "doc_id", "text_hash")
    texts = materialize(_texts_of(docs, sources), "near-copies")
    stars = members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = materialize(_confirmed(stars, texts, shingle_words, threshold), "near-copies")
    found = connected_components(links)
    more = materialize(_open_links(members.select("bucket", "node"), nodes, texts, found,
                                   shingle_words, threshold), "near-copies")
    if not more.isEmpty():
        found = connected_components(found.toDF("a", "b").unionByName(more))
    labelled = rows.select("doc_id", "n_shingles", "node").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = materialize(labelled.where("component IS NOT NULL").groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "near-copies", most)
    return labelled.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _texts_of(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """One text for each source row (node, doc_id, text_hash)."""
    wanted = sources.select("node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return (docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
        .select("node", "text").dropDuplicates(["node"]))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each group: whole rows, that with the smallest doc_id.

    Rows with a NULL doc_id always stay; rows that share a doc_id go together.
    """
    copies = group_near_copies(docs, shingle_words, threshold).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
