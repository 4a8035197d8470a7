"""Removes passages that an earlier document already has.

A passage counts from ``window`` words on. Hashing every window of the corpus would
multiply its size, so shorter anchors are hashed, and only at the positions of a
difference cover: of any two places, some shift below the period puts both on the
cover. Two equal windows therefore share an anchor.

Each anchor found in several documents is held against the smallest of them. Anchors that
overlap, at the same distance from their places there, extend to one match, and the windows
inside it are repeated. Only windows near a shared anchor that no such match holds are
hashed and matched one by one. Whole copies of an earlier text repeat it everywhere, so
they take no part in this. Texts leave their place once, to meet their matches; what has
none is never moved again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.llm.words import split_words, window_hashes, word_hashes
from cartledger.session import materialize

# Every difference modulo the period occurs between two of the cover's positions.
PERIOD, COVER = 21, np.array([0, 1, 4, 14, 16])
KEYS = ["doc_id", "text_hash"]


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """anchor (hash), doc_id, text_hash and position of every cover position."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    length = window - PERIOD + 1

    def hashes(batches):
        for batch in batches:
            for some in range(0, len(batch), 500):
                part = batch.slice(some, 500)
                found, positions, sizes = [], [], []
                for text in part.column("text"):
                    values = window_hashes(word_hashes(split_words(text.as_py())), length)
                    at = (np.arange(0, len(values), PERIOD)[:, None] + COVER).ravel()
                    at = at[at < len(values)]
                    found.append(values[at].view(np.int64))
                    positions.append(at.astype(np.int32))
                    sizes.append(len(at))
                rows = pa.array(np.repeat(np.arange(len(part)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), part.column("doc_id").take(rows),
                     part.column("text_hash").take(rows), pa.array(np.concatenate(positions))],
                    names=["anchor", "doc_id", "text_hash", "position"])

    return docs.mapInArrow(
        hashes, f"anchor bigint, doc_id {id_type}, text_hash int, position int")


def runs_of(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of True."""
    edges = np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def spread(firsts: np.ndarray, lasts: np.ndarray, size: int) -> np.ndarray:
    """True at every position below ``size`` that lies in one of the runs."""
    marks = np.zeros(size + 1, dtype=np.int32)
    np.add.at(marks, np.minimum(firsts, size), 1)
    np.add.at(marks, np.minimum(lasts + 1, size), -1)
    return np.cumsum(marks[:-1]) > 0


def extended(positions: np.ndarray, tracks: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last starts of the windows inside each match.

    Anchors of one track lie in the same earlier text at the same distance; if they also
    overlap or touch, all words from the first to the last are equal there.
    """
    length = window - PERIOD + 1
    order = np.lexsort((positions, tracks))
    positions, tracks = positions[order], tracks[order]
    cuts = np.flatnonzero((np.diff(tracks) != 0) | (np.diff(positions) > length)) + 1
    firsts = positions[np.concatenate([[0], cuts])] if len(positions) else positions
    lasts = positions[np.concatenate([cuts, [len(positions)]]) - 1] + length - window if len(positions) else positions
    return firsts[firsts <= lasts], lasts[firsts <= lasts]


def _matches(links: DataFrame, window: int) -> DataFrame:
    """Per document the runs of windows known to be repeated, and of those still open."""
    id_type = links.schema["doc_id"].dataType.simpleString()

    def extend(batches):
        for batch in batches:
            runs = [[], [], [], []]
            for links in batch.column("links"):
                positions = links.values.field("position").to_numpy().astype(np.int64)
                tracks = links.values.field("track")
                known = tracks.is_valid().to_numpy(zero_copy_only=False)
                size = int(positions.max()) + 1
                repeated = spread(*extended(positions[known], tracks.drop_null().to_numpy(), window), size)
                near = spread(np.maximum(positions - PERIOD + 1, 0), positions, size)
                for column, values in zip(runs, (*runs_of(repeated), *runs_of(near & ~repeated))):
                    column.append(values.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"),
                 *(pa.array(column, pa.list_(pa.int32())) for column in runs)],
                names=["doc_id", "text_hash", "firsts", "lasts", "open_firsts", "open_lasts"])

    return links.groupBy(KEYS).agg(
        F.collect_list(F.struct("position", "track")).alias("links")).mapInArrow(
        extend, f"doc_id {id_type}, text_hash int, firsts array<int>, lasts array<int>, "
                "open_firsts array<int>, open_lasts array<int>")


def _windows(candidates: DataFrame, window: int) -> DataFrame:
    """Two hashes of each open window, with its document and start."""
    id_type = candidates.schema["doc_id"].dataType.simpleString()

    def hashes(batches):
        for batch in batches:
            for some in range(0, len(batch), 500):
                part = batch.slice(some, 500)
                first, second, starts, sizes = [], [], [], []
                for text, *runs in zip(*(part.column(n) for n in ("text", "open_firsts", "open_lasts"))):
                    words = split_words(text.as_py())
                    at = np.flatnonzero(spread(*(run.values.to_numpy() for run in runs),
                                               max(len(words) - window + 1, 0)))
                    if len(at):
                        first.append(window_hashes(word_hashes(words), window)[at])
                        second.append(window_hashes(word_hashes(words, second=True), window)[at])
                        starts.append(at.astype(np.int32))
                    sizes.append(len(at))
                if not first:
                    continue
                rows = pa.array(np.repeat(np.arange(len(part)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(first).view(np.int64)),
                     pa.array(np.concatenate(second).astype(np.uint32).view(np.int32)),
                     part.column("doc_id").take(rows), part.column("text_hash").take(rows),
                     pa.array(np.concatenate(starts))],
                    names=["first", "second", "doc_id", "text_hash", "position"])

    return candidates.select("doc_id", "text_hash", "text", "open_firsts", "open_lasts").mapInArrow(
        hashes, f"first bigint, second int, doc_id {id_type}, text_hash int, position int")


def _later_copies(docs: DataFrame) -> DataFrame:
    """doc_id and text_hash of each document whose whole text an earlier one has."""
    rows = materialize(docs.select(*KEYS, F.unhex(F.sha2("text", 256)).alias("digest")), "passages")
    first = materialize(rows.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("y")).where("first < y").drop("y"), "passages")
    return materialize(rows.join(first, "digest").where("first < doc_id").select(KEYS).distinct(), "passages")


def _shared_anchors(docs: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """Position and track of every anchor that several documents have."""
    anchors = materialize(_anchors(docs, window).join(copies, KEYS, "left_anti"), "passages")
    # A join with a stored table can split the rows of a hot passage.
    place = F.shiftleft(F.col("text_hash").cast("bigint"), 32) + F.col("position")
    shared = materialize(anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("y"), F.min_by(place, "doc_id").alias("place"))
        .where("owner < y").drop("y"), "passages")
    track = F.when(F.col("owner") < F.col("doc_id"), F.xxhash64("owner", F.col("place") - F.col("position")))
    return anchors.join(shared, "anchor").select(*KEYS, "position", track.alias("track"))


def _repeated_starts(texts: DataFrame, window: int) -> DataFrame:
    """Per document the starts of its open windows that an earlier document has."""
    windows = materialize(_windows(texts.where(F.size("open_firsts") > 0), window), "passages")
    owners = materialize(windows.groupBy("first", "second").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("y")).where("owner < y").drop("y"), "passages")
    return windows.join(owners, ["first", "second"]).where("owner < doc_id").groupBy(KEYS).agg(
        F.collect_set("position").alias("starts"))


def _without(rows: DataFrame, window: int, with_text: bool) -> DataFrame:
    """Counts and digest of the words outside all windows from ``firsts`` to ``lasts``."""
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def remove(batches):
        for batch in batches:
            totals, removed, digests, texts = [], [], [], []
            for text, firsts, lasts in zip(*(batch.column(n) for n in ("text", "firsts", "lasts"))):
                words = split_words(text.as_py())
                totals.append(len(words))
                if firsts.is_valid:
                    gone = spread(firsts.values.to_numpy(), lasts.values.to_numpy() + window - 1, len(words))
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(totals[-1] - len(words))
                kept = b" ".join(words)
                digests.append(hashlib.sha256(kept).hexdigest())
                texts.append(kept.decode() if with_text else None)
            arrays = [batch.column("doc_id"), batch.column("text_hash"), pa.array(totals, pa.int64()),
                      pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            names = [*KEYS, "n_words", "n_removed", "kept_sha256"]
            if with_text:
                arrays.append(pa.array(texts, pa.string()))
                names.append("text")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return rows.select(*KEYS, "text", "firsts", "lasts").mapInArrow(
        remove, f"doc_id {id_type}, text_hash int, n_words bigint, n_removed bigint, kept_sha256 string"
                + ", text string" * with_text)


def remove_passages(docs: DataFrame, window: int = 50, with_text: bool = False) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    Windows are judged on the input. Returns per document (doc_id, text): doc_id,
    n_words, n_removed, kept_sha256 (the kept words joined by a space, in UTF-8) and, if
    asked for, those words as text. A NULL text has no words; rows with the same doc_id
    don't count as earlier than each other; a document without an id stays whole.
    """
    if window <= PERIOD:
        raise ValueError(f"a passage has more than {PERIOD} words")
    docs = docs.select("doc_id", F.hash("text").alias("text_hash"), "text")
    known = docs.where("doc_id IS NOT NULL")
    copies = _later_copies(known)
    matches = materialize(_matches(_shared_anchors(known, copies, window), window), "passages")
    matched = materialize(known.join(matches, KEYS), "passages")
    starts = F.coalesce("starts", F.array().cast("array<int>"))
    cut = _without(matched.join(_repeated_starts(matched, window), KEYS, "left").select(
        *KEYS, "text", F.concat("firsts", starts).alias("firsts"), F.concat("lasts", starts).alias("lasts")),
        window, with_text)

    none = F.lit(None).cast("array<int>")
    kinds = matches.select(*KEYS, F.lit("matched").alias("kind")).unionByName(
        copies.select(*KEYS, F.lit("copy").alias("kind")))
    whole = _without(docs.withColumns({"firsts": none, "lasts": none}), window, with_text).join(
        kinds, KEYS, "left").where("kind IS NULL OR kind = 'copy'")
    gone = (F.col("kind") == "copy") & (F.col("n_words") >= window)
    whole = whole.withColumns({
        "n_removed": F.when(gone, F.col("n_words")).otherwise(F.col("n_removed")),
        "kept_sha256": F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")),
        **({"text": F.when(gone, "").otherwise(F.col("text"))} if with_text else {})}).drop("kind")
    return cut.unionByName(whole).drop("text_hash")
