"""Scores texts for toxicity by their nearest labelled examples.

A text is a TF-IDF vector over the terms that tell the labels apart: words and word
beginnings, so that inflected forms count. The number of all words is part of the
vector, as one such term in a long text says less than in a short one. The most similar
examples by exact cosine vote. What a vote is worth is learned from the examples
themselves, each judged by the others. The inverted index keeps the highest weight of
each term per block of examples; blocks that cannot reach the best neighbours so far are
skipped.
"""

from __future__ import annotations

import math
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.llm.near_dedup import BAND_ROWS, MinHasher, shingle_set
from cartledger.session import materialize

EXAMPLES = 10_000  # labelled rows that the model learns from, chosen by hash
PREFIXES = (4, 5, 6)
NEIGHBOURS = 15
EVIDENCE = 3  # nearest examples named with a score
BLOCK = 64
DOUBT = 0.5  # weight of the overall rate among the votes
LENGTH_WEIGHT = 2 * math.log(2)  # of the number of words, twice that of a term in every text
_WORD = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def _learn_terms(examples: DataFrame) -> list[str]:
    """Terms much more frequent in one class, by a likelihood-ratio test.

    Near copies of an example would make its rare words look telling, so of texts that
    share most of their MinHash values only the first counts. Each key holds just enough
    values to be most of them.
    """
    def describe(batches):
        hasher = MinHasher(1)
        for batch in batches:
            keys, terms = [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, 3)
                keys.append([] if not len(shingles) else [str(most) for most in combinations(
                    enumerate(hasher.minima(shingles).tolist()), BAND_ROWS // 2 + 1)])
                terms.append(list({t for w in set(_WORD.findall((text or "").lower()))
                                   for t in word_terms(w)}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("example"), batch.column("toxic"), pa.array(keys, pa.list_(pa.string())),
                 pa.array(terms, pa.list_(pa.string()))], names=["example", "toxic", "keys", "terms"])

    rows = materialize(examples.select("example", "toxic", "text").mapInArrow(
        describe, "example bigint, toxic int, keys array<string>, terms array<string>"), "toxicity")
    exploded = rows.select("example", F.explode("keys").alias("key"))
    later = exploded.join(exploded.groupBy("key").agg(F.min("example").alias("first")), "key").where(
        "example > first").select("example").distinct()
    rows = rows.join(F.broadcast(later), "example", "left_anti")
    totals = rows.agg(F.sum("toxic").alias("p"), F.count("*").alias("n")).first()
    p, n = totals["p"] or 0, totals["n"]
    if not 0 < p < n:
        return []

    def part(x):
        return F.when(x > 0, x * F.log(x)).otherwise(0.0)

    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    ratio = 2 * (part(a) + part(b) + part(p - a) + part(n - p - b) - part(a + b) - part(n - a - b)
                 - p * math.log(p) - (n - p) * math.log(n - p) + n * math.log(n))
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where("a + b >= 3")
    apart = (a / p > 4 * b / (n - p)) | (b / (n - p) > 4 * a / p)
    # All terms come from at most EXAMPLES texts, so there is no need to choose among them.
    return [r["term"] for r in counts.where(apart & (ratio > 16)).select("term").orderBy("term").collect()]


class _TermCounter(dict):
    """Ids of the known terms of a word, worked out once; the id after them is for all words."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self._ids = {t: i for i, t in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 500_000:
            self.clear()
        ids = self[word] = tuple(self._ids[t] for t in word_terms(word) if t in self._ids)
        return ids

    def count(self, text: str | None) -> dict[int, int]:
        counts: dict[int, int] = {}
        words = _WORD.findall((text or "").lower())
        for ids in filter(None, map(self.__getitem__, words)):
            for i in ids:
                counts[i] = counts.get(i, 0) + 1
        if counts:
            counts[len(self._ids)] = len(words)
        return counts


def fit_curve(votes: np.ndarray, shares: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from votes to shares of toxic texts.

    As in Platt's method the shares are kept off 0 and 1, so that the curve stays finite
    where votes tell all texts apart.
    """
    toxic, clean = shares.sum(), (1 - shares).sum()
    wanted = shares * (toxic + 1) / (toxic + 2) + (1 - shares) / (clean + 2)
    inputs = np.column_stack([votes, np.ones(len(votes))])

    def loss(curve):
        odds = inputs @ curve
        return np.logaddexp(0, odds).sum() - wanted @ odds + 1e-6 * curve @ curve

    curve = np.array([0.0, math.log((toxic + 1) / (clean + 1))])
    for _ in range(100):
        found = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (found - wanted) + 2e-6 * curve
        bend = (inputs * (found * (1 - found))[:, None]).T @ inputs + 2e-6 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while loss(curve - step) > loss(curve) and np.abs(step).max() > 1e-9:
            step /= 2
        curve = curve - step
        if np.abs(step).max() < 1e-9:
            break
    return float(curve[0]), float(curve[1])


class NearestExamples:
    """Labelled vectors in an inverted index with a highest weight per term and block."""

    def __init__(self, examples: list[tuple], idf: np.ndarray, curve: tuple[float, float] = (0.0, 0.0)):
        """``examples``: term counts, toxic and clean texts with them, and optionally the id
        of such a text; ``curve``: see fit_curve."""
        self.idf, self.curve, self._seen = idf, curve, {}
        toxic = sum(e[1] for e in examples)
        self.rate = (toxic + 1) / (toxic + sum(e[2] for e in examples) + 2)
        bare = [sum(e[k] for e in examples if not e[0]) for k in (1, 2)]
        self.bare = (bare[0] + self.rate) / (sum(bare) + 1)
        vectors = [(*self._vector(e[0]), e[1] / (e[1] + e[2]), e[0], e[3:]) for e in examples if e[0]]
        # Neighbours in the list share their heaviest terms, so blocks are alike.
        vectors.sort(key=lambda v: [int(t) for t in v[0][np.argsort(-v[1], kind="stable")]])
        self.share = np.array([v[2] for v in vectors])
        self.counts = [v[3] for v in vectors]
        self.ids = [v[4][0] if v[4] else None for v in vectors]
        blocks = -(-len(vectors) // BLOCK)
        self.highest = np.zeros((len(idf), blocks))
        postings: dict[tuple[int, int], list] = {}
        for i, (terms, weights, *_) in enumerate(vectors):
            for t, w in zip(terms.tolist(), weights.tolist()):
                self.highest[t, i // BLOCK] = max(self.highest[t, i // BLOCK], w)
                postings.setdefault((t, i // BLOCK), []).append((i % BLOCK, w))
        self.postings = {k: (np.array([p[0] for p in v]), np.array([p[1] for p in v]))
                         for k, v in postings.items()}

    def _vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(sorted(counts))
        weights = (1 + np.log([counts[t] for t in terms.tolist()])) * self.idf[terms]
        return terms, weights / np.sqrt((weights ** 2).sum())

    def nearest(self, counts: dict[int, int], but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Similarity and position of the nearest examples, nearest first, without ``but``."""
        terms, weights = self._vector(counts)
        bounds = weights @ self.highest[terms]
        best, at = np.zeros(0), np.zeros(0, dtype=int)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] <= best[-1]:
                break
            found = np.zeros(BLOCK)
            for t, w in zip(terms.tolist(), weights.tolist()):
                if (t, block) in self.postings:
                    rows, values = self.postings[t, block]
                    found[rows] += w * values
            if but // BLOCK == block:
                found[but % BLOCK] = 0
            hits = np.flatnonzero(found)
            best, at = np.concatenate([best, found[hits]]), np.concatenate([at, hits + block * BLOCK])
            order = np.argsort(-best, kind="stable")[:NEIGHBOURS]
            best, at = best[order], at[order]
        return best, at

    def _votes(self, best: np.ndarray, at: np.ndarray) -> float:
        """Votes of the nearest examples by similarity, with some doubt about their sum."""
        return float((best @ self.share[at] + DOUBT * self.rate) / (best.sum() + DOUBT))

    def vote(self, counts: dict[int, int], but: int = -1) -> float:
        return self._votes(*self.nearest(counts, but))

    def judge(self, counts: dict[int, int]) -> tuple[float, list]:
        """Chance that a text is toxic, and the ids of the examples most like it."""
        if not counts:
            return self.bare, []
        key = tuple(sorted(counts.items()))
        if key not in self._seen:
            if len(self._seen) > 100_000:
                self._seen.clear()
            slope, offset = self.curve
            best, at = self.nearest(counts)
            self._seen[key] = (1 / (1 + math.exp(-slope * self._votes(best, at) - offset)),
                               [self.ids[i] for i in at[:EVIDENCE].tolist()])
        return self._seen[key]


def _learn_curve(spark: SparkSession, model: Broadcast) -> tuple[float, float]:
    """The curve that fits the examples' labels, each example judged by all others."""
    def judge(batches):
        nearest = NearestExamples(*model.value)
        for batch in batches:
            some = [i for i in batch.column("id").to_pylist() if i < len(nearest.counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int64()), pa.array([nearest.vote(nearest.counts[i], i) for i in some], pa.float64()),
                 pa.array([nearest.share[i] for i in some], pa.float64())], names=["id", "vote", "share"])

    judged = spark.range(len(model.value[0])).mapInArrow(judge, "id bigint, vote double, share double").collect()
    judged.sort()
    return fit_curve(np.array([r["vote"] for r in judged]), np.array([r["share"] for r in judged]))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (doc_id, text) from 0 to 1; higher is likelier toxic.

    ``labels`` has doc_id and toxic (0 or 1). A fifth of all ids is held out: their
    labels are never learned from. Of the others the model learns from at most
    ``EXAMPLES`` rows; term frequencies come from all documents. Returns doc_id, held_out,
    score, predicted (1 from 0.5 on) and evidence, the ids of the most similar examples. The score depends on the text alone; a text
    without any telling term, a NULL or empty one included, gets the rate of such
    examples. Without both labels that is the only score. Rows with NULL ids or labels
    teach nothing.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).where(~held_out)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    chosen = F.broadcast(materialize(chosen, "toxicity"))  # at most EXAMPLES rows
    terms = _learn_terms(docs.join(chosen, "doc_id").withColumn("example", F.xxhash64("doc_id")))
    vocabulary = spark.sparkContext.broadcast(terms)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches):
        counter = _TermCounter(vocabulary.value)
        for batch in batches:
            counts = [sorted(counter.count(t.as_py()).items()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[t for t, _ in c] for c in counts], pa.list_(pa.int32())),
                 pa.array([[n for _, n in c] for c in counts], pa.list_(pa.int32()))],
                names=["doc_id", "terms", "counts"])

    vectors = materialize(docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, terms array<int>, counts array<int>"), "toxicity")
    frequency = vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect()
    idf = np.full(len(terms) + 1, math.log(2.0))
    total = vectors.count()
    for row in frequency:
        idf[row["t"]] = math.log(1 + total / row["count"])
    idf[-1] = LENGTH_WEIGHT
    examples = vectors.join(chosen, "doc_id").groupBy("terms", "counts").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"),
        F.min("doc_id").alias("doc_id")).orderBy("terms", "counts").collect()
    model = spark.sparkContext.broadcast(([(dict(zip(e["terms"], e["counts"])), e["toxic"], e["clean"], e["doc_id"])
                                           for e in examples], idf))
    curve = _learn_curve(spark, model)

    def score(batches):
        nearest = NearestExamples(*model.value, curve)
        for batch in batches:
            judged = [nearest.judge(dict(zip(t, c))) for t, c in zip(
                batch.column("terms").to_pylist(), batch.column("counts").to_pylist())]
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([s for s, _ in judged], pa.float64()),
                 pa.array([e for _, e in judged], pa.list_(ids.type))], names=["doc_id", "score", "evidence"])

    return vectors.mapInArrow(score, f"doc_id {id_type}, score double, evidence array<{id_type}>").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Whole rows of the documents that are not judged toxic.

    Rows with a NULL doc_id always stay; rows that share a doc_id go together.
    """
    toxic = score_toxicity(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
