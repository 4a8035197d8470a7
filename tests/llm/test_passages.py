"""Repeated passages compared with a plain search over all earlier documents."""

import hashlib
import random

import numpy as np
import pytest

from cartledger.llm import substring_dedup


def by_brute_force(rows, window):
    """(doc_id, n_words, n_removed, kept_sha256) of every row."""
    first = {}
    split = [(i, (text or "").encode().split()) for i, text in rows]
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(i, first.get(key, i))
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < i:
                gone.update(range(at, at + window))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        yield i, len(words), len(gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("window, vocabulary", [(50, 5000), (50, 2), (32, 5000)])
def test_removed_words_equal_brute_force(spark, window, vocabulary):
    """Documents put together from shared pieces, with changed words, loops and equal ids."""
    rng = random.Random(window + vocabulary)
    pieces = [[f"w{rng.randrange(vocabulary)}" for _ in range(rng.choice([20, 49, 50, 51, 70, 130, 400]))]
              for _ in range(25)]
    rows = [(1, None), (2, ""), (3, "one"), (4, "a " * 300), (5, "a " * 120)]
    for i in range(220):
        words = [w for piece in rng.choices(pieces, k=rng.randrange(1, 5)) for w in piece[rng.randrange(9):]]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 9)}"
        rows.append((rng.randrange(10, 190), " ".join(words)))
    rows += rows[20:40] + [(1000 + i, text) for i, text in rows[40:60]]
    found = substring_dedup.remove_passages(
        spark.createDataFrame(rows, "doc_id bigint, text string"), window).collect()
    assert sorted(map(tuple, found)) == sorted(by_brute_force(rows, window))


def test_overlapping_anchors_extend_to_one_match():
    positions, tracks = np.array([0, 21, 42, 100, 60]), np.array([7, 7, 7, 7, 8])
    firsts, lasts = substring_dedup.extended(positions, tracks, 50)
    assert (firsts.tolist(), lasts.tolist()) == ([0], [22])
