"""Shards, whitened embeddings and rearranged texts against brute-force versions."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartledger.llm import fill_middle, sharding, whitening
from cartledger.llm.boundary_set import BoundarySet

# Extra columns share the names of results or of intermediate columns.
DOCS = "doc_id bigint, text string, shard int, size string, part int, form string, group string"
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (4, "One two"), (None, "One two"), (5, "é 　 ü" * 9),
       (6, "has <S> inside"), (7, "ends <S"), (8, "word " * 60_000)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 9, "x", 9, "x", "x") for i, t in rows], DOCS)


# ---- shards -------------------------------------------------------------------

@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(1, 4))
def test_smallest_capacity_equals_brute_force(sizes, shards):
    best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
               for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
    ends = list(itertools.accumulate(sizes))
    assert sharding._smallest_capacity(ends, shards, max(sizes)) == best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=80), st.integers(1, 12))
def test_shards_hold_at_most_an_even_share_and_one_group(sizes, shards):
    plan = sharding.plan_shards(dict(enumerate(sizes)), shards)
    assert set(plan) == set(range(len(sizes))) and set(plan.values()) <= set(range(shards))
    weights = [sum(sizes[g] for g, s in plan.items() if s == shard) for shard in range(shards)]
    assert max(weights) <= sum(sizes) / shards + max(sizes)


def test_small_groups_give_even_shards():
    random.seed(1)
    sizes = {g: int(random.lognormvariate(7, 1)) + 1 for g in range(20_000)}
    plan = sharding.plan_shards(sizes, 16)
    weights = [0] * 16
    for group, shard in plan.items():
        weights[shard] += sizes[group]
    assert max(weights) - min(weights) < 0.001 * max(weights)


def test_documents_in_shards(spark):
    rows = ODD + [(100 + i, f"copy {i % 7}") for i in range(70)]
    found = sharding.assign_shards(frame(spark, rows).repartition(5), 4).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    homes = {}
    for r in found:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(frame(spark, []), 4).collect() == []


# ---- positions and rearranged texts -------------------------------------------------

@pytest.mark.parametrize("positions", [
    np.arange(200_000), np.arange(0, 300_000, 3), np.arange(0, 400_000, 1000), np.array([0]),
    np.array([0, 5, 70_000, 70_001, 65_536 * 4]),
    np.concatenate([np.arange(50_000), np.arange(70_000, 131_072, 2), np.arange(900_000, 900_010)])])
def test_boundary_set_finds_every_member(positions):
    positions = np.unique(positions)
    found = BoundarySet(positions)
    assert len(found) == len(positions)
    ranks = {0, len(positions) - 1, *random.sample(range(len(positions)), min(len(positions), 500))}
    assert all(found.select(rank) == positions[rank] for rank in ranks)
    with pytest.raises(IndexError):
        found.select(len(positions))


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \t\n\x0babé　😀<", max_size=30))
def test_units_equal_the_pattern(text):
    ends = itertools.accumulate(len(unit.encode()) for unit in UNIT.findall(text))
    assert fill_middle.unit_boundaries(text.encode()).tolist() == [0, *ends]


def test_rearranged_texts_can_be_restored(spark):
    rows = ODD + [(100 + i, f" aé{i}\n b<{i}  <S c <M") for i in range(200)]
    docs = frame(spark, rows)
    found = fill_middle.fill_in_middle(docs, percent=90).withColumn(
        "original", fill_middle.original_text("text", "form")).collect()
    assert sorted((r.doc_id or 0, r.original) for r in found) == sorted((i or 0, t or "") for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        units = UNIT.findall(r.original)
        assert r.n_units == len(units)
        if r.form == "plain":
            assert r.text == r.original and r.prefix_chars is None
            continue
        first, second, chosen, order = fill_middle._draws(42, r.doc_id)
        start, end = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        prefix, middle = "".join(units[:start]), "".join(units[start:end])
        suffix = "".join(units[end:])
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.text == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm"
                          else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert all(r.form == "plain" for r in found if r.doc_id in (1, 2, 6))
    assert fill_middle.fill_in_middle(frame(spark, [])).collect() == []


# ---- whitened embeddings ----------------------------------------------------------

VECTORS = "vec_id bigint, embedding array<float>, component int, block int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 5, 5) for i, v in rows], VECTORS)


def test_whitened_components_equal_a_dense_solution(spark):
    generator = np.random.default_rng(4)
    good = (generator.normal(size=(5000, 6)) @ generator.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(7, good[7].tolist())]  # one row twice
    odd = [(9001, None), (9002, [1.0, None] * 3), (9003, [float("nan")] * 6), (9004, [float("inf")] * 6),
           (9005, []), (9006, [1.0] * 5), (9007, [1e30] * 6)]
    found = whitening.whiten(vectors(spark, rows + odd).repartition(3), 4).toPandas()
    entries = np.floor(np.array([v for _, v in rows], dtype=np.float64) * 1024).astype(np.int64) + 100_000
    n, sums = len(rows), entries.sum(axis=0)
    centred = entries - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * n and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    exact = {i: sum(int(v) ** 2 for v in n * row - sums) for (i, _), row in zip(rows, entries)}
    assert all(exact[i] == d for i, d in zip(found.vec_id, found.deviation))
    for place in range(4):
        part = found[found.component == place + 1].drop_duplicates("vec_id").set_index("vec_id").whitened
        want = centred[:5000] @ directions[:, -1 - place] / np.sqrt(variances[-1 - place])
        got = part.loc[range(5000)].to_numpy()
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-8
        share = found[found.component == place + 1].explained
        assert np.allclose(share, variances[-1 - place] / variances.sum(), rtol=1e-9)


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whiten(vectors(spark, [])).collect() == []
    assert whitening.whiten(vectors(spark, [(1, None)])).collect() == []
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    # All vectors on one line: a single component.
    line = whitening.whiten(vectors(spark, [(i, [float(i), 2.0 * i]) for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 5
