"""Corpus operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartledger.llm import (components, decontaminate, exact_dedup, html_text, near_dedup, packing,
                            substring_dedup, token_store, toxicity, url_filter, warc)
from cartledger.llm.tokens import MemoEncoder, tokenizer_source
from cartledger.session import materialize

DOCS = "doc_id bigint, text string, lang string, length int"  # the last name clashes with a result's


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)


def words(seed: int, n: int) -> list[str]:
    random.seed(seed)
    return [f"w{random.randrange(5000)}" for _ in range(n)]


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (4, "One"), (None, "One"), (5, "é 　 ü" * 9)]


def test_encoder_equals_whole_text_encoding(tokenizer):
    encoder = MemoEncoder(tokenizer_source(tokenizer))
    random.seed(3)
    texts = ["".join(random.choices(" \n\tab'1!é \x1c", k=random.randrange(15))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder._tokenizer.encode(
            text, add_special_tokens=False).ids, repr(text)


def test_exact_copies(spark):
    rows = exact_dedup.group_copies(frame(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text_sha256, []).append(r)
    one = by_text[hashlib.sha256(b"One").hexdigest()]
    assert {r.keep_id for r in one} == {4} and {r.group_size for r in one} == {3}
    assert all(sum(r.kept for r in group) == 1 for group in by_text.values())
    kept = exact_dedup.drop_copies(frame(spark, ODD))
    assert kept.columns == ["doc_id", "text", "lang", "length"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]


def test_near_copies_link_through_others(spark):
    base = words(1, 200)
    chain = [base, base[:190] + words(2, 10), base[:180] + words(3, 20)]
    rows = [(10 + i, " ".join(w)) for i, w in enumerate(chain)] + [(30, " ".join(words(9, 200)))] + ODD
    sets = [(i, set(near_dedup.shingle_set(t, 3).tolist())) for i, t in rows]
    found = {(r.doc_id, r.component_id, r.n_shingles)
             for r in near_dedup.group_near_copies(frame(spark, rows), 3, 0.85).collect()}
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and None not in (i, j) and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    group[None] = 4
    assert found == {(i, group[i], len(s)) for i, s in sets}


def test_components_of_a_path(spark):
    nodes = list(range(12))
    random.seed(5)
    random.shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(20, 21), (21, 20), (30, 30)], "a int, b int")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{n: 0 for n in range(1, 12)}, 21: 20}


def test_stars_need_no_further_step(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "materialize",
                        lambda df, *args: stored.append(materialize(df, *args)) or stored[-1])
    edges = spark.createDataFrame([(n, n % 3) for n in range(3, 40)], "a int, b int").repartition(64)
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {n: n % 3 for n in range(3, 40)} and len(stored) == 2
    assert components.connected_components(edges.where("a < 0")).collect() == []


def test_few_rows_are_stored_in_few_files(spark):
    stored = materialize(spark.range(500).repartition(64), "few-rows", 500)
    assert stored.count() == 500
    assert len(stored.inputFiles()) <= spark.sparkContext.defaultParallelism < 64


def test_repeated_passages(spark):
    shared = words(4, 60)
    rows = [(1, " ".join(words(5, 37) + shared + words(6, 20))), (2, " ".join(words(7, 11) + shared)),
            (3, " ".join(shared[:49])), (3, " ".join(shared[5:58])), *ODD[:5]]
    found = {(r.doc_id, r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_passages(
        frame(spark, rows), with_text=True).collect()}
    assert (1, 117, 0, rows[0][1]) in found
    assert (2, 71, 60, " ".join(words(7, 11))) in found
    assert (3, 49, 0, rows[2][1]) in found and (3, 53, 53, "") in found and (2, 0, 0, "") in found


def test_whole_copies_of_an_earlier_text_are_removed(spark):
    text, other = " ".join(words(21, 70)), " ".join(words(22, 80))
    rows = [(1, text), (1, text), (5, text), (5, other), (6, other + " " + text), (7, "short"), (8, "short")]
    found = sorted((r.doc_id, r.n_words, r.n_removed) for r in substring_dedup.remove_passages(
        frame(spark, rows)).collect())
    assert found == [(1, 70, 0), (1, 70, 0), (5, 70, 70), (5, 80, 0), (6, 150, 150), (7, 1, 0), (8, 1, 0)]


def test_common_counts_equal_set_intersections():
    random.seed(4)
    sets = [{random.randrange(9000) for _ in range(n)} for n in (1, 50, 3000, 6000, 6000)]
    found = near_dedup.common_counts([np.array(sorted(s), dtype=np.uint64) for s in sets])
    assert [[found[i, k] for k in range(5) if k != i] for i in range(5)] == [
        [len(a & b) for k, b in enumerate(sets) if k != i] for i, a in enumerate(sets)]


def test_difference_cover_aligns_any_two_places():
    cover = set(substring_dedup.COVER.tolist())
    assert {(a - b) % substring_dedup.PERIOD for a in cover for b in cover} == set(range(substring_dedup.PERIOD))


def test_packing_is_gapless_and_whole(spark, tokenizer):
    rows = [(i, " ".join(words(i, 7 * i))) for i in range(40)] + ODD
    pieces = packing.pack_documents(frame(spark, rows), tokenizer, capacity=128).toPandas()
    assert (pieces.groupby("sequence_id").length.sum() <= 128).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert len(pieces[pieces.piece == 0]) == len(rows)
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 128) + 1


def test_plan_uses_every_piece_once():
    random.seed(8)
    counts = {random.randrange(1, 101): random.randrange(1, 50) for _ in range(40)}
    used = {}
    for lengths, copies in packing.plan_sequences(counts, 100):
        assert sum(lengths) <= 100 and copies > 0
        for n in lengths:
            used[n] = used.get(n, 0) + copies
    assert used == counts


def test_sum_index_finds_whatever_fits_exactly():
    random.seed(12)
    for _ in range(60):
        counts = np.array([0] + [random.choice([0, 0, 1, 2]) for _ in range(16)])
        index, plan = packing.SumIndex(counts), []
        while counts.any():
            have = [n for n, times in enumerate(counts) for _ in range(times)]
            taken = random.choice(have)
            have.remove(taken)
            for parts in (1, 2, 3):
                sums = {sum(c) for c in itertools.combinations(have, parts)}
                for total in range(17):
                    found = index.find(total, parts, (taken,))
                    assert (found is not None) == (total in sums)
                    assert found is None or (sum(found) == total and not Counter(found) - Counter(have))
            index.take(plan, (taken,))


def test_pieces_are_the_tokenizers_own_ids(spark, tokenizer):
    rows = [(i, " ".join(words(i, 90 * i))) for i in range(6)] + ODD
    own = Tokenizer.from_file(tokenizer)
    expected = Counter()
    for doc_id, text in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        expected.update((doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])))
    found = packing.pack_documents(frame(spark, rows), tokenizer, capacity=128)
    assert Counter(tuple(r)[:5] for r in found.collect()) == expected


def test_wavelet_matrix_answers_like_the_list():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32)
    stream = io.BytesIO()
    docs = pa.RecordBatch.from_pydict({"doc_id": ["a", None], "end": [1000, 3000]})
    token_store.write_shard(stream, ids, docs)
    stream.seek(0)
    matrix, stored = token_store.read_shard(stream)
    assert stored.to_pydict() == docs.to_pydict() and (matrix.decode() == ids).all()
    assert [matrix[i] for i in range(0, 3000, 97)] == ids[::97].tolist()
    assert matrix.count(7, 100, 2100) == (ids[100:2100] == 7).sum() and matrix.count(99) == 0
    assert matrix.positions(7) == np.flatnonzero(ids == 7).tolist()


def test_bit_planes_longer_than_a_block():
    ids = np.random.default_rng(3).integers(0, 300, 2 * token_store.DEALT + 5)
    matrix = token_store.WaveletMatrix.build(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert [matrix[at] for at in (0, token_store.DEALT, len(ids) - 1)] == ids[[0, token_store.DEALT, -1]].tolist()
    assert matrix.positions(7) == np.flatnonzero(ids == 7).tolist()


def test_words_met_again_and_new_ones_in_one_text(tokenizer):
    source = tokenizer_source(tokenizer)
    own, encoder = Tokenizer.from_str(source), MemoEncoder(source)
    for texts in (["one two"], ["one new two newer one", "newer", ""], ["new  two\n one two"]):
        assert encoder.encode(texts) == [np.array(own.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
                                         for t in texts]


def test_words_around_a_line_feed_are_known_afterwards(tokenizer):
    source = tokenizer_source(tokenizer)
    own, encoder = Tokenizer.from_str(source), MemoEncoder(source)
    texts = ["an end.\nThen\n\nmore", "été, жук\n x", "\n", "a “b” \u3000c  \u2003d \u00a0e"]
    assert encoder.encode(texts) == [np.array(own.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
                                     for t in texts]
    assert {" end", "Then"} <= set(encoder._memo)


def test_full_memo_keeps_the_words_at_hand(tokenizer):
    encoder = MemoEncoder(tokenizer_source(tokenizer), memo_entries=3)
    encoder.encode(["one two three four"])
    encoder.encode(["five six"])
    assert set(encoder._memo) == {"five", " six"}


def test_column_of_texts_is_encoded_as_it_is(tokenizer):
    """Part of a column with NULLs gives the ids of each text, without a list of texts between."""
    encoder = MemoEncoder(tokenizer_source(tokenizer))
    column = pa.array(["left out", "a b", None, "", "c"])[1:]
    assert list(encoder.encode_column(column)) == encoder.encode(["a b", "", "", "c"])


def test_token_shards_round_trip(spark, tokenizer):
    rows = [(7, "b c"), (3, "a"), (5, None)]
    found = token_store.token_index(frame(spark, rows), tokenizer).orderBy("doc_id").collect()
    encoder = MemoEncoder(tokenizer_source(tokenizer))
    assert [r.doc_id for r in found] == [3, 5, 7]
    start = 0
    for row, text in zip(found, ["a", "", "b c"]):
        ids = encoder.encode([text])[0] + bytes(4)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_archives_store_equal_payloads_once(spark):
    page = "<p>é</p>" * 20
    rows = [(3, "http://a/", page), (1, "http://b/\r\nX: y", page), (2, None, None), (4, "u", "short"),
            (5, "u", "short"), (6, "u", "x" * 200_000)]
    found = {r.page_id: r for r in warc.archive_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert found[page_id].payload_bytes == len(data)
        assert found[page_id].payload_digest == hashlib.sha256(data).hexdigest()
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1}


def test_archives_from_elsewhere_are_read(spark, tmp_path):
    """SHA-1 in base 32, no digest at all, no page ids, and records that hold no page."""
    head = b"HTTP/1.1 200 OK\r\n\r\n"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"page").digest()).decode()
    http = ("Content-Type", "application/http; msgtype=response")
    records = [
        warc.record_bytes([("WARC-Type", "warcinfo")], b"software: made up for this test"),
        warc.record_bytes([("WARC-Type", "response"), ("WARC-Target-URI", "a"), http,
                           ("WARC-Payload-Digest", sha1)], head + b"page"),
        warc.record_bytes([("WARC-Type", "response"), ("WARC-Target-URI", "b"), http], head + b"other"),
        warc.record_bytes([("WARC-Type", "revisit"), ("WARC-Target-URI", "c"),
                           ("WARC-Payload-Digest", sha1)], b"")]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(records))
    found = warc.read_archives(spark.createDataFrame([(f"file://{tmp_path}/x.warc.gz",)], "path string"))
    assert sorted((r.url, r.page_id, r.payload_bytes, r.payload_digest, r.record_type)
                  for r in found.collect()) == [
        ("a", None, 4, hashlib.sha256(b"page").hexdigest(), "response"),
        ("b", None, 5, hashlib.sha256(b"other").hexdigest(), "response"),
        ("c", None, None, None, "revisit")]
    damaged = warc.record_bytes([("WARC-Type", "response"), http,
                                 ("WARC-Payload-Digest", sha1)], head + b"pages")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(damaged)))


def test_damaged_archive_is_refused():
    # The digest is made up and does not belong to the payload.
    record = warc.record_bytes([("WARC-Type", "response"), ("WARC-Record-ID", "x"),
                                ("WARC-Payload-Digest", "sha256:00")], b"data")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record)))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-12])))


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("allow", "com", "/"), ("block", "example.com", "/en/"),
                                   ("allow", "www.example.com", "/en/")], "verdict string, host string, path string")
    urls = {"http://example.com/en/1?x": ("example.com/en/", "block"),
            "http://WWW.Example.com/en/": ("www.example.com/en/", "allow"),
            "http://myexample.com/en/": ("com/", "allow"), "http://a.org#/en/": (None, "allow"),
            "example.com/en/": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.match_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_leaks_with_edits(spark):
    item = " ".join(words(11, 30))
    edited = item.replace("w1", "v1", 3)
    rows = [(11, "Intro. " + item.upper() + " end"), (12, "x " * 50 + edited),
            (13, " ".join(words(12, 400))), *ODD[:4]]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame(spark, rows), benchmark).collect()}
    assert found == {(11, 7), (12, 7)}
    assert decontaminate.drop_leaks(frame(spark, rows), benchmark).count() == len(rows) - 2


def test_nearest_examples_equal_brute_force():
    random.seed(2)
    idf = np.ones(30)
    examples = [({t: random.randint(1, 3) for t in random.sample(range(30), 4)}, i % 2, 1 - i % 2)
                for i in range(400)]
    model = toxicity.NearestExamples(examples, idf)
    for counts, _, _ in examples[:20]:
        terms, weights = model._vector(counts)
        every = []
        for other, _, _ in examples:
            t, w = model._vector(other)
            dense = dict(zip(t.tolist(), w.tolist()))
            every.append(sum(x * dense.get(k, 0) for k, x in zip(terms.tolist(), weights.tolist())))
        assert np.allclose(model.nearest(counts)[0], sorted(every, reverse=True)[:toxicity.NEIGHBOURS])


def test_toxic_texts_are_found(spark):
    # Texts and labels are made up; the word "nastyword" stands for abuse.
    rows = [(i, " ".join(words(i, 30) + ["nastyword"] * (i % 4 == 0))) for i in range(400)] + [(900, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(frame(spark, rows), labels).collect()
    assert len(found) == 401 and any(r.held_out for r in found)
    assert all(r.predicted == int(r.doc_id % 4 == 0 and r.doc_id < 400) for r in found)


def test_toxic_texts_with_few_alike_are_found(spark):
    # Texts and labels are made up; words that begin with "grob" stand for abuse. No two
    # toxic texts are equal, and long clean texts have such a word once.
    random.seed(5)

    def text(i):
        abuse = [f"grob{random.choice('abcdefgh')}{w}" for w in words(i, 4)]
        return " ".join(words(i, 60) + abuse if i % 8 == 0 else words(i, 300) + abuse[:i % 8 == 1])

    rows = [(i, text(i)) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(800)], "doc_id bigint, toxic int")
    found = [r for r in toxicity.score_toxicity(frame(spark, rows), labels).collect() if r.held_out]
    assert {r.doc_id for r in found if r.predicted} == {r.doc_id for r in found if r.doc_id % 8 == 0}


def test_a_common_line_makes_no_near_copies(spark):
    # Made-up texts; "nastyword" stands for abuse.
    line = " ".join(words(999, 12))
    rows = [(i, int(i % 10 == 0), " ".join([*words(i, 25), line, *["nastyword"] * (i % 10 == 0)])) for i in range(120)]
    assert "nastyword" in toxicity._learn_terms(
        spark.createDataFrame(rows, "example bigint, toxic int, text string"))


def test_main_text():
    page = ("<title>T</title><nav>menu</nav><div class='has-sidebar'><article><header><h1>A &amp; B</h1></header>"
            "<p>one <b>two</b>three<br>four<p>five<div class='comments'>no</div></article></div><footer>f</footer>"
            "<script>var t='</p>'</script>")
    assert html_text.main_text(page, set()) == "A & B one twothree four five"
    assert html_text.main_text(None, set()) == ""


def test_repeated_branch_of_a_site_is_removed(spark):
    pages = [(i, "http://a.org/x", f"<div class=x>Same on all</div><div class=y>{' '.join(words(i, 9))}</div>")
             for i in range(8)] + [(9, None, None)]
    found = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found == {**{i: " ".join(words(i, 9)) for i in range(8)}, 9: ""}


def site_texts(spark, bodies):
    pages = [(i, "http://a.org/x", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return [r.text for r in html_text.extract_text(spark.createDataFrame(
        pages, "page_id int, url string, html string")).orderBy("page_id").collect()]


def test_copies_with_other_menus_keep_the_text_of_a_site(spark):
    texts = [" ".join(words(max(i, 20), 9)) for i in range(21)] + [" ".join(words(i, 9)) for i in range(30, 35)]
    assert site_texts(spark, [f"<nav>menu {i}</nav><div class=y>{t}</div>" for i, t in enumerate(texts)]) == texts


def test_varied_layout_saves_a_branch(spark):
    tags = "h1 h2 h3 h4 h5 h6 p section".split()
    assert site_texts(spark, [f"<div class=x><{t}>Same on all</{t}></div><p>{w}</p>" for t, w in zip(
        tags, words(1, 8))]) == [f"Same on all {w}" for w in words(1, 8)]


def test_repeated_letters_do_not_make_a_passage_likely():
    """A short run that both texts repeat is no reason to align them."""
    item = " ".join([*words(4, 12), "ab" * 10, *words(5, 12)])[:120]
    index = decontaminate.PassageIndex([(1, item)])
    data = decontaminate.normalized("before " + "ab" * 10 + " after")
    assert list(index._bands(data, *index._shared(data))) == []
    assert index.search(f"before {item} after") == {1: 0}
    assert index.search(f"before {item.replace('abab', 'abxb', 1)} after") == {1: 1}


def test_articles_are_never_removed_as_a_whole(spark):
    assert site_texts(spark, [f"<main>Same on all</main><p>{w}</p>" for w in words(1, 8)]) == [
        f"Same on all {w}" for w in words(1, 8)]


@pytest.mark.parametrize("run", [
    exact_dedup.group_copies, exact_dedup.drop_copies, near_dedup.group_near_copies,
    substring_dedup.remove_passages])
def test_empty_documents(spark, run):
    assert run(frame(spark, [])).count() == 0


def test_quotes_are_found_wherever_they_start():
    item = " ".join(words(21, 150))
    index = decontaminate.PassageIndex([(1, item), (2, "question"), (3, "is it so")])
    for start in range(0, len(item) - 150, 7):
        assert index.search("before " + item[start:start + 150] + " after") == {1: 0}
    assert index.search("many questions, is it sold") == {}
    assert index.search("a Question:  IS it\nso") == {3: 0}
    assert index.search(item[:100]) == {}


@pytest.mark.parametrize("page", [
    '<h2 id="comments-on-the-draft">kept</h2>', '<div id="social-history">kept</div>',
    '<a href="/the-hidden-valley">kept</a>', '<a href="/p?id=comments-5">kept</a>',
    '<p title="a hidden gem">kept</p>', '<p aria-hidden="false">kept</p>', '<h3 id=comments>kept</h3>'])
def test_words_in_links_and_titles_drop_no_text(page):
    assert html_text.main_text(page, set()) == "kept"


@pytest.mark.parametrize("page", [
    '<div class="ad">x</div>', '<div class="top cookie-bar">x</div>', '<div id=comments>x</div>',
    '<div class="comment_list2">x</div>', '<p class="advert">x</p>', '<div hidden>x</div>',
    "<div title='a>b' style='display: none'>x</div>"])
def test_named_noise_goes(page):
    assert html_text.main_text(page, set()) == ""


# Names that operators use on the way, with types of their own.
CLASHING = {"digest": "string", "winner": "int", "size": "string", "order": "int", "key": "string", "_place": "int",
            "toxic": "string", "example": "string", "terms": "string", "score": "string", "row": "int", "edits": "string",
            "passages": "int", "node": "string", "kept": "string", "group": "int", "host": "int"}


def test_stages_keep_columns_with_any_name(spark, tmp_path):
    import corpus_pipeline
    rows = ODD + [(100 + i, " ".join(words(i % 12, 40)) + (" vile" if i % 2 else "")) for i in range(24)]
    rows.append((500, "long " * 100_000))
    schema = "doc_id bigint, text string, " + ", ".join(f"{n} {t}" for n, t in CLASHING.items())
    docs = spark.createDataFrame(
        [(i, t, *["x" if kind == "string" else 1 for kind in CLASHING.values()]) for i, t in rows], schema)
    spark.createDataFrame([(100 + i, i % 2, 1) for i in range(24)], "doc_id bigint, toxic int, quality int"
                          ).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(words(3, 40)))], "item_id int, text string"
                          ).write.parquet(str(tmp_path / "benchmark.parquet"))
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, str(tmp_path))
            assert kept.schema == docs.schema, name
            assert kept.exceptAll(table).count() == 0 and (kept.count() > 0) == (table is docs), name
