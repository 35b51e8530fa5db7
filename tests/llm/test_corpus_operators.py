"""The corpus operators against brute force on small rows, odd ones included: null, empty
and blank texts, repeated rows and ids, null ids, and columns whose names the operators use
themselves. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import languages, quality, toxicity
from tributary.llm.benchmark_overlap import benchmark_overlap
from tributary.llm.code_search import nearest_codes
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.packing import fullest, pack
from tributary.llm.page_text import main_texts
from tributary.llm.repeated_passages import without_repeated_passages
from tributary.llm.token_files import read_token_files, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, hub int, bucket string"


def words(text):
    return WORD.findall(text or "")


def frame(spark, rows):
    """Documents with extra columns that clash with the operators' own names."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(["the", "river", "of", "Stone", "a", "window", "green,", "runs"]) + str(rng.randrange(60))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = [prose(rng, rng.choice([2, 9, 40, 200])) for _ in range(40)]
    near = []
    for text in base[:15]:
        own = text.split(" ")
        own[rng.randrange(len(own))] = "changed"
        near.append(" ".join(own))
    shared = prose(rng, 20)
    quoted = [f"{prose(rng, 15)}\n{shared}\t{prose(rng, 10)}" for _ in range(12)]
    texts = [*base, *near, *quoted, base[3], base[3], "", None, "  \n ", "word", "Word"]
    rng.shuffle(texts)
    return [*enumerate(texts), (5, "another text under a known id"), (None, shared), (None, None)]


def test_near_duplicates_match_all_pairs(spark, rows):
    unique = [(i, t) for i, t in rows if i is not None and i != 5]
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := words((t or "").lower())) else set()
            for i, t in unique}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = near_duplicates(frame(spark, unique), shingle=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_of_a_drifting_text(spark):
    """Each text is a near copy of an earlier one, but far from most others."""
    rng = random.Random(12)
    texts = [[f"w{k}" for k in range(60)]]
    for i in range(1, 600):
        own = list(rng.choice(texts))
        own[rng.randrange(60)] = f"new{i}"
        texts.append(own)
    got = near_duplicates(frame(spark, [(i, " ".join(t)) for i, t in enumerate(texts)]), shingle=3, percent=85)
    assert {r.component_id for r in got.collect()} == {0}


def test_near_duplicates_of_odd_tables(spark, rows):
    assert near_duplicates(frame(spark, rows)).count() == len(rows)
    assert near_duplicates(frame(spark, [])).count() == 0


def test_repeated_passages_match_all_windows(spark, rows):
    first = {}
    order = lambda i: (i is None, i or 0)
    for i, t in rows:
        w = words(t)
        for k in range(len(w) - 12):
            first[tuple(w[k:k + 13])] = min(first.get(tuple(w[k:k + 13]), order(i)), order(i))
    want = []
    for i, t in rows:
        w = words(t)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < order(i) for j in range(k, k + 13)}
        want.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = without_repeated_passages(frame(spark, rows))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert without_repeated_passages(frame(spark, [])).count() == 0


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(9)
    item = [f"q{k}" for k in range(30)]
    changed = [w if k not in (4, 12, 21) else "other" for k, w in enumerate(item)]
    docs = [(1, f"{prose(rng, 30)} {' '.join(item)} {prose(rng, 5)}"), (2, " ".join(changed).upper()), (3, " ".join(item[:7])),
            (4, prose(rng, 100)), (5, None), (6, ""), (None, " ".join(item)), (4, prose(rng, 9))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, tuple(r.item_ids), r.contaminated) for r in benchmark_overlap(frame(spark, docs), benchmark).collect()}
    assert got == {(1, (7,), True), (2, (7,), True), (None, (7,), True), *((i, (), False) for i in (3, 4, 5, 6))}
    assert benchmark_overlap(frame(spark, docs), benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_passages_with_any_words_replaced(spark):
    items = {k: [f"i{k}w{j}" for j in range(k)] for k in (8, 9, 10, 11, 12, 13, 40)}
    docs = []
    for k, item in items.items():
        quote = item[14:27] if k == 40 else item
        for gone in combinations(range(len(quote)), len(quote) // 5):
            docs.append((k, " ".join("other" if j in gone else w for j, w in enumerate(quote))))
            docs.append((k, f"some words before {docs[-1][1]} and after"))
        # One more word replaced, or not all of the words there.
        docs.append((0, " ".join(w if j % 4 else "other" for j, w in enumerate(quote))))
        docs.append((0, " ".join(quote[:-1])))
        docs.append((0, " ".join(quote[1:])))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    got = benchmark_overlap(frame(spark, [(i, t) for i, (_, t) in enumerate(docs)]), benchmark).collect()
    assert {r.doc_id: r.item_ids for r in got} == {i: [k] if k else [] for i, (k, _) in enumerate(docs)}


def test_token_files_round_trip(spark, rows, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [*rows, (900, " two  spaces  and　 wide ones .5 a,b <|endoftext|>")]
    write_token_files(frame(spark, odd), f"{scratch}/tokens", path, end_id=0)
    got = read_token_files(spark, f"{scratch}/tokens").collect()
    tokenizer = Tokenizer.from_file(path)
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in odd]
    assert sorted(((r.doc_id, list(r.ids)) for r in got), key=str) == sorted(want, key=str)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids)
    ids = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids)


def test_packing_keeps_every_id_once(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    unique = [(i, t) for i, t in rows if i is not None and i != 5]
    got = pack(frame(spark, unique).coalesce(1), path, end_id=2, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t in unique:
        ids = b"".join(r.ids for r in sorted(pieces[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64 and at & (at - 1) == 0


def test_fullest_is_the_best_subset_sum():
    rng = random.Random(1)
    for _ in range(200):
        stock = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(5)}
        room = rng.randrange(1, 90)
        sums = {0}
        for length, n in stock.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = fullest(room, stock)
        assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= stock[x] for x, n in taken.items())


def test_nearest_codes_match_all_distances(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 62, 6)
    codes = [(i, int(centres[i % 6]) ^ sum(1 << int(b) for b in rng.integers(0, 62, i % 9))) for i in range(300)]
    codes += [(1000 + i, int(centres[0])) for i in range(40)]
    index = spark.createDataFrame(codes + codes[:5], "id long, code long")
    got = nearest_codes(index, index.where("id % 20 = 0"), k=7).collect()
    want = set()
    for i, c in codes:
        if i % 20 == 0:
            best = sorted(((c ^ d).bit_count(), j) for j, d in codes if j != i)[:7]
            want |= {(i, rank + 1, j, n) for rank, (n, j) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert nearest_codes(index.limit(0), index, k=3).count() == 0


def test_page_text(spark):
    menu = '<div class="x"><a href="/">Home</a> <a href="/b">All&nbsp;posts</a></div>'
    article = "<article><h1>A &amp; B</h1><p>One <b>bold</b>er\n word<p>Two<br>three<div class='comments'>me too</div></article>"
    pages = [(i, "http://a.example/p", f"<html><head><title>t</title></head><body>{menu}<p>Text {i} of &lt;page&gt;</p></body>")
             for i in range(5)]
    pages += [(10, "http://b.example/", f"<body><nav>n</nav><script>var a = '<p>';</script>{article}<footer>f</footer>"),
              (11, None, None), (12, "no url", ""), (13, "http://c.example", "<p>cut o"), (13, "http://c.example", "<p>cut o")]
    table = spark.createDataFrame([(*p, "x", 3) for p in pages], "page_id long, url string, html string, host string, salt int")
    got = sorted((r.page_id, r.text) for r in main_texts(table).collect())
    assert got == [*((i, f"Text {i} of <page>") for i in range(5)), (10, "A & B One bolder word Two three"), (11, ""), (12, ""),
                   (13, "cut o"), (13, "cut o")]


def test_page_text_of_copied_pages(spark):
    page = "<body><div><p>The only text.</p></div></body>"
    table = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i in range(4)], "page_id long, url string, html string")
    assert [r.text for r in main_texts(table).collect()] == ["The only text."] * 4


def test_page_text_keeps_main_text_that_looks_like_something_else(spark):
    kept = """<article><p title="the hidden door">One</p><section id="search-algorithms">two</section><div class="social-science">three</div>
              <p title=it's>four</p><p>it's</p><p data-x="a > b">five</p></article>"""
    gone = """<article>Text<div class="site-footer">a</div><p hidden>b</p><div style="display: none">c</div><ul class="x share-buttons"><li>d</ul>
              <div id=comments>e</div></article>"""
    table = spark.createDataFrame([(1, "http://a.example/1", kept), (2, "http://a.example/2", gone)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_texts(table).collect()} == {1: "One two three four it's five", 2: "Text"}


def test_page_text_without_templates_of_the_host(spark):
    """A block that recurs goes inside an article too, even if most pages of the host lack
    it. A lone paragraph that a few pages share stays."""
    menu = "<div><a href='/'>Home</a><a href='/b'>Posts</a></div>"
    pages = [(i, f"http://a.example/{i}", f"<article>{menu if i < 6 else ''}<p>Text {i}.</p><p>Yes.</p></article>") for i in range(80)]
    pages += [(100 + i, f"http://b.example/{i}", f"<body>{menu if i < 6 else ''}<p>Text {i}.</p>{'<p>Yes.</p>' if i < 9 else ''}<p>All rights</p>")
              for i in range(80)]
    pages += [(200, "http://c.example/", f"<article>{menu}Only here</article>")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Text {i}. Yes." for i in range(80)}, **{100 + i: f"Text {i}." + " Yes." * (i < 9) for i in range(80)},
                   200: "HomePosts Only here"}


def test_models_on_held_out_documents(spark, data_dir):
    from tributary.llm import queries

    root = f"{data_dir}/sf0.01"
    docs, labels = (queries.read(spark, root, t) for t in ("documents", "labels"))
    told = queries.document_languages(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert told.where("lang = lang_pred").count() >= 0.97 * told.count()
    scored = queries.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.where("quality = predicted").count() >= 0.9 * scored.count()


def test_toxic_documents_are_found(spark, data_dir):
    from tributary.llm import queries

    # The smaller tables hold out too few toxic documents to tell a share.
    root = f"{data_dir}/sf0.1"
    judged = queries.document_toxicity(spark, root).withColumnRenamed("toxic", "found").where("held_out").join(
        queries.read(spark, root, "labels"), "doc_id")
    assert judged.where("found AND toxic = 0").count() <= 0.01 * judged.where("toxic = 0").count()
    assert judged.where("found AND toxic = 1").count() >= 0.8 * judged.where("toxic = 1").count() > 80


def test_models_take_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "12 ;; 34"), (None, "some words"), (5, "word " * 30_000)]
    train = frame(spark, [(i, "ein haus und der hund" if i % 2 else "the house and the dog") for i in range(40)])
    language = languages.train(train.withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "de").otherwise("en")))
    got = {r.doc_id: r for r in languages.identify(frame(spark, rows), language).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[None].lang_pred in ("de", "en")
    assert all(0 <= r.score <= 1 for r in got.values())
    weights = quality.train(train, train.withColumn("quality", (F.col("doc_id") % 2).cast("int")))
    assert all(0 <= r.score <= 1 for r in quality.score(frame(spark, rows), weights).collect())
    # Without toxic texts, and with toxic texts whose words are those of the others.
    for toxic in (F.lit(0), (F.col("doc_id") % 4 < 2).cast("int")):
        model = toxicity.train(train, train.withColumn("toxic", toxic))
        assert not any(r.toxic for r in toxicity.severity(frame(spark, rows), model).collect())
        assert toxicity.without_toxic(frame(spark, rows), model).count() == len(rows)


def test_digest_of_left_words(spark):
    kept = without_repeated_passages(frame(spark, [(1, " b  ä\tc ")])).select(F.sha2("kept_text", 256)).first()[0]
    assert kept == hashlib.sha256("b ä c".encode()).hexdigest()
