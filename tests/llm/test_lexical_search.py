"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tributary.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    bags = [(doc, bag) for doc, bag in bags if bag]
    n, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 100 - 90 + (90 * sum(bag.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * bag[t]) // (1000 * bag[t] + 8 * m))
                        for t in set(terms(text)) if t in bag)
            scores.append((-score, doc is None, doc))
        for i, (score, _, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k]):
            out.append((item, i + 1, doc, -score))
    return sorted(out)


#: Texts made up for this test.
DOCS = [(i, t) for i, t in enumerate(
    ["the cat sat", "The CAT, the dog", "dog dog dog-house", "", None, "?!", "é É straße 42", "the cat sat", "rare_word under_score",
     "the " * 500 + "cat", "ÀB àb", "sat 42 the"])] + [(None, "the cat sat"), (3, "dog house")]
ITEMS = [(1, "the cat"), (2, "DOG house 42"), (3, "nothing shared"), (4, ""), (5, None), (6, "É straße"), (7, "àb the the sat")]


@pytest.mark.parametrize("shard,block", [(4096, 500), (3, 2), (5, 2)])
def test_ranking_equals_plain_version(spark, monkeypatch, shard, block):
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", block)
    docs = spark.createDataFrame([(*d, 1) for d in DOCS], "doc_id long, text string, score int").repartition(2)
    items = spark.createDataFrame([*ITEMS, (None, "the cat")], "item_id long, text string")
    got = lexical_search.rank_documents(docs, items, k=4).collect()
    assert sorted(map(tuple, got)) == expected(DOCS, ITEMS, 4)


def test_ranking_of_stored_documents(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    got = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 10)


def test_ranking_without_documents_or_items(spark):
    docs, none = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.rank_documents(none, items).collect() == []
    assert lexical_search.rank_documents(docs, items.where("item_id > 100")).collect() == []
