"""Fingerprints: entropy and features against plain versions, neighbours across tasks, and
likeness of edited and of unrelated texts."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tributary.llm import fingerprints as fp
from tributary.llm.arrow_text import texts

PROSE = ("Rivers carry sand from the hills to the sea. Ships wait at the quay until the tide turns, "
         "and gulls follow the boats that bring in herring, cod & 1,250 crates of crab! ")


def test_levels_are_entropies():
    data = np.frombuffer(PROSE.encode(), np.uint8)
    for start, level in enumerate(fp.entropy_levels(data).tolist()):
        counts = Counter(data[start:start + fp.WINDOW].tolist()).values()
        entropy = -sum(n / fp.WINDOW * math.log2(n / fp.WINDOW) for n in counts)
        assert abs(level - entropy / math.log2(fp.WINDOW) * fp.LEVELS) <= 1


def test_features_are_the_rarest_windows(monkeypatch):
    column = texts(pa.array([PROSE * 3, "", "short", "a" * 50, PROSE[:40], "é" * 30]))
    rank = np.random.default_rng(3).permutation(fp.LEVELS + 1)
    want = []
    for i in range(len(column.offsets) - 1):
        data = column.data[column.offsets[i]:column.offsets[i + 1]]
        ranks = rank[fp.entropy_levels(data)].tolist()
        votes = Counter()
        for start in range(1 - fp.WINDOW, len(ranks)) if ranks else ():
            near = range(max(start, 0), min(start + fp.WINDOW, len(ranks)))
            votes[min(near, key=lambda j: (ranks[j], j))] += 1
        starts = sorted(j for j, n in votes.items() if n >= fp.VOTES)
        want += [i] * (len(starts) if ranks else int(len(data) > 0))
    found, owner = fp.features(column, rank)
    assert owner.tolist() == want
    # Texts read in parts have the same features.
    monkeypatch.setattr(fp, "PART_BYTES", 50)
    again, owner = fp.features(column, rank)
    assert owner.tolist() == want and sorted(again.tolist()) == sorted(found.tolist())


def test_each_document_meets_the_next(spark):
    rows = [(5, PROSE * 4), (1, PROSE), (9, ""), (7, None), (3, "one"), (2, PROSE), (None, "lost"), (12, "ünï" * 9), (12, "b" * 40)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, edge string")
    got = {r.doc_id: r for r in fp.compare_with_edits(docs.repartition(4)).where("doc_id IS NULL OR doc_id < 12").collect()}
    values = sorted((r for r in rows if r[0] != 12), key=lambda r: -1 if r[0] is None else r[0])
    assert len(got) == len(values)
    assert fp.compare_with_edits(docs).where("doc_id = 12").count() == 2
    for (i, text), (_, following) in zip(values, values[1:]):
        text, following = text or "", following or ""
        cut = math.floor(len(text) / 4)
        changed = text[:len(text) - cut] + following[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1.0
    assert got[7].fingerprint == "" and got[7].near_edited == 1.0 and got[7].near_next == 1.0


def test_edited_documents_stay_alike(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = [r for r in fp.compare_with_edits(docs).collect()]
    assert len(got) == docs.count()
    long = [r for r in got if r.n_chars >= 300]
    assert min(r.near_edited for r in long) > 0.4
    assert np.mean([r.near_edited for r in long]) > 0.65 and np.mean([r.near_next for r in long]) < 0.1


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, PROSE)], "doc_id long, text string")
    assert fp.compare_with_edits(docs).first().near_next == 1.0
    assert fp.compare_with_edits(docs.where("doc_id > 1")).collect() == []
