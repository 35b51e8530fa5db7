"""Stages of the corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import re
import time

import corpus_pipeline
from tributary.llm.arrow_text import saved
from tributary.llm.repeated_passages import without_repeated_passages

PLAIN = " ".join(f"word{i} and" for i in range(60))
QUOTE = "Which of the seven lakes in the northern valley freezes first when winter comes early and the wind turns east"
COLUMNS = "doc_id long, text string, place_ string, place int"


def kept(stage, spark, rows, root=""):
    docs = spark.createDataFrame([(i, t, f"p{i}", 1) for i, t in rows], COLUMNS)
    out = stage(spark, docs, root)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


def test_near_copies_go_and_other_texts_stay(spark):
    other = PLAIN.replace("and", "or")
    rows = [(5, PLAIN), (3, PLAIN + " end"), (8, other), (8, other), (8, QUOTE), (9, None), (None, "no id"), (None, "no id")]
    assert kept(corpus_pipeline.drop_near_duplicates, spark, rows) == sorted(
        [(3, PLAIN + " end"), (8, other), (8, QUOTE), (9, None), (None, "no id"), (None, "no id")], key=repr)


def test_passages_of_earlier_documents_go(spark):
    rows = [(1, PLAIN), (2, "start " + PLAIN + " stop"), (3, PLAIN), (4, ""), (5, None)]
    assert kept(corpus_pipeline.cut_repeated_passages, spark, rows) == [(1, PLAIN), (2, "start stop"), (4, ""), (5, None)]


def test_quotes_of_the_benchmark_go(spark, scratch):
    spark.createDataFrame([(1, QUOTE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, "So " + QUOTE.replace("winter", "autumn") + "?"), (2, PLAIN), (3, None)]
    assert kept(corpus_pipeline.drop_benchmark_passages, spark, rows, scratch) == [(2, PLAIN), (3, None)]


def test_toxic_documents_go(spark, scratch):
    train = [(i, f"the garden {i} was green" + (" you vile scum" if i % 2 else "")) for i in range(200)]
    spark.createDataFrame([(i, i % 2) for i, _ in train], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = kept(corpus_pipeline.drop_toxic, spark, [*train, (500, "you vile scum"), (501, None)], scratch)
    assert got == sorted([*(r for r in train if r[0] % 2 == 0), (501, None)], key=repr)


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f}

    before = shuffled()
    rows = saved(spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert rows.count() == 1000


def test_passages_move_each_text_once(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    plan = without_repeated_passages(docs, with_row=True)._jdf.queryExecution().optimizedPlan().toString()
    assert "struct(doc_id" in plan and not re.search(r"text#\d+, struct\(doc_id", plan)
