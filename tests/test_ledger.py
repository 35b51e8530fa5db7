"""Refund matching agrees with a plain queue walk on small ledgers."""

from __future__ import annotations

import random
from collections import deque

from tributary.plans.ledger import refund_pairs


def queue_walk(rows):
    """A plain model: walk each key newest first with a FIFO queue of refunds."""
    out = []
    by_key = {}
    for r in set(rows):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], r[1]), reverse=True)
        q, n = deque(), 0
        for _, oid, _, amount in rs:
            if amount < 0:
                q.append(oid)
            elif q:
                n += 1
                out.append((key, n, oid, q.popleft()))
    return sorted(out)


def test_matches_queue_model(spark):
    # Ledger rows made up for the test: random keys, dates, signs and repeats.
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        key = rnd.choice(["k1", "k1", "k1", "k2", "k3"])
        date = f"202603{rnd.randint(1, 9):02d}"
        rows.append((key, f"o{i:04d}", date, rnd.choice([-5, -1, 0, 3, 7])))
    rows += rows[:20]  # exact repeats count once
    df = spark.createDataFrame(rows, "key string, order_id string, date string, amount int")
    got = sorted(tuple(r) for r in refund_pairs(df).collect())
    assert got == queue_walk(rows)


def test_example_pair(spark):
    rows = [("k", "order1", "20210909", -10), ("k", "order4", "20210903", 10)]
    df = spark.createDataFrame(rows, "key string, order_id string, date string, amount int")
    assert [tuple(r) for r in refund_pairs(df).collect()] == [("k", 1, "order4", "order1")]
