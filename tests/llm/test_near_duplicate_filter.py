"""The filter on set sizes and bits before texts are compared."""

import random

from pyspark.sql import functions as F

from tributary.llm.near_duplicates import SIGNATURES, _folded, _new_hubs, _possible, _signatures


def test_filter_keeps_every_link_and_drops_most_others(spark):
    """Copies of one text with more and more words replaced, against exact overlaps."""
    rng = random.Random(5)
    texts = []
    for base in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 40, 400, 3000]))]
        for changed in range(8):
            copy = list(words)
            for _ in range(len(words) * changed // 60):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))})
    n = len(texts)
    overlap = {(i, j): 100 * len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i in range(n) for j in range(i + 1, n)}
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").mapInArrow(_signatures(3, 20, 5), SIGNATURES)
    pairs = spark.createDataFrame(list(overlap), "src long, dst long")
    left = {tuple(r) for r in _possible(table.select("id", "size", "parity"), pairs, 85).collect()}
    links = {p for p, percent in overlap.items() if percent >= 85}
    assert links and links <= left
    assert len(left - links) < 0.05 * len(overlap)


def test_large_bucket_of_unlike_texts_makes_few_pairs(spark):
    """Made-up texts that share half of their words, all in one bucket, and a copy of each
    of the first ten with one word more. Every hub meets its copy, and hardly any other text."""
    rng = random.Random(8)
    common = " ".join(f"c{i}" for i in range(40))
    texts = [f"{common} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(400)]
    texts += [f"{text} more" for text in texts[:10]]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").mapInArrow(_signatures(3, 20, 5), SIGNATURES)
    members = table.select(F.lit(1).cast("long").alias("key"), "id", F.when(F.col("id") < 10, 2).otherwise(1).alias("crowd"),
                           F.col("id").alias("component"), F.lit(True).alias("apart"))
    made = [tuple(r) for r in _new_hubs(members, _folded(table), 1, 85).collect()]
    hubs = {hub for _, hub in made}
    assert len(hubs & set(range(10))) > 2
    assert {(hub + 400, hub) for hub in hubs if hub < 10} <= set(made)
    assert len(made) < len(texts) / 10
