"""Documents that hold passages of a benchmark, also with some words replaced.

Spaced seeds find them: a mask selects some of the next few words and ignores the others,
so a replaced word in an ignored place does no harm. The selected words of every place in
the benchmark and in the documents are hashed and joined. The words on both sides of each
hit are then compared one by one, in every stretch that holds the hit.

All of it is DataFrame expressions. The benchmark goes to the documents, in blocks of a
bounded number of seeds, so the documents' words are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tributary.llm.arrow_text import saved
from tributary.operators.once import compute_once
from tributary.session import prepare

#: Places of the words that each mask selects. Whichever two words of 13 are replaced, one
#: of the masks fits somewhere between them.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 5, 6))
#: Shorter items leave less room: these find what the others miss in 8 to 12 words.
SHORT_MASKS = ((0, 3, 4, 5, 6), (0, 1, 3, 5, 7))
LEAST_WORDS = 8
#: Seeds of one block: about 100 MB when broadcast.
BLOCK_SEEDS = 250_000


def words(text: str) -> Column:
    return F.split(F.trim(F.translate(F.lower(text), "\t\n\x0b\x0c\r", "     ")), " +")


def _seeds(rows: DataFrame, mask: tuple[int, ...]) -> DataFrame:
    """A row for each place where the mask fits into ``words``: its number and seed."""
    span = mask[-1] + 1
    places = F.when(F.size("words") >= span, F.sequence(F.lit(0), F.size("words") - span))
    return (rows.withColumn("place", F.explode_outer(places)).where("place IS NOT NULL")
            .withColumn("seed", F.xxhash64(*[F.get("words", F.col("place") + i) for i in mask])))


def _overlaps(width: Column, percent: int) -> Column:
    """Whether ``width`` consecutive words of ``passage`` agree with those of ``found``, but
    for the share that may be replaced."""
    same = F.zip_with("passage", "found", lambda a, b: a.eqNullSafe(b))
    last = F.least(F.size("passage"), F.size("found")) - width
    return (last >= 0) & F.exists(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda at: 100 * F.size(
        F.filter(F.slice(same, at + 1, width), lambda x: x)) >= percent * width)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, stretch: int = 13, percent: int = 80) -> DataFrame:
    """For each document, the benchmark items that it overlaps with.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. A document overlaps with an item if ``stretch`` consecutive words
    of the item (all, if it has fewer) stand in the document in the same order and at most
    ``100 - percent`` per cent of them are replaced. Case doesn't count.

    Returns a row for each input document: doc_id, item_ids (ascending, empty if none) and
    contaminated. Null and blank texts overlap with nothing, nor do items of fewer than
    eight words. Rows that share a doc_id get the items of all of them; a null doc_id is
    judged on its own.
    """
    spark = prepare(docs.sparkSession)
    items = saved(benchmark.select(F.col("item_id").cast("long"), words("text").alias("words"))
                  .where(F.size("words") >= LEAST_WORDS), "benchmark")
    source = docs.select(F.col("doc_id").cast("long"), words("text").alias("words"))
    width = F.least(F.size("words"), F.lit(stretch))
    n, shortest = items.agg(F.coalesce(F.sum(F.size("words")), F.lit(0)), F.min(F.size("words"))).first()
    masks = [(mask, items) for mask in MASKS]
    if n and shortest < stretch:
        masks += [(mask, items.where(F.size("words") < stretch)) for mask in SHORT_MASKS]
    blocks = 1 + n // BLOCK_SEEDS
    hits = []
    for block in range(blocks):
        for mask, asked in masks:
            own = asked.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block)
            # The item's words around the seed travel with it, as far as a stretch with the seed can reach.
            at = F.greatest(F.lit(0), F.col("place") + mask[-1] + 1 - width)
            seeds = _seeds(own, mask).select("item_id", "seed", width.alias("width"), (F.col("place") - at).alias("lead"),
                                             F.slice("words", at + 1, F.col("place") + width - at).alias("passage"))
            near = _seeds(source, mask).join(F.broadcast(seeds), "seed")
            # Cut out of the document first: comparing within the join would copy whole texts.
            missing = F.greatest(F.lit(0), F.col("lead") - F.col("place"))
            near = compute_once(near, [
                "doc_id", "item_id", "width", F.slice("passage", missing + 1, F.size("passage")).alias("passage"),
                F.slice("words", F.col("place") - F.col("lead") + missing + 1, F.size("passage") - missing).alias("found")])
            hits.append(near.where(_overlaps(F.col("width"), percent)).select("doc_id", "item_id"))
    found = (reduce(DataFrame.unionByName, hits).distinct().groupBy("doc_id")
             .agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
             .withColumnRenamed("doc_id", "found_id"))
    return (docs.select(F.col("doc_id").cast("long")).join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
                    F.col("item_ids").isNotNull().alias("contaminated")))
