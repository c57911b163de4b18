"""Finding benchmark passages in documents.

A document is contaminated if a window of an item's length is at least
``threshold`` similar to the item.  Similarity is the weighted Jaccard measure
of word n-grams, each weighted by how often it occurs.

Windows of an item's length are fingerprinted with SimHash, 64 bits in which
similar texts differ little.  A window that holds too few n-grams at the places
where items of its length have them can't reach the threshold, and needs no
fingerprint.

The bits fall into four blocks.  Fingerprints within ``RADIUS`` bits of each
other agree in some block up to ``RADIUS // 4`` bits, so looking up every block
with a few bits flipped on either side finds all pairs within the radius.  These
candidates are verified exactly.  At a similarity of 0.8 fingerprints differ in
10 bits on average, with a standard deviation of 3; the radius lies over four
deviations above that, so that about one such pair in 100,000 is lost, and fewer
of the closer ones.

Everything runs in built-in functions.  The documents are read once and never
shuffled; only windows that can matter are.

Defined results: letter case and punctuation don't count; null texts and texts
or items with fewer than ``n`` words match nothing; repeated rows are reported
once; empty tables give an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import BROADCAST_ROWS, small_side, stored, text_or_empty

RADIUS = 23
BLOCKS, BITS = 4, 16


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _gram(words: str, at: str, n: int) -> Column:
    """Hash of the ``n`` words from position ``at``, counted from 0."""
    return F.expr("xxhash64(" + ", ".join(f"get({words}, {at} + {i})" for i in range(n)) + ")")


def _positions(size: str, n: int) -> Column:
    return F.expr(f"if({size} >= {n}, sequence(0, {size} - {n}), cast(array() as array<int>))")


def _grams(words: str, n: int) -> Column:
    """Hashes of all runs of ``n`` words."""
    return F.transform(_positions(f"size({words})", n), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))


def _with_simhash(texts: DataFrame, n: int) -> DataFrame:
    """(id, length, grams, simhash): the n-gram hashes and the fingerprint of each row's ``words``.

    Each bit is the majority of that bit over all n-grams, repeats included.
    """
    texts = texts.select("id", "length", _grams("words", n).alias("grams"))
    votes = texts.select("id", F.explode("grams").alias("g")).groupBy("id").agg(
        *[F.sum(F.shiftright("g", b).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"b{b}") for b in range(64)]
    )
    bits = F.lit(0).cast("long")
    for b in range(64):
        bits = bits.bitwiseOR(F.when(F.col(f"b{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(0))
    return texts.join(votes.select("id", bits.alias("simhash")), "id")


def _blocks(prints: DataFrame, flips: int) -> DataFrame:
    """Every block value of a fingerprint with up to ``flips`` bits flipped."""
    masks = F.expr(f"filter(sequence(0, {2**BITS - 1}), m -> bit_count(m) <= {flips})")
    parts = F.array(*[
        F.struct(F.lit(b).alias("block"), F.shiftrightunsigned("simhash", b * BITS).bitwiseAND(F.lit(2**BITS - 1)).cast("int").alias("value"))
        for b in range(BLOCKS)
    ])
    return (
        prints.select("id", "length", "simhash", F.inline(parts))
        .select("id", "length", "simhash", "block", "value", F.explode(masks).alias("mask"))
        .select("id", "length", "simhash", "block", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    )


def _windows(docs: DataFrame, items: DataFrame, threshold: float, n: int, doc_id: str, text: str) -> DataFrame:
    """Windows of an item's length that hold enough n-grams where items have them to reach the threshold.

    Texts never leave their task: the n-grams of the items come to them, in
    several lots if they are too many to broadcast at once.
    """
    known = stored(
        items.select("words", "length", F.explode(_positions("size(words)", n)).alias("place"))
        .select("length", "place", _gram("words", "place", n).alias("gram")).distinct(), "leak-grams"
    )
    grams = (
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), words_of(text_or_empty(text)).alias("words"))
        .select("doc_id", "text_hash", "words", F.explode(_positions("size(words)", n)).alias("at"))
        .withColumn("gram", _gram("words", "at", n))
    )
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.size("words") - F.col("length")))
    lots = known.count() // BROADCAST_ROWS + 1
    lot = F.pmod(F.xxhash64("gram", "length", "place"), F.lit(lots))
    hits = reduce(DataFrame.unionByName, [
        grams.join(F.broadcast(known.filter(lot == number)), "gram").withColumn("start", start)
        .select("doc_id", "text_hash", "length", "start", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
        for number in range(lots)
    ])
    # With m n-grams on either side, at most u may be missing from each; u gaps leave u + 1 aligned runs.
    m = F.col("length") - n + 1
    missing = m - F.ceil(m * (2 * threshold / (1 + threshold)))
    return (
        hits.groupBy("doc_id", "text_hash", "length", "start").agg(F.count(F.lit(1)).alias("n"), F.first("words").alias("words"))
        .filter(F.col("n") >= F.floor((m - missing) / (missing + 1)))
        .select("doc_id", "text_hash", "length", "start", "words")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, n: int = 5,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, similarity, start_word, text_hash``.

    One row per document and item, with the best window.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), words_of(text_or_empty(item_text)).alias("words")).distinct()
    items = items.filter(F.size("words") >= n).withColumns({"id": F.xxhash64("item_id", "words"), "length": F.size("words")})
    items = stored(items, "leak-items")
    windows = stored(_windows(docs, items, threshold, n, doc_id, text).withColumn("id", F.xxhash64("words", "length")), "leak-windows")
    # Equal windows of different documents are fingerprinted and verified once.
    texts = stored(_with_simhash(windows.select("id", "length", "words").dropDuplicates(["id"]), n), "leak-prints")
    prints = stored(_with_simhash(items, n), "leak-item-prints")
    reach = RADIUS // BLOCKS
    # Without the hint Spark would broadcast the flipped blocks, judging them by the size of the unflipped ones.
    near = (
        _blocks(texts, reach // 2).hint("merge").alias("w").join(_blocks(prints, reach - reach // 2).alias("i"), ["length", "block", "value"])
        .filter(F.bit_count(F.col("w.simhash").bitwiseXOR(F.col("i.simhash"))) <= RADIUS)
        .select(F.col("w.id").alias("id"), F.col("i.id").alias("item")).distinct()
    )
    times = lambda grams, g: F.size(F.filter(grams, lambda x: x == g))
    shared = F.aggregate(
        F.array_distinct("grams"), F.lit(0), lambda total, g: total + F.least(times(F.col("grams"), g), times(F.col("item_grams"), g))
    )
    verified = (
        near.join(texts.select("id", "grams"), "id")
        .join(prints.select(F.col("id").alias("item"), F.col("grams").alias("item_grams")), "item")
        .select("id", "item", shared.alias("shared"), (F.size("grams") + F.size("item_grams")).alias("total"))
        .withColumn("similarity", F.col("shared") / (F.col("total") - F.col("shared")))
        .filter(F.col("similarity") >= threshold)
    )
    found = windows.select("doc_id", "text_hash", "start", "id").join(verified, "id").join(
        items.select(F.col("id").alias("item"), "item_id"), "item"
    )
    return found.groupBy("doc_id", "text_hash", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max_by("start", "similarity").alias("start_word")
    ).select("doc_id", "item_id", "similarity", "start_word", "text_hash")


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **how: float) -> DataFrame:
    """The documents that hold no benchmark item; columns as in ``docs``."""
    leaks = find_leaks(docs, benchmark, doc_id=doc_id, text=text, **how)
    leaks = stored(leaks.select(F.col("doc_id").alias("_leak_id"), F.col("text_hash").alias("_leak_hash")).distinct(), "leak-found")
    same = F.col(doc_id).eqNullSafe(F.col("_leak_id")) & (F.xxhash64(text) == F.col("_leak_hash"))
    return docs.join(small_side(leaks), same, "left_anti")
