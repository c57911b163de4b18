"""Near duplicates: a Jaccard join on word n-grams by MinHash banding.

Texts with the same set of n-grams are one item, however many copies there
are.  Each item's MinHash signature is cut into bands, sized for a target
recall; items that share a band hash are nominated.  Nominated items gather in
blocks of bounded size around low items that they share bands with, and two
blocks meet only if some band has items in both, so the work follows the
nominations however long a chain of them grows.  Only then do n-gram sets
travel, and every meeting is verified exactly.  What comes out per item is a
number of links and a tree of verified links, never all pairs.

Defined results: letter case and punctuation don't count; a text with fewer
than ``n`` words is one n-gram; a null text or one without a word has no
partner and is a class of its own; repeated rows are copies of each other; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import small_side, stored, text_or_empty

WORD = re.compile(r"\w+")
HASHES = 160
#: Items compared with each other at a time, and about how many n-grams they may hold.
BLOCK = 512
BLOCK_GRAMS = 1 << 22


def choose_bands(threshold: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective that still find ``recall`` of pairs at the threshold."""
    for rows in range(hashes, 0, -1):
        if 1 - (1 - threshold**rows) ** (hashes // rows) >= recall:
            return hashes // rows, rows
    return hashes, 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    data = " ".join(WORD.findall(text.lower())).encode("utf-8", "surrogatepass")
    if not data:
        return np.empty(0, dtype=np.uint64)
    code = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
    first = np.concatenate([[0], np.flatnonzero(code == 32) + 1])
    lengths = np.diff(np.append(first, len(code) + 1))
    place = np.arange(len(code)) - np.repeat(first, lengths)[: len(code)]
    return _mix(np.add.reduceat(_mix(code + np.uint64(256) * place.astype(np.uint64) + np.uint64(1)), first))


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i]
    return np.unique(_mix(total))


def signature(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash of a set: the lowest value under each of many hash functions."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(grams), 4096):
        part = grams[start : start + 4096]
        np.minimum(low, (part[None, :] * factors[:, None]).min(axis=1), out=low)
    return low


def _sign(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Id and key, and for texts with words the hash and size of their n-gram set and the hash of each band."""
    factors = np.random.default_rng(11).integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lift = _mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    salt = np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(48)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            known: dict[int, list[int]] = {}
            for text in batch["text"]:
                grams = ngram_set(text, n)
                if not len(grams):
                    found.append((None, None, None))
                    continue
                item = int(_mix(_mix(grams + np.uint64(len(grams))).sum(keepdims=True))[0].view(np.int64))
                if item not in known:
                    bucket = (signature(grams, factors).reshape(bands, rows) * lift).sum(axis=1)
                    known[item] = _mix(bucket ^ salt).view(np.int64).tolist()
                found.append((item, len(grams), known[item]))
            item, size = (pd.array([f[i] for f in found], "Int64") for i in (0, 1))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "item": item, "size": size, "bands": [f[2] for f in found]})

    return docs.mapInPandas(sign, "doc_id long, key long, item long, size long, bands array<long>")


def connected(edges: DataFrame, name: str) -> DataFrame:
    """The smallest member, ``root``, of each ``node``'s connected part, from edges ``(a, b)``.

    Each round hangs all larger neighbours of a node, and then all smaller
    ones, on the smallest, until only stars are left.  Every round is stored,
    so a lost executor repeats one round at most.
    """
    links = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, name)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").filter("a != b").distinct(),
            name,
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each left set shares with each right set."""
    both = np.concatenate([*left, *right])
    slots, place, counts = np.unique(both, return_inverse=True, return_counts=True)
    often = counts > 1
    column = np.where(often, np.cumsum(often) - 1, -1)[place]
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    width = int(often.sum())
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, width, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        held = np.zeros((len(left) + len(right), min(8192, width - start)), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total


def meetings(items: DataFrame) -> DataFrame:
    """Which items are compared where: rows ``(low, high, side, item)``.

    ``items`` holds ``item, size, bands``.  ``low`` and ``high`` name two
    blocks that share a band, or one block twice; ``side`` tells whose member
    the item is.  Any two items with a common band meet exactly once.  As items
    are hashes, nearly all members of a large band find the same lowest item,
    so a band of m items spreads over little more than m / ``BLOCK`` blocks.
    """
    banded = items.select("item", F.explode("bands").alias("band"))
    common = banded.groupBy("band").agg(F.min("item").alias("first"), F.max("item").alias("last")).filter("first < last")
    shared = stored(banded.join(common, "band").select("item", "band", "first"), "near-candidates")
    heads = stored(shared.groupBy("item").agg(F.min("first").alias("head")).join(items.select("item", "size"), "item"), "near-heads")
    # The lowest item's own lowest item brings most of a group of copies together; a chain stays cut in short parts.
    further = heads.select(F.col("item").alias("head"), F.col("head").alias("next"))
    heads = stored(heads.join(further, "head").select("item", "size", F.col("next").alias("head")), "near-heads")
    room = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_GRAMS)).alias("blocks")
    placed = stored(
        heads.join(heads.groupBy("head").agg(room), "head")
        .select("item", F.xxhash64("head", F.pmod(F.xxhash64("item"), "blocks")).alias("block")), "near-placed"
    )
    present = stored(shared.join(placed, "item").select("band", "block").distinct(), "near-present")
    wide = present.groupBy("band").agg(F.min("block").alias("first"), F.max("block").alias("last")).filter("first < last").select("band")
    across = present.join(wide, "band")
    pairs = across.withColumnRenamed("block", "low").join(across.withColumnRenamed("block", "high"), "band").filter("low < high")
    pairs = stored(pairs.select("low", "high").distinct(), "near-pairs")
    alone = placed.groupBy("block").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    visits = (
        pairs.select(F.col("low").alias("block"), "low", "high", F.lit(0).alias("side"))
        .unionByName(pairs.select(F.col("high").alias("block"), "low", "high", F.lit(1).alias("side")))
        .unionByName(alone.select("block", F.col("block").alias("low"), F.col("block").alias("high"), F.lit(0).alias("side")))
    )
    return stored(placed.join(visits, "block").select("low", "high", "side", "item"), "near-meetings")


def _verify(items: DataFrame, threshold: float) -> DataFrame:
    """Exact links within a block, or between two.

    Rows ``(a, b, links)``: a number of copies linked to item ``a``, or with
    ``b`` an edge of a spanning tree of the verified links.
    """

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        within = not group["side"].any()
        sides = [group if within else group[group["side"] == s] for s in (0, 1)]
        left, right = ([np.frombuffer(g, dtype=np.uint64) for g in s["grams"]] for s in sides)
        names, copies = [s["item"].to_numpy() for s in sides], [s["copies"].to_numpy() for s in sides]
        shared = _shared(left, right)
        union = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :] - shared
        linked = shared >= threshold * union - 1e-6
        if within:
            np.fill_diagonal(linked, False)
        rows = [(int(a), None, int(n)) for a, n in zip(names[0], linked @ copies[1]) if n]
        if not within:
            rows += [(int(b), None, int(n)) for b, n in zip(names[1], linked.T @ copies[0]) if n]
        root = {}

        def find(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for i, j in zip(*np.nonzero(linked)):
            a, b = find(int(names[0][i])), find(int(names[1][j]))
            if a != b:
                root[max(a, b)] = min(a, b)
                rows.append((a, b, 0))
        a, b, links = zip(*rows) if rows else ((), (), ())
        return pd.DataFrame({"a": pd.array(a, "int64"), "b": pd.array(b, "Int64"), "links": pd.array(links, "int64")})

    return items.groupBy("low", "high").applyInPandas(verify, "a long, b long, links long")


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.99, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, class_id, links, copies, kept, key``.

    ``class_id`` is the smallest id of the documents that a chain of links of
    at least ``threshold`` connects; ``links`` counts the other documents that
    a document itself is that similar to; exactly one row of each class is
    ``kept``.  ``key`` is a hash of id and text that finds the row again.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("key"), text_or_empty(text).alias("text")
    )
    signed = stored(_sign(texts, n, bands, rows).withColumn("row", F.monotonically_increasing_id()), "near-signed")
    items = stored(
        signed.filter("item is not null").groupBy("item").agg(
            F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands"),
            F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("at"), "row", "doc_id", "key")).alias("first"),
        ), "near-items",
    )
    met = meetings(items)

    @F.pandas_udf("binary")
    def grams(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: ngram_set(body, n).tobytes())

    one_text = items.join(met.select("item").distinct(), "item").select("item", "copies", F.col("first.key").alias("key"))
    sets = texts.join(one_text, "key").dropDuplicates(["item"]).select("item", "copies", grams("text").alias("grams"))
    verified = stored(_verify(sets.join(met, "item"), threshold), "near-links")
    links = verified.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    classes = connected(verified.filter("b is not null").select("a", "b"), "near-classes").withColumnRenamed("node", "item")
    # Rows of items without a copy or a link are classes of their own and need no more data.
    about = stored(
        items.select("item", "copies", "first").join(links, "item", "left").join(classes, "item", "left")
        .filter("copies > 1 or links is not null")
        .select("item", "copies", "first", F.coalesce("root", "item").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "near-about",
    )
    chosen = about.groupBy("root").agg(F.min("first").alias("chosen"))
    about = stored(
        about.join(chosen, "root").select("item", "copies", "links", F.col("chosen.doc_id").alias("class_id"), F.col("chosen.row").alias("first")),
        "near-classed",
    )
    known = signed.filter("item is not null").join(small_side(about), "item", "left")
    alone = F.col("first").isNull()
    return known.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies"),
        (alone | (F.col("row") == F.col("first"))).alias("kept"), "key",
    ).unionByName(
        signed.filter("item is null").select(
            "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"), F.lit(1).cast("long").alias("copies"), F.lit(True).alias("kept"), "key"
        )
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **how: float) -> DataFrame:
    """The documents with one row left of every class of near duplicates; columns as in ``docs``.

    Rows that differ in neither id nor text share a key, and one of them stays.
    """
    marks = near_duplicates(docs, doc_id=doc_id, text=text, **how).groupBy("key").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")
    )
    marks = stored(marks.filter("not kept or rows > 1").drop("rows"), "near-marks")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(F.col(doc_id), F.col(text)).alias("key"))
    left = rows.join(small_side(marks), "key", "left_anti").select("row")
    repeated = marks.filter("kept")
    if not repeated.isEmpty():
        once = rows.join(small_side(repeated), "key").groupBy("key").agg(F.first("row").alias("row"))
        left = left.unionByName(once.select("row"))
    return left.select("row.*")
