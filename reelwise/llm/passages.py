"""Removing passages that occur more than once, by bucket-pointer refinement.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else, in the same document or another.  A suffix array of the whole corpus would
answer that, but only for suffixes that begin alike is any sorting needed:

* Every ``length``-byte string picks the ``GRAM``-byte string in it with the
  lowest hash.  Equal strings pick alike, so the picked grams are the initial
  buckets, and neighbouring strings mostly share one.
* A gram picked once can't belong to a repeated string.  One that always has the
  same surroundings is repeated with all of them.  Only of the others, which a
  bit filter of bounded size notes, the surrounding bytes are sent on.
* Within a bucket, suffixes are refined: first by their leading bytes, then
  again and again by the pair of bucket numbers at their start and at a later
  offset, which doubles the compared length each time, up to ``length`` bytes.
  Buckets that still hold two suffixes are repeats, to the byte.
* A gram picked very often, as in a licence line, may have more surroundings than
  one task can refine.  These are spread over all tasks, and their strings are
  counted by a hash of 128 bits, so that only equal strings meet.

Defined results: a null text counts as empty; texts shorter than ``length``
stay whole; repeated rows repeat their whole text; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.common import small_side, stored, text_or_empty

LENGTH, GRAM = 200, 64
#: Positions handled at a time; their numbers fit the low bits of a packed hash.
SLAB, LOW = 1 << 18, 20
#: The filter has about this many bits for each repeated gram, and never more than 2**30.
BITS_PER_GRAM, MOST_BITS = 16, 30
#: Bytes of surroundings refined together.
TOGETHER = 1 << 23
#: The surroundings of a gram picked more often than this may have more bytes.
MOST = TOGETHER // (2 * LENGTH)
BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and powers of the base and of its inverse modulo 2**64."""
    values = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64)
    up, down = (np.full(SLAB + 2 * LENGTH, b, dtype=np.uint64) for b in (BASE, pow(BASE, -1, 2**64)))
    up[0] = down[0] = 1
    up, down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return values, up, down


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def picks(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of string starts that pick the same gram: gram hash, first and last start, hash of the surroundings."""
    values, up, down = _tables()
    for begin in range(0, len(data) - LENGTH + 1, SLAB):
        part = data[begin : begin + SLAB + LENGTH - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values[part] * up[: len(part)], dtype=np.uint64)])
        grams = _mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(sums) - GRAM])
        # Hash and place in one number: the lowest one is the leftmost lowest hash.
        low = grams >> np.uint64(LOW) << np.uint64(LOW) | np.arange(len(grams), dtype=np.uint64)
        width, step = LENGTH - GRAM + 1, 1
        while step * 2 <= width:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if step < width:
            low = np.minimum(low[: len(low) - width + step], low[width - step :])
        place = (low & np.uint64((1 << LOW) - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        last = np.append(first[1:], len(place)) - 1
        around = _mix((sums[last + LENGTH] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        yield grams[place[first]], first + begin, last + begin, around


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _repeated_grams(texts: DataFrame) -> DataFrame:
    """Grams that are picked more than once, with the lowest and highest hash of their surroundings, and whether they are common."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(g, a) for text in batch.column("text") for g, _, _, a in picks(_bytes(text.as_py()))]
            if found:
                grams, around = (np.concatenate(x).view(np.int64) for x in zip(*found))
                order = np.lexsort((around, grams))
                grams, around = grams[order], around[order]
                first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
                last = np.append(first[1:], len(grams)) - 1
                columns = [grams[first], last - first + 1, around[first], around[last]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "n", "low", "high"])

    counts = texts.select("text").mapInArrow(count, "gram long, n long, low long, high long")
    return (
        counts.groupBy("gram").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        .filter("n > 1").select("gram", "low", "high", (F.col("n") > MOST).alias("common"))
    )


def _bit_filter(grams: DataFrame) -> tuple[np.ndarray, int]:
    """A bit set for the last bits of every hash; its size is bounded whatever the corpus.

    The leading bits won't do: they are nearly all zero, as only the lowest hashes are picked.
    """
    bits = min(MOST_BITS, max(10, (grams.count() * BITS_PER_GRAM).bit_length()))
    words = grams.select(F.col("gram").bitwiseAND((1 << bits) - 1).alias("at")).selectExpr(
        "shiftright(at, 6) as word", "shiftleft(1L, cast(at & 63 as int)) as bit"
    )
    out = np.zeros(1 << bits - 6, dtype=np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bit")).toLocalIterator():
        out[row["word"]] = row["bit"]
    return out.view(np.uint64), bits


def _held(grams: np.ndarray, filter_: tuple[np.ndarray, int]) -> np.ndarray:
    """Which grams the filter holds."""
    words, bits = filter_
    bit = grams & np.uint64((1 << bits) - 1)
    return (words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _hits(data: np.ndarray, filter_: tuple[np.ndarray, int]) -> Iterator[tuple[tuple[int, int], int, int]]:
    """Gram and surroundings, first and last start, of the runs whose gram the filter holds."""
    for grams, first, last, around in picks(data):
        hit = np.flatnonzero(_held(grams, filter_))
        names = zip(grams[hit].view(np.int64).tolist(), around[hit].view(np.int64).tolist())
        yield from zip(names, first[hit].tolist(), last[hit].tolist())


def _places(texts: DataFrame, filter_: tuple[np.ndarray, int]) -> DataFrame:
    """Per document and distinct surrounding of a gram in the filter: its width, and where it starts."""
    shared = texts.sparkSession.sparkContext.broadcast(filter_)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple, list[int]] = {}
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                for name, a, b in _hits(_bytes(text.as_py()), shared.value):
                    rows.setdefault((key, *name, b - a + 1), []).append(a)
            keys, grams, around, widths = zip(*rows) if rows else ((), (), (), ())
            columns = [pa.array(c, pa.int64()) for c in (keys, grams, around)]
            columns += [pa.array(widths, pa.int32()), pa.array(list(rows.values()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "gram", "around", "width", "starts"])

    return texts.mapInArrow(find, "key long, gram long, around long, width int, starts array<int>")


def _surroundings(texts: DataFrame, filter_: tuple[np.ndarray, int], common: tuple[np.ndarray, int]) -> DataFrame:
    """Bytes and number of every distinct surrounding of a gram in the filter, summed up within each task.

    ``part`` is 0, or differs between the surroundings of a gram in ``common``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filter_)

    def send(rows: dict[tuple[int, int], list]) -> pa.RecordBatch:
        grams, around = zip(*rows) if rows else ((), ())
        n, bodies = zip(*rows.values()) if rows else ((), ())
        part = np.where(_held(np.array(grams, dtype=np.int64).view(np.uint64), common), np.array(around, dtype=np.int64) | 1, 0)
        columns = [pa.array(c, pa.int64()) for c in (grams, part, around, n)] + [pa.array(bodies, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["gram", "part", "around", "n", "body"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[tuple[int, int], list] = {}
        for batch in batches:
            for text in batch.column("text"):
                data = _bytes(text.as_py())
                for name, a, b in _hits(data, shared.value):
                    if name in rows:
                        rows[name][0] += 1
                    else:
                        rows[name] = [1, data[a : b + LENGTH].tobytes()]
                if len(rows) > 200_000:
                    yield send(rows)
                    rows = {}
        yield send(rows)

    return texts.select("text").mapInArrow(find, "gram long, part long, around long, n long, body binary")


def _bodies(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """The distinct surroundings of grams that have several, those of a gram together unless it is common."""
    mixed = repeated.filter("low != high")
    # One shuffle brings a bucket together; summing up its surroundings also sorts it.
    return (
        _surroundings(texts, _bit_filter(mixed), _bit_filter(mixed.filter("common"))).repartition("gram", "part")
        .groupBy("gram", "part", "around").agg(F.sum("n").alias("n"), F.max("body").alias("body"))
        .sortWithinPartitions("gram", "part", "around")
    )


def refine(bodies: list[bytes], buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every string of ``LENGTH`` bytes in the bodies, and which body it starts in.

    Strings are in the same final bucket if they are equal and their bodies
    were in the same bucket before.
    """
    text = np.frombuffer(b"".join(bodies) + bytes(8), dtype=np.uint8)
    sizes = np.array([len(b) for b in bodies])
    ends = np.cumsum(sizes)
    leading = np.zeros(len(text) - 8, dtype=np.uint64)
    for i in range(8):
        leading = leading << np.uint64(8) | text[i : len(text) - 8 + i]
    bucket = np.unique(leading, return_inverse=True)[1]
    depth = 8
    while depth < LENGTH:
        later = min(depth, LENGTH - depth)
        pair = bucket[:-later] * (int(bucket.max()) + 1) + bucket[later:]
        bucket = np.unique(pair, return_inverse=True)[1]
        depth += later
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(bodies)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(ends - sizes, counts)
    pair = bucket[start] * (int(buckets.max()) + 1) + buckets[owner]
    return np.unique(pair, return_inverse=True)[1], owner


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated string starts within each surrounding: ``low`` and ``high``, end exclusive."""
    gram = rows["gram"].to_numpy()
    n = rows["n"].to_numpy()
    buckets, per_bucket = np.unique(gram, return_inverse=True, return_counts=True)[1:]
    alone = per_bucket[buckets] == 1
    found = []
    whole = np.flatnonzero(alone & (n > 1))
    sizes = rows["body"].map(len).to_numpy()
    found.append((whole, np.zeros(len(whole), dtype=np.int64), sizes[whole] - LENGTH + 1))
    mixed = np.flatnonzero(~alone)
    if len(mixed):
        bucket, owner = refine([rows["body"].iat[i] for i in mixed], buckets[mixed])
        again = np.bincount(bucket, n[mixed][owner])[bucket] > 1
        edge = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (again[1:] != again[:-1])]))
        stop = np.append(edge[1:], len(owner))
        base = np.searchsorted(owner, owner[edge])
        keep = again[edge]
        found.append((mixed[owner[edge]][keep], (edge - base)[keep], (stop - base)[keep]))
    at, low, high = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"gram": gram[at], "around": rows["around"].to_numpy()[at], "low": low, "high": high})


def _by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Refine sorted rows in bounded lots that end between buckets; surroundings of common grams pass with their bodies."""
    waiting: list[pd.DataFrame] = []
    held = 0
    for batch in batches:
        common = batch["part"] != 0
        if common.any():
            yield batch[common].drop(columns="part").assign(low=0, high=0)
            batch = batch[~common]
        waiting.append(batch)
        held += int(batch["body"].map(len).sum())
        if held >= TOGETHER:
            rows = pd.concat(waiting, ignore_index=True)
            last = rows["gram"] == rows["gram"].iat[-1]
            if not last.all():
                yield _repeats(rows[~last]).assign(n=0, body=None)
            waiting = [rows[last]]
            held = int(rows[last]["body"].map(len).sum())
    rows = pd.concat(waiting, ignore_index=True) if waiting else pd.DataFrame()
    if len(rows):
        yield _repeats(rows).assign(n=0, body=None)


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of ``LENGTH`` bytes in the bodies: where it starts, and two hashes of it."""
    values, up, down = _tables()
    lot = SLAB // (2 * LENGTH)
    for batch in batches:
        for rows in (batch[i : i + lot] for i in range(0, len(batch), lot)):
            data = np.frombuffer(b"".join(rows["body"]), dtype=np.uint8)
            sizes = rows["body"].map(len).to_numpy()
            counts = sizes - LENGTH + 1
            low = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            start = low + np.repeat(np.cumsum(sizes) - sizes, counts)
            found = {c: np.repeat(rows[c].to_numpy(), counts) for c in ("gram", "around", "n")} | {"low": low}
            for name, table in (("one", values), ("two", _mix(values))):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(table[data] * up[: len(data)], dtype=np.uint64)])
                found[name] = _mix((sums[start + LENGTH] - sums[start]) * down[start]).view(np.int64)
            yield pd.DataFrame(found)


def _common_repeats(bodies: DataFrame) -> DataFrame:
    """Like ``_repeats``, for surroundings that are too many for one task."""
    strings = bodies.mapInPandas(_strings, "gram long, around long, n long, low long, one long, two long")
    again = stored(strings.groupBy("one", "two").agg(F.sum("n").alias("n")).filter("n > 1").select("one", "two"), "passage-strings")
    place = F.row_number().over(Window.partitionBy("gram", "around").orderBy("low"))
    return (
        strings.join(small_side(again), ["one", "two"]).select("gram", "around", "low", (F.col("low") - place).alias("run"))
        .groupBy("gram", "around", "run").agg(F.min("low").alias("low"), (F.max("low") + 1).alias("high")).drop("run")
    )


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Texts without their spans, with the figures of what was cut."""
    rows = []
    for text, cuts in zip(texts, spans):
        data = text.encode("utf-8", "surrogatepass")
        kept, at, removed, count = [], 0, 0, 0
        for low, high in sorted((c["low"], c["high"]) for c in cuts) if cuts is not None else ():
            if low > at or not count:
                kept.append(data[at:low])
                count += 1
                at = low
            removed += max(0, high - at)
            at = max(at, high)
        kept.append(data[at:])
        left = b"".join(kept)
        rows.append((len(data), removed, count, hashlib.sha256(left).hexdigest(), left))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the bytes that repeated strings cover.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``; ``kept``
    are the remaining bytes, ``n_spans`` the removed runs.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("key"), text_or_empty(text).alias("text"))
    texts_by_key = texts.select("key", "text")
    repeated = stored(_repeated_grams(texts), "passage-grams")
    found = stored(
        _bodies(texts, repeated).mapInPandas(_by_bucket, "gram long, around long, low long, high long, n long, body binary"), "passage-runs"
    )
    refined = found.filter("body is null").select("gram", "around", "low", "high").unionByName(_common_repeats(found.filter("body is not null")))
    alike = repeated.filter("low = high").selectExpr("gram", "low as around", "0L as low", "null as high")
    cuts = (
        _places(texts_by_key, _bit_filter(repeated)).join(refined.unionByName(alike), ["gram", "around"])
        .select("key", "low", F.coalesce("high", "width").alias("high"), F.explode("starts").alias("at"))
        .select("key", F.struct((F.col("at") + F.col("low")).cast("int").alias("low"), (F.col("at") + F.col("high") + LENGTH - 1).cast("int").alias("high")).alias("cut"))
        .groupBy("key").agg(F.collect_set("cut").alias("cuts"))
    )
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return texts.join(cuts, "key", "left").select("doc_id", cut("text", "cuts").alias("c")).select("doc_id", "c.*")
