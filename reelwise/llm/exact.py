"""Exact duplicates by composable polynomial fingerprints.

A fingerprint is the value of the text's bytes as a polynomial, modulo two
primes.  It composes: with |x| bytes in x, ``f(x + y) = f(x) + base**|x| * f(y)``,
so the chunks of a huge document are hashed side by side and added up after
shifting.  Equal fingerprints only nominate duplicates; their texts are then
compared chunk by chunk across the whole group, which needs no more memory
than a chunk and no pairs.  Texts that share a fingerprint without being equal
are told apart by their SHA-256.

Defined results: a null text equals the empty one; a null id is the smallest;
of repeated rows exactly one is kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import small_side, stored, text_or_empty

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 69069069)
CHUNK = 1024
#: Bytes hashed at a time, and bytes of a text compared at a time.
SLAB = CHUNK * 1024
COMPARED = 65_536


def powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.int64)
    for i in range(1, n):
        out[i] = out[i - 1] * base % prime
    return out


class Polynomial:
    """Composable fingerprint of byte strings modulo one prime below 2**31."""

    def __init__(self, base: int, prime: int):
        self.base, self.prime = base, prime
        self.within = powers(base, prime, CHUNK)
        self.shifts = powers(pow(base, CHUNK, prime), prime, SLAB // CHUNK)

    def slab(self, data: np.ndarray) -> int:
        """At most ``SLAB`` bytes: all chunks at once, then their shifted sum."""
        whole = np.zeros(-(-len(data) // CHUNK) * CHUNK, dtype=np.int64)
        whole[: len(data)] = data
        chunks = whole.reshape(-1, CHUNK) @ self.within % self.prime
        return int((chunks * self.shifts[: len(chunks)] % self.prime).sum() % self.prime)

    def join(self, left: int, left_bytes: int, right: int) -> int:
        """Fingerprint of two strings written one after the other."""
        return (left + pow(self.base, left_bytes, self.prime) * right) % self.prime

    def of(self, text: bytes) -> int:
        data, total = np.frombuffer(text, dtype=np.uint8), 0
        for start in range(0, len(data), SLAB):
            total = self.join(total, start, self.slab(data[start : start + SLAB]))
        return total


def fingerprint(text: Column, primes: tuple[int, int] = PRIMES) -> Column:
    """Struct of fingerprint, byte length and SHA-256 of a text with A-Z in lower case."""

    @F.pandas_udf("fingerprint long, n_bytes long, sha256 string")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        first, second = (Polynomial(b, p) for b, p in zip(BASES, primes))
        for texts in batches:
            rows = []
            for text in texts:
                data = text.encode("utf-8", "surrogatepass").lower()  # bytes.lower() touches A-Z only
                rows.append((first.of(data) << 31 | second.of(data), len(data), hashlib.sha256(data).hexdigest()))
            yield pd.DataFrame(rows, columns=["fingerprint", "n_bytes", "sha256"])

    return compute(text)


def _unequal(docs: DataFrame, groups: DataFrame, text: str, primes: tuple[int, int]) -> DataFrame:
    """Fingerprints that texts share without being equal, found chunk by chunk."""
    lower = F.translate(text_or_empty(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        """Consecutive chunks, cut in one pass; an empty text is one empty chunk."""
        return texts.map(lambda text: [text[i : i + COMPARED] for i in range(0, max(1, len(text)), COMPARED)])

    chunks = (
        docs.select(text_or_empty(text).alias("raw"), lower.alias("body"))
        .select("body", fingerprint(F.col("raw"), primes).alias("f"))
        .select("body", "f.fingerprint", "f.n_bytes")
        .join(small_side(groups), ["fingerprint", "n_bytes"], "left_semi")
        .select("fingerprint", "n_bytes", F.posexplode(cut("body")).alias("part", "body"))
    )
    return (
        chunks.groupBy("fingerprint", "n_bytes", "part")
        .agg(F.min("body").alias("low"), F.max("body").alias("high"))
        .filter("low != high").select("fingerprint", "n_bytes").distinct()
    )


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", primes: tuple[int, int] = PRIMES
) -> DataFrame:
    """One row per document: the document kept for its text, the number of equal texts, and a digest.

    Texts are equal when they are identical after lower-casing A-Z; the row
    with the largest id stays.
    """
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text_or_empty(text), primes).alias("f"))
        .select("doc_id", "f.*", F.monotonically_increasing_id().alias("row")),
        "exact-rows",
    )
    key = ["fingerprint", "n_bytes"]
    repeated = stored(rows.groupBy(*key).count().filter("count > 1").drop("count"), "exact-groups")
    unequal = stored(_unequal(docs, repeated, text, primes), "exact-unequal").withColumn("differ", F.lit(True))
    rows = rows.join(small_side(unequal), key, "left").withColumn(
        "variant", F.when(F.col("differ"), F.col("sha256")).otherwise("")
    )
    key.append("variant")
    groups = rows.groupBy(*key).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
        F.max_by("row", F.coalesce("doc_id", F.lit(-(2**63)))).alias("keep_row"),
    )
    return rows.join(groups, key).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
