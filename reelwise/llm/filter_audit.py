"""How quality filters overlap, and what each one removes in every order.

Five filters can run in 120 orders of five steps.  Which step removes a
document depends only on the set of filters it fails, so that set (a mask) is
all a document contributes:

1. Spark finds the mask of every document and counts documents by part and mask.
2. Each mask stands for one wide integer with a field for every step of every
   order, 600 in all; a field is 1 where that step removes the document.
3. Adding these integers, times the number of documents with the mask, gives
   all 600 counts of a part in one sum.  A field has 64 bits, more than any
   count of rows needs, so no field runs over into the next.

Everything else follows from those counts: what a step keeps, what it would
have removed but an earlier step did, and what only one filter catches.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import stored, text_or_empty

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(FILTERS)
FIELD_BYTES = 8

RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: Column, repeated: Column) -> Column:
    """The filters that a text fails, as a number with bit 0 for A to bit 4 for E.

    A: under 200 words.  B: under half of the words distinct.  C: more than 3 %
    capital letters.  D: signs of markup or code.  E: ``repeated``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
        repeated,
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def packed_removals(mask: int) -> int:
    """The wide integer of a mask: field ``order * 5 + step`` is 1 where that step removes it."""
    packed = 0
    for number, order in enumerate(ORDERS):
        first = next((step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if first is not None:
            packed |= 1 << 8 * FIELD_BYTES * (number * STEPS + first)
    return packed


def unpack(packed: int) -> np.ndarray:
    """The counts in a wide integer, one row for each order and one column for each step."""
    fields = packed.to_bytes(FIELD_BYTES * STEPS * len(ORDERS), "little")
    return np.frombuffer(fields, "<i8").reshape(len(ORDERS), STEPS)


def audit_of_part(masks: pd.DataFrame) -> pd.DataFrame:
    """The 600 result rows of one part from its counts by mask (32 rows at most)."""
    packed = {mask: packed_removals(mask) for mask in masks["mask"]}
    removed, good, toxic = (
        unpack(sum(packed[mask] * int(n) for mask, n in zip(masks["mask"], masks[column])))
        for column in ("documents", "good", "toxic")
    )
    letters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    first, last = letters[:, 0], letters[:, -1]
    # A filter that runs first removes all that fail it, one that runs last only what no other catches.
    fails, alone, shapley = (np.zeros(STEPS, "int64") for _ in range(3))
    fails[first], alone[last] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, letters, removed)
    return pd.DataFrame({
        "part": masks["part"].iloc[0],
        "filter_order": np.repeat(ORDERS, STEPS),
        "step": np.tile(np.arange(1, STEPS + 1, dtype="int32"), len(ORDERS)),
        "kept": (masks["documents"].sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (fails[letters] - removed).ravel(),
        "unique_fails": alone[letters].ravel(),
        "good_lost": good.ravel(),
        "toxic_lost": toxic.ravel(),
        "shapley": shapley[letters].ravel(),
    })


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic) of every document.

    Whether an equal text with a smaller id exists is settled without bringing
    equal texts together: the smallest id of each text is an aggregate, and is
    joined back by id, so that thousands of copies spread like any other rows.
    """
    text = text_or_empty()
    seen = stored(
        docs.select(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            failed_filters(text, F.lit(False)).alias("mask"),
        ),
        "filter-masks",
    )
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    repeated = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return (
        seen.join(first, ["doc_id", "digest"], "left")
        .join(marks, "doc_id", "left")
        .select(
            "part",
            (F.col("mask") + F.when(repeated, 1 << FILTERS.index("E")).otherwise(0)).alias("mask"),
            F.coalesce("good", F.lit(0)).alias("good"),
            F.coalesce("toxic", F.lit(0)).alias("toxic"),
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, by language.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic;
    other columns are ignored.  Null texts count as empty, null languages as the
    part ''.  Every row of a repeated id counts; none of them repeats the other.
    A row without an id repeats no text.  A document with several labels is good
    or toxic if one of them says so.  An empty table gives no rows.
    """
    masks = document_masks(docs, labels).groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    return masks.groupBy("part").applyInPandas(audit_of_part, RESULT)
