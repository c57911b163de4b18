"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Where the target exceeds the
source's own size, whole copies of all its documents are certain; the rest of
the target is filled by an order sample: each document draws a fixed random
number, and documents are taken in the order of their random odds divided by
their inclusion odds until the words are used up.  The last document taken is
cut to the words that are left.

The order is never sorted as a whole.  A histogram of the ranking values per
source finds the one bin where the words run out, and only that bin's
documents are put in order, so a source that holds a third of all rows stays
spread over all tasks.

Defined results: a null or blank text has size 0 and takes nothing; null is a
source of its own, after all others; equal rows share what their position in
the order is given; an empty table gives an empty result.  Only the columns
named in the arguments are read, and other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.common import small_side, stored, text_or_empty

#: A word is a run of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
EARLIER = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words of each source, from one row ``(source, source_size)`` each.

    Sources in code point order, null last, take the ``weights`` in turn.  A
    target stops at ``most`` times its source; the excess goes to the others
    by weight.  That is a water level: sources are capped in the order of
    (cap / weight) until the level of the remaining ones fits below their caps.
    """
    whole = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(
        F.array(*[F.lit(float(x)) for x in weights]),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
    )
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(*EARLIER)
    level = (
        F.lit(share) * F.sum("source_size").over(whole)
        - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    ) / (F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
    return (
        sizes.withColumn("_w", w)
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_room", F.col("_cap") / F.col("_w"))
        .withColumn("_level", level)
        .withColumn("_fits", F.when(F.col("_room") >= F.col("_level"), F.struct("_room", "_level")))
        .withColumn("_level", F.min("_fits").over(whole)["_level"])
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap"))))
        .select("source", "source_size", "target")
    )


def _draws(docs: DataFrame, seed: int, doc_id: str, text: str, source: str) -> DataFrame:
    """One narrow row per document: source, size, and the fixed random number of its content."""
    draw = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(text_or_empty(text)).alias("size"),
        draw.alias("draw"),
    )


def _position(size: Column, draw: Column, rest: Column, weighted: Column) -> Column:
    """Place of a document in its source's order, in 0 to 1.

    The inclusion probability is proportional to 1 / sqrt(size), so that the
    sample keeps many documents for its words.  Random odds over inclusion
    odds, q, are mapped to q / (1 + q), which keeps their order.
    """
    u = (F.shiftrightunsigned(draw, 12) + F.lit(0.5)) / F.lit(float(2**52))
    p = F.least(F.greatest(rest / F.greatest(weighted, F.lit(1.0)) / F.sqrt(F.greatest(size, F.lit(1))), F.lit(1e-9)), F.lit(1 - 1e-9))
    q = (u / (1 - u)) / (p / (1 - p))
    return q / (1 + q)


def _cuts(draws: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: target, whole copies, and where in the order the words run out."""
    per_source = stored(
        draws.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.sum(F.sqrt("size")).alias("weighted")
        ),
        "mix-sources",
    )
    targets = (
        source_targets(per_source.select("source", "source_size"), weights, share, most)
        .withColumnRenamed("source", "_s")
        .join(per_source.select("source", "weighted"), F.col("_s").eqNullSafe(F.col("source")))
        .withColumn(
            "copies", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + 1e-9), F.lit(0))
        )
        .withColumn("rest", F.round("target").cast("long") - F.col("copies") * F.col("source_size"))
        .withColumn("rest", F.greatest("rest", F.lit(0)))
        .select("source", "source_size", "target", "weighted", "copies", "rest")
    )
    targets = stored(targets, "mix-targets")
    placed = _with_source(draws.filter("size > 0"), targets).withColumn("bin", F.floor(F.col("at") * BINS))
    bins = placed.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    last_bin = stored(
        bins.withColumn("upto", so_far).alias("b")
        .join(small_side(targets.select(F.col("source").alias("_s"), "rest")), F.col("source").eqNullSafe(F.col("_s")))
        .filter("upto >= rest and upto - words < rest")
        .select(F.col("source").alias("_s"), F.col("bin").alias("_bin"), (F.col("rest") - F.col("upto") + F.col("words")).alias("left")),
        "mix-bins",
    )
    equal = (
        placed.join(small_side(last_bin), F.col("source").eqNullSafe(F.col("_s")) & (F.col("bin") == F.col("_bin")))
        .groupBy("source", "at", "draw", "left")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    )
    order = Window.partitionBy("source").orderBy("at", "draw")
    cut = (
        equal.withColumn("upto", F.sum("words").over(order))
        .filter("upto >= left and upto - words < left")
        .select(
            F.col("source").alias("_s"), F.col("at").alias("cut_at"), F.col("draw").alias("cut_draw"),
            F.expr("cast((left - upto + words) div rows as long)").alias("cut_words"),
        )
    )
    return stored(
        targets.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s"), "mix-cuts"
    )


def _with_source(draws: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join the per-source figures and place each document in its source's order."""
    side = small_side(per_source.withColumnRenamed("source", "_s"))
    return draws.join(side, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").withColumn(
        "at", _position(F.col("size"), F.col("draw"), F.col("rest"), F.col("weighted"))
    )


def _taken(df: DataFrame) -> DataFrame:
    sampled = (
        F.when(F.col("rest") <= 0, 0)
        .when(F.col("cut_at").isNull(), F.col("size"))
        .when((F.col("at") == F.col("cut_at")) & (F.col("draw") == F.col("cut_draw")), F.col("cut_words"))
        .when(F.struct("at", "draw") < F.struct("cut_at", "cut_draw"), F.col("size"))
        .otherwise(0)
    )
    return df.withColumn(
        "taken", F.when(F.col("size") == 0, 0).otherwise(F.col("copies") * F.col("size") + sampled).cast("long")
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    seed: int = 7, doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per document: ``doc_id, size, source_size, target, taken``
    and ``source``.
    """
    draws = stored(_draws(docs, seed, doc_id, text, source), "mix-draws")
    cuts = _cuts(draws, weights, share, most)
    return _taken(_with_source(draws, cuts)).select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    seed: int = 7, doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The mixed corpus itself: documents repeated, left out or cut as planned.

    Returns the columns of ``docs``.  The document where a source's words run
    out appears once more with only its first words.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    named = {"doc_id": f"row.`{doc_id}`", "text": f"row.`{text}`", "source": f"row.`{source}`"}
    cuts = _cuts(stored(_draws(docs, seed, doc_id, text, source), "mix-draws"), weights, share, most)
    drawn = row.select(
        "row",
        F.col(named["source"]).alias("source"),
        word_count(F.coalesce(F.col(named["text"]), F.lit(""))).alias("size"),
        F.xxhash64(F.lit(seed), F.col(named["doc_id"]), F.col(named["text"])).alias("draw"),
    )
    pieces = F.expr(
        "transform(sequence(1L, cast(ceil(taken / greatest(size, 1L)) as bigint)), i -> least(size, taken - (i - 1) * size))"
    )
    # A word with the white space before it: joined again, a prefix of these is a prefix of the text.
    first_words = F.array_join(
        F.slice(F.regexp_extract_all(F.col(named["text"]), F.lit(rf"([\x20\x09-\x0D]*{WORD})"), 1), F.lit(1), F.col("words").cast("int")), ""
    )
    cut = F.when(F.col("words") == F.col("size"), F.col(named["text"])).otherwise(first_words)
    return (
        _taken(_with_source(drawn, cuts))
        .filter("taken > 0")
        .select("row", "size", F.explode(pieces).alias("words"))
        .select(*[(cut if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
    )
