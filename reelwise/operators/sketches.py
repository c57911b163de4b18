"""One-pass approximate aggregates with bounded error.

These use Spark's mergeable sketches, which aggregate partially inside each
task and merge after the shuffle, so a hot key never needs its raw rows in
one place:

* distinct counts - HyperLogLog (``hll_sketch_agg`` with 2^lg_k registers);
* quantiles - ``percentile_approx`` (a Greenwald-Khanna summary; rank error
  at most 1/accuracy);
* heavy hitters - ``approx_top_k`` (a Misra-Gries style summary);
* similar movies - MinHash signatures with banding (locality-sensitive
  hashing), then exact verification of the candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.timeparts import utc_date

# HyperLogLog with 2^14 registers: relative standard error about 1.04/sqrt(2^14) = 0.8%.
HLL_LG_K = 14

# Rank error of the quantile summaries: 1/QUANTILE_ACCURACY of the group's count.
QUANTILE_ACCURACY = 10_000


def approx_daily_active(good: DataFrame) -> DataFrame:
    """Per UTC day of rated_at: exact rows and estimated distinct users and movies."""
    return good.groupBy(utc_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("users_estimate"),
        F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", HLL_LG_K)).cast("double").alias("movies_estimate"),
    )


def approx_rating_quantiles(ratings: DataFrame, min_count: int = 10) -> DataFrame:
    """Approximate median and 90th percentile rating of movies with enough ratings."""
    return (
        ratings.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .filter(F.col("ratings") >= min_count)
        .select("movie_id", "ratings", F.col("q")[0].alias("median_rating"), F.col("q")[1].alias("p90_rating"))
    )


def heavy_hitter_movies(good: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Movies holding at least ``min_share`` of the rows, with their estimated share.

    ``approx_top_k`` keeps a frequent-items sketch of ``tracked`` counters; an
    item's count is off by about 3.5 / tracked of N at most, i.e. 0.00035 of N
    with 10,000 counters, inside the 0.001 allowed.  At most 1/min_share
    movies can reach the share, so asking for twice that many items loses
    none.  The cut sits halfway between the reporting and the rejection
    thresholds (0.01 and 0.009).
    """
    k = int(round(2 / min_share))
    cut = min_share - 0.0005
    summary = good.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(movie_id, {k}, {int(tracked)})").alias("top"),
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .select(
            F.col("t.item").cast("bigint").alias("movie_id"),
            (F.col("t.count") / F.col("n")).alias("share_estimate"),
        )
        .filter(F.col("share_estimate") >= F.lit(cut))
    )


def approx_similar_movies(
    ratings: DataFrame,
    min_raters: int = 5,
    bands: int = 20,
    rows_per_band: int = 3,
    report_at: float = 0.35,
) -> DataFrame:
    """Movie pairs with high Jaccard overlap of their rater sets, found by MinHash LSH.

    Each movie gets ``bands x rows_per_band`` MinHash values (minimum of a
    seeded 64-bit hash over its raters).  Two movies become candidates when
    all values of some band agree; with 20 bands of 3, a pair of true Jaccard
    0.5 is found with probability 1 - (1 - 0.5^3)^20 = 0.93.  Candidates are
    then verified exactly, so every reported value is the true Jaccard, and
    only pairs at or above ``report_at`` are reported.
    """
    n_hash = bands * rows_per_band
    raters = ratings.select("movie_id", "user_id").distinct()
    sizes = raters.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = raters.join(sizes.filter(F.col("n") >= min_raters), "movie_id")
    # One aggregate for each hash: a task sends a movie's minima so far, not every rating's hashes.
    signature = eligible.groupBy("movie_id").agg(*[F.min(F.xxhash64("user_id", F.lit(h))).alias(f"h{h}") for h in range(n_hash)])
    buckets = [
        F.struct(F.lit(band).alias("band"), F.xxhash64(*[f"h{h}" for h in range(band * rows_per_band, (band + 1) * rows_per_band)]).alias("bucket"))
        for band in range(bands)
    ]
    band_keys = signature.select("movie_id", F.inline(F.array(*buckets)))
    candidates = (
        band_keys.alias("x")
        .join(band_keys.alias("y"), ["band", "bucket"])
        .filter(F.col("x.movie_id") < F.col("y.movie_id"))
        .select(F.col("x.movie_id").alias("a"), F.col("y.movie_id").alias("b"))
        .distinct()
    )
    # Exact |U(a) ∩ U(b)| for the candidate pairs only.  Each pair is walked
    # from its smaller audience, so a blockbuster in a pair costs the size of
    # the other movie's audience, not its own.
    n_of = sizes.select(F.col("movie_id").alias("m"), F.col("n"))
    oriented = (
        candidates.join(n_of.withColumnRenamed("m", "a").withColumnRenamed("n", "n_a"), "a")
        .join(n_of.withColumnRenamed("m", "b").withColumnRenamed("n", "n_b"), "b")
        .select(
            F.when(F.col("n_a") <= F.col("n_b"), F.col("a")).otherwise(F.col("b")).alias("small"),
            F.when(F.col("n_a") <= F.col("n_b"), F.col("b")).otherwise(F.col("a")).alias("large"),
        )
    )
    shared = (
        oriented.select(F.col("small").alias("a"), F.col("large").alias("b"))
        .join(eligible.select(F.col("movie_id").alias("a"), "user_id"), "a")
        .join(eligible.select(F.col("movie_id").alias("b"), "user_id"), ["b", "user_id"])
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    scored = (
        shared.join(sizes.select(F.col("movie_id").alias("a"), F.col("n").alias("na")), "a")
        .join(sizes.select(F.col("movie_id").alias("b"), F.col("n").alias("nb")), "b")
        .withColumn("jaccard_estimate", F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
        .filter(F.col("jaccard_estimate") >= report_at)
    )
    there = scored.select(F.col("a").alias("movie_id"), F.col("b").alias("neighbour_id"), "jaccard_estimate")
    back = scored.select(F.col("b").alias("movie_id"), F.col("a").alias("neighbour_id"), "jaccard_estimate")
    return there.unionByName(back)
