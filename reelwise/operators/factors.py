"""Scoring and ranking with a factor model given as two factor tables.

``user_factors(user_id, features)`` and ``movie_factors(movie_id, features)``
hold one vector per id; a pair scores the dot product of its two vectors, and a
pair with an unknown id scores NaN.  The movie table is also the candidate
universe of the rankings.

Lists of best movies are exact, with ties broken by the lower movie id; see
``inner_product`` for how they are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.inner_product import top_products
from reelwise.operators.topk import top_k_per_group

def dot(a, b) -> Column:
    """Dot product of two numeric arrays, as a double; NULL when either is NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def score_pairs(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """``pairs`` with a ``score`` column: the dot product, or NaN for an unknown id."""
    u = user_factors.select("user_id", F.col("features").alias("_uf"))
    m = movie_factors.select("movie_id", F.col("features").alias("_mf"))
    return (
        pairs.join(u, "user_id", "left")
        .join(m, "movie_id", "left")
        .select(*pairs.columns, F.coalesce(dot("_uf", "_mf"), F.lit(float("nan"))).alias("score"))
    )


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "score") -> DataFrame:
    """One row: rmse over rows with a finite prediction, and scored/unscored counts.

    NaN predictions (ids the model never saw) are left out of the error and
    counted; an input with no scored row gives rmse NULL.
    """
    ok = ~F.isnan(F.col(prediction)) & F.col(prediction).isNotNull()
    err = F.when(ok, F.pow(F.col(label) - F.col(prediction), 2))
    return scored.agg(
        F.sqrt(F.avg(err)).alias("rmse"),
        F.count(F.when(ok, 1)).alias("scored"),
        F.count(F.when(~ok, 1)).alias("unscored"),
    )


def rank_scored(scored: DataFrame, k: int, per: str = "user_id") -> DataFrame:
    """Drop NaN scores and keep the k best per ``per``: score descending, then lower movie id."""
    finite = scored.filter(~F.isnan("score") & F.col("score").isNotNull())
    return top_k_per_group(finite, [per], [F.desc("score"), F.asc("movie_id")], k)


def top_k_all_users(user_factors: DataFrame, movie_factors: DataFrame, k: int = 10) -> DataFrame:
    """Best k candidate movies for every user, rated movies included.

    Output: user_id, rank, movie_id, score (ties to the lower movie id).
    """
    return top_products(user_factors, movie_factors, k)


def top_k_unseen(
    user_factors: DataFrame, movie_factors: DataFrame, seen: DataFrame, k: int = 10
) -> DataFrame:
    """Best k candidate movies per user among those the user has not rated.

    ``seen`` holds (user_id, movie_id) pairs to exclude.  Every user of
    ``user_factors`` gets min(k, unseen candidates) rows: user_id, rank,
    movie_id, score.
    """
    return top_products(user_factors, movie_factors, k, seen)
