"""The dense core of the ratings, for training and benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.session import fresh_folder
from reelwise.sources.storage import write_and_read


def core_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The largest set of ratings in which every user and every movie has at least ``k``.

    Users and then movies with too few ratings are dropped until none is left
    to drop.  Only pairs of ids take part, and every pass is stored, so a lost
    executor repeats one pass at most.  Per-id counts are combined before the
    shuffle; a blockbuster sends one number per task.
    """
    spark = ratings.sparkSession
    pairs = write_and_read(spark, ratings.select("user_id", "movie_id"), fresh_folder(spark, "core"))
    rows = pairs.count()
    while rows:
        left = pairs
        for key in ("user_id", "movie_id"):
            enough = left.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k).select(key)
            left = left.join(enough, key, "left_semi")
        pairs = write_and_read(spark, left, fresh_folder(spark, "core"))
        before, rows = rows, pairs.count()
        if rows == before:
            break
    # A rating is in the core exactly if both its user and its movie are.
    for key in ("user_id", "movie_id"):
        ratings = ratings.join(pairs.select(key).distinct(), key, "left_semi")
    return ratings.select("user_id", "movie_id", "rating", "rated_at")
