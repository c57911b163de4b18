"""Movie means corrected for how generous the raters are.

Every user and every movie has an offset from the overall mean.  Together they
minimise the squared error plus ``reg`` times the squared offsets, summed over
the ratings.  At the minimum an offset is the mean of what the other side
leaves over, divided by ``1 + reg``.

Setting users and then movies to these values is one sweep: two aggregations.
Sweeps shrink any error by ``(1 + reg)**2`` at least, so the last change bounds
the distance to the minimum.  Chebyshev acceleration, which only needs that
factor, makes about 15 sweeps do for the work of 60.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.session import fresh_folder
from reelwise.sources.storage import write_and_read


def adjusted_movie_means(ratings: DataFrame, reg: float = 0.1, error: float = 1e-5) -> DataFrame:
    """Per movie: ratings, plain mean and the mean adjusted for its raters, to within ``error``."""
    spark = ratings.sparkSession
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return ratings.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"), F.avg("rating").alias("adjusted_mean")
        )
    rows = write_and_read(
        spark, ratings.select("user_id", "movie_id", (F.col("rating") - mean).alias("rest")), fresh_folder(spark, "offsets")
    )
    movies = write_and_read(
        spark,
        rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rest").alias("plain"))
        .withColumn("offset", F.col("plain") / (1 + reg)).withColumn("earlier", F.col("offset")),
        fresh_folder(spark, "offsets"),
    )
    shrink = (1 + reg) ** -2
    sigma, weight = shrink / (2 - shrink), 1.0
    while True:
        users = (
            rows.join(movies.select("movie_id", "offset"), "movie_id").groupBy("user_id")
            .agg((F.avg(F.col("rest") - F.col("offset")) / (1 + reg)).alias("user_offset"))
        )
        swept = rows.join(users, "user_id").groupBy("movie_id").agg(
            (F.avg(F.col("rest") - F.col("user_offset")) / (1 + reg)).alias("swept")
        )
        step = F.col("swept") - F.col("offset")
        faster = F.lit(weight) * (F.lit(2 / (2 - shrink)) * step + F.col("offset") - F.col("earlier")) + F.col("earlier")
        movies = write_and_read(
            spark,
            movies.select("movie_id", "ratings", "plain", "offset", "earlier").join(swept, "movie_id").select(
                "movie_id", "ratings", "plain", faster.alias("offset"), F.col("offset").alias("earlier"), "swept"
            ),
            fresh_folder(spark, "offsets"),
        )
        change = movies.agg(F.max(F.abs(F.col("swept") - F.col("earlier")))).first()[0]
        if change * shrink / (1 - shrink) <= error:
            return movies.select(
                "movie_id", "ratings", (F.col("plain") + mean).alias("mean_rating"), (F.col("swept") + mean).alias("adjusted_mean")
            )
        weight = 1 / (1 - sigma**2 / 2) if weight == 1.0 else 1 / (1 - sigma**2 * weight / 4)
