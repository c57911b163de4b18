"""Rating activity statistics over the clean ratings.

All of these are hash aggregations with partial (map-side) aggregation, so a
blockbuster movie or a very active user is combined inside each task before
the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.timeparts import MICROS_PER_DAY, utc_date, utc_month, utc_year
from reelwise.operators.catalogue import movie_genres
from reelwise.operators.ingest import CLEAN_TABLES_CTE
from reelwise.operators.topk import top_k


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: count, mean, sample stddev, min, max, first and last rating time."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: count, mean, distinct UTC active days, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct(utc_date("rated_at")).alias("active_days"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per star value and their share of all rows."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))
    # One row per star value (at most ten), so a whole-table window is cheap.
    return counts.withColumn("share", F.col("ratings") / F.sum("ratings").over(Window.partitionBy()))


def genre_rating_stats(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per genre: ratings counted once per genre of the movie, mean, raters, movies.

    Ratings are summed up by movie before the movies' genres multiply them.  Only
    the distinct raters need every rating with every genre, and no more than the two ids.
    """
    genres = movie_genres(catalogue)
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    totals = per_movie.join(genres, "movie_id").groupBy("genre").agg(
        F.sum("n").alias("ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.countDistinct("movie_id").alias("movies"),
    )
    raters = ratings.join(genres, "movie_id").select("genre", "user_id").distinct()
    users = raters.groupBy("genre").agg(F.count("user_id").alias("users"))
    return totals.join(users, "genre").select("genre", "ratings", "mean_rating", "users", "movies")


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC month: ratings, active users, rated movies, newly active users, mean."""
    r = ratings.withColumn("month", utc_month("rated_at"))
    per_month = r.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
    )
    first = (
        ratings.groupBy("user_id")
        .agg(F.min("rated_at").alias("first_at"))
        .groupBy(utc_month("first_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return per_month.join(first, "month", "left").select(
        "month", "ratings", "users", "movies", F.coalesce("new_users", F.lit(0)).alias("new_users"), "mean_rating"
    )


def genre_year_rollup(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ratings and mean by (genre, UTC year) with per-genre, per-year and grand totals."""
    rg = ratings.join(movie_genres(catalogue), "movie_id").withColumn("year", utc_year("rated_at"))
    return (
        rg.cube("genre", "year")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
        .select("genre", F.col("year").cast("int").alias("year"), "ratings", "mean_rating")
    )


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users of each first-rating month active again N months later."""
    active = ratings.select("user_id", utc_month("rated_at").alias("month")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohort, "user_id")
        .withColumn("month_offset", F.months_between("month", "cohort").cast("int"))
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort")
        .select("cohort", "month_offset", "active_users", "cohort_size")
    )


def release_decade_stats(ratings: DataFrame, title_parts: DataFrame) -> DataFrame:
    """Ratings, mean and rated movies per decade of release."""
    decades = title_parts.filter(F.col("release_year").isNotNull()).select(
        "movie_id", (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")
    )
    return (
        ratings.join(decades, "movie_id")
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            F.countDistinct("movie_id").alias("movies"),
        )
    )


def trending_movies(ratings: DataFrame, k: int = 10, days: int = 30) -> DataFrame:
    """The k movies rated most in the last ``days`` days of data, with the count before.

    The data's latest rating time is a scalar subquery, which Spark runs once
    and inlines as a literal, so the filters stay inside whole-stage codegen.
    """
    span = days * MICROS_PER_DAY
    latest = ratings.select(F.max(F.unix_micros("rated_at"))).scalar()
    age = latest - F.unix_micros("rated_at")
    counts = (
        ratings.filter(age < F.lit(2 * span))
        .groupBy("movie_id")
        .agg(
            F.count(F.when(age < F.lit(span), 1)).alias("ratings_now"),
            F.count(F.when(age >= F.lit(span), 1)).alias("ratings_before"),
        )
        .filter(F.col("ratings_now") >= 1)
    )
    return top_k(counts, [F.desc("ratings_now"), F.asc("movie_id")], k).select(
        "rank", "movie_id", "ratings_now", "ratings_before"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tests; see ``ingest.CLEAN_TABLES_CTE``.

MOVIE_RATING_STATS_SQL = CLEAN_TABLES_CTE + """
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean GROUP BY movie_id
"""

USER_RATING_STATS_SQL = CLEAN_TABLES_CTE + """
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating,
       count(DISTINCT CAST(rated_at AT TIME ZONE 'UTC' AS DATE)) AS active_days,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean GROUP BY user_id
"""

RATING_DISTRIBUTION_SQL = CLEAN_TABLES_CTE + """
SELECT rating, count(*) AS ratings, count(*) / sum(count(*)) OVER () AS share FROM clean GROUP BY rating
"""

GENRE_RATING_STATS_SQL = CLEAN_TABLES_CTE + """
, mg AS (SELECT movie_id, unnest(genres) AS genre FROM cat)
SELECT genre, count(*) AS ratings, avg(rating) AS mean_rating,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM clean JOIN mg USING (movie_id) GROUP BY genre
"""

MONTHLY_ACTIVITY_SQL = CLEAN_TABLES_CTE + """
, m AS (SELECT *, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM clean),
first_month AS (SELECT user_id, min(month) AS month FROM m GROUP BY user_id)
SELECT month, count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       (SELECT count(*) FROM first_month f WHERE f.month = m.month) AS new_users, avg(rating) AS mean_rating
FROM m GROUP BY month
"""

GENRE_YEAR_ROLLUP_SQL = CLEAN_TABLES_CTE + """
, mg AS (SELECT movie_id, unnest(genres) AS genre FROM cat)
SELECT genre, CAST(year(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS ratings,
       avg(rating) AS mean_rating
FROM clean JOIN mg USING (movie_id) GROUP BY CUBE (genre, year(rated_at AT TIME ZONE 'UTC'))
"""

USER_COHORT_RETENTION_SQL = CLEAN_TABLES_CTE + """
, act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month
          FROM clean),
coh AS (SELECT user_id, min(month) AS cohort FROM act GROUP BY user_id),
size AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY cohort)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS month_offset,
       count(*) AS active_users, any_value(cohort_size) AS cohort_size
FROM act JOIN coh USING (user_id) JOIN size USING (cohort) GROUP BY cohort, month_offset
"""

RELEASE_DECADE_STATS_SQL = CLEAN_TABLES_CTE + """
, parts AS (
  SELECT movie_id, CAST(regexp_extract(title, '(?s)^(.*)\\((\\d{4})(?:-(\\d{4}))?\\)$', 2) AS INTEGER) AS y
  FROM cat WHERE regexp_matches(title, '(?s)^(.*)\\((\\d{4})(?:-(\\d{4}))?\\)$')
)
SELECT CAST(floor(y / 10) * 10 AS INTEGER) AS decade, count(*) AS ratings, avg(rating) AS mean_rating,
       count(DISTINCT movie_id) AS movies
FROM clean JOIN parts USING (movie_id) GROUP BY decade
"""

TRENDING_MOVIES_SQL = CLEAN_TABLES_CTE + """
, t AS (SELECT max(rated_at) AS t FROM clean),
c AS (
  SELECT movie_id,
         count(*) FILTER (WHERE rated_at > t - INTERVAL 30 DAY) AS ratings_now,
         count(*) FILTER (WHERE rated_at <= t - INTERVAL 30 DAY AND rated_at > t - INTERVAL 60 DAY)
           AS ratings_before
  FROM clean, t GROUP BY movie_id
)
SELECT CAST(row_number() OVER (ORDER BY ratings_now DESC, movie_id) AS INTEGER) AS rank,
       movie_id, ratings_now, ratings_before
FROM c WHERE ratings_now >= 1 ORDER BY ratings_now DESC, movie_id LIMIT 10
"""
