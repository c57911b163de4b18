"""Per-user rating history: revisions, sessions, a profile page, landing quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.checks import REASONS, is_late
from reelwise.functions.timeparts import MICROS_PER_DAY, utc_date
from reelwise.operators.ingest import (
    CLEAN_TABLES_CTE,
    QUARANTINE_RATINGS_SQL,
    RATING_COLUMNS,
    good_ratings,
    with_reason,
)

SESSION_GAP_MINUTES = 30


def rating_changes(raw: DataFrame) -> DataFrame:
    """Every later version of a user's rating of a movie, with the previous value.

    Versions are the distinct good rows of a pair ordered by rated_at, then
    loaded_at, then rating.  Pairs rated once give no rows.
    """
    good = good_ratings(raw).select(*RATING_COLUMNS).distinct()
    w = Window.partitionBy("user_id", "movie_id").orderBy("rated_at", "loaded_at", "rating")
    return (
        good.withColumn("version", F.row_number().over(w))
        .withColumn("previous_rating", F.lag("rating").over(w))
        .filter(F.col("version") >= 2)
        .select(
            "user_id", "movie_id", "version", "previous_rating", "rating", F.col("rated_at").alias("changed_at")
        )
    )


def rating_sessions(ratings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Bursts of a user's ratings separated by more than ``gap_minutes`` of silence.

    The gap test needs each row's previous rating time.  Inside a UTC day it
    comes from a window over (user, day); for the first row of a day it comes
    from the user's previous active day, found on the much smaller per-day
    table.  So no window ever holds all of one user's rows: a very active user
    is spread over as many tasks as they have active days.
    """
    gap = gap_minutes * 60_000_000
    r = ratings.select(
        "user_id", "movie_id", F.unix_micros("rated_at").alias("t")
    ).withColumn("day", F.floor(F.col("t") / F.lit(MICROS_PER_DAY)))
    in_day = Window.partitionBy("user_id", "day").orderBy("t")
    r = r.withColumn("prev_t", F.lag("t").over(in_day))
    days = r.groupBy("user_id", "day").agg(F.max("t").alias("last_t"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("last_t").over(by_day))
    r = (
        r.join(days.select("user_id", "day", "prev_day_last"), ["user_id", "day"])
        .withColumn("prev", F.coalesce("prev_t", "prev_day_last"))
        .withColumn("starts", (F.col("prev").isNull() | (F.col("t") - F.col("prev") > F.lit(gap))).cast("int"))
        # A range frame gives rows with equal rated_at the same count, so ties share a session.
        .withColumn("starts_in_day", F.sum("starts").over(in_day.rangeBetween(Window.unboundedPreceding, 0)))
    )
    day_starts = r.groupBy("user_id", "day").agg(F.sum("starts").alias("n_starts"))
    day_starts = day_starts.withColumn(
        "starts_before",
        F.coalesce(F.sum("n_starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    r = r.join(day_starts.select("user_id", "day", "starts_before"), ["user_id", "day"]).withColumn(
        "session_no", (F.col("starts_before") + F.col("starts_in_day")).cast("int")
    )
    return r.groupBy("user_id", "session_no").agg(
        F.timestamp_micros(F.min("t")).alias("started_at"),
        F.timestamp_micros(F.max("t")).alias("ended_at"),
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("movie_id").alias("movies"),
    )


def user_rating_history(ratings: DataFrame, catalogue: DataFrame, user_id: int) -> DataFrame:
    """One user's current ratings with titles, newest first, numbered by position."""
    mine = ratings.filter(F.col("user_id") == F.lit(user_id))
    # One user's current ratings are at most as many as the movies.
    newest = Window.partitionBy("user_id").orderBy(F.desc("rated_at"), F.asc("movie_id"))
    numbered = mine.withColumn("position", F.row_number().over(newest))
    return numbered.join(catalogue.select("movie_id", "title"), "movie_id", "left").select(
        "position", "movie_id", "title", "rating", "rated_at"
    )


def ingest_quality_daily(raw: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Daily landing-area report: arrivals, quarantine reasons, repeats, late rows, unknown movies."""
    listed = raw_movies.select("movie_id").distinct().withColumn("known", F.lit(True))
    r = (
        with_reason(raw)
        .join(listed, "movie_id", "left")
        .withColumn("day", utc_date("loaded_at"))
    )
    good = F.col("reason").isNull()
    per_day = r.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("reason").alias("bad"),
        *[F.count(F.when(F.col("reason") == reason, 1)).alias(reason) for reason in REASONS],
        F.count(F.when(good & is_late(), 1)).alias("late"),
        F.count(F.when(good & F.col("known").isNull(), 1)).alias("unknown_movie"),
    )
    repeats = (
        raw.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy(utc_date("loaded_at").alias("day"))
        .agg(F.sum(F.col("n") - 1).alias("repeats"))
    )
    return per_day.join(repeats, "day", "left").select(
        "day", "rows", "bad", *REASONS, F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
        "late", "unknown_movie",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tests; see ``ingest.CLEAN_TABLES_CTE``.

RATING_CHANGES_SQL = CLEAN_TABLES_CTE + """
, v AS (
  SELECT *, row_number() OVER w AS version, lag(rating) OVER w AS previous_rating
  FROM (SELECT DISTINCT * FROM good)
  WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY rated_at, loaded_at, rating)
)
SELECT user_id, movie_id, CAST(version AS INTEGER) AS version, previous_rating, rating, rated_at AS changed_at
FROM v WHERE version >= 2
"""

RATING_SESSIONS_SQL = CLEAN_TABLES_CTE + """
, g AS (
  SELECT *, CASE WHEN lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) IS NULL
                   OR rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM clean
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY rated_at
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(rated_at) AS started_at, max(rated_at) AS ended_at,
       count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM s GROUP BY user_id, session_no
"""

USER_RATING_HISTORY_SQL = CLEAN_TABLES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rated_at DESC, movie_id) AS INTEGER) AS position,
       movie_id, title, rating, rated_at
FROM clean LEFT JOIN cat USING (movie_id) WHERE user_id = 1238
"""

INGEST_QUALITY_DAILY_SQL = """
WITH r AS (""" + QUARANTINE_RATINGS_SQL.replace(") WHERE reason IS NOT NULL", ")") + """),
rep AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(n - 1) AS repeats
  FROM (SELECT user_id, movie_id, rating, rated_at, loaded_at, count(*) AS n
        FROM movie_ratings GROUP BY ALL HAVING count(*) > 1)
  GROUP BY day
),
d AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows, count(reason) AS bad,
         count(*) FILTER (WHERE reason = 'null_user') AS null_user,
         count(*) FILTER (WHERE reason = 'bad_user') AS bad_user,
         count(*) FILTER (WHERE reason = 'null_movie') AS null_movie,
         count(*) FILTER (WHERE reason = 'bad_movie') AS bad_movie,
         count(*) FILTER (WHERE reason = 'null_rating') AS null_rating,
         count(*) FILTER (WHERE reason = 'bad_rating') AS bad_rating,
         count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
         count(*) FILTER (WHERE reason IS NULL AND loaded_at - rated_at > INTERVAL 48 HOUR) AS late,
         count(*) FILTER (WHERE reason IS NULL AND movie_id NOT IN (SELECT movie_id FROM movies))
           AS unknown_movie
  FROM r GROUP BY day
)
SELECT day, rows, bad, null_user, bad_user, null_movie, bad_movie, null_rating, bad_rating, bad_time,
       CAST(coalesce(repeats, 0) AS BIGINT) AS repeats, late, unknown_movie
FROM d LEFT JOIN rep USING (day)
"""
