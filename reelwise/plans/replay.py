"""Winning back quarantined ratings whose faults are understood.

Three faults of the sending apps can be undone: user ids with stray bits above
the lower 32, movie ids with a flipped sign, and broken clocks.  A replay
repairs the quarantined rows, checks them again, merges those that now pass into
the clean ratings and takes them out of the quarantine.  Rows that still fail
stay there as they arrived, with their first reason.

Both tables are published together, so a stop leaves the old pair in place, and
a second replay finds nothing left to win.  The clean table keeps ``loaded_at``,
which decides between ratings of the same moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.checks import EARLIEST_RATED_AT_MICROS, MAX_ID, is_good_rating
from reelwise.functions.timeparts import instant
from reelwise.operators.ingest import CLEAN_TABLES_CTE, QUARANTINE_RATINGS_SQL, RATING_COLUMNS, good_ratings, quarantine_ratings
from reelwise.plans.incremental import winners
from reelwise.session import fresh_folder
from reelwise.sources.releases import Release, read_published
from reelwise.sources.tables import read_raw_ratings


def repair(rows: DataFrame) -> DataFrame:
    """Rating rows with known faults undone; other columns and values stay.

    A ``movie_id`` without a positive counterpart becomes NULL and so still fails.
    """
    user, movie, rated_at = F.col("user_id"), F.col("movie_id"), F.col("rated_at")
    broken_clock = rated_at.isNull() | (rated_at < instant(EARLIEST_RATED_AT_MICROS)) | (rated_at > F.col("loaded_at"))
    return rows.withColumns(
        {
            "user_id": F.when(user > MAX_ID, user % F.lit(2**32)).otherwise(user),
            "movie_id": F.when(movie < 0, F.try_subtract(F.lit(0).cast("long"), movie)).otherwise(movie),
            "rated_at": F.when(broken_clock, F.col("loaded_at")).otherwise(rated_at),
        }
    )


def publish_landing(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Publish the clean ratings and the quarantine of a raw log to ``root``."""
    release = Release(spark, root, "landing")
    release.write("ratings", winners(good_ratings(raw)))
    release.write("quarantine", quarantine_ratings(raw))
    release.publish()


def replay(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Repair the published quarantine of ``root`` and publish both tables anew.

    Returns the pairs whose rating or time changed or that are new, with the
    ``previous_rating`` (NULL for a new pair).
    """
    ratings, quarantine = read_published(spark, root, "ratings"), read_published(spark, root, "quarantine")
    release = Release(spark, root, run_id)
    as_arrived = F.struct(*[F.col(c) for c in quarantine.columns]).alias("arrived")
    checked = release.write("checked", repair(quarantine.select("*", as_arrived)).withColumn("good", is_good_rating()))
    won = winners(checked.filter("good"))
    # Only pairs with a repaired row can change.
    old = ratings.select("user_id", "movie_id", F.struct("rated_at", "loaded_at", "rating").alias("old"))
    new = F.struct("rated_at", "loaded_at", "rating")
    changes = release.write(
        "changes", won.join(old, ["user_id", "movie_id"], "left").filter(F.col("old").isNull() | (new > F.col("old")))
    )
    kept = ratings.join(changes, ["user_id", "movie_id"], "left_anti")
    release.write("ratings", kept.select(*RATING_COLUMNS).unionByName(changes.select(*RATING_COLUMNS)))
    release.write("quarantine", checked.filter("not good").select("arrived.*"))
    release.publish()
    return changes.filter(
        F.col("old").isNull() | (F.col("rating") != F.col("old.rating")) | (F.col("rated_at") != F.col("old.rated_at"))
    ).select("user_id", "movie_id", "rating", "rated_at", F.col("old.rating").alias("previous_rating"))


def replay_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the rating log, replay its quarantine once and return the changed pairs."""
    root = fresh_folder(spark, "replay")
    publish_landing(spark, read_raw_ratings(spark, base_dir), root)
    return replay(spark, root, "replay")


# Reference SQL (DuckDB dialect) over the raw tables.
REPLAY_QUARANTINE_SQL = f"""{CLEAN_TABLES_CTE},
repaired AS (
  SELECT CASE WHEN user_id > 2147483647 THEN user_id % 4294967296 ELSE user_id END AS user_id,
         abs(movie_id) AS movie_id, rating,
         CASE WHEN rated_at IS NULL OR rated_at < TIMESTAMPTZ '2000-01-01 00:00:00+00' OR rated_at > loaded_at
              THEN loaded_at ELSE rated_at END AS rated_at,
         loaded_at
  FROM ({QUARANTINE_RATINGS_SQL})
),
merged AS (
  SELECT * FROM (
    SELECT * FROM good
    UNION ALL
    SELECT * FROM repaired
    WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  )
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY rated_at DESC, loaded_at DESC, rating DESC) = 1
)
SELECT m.user_id, m.movie_id, m.rating, m.rated_at, c.rating AS previous_rating
FROM merged m LEFT JOIN clean c USING (user_id, movie_id)
WHERE c.user_id IS NULL OR c.rating <> m.rating OR c.rated_at <> m.rated_at
"""
