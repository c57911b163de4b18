"""Landing raw data as clean tables.

* Ratings: typed, validated, one current rating per (user, movie); bad rows are
  set aside unchanged with the first failing reason.
* Catalogue: one listing per movie with a trimmed title and a genre list.
* Tags: normalised (user, movie, tag) facts so spelling variants meet.

The per-pair "current rating" is a hash aggregate of ``max(struct(rated_at,
loaded_at, rating))``: partial aggregation runs before the shuffle, so repeats
and re-ratings collapse map-side, and no window sort is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.checks import id_out_of_range, rating_reason
from reelwise.functions.text import NO_GENRES, STANDARD_GENRES, clean_title, genre_list, normalise_tag
from reelwise.sources.storage import write_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]
CLEAN_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def with_reason(raw: DataFrame) -> DataFrame:
    """Raw rating rows with ``reason``: the first failing check, NULL when good."""
    return raw.withColumn("reason", rating_reason())


def good_ratings(raw: DataFrame) -> DataFrame:
    """Raw rating rows that pass every check (repeats kept)."""
    return raw.filter(rating_reason().isNull())


def quarantine_ratings(raw: DataFrame) -> DataFrame:
    """Every raw rating row that fails a check, unchanged, with its reason."""
    return with_reason(raw).filter(F.col("reason").isNotNull())


def version_key() -> Column:
    """One orderable number per good row: rated_at, then loaded_at, then rating.

    key = rated_at_us * 2^56 + loaded_at_us * 16 + 2 * rating, as DECIMAL(38, 0).
    For good rows both times lie after 2000 and before 2112 (loaded_at_us * 16
    < 2^56) and 2 * rating is 1..10, so the fields never overlap and comparing
    keys compares the three fields in order.  A single fixed-width maximum
    keeps the aggregation hash-based (a struct maximum would force Spark to
    sort the whole table on both sides of the shuffle).
    """
    d = "decimal(38,0)"
    return (
        F.unix_micros("rated_at").cast(d) * F.lit(2**56).cast(d)
        + F.unix_micros("loaded_at").cast(d) * F.lit(16).cast(d)
        + (F.col("rating") * 2).cast(d)
    )


def rating_of_key(key) -> Column:
    """The rating stored in the low bits of a ``version_key``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(k, F.lit(16)).cast("double") / 2


def current_ratings(good: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) from validated rows.

    The winner has the latest rated_at, then the latest loaded_at, then the
    highest rating.  Exact repeats cannot change the winner.  The winner's
    rated_at is the pair's latest rated_at, and its rating is read back from
    the low bits of the largest ``version_key``.
    """
    return (
        good.groupBy("user_id", "movie_id")
        .agg(F.max(version_key()).alias("k"), F.max("rated_at").alias("rated_at"))
        .select(
            "user_id",
            "movie_id",
            rating_of_key("k").alias("rating"),
            "rated_at",
        )
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Validate the raw log and keep one current rating per (user_id, movie_id)."""
    return current_ratings(good_ratings(raw))


def ratings_as_of(raw: DataFrame, cutoff) -> DataFrame:
    """Clean ratings as they stood before ``cutoff`` (a timestamp Column).

    Only rows that had arrived (loaded_at < cutoff) count, whatever their
    rated_at, so a model trained on this table can be rebuilt exactly later.
    """
    return clean_ratings(raw.filter(F.col("loaded_at") < cutoff))


@dataclass
class RatingsLanding:
    clean_path: str
    quarantine_path: str
    counts: DataFrame


def land_ratings(spark: SparkSession, raw: DataFrame, out_dir: str) -> RatingsLanding:
    """Write clean ratings and the quarantine under ``out_dir``.

    Both tables are replaced on a rerun.  ``counts`` reports rows read, kept,
    superseded (good rows that lost to a newer version or were repeats) and
    quarantined.  The raw log is scanned once per written table; the counts
    come from the stored tables and a row count of the raw files, which
    Parquet answers from its footers without reading column data.
    """
    clean_path, quarantine_path = f"{out_dir}/clean_ratings", f"{out_dir}/quarantine"
    write_table(clean_ratings(raw), clean_path)
    write_table(quarantine_ratings(raw), quarantine_path)
    read = raw.count()
    kept = spark.read.parquet(clean_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    counts = spark.createDataFrame(
        [(read, kept, read - quarantined - kept, quarantined)],
        "read bigint, kept bigint, superseded bigint, quarantined bigint",
    )
    write_table(counts.coalesce(1), f"{out_dir}/ingest_counts")
    return RatingsLanding(clean_path, quarantine_path, spark.read.parquet(f"{out_dir}/ingest_counts"))


def clean_catalogue(raw_movies: DataFrame) -> DataFrame:
    """One clean listing per movie: (movie_id, title, genres ARRAY<STRING>).

    For a repeated id the kept row has a non-NULL title first, then the
    smallest title in code-point order, then the smallest raw genre string
    (NULL last).  Ids outside 1..2^31-1 are left out (see ``quarantine_movies``).
    """
    rows = raw_movies.filter(~id_out_of_range(F.col("movie_id"))).withColumn("title", clean_title("title"))
    kept = rows.groupBy("movie_id").agg(
        F.min(
            F.struct(
                F.col("title").isNull().alias("no_title"),
                F.col("title").alias("title"),
                F.col("genres").isNull().alias("no_genres"),
                F.col("genres").alias("genres"),
            )
        ).alias("k")
    )
    return kept.select("movie_id", F.col("k.title").alias("title"), genre_list(F.col("k.genres")).alias("genres"))


def quarantine_movies(raw_movies: DataFrame) -> DataFrame:
    """Catalogue rows whose id is outside 1..2^31-1, with reason 'bad_movie'."""
    return raw_movies.filter(id_out_of_range(F.col("movie_id"))).withColumn("reason", F.lit("bad_movie"))


def land_catalogue(spark: SparkSession, raw_movies: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean catalogue, its quarantine and a count of repeated ids."""
    write_table(clean_catalogue(raw_movies), f"{out_dir}/catalogue")
    write_table(quarantine_movies(raw_movies), f"{out_dir}/catalogue_quarantine")
    repeated = (
        raw_movies.groupBy("movie_id").count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    write_table(repeated, f"{out_dir}/catalogue_counts")
    return spark.read.parquet(f"{out_dir}/catalogue")


def normalised_tag_rows(raw_tags: DataFrame) -> DataFrame:
    """Every raw tag row with its tag normalised; rows whose tag normalises to nothing are dropped."""
    return raw_tags.withColumn("tag", normalise_tag("tag")).filter(F.col("tag").isNotNull())


def clean_tags(raw_tags: DataFrame) -> DataFrame:
    """Normalised tag facts: one row per (user_id, movie_id, tag).

    ``first_at`` is the earliest tagged_at and ``times`` the number of raw rows
    (repeats included) that normalise to the fact.
    """
    return (
        normalised_tag_rows(raw_tags)
        .groupBy("user_id", "movie_id", "tag")
        .agg(F.min("tagged_at").alias("first_at"), F.count(F.lit(1)).alias("times"))
    )


def land_tags(spark: SparkSession, raw_tags: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean tag facts under ``out_dir``, replacing an earlier copy, and return them."""
    write_table(clean_tags(raw_tags), f"{out_dir}/tags")
    return spark.read.parquet(f"{out_dir}/tags")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views named
# movie_ratings, movies and movie_tags.  The tests compare each job with it.

_CANON_GENRE_CASE = "CASE lower(trim(x)) " + " ".join(
    f"WHEN '{g.lower()}' THEN '{g}'" for g in STANDARD_GENRES
) + " ELSE trim(x) END"

# Common table expressions: good raw rows, clean ratings, clean catalogue, clean tags.
CLEAN_TABLES_CTE = f"""
WITH good AS (
  SELECT * FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647
    AND movie_id BETWEEN 1 AND 2147483647
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND rated_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND rated_at <= loaded_at
),
clean AS (
  SELECT user_id, movie_id, rating, rated_at FROM good
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY rated_at DESC, loaded_at DESC, rating DESC) = 1
),
cat_rows AS (
  SELECT movie_id, NULLIF(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '') AS title, genres
  FROM movies WHERE movie_id BETWEEN 1 AND 2147483647
),
cat AS (
  SELECT movie_id, title,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(coalesce(genres, ''), '|'), lambda x: {_CANON_GENRE_CASE}),
           lambda x: x <> '' AND x <> '{NO_GENRES}'))) AS genres
  FROM cat_rows
  QUALIFY row_number() OVER (PARTITION BY movie_id
                             ORDER BY title IS NULL, title, genres IS NULL, genres) = 1
),
tag_norm AS (
  SELECT user_id, movie_id, tagged_at,
         NULLIF(trim(regexp_replace(trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g')),
                                    '!+$', '')), '') AS tag
  FROM movie_tags
),
tags AS (
  SELECT user_id, movie_id, tag, min(tagged_at) AS first_at, count(*) AS times
  FROM tag_norm WHERE tag IS NOT NULL GROUP BY ALL
)
"""

INGEST_RATINGS_SQL = CLEAN_TABLES_CTE + "SELECT * FROM clean"

QUARANTINE_RATINGS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN user_id IS NULL THEN 'null_user'
    WHEN user_id < 1 OR user_id > 2147483647 THEN 'bad_user'
    WHEN movie_id IS NULL THEN 'null_movie'
    WHEN movie_id < 1 OR movie_id > 2147483647 THEN 'bad_movie'
    WHEN rating IS NULL OR isnan(rating) THEN 'null_rating'
    WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
    WHEN rated_at IS NULL OR rated_at < TIMESTAMPTZ '2000-01-01 00:00:00+00' OR rated_at > loaded_at
      THEN 'bad_time'
  END AS reason
  FROM movie_ratings
) WHERE reason IS NOT NULL
"""

INGEST_MOVIES_SQL = CLEAN_TABLES_CTE + "SELECT * FROM cat"

INGEST_TAGS_SQL = CLEAN_TABLES_CTE + "SELECT * FROM tags"

RATINGS_AS_OF_SQL = (
    CLEAN_TABLES_CTE.replace(
        "SELECT * FROM movie_ratings\n  WHERE",
        "SELECT * FROM movie_ratings\n  WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AND",
    )
    + "SELECT * FROM clean"
)
