"""Jobs over a folder of landing tables.

Each job takes a session and the folder holding ``movie_ratings``, ``movies``
and ``movie_tags`` (one Parquet table each), builds the clean tables it needs
as a lazy plan, and returns its result DataFrame.  Jobs that must store
tables write them under a fresh folder beneath ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.timeparts import instant
from reelwise.operators import (
    activity,
    catalogue,
    content,
    core,
    history,
    ingest,
    neighbours,
    offsets,
    popularity,
    rules,
    similarity,
    sketches,
    split,
)
from reelwise.session import fresh_folder
from reelwise.sources.releases import Release, read_published
from reelwise.sources.storage import write_and_read
from reelwise.sources.tables import read_raw_movies, read_raw_ratings, read_raw_tags

# The reference user of the single-user reports (the service's busiest account).
REPORT_USER = 1238

# Default cutoff of the as-of rebuild: 2024-01-01 00:00:00 UTC, in microseconds.
AS_OF_CUTOFF_MICROS = 1_704_067_200_000_000


def load_clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ratings (one current rating per user and movie) built from the raw log."""
    return ingest.clean_ratings(read_raw_ratings(spark, base_dir))


def store_clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ratings as a stored table, for jobs that read them several times."""
    return write_and_read(spark, load_clean_ratings(spark, base_dir), fresh_folder(spark, "clean_ratings"))


def load_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean catalogue (one listing per movie, genre list) built from the raw catalogue."""
    return ingest.clean_catalogue(read_raw_movies(spark, base_dir))


def load_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised tag facts built from the raw tags."""
    return ingest.clean_tags(read_raw_tags(spark, base_dir))


# ---------------------------------------------------------------- ingest


def ingest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the rating log: write clean ratings and the quarantine; return clean ratings."""
    landing = ingest.land_ratings(spark, read_raw_ratings(spark, base_dir), fresh_folder(spark, "ingest_ratings"))
    return spark.read.parquet(landing.clean_path)


def quarantine_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the rating log and return the stored quarantine table."""
    landing = ingest.land_ratings(spark, read_raw_ratings(spark, base_dir), fresh_folder(spark, "ingest_ratings"))
    return spark.read.parquet(landing.quarantine_path)


def ingest_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the catalogue: write the clean catalogue, its quarantine and the repeated-id count; return the catalogue."""
    return ingest.land_catalogue(spark, read_raw_movies(spark, base_dir), fresh_folder(spark, "ingest_movies"))


def ingest_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the tags: write normalised (user, movie, tag) facts; return them."""
    return ingest.land_tags(spark, read_raw_tags(spark, base_dir), fresh_folder(spark, "ingest_tags"))


def ratings_as_of(spark: SparkSession, base_dir: str, cutoff_micros: int = AS_OF_CUTOFF_MICROS) -> DataFrame:
    """Clean ratings exactly as they stood before a past arrival time, for reproducible training."""
    return ingest.ratings_as_of(read_raw_ratings(spark, base_dir), instant(cutoff_micros))


def ingest_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily landing-area report: arrivals, quarantine reasons, repeats, late rows and unknown movies."""
    return history.ingest_quality_daily(read_raw_ratings(spark, base_dir), read_raw_movies(spark, base_dir))


# ---------------------------------------------------------------- activity


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie: rating count, mean, sample spread, min, max and first and last rating time."""
    return activity.movie_rating_stats(load_clean_ratings(spark, base_dir))


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: rating count, mean, distinct active UTC days and first and last rating time."""
    return activity.user_rating_stats(load_clean_ratings(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How clean ratings spread over the star values, with each value's share."""
    return activity.rating_distribution(load_clean_ratings(spark, base_dir))


def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: ratings (once per genre of the movie), mean, distinct raters and rated movies."""
    return activity.genre_rating_stats(load_clean_ratings(spark, base_dir), load_catalogue(spark, base_dir))


def monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC month: ratings, active users, rated movies, newly active users and mean rating."""
    return activity.monthly_activity(load_clean_ratings(spark, base_dir))


def genre_year_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and mean by genre and year, with per-genre, per-year and grand totals."""
    return activity.genre_year_rollup(load_clean_ratings(spark, base_dir), load_catalogue(spark, base_dir))


def user_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users of each first-rating month who rate again N months later."""
    return activity.user_cohort_retention(load_clean_ratings(spark, base_dir))


def release_decade_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings, mean rating and rated movies per decade of release."""
    parts = catalogue.movie_title_parts(load_catalogue(spark, base_dir))
    return activity.release_decade_stats(load_clean_ratings(spark, base_dir), parts)


def trending_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten movies rated most in the data's last 30 days, with their count in the 30 days before."""
    return activity.trending_movies(load_clean_ratings(spark, base_dir))


def rating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every later version of a user's rating of a movie with the value it replaced."""
    return history.rating_changes(read_raw_ratings(spark, base_dir))


def rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's bursts of ratings separated by more than 30 minutes of silence."""
    return history.rating_sessions(load_clean_ratings(spark, base_dir))


def user_rating_history(spark: SparkSession, base_dir: str, user_id: int = REPORT_USER) -> DataFrame:
    """One user's current ratings with titles, newest first, as a profile page shows them."""
    return history.user_rating_history(load_clean_ratings(spark, base_dir), load_catalogue(spark, base_dir), user_id)


# ---------------------------------------------------------------- catalogue


def movie_title_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalogued title split into its text and the release year or year range it ends with."""
    return catalogue.movie_title_parts(load_catalogue(spark, base_dir))


def movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre bridge table: one row per catalogued movie and genre."""
    return catalogue.movie_genres(load_catalogue(spark, base_dir))


def movie_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per movie and normalised tag, with the earliest tagging time."""
    return catalogue.movie_tag_counts(load_tags(spark, base_dir))


def tag_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the ten tags whose distinct taggers grew most over the previous month."""
    return catalogue.tag_trends(ingest.normalised_tag_rows(read_raw_tags(spark, base_dir)))


def enrich_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean rating with its catalogue title and genres (NULL for uncatalogued movies)."""
    return catalogue.enrich_ratings(load_clean_ratings(spark, base_dir), load_catalogue(spark, base_dir))


def orphan_ratings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated movies missing from every catalogue row, with their rating activity."""
    return catalogue.orphan_ratings_report(load_clean_ratings(spark, base_dir), read_raw_movies(spark, base_dir))


def catalogue_duplicates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue ids listed more than once: listings, distinct titles and the title kept."""
    raw = read_raw_movies(spark, base_dir)
    return catalogue.catalogue_duplicates_report(raw, ingest.clean_catalogue(raw))


# ---------------------------------------------------------------- popularity


def popular_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity recommender: the same ten best-rated movies (at least 10 ratings) for everyone."""
    return popularity.popular_movies(load_clean_ratings(spark, base_dir))


def top_movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-rated catalogued movies of each genre among those with at least 10 ratings."""
    return popularity.top_movies_per_genre(load_clean_ratings(spark, base_dir), load_catalogue(spark, base_dir))


def recommend_popular_unseen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cold-start fallback: each user's ten most popular movies not yet rated."""
    return popularity.recommend_popular_unseen(load_clean_ratings(spark, base_dir))


def adjusted_movie_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's mean rating, plain and corrected for how generous its raters are."""
    return offsets.adjusted_movie_means(load_clean_ratings(spark, base_dir))


# ---------------------------------------------------------------- splits


def core_ratings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The largest set of ratings in which every user and every movie has at least ``k``."""
    return core.core_ratings(store_clean_ratings(spark, base_dir), k)


def warm_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable 8:1 hash split into train and validation with cold held-out rows moved to train."""
    return split.warm_split(load_clean_ratings(spark, base_dir))


def random_split_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded random 8:1 split with the same warm repair, as a sampling job."""
    return split.random_split(load_clean_ratings(spark, base_dir))



# ---------------------------------------------------------------- similarity


def item_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's 20 most similar movies by cosine of rating vectors (at least 5 common raters)."""
    return similarity.item_similarity(load_clean_ratings(spark, base_dir))


def user_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's 20 most similar users by cosine of rating vectors (at least 5 common movies)."""
    return similarity.user_similarity(store_clean_ratings(spark, base_dir))


def similar_movies_by_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's ten most similar movies by Jaccard overlap of their tag sets."""
    return similarity.similar_movies_by_tags(load_tags(spark, base_dir))


def recommend_by_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-based collaborative filtering: ten predicted ratings per user from similar movies."""
    ratings = load_clean_ratings(spark, base_dir)
    return neighbours.recommend_by_neighbours(ratings, similarity.item_similarity(ratings))


def recommend_by_similar_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-based collaborative filtering: ten predicted ratings per user from similar users."""
    ratings = load_clean_ratings(spark, base_dir)
    return neighbours.recommend_by_similar_users(ratings, similarity.user_similarity(ratings))


def explain_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why a movie is on a user's item-based list: the rated movie that counted most, with its share."""
    ratings = store_clean_ratings(spark, base_dir)
    lists = write_and_read(spark, similarity.item_similarity(ratings), fresh_folder(spark, "item_similarity"))
    return neighbours.explain_recommendations(ratings, lists, load_catalogue(spark, base_dir))


def serve_recommendations(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the list the app shows: ten titled, unrated movies for everyone who ever rated or tagged.

    Published to ``out_root``, where it replaces the table served before.
    """
    ratings = store_clean_ratings(spark, base_dir)
    lists = write_and_read(spark, similarity.item_similarity(ratings), fresh_folder(spark, "item_similarity"))
    users = ratings.select("user_id").unionByName(read_raw_tags(spark, base_dir).select("user_id"))
    root = out_root or fresh_folder(spark, "served")
    release = Release(spark, root, "served")
    release.write("lists", neighbours.serving_lists(ratings, users, lists, load_catalogue(spark, base_dir)))
    release.publish()
    return read_published(spark, root, "lists")


# ---------------------------------------------------------------- baskets and rules


def _basket_model(spark: SparkSession, base_dir: str):
    baskets = rules.daily_baskets(load_clean_ratings(spark, base_dir))
    model = rules.fit_baskets(baskets)
    return baskets, model


def frequent_movie_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of movies rated together by one user on one UTC day in at least 0.5% of such baskets."""
    baskets, model = _basket_model(spark, base_dir)
    return rules.frequent_sets(model, baskets.select(F.count(F.lit(1))).scalar())


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """If-then rules between same-day movies with confidence at least 0.1, with lift and support."""
    return rules.association_rules(_basket_model(spark, base_dir)[1])


def recommend_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's ten best consequents of rules whose whole antecedent the user rated."""
    ratings = load_clean_ratings(spark, base_dir)
    model = rules.fit_baskets(rules.daily_baskets(ratings))
    return rules.recommend_by_rules(ratings, rules.association_rules(model))


# ---------------------------------------------------------------- content


def user_genre_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and genre: the sum and count of the user's ratings of movies in that genre."""
    return content.user_genre_profiles(load_clean_ratings(spark, base_dir), load_catalogue(spark, base_dir))


def user_top_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's genre of largest rating weight, for segmentation and content fallback."""
    return content.user_top_genre(user_genre_profiles(spark, base_dir))


def recommend_by_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's ten unrated catalogue movies with the best cosine to their genre profile."""
    ratings, cat = store_clean_ratings(spark, base_dir), load_catalogue(spark, base_dir)
    return content.recommend_by_content(content.user_genre_profiles(ratings, cat), ratings, cat)


# ---------------------------------------------------------------- sketches


def approx_daily_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: exact rows and HyperLogLog estimates of distinct users and movies."""
    return sketches.approx_daily_active(ingest.good_ratings(read_raw_ratings(spark, base_dir)))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating of movies with at least 10 ratings."""
    return sketches.approx_rating_quantiles(load_clean_ratings(spark, base_dir))


def heavy_hitter_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies holding at least 1% of good rating rows, found in one pass with a frequent-items sketch."""
    return sketches.heavy_hitter_movies(ingest.good_ratings(read_raw_ratings(spark, base_dir)))


def approx_similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie pairs with high rater-set Jaccard, found by MinHash LSH and verified exactly."""
    return sketches.approx_similar_movies(load_clean_ratings(spark, base_dir))
