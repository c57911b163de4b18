"""Declared schemas of the raw landing tables and their Parquet readers.

The raw tables are read with an explicit schema rather than an inferred one,
so a file with a drifted type fails loudly instead of silently changing the
meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

TAGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("tagged_at", T.TimestampType()),
    ]
)

RATINGS_TABLE = "movie_ratings"
MOVIES_TABLE = "movies"
TAGS_TABLE = "movie_tags"


def table_path(base_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw rating log: user_id, movie_id, rating, rated_at, loaded_at."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(base_dir, RATINGS_TABLE))


def read_raw_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw catalogue: movie_id, title, genres (pipe-separated)."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(table_path(base_dir, MOVIES_TABLE))


def read_raw_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw user tags: user_id, movie_id, tag, tagged_at."""
    return spark.read.schema(TAGS_SCHEMA).parquet(table_path(base_dir, TAGS_TABLE))
