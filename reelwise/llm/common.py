"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.session import fresh_folder
from reelwise.sources.storage import write_and_read

#: A table of at most this many narrow rows may be broadcast (tens of MB).
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` beneath the session's shared folder and read it back.

    The stored copy cuts the lineage: a lost executor costs a re-read, not a
    recomputation of everything before.
    """
    spark = df.sparkSession
    return write_and_read(spark, df, fresh_folder(spark, name))


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcasting if its row count allows it.

    Larger tables come back unmarked and are joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
