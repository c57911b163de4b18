"""Validation rules for raw rating rows.

A row fails with the first failing reason, checked in this order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.timeparts import instant

# Reasons a raw rating row is set aside, in the order they are checked.
REASONS = ["null_user", "bad_user", "null_movie", "bad_movie", "null_rating", "bad_rating", "bad_time"]

# Ids are positive and must fit a 32-bit signed integer (the ALS id type).
MAX_ID = 2147483647

# The star values a rating may take: 0.5 to 5.0 in steps of 0.5.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# 2000-01-01 00:00:00 UTC in microseconds: earlier rating times are broken clocks.
EARLIEST_RATED_AT_MICROS = 946_684_800_000_000

# A good row is late when it arrives more than this many hours after it was made.
LATE_AFTER_HOURS = 48


def id_out_of_range(c: Column) -> Column:
    """True when an id is below 1 or above 2^31-1."""
    return (c < 1) | (c > MAX_ID)


def rating_reason() -> Column:
    """The first failing check of a raw rating row, or NULL for a good row."""
    user, movie, rating = F.col("user_id"), F.col("movie_id"), F.col("rating")
    rated_at, loaded_at = F.col("rated_at"), F.col("loaded_at")
    return (
        F.when(user.isNull(), F.lit("null_user"))
        .when(id_out_of_range(user), F.lit("bad_user"))
        .when(movie.isNull(), F.lit("null_movie"))
        .when(id_out_of_range(movie), F.lit("bad_movie"))
        .when(rating.isNull() | F.isnan(rating), F.lit("null_rating"))
        .when(~rating.isin(VALID_RATINGS), F.lit("bad_rating"))
        .when(
            rated_at.isNull()
            | (rated_at < instant(EARLIEST_RATED_AT_MICROS))
            | (rated_at > loaded_at),
            F.lit("bad_time"),
        )
    )


def is_good_rating() -> Column:
    """True for a raw rating row that passes every check."""
    return rating_reason().isNull()


def is_late() -> Column:
    """True when a row arrived more than 48 hours after it was made."""
    return F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("rated_at")) > F.lit(
        LATE_AFTER_HOURS * 3_600_000_000
    )
