"""Small hand-built inputs covering the edge cases of each rule.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from reelwise.operators import factors, history, ingest
from reelwise.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, TAGS_SCHEMA

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def test_rating_validation_and_current_version(spark):
    loaded = ts(2020, 1, 2)
    rows = [
        (None, 1, 5.0, ts(2020, 1, 1), loaded),  # null_user (also a bad rating below)
        (None, 1, 4.25, ts(2020, 1, 1), loaded),  # null_user wins over bad_rating
        (2**31, 1, 3.0, ts(2020, 1, 1), loaded),  # bad_user
        (0, 1, 3.0, ts(2020, 1, 1), loaded),  # bad_user
        (1, None, 3.0, ts(2020, 1, 1), loaded),  # null_movie
        (1, -5, 3.0, ts(2020, 1, 1), loaded),  # bad_movie
        (1, 1, float("nan"), ts(2020, 1, 1), loaded),  # null_rating
        (1, 1, None, ts(2020, 1, 1), loaded),  # null_rating
        (1, 1, 4.25, ts(2020, 1, 1), loaded),  # bad_rating
        (1, 1, 0.0, ts(2020, 1, 1), loaded),  # bad_rating
        (1, 1, 3.0, None, loaded),  # bad_time
        (1, 1, 3.0, ts(1970, 1, 1), loaded),  # bad_time
        (1, 1, 3.0, ts(2020, 1, 3), loaded),  # bad_time: after arrival
        (1, 2, 2.0, ts(2020, 1, 1), loaded),
        (1, 2, 4.0, ts(2020, 1, 1, 12), loaded),  # later version wins
        (1, 2, 4.0, ts(2020, 1, 1, 12), loaded),  # exact repeat
        (1, 3, 1.0, ts(2020, 1, 1), ts(2020, 1, 5)),  # same rated_at, later arrival wins
        (1, 3, 5.0, ts(2020, 1, 1), ts(2020, 1, 4)),
        (1, 4, 2.5, ts(2020, 1, 1), loaded),  # full tie: the higher rating wins
        (1, 4, 3.5, ts(2020, 1, 1), loaded),
        (2**31 - 1, 2**31 - 1, 0.5, ts(2000, 1, 1), loaded),  # edge values are good
    ]
    raw = spark.createDataFrame(rows, RATINGS_SCHEMA)
    reasons = [r["reason"] for r in ingest.quarantine_ratings(raw).orderBy(F.monotonically_increasing_id()).collect()]
    assert reasons == [
        "null_user", "null_user", "bad_user", "bad_user", "null_movie", "bad_movie",
        "null_rating", "null_rating", "bad_rating", "bad_rating", "bad_time", "bad_time", "bad_time",
    ]
    clean = {(r["user_id"], r["movie_id"]): r["rating"] for r in ingest.clean_ratings(raw).collect()}
    assert clean == {(1, 2): 4.0, (1, 3): 1.0, (1, 4): 3.5, (2**31 - 1, 2**31 - 1): 0.5}
    quarantined_nan = ingest.quarantine_ratings(raw).filter(F.isnan("rating")).count()
    assert quarantined_nan == 1


def test_catalogue_cleaning(spark):
    rows = [
        (10, None, "Drama"),
        (10, "  Beta, The (1999) ", "comedy | drama |"),
        (10, "Alpha (1999)", None),
        (20, 'Say "Gamma", Now (2001)', "(no genres listed)"),
        (30, "   ", "Sci-Fi|sci-fi|IMAX|Indie"),
        (-1, "Bad id", "Drama"),
    ]
    raw = spark.createDataFrame(rows, MOVIES_SCHEMA)
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in ingest.clean_catalogue(raw).collect()}
    assert got == {
        10: ("Alpha (1999)", []),
        20: ('Say "Gamma", Now (2001)', []),
        30: (None, ["IMAX", "Indie", "Sci-Fi"]),
    }
    assert [r["movie_id"] for r in ingest.quarantine_movies(raw).collect()] == [-1]


def test_tag_normalisation_meets_variants(spark):
    nfc = unicodedata.normalize("NFC", "café noir")
    nfd = unicodedata.normalize("NFD", "café noir")
    assert nfc != nfd
    t0 = ts(2020, 1, 1)
    rows = [
        (1, 5, nfc, t0),
        (1, 5, nfd, ts(2020, 1, 2)),
        (1, 5, "  CAFÉ   noir!! ", ts(2019, 12, 31)),
        (1, 5, "", t0),
        (1, 5, None, t0),
        (1, 5, " !! ", t0),
        (2, 5, "Dark Humor", t0),
        (2, 5, "dark humor", t0),
    ]
    tags = ingest.clean_tags(spark.createDataFrame(rows, TAGS_SCHEMA))
    got = {(r["user_id"], r["tag"]): (r["times"], r["first_at"]) for r in tags.collect()}
    assert got == {
        (1, nfc): (3, dt.datetime(2019, 12, 31)),
        (2, "dark humor"): (2, dt.datetime(2020, 1, 1)),
    }


def test_sessions_cross_midnight_and_share_equal_times(spark):
    rows = [
        (1, 1, 3.0, ts(2020, 1, 1, 23, 50)),
        (1, 2, 3.0, ts(2020, 1, 2, 0, 10)),  # 20 minutes later, next day: same session
        (1, 3, 3.0, ts(2020, 1, 2, 0, 40)),  # exactly 30 minutes: same session
        (1, 4, 3.0, ts(2020, 1, 2, 1, 10, 0, 1)),  # just over 30 minutes: new session
        (1, 5, 3.0, ts(2020, 1, 2, 1, 10, 0, 1)),  # equal time: same session
        (1, 6, 3.0, ts(2020, 1, 9)),  # days of silence: new session
        (2, 1, 3.0, ts(2020, 1, 1)),
    ]
    r = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    got = sorted((s["user_id"], s["session_no"], s["ratings"], s["movies"]) for s in history.rating_sessions(r).collect())
    assert got == [(1, 1, 3, 3), (1, 2, 2, 2), (1, 3, 1, 1), (2, 1, 1, 1)]


def test_unseen_ranking_breaks_ties_by_lower_id(spark):
    users = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [1.0])], "user_id bigint, features array<double>")
    movies = spark.createDataFrame(
        [(m, [1.0 if m in (4, 7, 9) else 0.5]) for m in range(1, 10)], "movie_id bigint, features array<double>"
    )
    seen = spark.createDataFrame(
        [(1, 4)] + [(2, m) for m in range(1, 10)],
        "user_id bigint, movie_id bigint",
    )
    got = {}
    for r in factors.top_k_unseen(users, movies, seen, 3).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"]))
    assert sorted(got[1]) == [(1, 7), (2, 9), (3, 1)]
    assert 2 not in got  # rated every movie
    assert sorted(got[3]) == [(1, 4), (2, 7), (3, 9)]
    top = {(r["user_id"], r["rank"]): r["movie_id"] for r in factors.top_k_all_users(users, movies, 2).collect()}
    assert top[(2, 1)] == 4 and top[(2, 2)] == 7
