"""Replaying the quarantine: repaired rows merge into the clean ratings, the others stay."""

from __future__ import annotations

from datetime import datetime

from reelwise.operators.ingest import clean_ratings
from reelwise.plans import replay
from reelwise.sources.tables import RATINGS_SCHEMA
from tests.compare import assert_same_rows


def test_replay_matches_reference_sql(spark, sf001, duck001):
    got = replay.replay_quarantine(spark, sf001)
    assert got.count() > 0
    assert_same_rows(got, duck001.sql(replay.REPLAY_QUARANTINE_SQL))


def test_nothing_to_replay(spark, tmp_path):
    root = str(tmp_path / "ratings")
    replay.publish_landing(spark, spark.createDataFrame([], RATINGS_SCHEMA), root)
    assert replay.replay(spark, root, "first").count() == 0
