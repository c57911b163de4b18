"""The incremental merge equals a one-shot ingest, whatever the batching and stops."""

from __future__ import annotations

from reelwise.operators import ingest
from reelwise.plans import incremental
from reelwise.sources.tables import read_raw_ratings
from tests.compare import assert_same_rows


def test_incremental_matches_ingest_after_stops(spark, sf0001, tmp_path):
    raw = read_raw_ratings(spark, sf0001)
    target = str(tmp_path / "ratings")
    incremental.apply_batches(spark, raw, target, days_per_commit=400, max_commits=2)
    folders, applied = incremental.committed_state(spark, target)
    assert list(folders) == [1, 2] and len(applied) == 800
    incremental.apply_batches(spark, raw, target, days_per_commit=900)
    incremental.apply_batches(spark, raw, target, days_per_commit=900)
    assert_same_rows(incremental.read_target(spark, target), ingest.clean_ratings(raw).collect())


def test_incremental_job_matches_ingest(spark, sf001, duck001):
    assert_same_rows(incremental.incremental_ratings_merge(spark, sf001), duck001.sql(ingest.INGEST_RATINGS_SQL))


def test_rows_that_land_later_on_an_applied_day_are_merged(spark, sf0001, tmp_path):
    raw = read_raw_ratings(spark, sf0001)
    target = str(tmp_path / "ratings")
    incremental.apply_batches(spark, raw.filter("hour(loaded_at) < 12"), target, days_per_commit=5000)
    incremental.apply_batches(spark, raw, target, days_per_commit=5000)
    assert_same_rows(incremental.read_target(spark, target), ingest.clean_ratings(raw).collect())


def test_a_commit_rewrites_few_buckets(spark, sf0001, tmp_path, monkeypatch):
    """Over more commits than compaction turns, results stay right and each commit is small."""
    monkeypatch.setattr(incremental, "TURNS", 4)
    raw = read_raw_ratings(spark, sf0001)
    target = str(tmp_path / "ratings")
    incremental.apply_batches(spark, raw, target, days_per_commit=170)
    folders, _ = incremental.committed_state(spark, target)
    assert len(folders) > incremental.TURNS + 3
    assert_same_rows(incremental.read_target(spark, target), ingest.clean_ratings(raw).collect())
    last = spark.read.parquet(folders[len(folders)]).count()
    assert last < incremental.read_target(spark, target).count() / 2


def test_a_stopped_commit_is_ignored(spark, sf0001, tmp_path):
    raw = read_raw_ratings(spark, sf0001)
    target = str(tmp_path / "ratings")
    incremental.apply_batches(spark, raw, target, days_per_commit=2000, max_commits=1)
    # What a merge leaves that stops before its record: a folder that nothing names.
    spark.createDataFrame([(1, 1, 5.0, 3)], "user_id long, movie_id long, rating double, bucket int").write.parquet(f"{target}/commits/2-stopped")
    incremental.apply_batches(spark, raw, target, days_per_commit=2000)
    assert_same_rows(incremental.read_target(spark, target), ingest.clean_ratings(raw).collect())
