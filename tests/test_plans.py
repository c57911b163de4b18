"""The physical plans use the strategies the operators are designed around."""

from __future__ import annotations

import contextlib
import io

from reelwise.plans import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_current_ratings_use_hash_aggregation(spark, sf0001):
    plan = plan_of(jobs.load_clean_ratings(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_global_top_k_is_a_distributed_partial_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(jobs.popular_movies(spark, sf0001))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan_of(jobs.top_movies_per_genre(spark, sf0001))


def test_single_user_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(jobs.user_rating_history(spark, sf0001))
    assert "EqualTo(user_id,1238)" in plan


def test_catalogue_jobs_read_only_catalogue_columns(spark, sf0001):
    plan = plan_of(jobs.movie_title_parts(spark, sf0001))
    assert "ReadSchema: struct<movie_id:bigint,title:string,genres:string>" in plan
    assert "rating" not in plan
