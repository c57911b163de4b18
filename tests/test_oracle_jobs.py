"""Each deterministic job equals its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from reelwise.plans import jobs
from tests.compare import assert_same_rows


SIMILARITY_CASES = [
    ("item_similarity", "ITEM_SIMILARITY_SQL", "similarity"),
    ("user_similarity", "USER_SIMILARITY_SQL", "similarity"),
    ("similar_movies_by_tags", "SIMILAR_MOVIES_BY_TAGS_SQL", "similarity"),
    ("recommend_by_neighbours", "RECOMMEND_BY_NEIGHBOURS_SQL", "neighbours"),
    ("explain_recommendations", "EXPLAIN_RECOMMENDATIONS_SQL", "neighbours"),
    ("serve_recommendations", "SERVE_RECOMMENDATIONS_SQL", "neighbours"),
    ("recommend_by_similar_users", "RECOMMEND_BY_SIMILAR_USERS_SQL", "neighbours"),
]


@pytest.mark.parametrize("name,sql,module", SIMILARITY_CASES, ids=[c[0] for c in SIMILARITY_CASES])
def test_similarity_jobs_match_reference_sql(spark, sf001, duck001, name, sql, module):
    import importlib

    mod = importlib.import_module(f"reelwise.operators.{module}")
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck001.sql(getattr(mod, sql)))


def test_rule_jobs_match_reference_sql(spark, sf001, duck001):
    from reelwise.operators import rules

    assert_same_rows(jobs.frequent_movie_sets(spark, sf001), duck001.sql(rules.FREQUENT_MOVIE_SETS_SQL))
    assert_same_rows(jobs.association_rules(spark, sf001), duck001.sql(rules.ASSOCIATION_RULES_SQL))
    assert_same_rows(jobs.recommend_by_rules(spark, sf001), duck001.sql(rules.RECOMMEND_BY_RULES_SQL))
