"""Adjusted means and the dense core against plain versions, on made-up ratings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelwise.operators.core import core_ratings
from reelwise.operators.offsets import adjusted_movie_means

SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp"


def made_up_ratings(seed, users=60, movies=40, n=500):
    draw = random.Random(seed)
    pairs = sorted({(int(draw.random() ** 2 * users), int(draw.random() ** 2 * movies)) for _ in range(n)})
    return [(u, m, draw.randrange(1, 11) / 2, None) for u, m in pairs]


def test_adjusted_means_are_at_the_minimum(spark):
    rows = [*made_up_ratings(1), (900, 900, 5.0, None), (901, 901, 0.5, None), (901, 902, 1.0, None)]
    users, movies = ({x: i for i, x in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    mean = np.mean([r[2] for r in rows])
    # The minimum solves one linear equation per user and movie.
    size = len(users) + len(movies)
    a, b = np.zeros((size, size)), np.zeros(size)
    for u, m, rating, _ in rows:
        i, j = users[u], len(users) + movies[m]
        a[i, i] += 1.1
        a[j, j] += 1.1
        a[i, j] += 1
        a[j, i] += 1
        b[[i, j]] += rating - mean
    best = np.linalg.solve(a, b)
    got = {r["movie_id"]: r for r in adjusted_movie_means(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(movies)
    for m, i in movies.items():
        mine = [r[2] for r in rows if r[1] == m]
        assert got[m]["ratings"] == len(mine) and got[m]["mean_rating"] == pytest.approx(np.mean(mine))
        assert got[m]["adjusted_mean"] == pytest.approx(mean + best[len(users) + i], abs=2e-5)


@pytest.mark.parametrize("k", [1, 4, 9, 50])
def test_core_is_the_largest_dense_set(spark, k):
    rows = left = made_up_ratings(2)
    while True:
        users, movies = [r[0] for r in left], [r[1] for r in left]
        kept = [r for r in left if users.count(r[0]) >= k and movies.count(r[1]) >= k]
        if len(kept) == len(left):
            break
        left = kept
    assert sorted(tuple(r) for r in core_ratings(spark.createDataFrame(rows, SCHEMA), k).collect()) == left


def test_empty_ratings(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert core_ratings(none).count() == 0 and adjusted_movie_means(none).count() == 0
