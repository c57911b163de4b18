"""Laws of the learned and approximate jobs, which have no exact reference output."""

from __future__ import annotations

import math
import time

import duckdb
from pyspark.sql import functions as F

from reelwise.operators import ingest, rules, sketches
from reelwise.plans import jobs
from reelwise.sources.tables import read_raw_ratings


def test_random_split_laws(spark, sf001):
    r = jobs.load_clean_ratings(spark, sf001)
    s = jobs.random_split_ratings(spark, sf001).cache()
    assert s.count() == r.count()
    held_share = s.filter((F.col("split") == "validation") | F.col("moved")).count() / s.count()
    assert abs(held_share - 1 / 9) <= 0.01
    v = s.filter(F.col("split") == "validation")
    t = s.filter(F.col("split") == "train")
    assert v.join(t.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert v.join(t.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0


def test_sketch_error_bounds(spark, sf001, duck001):
    good = ingest.good_ratings(read_raw_ratings(spark, sf001))
    est = {r["day"]: r for r in sketches.approx_daily_active(good).collect()}
    exact = duck001.sql(
        "SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) d, count(*), count(DISTINCT user_id), "
        "count(DISTINCT movie_id) FROM (" + ingest.CLEAN_TABLES_CTE + " SELECT * FROM good) GROUP BY d"
    ).fetchall()
    assert len(est) == len(exact)
    for d, n, users, movies in exact:
        assert est[d]["rows"] == n
        assert abs(est[d]["users_estimate"] - users) <= 0.05 * users
        assert abs(est[d]["movies_estimate"] - movies) <= 0.05 * movies

    n = good.count()
    shares = {r["movie_id"]: r["c"] / n for r in good.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    hh = {r["movie_id"]: r["share_estimate"] for r in sketches.heavy_hitter_movies(good).collect()}
    assert {m for m, s in shares.items() if s >= 0.01} <= set(hh)
    assert all(shares[m] >= 0.009 and abs(hh[m] - shares[m]) <= 0.001 for m in hh)


def test_quantile_rank_bounds(spark, sf001):
    clean = jobs.load_clean_ratings(spark, sf001)
    q = {r["movie_id"]: r for r in sketches.approx_rating_quantiles(clean).collect()}
    values = {}
    for r in clean.select("movie_id", "rating").collect():
        values.setdefault(r["movie_id"], []).append(r["rating"])
    assert set(q) == {m for m, v in values.items() if len(v) >= 10}
    for m, row in q.items():
        v, n = values[m], len(values[m])
        for target, got in ((0.5, row["median_rating"]), (0.9, row["p90_rating"])):
            assert sum(x < got for x in v) <= (target + 0.01) * n
            assert sum(x <= got for x in v) >= (target - 0.01) * n


def test_frequent_sets_and_rules_against_counting(spark, sf001):
    clean = jobs.load_clean_ratings(spark, sf001)
    baskets = rules.daily_baskets(clean).cache()
    n = baskets.count()
    model = rules.fit_baskets(baskets)
    sets = {tuple(r["items"]): r["support_count"] for r in rules.frequent_sets(model, n).collect()}
    need = math.ceil(0.005 * n)
    con = duckdb.connect()
    rows = [(r["user_id"], str(r["day"]), list(r["items"])) for r in baskets.collect()]
    con.execute("CREATE TABLE b (u BIGINT, d VARCHAR, items BIGINT[])")
    con.executemany("INSERT INTO b VALUES (?, ?, ?)", rows)
    singles = {tuple(k): v for k, v in con.execute(
        f"SELECT [i], count(*) FROM (SELECT unnest(items) i FROM b) GROUP BY i HAVING count(*) >= {need}"
    ).fetchall()}
    pairs = {tuple(k): v for k, v in con.execute(
        "SELECT [x, y], count(*) FROM (SELECT u, d, unnest(items) x FROM b) JOIN (SELECT u, d, unnest(items) y FROM b) "
        f"USING (u, d) WHERE x < y GROUP BY x, y HAVING count(*) >= {need}"
    ).fetchall()}
    expected = {**singles, **pairs}
    assert {k: v for k, v in sets.items() if len(k) <= 2} == expected
    for r in rules.association_rules(model).collect():
        s = tuple(sorted(list(r["antecedent"]) + [r["consequent"]]))
        conf = sets[s] / sets[tuple(r["antecedent"])]
        assert abs(r["confidence"] - conf) < 1e-12 and conf >= 0.1
        assert abs(r["lift"] - conf / (sets[(r["consequent"],)] / n)) < 1e-9


def test_ingest_counts_add_up(spark, sf0001, tmp_path):
    raw = read_raw_ratings(spark, sf0001)
    landing = ingest.land_ratings(spark, raw, str(tmp_path / "landing"))
    c = landing.counts.first()
    assert c["read"] == raw.count()
    assert c["kept"] == spark.read.parquet(landing.clean_path).count()
    assert c["quarantined"] == ingest.quarantine_ratings(raw).count()
    assert c["superseded"] == ingest.good_ratings(raw).count() - c["kept"]


def test_approx_similar_movies_finds_planted_pairs(spark):
    """Made-up raters: movies 1-2 share most raters, 3-4 share half, 5-6 share few."""
    rows = []
    rows += [(u, 1) for u in range(100)] + [(u, 2) for u in range(5, 100)]  # jaccard 0.95
    rows += [(u, 3) for u in range(200, 260)] + [(u, 4) for u in range(230, 290)]  # 30/90 = 0.33
    rows += [(u, 5) for u in range(300, 340)] + [(u, 6) for u in range(336, 376)]  # 4/76 = 0.05
    rows += [(u, 7) for u in range(1, 4)]  # too few raters
    r = spark.createDataFrame([(u, m, 3.0) for u, m in rows], "user_id bigint, movie_id bigint, rating double")
    got = {(x["movie_id"], x["neighbour_id"]): x["jaccard_estimate"] for x in sketches.approx_similar_movies(r).collect()}
    assert got[(1, 2)] == got[(2, 1)] == 95 / 100
    assert all(v >= 0.2 for v in got.values())
    assert not any(7 in k for k in got) and (5, 6) not in got


def test_approx_similar_movies_keeps_hashes_out_of_rows(spark):
    r = spark.createDataFrame([(u, m, 3.0) for u in range(6) for m in (1, 2)], "user_id long, movie_id long, rating double")
    found = sketches.approx_similar_movies(r)
    # Only a movie's bands may become rows: one for each hash of each rating would be 60 times the ratings.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode" not in plan
    assert {tuple(x) for x in found.collect()} == {(1, 2, 1.0), (2, 1, 1.0)}
