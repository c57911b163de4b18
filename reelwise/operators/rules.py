"""Market-basket analysis over same-day ratings, and rule-based recommendations.

A basket is the set of movies one user rated on one UTC day.  Frequent sets
come from MLlib's parallel FP-growth; a set is frequent when it is contained
in at least ceil(min_support x N) of the N baskets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.timeparts import utc_date
from reelwise.operators.ingest import CLEAN_TABLES_CTE
from reelwise.operators.topk import top_k_per_group

DEFAULT_MIN_SUPPORT = 0.005
DEFAULT_MIN_CONFIDENCE = 0.1


def daily_baskets(ratings: DataFrame) -> DataFrame:
    """(user_id, day, items): the distinct movies each user rated on each UTC day."""
    return ratings.groupBy("user_id", utc_date("rated_at").alias("day")).agg(F.collect_set("movie_id").alias("items"))


def fit_baskets(
    baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> FPGrowthModel:
    """Fit parallel FP-growth on the baskets' item sets with the given support and confidence."""
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets.select("items"))


def frequent_sets(model: FPGrowthModel, n_baskets) -> DataFrame:
    """items (sorted ascending), support_count and support = support_count / N."""
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").alias("support_count"),
        (F.col("freq") / n_baskets).alias("support"),
    )


def association_rules(model: FPGrowthModel) -> DataFrame:
    """Rules A -> c with confidence, lift and support; A sorted ascending, c a single movie."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def recommend_by_rules(ratings: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """Consequents of rules whose whole antecedent the user rated, scored by best confidence.

    A rule applies to a user when every antecedent movie is among the user's
    ratings (counted by joining the exploded antecedents) and the consequent
    is not.
    """
    ante = rules.select(
        "antecedent", "consequent", "confidence", F.size("antecedent").alias("n"),
        F.explode("antecedent").alias("movie_id"),
    )
    applies = (
        ratings.select("user_id", "movie_id")
        .join(ante, "movie_id")
        .groupBy("user_id", "antecedent", "consequent", "confidence", "n")
        .agg(F.count(F.lit(1)).alias("matched"))
        .filter(F.col("matched") == F.col("n"))
        .select("user_id", F.col("consequent").alias("movie_id"), "confidence")
    )
    unseen = applies.join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    scored = unseen.groupBy("user_id", "movie_id").agg(F.max("confidence").alias("score"))
    return top_k_per_group(scored, ["user_id"], [F.desc("score"), F.asc("movie_id")], k).select(
        "user_id", "rank", "movie_id", "score"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tests; see ``ingest.CLEAN_TABLES_CTE``.
# It counts sets of up to three movies, which is complete whenever no set of
# three is frequent (then, by the Apriori property, no larger set is either).

_FREQUENT_SETS_CTE = """
, b AS (SELECT user_id, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS d, movie_id FROM clean),
nb AS (SELECT count(*) AS n, ceil(0.005 * count(*)) AS need FROM (SELECT DISTINCT user_id, d FROM b)),
s1 AS (SELECT movie_id, count(*) AS c FROM b GROUP BY movie_id HAVING count(*) >= (SELECT need FROM nb)),
fb AS (SELECT * FROM b WHERE movie_id IN (SELECT movie_id FROM s1)),
s2 AS (
  SELECT x.movie_id AS m1, y.movie_id AS m2, count(*) AS c
  FROM fb x JOIN fb y ON x.user_id = y.user_id AND x.d = y.d AND x.movie_id < y.movie_id
  GROUP BY ALL HAVING count(*) >= (SELECT need FROM nb)
),
s3 AS (
  SELECT x.movie_id AS m1, y.movie_id AS m2, z.movie_id AS m3, count(*) AS c
  FROM fb x JOIN fb y ON x.user_id = y.user_id AND x.d = y.d AND x.movie_id < y.movie_id
            JOIN fb z ON x.user_id = z.user_id AND x.d = z.d AND y.movie_id < z.movie_id
  GROUP BY ALL HAVING count(*) >= (SELECT need FROM nb)
),
fs AS (
  SELECT [movie_id] AS items, c FROM s1
  UNION ALL SELECT [m1, m2], c FROM s2
  UNION ALL SELECT [m1, m2, m3], c FROM s3
),
rules AS (
  SELECT list_filter(s.items, lambda x: x <> cons) AS antecedent, cons AS consequent,
         s.c / a.c AS confidence, (s.c / a.c) / (one.c / (SELECT n FROM nb)) AS lift,
         s.c / (SELECT n FROM nb) AS support
  FROM (SELECT items, c, unnest(items) AS cons FROM fs WHERE len(items) >= 2) s
  JOIN fs a ON a.items = list_filter(s.items, lambda x: x <> cons)
  JOIN fs one ON one.items = [cons]
  WHERE s.c / a.c >= 0.1
)
"""

FREQUENT_MOVIE_SETS_SQL = CLEAN_TABLES_CTE + _FREQUENT_SETS_CTE + """
SELECT items, c AS support_count, c / (SELECT n FROM nb) AS support FROM fs
"""

ASSOCIATION_RULES_SQL = CLEAN_TABLES_CTE + _FREQUENT_SETS_CTE + "SELECT * FROM rules"

RECOMMEND_BY_RULES_SQL = CLEAN_TABLES_CTE + _FREQUENT_SETS_CTE + """
, ante AS (SELECT antecedent, consequent, confidence, unnest(antecedent) AS movie_id FROM rules),
applies AS (
  SELECT c.user_id, a.antecedent, a.consequent, any_value(a.confidence) AS confidence
  FROM clean c JOIN ante a USING (movie_id)
  GROUP BY c.user_id, a.antecedent, a.consequent HAVING count(*) = len(a.antecedent)
),
sc AS (
  SELECT user_id, consequent AS movie_id, max(confidence) AS score FROM applies p
  WHERE NOT EXISTS (SELECT 1 FROM clean x WHERE x.user_id = p.user_id AND x.movie_id = p.consequent)
  GROUP BY ALL
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, movie_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rk FROM sc)
WHERE rk <= 10
"""
