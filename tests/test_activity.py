"""Genre statistics keep few rows for each rating."""

from reelwise.operators import activity


def test_genre_stats_do_not_multiply_ratings_by_what_is_counted(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0), (1, 20, 3.0), (2, 10, 5.0), (3, 30, 1.0), (3, 99, 2.0)], "user_id long, movie_id long, rating double"
    )
    catalogue = spark.createDataFrame(
        [(10, "A", ["Action", "Drama"]), (20, "B", ["Action"]), (30, "C", ["Drama"]), (40, "D", ["War"])],
        "movie_id long, title string, genres array<string>",
    )
    stats = activity.genre_rating_stats(ratings, catalogue)
    assert {tuple(r) for r in stats.collect()} == {("Action", 3, 4.0, 2, 2), ("Drama", 3, 10 / 3, 3, 2)}
    # Spark expands every row once for each distinct count that shares an aggregation.
    assert "Expand" not in stats._jdf.queryExecution().optimizedPlan().toString()
