"""CSV records, their line numbers and their quarantine."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math

from reelwise.sources import csv_files
from reelwise.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA

# Invented catalogue lines, some of them damaged.
LINES = """movieId,title,genres
1,"Word, The (1999)",Action
xx,Other (2001),Drama
3,"Two
lines, ""quoted""
(2002)",Drama
4,No genres
5,,""
6,"a","b",c

7," edge ",é
8.0,Half,Drama
9,wrong "quotes",Drama
10,last,Comedy"""


def test_rejects_carry_file_line_and_reason(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(LINES, encoding="utf-8")
    (tmp_path / "more.csv").write_text("movieId,title,genres\n11,x,y\nz11,x,y\n")
    read = csv_files.read_movies_csv(spark, str(tmp_path))
    assert read.rows.count() == 6
    assert sorted(tuple(r) for r in read.rows.collect()) == [
        (1, "Word, The (1999)", "Action"), (3, 'Two\nlines, "quoted"\n(2002)', "Drama"), (5, None, ""), (7, " edge ", "é"),
        (10, "last", "Comedy"), (11, "x", "y"),
    ]
    got = sorted((r["file"].rsplit("/", 1)[1], r["line_no"], r["record"], r["reason"]) for r in read.rejects.collect())
    assert got == [
        ("more.csv", 3, "z11,x,y", "bad_id"),
        ("movies.csv", 3, "xx,Other (2001),Drama", "bad_id"),
        ("movies.csv", 7, "4,No genres", "bad_field_count"),
        ("movies.csv", 9, '6,"a","b",c', "bad_field_count"),
        ("movies.csv", 10, "", "bad_field_count"),
        ("movies.csv", 12, "8.0,Half,Drama", "bad_id"),
        ("movies.csv", 13, '9,wrong "quotes",Drama', "bad_field_count"),
    ]


def test_split_files_keep_line_numbers(spark, tmp_path):
    """Line numbers and records are right when a file is read in many parts."""
    rows = [(i, "break\n" * (i % 3) + f'say "{i}", ' * (i % 5), "g") for i in range(3000)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([("movieId", "title", "genres"), *rows])
    lines = text.getvalue().replace("\n1234,", "\nx1234,").replace("\n2999,", "\n2999,more,")
    (tmp_path / "movies.csv").write_text(lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = csv_files.read_movies_csv(spark, str(tmp_path))
        assert read.rows.count() == 2998
        rejects = {r["reason"]: r["line_no"] for r in read.rejects.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    at = lambda start: lines[: lines.index(start)].count("\n") + 1
    assert rejects == {"bad_id": at("x1234,"), "bad_field_count": at("2999,more")}


def test_written_fields_are_quoted_where_needed(spark, tmp_path):
    rows = [(1, " a", "b "), (2, "", None), (3, 'x"y', "p,q"), (4, "n\nm", "\tt"), (5, "back\\slash", "ü\u2003")]
    table = spark.createDataFrame(rows, MOVIES_SCHEMA)
    csv_files.write_csv(table, str(tmp_path / "out"), csv_files.MOVIES_CSV_HEADER)
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "out").glob("part-*"))
    assert '1," a","b "\n' in text and '2,"",\n' in text and '4,"n\nm","\tt"\n' in text and '5,back\\slash,ü' in text
    read = csv_files.load_movies_csv(spark, str(tmp_path / "out"), str(tmp_path / "cat"), str(tmp_path / "bad"))
    assert sorted(tuple(r) for r in read.rows.collect()) == rows and read.rejects.count() == 0


def test_ratings_that_do_not_parse_are_null(spark, tmp_path):
    # Invented ratings.
    good = "1,2,3.5,2020-01-01T00:00:00.000001Z,2020-01-02T00:00:00.000000Z"
    (tmp_path / "r.csv").write_text(f"userId,movieId,rating,timestamp,loaded\n{good}\n1,x,NaN,soon,\n")
    read = csv_files.read_ratings_csv(spark, str(tmp_path))
    first, second = sorted(read.rows.collect(), key=lambda r: r["movie_id"] is None)
    assert read.rows.schema == RATINGS_SCHEMA and tuple(first)[:3] == (1, 2, 3.5)
    assert first["rated_at"].astimezone(dt.timezone.utc).microsecond == 1
    assert second["movie_id"] is None and math.isnan(second["rating"]) and second["rated_at"] is None
    assert [(r["line_no"], r["reason"]) for r in read.rejects.collect()] == [(3, "bad_movie_id,bad_rated_at")]
