"""CSV readers with declared schemas, and a quarantine with line numbers.

Types are never inferred: each column is parsed as declared, and a field that
does not parse never fails the job or changes the column's type.

Files are read as lines, which Spark splits over many tasks however large a file
is.  Two things about a line depend on all lines before it: its number, and
whether it starts a record, as quoted fields may hold line breaks.  Both follow
from sums over the file.  A line starts a record if an even number of quotes
stands before it.  So one small row for each part of a file, with its numbers of
lines and quotes, is enough to number the lines and records of all parts at
once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.session import fresh_folder
from reelwise.sources.releases import Release
from reelwise.sources.storage import write_and_read
from reelwise.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA

# Timestamps in rating files: ISO-8601 UTC with microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV header names of the catalogue and rating files, in file order.
MOVIES_CSV_HEADER = ["movieId", "title", "genres"]
RATINGS_CSV_HEADER = ["userId", "movieId", "rating", "timestamp", "loaded"]

#: One field: quoted, with inner quotes doubled, or bare.
FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
NEEDS_QUOTES = r'^$|[,"\n\r]|^\s|\s$'


@dataclass
class CsvRead:
    """Parsed rows, and rejected records with file, line_no, record and reason."""

    rows: DataFrame
    rejects: DataFrame


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, line_no, quotes_before, line) of every line of the CSV files at ``path``.

    Lines end in a line feed.  ``quotes_before`` counts the double quotes in all
    earlier lines of the file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        F.regexp_count("value", F.lit('"')).cast("long").alias("quotes"),
    )
    lines = write_and_read(spark, lines, fresh_folder(spark, "csv_lines"))
    parts = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("lines"), F.sum("quotes").alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "file",
        "block",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_of_parts_before"),
    )
    inside = Window.partitionBy("file", "block").orderBy("place")
    quotes = F.coalesce(F.sum("quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        lines.withColumn("number", F.row_number().over(inside))
        .withColumn("quotes_inside", quotes)
        .join(offsets, ["file", "block"])
        .select(
            "file",
            "block",
            (F.col("lines_before") + F.col("number")).alias("line_no"),
            (F.col("quotes_of_parts_before") + F.col("quotes_inside")).alias("quotes_before"),
            "line",
        )
    )


def records(lines: DataFrame) -> DataFrame:
    """(file, line_no, record): lines joined where a quoted field goes on, without the header.

    ``line_no`` is the line on which the record starts.
    """
    opens = F.col("quotes_before") % 2 == 0
    ends = (F.col("quotes_before") + F.regexp_count("line", F.lit('"'))) % 2 == 0
    whole = lines.filter(opens & ends).select("file", "line_no", F.col("line").alias("record"))
    # Few records span lines.  Within a file the lines of one share the number of records that ended before.
    broken = lines.filter(~(opens & ends)).withColumn("opens", opens.cast("int"))
    start = F.sum("opens").over(Window.partitionBy("file").orderBy("line_no"))
    joined = (
        broken.withColumn("start", start)
        .groupBy("file", "start")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
        .select("file", F.col("lines")[0]["line_no"].alias("line_no"), F.array_join("lines.line", "\n").alias("record"))
    )
    return whole.unionByName(joined).filter(F.col("line_no") > 1)


def fields(record: Column) -> Column:
    """The fields of a record as written; NULL where quotes stand in the wrong place."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
    return F.when(F.length(F.array_join(found, ",")) == F.length(record), found)


def field_text(field: Column) -> Column:
    """The text of a field; an empty one without quotes is NULL."""
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).when(field != "", field)


def parsed(text: Column, kind: T.DataType) -> Column:
    """``text`` as the declared type, or NULL."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(text, F.lit(CSV_TIMESTAMP_FORMAT))
    return text.try_cast(kind)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record with its parsed columns, and ``bad``: the columns that don't parse, or NULL if the count is wrong."""
    table = records(numbered_lines(spark, path)).withColumn("fields", fields(F.col("record")))
    texts = [field_text(F.get("fields", F.lit(i))) for i in range(len(schema))]
    values = [parsed(text, field.dataType) for text, field in zip(texts, schema)]
    bad = F.filter(
        F.array(*[F.when(text.isNotNull() & value.isNull(), field.name) for text, value, field in zip(texts, values, schema)]),
        lambda name: name.isNotNull(),
    )
    return table.select(
        "file", "line_no", "record", F.when(F.size("fields") == len(schema), bad).alias("bad"),
        *[value.alias(field.name) for value, field in zip(values, schema)],
    )


def _rejects(table: DataFrame, rejected: Column, reason: Column) -> DataFrame:
    return table.filter(rejected).select("file", "line_no", "record", reason.alias("reason"))


def read_movies_csv(spark: SparkSession, path: str) -> CsvRead:
    """Catalogue CSV (movieId,title,genres) as (movie_id, title, genres).

    A record without exactly three fields (``bad_field_count``) or without a
    whole number as its id (``bad_id``) gives no row and is among the rejects.
    """
    table = _read(spark, path, MOVIES_SCHEMA)
    whole = F.col("movie_id").isNotNull() & F.regexp_like(F.get(fields(F.col("record")), F.lit(0)), F.lit('^"?[+-]?[0-9]+"?$'))
    table = table.withColumn("reason", F.when(F.col("bad").isNull(), "bad_field_count").when(~F.coalesce(whole, F.lit(False)), "bad_id"))
    rows = table.filter(F.col("reason").isNull()).select(*MOVIES_SCHEMA.fieldNames())
    return CsvRead(rows, _rejects(table, F.col("reason").isNotNull(), F.col("reason")))


def read_ratings_csv(spark: SparkSession, path: str) -> CsvRead:
    """Rating CSV (userId,movieId,rating,timestamp,loaded) with the raw rating schema.

    A field that doesn't parse is NULL in its row, which ingest then judges.  Its
    record is among the rejects too, with the names of such columns.
    """
    table = _read(spark, path, RATINGS_SCHEMA)
    wrong = F.coalesce(F.size("bad") > 0, F.lit(True))
    reason = F.coalesce(F.concat(F.lit("bad_"), F.array_join("bad", ",bad_")), F.lit("bad_field_count"))
    return CsvRead(table.select(*RATINGS_SCHEMA.fieldNames()), _rejects(table, wrong, reason))


def load_movies_csv(spark: SparkSession, path: str, catalogue: str, quarantine: str) -> CsvRead:
    """Store the catalogue rows of CSV files and their rejected records; returns both stored tables.

    ``catalogue`` and ``quarantine`` are folders for tables that are published
    anew by each load.
    """
    read = read_movies_csv(spark, path)
    stored = []
    for root, table in ((catalogue, read.rows), (quarantine, read.rejects)):
        release = Release(spark, root, "load")
        stored.append(release.write("table", table))
        release.publish()
    return CsvRead(*stored)


def csv_field(column: Column) -> Column:
    """A value as CSV text: quoted only where needed, empty for NULL."""
    text = column.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text), F.lit(""))


def csv_record(df: DataFrame) -> Column:
    """One CSV record of all columns of ``df``; times as ISO-8601 UTC with microseconds."""
    return F.concat_ws(",", *[
        csv_field(F.date_format(field.name, CSV_TIMESTAMP_FORMAT) if isinstance(field.dataType, T.TimestampType) else F.col(field.name))
        for field in df.schema
    ])


def write_csv(df: DataFrame, path: str, header: list[str]) -> None:
    """Write ``df`` as CSV files at ``path``, each with the given header line."""
    # The lower 33 bits of these ids number the rows of a task, and each task writes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) == 0
    record = csv_record(df)
    df.select(F.when(first, F.concat(F.lit(",".join(header) + "\n"), record)).otherwise(record)).write.text(path)
