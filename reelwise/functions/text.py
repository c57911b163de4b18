"""Text cleaning: catalogue titles, genre lists and free-text tags."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The standard genre vocabulary of the catalogue, in its canonical spelling.
STANDARD_GENRES = [
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "IMAX", "Musical", "Mystery", "Romance",
    "Sci-Fi", "Thriller", "War", "Western",
]

# The placeholder the catalogue uses for a movie without genres.
NO_GENRES = "(no genres listed)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_title(c) -> Column:
    """Trim a title; a title that is empty after trimming becomes NULL."""
    t = strip_space(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def genre_list(c) -> Column:
    """Parse a raw pipe-separated genre string into a sorted, distinct list.

    Names are trimmed, empty names and the no-genres placeholder dropped, and
    names matching a standard genre ignoring case take its canonical spelling.
    A NULL string gives an empty list.
    """
    canon = F.create_map(*[x for g in STANDARD_GENRES for x in (F.lit(g.lower()), F.lit(g))])
    names = F.transform(F.split(F.coalesce(_col(c), F.lit("")), r"\|"), lambda x: strip_space(x))
    names = F.filter(names, lambda x: (x != "") & (x != NO_GENRES))
    names = F.transform(names, lambda x: F.coalesce(canon[F.lower(x)], x))
    return F.array_sort(F.array_distinct(names))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in for it)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalise_tag(c) -> Column:
    """Normalise a free-text tag so that spelling variants of one tag meet.

    NFC form, lower case, every run of white space as one space, trimmed,
    trailing '!' characters removed and trimmed again.  An empty result is NULL.
    """
    t = F.lower(nfc(_col(c)))
    t = strip_space(F.regexp_replace(t, r"\s+", " "))
    t = strip_space(F.regexp_replace(t, r"!+$", ""))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


# A title ending in "(YYYY)" or "(YYYY-YYYY)"; group 1 is the text before it.
TITLE_YEAR_PATTERN = r"(?s)^(.*)\((\d{4})(?:-(\d{4}))?\)$"


def title_text(c) -> Column:
    """The title without a trailing '(YYYY)' or '(YYYY-YYYY)' and the white space before it."""
    t = _col(c)
    return F.when(
        t.rlike(TITLE_YEAR_PATTERN),
        F.regexp_replace(F.regexp_extract(t, TITLE_YEAR_PATTERN, 1), r"\s+$", ""),
    ).otherwise(t)


def release_year(c) -> Column:
    """The four-digit year a title ends with, or the first year of a trailing range; NULL otherwise."""
    t = _col(c)
    return F.when(t.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(t, TITLE_YEAR_PATTERN, 2).cast("int"))


def end_year(c) -> Column:
    """The second year of a trailing '(YYYY-YYYY)' range; NULL otherwise."""
    t = _col(c)
    y = F.regexp_extract(t, TITLE_YEAR_PATTERN, 3)
    return F.when(t.rlike(TITLE_YEAR_PATTERN) & (y != ""), y.cast("int"))
