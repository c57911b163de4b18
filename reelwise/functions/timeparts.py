"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date``, ``year`` and friends read a TIMESTAMP in the session time
zone.  These helpers work from epoch microseconds instead, so a job gives the
same days and months whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(c) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def utc_year(c) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(c))


def utc_hour_start(c) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def instant(micros: int) -> Column:
    """A timestamp literal given as microseconds since 1970-01-01 00:00:00 UTC."""
    return F.timestamp_micros(F.lit(micros))


def hours_between(later, earlier) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))
