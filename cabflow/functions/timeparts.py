"""Date, time and money expressions shared by cleaning and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly files of yellow trips are named yellow_tripdata_YYYY-MM.parquet; files of other kinds
# have other columns and rules.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"


def file_month(source_file: Column) -> Column:
    """First day of the month named in a landed file name, as a DATE (NULL if the
    name is not that of a yellow trip file).

    Fixed-position string functions and a plain cast, not a regular expression or a date
    pattern: the month is derived for every raw row.
    """
    ym = F.substring(source_file, -(7 + len(FILE_SUFFIX)), 7)
    size = len(FILE_PREFIX) + 7 + len(FILE_SUFFIX)
    yellow = source_file.startswith(FILE_PREFIX) & source_file.endswith(FILE_SUFFIX) & (F.length(source_file) == size)
    dashed = F.substring(ym, 5, 1) == "-"
    return F.when(yellow & dashed, F.concat(ym, F.lit("-01")).try_cast("date"))


def month_end(month: Column) -> Column:
    """Exclusive end bound of a month that starts at ``month``."""
    return F.add_months(month, 1)


def utc_instant(ts: Column) -> Column:
    """Read a UTC wall-clock TIMESTAMP_NTZ as an instant.

    The jobs run with ``spark.sql.session.timeZone=UTC`` (see ``cabflow.session``),
    under which this cast keeps the wall clock unchanged.
    """
    return ts.cast("timestamp")


def duration_minutes(start: Column, end: Column) -> Column:
    """Difference of whole epoch seconds, in minutes; fractional and possibly negative."""
    return (F.unix_seconds(utc_instant(end)) - F.unix_seconds(utc_instant(start))) / F.lit(60.0)


def weekday_name(ts: Column, tz: str = "UTC") -> Column:
    """Full English weekday name of a UTC instant shown in time zone ``tz``."""
    local = ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)
    return F.date_format(local, "EEEE")


def hour_of_day(ts: Column, tz: str = "UTC") -> Column:
    """Hour 0 to 23 of a UTC instant shown in ``tz``."""
    local = ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)
    return F.hour(local)


def hour_bucket(ts: Column, width: int = 2) -> Column:
    """Index of the ``width``-hour band of the UTC hour: floor(hour / width)."""
    return F.floor(F.hour(ts) / F.lit(width)).cast("int")


def bucket_label(bucket: Column, width: int = 2) -> Column:
    """Text '<b*width> - <(b+1)*width>' without zero padding."""
    return F.concat((bucket * width).cast("string"), F.lit(" - "), ((bucket + 1) * width).cast("string"))


def round_money(col: Column) -> Column:
    """Round to 2 decimals, ties to even, on the double value."""
    return F.bround(col.cast("double"), 2)
