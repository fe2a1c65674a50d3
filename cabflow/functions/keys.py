"""Surrogate trip key: SHA-256 over text fields joined by a separator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def float_text(col: Column) -> Column:
    """Shortest decimal text of a 32-bit float, always in plain notation with a point.

    Spark's float-to-string gives the shortest digits but switches to scientific
    notation below 1e-3 and from 1e7 up ("1.0E7"); those cases are expanded here
    with string functions so the whole key stays JVM-side.
    """
    f = col.cast("float")
    s = f.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mant, r"[-.]", "")
    # From 1e7 up a float is a whole number. Java's digits are not always the
    # shortest there, so take the fewest significant digits (1 to 9) whose
    # rounding reads back as the same float.
    # An array function tries them, as nine written-out expressions would make the method that
    # Spark generates for a row too large for the JVM to compile.
    mag = F.floor(F.log10(F.abs(f.cast("double"))))

    def rounded(digit: Column) -> Column:
        unit = F.pow(F.lit(10.0), mag - (digit - F.lit(1)))
        return F.round(f.cast("double") / unit) * unit

    candidates = F.transform(F.array(*[F.lit(k) for k in range(1, 10)]), rounded)
    fitting = F.filter(candidates, lambda r: r.cast("float") == f)
    shortest = F.get(fitting, F.lit(0)).try_cast("decimal(38,0)").cast("string")
    java_big = F.when(
        F.length(digits) <= exp + F.lit(1),
        F.concat(F.rpad(digits, exp + F.lit(1), "0"), F.lit(".0")),
    ).otherwise(F.concat(F.left(digits, exp + F.lit(1)), F.lit("."), F.right(digits, F.length(digits) - exp - F.lit(1))))
    big = F.coalesce(F.concat(F.regexp_replace(shortest, "-", ""), F.lit(".0")), java_big)
    # Below 1e-3: zeros after the point, then the significant digits.
    trimmed = F.regexp_replace(digits, "0+$", "")
    small = F.concat(F.lit("0."), F.lpad(trimmed, F.length(trimmed) - exp - F.lit(1), "0"))
    plain = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return F.when(s.contains("E"), plain).otherwise(s)


def surrogate_key(*cols: Column, sep: str = KEY_SEPARATOR) -> Column:
    """Lowercase hex SHA-256 of the text fields joined by ``sep``; NULL fields are skipped."""
    return F.sha2(F.concat_ws(sep, *[c.cast("string") for c in cols]), 256)


def trip_key(
    vendor: Column,
    pickup: Column,
    pickup_location: Column,
    dropoff: Column,
    dropoff_location: Column,
    passengers: Column,
    total_amount: Column,
) -> Column:
    """The trip key: vendor label, pickup time and zone, dropoff time and zone,
    passenger count and the float total, in that order."""
    return surrogate_key(
        vendor,
        F.date_format(pickup, KEY_TIME_FORMAT),
        pickup_location,
        F.date_format(dropoff, KEY_TIME_FORMAT),
        dropoff_location,
        passengers,
        float_text(total_amount),
    )
