"""Rendering values as text, independent of the session time zone.

These printers back the hash keys and the prompt text, whose bytes must not
change with Spark settings.  ``date_format`` is avoided on zoneless
timestamps because it goes through the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCIENTIFIC = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_double_text(c) -> Column:
    """Shortest round-trip decimal without exponent, trailing zeros or '.0'.

    47.31 -> '47.31', 13.0 -> '13', -0.5 -> '-0.5', 1e-05 -> '0.00001'.
    Spark prints a double in its shortest round-trip form, switching to an
    exponent below 1e-3 and from 1e7; those values are re-spelled through a
    decimal of the same digits (exact for magnitudes 1e-20 to 1e18, beyond
    which the exponent form is kept).  NaN and infinities print as Spark
    spells them ('NaN', 'Infinity').
    """
    x = _col(c)
    s = x.cast("string")
    widened = x.try_cast("decimal(38,20)").cast("string")
    expanded = F.regexp_replace(F.regexp_replace(widened, "0+$", ""), r"\.$", "")
    return F.when(s.contains("E"), F.coalesce(expanded, s)).otherwise(F.regexp_replace(s, r"\.0$", ""))


def timestamp_millis_text(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' for a zoneless timestamp."""
    s = _col(c).cast("string")
    fraction = F.coalesce(F.substring(s, 21, 9), F.lit(""))
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(fraction, 3, "0"))


def tenths_text(c) -> Column:
    """Round half away from zero to one decimal and print exactly one decimal
    digit, never an exponent and never '-0.0'; NaN prints 'NaN'."""
    x = _col(c)
    # The cast rounds the shortest decimal form of the double half away from
    # zero; a decimal has no negative zero, so -0.04 prints '0.0'.
    printed = x.try_cast("decimal(38,1)").cast("string")
    # Doubles from 1e37 on fit no decimal; they have no fraction to round.
    return F.when(F.isnan(x), F.lit("NaN")).when(x.isNotNull(), F.coalesce(printed, F.format_string("%.1f", x)))


def double_literal_text(c) -> Column:
    """Shortest round-trip text with at least one decimal (47.31, -0.5, 13.0),
    as Python's ``str`` prints a float in ordinary ranges."""
    plain = plain_double_text(c)
    return F.when(
        plain.rlike(r"^-?\d+$"), F.concat(plain, F.lit(".0"))
    ).otherwise(plain)


def python_float_text(c) -> Column:
    """Text of a double as Python's ``str`` prints a float: shortest
    round-trip digits, '.0' on whole values, and scientific notation below
    1e-4 and from 1e16 (mantissa without '.0', exponent of at least two
    digits with its sign, e.g. '1e-05', '1.5e+16')."""
    x = _col(c)
    s = x.cast("string")
    # Spark prints those ranges in exponent form too ('1.0E-5', '1.5E16').
    sci = F.regexp_replace(s, r"\.0E", "E")
    sci = F.regexp_replace(sci, r"E(\d)$", "e+0$1")
    sci = F.regexp_replace(sci, r"E(\d\d+)$", "e+$1")
    sci = F.regexp_replace(sci, r"E-(\d)$", "e-0$1")
    sci = F.regexp_replace(sci, r"E-(\d\d+)$", "e-$1")
    tiny_or_huge = s.contains("E") & ((F.abs(x) < 1e-4) | (F.abs(x) >= 1e16))
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(F.abs(x) == float("inf"), F.when(x > 0, F.lit("inf")).otherwise(F.lit("-inf")))
        .when(tiny_or_huge, sci)
        .otherwise(double_literal_text(x))
    )
