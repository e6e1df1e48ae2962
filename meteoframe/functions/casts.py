"""Safe casts from landed text to typed columns.

Every cast returns NULL instead of failing, so one bad reading never stops a
load.  The accepted text is pinned down with a regular expression first:
Spark's own string casts are more permissive than the staging rules (they
read ``1d`` or ``Infinity`` as doubles and ``2026`` as a timestamp).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Local wall-clock time with minutes, optionally seconds.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_double(c) -> Column:
    """Text to double: surrounding spaces ignored, 'nan' in any case gives NaN,
    anything that is not decimal or exponent notation gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")).when(
        F.lower(t) == "nan", F.lit(float("nan"))
    )


def safe_whole(c) -> Column:
    """Text to bigint: parsed as a decimal number and rounded half away from
    zero ('64.5' -> 65, '-64.5' -> -65); NaN or unparseable text gives NULL."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,0)").try_cast("bigint")
    )


def safe_timestamp(c) -> Column:
    """'YYYY-MM-DDTHH:MM[:SS]' to a zoneless timestamp; impossible dates and
    any other text give NULL."""
    t = _col(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def local_date(c) -> Column:
    """Calendar date of a zoneless timestamp, as written (no zone shift)."""
    return _col(c).cast("date")


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal for a naive ``datetime`` (NULL for None).

    ``F.lit(datetime)`` makes a zoned timestamp from the Python process's
    local zone, and casting it to a zoneless one renders it in the Spark
    session zone; going through the ISO text keeps the wall-clock value
    whatever either zone is.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
