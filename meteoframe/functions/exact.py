"""Order-independent sums and means of doubles.

A double sum depends on the order rows are added in, so the same statistic
can differ in its last bits between runs, partitionings or micro-batch
boundaries -- enough to split a tie in a rank.  These aggregates add the
values as decimals (each double's shortest decimal form, 8 fractional
digits), which is exact and associative, and return a double.  What a decimal
cannot hold, further digits and values from 1e18 on, is added as doubles
beside it; for ordinary measurements that part is zero.  NaN is kept apart:
any NaN makes the sum or mean NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(26,8)"
LARGEST_DECIMAL = 1e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c) -> Column:
    """The value as a decimal; zero from 1e18 on, NULL for NULL and NaN."""
    x = _col(c)
    return F.when(F.isnan(x), None).when(F.abs(x) >= LARGEST_DECIMAL, F.lit(0).cast(DECIMAL)).otherwise(x.cast(DECIMAL))


def beyond_decimal(c) -> Column:
    """What :func:`as_decimal` leaves out of the value; NULL for NULL and NaN."""
    return F.when(~F.isnan(_col(c)), _col(c) - as_decimal(c).cast("double"))


def nan_count(c) -> Column:
    return F.count_if(F.isnan(_col(c)))


def decimal_sum(c) -> Column:
    return F.sum(as_decimal(c))


def rest_sum(c) -> Column:
    """Sum of what the decimals of :func:`decimal_sum` leave out."""
    return F.sum(beyond_decimal(c))


def whole(total: Column, rest: Column) -> Column:
    """A decimal ``total`` and the ``rest`` beside it as one double."""
    return total.cast("double") + rest


def finish_sum(total: Column, nans: Column) -> Column:
    """Double result of a decimal ``total``; NaN when ``nans`` > 0."""
    return F.when(nans > 0, F.lit(float("nan"))).otherwise(total.cast("double"))


def finish_mean(total: Column, n: Column, nans: Column) -> Column:
    """Double mean from a decimal ``total`` over ``n`` non-NULL values: the
    exact total is rounded to a double once, then divided by the count."""
    return F.when(nans > 0, F.lit(float("nan"))).otherwise(F.try_divide(total.cast("double"), n))


def exact_sum(c) -> Column:
    """Sum skipping NULL (NULL when all are NULL), NaN if any value is NaN."""
    return finish_sum(whole(decimal_sum(c), rest_sum(c)), nan_count(c))


def exact_avg(c) -> Column:
    """Mean skipping NULL (NULL when all are NULL), NaN if any value is NaN."""
    return finish_mean(whole(decimal_sum(c), rest_sum(c)), F.count(_col(c)), nan_count(c))
