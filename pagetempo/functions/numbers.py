"""Numeric expressions that preserve precision and do not raise on edge-case values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    pmod,
    signum,
    sort_array,
    when,
)

# Half-width of a 95% confidence interval, in standard errors.
Z_SCORE_95 = 1.96


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def nearest_rank(count: Column, percent: int) -> Column:
    """Return the 1-based rank of a percentile among `count` sorted values: ceil(percent * count / 100)."""
    return call_function("div", count * percent + 99, lit(100))


def log_bucket(value: Column | str, buckets_per_doubling: int) -> Column:
    """Map finite values to non-decreasing bucket indices, with `buckets_per_doubling` buckets per power of two."""
    min_exponent = -1075
    magnitude = floor((log2(F.abs(value)) - min_exponent) * buckets_per_doubling)
    return coalesce(signum(value).cast("long") * magnitude, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts independently of row order, so that reruns give bit-identical results.

    Amounts are summed as decimals. Values that cannot be cast to decimal, such as NaN, are summed as doubles.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    decimal_amount = amount.try_cast("decimal(24,9)")
    decimal_sum = F.sum(decimal_amount).cast("double")
    fallback_sum = F.sum(when(decimal_amount.isNull(), amount))
    return coalesce(decimal_sum + fallback_sum, decimal_sum, fallback_sum)


def array_percentile(values: Column, percent: int) -> Column:
    """Return the nearest-rank percentile of a small array, or null if it is empty."""
    return get(
        sort_array(values), nearest_rank(array_size(values), percent).cast("int") - 1
    )


def array_median(values: Column) -> Column:
    return array_percentile(values, 50)
