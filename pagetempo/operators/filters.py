"""Filter helpers and control over predicate pushdown."""

import functools
import heapq
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, lit, struct

MAX_CELLS, MAX_RANGES = 4000, 12


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this keeps NaN and is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def key_range_predicate(keys_df: DataFrame, key: str, width: int) -> Column:
    """Build a predicate of a few ranges that cover all the given integer keys, for data skipping.

    Apply it as a pre-filter before the exact join. Keys are grouped into buckets of size `width`, and the ranges
    exclude the largest gaps between buckets. If there are too many buckets, the predicate matches every row.
    """
    buckets = (
        keys_df.groupBy(floor(col(key) / width))
        .agg(F.min(key), F.max(key))
        .take(MAX_CELLS + 1)
    )
    if not buckets or len(buckets) > MAX_CELLS:
        return lit(bool(buckets))
    _, lows, highs = zip(*sorted(buckets))
    gaps = sorted(
        heapq.nlargest(
            MAX_RANGES - 1, zip(highs, lows[1:]), key=lambda gap: gap[1] - gap[0]
        )
    )
    bounds = [lows[0], *(bound for gap in gaps for bound in gap), highs[-1]]
    return functools.reduce(
        operator.or_, map(col(key).between, bounds[::2], bounds[1::2])
    )


def block_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given columns by passing them through a generator. Rows are unchanged.

    Pushdown is not always beneficial. It inlines the column's expression, which repeats work and can make the
    generated code too large for the JVM to compile. It can also prevent two plan branches from reusing their input.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *df.columns
    )
