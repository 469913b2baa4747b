"""Exact percentiles for groups of any size.

pN of n values is the ceil(N * n / 100)-th smallest (nearest rank). Spark's built-in exact percentile holds a whole
group in one task's memory, and with five metrics a group is a fifth of the data. This module keeps groups distributed:

1. equal values are counted before any shuffle;
2. a histogram with logarithmic buckets locates the bucket that contains the target rank;
3. only the distinct values in that bucket are sorted.

Histogram size depends on the range of the values, not on the row count. Buckets get finer with more shuffle
partitions: with 2,000 partitions, values in a bucket are within 0.01% of each other. Values must be finite.
"""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    struct,
    when,
)

from pagetempo.functions.numbers import log_bucket, nearest_rank
from pagetempo.operators.filters import block_pushdown
from pagetempo.operators.joins import (
    join_lookup,
    get_salt_bucket_count,
    repartition_with_salt,
)

COARSE_BUCKETS = 16


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str = "metric_value"
) -> DataFrame:
    """Count the rows for each key and distinct value as `weight`, which is sufficient to compute percentiles."""
    return df.groupBy(*keys, value).agg(count("*").alias("weight"))


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int] = (75,),
    *,
    value: str = "metric_value",
    weighted: bool = False,
    count_as: str = "measurements",
    count_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the keys, value count and requested percentiles (`p75` by default) of each group that has a value.

    Null keys form groups; null values are ignored. If `weighted`, each row represents `weight` equal values.
    `count_where` adds conditional counts, whose conditions may reference the keys and the value.
    """
    conditions = count_where or {}
    weight = F.sum("weight") if weighted else count("*")
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(weight.alias("_weight"))
        .select(struct(*keys).alias("_group"), col(value).alias("_value"), "_weight")
    )
    counts = _repartition_by_fine_bucket(counts)
    histogram = (
        counts.select("*", "_group.*", col("_value").alias(value))
        .groupBy("_group", "_bucket")
        .agg(
            F.sum("_weight").alias("_weight"),
            *(
                F.sum(when(cond, col("_weight")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )
    totals = {count_as: "_weight", **{name: name for name in conditions}}
    ranks = [f"p{percent}" for percent in percents]
    targets = _find_cells_with_ranks(
        _with_ranks(histogram, totals, count_as, percents), ranks, ["_group"], "_bucket"
    )
    return _values_at_ranks(counts, targets, ranks).select("_group.*", *totals, *ranks)


def rolling_percentile(
    counts: DataFrame, keys: Sequence[str], days: int, percent: int = 75
) -> DataFrame:
    """Compute the percentile over each non-empty rolling window of `days` days, keyed by the window's last `day`.

    `counts` is the output of `value_counts` by the keys and `day`. Windows end up to `days - 1` days after the data.
    Only coarse daily histograms are replicated to every overlapping window, not the values. Each window then joins
    only the values in the bucket that contains its percentile.
    """
    rank = f"p{percent}"
    counts = counts.withColumn("_bucket", log_bucket("metric_value", COARSE_BUCKETS))
    daily = counts.groupBy(*keys, "day", "_bucket").agg(
        F.sum("weight").alias("_weight")
    )
    rolling = (
        daily.withColumn("day", explode(window_ends("day", days)))
        .groupBy(*keys, "day", "_bucket")
        .agg(F.sum("_weight").alias("_weight"))
    )
    rolling = _with_ranks(
        rolling,
        {"measurements": "_weight"},
        "measurements",
        [percent],
        group=[*keys, "day"],
    )
    coarse_targets = _find_cells_with_ranks(
        rolling, [rank], [*keys, "day"], "_bucket"
    ).select(
        struct(*keys, "day", "measurements", col(rank).alias("_rank")).alias("_group"),
        *keys,
        "_bucket",
        explode(window_ends(date_sub("day", days - 1), days)).alias("day"),
    )
    # Join fan-out is bounded: each daily bucket matches at most `days` windows.
    candidates = join_lookup(counts, coarse_targets, [*keys, "day", "_bucket"])
    candidates = candidates.select(
        "_group", col("metric_value").alias("_value"), col("weight").alias("_weight")
    )
    candidates = _repartition_by_fine_bucket(candidates)
    histogram = candidates.groupBy("_group", "_bucket").agg(
        F.sum("_weight").alias("_weight")
    )
    targets = _find_cells_with_ranks(
        histogram.withColumn(rank, col("_group._rank")), [rank], ["_group"], "_bucket"
    )
    return (
        _values_at_ranks(candidates, targets, [rank])
        .select("_group.*", rank)
        .drop("_rank")
    )


def window_ends(day: Column | str, days: int) -> Column:
    """Return the end dates of all windows of `days` days that include `day`."""
    return array(*(date_add(day, offset) for offset in range(days)))


def fine_bucket(df: DataFrame, value: str) -> Column:
    """Return an order-preserving bucket ID for a column, fine enough to distribute its values across all tasks."""
    return log_bucket(col(value).cast("double"), get_salt_bucket_count(df))


def _repartition_by_fine_bucket(counts: DataFrame) -> DataFrame:
    """Repartition so that the histogram, the join back to the values and the final sort reuse one shuffle."""
    return repartition_with_salt(
        counts, "_bucket", fine_bucket(counts, "_value"), ["_group"]
    )


def _with_ranks(
    histogram: DataFrame,
    totals: Mapping[str, str],
    count_column: str,
    percents: Sequence[int],
    group: Sequence[str] = ("_group",),
) -> DataFrame:
    """Add the group totals and a column with the target rank of each percentile."""
    group_window = (
        Window.partitionBy(*group)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_totals = histogram.withColumns(
        {name: F.sum(source).over(group_window) for name, source in totals.items()}
    )
    return with_totals.withColumns(
        {
            f"p{percent}": nearest_rank(col(count_column), percent)
            for percent in percents
        }
    )


def _contains_rank(rank: str) -> Column:
    return col(rank).between(1, col("_weight"))


def _find_cells_with_ranks(
    bins: DataFrame, ranks: Sequence[str], keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the bins that contain a target rank, with the ranks made relative to the start of each bin."""
    cumulative = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bins = bins.withColumn(
        "_before", F.sum("_weight").over(cumulative) - col("_weight")
    )
    bins = bins.withColumns({rank: col(rank) - col("_before") for rank in ranks}).drop(
        "_before"
    )
    return bins.filter(functools.reduce(operator.or_, map(_contains_rank, ranks)))


def _values_at_ranks(
    counts: DataFrame, targets: DataFrame, ranks: Sequence[str]
) -> DataFrame:
    """Return one row per group, replacing each rank within a target bucket with the value at that rank."""
    bucket_keys = ["_bucket", "_group"]
    passthrough_columns = [
        name
        for name in targets.columns
        if name not in (*bucket_keys, "_weight", *ranks)
    ]
    matched = _find_cells_with_ranks(
        counts.join(targets.drop("_weight"), bucket_keys), ranks, bucket_keys, "_value"
    )
    # A downstream filter on the keys would be pushed to only one side of the join, preventing exchange reuse.
    matched = block_pushdown(matched, "_group")
    if len(ranks) == 1:
        return matched.select(
            "_group", *passthrough_columns, col("_value").alias(ranks[0])
        )
    rank_values = [
        F.max(when(_contains_rank(rank), col("_value"))).alias(rank) for rank in ranks
    ]
    return matched.groupBy("_group", *passthrough_columns).agg(*rank_values)
