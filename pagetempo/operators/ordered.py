"""Ordered window operations for groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    greatest,
    lag,
    lead,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from pagetempo.functions.times import shifted, time_slot
from pagetempo.operators.joins import repartition_with_salt

BLOCKS_PER_SPAN = 60


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top n rows of each group, ranked from 1. Spark applies the limit in each task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add running sums over each group's preceding rows (0 for the first). `columns` maps output to source names.

    `order_by` must be unique within a group. `block` splits the sort order into ranges and must be non-decreasing.
    """
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        block,
        columns,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def with_preceding_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """Like `with_preceding_sums`, but add the maximum over the preceding rows (null for the first row)."""
    return _with_running_aggregate(df, keys, order_by, block, columns, F.max, greatest)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    columns: Mapping[str, str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate at two levels: within each block, and across the per-block totals."""

    def preceding_window(partition_by: Sequence[str], sort_column: str):
        return (
            Window.partitionBy(*partition_by)
            .orderBy(sort_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_keys = ["_block", "_group"]
    salted = repartition_with_salt(
        df.withColumn("_group", struct(*keys)), "_block", zeroifnull(block), ["_group"]
    )
    totals = salted.groupBy(*block_keys).agg(
        *(agg_fn(source).alias(name) for name, source in columns.items())
    )
    offsets = totals.withColumns(
        {
            name: agg_fn(name).over(preceding_window(["_group"], "_block"))
            for name in columns
        }
    )
    running_aggs = {
        name: combine_fn(
            col(name), agg_fn(source).over(preceding_window(block_keys, order_by))
        )
        for name, source in columns.items()
    }
    return salted.join(offsets, block_keys).withColumns(running_aggs).drop(*block_keys)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    column: str,
    alias: str,
) -> DataFrame:
    """Add the value of `column` from the group's previous row as `alias`, equivalent to `lag`.

    `block` splits the sort order into ranges and must be non-null and non-decreasing. The lag is computed within
    each block first. Only the first and last row of each block then enter a window that spans blocks.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    flagged = df.withColumn("_block", block).withColumns(
        {
            alias: lag(column).over(block_window),
            "_opens": lag("_block").over(block_window).isNull(),
            "_closes": lead("_block").over(block_window).isNull(),
        }
    )
    interior_block = when(~col("_opens") & ~col("_closes"), col("_block"))
    boundary_window = Window.partitionBy(*keys, interior_block).orderBy(*order_by)
    lagged = flagged.withColumn(
        alias,
        when(col("_opens"), lag(column).over(boundary_window)).otherwise(col(alias)),
    )
    return lagged.drop("_block", "_opens", "_closes")


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    span: int,
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Replace columns with their rolling sum or maximum over the group's last `span` microseconds, bounds inclusive.

    Keys and timestamps must be non-null, and `span` must be a multiple of `BLOCKS_PER_SPAN`. Spark's sliding
    windows move a whole group to one task and recompute every frame. Instead, time is split into blocks, so a frame
    is a suffix of one block, some full blocks and a prefix of the row's own block. Each row is copied `span` later,
    which moves the suffix into the row's own block, so both prefix and suffix are running aggregates.
    """
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    block_keys = [*keys, "_block"]
    is_shifted = col("_echo") == 1
    exploded = df.select(
        "*",
        posexplode(array(time_column, shifted(time_column, span))).alias(
            "_echo", "_at"
        ),
    )
    exploded = exploded.withColumn("_block", time_slot("_at", span // BLOCKS_PER_SPAN))

    def running_aggs(order_by: Column, condition: Column) -> Column:
        window = Window.partitionBy(*block_keys).orderBy(order_by)
        return struct(
            *(
                f(when(condition, col(name))).over(window).alias(name)
                for name, f in agg_fns.items()
            )
        )

    partial_block_aggs = exploded.withColumns(
        {
            "_head": running_aggs(asc("_at"), ~is_shifted),
            "_tail": running_aggs(desc("_at"), is_shifted),
        }
    )
    full_block_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rangeBetween(1 - BLOCKS_PER_SPAN, -1)
    )
    full_block_aggs = (
        exploded.filter(~is_shifted)
        .groupBy(*block_keys)
        .agg(
            struct(
                *(
                    f(f(name)).over(full_block_window).alias(name)
                    for name, f in agg_fns.items()
                )
            ).alias("_middle")
        )
    )
    segments = {
        name: [col(segment)[name] for segment in ("_tail", "_middle", "_head")]
        for name in agg_fns
    }
    totals = {name: sum(map(zeroifnull, segments[name])) for name in sums}
    totals |= {name: greatest(*segments[name]) for name in maxima}
    return (
        partial_block_aggs.filter(~is_shifted)
        .join(full_block_aggs, block_keys)
        .withColumns(totals)
        .select(*df.columns)
    )
