"""Joins and per-group aggregates that tolerate skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from pagetempo.operators.filters import block_pushdown
from pagetempo.schema import METRICS

PIECES_PER_TASK, MIN_PIECES = 4, 64
BROADCAST_BYTES, BYTES_PER_ENTRY = 64 * 2**20, 64
ROWS_PER_FILE = 500_000
# Join without a shuffle when both sides are co-partitioned on a subset of the join keys.
CO_PARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Maps the hash of a group of related rows to the ID of their output file.
FileBucketer = Callable[[Column], Column]


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets that keeps each bucket of even the largest group below one task's share."""
    conf = df.sparkSession.conf
    num_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        MIN_PIECES,
        PIECES_PER_TASK
        * int(num_partitions or conf.get("spark.sql.shuffle.partitions")),
    )


def build_file_bucketer(df: DataFrame, partition: Column) -> FileBucketer:
    """Count rows per partition and return a bucketer that splits each into as many files as the largest needs."""
    (max_rows,) = df.groupBy(partition).count().agg(F.max("count")).first()
    return lambda key_hash: xxhash64(
        partition, pmod(key_hash, lit((max_rows or 0) // ROWS_PER_FILE + 1))
    )


def repartition_with_salt(
    df: DataFrame, salt_column: str, salt: Column, keys: Sequence[str]
) -> DataFrame:
    """Repartition by `salt` and `keys`, and add the salt as `salt_column`.

    The salt is computed both before and after the shuffle, so every consumer needs its input columns. This stops
    Spark from pruning columns differently for each, so an aggregate and the join back to it reuse one exchange.
    """
    return df.repartition(salt, *keys).withColumn(salt_column, salt)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a `lookup` table with one row, or a small bounded number, per key, using null-safe equality.

    `how` is inner, left, semi or anti. There is no broadcast hint: Spark decides from the table's size. The
    null-safe condition also gives each side its own shuffle, which adaptive execution needs to split a skewed key;
    it does not split a plain join that reuses an aggregate's partitioning.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame, key: str) -> bool:
    """Estimate from the data whether the keys, with one or two numeric values each, are small enough to broadcast."""
    (estimated_bytes,) = df.agg(
        F.sum(octet_length(col(key).cast("string")) + BYTES_PER_ENTRY)
    ).first()
    return (estimated_bytes or 0) <= BROADCAST_BYTES


def with_thresholds(
    df: DataFrame, thresholds: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `good_max` and `poor_above` by joining on `metric_name`. Broadcasts one row for each of the five metrics."""
    metric_thresholds = thresholds.filter(col("metric_name").isin(*METRICS))
    return df.join(broadcast(metric_thresholds), "metric_name", how)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    small_slice: Column | None = None,
    filing: FileBucketer | None = None,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-group aggregates to every row, like a window function, without moving a whole group to one task.

    Each total is (function, expression), where the function is `min`, `max` or a sum. Rows must be distinct and
    keys non-null. Groups are salted by row hash, and the window runs over one partial aggregate per salt bucket.
    The hash covers every column, so both sides of the join reuse the same shuffle and the input is computed once.

    Hashing can give a small group one bucket per row. Where non-null, the numeric `small_slice` is used instead.
    With `filing` and CO_PARTITION_JOIN_CONF, each file's rows end up in one task and are written without a shuffle.
    """
    # A floating-point sum can differ in its last bits when a task is retried, which must not change the salt.
    row_hash = xxhash64(
        *(isnull(name) if dtype == "double" else name for name, dtype in df.dtypes)
    )
    # Hashing in the keys lets the salt alone decide nearly every comparison in the join's sort.
    row_salt = xxhash64(
        *keys,
        coalesce(lit(small_slice), pmod(row_hash, lit(get_salt_bucket_count(df)))),
    )
    salt, partition_keys = (filing(row_salt), ()) if filing else (row_salt, keys)
    salted = repartition_with_salt(df, "_slice", salt, partition_keys)
    salted_keys = ["_slice", *keys]
    partials = salted.groupBy(*salted_keys).agg(
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in totals.items())
    )
    window = Window.partitionBy(*keys)
    per_group = partials.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in totals.items()}
    )
    if filing:
        per_group = per_group.repartition("_slice")
    return block_pushdown(
        salted.join(per_group, salted_keys).select(*df.columns, *totals), *df.columns
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery that can be used in any expression."""
    return df.agg(aggregate).scalar()
