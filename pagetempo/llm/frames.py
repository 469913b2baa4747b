"""Helpers for adding result columns to a caller's DataFrame, regardless of its other columns."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from pagetempo.sources.scratch import materialize

BROADCAST_BYTES, BYTES_PER_ROW = 32 * 2**20, 48
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 * 2**20


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies documents despite null or duplicate ids. Only duplicate rows share it."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def collect_bounded_sample(
    df: DataFrame, priority: Column, cutoff: float, max_rows: int
) -> pa.Table:
    """Collect up to `max_rows` distinct rows with the lowest `priority`, in an order independent of partitioning.

    Only rows below `cutoff` are shuffled, so choose a cutoff that selects roughly `max_rows` rows.
    """
    sampled_df = df.filter(priority < cutoff).distinct()
    return sampled_df.orderBy(priority, *df.columns).limit(max_rows).toArrow()


def batch_udf(
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create a UDF over a task's Arrow batches that is evaluated once, however often its result is referenced.

    It is marked nondeterministic because the optimizer inlines deterministic expressions into every filter and
    column that references them.
    """
    return arrow_udf(function, return_type).asNondeterministic()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Executors hold several off-heap copies of each batch. The setting is not restored, because Spark reads it only
    when an action runs.
    """
    spark.conf.set(BATCH_LIMIT, spark.conf.get(BATCH_LIMIT, str(TEXT_BATCH_BYTES)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = _unused_column_prefix(df)
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join with null-safe equality on `join_keys`, which maps columns of `right_df` to expressions over `left_df`.

    Except in semi and anti joins, the non-key columns of `right_df` are added, replacing those with the same names.
    If a shuffle is needed, each side gets its own, so adaptive query execution can split a skewed key.
    """
    prefix = _unused_column_prefix(left_df)
    left_keys = {f"{prefix}own_{name}": expr for name, expr in join_keys.items()}
    right_aliases = {name: f"{prefix}other_{name}" for name in right_df.columns}
    conditions = [
        col(left_key).eqNullSafe(col(right_aliases[name]))
        for left_key, name in zip(left_keys, join_keys)
    ]
    joined_df = left_df.withColumns(left_keys).join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    )
    added_cols = (
        {}
        if how in ("semi", "anti")
        else {
            name: col(right_aliases[name])
            for name in right_aliases
            if name not in join_keys
        }
    )
    return joined_df.withColumns(added_cols).drop(*left_keys, *right_aliases.values())


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and estimate its size, so that joins broadcast it if small and shuffle it otherwise."""
    materialized_df = materialize(df)
    (size_bytes,) = materialized_df.agg(
        F.sum(octet_length(to_json(struct("*"))) + BYTES_PER_ROW)
    ).first()
    return (
        broadcast(materialized_df)
        if (size_bytes or 0) <= BROADCAST_BYTES
        else materialized_df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for compute-heavy stages, which adaptive query execution would over-coalesce."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix of underscores that no existing column name starts with."""
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))
