"""Skew-tolerant pairwise comparison within buckets.

An oversized bucket is hash-partitioned into parts, and each pair of parts forms a tile that can run in any task.
A tile emits at most one row per member rather than one per pair. Tiles are skipped when their members need no
comparison with each other, as is the case for most of a near-duplicate cluster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from pagetempo.llm.arrays import find_run_offsets
from pagetempo.llm.frames import materialize_for_join, get_shuffle_partitions
from pagetempo.operators.graphs import connected_components
from pagetempo.operators.joins import join_lookup
from pagetempo.sources.scratch import materialize


def tiled(entries: DataFrame, bucket_sizes: DataFrame, part_rows: int) -> DataFrame:
    """Shuffle and sort entries (`bucket`, `node`, ...) into tiles, given the `count` of each `bucket`.

    Two entries in a tile should be compared if their `side` values sum to 0, which holds in exactly one tile for
    any pair in a bucket. If entries have a `settled` flag and `bucket_sizes` has a matching `settled` count,
    oversized buckets skip the tiles that would contain only settled entries.
    """
    if "settled" not in entries.columns:
        entries = entries.withColumn("settled", lit(False))
        bucket_sizes = bucket_sizes.withColumn("settled", lit(0))
    oversized_buckets = bucket_sizes.filter(col("count") > part_rows).select(
        "bucket",
        ceil((col("count") - col("settled")) / part_rows).alias("open_parts"),
        ceil(col("settled") / part_rows).alias("settled_parts"),
    )
    open_parts = coalesce("open_parts", lit(1))
    settled_parts = coalesce("settled_parts", lit(0))
    in_settled_part = col("settled") & (settled_parts > 0)
    node_hash = xxhash64("node")
    other_part = col("other")
    own_part = when(
        in_settled_part, open_parts + pmod(node_hash, settled_parts)
    ).otherwise(pmod(node_hash, open_parts))
    num_replicas = when(in_settled_part, open_parts).otherwise(
        open_parts + settled_parts
    )
    tiles = (
        join_lookup(
            entries, materialize_for_join(oversized_buckets), ["bucket"], "left"
        )
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .withColumn(
            "tile",
            greatest(own_part, other_part) * open_parts + least(own_part, other_part),
        )
        .withColumn("side", signum(own_part - other_part).cast("byte"))
        .drop("settled", "open_parts", "settled_parts", "other")
    )
    return _partition_and_sort(tiles)


def _partition_and_sort(tiles: DataFrame) -> DataFrame:
    partitioned = tiles.repartition(get_shuffle_partitions(tiles), "bucket", "tile")
    return partitioned.sortWithinPartitions("bucket", "tile", "side", "node")


def prune_connected_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepare entries and bucket sizes for `tiled`, given that entries sharing a non-null `party` need no comparison.

    The largest such group in each bucket is flagged as `settled`. Buckets with no other entries are dropped.
    """
    group_sizes = entries.groupBy("bucket", "party").count()
    largest = F.max(when(col("party").isNotNull(), struct("count", "party")))
    bucket_sizes = materialize_for_join(
        group_sizes.groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            largest["count"].alias("settled"),
            largest["party"].alias("main"),
        )
        .fillna({"settled": 0})
        .filter(col("count") > col("settled"))
    )
    is_settled = coalesce(col("party") == col("main"), lit(False)).alias("settled")
    return (
        join_lookup(entries, bucket_sizes, ["bucket"]).select(
            *entries.drop("party").columns, is_settled
        ),
        bucket_sizes,
    )


def build_spanning_edges(
    entries: DataFrame, build_edges: Callable[[DataFrame], DataFrame], part_rows: int
) -> DataFrame:
    """Build edges (`node`, `root`) with the same connectivity as an all-pairs comparison within each bucket.

    Entries have `bucket` and `node` columns, and `build_edges` maps tiles to edges. The first pass only compares
    entries within each part of an oversized bucket, which already connects most of a near-duplicate cluster. The
    second pass compares entries outside the bucket's largest component with every member. A pair is only skipped
    if its nodes are already connected.
    """
    oversized_buckets = materialize_for_join(
        entries.groupBy("bucket").count().filter(col("count") > part_rows)
    )
    part = coalesce(
        pmod(xxhash64("bucket", "node"), ceil(col("count") / part_rows)), lit(0)
    )
    with_counts = join_lookup(entries, oversized_buckets, ["bucket"], "left")
    edges = build_edges(
        _partition_and_sort(
            with_counts.select(
                *entries.columns, part.alias("tile"), lit(0).cast("byte").alias("side")
            )
        )
    )
    if oversized_buckets.isEmpty():
        return edges
    components = connected_components(edges).toDF("node", "root")
    members = join_lookup(
        join_lookup(entries, oversized_buckets, ["bucket"], "semi"),
        components,
        ["node"],
        "left",
    )
    labelled_entries = materialize(
        members.select(*entries.columns, coalesce("root", "node").alias("party"))
    )
    return components.union(
        build_edges(tiled(*prune_connected_entries(labelled_entries), part_rows))
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch the output of `tiled` on tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[
            :-1
        ]
        pending = [rows[offsets[-1] :]]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in the connected component of each of `size` rows, given edges (`left`, `right`)."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label nodes (`node`, `first_id`) with their connected `component` and its smallest id as `component_id`."""
    joined = join_lookup(nodes, connected_components(links), ["node"], "left")
    members = joined.withColumn("component", coalesce("component", "node"))
    return join_lookup(
        members,
        members.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
