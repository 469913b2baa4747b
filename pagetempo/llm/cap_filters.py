"""Near-duplicate detection for embeddings using spherical-cap locality-sensitive filters.

A filter is a direction, and a vector matches it if their inner product exceeds a threshold. The directions form a
random product code: each vector is rotated and split into three blocks, and a direction has one codeword per block.
This yields millions of filters, but the few that a vector matches can be list-decoded from three small inner product
tables (Becker et al., New Directions in Nearest Neighbor Searching, 2016). Vectors that share a filter are candidate
pairs and are verified by cosine similarity. Each pair is counted only in the first filter it shares.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pagetempo.llm.arrays import lengths_to_offsets, spread, iter_slices
from pagetempo.llm.frames import null_safe_join, batch_udf, materialize_for_join
from pagetempo.llm.tiles import (
    find_component_roots,
    prune_connected_entries,
    tiled,
    rebatch_by_tile,
    with_component_ids,
)
from pagetempo.llm.vectors import as_matrix, is_valid_vector, normalise_rows
from pagetempo.operators.joins import join_lookup
from pagetempo.sources.scratch import materialize

BLOCKS = 3
MIN_CODEWORDS = 256
MIN_BLOCK_WIDTH = 16
# Minimum number of filters in a code per vector of a label, which keeps random collisions rare.
FILTERS_PER_VECTOR = 100
# Fraction of vectors that match at least one filter of a code. Lower values need more codes but fewer filters overall.
PASSING_SHARE, CALIBRATION_PAIRS = 0.15, 4096
VECTORS_PER_PASS = 512
MEDIAN_ACCURACY = 100
ROUNDING_MARGIN = 1e-9


class CapFilters:
    """A set of product codes, sized so that a pair at `min_cosine` shares no filter with probability `miss_rate`.

    All codes use the same codewords, each with its own random permutation and sign flips of the coordinates. The
    collision probability therefore depends only on the angle of a pair, and is estimated from random pairs.
    """

    def __init__(
        self,
        width: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
        num_vectors: int = 0,
    ):
        rng = np.random.default_rng(seed)
        padded_width = BLOCKS * max(math.ceil(width / BLOCKS), MIN_BLOCK_WIDTH)
        self.rotation = np.linalg.qr(rng.standard_normal((padded_width, width)))[0].T

        def sample_unit_vectors(count: int, dim: int) -> np.ndarray:
            return normalise_rows(rng.standard_normal((count, dim))).astype(np.float32)

        def sample_code() -> tuple[np.ndarray, np.ndarray]:
            return rng.permutation(padded_width), rng.choice(
                np.float32([-1, 1]), padded_width
            )

        self.size = max(
            MIN_CODEWORDS, math.ceil((FILTERS_PER_VECTOR * num_vectors) ** (1 / BLOCKS))
        )
        self.codewords = np.stack(
            [
                sample_unit_vectors(self.size, padded_width // BLOCKS).T / BLOCKS**0.5
                for _ in range(BLOCKS)
            ]
        )
        trial_code = sample_code()
        anchors = sample_unit_vectors(CALIBRATION_PAIRS, padded_width)
        orthogonal = sample_unit_vectors(CALIBRATION_PAIRS, padded_width)
        orthogonal = normalise_rows(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        neighbours = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
        chunks, collision_rate = (
            list(iter_slices(CALIBRATION_PAIRS, VECTORS_PER_PASS)),
            0.0,
        )
        max_scores = [
            self.block_scores(anchors[chunk], trial_code).max(axis=2).sum(axis=0)
            for chunk in chunks
        ]
        self.height = np.quantile(max_scores, 1 - PASSING_SHARE)
        for chunk in chunks:
            anchor_matches, neighbour_matches = (
                set(zip(*self.list_decode(vectors[chunk], trial_code)))
                for vectors in (anchors, neighbours)
            )
            collision_rate += (
                len({pair_idx for pair_idx, _ in anchor_matches & neighbour_matches})
                / CALIBRATION_PAIRS
            )
        if collision_rate < 0.01:
            raise ValueError(
                f"Vectors at cosine {min_cosine} are too far apart to be found by these filters."
            )
        self.codes = [
            sample_code()
            for _ in range(math.ceil(math.log(miss_rate) / math.log1p(-collision_rate)))
        ]

    def block_scores(
        self, rotated: np.ndarray, code: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return inner products indexed by (block, vector, codeword). A filter's score sums over its three codewords."""
        permutation, signs = code
        return (rotated.take(permutation, axis=1) * signs).reshape(
            len(rotated), BLOCKS, -1
        ).swapaxes(0, 1) @ self.codewords

    def list_decode(
        self, rotated: np.ndarray, code: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector, filter) pairs that reach the `height` threshold, pruning codeword prefixes that cannot."""
        scores = self.block_scores(rotated, code)
        max_scores = scores.max(axis=2)
        (matched_idx,) = np.nonzero(max_scores.sum(axis=0) >= self.height)
        slack = max_scores[:, matched_idx].sum(axis=0) - self.height
        vector_idx = np.arange(len(matched_idx))
        filter_ids = np.zeros(len(matched_idx), np.int64)
        remaining_slack = slack
        for score_gaps in max_scores[:, matched_idx, None] - scores[:, matched_idx]:
            row_idx, codewords = np.nonzero(score_gaps <= slack[:, None])
            counts = np.bincount(row_idx, minlength=len(matched_idx))
            prefix_idx, positions = spread(counts[vector_idx])
            vector_idx = vector_idx[prefix_idx]
            next_codewords = codewords[
                lengths_to_offsets(counts)[vector_idx] + positions
            ]
            filter_ids = filter_ids[prefix_idx] * self.size + next_codewords
            remaining_slack = (
                remaining_slack[prefix_idx] - score_gaps[vector_idx, next_codewords]
            )
            vector_idx = vector_idx[remaining_slack >= 0]
            filter_ids = filter_ids[remaining_slack >= 0]
            remaining_slack = remaining_slack[remaining_slack >= 0]
        return matched_idx[vector_idx], filter_ids

    def passed_by(self, vectors: pa.Array) -> pa.Array:
        """Return the ids of the filters that each vector matches, across all codes."""
        rotated = (
            normalise_rows(as_matrix(vectors, len(self.rotation))) @ self.rotation
        ).astype(np.float32)
        decoded = [self.list_decode(rotated, code) for code in self.codes]
        vector_idx = np.concatenate([indices for indices, _ in decoded])
        filter_ids = np.concatenate(
            [
                local_ids + code_idx * self.size**BLOCKS
                for code_idx, (_, local_ids) in enumerate(decoded)
            ]
        )
        offsets = pa.array(
            lengths_to_offsets(np.bincount(vector_idx, minlength=len(vectors))),
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets, filter_ids[np.argsort(vector_idx, kind="stable")]
        )


def cluster_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-6,
    part_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` (smallest connected id) and `kept` per row.

    Two rows are linked if they share a `label` and their `embedding`s have the same dimension and a cosine similarity
    of at least `min_cosine`. There are no false positives. A pair at exactly `min_cosine` is missed with probability
    `miss_rate`, and closer pairs less often. Rows with a null label or a null, empty, zero or non-finite vector have
    no links. Duplicate rows are linked to each other. Rows with a null id are clustered but never marked `kept`.
    Other columns are ignored, and empty input gives empty output.

    Identical vectors are deduplicated before the search. A filter with more than `part_rows` distinct vectors is
    split into tiles.
    """
    is_valid = col("label").isNotNull() & is_valid_vector("embedding")
    # Join results back to the rows on a 128-bit hash, so that the vectors are shuffled only once.
    hash_keys = {
        f"hash_{n}": when(is_valid, xxhash64(lit(n), "label", "embedding"))
        for n in range(2)
    }
    input_df = embeddings_df.select("vec_id", "label", "embedding")
    distinct_df = materialize(
        input_df.filter(is_valid)
        .withColumns(hash_keys)
        .groupBy(*hash_keys, "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "scope": xxhash64("label", size("embedding")),
            }
        )
    )
    scope_counts_df = distinct_df.groupBy(
        "label", size("embedding").alias("width")
    ).count()
    max_width, max_vectors = scope_counts_df.agg(F.max("width"), F.max("count")).first()
    filters = CapFilters(max_width or 1, min_cosine, miss_rate, seed, max_vectors or 0)
    edges_df = materialize(
        _verify_candidate_edges(distinct_df, filters, min_cosine, part_rows)
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = join_lookup(
        with_component_ids(distinct_df, edges_df.select("node", "root")),
        degrees_df,
        ["node"],
        "left",
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    clustered_df = null_safe_join(
        input_df,
        components_df.select(*hash_keys, n_links.alias("n_links"), "component_id"),
        hash_keys,
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return clustered_df.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _matching_filter_ids(filters: CapFilters) -> Column:
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [
                    filters.passed_by(batch[chunk])
                    for chunk in iter_slices(len(batch), VECTORS_PER_PASS)
                ]
            )

    return batch_udf(decode, "array<long>")("embedding")


def _verify_candidate_edges(
    distinct_df: DataFrame, filters: CapFilters, min_cosine: float, part_rows: int
) -> DataFrame:
    """Verify candidate pairs and return (`node`, `links`, `root`) for the linked members of each tile and core.

    Each vector is assigned only to the filter buckets it shares with others, ordered largest first. The first is its
    primary bucket (`home`), and vectors with the same primary bucket need not be compared in any other. A group of
    near-duplicates is thus compared roughly once instead of once per filter, and its core needs no pairwise comparison.
    """
    matches_df = materialize(
        distinct_df.select(
            "node", "scope", _matching_filter_ids(filters).alias("filters")
        )
    )
    postings_df = matches_df.select(
        "node", "scope", explode("filters").alias("filter")
    ).select("node", col("filter").bitwiseXOR(col("scope")).alias("bucket"))
    shared_buckets_df = materialize_for_join(
        postings_df.groupBy("bucket").count().filter(col("count") > 1)
    )
    sorted_buckets = sort_array(
        collect_list(struct((-col("count")).alias("order"), "bucket"))
    )
    node_buckets_df = materialize(
        join_lookup(postings_df, shared_buckets_df, ["bucket"])
        .groupBy("node")
        .agg(sorted_buckets.alias("route"))
    )
    primary_buckets_df = node_buckets_df.select(
        "node",
        col("route")[0]["bucket"].alias("home"),
        col("route")[0]["order"].alias("order"),
    )
    hot_bucket_vectors_df = distinct_df.join(
        materialize_for_join(
            primary_buckets_df.filter(-col("order") > part_rows).drop("order")
        ),
        "node",
    )
    cores_df = materialize_for_join(
        _find_core_vectors(hot_bucket_vectors_df, min_cosine)
    )
    node_buckets_df = node_buckets_df.join(
        cores_df.select("node", "home"), "node", "left"
    ).select(
        "node", col("route.bucket").alias("route"), isnotnull("home").alias("in_core")
    )
    exploded_df = node_buckets_df.withColumn("bucket", explode("route"))
    primary_bucket = col("route")[0]
    group_key = when(col("in_core") | (col("bucket") != primary_bucket), primary_bucket)
    candidates_df, bucket_sizes_df = prune_connected_entries(
        exploded_df.select("node", "bucket", group_key.alias("party"))
    )
    pending_df = candidates_df.groupBy("node").agg(
        collect_list(struct("bucket", "settled")).alias("due")
    )
    entries_df = (
        distinct_df.join(pending_df, "node")
        .join(node_buckets_df, "node")
        .select("*", inline("due"))
    )
    # Treat core members as already compared in their primary bucket.
    num_earlier = greatest(
        array_position("route", col("bucket")).cast("int") - 1,
        col("in_core").cast("int"),
    )
    earlier_buckets = F.slice("route", 1, num_earlier).alias("earlier")
    entries_df = entries_df.select(
        "bucket", "settled", "node", "scope", "copies", "embedding", earlier_buckets
    )
    width = len(filters.rotation)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_tiles(batch, tile_offsets, width, min_cosine)
            for batch, tile_offsets in rebatch_by_tile(batches)
        )

    tile_edges_df = tiled(entries_df, bucket_sizes_df, part_rows).mapInArrow(
        verify, "node long, links long, root long"
    )
    return tile_edges_df.union(_build_core_edges(cores_df))


def _find_core_vectors(vectors_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return the vectors within half the threshold angle of the median direction of their primary bucket (`home`).

    By the triangle inequality any two of them are linked, so one cosine per vector verifies all their pairs.
    """

    def divide_by_scalar(vector_col: str, divisor: Column) -> Column:
        return zip_with(vector_col, array_repeat(divisor, size(vector_col)), try_divide)

    def dot(left_col: str, right_col: str) -> Column:
        return aggregate(
            zip_with(left_col, right_col, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    core_keys = ["home", "scope"]
    max_abs = greatest(array_max("embedding"), -array_min("embedding")).cast("double")
    scaled_df = vectors_df.select(
        *core_keys,
        "node",
        "copies",
        divide_by_scalar("embedding", max_abs).alias("unit"),
    )
    normalised_df = materialize(
        scaled_df.withColumn(
            "unit", divide_by_scalar("unit", sqrt(dot("unit", "unit")))
        )
    )
    centres_df = (
        normalised_df.select(*core_keys, posexplode("unit").alias("axis", "value"))
        .groupBy(*core_keys, "axis")
        .agg(percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("value"))
        .groupBy(*core_keys)
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    cosine = try_divide(dot("unit", "centre"), sqrt(dot("centre", "centre")))
    in_core = cosine >= math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN
    return (
        join_lookup(normalised_df, centres_df, core_keys)
        .filter(in_core)
        .select(*core_keys, "node", "copies")
    )


def _build_core_edges(cores_df: DataFrame) -> DataFrame:
    totals_df = cores_df.groupBy("home", "scope").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    links = (col("total") - col("copies")).alias("links")
    return join_lookup(cores_df, totals_df, ["home", "scope"]).select(
        "node", links, "root"
    )


def _verify_tiles(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, width: int, min_cosine: float
) -> pa.RecordBatch:
    nodes, scopes, copies, sides = (
        batch[name].to_numpy() for name in ("node", "scope", "copies", "side")
    )
    unit_vectors = normalise_rows(as_matrix(batch["embedding"], width))
    row_idx = spread(pc.list_value_length(batch["earlier"]).to_numpy())[0]
    earlier_buckets = batch["earlier"].flatten().to_numpy()
    links = np.zeros(len(batch), np.int64)
    roots = nodes.copy()
    for (start, end), (bucket_start, bucket_end) in zip(
        pairwise(tile_offsets), pairwise(np.searchsorted(row_idx, tile_offsets))
    ):
        tile = slice(start, end)
        bucket_ids, col_idx = np.unique(
            earlier_buckets[bucket_start:bucket_end], return_inverse=True
        )
        membership = np.zeros((end - start, len(bucket_ids)), np.float32)
        membership[row_idx[bucket_start:bucket_end] - start, col_idx] = 1
        is_candidate = (
            (membership @ membership.T == 0)
            & (sides[tile, None] + sides[tile] == 0)
            & (scopes[tile, None] == scopes[tile])
        )
        is_candidate = np.triu(is_candidate, 1)
        if is_candidate.any():
            adjacency = is_candidate & (
                unit_vectors[tile] @ unit_vectors[tile].T >= min_cosine
            )
            links[tile] = adjacency @ copies[tile] + copies[tile] @ adjacency
            roots[tile] = nodes[tile][
                find_component_roots(end - start, *np.nonzero(adjacency))
            ]
    return pa.record_batch(
        {"node": nodes[links > 0], "links": links[links > 0], "root": roots[links > 0]}
    )
