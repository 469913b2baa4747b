"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a sample, and every vector is assigned to one leaf. Queries use best-bin-first traversal,
popping the nearest unexplored branch from a priority queue (Muja and Lowe, Fast Approximate Nearest Neighbors with
Automatic Algorithm Configuration, 2009). The number of leaves probed is increased until a sample of queries
reaches the target recall against an exhaustive search.

Vectors are augmented with one extra coordinate that equalises their norms, so the nearest vector by Euclidean
distance is the one with the largest inner product.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    floor,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagetempo.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    spread,
    iter_slices,
)
from pagetempo.llm.frames import (
    null_safe_join,
    batch_udf,
    collect_bounded_sample,
    materialize_for_join,
    get_shuffle_partitions,
    uniform,
)
from pagetempo.llm.vectors import as_matrix, is_valid_vector, normalise_rows
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.ordered import top_n_per_group
from pagetempo.sources.scratch import materialize

log = logging.getLogger(__name__)

LLOYD_STEPS = 10
MAX_DEPTH = 12
MIN_SHARD_ROWS = 512
QUERIES_PER_PASS = 128
PAIRS_PER_PASS = 2**14
TRIPS_PER_BATCH = 4096
SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)


class KMeansTree:
    """Hierarchical k-means tree rooted at node 0. Leaves have separate ids that keep siblings together."""

    def __init__(
        self,
        sample: np.ndarray,
        radius: float,
        branching: int,
        leaf_size: int,
        seed: int,
    ):
        self.width, self.radius = sample.shape[1], radius
        self.branches: dict[int, tuple[range, np.ndarray, np.ndarray]] = {}
        self.leaves: dict[int, int] = {}
        rng = np.random.default_rng(seed)
        stack = [(0, 0, self._lift(sample))]
        num_nodes = 1
        while stack:
            node, depth, points = stack.pop()
            num_clusters = (
                min(branching, math.ceil(len(points) / leaf_size))
                if depth < MAX_DEPTH
                else 1
            )
            centroids, labels = (
                _k_means(points, num_clusters, rng) if num_clusters > 1 else ((), None)
            )
            if len(centroids) < 2:
                self.leaves[node] = len(self.leaves)
                continue
            children, num_nodes = range(
                num_nodes, num_nodes + len(centroids)
            ), num_nodes + len(centroids)
            self.branches[node] = children, -2 * centroids.T, (centroids**2).sum(axis=1)
            stack += [
                (child, depth + 1, points[labels == label])
                for label, child in enumerate(children)
            ]

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by greedily descending to the nearest child."""
        points = self._lift(vectors)
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self.leaves:
                leaves[rows] = self.leaves[node]
            else:
                children, weights, biases = self.branches[node]
                labels = (points[rows] @ weights + biases).argmin(axis=1)
                stack += [
                    (children[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, prioritising unexplored branches by centroid distance."""
        point = np.append(normalise_rows(query[None]), 0)
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if node in self.leaves:
                yield self.leaves[node]
            else:
                children, weights, biases = self.branches[node]
                for branch in zip((point @ weights + biases).tolist(), children):
                    heappush(queue, branch)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids of non-empty clusters and each point's cluster label."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(LLOYD_STEPS):
        distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
        non_empty, labels = np.unique(distances.argmin(axis=1), return_inverse=True)
        membership = (np.arange(len(non_empty))[:, None] == labels).astype(float)
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids, labels


@dataclass(frozen=True)
class TreeIndex:
    """A tree with its materialized `rows` (`vec_id`, `embedding`, `leaf`) and `candidates` for top-`max_k` search.

    Leaf i occupies slots `slots[i]` to `slots[i + 1]`, one per candidate, and every `shard_rows` slots form a
    shard. Small leaves therefore share a shard, while a large leaf is split across several.
    """

    tree: KMeansTree
    rows: DataFrame
    candidates: DataFrame
    max_k: int
    slots: np.ndarray
    shard_rows: int

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Find the top `k` rows in `num_probes` leaves for each of `queries` (`query_id`, a valid `embedding`).

        Returns `query_id`, `rank`, `vec_id`, `score` and `leaf`. Self-matches are excluded, ties go to the smaller
        id, and more leaves are probed if there are too few candidates. Probing all leaves gives an exact search.
        """
        self._check_reach(k)
        probes = materialize(self._trips(queries, k, num_probes))
        # Salt the queries and replicate hot shards across salts to keep both sides of each cogroup small.
        salt_counts = materialize_for_join(
            probes.groupBy("shard").agg(
                ceil(F.count("*") / self.shard_rows).alias("lanes")
            )
        )
        salted = join_lookup(probes, salt_counts, ["shard"]).withColumn(
            "lane", pmod(xxhash64("query_id"), col("lanes"))
        )
        replicated = join_lookup(
            self.candidates.withColumn("shard", self._shard()), salt_counts, ["shard"]
        ).withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        dim = self.tree.width
        keys = ("shard", "lane")
        num_partitions = get_shuffle_partitions(probes)
        left, right = (
            df.drop("lanes").repartition(num_partitions, *keys).groupBy(*keys)
            for df in (salted, replicated)
        )
        cogrouped = left.cogroup(right)
        matches = cogrouped.applyInArrow(
            lambda query_table, rows: _scan_leaves(query_table, rows, dim, k),
            from_arrow_schema(SEARCH_RESULT_SCHEMA),
        )
        return _select_top_k(matches, k)

    def search_exhaustively(self, queries: pa.Table, k: int) -> DataFrame:
        """Run an exact `search` for a small query set. Queries are sent to every task to avoid shuffling vectors."""
        self._check_reach(k)
        dim = self.tree.width

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _scan_leaves(queries, pa.table(batch), dim, k).to_batches()

        return _select_top_k(
            self.candidates.mapInArrow(
                scan_partition, from_arrow_schema(SEARCH_RESULT_SCHEMA)
            ),
            k,
        )

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, max_queries: int = 256
    ) -> int:
        """Estimate the minimum number of probes needed to reach `target_recall`.

        Uses the mean recall minus two standard errors, measured on a sample of at most `max_queries` queries.
        """
        fraction = max_queries / max(queries.count(), 1)
        sample = collect_bounded_sample(
            self._asking(queries),
            uniform(lit("calibration"), "query_id"),
            fraction,
            max_queries,
        )
        num_leaves = len(self.tree.leaves)
        ground_truth = self.search_exhaustively(sample, k).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        leaf_ranks = []
        for query_id, query in zip(
            sample["query_id"].to_pylist(),
            as_matrix(sample["embedding"], self.tree.width),
        ):
            if query_id in query_ids:
                leaf_ranks.append(
                    np.argsort(list(self.tree.best_bins(query)))[
                        leaves[query_ids == query_id]
                    ]
                    + 1
                )
        num_probes = 1
        while leaf_ranks and num_probes < num_leaves:
            recalls = np.array([(ranks <= num_probes).mean() for ranks in leaf_ranks])
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= target_recall
            ):
                log.info(
                    "%d of %d leaves give a recall of %.3f.",
                    num_probes,
                    num_leaves,
                    recalls.mean(),
                )
                break
            num_probes = math.ceil(num_probes * 1.05)
        return min(num_probes, num_leaves)

    def _check_reach(self, k: int) -> None:
        if k > self.max_k:
            raise ValueError(
                f"This index was built for at most {self.max_k} neighbours."
            )

    def _asking(self, queries: DataFrame) -> DataFrame:
        """Truncate query embeddings to the index dimension. Extra components do not affect any inner product."""
        embedding = F.slice("embedding", 1, self.tree.width).alias("embedding")
        return queries.select(col("query_id").cast("long"), embedding)

    def _shard(self) -> Column:
        slots = from_json(lit(str(self.slots.tolist())), "array<long>")
        leaf = col("leaf")
        return floor(
            (slots[leaf] + pmod(xxhash64("vec_id"), slots[leaf + 1] - slots[leaf]))
            / self.shard_rows
        )

    def _trips(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return one row per query and target shard, with the `leaves` to probe in that shard."""
        tree = self.tree
        slots = self.slots
        shard_rows = self.shard_rows

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, query in enumerate(
                    as_matrix(batch["embedding"], tree.width)
                ):
                    shards, leaves = _route_queries(
                        tree.best_bins(query), slots, shard_rows, k, num_probes
                    )
                    for chunk in iter_slices(len(shards), TRIPS_PER_BATCH):
                        probes = batch.take(
                            np.full(len(shards[chunk]), row_idx)
                        ).append_column("shard", shards[chunk])
                        yield probes.append_column("leaves", leaves[chunk])

        prepared_queries = self._asking(queries)
        schema = f"query_id long, embedding {prepared_queries.dtypes[1][1]}, shard long, leaves array<int>"
        return prepared_queries.mapInArrow(route_to_shards, schema)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).where(col("rank") <= k)


def _route_queries(
    ranked_leaves: Iterator[int],
    slots: np.ndarray,
    shard_rows: int,
    k: int,
    num_probes: int,
) -> tuple[pa.Array, pa.Array]:
    """Return a query's target shards and the leaves to probe in each."""
    probed = list(islice(ranked_leaves, num_probes))
    leaf_sizes = np.diff(slots)
    while (
        leaf_sizes[probed].sum() <= k
        and (leaf := next(ranked_leaves, None)) is not None
    ):
        probed.append(leaf)
    leaves = np.intersect1d(probed, np.flatnonzero(leaf_sizes)).astype(np.int32)
    first_shards = slots[leaves] // shard_rows
    leaf_idx, offsets = spread((slots[leaves + 1] - 1) // shard_rows - first_shards + 1)
    shards, counts = np.unique(first_shards[leaf_idx] + offsets, return_counts=True)
    return pa.array(shards), pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(counts), pa.int32()), leaves[leaf_idx]
    )


def _scan_leaves(
    query_table: pa.Table, candidates: pa.Table, dim: int, k: int
) -> pa.Table:
    """Score each leaf in a shard against the queries that probe it, and return the top `k` matches per query."""
    if not len(candidates):
        return SEARCH_RESULT_SCHEMA.empty_table()
    candidates = candidates.sort_by("leaf")
    ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    vectors = as_matrix(candidates["embedding"], dim)
    max_abs, results = np.abs(vectors).max(), []
    for batch in (
        query_table[chunk] for chunk in iter_slices(len(query_table), QUERIES_PER_PASS)
    ):
        query_ids = batch["query_id"].to_numpy()
        queries = as_matrix(batch["embedding"], dim)
        scores = _score_probed_leaves(batch, queries, vectors, leaves)
        scores[query_ids[:, None] == ids] = -np.inf
        # Matmul rounding depends on position. Rescore pairs near or above the cutoff so that identical vectors tie.
        cutoff = np.partition(scores, -min(k, len(candidates)), axis=1)[
            :, -min(k, len(candidates))
        ]
        cutoff -= 1e-12 * max_abs * np.abs(queries).sum(axis=1)
        query_idx, vector_idx = np.nonzero(
            (scores >= cutoff[:, None]) & (scores > -np.inf)
        )
        rescored = np.empty(len(query_idx))
        for chunk in iter_slices(len(query_idx), PAIRS_PER_PASS):
            rescored[chunk] = (
                queries[query_idx[chunk]] * vectors[vector_idx[chunk]]
            ).sum(axis=1)
        top_k = np.lexsort((ids[vector_idx], -rescored, query_idx))[
            spread(np.bincount(query_idx))[1] < k
        ]
        query_idx = query_idx[top_k]
        vector_idx = vector_idx[top_k]
        results.append(
            pa.record_batch(
                [
                    query_ids[query_idx],
                    ids[vector_idx],
                    leaves[vector_idx],
                    rescored[top_k],
                ],
                schema=SEARCH_RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(results, SEARCH_RESULT_SCHEMA)


def _score_probed_leaves(
    query_table: pa.Table, queries: np.ndarray, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Return the query-by-vector inner products. If the queries specify `leaves`, unprobed vectors score -inf."""
    if "leaves" not in query_table.column_names:
        return queries @ vectors.T
    probe_query_idx, _ = spread(pc.list_value_length(query_table["leaves"]).to_numpy())
    probed = pc.list_flatten(query_table["leaves"]).to_numpy()
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for start, end in pairwise(find_run_offsets(leaves)):
        query_idx = probe_query_idx[probed == leaves[start]]
        scores[query_idx, start:end] = queries[query_idx] @ vectors[start:end].T
    return scores


def build_index(
    embeddings: DataFrame,
    max_k: int = 100,
    max_sample: int = 50_000,
    branching: int = 16,
    leaf_size: int = 48,
    shard_rows: int = 8192,
    seed: int = 0,
) -> TreeIndex:
    """Fit a tree on at most `max_sample` vectors, about `leaf_size` per leaf, and assign every vector to a leaf.

    Each shard has `shard_rows` rows, or fewer if that would leave tasks idle.

    Rows with a null `vec_id`, or a null, empty, zero or non-finite `embedding`, are dropped. Ids are deduplicated,
    keeping the lexicographically smallest vector. Shorter vectors are treated as zero-padded. Other columns are
    ignored, and an empty index returns no matches.
    """
    valid_rows = embeddings.where(
        col("vec_id").isNotNull() & is_valid_vector("embedding")
    )
    vectors = valid_rows.select(col("vec_id").cast("long"), "embedding")
    norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x, sqrt
    )
    count, dim, radius = vectors.agg(
        F.count("*"), F.max(size("embedding")), F.max(norm)
    ).first()
    sample = collect_bounded_sample(
        vectors.select("embedding"),
        uniform("embedding"),
        max_sample / max(count, 1),
        max_sample,
    )
    tree = KMeansTree(
        as_matrix(sample["embedding"], dim or 1),
        radius or 1.0,
        branching,
        leaf_size,
        seed,
    )

    def assign_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(tree.file(as_matrix(batch, tree.width))) for batch in batches)

    rows = materialize(
        _deduplicate_by_id(vectors).withColumn(
            "leaf", batch_udf(assign_leaves, "int")("embedding")
        )
    )
    candidates = _limit_duplicate_vectors(rows, max_k + 1)
    leaf_sizes = dict(candidates.groupBy("leaf").count().collect())
    slots = lengths_to_offsets(
        [leaf_sizes.get(leaf, 0) for leaf in range(len(tree.leaves))]
    )
    shard_rows = min(
        shard_rows,
        max(MIN_SHARD_ROWS, math.ceil(slots[-1] / get_shuffle_partitions(rows))),
    )
    return TreeIndex(tree, rows, candidates, max_k, slots, shard_rows)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest vector per id. Only vectors with duplicate ids are shuffled."""
    join_key = {"vec_id": col("vec_id")}
    duplicate_ids = materialize_for_join(
        vectors.groupBy(*join_key).count().where(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return vectors
    deduplicated = (
        null_safe_join(vectors, duplicate_ids, join_key, "semi")
        .groupBy(*join_key)
        .agg(F.min("embedding").alias("embedding"))
    )
    return null_safe_join(vectors, duplicate_ids, join_key, "anti").union(deduplicated)


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector. These win ties, so no search can return the rest."""
    join_key = {"hash": xxhash64("embedding")}
    frequent_hashes = materialize_for_join(
        df.groupBy(join_key["hash"].alias("hash"))
        .count()
        .where(col("count") > max_copies)
    )
    if frequent_hashes.isEmpty():
        return df
    capped = top_n_per_group(
        null_safe_join(df, frequent_hashes, join_key, "semi"),
        ["embedding"],
        ["vec_id"],
        max_copies,
        "copy",
    )
    return null_safe_join(df, frequent_hashes, join_key, "anti").union(
        materialize(capped.drop("copy"))
    )


def find_nearest_neighbours(
    index: TreeIndex, is_query: Column, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of the `k` nearest other rows per row matching `is_query`."""
    queries = index.rows.where(is_query).select(
        col("vec_id").alias("query_id"), "embedding"
    )
    return index.search(queries, k, index.calibrate(queries, k, target_recall)).drop(
        "leaf"
    )
