import numpy as np
import pytest
from pyspark.sql.functions import col

from pagetempo.llm.neighbours import build_index, find_nearest_neighbours
from pagetempo.llm.queries import read_corpus_table, embedding_neighbours
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    EDGE_CASE_VECTORS,
    make_df,
    with_conflicting_columns,
)


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    neighbours = []
    for query_id in sorted(query_ids):
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[row], pytest.approx(scores[row], 1e-12))
            for rank, row in enumerate(top_k, start=1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    expected_scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    return sum(expected_scores.get((row[0], row[2])) == row[3] for row in actual) / len(
        expected
    )


def test_recall_on_corpus(spark, large_shop):
    vectors = dict(
        read_corpus_table(spark, large_shop, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    neighbours = embedding_neighbours(spark, large_shop)
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            neighbours.collect(),
            brute_force_neighbours(
                vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
            ),
        )
        >= 0.9
    )


def test_clustered_vectors_with_varying_norms_need_few_leaf_probes(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((40, 16))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.2, (3000, 16)
    )
    vectors = dict(enumerate((points * rng.uniform(0.5, 2, (3000, 1))).tolist()))
    index = build_index(
        make_df(spark, list(vectors.items()), EMBEDDING_SCHEMA),
        max_sample=1500,
        leaf_size=16,
        shard_rows=64,
    )
    queries = (
        index.rows.filter("vec_id % 10 = 0")
        .withColumnRenamed("vec_id", "query_id")
        .drop("leaf")
    )
    num_probes = index.calibrate(queries, 10, 0.95, max_queries=100)
    assert index.slots[-1] == 3000 and num_probes < len(index.tree.leaves) / 4
    assert (
        recall(
            index.search(queries, 10, num_probes).collect(),
            brute_force_neighbours(vectors, range(0, 3000, 10), 10),
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    vectors = dict(
        enumerate(
            np.random.default_rng(2).integers(1, 4, (400, 5)).astype(float).tolist()
        )
    )
    index = build_index(
        make_df(spark, list(vectors.items()), EMBEDDING_SCHEMA), max_k=7
    )
    queries = (
        index.rows.filter("vec_id < 150")
        .withColumnRenamed("vec_id", "query_id")
        .toArrow()
    )
    assert sorted(
        row[:4] for row in index.search_exhaustively(queries, 7).collect()
    ) == brute_force_neighbours(vectors, range(150), 7)
    with pytest.raises(ValueError, match="at most 7"):
        index.search_exhaustively(queries, 8)


@pytest.mark.parametrize("max_k, candidates", [(100, 300), (5, 206)])
def test_ties_in_oversized_leaf_are_broken_by_smallest_id(spark, max_k, candidates):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(0, 0.1, (300, 33)).tolist()))
    vectors |= dict.fromkeys(range(0, 300, 3), rng.standard_normal(33).tolist())
    index = build_index(
        make_df(spark, list(vectors.items()), EMBEDDING_SCHEMA), max_k, shard_rows=16
    )
    assert index.slots[-1] == candidates
    neighbours = find_nearest_neighbours(index, col("vec_id") % 6 == 0, 5)
    assert sorted(map(tuple, neighbours.collect())) == brute_force_neighbours(
        vectors, range(0, 300, 6), 5
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 2.0]),
        (-20, [-1.0, 0.5]),
        (3, [4.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (4, [9.0, 9.0]),
    ]
    rows += [
        (20 * i, vector) for i, vector in enumerate(EDGE_CASE_VECTORS, start=1)
    ] + [(None, [5.0, 5.0])]
    index = build_index(
        with_conflicting_columns(
            make_df(spark, rows, EMBEDDING_SCHEMA), "leaf", "score", "rank", "query_id"
        )
    )
    expected = brute_force_neighbours(
        {0: [1, 2], -20: [-1, 0.5], 3: [4, 0], 4: [2, 1]}, [-20, 0], 20
    )
    assert (
        sorted(
            map(
                tuple,
                find_nearest_neighbours(index, col("vec_id") % 20 == 0, 20).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_neighbours_without_queries_or_candidates(spark, rows):
    index = build_index(make_df(spark, rows, EMBEDDING_SCHEMA))
    assert find_nearest_neighbours(index, col("vec_id") % 20 == 0, 20).count() == 0
