from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagetempo.llm import cap_filters
from pagetempo.llm.cap_filters import CapFilters, cluster_embeddings
from pagetempo.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates
from pagetempo.llm.tiles import tiled
from pagetempo.llm.vectors import normalise_rows
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    EDGE_CASE_VECTORS,
    collect_multiset,
    make_df,
    min_reachable_ids,
    table,
    with_conflicting_columns,
)


def rotate_vectors(vectors: np.ndarray, cosine, rng: np.random.Generator) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_near_duplicate_vectors() -> list[tuple]:
    """Build pairs on both sides of the similarity threshold, transitive chains, and a dense cluster with a third of the rows."""
    rng = np.random.default_rng(1)
    base = normalise_rows(rng.standard_normal((60, 24)))
    rotated = rotate_vectors(base, np.tile([0.9801, 0.9799], 30)[:, None], rng)
    cluster = rotate_vectors(np.repeat(base[:1], 90, axis=0), 0.99, rng)
    vectors = np.concatenate(
        [
            base,
            7 * rotated,
            rotate_vectors(rotated, 0.985, rng),
            cluster,
            base[:10],
            base[:10],
        ]
    )
    return [
        (900 - i, vector, int(i >= len(vectors) - 5))
        for i, vector in enumerate(vectors.tolist())
    ]


def reference_groups(rows: list[tuple]) -> Counter:
    vectors = [
        np.array(vector or [], np.float32).astype(float) for _, vector, _ in rows
    ]
    valid_indices = [
        i
        for i, vector in enumerate(vectors)
        if np.isfinite(vector).all() and vector.any()
    ]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for a in valid_indices:
        for b in valid_indices:
            if (
                a != b
                and rows[a][2] is not None
                and (rows[a][2], len(vectors[a])) == (rows[b][2], len(vectors[b]))
            ):
                adjacency[a, b] = vectors[a] @ vectors[b] >= 0.98 * np.linalg.norm(
                    vectors[a]
                ) * np.linalg.norm(vectors[b])
    ids = [row[0] for row in rows]
    results = zip(
        ids, adjacency.sum(axis=1).tolist(), min_reachable_ids(ids, adjacency)
    )
    return Counter(
        (vec_id, n_links, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, n_links, component_id in results
    )


def test_clusters_match_brute_force_with_edge_cases_and_tiling(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rows = make_near_duplicate_vectors()
    rows += [(i, vector, 0) for i, vector in enumerate(EDGE_CASE_VECTORS * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 0),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    rows += [(24, [1e38, 2e38], 0), (None, [2.0, 4.0], 0), (None, None, None), rows[0]]
    embeddings = with_conflicting_columns(
        make_df(spark, rows, EMBEDDING_SCHEMA), "n_links", "kept", "hash_0"
    )
    assert collect_multiset(
        cluster_embeddings(embeddings, part_rows=32)
    ) == reference_groups(rows)


def test_query_matches_reference_sql(spark, tmp_path):
    pq.write_table(
        table(make_near_duplicate_vectors(), EMBEDDING_SCHEMA),
        tmp_path / "embeddings.parquet",
    )
    assert_same_rows(
        embedding_duplicates(spark, str(tmp_path)),
        run_sql(str(tmp_path), EMBEDDING_DUPLICATES_SQL),
    )


def test_list_decode_returns_all_filters_above_cap_height():
    filters = CapFilters(48, 0.98, 0.5, seed=3)
    vectors = normalise_rows(np.random.default_rng(0).standard_normal((8, 48)))
    code = filters.codes[0]
    expected = {
        (vector_index, filter_id)
        for vector_index, (a, b, c) in enumerate(
            filters.block_scores(vectors, code).swapaxes(0, 1)
        )
        for filter_id in np.flatnonzero(
            a[:, None, None] + b[:, None] + c >= filters.height
        )
    }
    assert expected and set(zip(*filters.list_decode(vectors, code))) == expected


@pytest.mark.parametrize("width", [2, 64, 300])
def test_pairs_at_the_threshold_share_a_filter(width):
    rng = np.random.default_rng(width)
    filters = CapFilters(width, 0.98, 1e-6, seed=0)
    base = np.concatenate(
        [np.eye(width), normalise_rows(rng.standard_normal((2000, width)))]
    )
    base_filters, rotated_filters = (
        filters.passed_by(pa.array(list(vectors))).to_pylist()
        for vectors in (base, rotate_vectors(base, 0.98, rng))
    )
    assert all(set(a) & set(b) for a, b in zip(base_filters, rotated_filters))


def test_dense_cluster_is_compared_once_instead_of_per_filter(spark, monkeypatch):
    tiled_row_counts = []
    monkeypatch.setattr(
        cap_filters,
        "tiled",
        lambda df, *args: tiled_row_counts.append(df.count()) or tiled(df, *args),
    )
    cluster = rotate_vectors(np.ones((200, 64)) / 8, 0.9995, np.random.default_rng(0))
    result = cluster_embeddings(
        make_df(
            spark,
            [(n, vector, 0) for n, vector in enumerate(cluster.tolist())],
            EMBEDDING_SCHEMA,
        )
    )
    assert collect_multiset(result.select("n_links", "component_id")) == {
        (199, 0): 200
    } and tiled_row_counts == [200]


def test_dense_cluster_core_is_linked_without_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []
    monkeypatch.setattr(
        cap_filters,
        "tiled",
        lambda df, *args: tiled_row_counts.append(df.count()) or tiled(df, *args),
    )
    cluster = rotate_vectors(np.ones((200, 64)) / 8, 0.9995, np.random.default_rng(0))
    embeddings = make_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(cluster.tolist())],
        EMBEDDING_SCHEMA,
    )
    result = cluster_embeddings(embeddings, part_rows=16)
    assert collect_multiset(result.select("n_links", "component_id")) == {
        (199, 0): 200
    } and tiled_row_counts == [0]


def test_cores_with_duplicates_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(2)
    cosines = rng.choice([0.9999, 0.996, 0.99499, 0.99498, 0.99, 0.98, 0.96], (240, 1))
    cluster = rotate_vectors(
        np.ones((240, 4)) / 2, cosines, rng
    ) * 10.0 ** rng.integers(-30, 30, (240, 1))
    rows = [
        (i, vector, i % 2)
        for i, vector in enumerate(cluster.tolist() + cluster[:40].tolist())
    ]
    assert collect_multiset(
        cluster_embeddings(make_df(spark, rows, EMBEDDING_SCHEMA), part_rows=32)
    ) == reference_groups(rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(make_df(spark, [], EMBEDDING_SCHEMA)).count() == 0
