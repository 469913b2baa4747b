import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pagetempo.llm import simhash, tiles
from pagetempo.llm.queries import read_corpus_table, simhash_duplicates
from pagetempo.llm.simhash import (
    deduplicate_by_simhash,
    build_fingerprint_edges,
    shard_layouts,
    cluster_by_simhash,
)
from pagetempo.llm.tiles import tiled
from tests.llm.corpus import (
    collect_multiset,
    make_df,
    make_edge_case_documents,
    prose,
    min_reachable_ids,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
    )
    hash_counts = {
        xxhash.xxh64_intdigest(shingle.encode(), 42): count
        for shingle, count in shingles.items()
        if shingle
    }
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())


def within_hamming_distance(fingerprints, max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def reference_groups(rows: list[tuple]) -> Counter:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return Counter(
        zip(
            ids,
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            min_reachable_ids(ids, within_hamming_distance(fingerprints, 4)),
        )
    )


def copies() -> list[tuple]:
    original = prose(1, 1500)
    return [
        (5, original),
        (3, original.upper()),
        (9, original + " one more"),
        (7, prose(2)),
        (None, prose(2)),
    ]


def test_clusters_match_brute_force_on_edge_case_rows(spark):
    rows = copies() + make_edge_case_documents()
    assert collect_multiset(
        cluster_by_simhash(
            with_conflicting_columns(
                make_df(spark, rows), "fingerprint", "component_id"
            )
        )
    ) == reference_groups(rows)


def test_clusters_match_brute_force_on_corpus(spark, shop):
    rows = (
        read_corpus_table(spark, shop, "documents").select("doc_id", "text").collect()
    )
    assert collect_multiset(simhash_duplicates(spark, shop)) == reference_groups(rows)


def test_shingles_span_chunk_boundaries_in_long_text():
    text = " ".join(letter * 400_000 for letter in "abcdefg")
    assert simhash._compute_simhash(
        text.encode(), 4
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("matches, depth", [(4, 2), (4, 3), (8, 2), (2, 1), (1, 0)])
def test_shard_layouts_cover_every_combination_of_matching_bands(matches, depth):
    layouts = shard_layouts(matches, depth)
    assert all(
        any(set(layout) <= set(matching_bands) for layout in layouts)
        for matching_bands in combinations(range(8), matches)
    )


@pytest.mark.parametrize("distance, part_rows", [(4, 512), (4, 16), (1, 16), (7, 64)])
def test_fingerprint_edges_match_brute_force_connected_components(
    spark, settings, distance, part_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(distance)

    def flip_bits(value: int, num_bytes: int) -> int:
        return value ^ sum(
            1 << 8 * position + rng.randrange(8)
            for position in rng.sample(range(8), num_bytes)
        )

    seeds = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [flip_bits(seeds[0], 3) for _ in range(300)]
    fingerprints = sorted(
        {
            *seeds,
            *dense_cluster,
            *(flip_bits(seed, distance + i % 2) for i, seed in enumerate(seeds)),
        }
    )
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for edge in build_fingerprint_edges(
        spark.createDataFrame(pa.table({"node": nodes})), distance, part_rows
    ).collect():
        adjacency[tuple(map(nodes.index, edge))] = True
    assert min_reachable_ids(nodes, adjacency | adjacency.T) == min_reachable_ids(
        nodes, within_hamming_distance(fingerprints, distance)
    )


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    entries = spark.range(200).selectExpr("id AS node", "7L AS bucket")
    rows_by_tile = {}
    for row in tiled(entries, entries.groupBy("bucket").count(), 20).collect():
        rows_by_tile.setdefault(row.tile, []).append(row)
    candidate_pairs = [
        (a.node, b.node)
        for rows in rows_by_tile.values()
        for a, b in combinations(rows, 2)
        if a.side + b.side == 0
    ]
    assert sorted(tuple(sorted(pair)) for pair in candidate_pairs) == list(
        combinations(range(200), 2)
    )
    assert max(map(len, rows_by_tile.values())) < 70


def test_dense_cluster_is_connected_per_partition_without_missing_border_nodes(
    spark, monkeypatch
):
    rng, settled_fractions = random.Random(0), []
    dense_cluster = sorted({rng.getrandbits(14) for _ in range(1500)})
    # Each border node is within the Hamming distance threshold of exactly one cluster member, or just beyond it.
    border_nodes = [
        dense_cluster[n] ^ sum(1 << bit for bit in rng.sample(range(16, 48), 4 + n % 2))
        for n in range(0, 1400, 35)
    ]
    nodes = dense_cluster + border_nodes

    def tiled_spy(entries, *args):
        settled_fractions.append(entries.selectExpr("avg(int(settled))").first()[0])
        return tiled(entries, *args)

    monkeypatch.setattr(tiles, "tiled", tiled_spy)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for edge in build_fingerprint_edges(
        spark.createDataFrame(pa.table({"node": nodes})), 4, 128
    ).collect():
        adjacency[tuple(map(nodes.index, edge))] = True
    assert min_reachable_ids(nodes, adjacency | adjacency.T) == min_reachable_ids(
        nodes, within_hamming_distance(nodes, 4)
    )
    assert 0.98 < settled_fractions[0] < 1


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    rows = copies() + make_edge_case_documents()
    docs = with_conflicting_columns(make_df(spark, rows), "stays", "component")
    deduplicated_df = deduplicate_by_simhash(docs)
    retained_rows = collect_multiset(deduplicated_df)
    assert (
        deduplicated_df.columns == docs.columns
        and not retained_rows - collect_multiset(docs)
    )
    cluster_ids = min_reachable_ids(
        list(range(len(rows))),
        within_hamming_distance([reference_fingerprint(row[1]) for row in rows], 4),
    )
    cluster_by_doc = {row[:2]: cluster_id for row, cluster_id in zip(rows, cluster_ids)}
    assert sorted(
        cluster_by_doc[row[:2]] for row in retained_rows.elements()
    ) == sorted(set(cluster_ids))
    assert {3, 7, 1000} <= {row[0] for row in retained_rows}


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_by_simhash(make_df(spark, [])).count()
        == deduplicate_by_simhash(make_df(spark, [])).count()
        == 0
    )
