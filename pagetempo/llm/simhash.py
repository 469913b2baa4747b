"""SimHash near-duplicate detection using an inverted index of fingerprint bytes and a count filter.

Fingerprints within Hamming distance k match in at least 8 - k of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. A pair's match count is the number of lists containing both,
and the exact distance is only computed for pairs with at least 8 - k matches. There are no false negatives.

A global index would have only 2,048 posting lists, each growing with the corpus, so the index is sharded. A shard
holds the fingerprints that match at a few positions, which are included in the match count, and indexes the
remaining positions. Shard layouts guarantee that any pair with 8 - k matching bytes shares a shard.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftright,
    struct,
)

from pagetempo.llm.arrays import split_by_cost, find_run_offsets, spread
from pagetempo.llm.frames import (
    null_safe_join,
    batch_udf,
    document_key,
    materialize_for_join,
)
from pagetempo.llm.tiles import (
    build_spanning_edges,
    find_component_roots,
    rebatch_by_tile,
    with_component_ids,
)
from pagetempo.operators.joins import join_lookup
from pagetempo.sources.scratch import materialize

POSITIONS, HASH_SEED = 8, 42
SHINGLES_PER_PASS, PAIRS_PER_PASS = 2**15, 2**19
# Long texts are split into words in chunks of about one megabyte.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. Null and blank texts have fingerprint 0.
    """

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = texts.cast(pa.large_binary())
            yield pa.array(
                [
                    _compute_simhash(value.as_py() or b"", shingle_words)
                    for value in encoded
                ],
                pa.int64(),
            )

    return batch_udf(hash_batches, "long")(text)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in TEXT_CHUNK_PATTERN.finditer(text)
    )
    head = list(islice(words, shingle_words))
    shifted = (
        islice(stream, start, None)
        for start, stream in enumerate(tee(chain(head, words), len(head)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_PASS), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def shard_layouts(min_matches: int, depth: int) -> list[tuple[int, ...]]:
    """Greedily choose layouts of `depth` positions so that any `min_matches` positions contain at least one layout."""
    uncovered, layouts = [
        set(shared) for shared in combinations(range(POSITIONS), min_matches)
    ], []
    while uncovered:
        best = max(
            combinations(range(POSITIONS), depth),
            key=lambda layout: sum(shared.issuperset(layout) for shared in uncovered),
        )
        uncovered = [shared for shared in uncovered if not shared.issuperset(best)]
        layouts.append(best)
    return layouts


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, part_rows: int = 512
) -> DataFrame:
    """Build edges (`node`, `root`) that transitively connect distinct fingerprints (`node`) within `max_distance`.

    Shard keys use more byte positions as the corpus grows, which keeps shards small without changing the result.
    Shards with more than `part_rows` fingerprints, typically caused by near-duplicates, are split across tasks.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            "Only fingerprints that differ in 0 to 7 bits are sure to share a byte."
        )
    min_matches = POSITIONS - max_distance
    num_nodes = nodes.count()
    depth = next(
        (
            depth
            for depth in range(2, min_matches)
            if 4 * num_nodes <= part_rows * 256**depth
        ),
        min_matches - 1,
    )
    layouts = shard_layouts(min_matches, depth)
    shard_keys = array(
        *(_shard(layout_id, layout) for layout_id, layout in enumerate(layouts))
    )
    entries = nodes.select("node", explode(shard_keys).alias("bucket"))
    indexed_positions = np.array(
        [
            [position for position in range(POSITIONS) if position not in layout]
            for layout in layouts
        ]
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_tile(batches):
            sizes = np.diff(offsets)
            for start, end in split_by_cost(sizes**2, PAIRS_PER_PASS):
                yield _build_tile_edges(
                    batch[offsets[start] : offsets[end]],
                    sizes[start:end],
                    indexed_positions,
                    max_distance,
                )

    return build_spanning_edges(
        entries,
        lambda tiles: tiles.mapInArrow(build_edges, "node long, root long"),
        part_rows,
    )


def _shard(layout_id: int, layout: Sequence[int]) -> Column:
    """Pack a shard key: `layout_id` in the lowest byte, then the fingerprint's bytes at the layout's positions."""
    shard_key = lit(layout_id).cast("long")
    for byte_index, position in enumerate(layout, start=1):
        shard_key = shard_key.bitwiseOR(
            shiftleft(shiftright("node", 8 * position).bitwiseAND(255), 8 * byte_index)
        )
    return shard_key


def _build_tile_edges(
    batch: pa.RecordBatch,
    sizes: np.ndarray,
    indexed_positions: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Index a batch of tiles, verify the candidate pairs that pass the count filter, and return a spanning forest."""
    nodes, sides, (tile_ids, _) = (
        batch["node"].to_numpy(),
        batch["side"].to_numpy(),
        spread(sizes),
    )
    positions = indexed_positions[batch["bucket"].to_numpy() & 255].T
    candidates = [
        _generate_candidate_pairs(tile_ids * 256 + (nodes >> 8 * position & 255), sides)
        for position in positions
    ]
    pairs, pair_counts = np.unique(np.concatenate(candidates), return_counts=True)
    match_counts = pair_counts + POSITIONS - len(positions)
    left, right = np.divmod(pairs[match_counts >= POSITIONS - max_distance], len(batch))
    within_distance = (
        np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64)) <= max_distance
    )
    roots = nodes[
        find_component_roots(len(batch), left[within_distance], right[within_distance])
    ]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def _generate_candidate_pairs(
    posting_keys: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Return the row pairs that share a posting list and whose sides sum to 0, each encoded as one integer."""
    postings = np.argsort(posting_keys, kind="stable")
    offsets = find_run_offsets(posting_keys[postings])
    first, gap = spread(
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(posting_keys)) - 1
    )
    left = postings[first]
    right = postings[first + gap + 1]
    return (left * len(posting_keys) + right)[sides[left] + sides[right] == 0]


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign documents to clusters, scanning the texts once and indexing only distinct fingerprints."""
    key_cols = [value.alias(name) for name, value in document_key().items()]
    fingerprints = materialize(
        docs.select(*key_cols, fingerprint("text", shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    return join_lookup(
        fingerprints,
        with_component_ids(nodes, build_fingerprint_edges(nodes, max_distance)),
        ["node"],
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank texts are
    clustered like any other, and duplicate rows are preserved. Rows with a null id are clustered too, but
    `component_id` is null only if the cluster has no other id. Other columns are ignored, and empty input
    produces an empty result.
    """
    hex_fingerprint = lower(lpad(F.hex("node"), 16, "0"))
    return _cluster_documents(docs, shingle_words, max_distance).select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def deduplicate_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per `cluster_by_simhash` cluster: the one with the smallest id, nulls last.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    key = document_key()
    members = materialize(
        _cluster_documents(docs, shingle_words, max_distance)
        .groupBy("component", *key)
        .count()
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *key)
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    flagged = join_lookup(members, representatives, ["component"]).withColumn(
        "stays", sort_key == col("first")
    )
    duplicate_keys = materialize_for_join(
        flagged.filter(~col("stays") | (col("count") > 1)).select(*key, "stays")
    )
    unique_docs = null_safe_join(docs, duplicate_keys, key, "anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        null_safe_join(docs, tied_keys, key, "semi").dropDuplicates(["doc_id", "text"])
    )
