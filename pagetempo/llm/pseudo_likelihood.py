"""Score documents by masked pseudo-likelihood.

A small network predicts a masked token from its left and right context. A document's score is the sum, over all its
tokens, of the log-probability of each given its context (Salazar et al., Masked Language Model Scoring, 2020). The
vocabulary and the network are both built from the full corpus and grow with it. Rare, out-of-vocabulary tokens fall
back to bytes: they are embedded by their byte pairs and predicted byte by byte from their context. Each task trains
a replica of the network on its own partition, and Spark averages the replicas several times per epoch.
"""

import copy
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, startswith, xxhash64

from pagetempo.llm.arrays import (
    TextBlock,
    lengths_to_offsets,
    find_run_offsets,
    spread,
    iter_slices,
    iter_text_blocks,
)
from pagetempo.llm.frames import (
    BATCH_LIMIT,
    TEXT_BATCH_BYTES,
    batch_udf,
    get_shuffle_partitions,
    with_struct_fields,
)
from pagetempo.session import default_settings
from pagetempo.sources.scratch import Workspace

# A token is a run of alphanumeric and non-ASCII bytes (1) or a run of other symbols (2). Whitespace (0) is dropped.
BYTE_CLASSES = bytes(
    0 if bytes([b]).isspace() else 1 if b > 127 or bytes([b]).isalnum() else 2
    for b in range(256)
)
# ID 0 pads both ends of a text. IDs 1 to 31 bucket rare tokens by byte length, with 31 also covering longer ones.
EDGE, LONG_TOKEN = 0, 31
# Tokens never contain a space, so it serves as the start-of-token marker and as the key prefix for byte-pair counts.
SPACE, BYTE_PAIRS = b" ", 2**16
EMBEDDING_SIZE = 16
HIDDEN_SIZE = 32
FORK_SIZE = 8
CLASSES = 64
TOKENS_PER_PASS = 8192
COUNTS_PER_MERGE = 2**19
WEIGHTS_PER_PART = 2**16
ROWS_PER_PRODUCT = 128
WEIGHTS_PER_UPDATE = 2**15
CACHE_LINE_BYTES = 64
# Logits are in base 2 because exp2 is the fastest exponential to compute.
LEARNING_RATE = 0.15
MAX_LOGIT = 60.0
LEAST_CHANCE = 1e-37

# A layer's sparse gradient: unique row indices and their values.
Gradient = tuple[np.ndarray, np.ndarray]
# Output of one softmax stage: a log-probability per hidden state and, in training, the state and weight gradients.
SoftmaxResult = tuple[np.ndarray, np.ndarray | None, Gradient | None]


def tokenize(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the block's tokens and each text's offsets into it."""
    byte_classes = np.frombuffer(block.data.tobytes().translate(BYTE_CLASSES), np.uint8)
    runs, offsets = block.cut(byte_classes[1:] != byte_classes[:-1])
    token_indices = np.flatnonzero(byte_classes[runs.bounds[:-1]] > 0)
    return runs.to_arrow().take(token_indices), np.searchsorted(token_indices, offsets)


def _encode_byte_pairs(tokens: TextBlock) -> np.ndarray:
    """Encode each token byte and its preceding byte as a 16-bit pair ID."""
    prev_bytes = np.roll(tokens.data, 1)
    prev_bytes[tokens.bounds[:-1]] = ord(SPACE)
    return prev_bytes.astype(np.uint16) << 8 | tokens.data


def _count_byte_pairs(tokens: pa.Array, counts: np.ndarray) -> np.ndarray:
    block = TextBlock.of(tokens)
    return np.bincount(
        _encode_byte_pairs(block), np.repeat(counts, np.diff(block.bounds)), BYTE_PAIRS
    ).astype(np.int64)


def _expand_runs(bounds: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the selected runs, delimited by `bounds`, into each element's index in `runs` and its flat index."""
    starts = bounds.take(runs)
    run_indices, offsets = spread(bounds[1:].take(runs) - starts)
    return run_indices, starts.take(run_indices) + offsets


class TokenBytePairs:
    """Sparse byte-pair counts for each token in an array."""

    def __init__(self, tokens: pa.Array):
        block = TextBlock.of(tokens)
        self.lengths = np.diff(block.bounds)
        base_keys = np.arange(len(block) + 1) * BYTE_PAIRS
        keys, counts = np.unique(
            np.repeat(base_keys[:-1], self.lengths) + _encode_byte_pairs(block),
            return_counts=True,
        )
        self._bounds = keys.searchsorted(base_keys)
        self._pairs = keys % BYTE_PAIRS
        self._times = counts.astype(np.float32)

    def of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token's position in `indices`, the pair ID and the count for each pair in the selected tokens."""
        token_indices, entries = _expand_runs(self._bounds, indices)
        return token_indices, self._pairs.take(entries), self._times.take(entries)


EMPTY_TOKEN_BYTE_PAIRS = TokenBytePairs(pa.array([], pa.large_binary()))


class TokenIndex:
    """Hash index over distinct tokens, with lookup time independent of the vocabulary size."""

    def __init__(self, tokens: pa.Array):
        self._tokens = tokens
        self._size = 2 * len(tokens) + 1
        self._keys = np.random.default_rng(0).integers(
            2**32, size=256 * 256, dtype=np.uint32
        )
        buckets = np.empty(len(tokens), np.intp)
        for chunk in iter_slices(len(tokens), TOKENS_PER_PASS):
            buckets[chunk] = self._buckets(tokens[chunk])
        self._ranks = np.argsort(buckets).astype(np.int32)
        self._bounds = lengths_to_offsets(
            np.bincount(buckets, minlength=self._size)
        ).astype(np.int32)

    def _buckets(self, tokens: pa.Array) -> np.ndarray:
        """Assign tokens to buckets by tabulation hashing, summing one random key per (position, byte)."""
        block = TextBlock.of(tokens)
        starts = np.repeat(block.bounds[:-1].astype(np.uint16), np.diff(block.bounds))
        positions = np.arange(len(starts), dtype=np.uint16) - starts
        return (
            np.diff(
                lengths_to_offsets(self._keys.take(positions << 8 | block.data)).take(
                    block.bounds
                )
            )
            % self._size
        )

    def find(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up `tokens` and return each match's input position and its rank in the index."""
        query_indices, slots = _expand_runs(self._bounds, self._buckets(tokens))
        ranks = self._ranks.take(slots)
        matches = np.flatnonzero(
            pc.equal(self._tokens.take(ranks), tokens.take(query_indices))
        )
        return query_indices.take(matches), ranks.take(matches)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens and the count of each token ID. Rare tokens are predicted by length, then byte by byte.

    `rare_pairs` holds byte bigram counts over all occurrences of rare tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    rare_pairs: np.ndarray = field(
        default_factory=lambda: np.zeros(BYTE_PAIRS, np.int64)
    )
    index: TokenIndex = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "index", TokenIndex(self.tokens))

    def ids(self, tokens: pa.Array) -> np.ndarray:
        encoded = tokens.dictionary_encode()
        ids = np.minimum(pc.binary_length(encoded.dictionary).to_numpy(), LONG_TOKEN)
        found, ranks = self.index.find(encoded.dictionary)
        ids[found] = ranks + LONG_TOKEN + 1
        return ids.take(encoded.indices.to_numpy())

    def encode(self, tokens: pa.Array) -> tuple[np.ndarray, TokenBytePairs]:
        """Return token IDs and the rare tokens' byte pairs. Rare tokens get sequential IDs after the vocabulary's."""
        ids = self.ids(tokens)
        rare_positions = np.flatnonzero(ids <= LONG_TOKEN)
        ids[rare_positions] = len(self.counts) + np.arange(len(rare_positions))
        return ids, TokenBytePairs(tokens.take(rare_positions))

    def spelling(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-probability under the byte bigram model that the untrained network starts from."""
        block = TextBlock.of(tokens)
        return np.add.reduceat(
            self.pair_scores.take(_encode_byte_pairs(block)), block.bounds[:-1]
        )

    @cached_property
    def pair_scores(self) -> np.ndarray:
        """Byte bigram log-probabilities, smoothed by one pseudocount per row, split by unigram frequency."""
        pair_counts = self.rare_pairs.reshape(256, 256)
        unigrams = pair_counts.sum(axis=0) + 1
        return np.log(
            (pair_counts + unigrams / unigrams.sum())
            / (pair_counts.sum(axis=1, keepdims=True) + 1)
        ).ravel()

    @cached_property
    def pair_chances(self) -> np.ndarray:
        """`pair_scores` as a transition probability matrix, with one row per preceding byte."""
        return np.exp(self.pair_scores).astype(np.float32).reshape(256, 256)


class TreePaths:
    """Internal nodes (`forks`) and branch directions (`turns`) on leaf-to-root paths, stored level by level.

    `order` sorts the leaves by descending depth, and `places` is its inverse permutation. Each level then covers a
    prefix of the sorted leaves, and `levels` pairs that leaf slice with the corresponding slice of `forks`.
    """

    def __init__(self, leaves: np.ndarray, tree_offsets: np.ndarray):
        depths = (np.frexp(leaves)[1] - 1).astype(np.int8)
        self.order = np.argsort(-depths, kind="stable")
        self.places = np.empty(len(leaves), np.intp)
        self.places[self.order] = np.arange(len(leaves))
        offsets = lengths_to_offsets(
            len(leaves) - np.cumsum(np.bincount(depths))[:-1]
        ).tolist()
        self.levels = [
            (slice(end - start), slice(start, end)) for start, end in pairwise(offsets)
        ]
        leaves, nodes = leaves.take(self.order), np.empty(offsets[-1], leaves.dtype)
        for height, (leaf_slice, node_slice) in enumerate(self.levels):
            np.right_shift(leaves[leaf_slice], height, out=nodes[node_slice])
        self.forks = self.per_fork(tree_offsets) + (nodes >> 1)
        self.turns = nodes & 1

    def per_fork(self, values: np.ndarray) -> np.ndarray:
        """Repeat each leaf's value for every internal node on its path."""
        values = values.take(self.order)
        return np.concatenate(
            [values[:0], *(values[leaf_slice] for leaf_slice, _ in self.levels)]
        )

    def per_leaf(self, values: np.ndarray) -> np.ndarray:
        """Sum the internal nodes' values along each leaf's path."""
        sums = np.zeros(len(self.order), values.dtype)
        for leaf_slice, node_slice in self.levels:
            sums[leaf_slice] += values[node_slice]
        return sums.take(self.places)


def _iter_token_counts(
    blocks: Iterable[TextBlock],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield distinct tokens and their partial counts, flushing whenever the buffer fills to bound memory use."""

    def flush() -> tuple[pa.Array, np.ndarray]:
        tokens, counts = pa.concat_arrays(partial_counts).flatten()
        partial_counts.clear()
        encoded = tokens.dictionary_encode()
        return encoded.dictionary, np.bincount(
            encoded.indices.to_numpy(), counts.to_numpy()
        ).astype(np.int64)

    partial_counts = []
    for block in blocks:
        partial_counts.append(tokenize(block)[0].value_counts())
        if sum(map(len, partial_counts)) >= COUNTS_PER_MERGE:
            yield flush()
    if partial_counts:
        yield flush()


def build_vocabulary(docs: DataFrame, min_count: int) -> Vocabulary:
    """Build a vocabulary of tokens that occur at least `min_count` times and are shorter than `LONG_TOKEN` bytes.

    Counts are exact. Tokens are sorted by descending frequency, with ties broken lexicographically.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros(BYTE_PAIRS, np.int64)
        blocks = (
            block
            for batch in batches
            for block in iter_text_blocks(batch["text"], TEXT_BATCH_BYTES)
        )
        for tokens, counts in _iter_token_counts(blocks):
            for chunk in iter_slices(len(tokens), TOKENS_PER_PASS):
                pair_counts += _count_byte_pairs(tokens[chunk], counts[chunk])
            yield pa.record_batch(
                {
                    "token": pc.binary_slice(tokens, 0, LONG_TOKEN).cast(pa.binary()),
                    "count": counts,
                }
            )
        pair_keys = pa.array(
            [SPACE + pair.to_bytes(2) for pair in np.flatnonzero(pair_counts).tolist()],
            pa.binary(),
        )
        yield pa.record_batch(
            {"token": pair_keys, "count": pair_counts[pair_counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token binary, count long"
    )
    with Workspace(docs.sparkSession) as workspace:
        aggregated = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        totals = workspace.materialize(
            aggregated.withColumn("is_pair", startswith("token", lit(SPACE)))
        )
        pair_totals = {
            int.from_bytes(key[1:]): total
            for key, total, _ in totals.filter("is_pair").collect()
        }
        length_totals = dict(
            totals.filter(~col("is_pair"))
            .groupBy(F.length("token"))
            .agg(F.sum("count"))
            .collect()
        )
        untruncated = totals.filter(~col("is_pair") & (F.length("token") < LONG_TOKEN))
        frequent = (
            untruncated.filter(col("count") >= min_count)
            .select("token", "count")
            .toArrow()
        )
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = frequent["token"].cast(pa.large_binary()).combine_chunks()
    counts = frequent["count"].to_numpy()
    frequent_by_length = np.bincount(
        pc.binary_length(tokens).to_numpy(), counts, LONG_TOKEN + 1
    )
    rare_by_length = [
        length_totals.get(length, 0) for length in range(LONG_TOKEN + 1)
    ] - frequent_by_length
    rare_pairs = [
        pair_totals.get(pair, 0) for pair in range(BYTE_PAIRS)
    ] - _count_byte_pairs(tokens, counts)
    return Vocabulary(tokens, np.concatenate([rare_by_length, counts]), rare_pairs)


class BufferPool:
    """Scratch buffers reused across passes to avoid the page faults caused by fresh allocations."""

    def __init__(self):
        self._memory: dict[str, np.ndarray] = {}

    def matrix(self, name: str, num_rows: int, num_cols: int) -> np.ndarray:
        """Return an uninitialized matrix that reuses the buffer called `name`, growing it if needed."""
        if name not in self._memory or len(self._memory[name]) < num_rows * num_cols:
            self._memory[name] = _aligned_array((num_rows * num_cols,))
        return self._memory[name][: num_rows * num_cols].reshape(num_rows, num_cols)

    def rows(self, name: str, layer: np.ndarray, indices: np.ndarray) -> np.ndarray:
        # In its default mode, `take` would write to a temporary copy first.
        return layer.take(
            indices,
            axis=0,
            out=self.matrix(name, len(indices), layer.shape[1]),
            mode="clip",
        )

    def product(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute `left @ right` in row blocks."""
        right, result = _aligned_array(right.shape, right), self.matrix(
            name, len(left), right.shape[1]
        )
        for left_blocks, result_blocks in zip(_pieces(left), _pieces(result)):
            np.matmul(left_blocks, right, out=result_blocks)
        return result


class WindowNetwork:
    """Masked language model with `reach` context tokens per side, one hidden layer and a hierarchical softmax.

    The softmax predicts a class, then a path in that class's binary tree, then, for rare tokens only, the bytes.
    Leaves are sorted lexicographically so that similar tokens share nodes, and prediction cost is logarithmic in the
    vocabulary size. Frequent tokens fall in small classes. Tree nodes use the last `FORK_SIZE` hidden units. A rare
    context token is embedded as its length embedding plus its byte-pair embeddings.

    All layers are views of one flat vector. The last hidden unit is fixed at 1, so its weights are the output biases.
    These are initialized from corpus frequencies, which makes the untrained network a unigram model.
    """

    def __init__(self, vocabulary: Vocabulary, window_radius: int, seed: int):
        self.vocabulary = vocabulary
        self.reach = window_radius
        counts = vocabulary.counts + 0.01
        cumulative_counts = np.cumsum(counts)
        self._class_bounds = find_run_offsets(
            np.ceil(cumulative_counts * CLASSES / cumulative_counts[-1])
        )
        class_sizes = np.diff(self._class_bounds)
        classes, member_indices = spread(class_sizes)
        lexical_ranks = np.concatenate(
            [
                np.arange(-LONG_TOKEN, 1),
                pc.rank(vocabulary.tokens).to_numpy().astype(int),
            ]
        )
        # Trees use heap indexing: node 1 is the root, and node n has children 2n and 2n + 1.
        self._class_of = classes.astype(np.uint8)
        self._leaf_of = np.empty(len(counts), np.int32)
        self._leaf_of[np.lexsort((lexical_ranks, classes))] = (
            class_sizes[classes] + member_indices
        )

        input_size = 2 * window_radius * EMBEDDING_SIZE
        output_shapes = (
            (len(class_sizes), HIDDEN_SIZE),
            (len(counts), FORK_SIZE),
            (256, HIDDEN_SIZE),
        )
        self._shapes = (
            (len(counts), EMBEDDING_SIZE),
            (BYTE_PAIRS, EMBEDDING_SIZE),
            (input_size, HIDDEN_SIZE),
            *output_shapes,
        )
        self.weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, _, w_hidden, w_class, w_tree, _ = self._layers(self.weights)
        rng = np.random.default_rng(seed)
        # Infrequent tokens get too few updates to overcome initialization noise, so scale theirs down.
        initial_embeddings = rng.standard_normal(dtype=np.float32, out=embeddings)
        initial_embeddings *= (0.3 * counts / (counts + 100))[:, None]
        w_hidden[:] = rng.normal(0, input_size**-0.5, w_hidden.shape)
        w_class[:, -1] = np.log2(np.bincount(classes, counts) / counts.sum())
        branch_counts = np.full((len(counts), 2), LEAST_CHANCE)
        for chunk in iter_slices(len(counts), TOKENS_PER_PASS):
            paths = self._paths(np.arange(chunk.start, chunk.stop))
            np.add.at(
                branch_counts.ravel(),
                2 * paths.forks + paths.turns,
                paths.per_fork(counts[chunk]),
            )
        w_tree[:, -1] = np.log2(branch_counts[:, 1] / branch_counts[:, 0])

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        bounds = pairwise(accumulate(map(math.prod, self._shapes), initial=0))
        return [
            vector[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, self._shapes)
        ]

    def lay_out(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack token IDs into one sequence with padding around each text. Return it and the token positions."""
        positions = np.arange(len(ids)) + self.reach * np.repeat(
            np.arange(1, len(offsets)), np.diff(offsets)
        )
        sequence = np.full(len(ids) + self.reach * len(offsets), EDGE, np.int32)
        sequence[positions] = ids
        return sequence, positions

    def predict(
        self,
        sequence: np.ndarray,
        positions: np.ndarray,
        gradient: np.ndarray | None = None,
        rare: TokenBytePairs = EMPTY_TOKEN_BYTE_PAIRS,
    ) -> np.ndarray:
        """Return the log-probability of the token at each position.

        If `gradient` is given, overwrite it with the gradient of the total negative log-likelihood.
        """
        log_probs, layer_grads = self._run(
            sequence, positions, rare, BufferPool(), gradient is not None
        )
        if gradient is not None:
            gradient.fill(0)
            for layer, (rows, values) in zip(self._layers(gradient), layer_grads):
                layer[rows] = values
        return log_probs

    def _run(
        self,
        sequence: np.ndarray,
        positions: np.ndarray,
        rare: TokenBytePairs,
        buffers: BufferPool,
        training: bool,
    ) -> tuple[np.ndarray, list[Gradient]]:
        """Compute the token log-probability at each position and, if `training`, each layer's gradient."""
        embeddings, pair_embeddings, w_hidden, w_class, w_tree, w_byte = self._layers(
            self.weights
        )
        vocab_size = len(self._leaf_of)
        offsets = [offset for offset in range(-self.reach, self.reach + 1) if offset]
        targets = sequence.take(positions)
        context = np.stack(
            [sequence.take(positions + offset) for offset in offsets],
            axis=1,
            dtype=np.intp,
        ).ravel()
        (rare_target_rows, rare_target_ids), (rare_context_rows, rare_context_ids) = (
            _assign_rare_length_ids(x, vocab_size, rare) for x in (targets, context)
        )
        rare_context_ids, inverse = _unique_with_inverse(
            rare_context_ids, len(rare.lengths)
        )
        token_indices, context_pairs, counts = rare.of(rare_context_ids)
        pair_scales = counts / np.sqrt(
            np.bincount(token_indices, counts * counts), dtype=np.float32
        ).take(token_indices)
        pair_inputs = _scale_rows(
            pair_embeddings.take(context_pairs, axis=0), pair_scales
        )
        inputs = buffers.rows("inputs", embeddings, context)
        _add_rows(
            inputs,
            rare_context_rows,
            _sum_rows(token_indices, pair_inputs, len(rare_context_ids)).take(
                inverse, axis=0
            ),
        )
        inputs = inputs.reshape(len(positions), -1)
        state = buffers.product("state", inputs, w_hidden)
        np.tanh(state, out=state)
        state[:, -1] = 1

        classes = self._class_of.take(targets)
        paths = self._paths(targets)
        log_probs, state_grad, class_grad = _class_softmax(
            w_class, state, classes, buffers, training
        )
        tree_log_probs, tree_state_grad, tree_grad = _tree_softmax(
            w_tree, state[:, -FORK_SIZE:], paths, buffers, training
        )
        byte_log_probs, byte_state_grad, byte_grad = _byte_softmax(
            w_byte,
            state.take(rare_target_rows, axis=0),
            *rare.of(rare_target_ids),
            self.vocabulary.pair_chances,
            training,
        )
        log_probs += tree_log_probs
        log_probs[rare_target_rows] += byte_log_probs
        if not training:
            return log_probs, []

        state_grad[:, -FORK_SIZE:] += tree_state_grad
        _add_rows(state_grad, rare_target_rows, byte_state_grad)
        state_grad *= np.subtract(1, np.square(state, out=state), out=state)
        hidden_grad = _dense_gradient(inputs, state_grad)
        input_grad = buffers.product("inputs", state_grad, w_hidden.T).reshape(
            -1, EMBEDDING_SIZE
        )
        rare_input_grad = _sum_rows(
            inverse, input_grad.take(rare_context_rows, axis=0), len(rare_context_ids)
        )
        embedding_grad = _sparse_gradient(context, input_grad, vocab_size)
        pair_grad = _sparse_gradient(
            context_pairs,
            _scale_rows(rare_input_grad.take(token_indices, axis=0), pair_scales),
            BYTE_PAIRS,
        )
        return log_probs, [
            embedding_grad,
            pair_grad,
            hidden_grad,
            class_grad,
            tree_grad,
            byte_grad,
        ]

    def _paths(self, ids: np.ndarray) -> TreePaths:
        return TreePaths(
            self._leaf_of.take(ids), self._class_bounds.take(self._class_of.take(ids))
        )

    def train(
        self, blocks: Iterable[TextBlock], tokens_per_step: int, seed: int
    ) -> int:
        """Run one AdaGrad pass over all tokens in `blocks` and return the token count."""
        self.weights, rng, num_tokens = (
            _aligned_array(self.weights.shape, self.weights),
            np.random.default_rng(seed),
            0,
        )
        layers = list(
            zip(
                self._layers(self.weights),
                self._layers(_aligned_array(self.weights.shape, 1)),
            )
        )
        buffers = BufferPool()
        for tokens, offsets in map(tokenize, blocks):
            ids, rare = self.vocabulary.encode(tokens)
            sequence, positions = self.lay_out(ids, offsets)
            rng.shuffle(positions)
            for batch in iter_slices(len(positions), tokens_per_step):
                _, layer_grads = self._run(
                    sequence, positions[batch], rare, buffers, True
                )
                for (layer, accumulator), (rows, grad) in zip(layers, layer_grads):
                    for chunk in iter_slices(
                        len(rows), WEIGHTS_PER_UPDATE // layer.shape[1]
                    ):
                        _adagrad_step(layer, accumulator, rows[chunk], grad[chunk])
            num_tokens += len(positions)
        return num_tokens

    def score(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the sum of its token log-probabilities."""
        tokens, offsets = tokenize(block)
        (ids, rare), lengths = self.vocabulary.encode(tokens), np.diff(offsets)
        sequence, positions = self.lay_out(ids, offsets)
        log_probs = np.empty(len(ids))
        buffers = BufferPool()
        for batch in iter_slices(len(ids), TOKENS_PER_PASS):
            log_probs[batch], _ = self._run(
                sequence, positions[batch], rare, buffers, False
            )
        return lengths, np.bincount(
            np.repeat(np.arange(len(block)), lengths), log_probs, len(block)
        ).astype(float)


def _assign_rare_length_ids(
    ids: np.ndarray, vocab_size: int, rare: TokenBytePairs
) -> tuple[np.ndarray, np.ndarray]:
    """Replace rare token IDs in place with length bucket IDs. Return their positions and their indices in `rare`."""
    positions = np.flatnonzero(ids >= vocab_size)
    rare_ids = ids[positions] - vocab_size
    ids[positions] = np.minimum(rare.lengths[rare_ids], LONG_TOKEN)
    return positions, rare_ids


def _aligned_array(
    shape: tuple[int, ...], values: np.ndarray | float | None = None
) -> np.ndarray:
    """Allocate a cache-line-aligned array, so that reading a short row takes one memory access instead of two."""
    num_bytes = math.prod(shape) * np.dtype(np.float32).itemsize
    buffer = np.empty(num_bytes + CACHE_LINE_BYTES, np.uint8)
    array = np.ndarray(
        shape, np.float32, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES
    )
    if values is not None:
        array[:] = values
    return array


def _pieces(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a matrix into two views: a stack of row blocks sized for the CPU cache, and the remaining rows."""
    split = len(matrix) - len(matrix) % ROWS_PER_PRODUCT
    return matrix[:split].reshape(-1, ROWS_PER_PRODUCT, matrix.shape[1]), matrix[split:]


def _dense_gradient(left: np.ndarray, right: np.ndarray) -> Gradient:
    """Compute `left.T @ right` in row blocks and return it as a gradient over all rows."""
    (left_blocks, left_rest), (right_blocks, right_rest) = _pieces(left), _pieces(right)
    return (
        np.arange(left.shape[1]),
        (left_blocks.mT @ right_blocks).sum(axis=0) + left_rest.T @ right_rest,
    )


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Scale rows in place. For short rows, repeating the factors is faster than broadcasting them."""
    rows *= np.repeat(factors, rows.shape[1]).reshape(rows.shape)
    return rows


def _unique_with_inverse(
    indices: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row indices (unsorted) and the inverse mapping, in time independent of `num_rows`."""
    positions = np.arange(len(indices), dtype=np.min_scalar_type(len(indices)))
    slots = np.empty(num_rows, positions.dtype)
    inverse = np.empty(len(indices), np.intp)
    slots[indices] = positions
    representatives = slots.take(indices)
    unique_positions = np.flatnonzero(representatives == positions)
    inverse[unique_positions] = np.arange(len(unique_positions))
    return indices.take(unique_positions), inverse.take(representatives)


def _sum_rows(indices: np.ndarray, updates: np.ndarray, num_rows: int) -> np.ndarray:
    """Scatter-add `updates` into `num_rows` rows. Viewing them as complex numbers adds two columns at a time."""
    sums = np.zeros((num_rows, updates.shape[1]), np.float32)
    for column, values in zip(sums.view(np.complex64).T, updates.view(np.complex64).T):
        np.add.at(column, indices, values)
    return sums


def _sparse_gradient(
    indices: np.ndarray, updates: np.ndarray, num_rows: int
) -> Gradient:
    """Sum `updates` by row index, returning only the rows that appear in `indices`."""
    unique_indices, inverse = _unique_with_inverse(indices, num_rows)
    return unique_indices, _sum_rows(inverse, updates, len(unique_indices))


def _add_rows(
    layer: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> np.ndarray:
    """Add `updates` in place to the rows at `indices`, which must be unique.

    `updates` is overwritten with the sums and returned. Each row is written as a single array element.
    """
    updates += layer.take(indices, axis=0)
    row_dtype = np.dtype((np.void, layer.strides[0]))
    layer.view(row_dtype).put(indices, updates.view(row_dtype))
    return updates


def _adagrad_step(
    layer: np.ndarray, accumulator: np.ndarray, indices: np.ndarray, grad: np.ndarray
) -> None:
    """Apply one AdaGrad update to the rows at `indices`, which must be unique."""
    sum_squares = _add_rows(accumulator, indices, grad * grad)
    grad /= np.sqrt(sum_squares, out=sum_squares)
    _add_rows(layer, indices, np.multiply(grad, -LEARNING_RATE, out=grad))


def _logits_to_odds(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)


def _class_softmax(
    weights: np.ndarray,
    state: np.ndarray,
    classes: np.ndarray,
    buffers: BufferPool,
    training: bool,
) -> SoftmaxResult:
    """Score the target classes with a softmax over all classes."""
    odds = _logits_to_odds(buffers.product("choices", state, weights.T))
    normalizers = odds @ np.ones(len(weights), np.float32)
    targets = np.arange(0, odds.size, len(weights)) + classes
    probs = odds.take(targets) / normalizers
    log_probs = np.log(np.maximum(probs, LEAST_CHANCE)).astype(float)
    if not training:
        return log_probs, None, None
    odds *= (math.log(2) / normalizers)[:, None]
    odds.ravel()[targets] = math.log(2) * (probs - 1)
    return (
        log_probs,
        buffers.product("errors", odds, weights),
        _dense_gradient(odds, state),
    )


def _tree_softmax(
    weights: np.ndarray,
    state: np.ndarray,
    paths: TreePaths,
    buffers: BufferPool,
    training: bool,
) -> SoftmaxResult:
    """Score each path with a hierarchical softmax, making one binary decision per internal node."""
    node_weights = buffers.rows("choices", weights, paths.forks)
    sorted_state = state.take(paths.order, axis=0)
    signs = 1 - 2 * paths.turns.astype(np.float32)
    logits = np.empty(len(node_weights), np.float32)
    ones = np.ones(FORK_SIZE, np.float32)
    for leaf_slice, node_slice in paths.levels:
        np.dot(
            node_weights[node_slice] * sorted_state[leaf_slice],
            ones,
            out=logits[node_slice],
        )
    probs = 1 / (1 + _logits_to_odds(signs * logits))
    log_probs = paths.per_leaf(np.log(probs).astype(float))
    if not training:
        return log_probs, None, None
    logit_grad = math.log(2) * signs * (1 - probs)
    state_grad = np.zeros_like(sorted_state)
    for leaf_slice, node_slice in paths.levels:
        factors = logit_grad[node_slice].repeat(FORK_SIZE).reshape(-1, FORK_SIZE)
        state_grad[leaf_slice] += node_weights[node_slice] * factors
        np.multiply(sorted_state[leaf_slice], factors, out=node_weights[node_slice])
    return (
        log_probs,
        state_grad.take(paths.places, axis=0),
        _sparse_gradient(paths.forks, node_weights, len(weights)),
    )


def _byte_softmax(
    weights: np.ndarray,
    state: np.ndarray,
    token_indices: np.ndarray,
    pairs: np.ndarray,
    counts: np.ndarray,
    pair_probs: np.ndarray,
    training: bool,
) -> SoftmaxResult:
    """Score each pair's second byte with a softmax over all bytes, then sum per token, weighted by `counts`.

    A byte's odds factorize into a hidden-state term and a preceding-byte term. Exponentials are therefore computed
    once per token, regardless of its length, and one matrix product gives all of its softmax normalizers.
    """
    prev_bytes, inverse = _unique_with_inverse(pairs >> 8, 256)
    priors = pair_probs.take(prev_bytes, axis=0)
    odds = _logits_to_odds(state @ weights.T)
    normalizer_indices = token_indices * len(priors) + inverse
    targets = token_indices << 8 | pairs & 255
    normalizers = (odds @ priors.T).take(normalizer_indices)
    probs = odds.take(targets) / normalizers * pair_probs.take(pairs)
    log_probs = np.bincount(
        token_indices,
        counts * np.log(np.maximum(probs, LEAST_CHANCE)).astype(float),
        len(state),
    )
    if not training:
        return log_probs, None, None
    prior_weights = np.zeros((len(state), len(priors)), np.float32)
    np.add.at(prior_weights.ravel(), normalizer_indices, counts / normalizers)
    odds *= prior_weights @ priors
    np.subtract.at(odds.ravel(), targets, counts)
    odds *= math.log(2)
    return log_probs, odds @ weights, _dense_gradient(odds, state)


def fit_window_network(
    docs: DataFrame,
    min_count: int = 5,
    window_radius: int = 2,
    epochs: int = 1,
    averagings: int = 4,
    tokens_per_step: int = 4096,
    seed: int = 0,
) -> WindowNetwork:
    """Train on every token in the `text` column once per epoch. If there are no tokens, the network stays untrained.

    Tokens that occur at least `min_count` times get their own weights, about 100 bytes each, of which every task
    holds a few copies. All other tokens are embedded and predicted at the byte level.

    Each epoch hash-partitions the documents into `averagings` shards and averages the task replicas after each one.
    The result therefore depends on the corpus partitioning, but is deterministic for the same files and settings.
    """
    with default_settings(docs.sparkSession, {BATCH_LIMIT: str(TEXT_BATCH_BYTES)}):
        network = WindowNetwork(build_vocabulary(docs, min_count), window_radius, seed)
        for epoch in range(epochs):
            shard = pmod(xxhash64(lit(epoch), "text"), lit(averagings))
            for shard_id in range(averagings):
                _train_and_average(
                    docs.select("text").filter(shard == shard_id),
                    network,
                    tokens_per_step,
                    seed,
                )
    return network


def _train_and_average(
    texts: DataFrame, network: WindowNetwork, tokens_per_step: int, seed: int
) -> None:
    """Train one replica per task and update `network` in place to their average, weighted by token count.

    Tasks emit only nonzero weight deltas, in half precision, and each chunk of the weights is averaged independently.
    """
    broadcast_network = texts.sparkSession.sparkContext.broadcast(network)
    num_weights = len(network.weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker may still hold Arrow memory from token counting.
        pa.default_memory_pool().release_unused()
        blocks = (
            block for batch in batches for block in iter_text_blocks(batch["text"])
        )
        replica = copy.copy(broadcast_network.value)
        if num_tokens := replica.train(blocks, tokens_per_step, seed):
            for chunk in iter_slices(num_weights, WEIGHTS_PER_PART):
                deltas = replica.weights[chunk] - broadcast_network.value.weights[chunk]
                changed = deltas != 0
                bitmask = np.packbits(changed).tobytes()
                deltas = deltas[changed].astype(np.float16).tobytes()
                yield pa.record_batch(
                    {
                        "start": [chunk.start],
                        "tokens": [num_tokens],
                        "moved": [bitmask],
                        "moves": [deltas],
                    }
                )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(WEIGHTS_PER_PART))
        token_counts = Counter()
        for row in (row for batch in batches for row in batch.to_pylist()):
            indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(row["moved"], np.uint8)).view(bool)
            )
            np.add.at(
                sums[row["start"]],
                indices,
                row["tokens"] * np.frombuffer(row["moves"], np.float16).astype(float),
            )
            token_counts[row["start"]] += row["tokens"]
        for start, total in sums.items():
            mean = (total[: num_weights - start] / token_counts[start]).astype(
                np.float32
            )
            yield pa.record_batch({"start": [start], "moves": [mean.tobytes()]})

    task_deltas = texts.mapInArrow(
        train_partition, "start long, tokens long, moved binary, moves binary"
    )
    mean_deltas = task_deltas.repartition(
        get_shuffle_partitions(texts), "start"
    ).mapInArrow(average_deltas, "start long, moves binary")
    try:
        for start, deltas in zip(*mean_deltas.toArrow().columns):
            network.weights[start.as_py() :][:WEIGHTS_PER_PART] += np.frombuffer(
                deltas.as_buffer(), np.float32
            )
    finally:
        broadcast_network.destroy()


def with_pseudo_likelihood(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """Add `n_tokens`, `pseudo_log_likelihood` (natural log) and `pseudo_perplexity`, computed over the full `text`.

    Null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. All rows are preserved, including
    duplicates, and existing columns with these three names are replaced.
    """
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            token_counts, log_likelihoods = map(
                np.concatenate,
                zip(*map(broadcast_network.value.score, iter_text_blocks(texts))),
            )
            perplexities = pa.array(
                np.exp(np.minimum(-log_likelihoods / np.maximum(token_counts, 1), 700)),
                mask=token_counts == 0,
            )
            columns = {
                "n_tokens": token_counts,
                "pseudo_log_likelihood": log_likelihoods,
                "pseudo_perplexity": perplexities,
            }
            yield pa.record_batch(columns).to_struct_array()

    schema = "n_tokens long, pseudo_log_likelihood double, pseudo_perplexity double"
    return with_struct_fields(docs, batch_udf(score_batches, schema)("text"))
