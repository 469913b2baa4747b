import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from pagetempo.llm.arrays import TextBlock
from pagetempo.llm.pseudo_likelihood import (
    HIDDEN_SIZE,
    LONG_TOKEN,
    Vocabulary,
    WindowNetwork,
    _iter_token_counts,
    build_vocabulary,
    fit_window_network,
    with_pseudo_likelihood,
)
from pagetempo.llm.queries import read_corpus_table
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def reference_tokens(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+", (text or "").encode()
    )


def make_paired_token_text(seed: int, num_pairs: int = 100) -> str:
    """Generate synthetic text in which each `leftN` token is followed by the matching `rightN`."""
    return " ".join(
        f"left{pair_id} right{pair_id}"
        for pair_id in random.Random(seed).choices(range(10), k=num_pairs)
    )


@pytest.fixture(scope="module")
def network(spark):
    docs = make_df(spark, [(seed, make_paired_token_text(seed)) for seed in range(200)])
    return fit_window_network(docs, averagings=2, tokens_per_step=128)


def test_vocabulary_counts_every_token(spark):
    rows = [(seed, prose(seed)) for seed in range(20)] + make_edge_case_documents()
    counts = Counter(token for row in rows for token in reference_tokens(row[1]))
    short_tokens = sorted(
        (token for token in counts if len(token) < LONG_TOKEN),
        key=lambda token: (-counts[token], token),
    )
    frequent_tokens = [token for token in short_tokens if counts[token] >= 5]
    vocabulary = build_vocabulary(make_df(spark, rows), min_count=5)
    assert 20 <= len(frequent_tokens) < len(short_tokens)
    assert vocabulary.tokens.to_pylist() == frequent_tokens
    assert vocabulary.counts[LONG_TOKEN + 1 :].tolist() == [
        counts[token] for token in frequent_tokens
    ]
    assert vocabulary.counts.sum() == counts.total()
    bigram_counts = Counter(
        pair
        for token in counts.elements()
        if token not in frequent_tokens
        for pair in pairwise(b" " + token)
    )
    assert {
        divmod(pair, 256): count
        for pair, count in enumerate(vocabulary.rare_pairs)
        if count
    } == bigram_counts


@pytest.mark.parametrize("counts_per_merge", [1, 100, 10**6])
def test_token_counts_are_independent_of_merge_threshold(monkeypatch, counts_per_merge):
    texts = [None, " ", *map(prose, range(20)), ""]
    monkeypatch.setattr(
        "pagetempo.llm.pseudo_likelihood.COUNTS_PER_MERGE", counts_per_merge
    )
    partial_counts = _iter_token_counts(
        TextBlock.of(pa.array([text], pa.string())) for text in texts
    )
    totals = sum(
        (
            Counter(dict(zip(tokens.to_pylist(), counts)))
            for tokens, counts in partial_counts
        ),
        Counter(),
    )
    assert totals == Counter(
        token for text in texts for token in reference_tokens(text)
    )


def test_vocabulary_grows_with_corpus(spark):
    for size in (3000, 9000):
        words = [f"word{i}" for i in range(size)]
        trained_network = fit_window_network(
            make_df(spark, [(doc_id, " ".join(words)) for doc_id in range(5)]),
            averagings=1,
        )
        assert len(trained_network.vocabulary.tokens) == size


def make_synthetic_vocabulary(size: int) -> Vocabulary:
    words = pa.array([b"word%d" % i for i in range(size)], pa.large_binary())
    return Vocabulary(
        words,
        np.ones(LONG_TOKEN + 1 + size),
        np.random.default_rng(0).integers(0, 50, 2**16),
    )


@pytest.mark.parametrize("size", [0, 1, 20000])
def test_token_ids_match_dict_lookup(size):
    vocabulary = make_synthetic_vocabulary(size)
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(vocabulary.tokens.to_pylist(), LONG_TOKEN + 1)
    }
    tokens = [b"word%d" % i for i in range(30000)] + [
        b"word0",
        b"word0\0",
        b"\xff" * 70000,
        b"word1",
    ]
    ids = vocabulary.ids(pa.array(tokens, pa.large_binary()))
    assert ids.tolist() == [
        token_to_id.get(token, min(len(token), LONG_TOKEN)) for token in tokens
    ]


def test_token_lookup_memory_does_not_scale_with_vocabulary_size():
    def measure_peak_memory(vocabulary: Vocabulary) -> int:
        vocabulary.ids(tokens)
        tracemalloc.start()
        try:
            vocabulary.ids(tokens)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    tokens = pa.array([b"word%d" % i for i in range(100)], pa.large_binary())
    assert measure_peak_memory(
        make_synthetic_vocabulary(200000)
    ) < 2 * measure_peak_memory(make_synthetic_vocabulary(200))


def test_exp2_evaluations_do_not_grow_with_rare_token_length(monkeypatch):
    network = WindowNetwork(make_synthetic_vocabulary(10), 2, 0)
    original_exp2 = np.exp2
    input_sizes = []

    def exp2_spy(values: np.ndarray, **kwargs) -> np.ndarray:
        input_sizes.append(values.size)
        return original_exp2(values, **kwargs)

    def count_exp2_evaluations(text: str) -> int:
        input_sizes.clear()
        network.score(TextBlock.of(pa.array([text])))
        return sum(input_sizes)

    monkeypatch.setattr(np, "exp2", exp2_spy)
    assert (
        0
        < count_exp2_evaluations("abcdefghijklmnopqrstuvwxyz")
        <= count_exp2_evaluations("ab")
    )


def test_rare_token_scores_match_per_byte_softmax():
    vocabulary = make_synthetic_vocabulary(10)
    logits = np.random.default_rng(1).normal(0, 2, 256)
    network = WindowNetwork(vocabulary, 1, 0)
    tokens = [b"x", b"banana", "größer".encode(), b"abc" * 50]
    # The per-byte weights are at the end of the weight vector, and each byte's last weight is its bias.
    network.weights[-256 * HIDDEN_SIZE :].reshape(256, HIDDEN_SIZE)[:, -1] = logits
    unnormalised_probs = np.exp(vocabulary.pair_scores).reshape(256, 256) * 2**logits
    byte_log_probs = np.log(
        unnormalised_probs / unnormalised_probs.sum(axis=1, keepdims=True)
    )
    ids, rare = vocabulary.encode(pa.array(tokens, pa.large_binary()))
    scores = network.predict(*network.lay_out(ids, np.array([0, len(ids)])), rare=rare)
    expected = [
        sum(byte_log_probs[pair] for pair in pairwise(b" " + token)) for token in tokens
    ]
    assert scores + math.log(len(vocabulary.counts)) == pytest.approx(expected, 1e-5)


def test_out_of_vocabulary_words_act_as_both_targets_and_context(spark):
    # Two synthetic dialects whose words all have the same length and almost never repeat.
    rng = random.Random(0)
    alphabets = {"north": "abcdef", "south": "uvwxyz"}

    def generate_word(dialect: str) -> str:
        return "".join(rng.choices(alphabets[dialect], k=10))

    def score_text(text: str) -> float:
        return trained_network.score(TextBlock.of(pa.array([text])))[1][0]

    def score_tokens(*tokens: str) -> np.ndarray:
        ids, rare = trained_network.vocabulary.encode(
            pa.array(tokens, pa.large_binary())
        )
        return trained_network.predict(
            *trained_network.lay_out(ids, np.array([0, len(ids)])), rare=rare
        )

    docs = make_df(
        spark,
        list(
            enumerate(
                f"{dialect} {generate_word(dialect)}" for dialect in [*alphabets] * 3000
            )
        ),
    )
    trained_network, north_word, south_word = fit_window_network(
        docs, averagings=2, tokens_per_step=32
    ), *map(generate_word, alphabets)
    matched_score = score_text(f"north {north_word}") + score_text(
        f"south {south_word}"
    )
    assert (
        matched_score
        > score_text(f"north {south_word}") + score_text(f"south {north_word}") + 2
    )
    assert (
        score_tokens("north", north_word)[1] > score_tokens("south", north_word)[1] + 1
    )
    assert (
        score_tokens("north", north_word)[0] > score_tokens("north", south_word)[0] + 1
    )


def test_hierarchical_softmax_initialises_to_unigrams_and_sums_to_one():
    rng = np.random.default_rng(0)
    words = [b"word%d" % i for i in range(9000)]
    vocabulary = Vocabulary(
        pa.array(words), rng.integers(5, 500, LONG_TOKEN + 1 + len(words))
    )
    network = WindowNetwork(vocabulary, 1, 0)
    vocab_size = len(vocabulary.counts)
    unseen_tokens = pa.array([pair.to_bytes(2) for pair in range(2**16)])
    ids, rare = vocabulary.encode(unseen_tokens)
    sequence = np.array(
        [[40, masked_id, ids[7]] for masked_id in [*range(vocab_size), *ids]]
    ).ravel()
    scores = network.predict(sequence, np.arange(1, len(sequence), 3), rare=rare)
    assert np.allclose(
        scores[:vocab_size],
        np.log(vocabulary.counts / vocabulary.counts.sum()),
        atol=0.003,
    )
    assert np.allclose(
        scores[vocab_size:], scores[2] + vocabulary.spelling(unseen_tokens)
    )
    network.weights += rng.normal(0, 0.2, len(network.weights))
    probs = np.exp(network.predict(sequence, np.arange(1, len(sequence), 3), rare=rare))
    assert probs[:vocab_size].sum() == pytest.approx(1, 1e-5)
    assert probs[vocab_size:].sum() == pytest.approx(probs[2], 1e-4)


def test_rare_token_scores_follow_corpus_byte_bigrams(spark):
    vocabulary = build_vocabulary(
        make_df(spark, [(seed, prose(seed)) for seed in range(20)]), min_count=36
    )
    typical_score, shuffled_score = vocabulary.spelling(
        pa.array([b"kanimutakoti", b"aaiiuoknmtkt"])
    )
    assert typical_score > shuffled_score + 20
    assert np.exp(
        vocabulary.spelling(pa.array([pair.to_bytes(2) for pair in range(2**16)]))
    ).sum() == pytest.approx(1)


def test_held_out_tokens_are_predicted_from_bidirectional_context(network):
    ids = network.vocabulary.ids(
        pa.array(reference_tokens(make_paired_token_text(999)), pa.large_binary())
    )
    probs = np.exp(network.predict(*network.lay_out(ids, np.array([0, len(ids)]))))
    assert probs[::2].mean() > 0.8 and probs[1::2].mean() > 0.8


def test_masked_token_probabilities_sum_to_one(network):
    windows = np.array(
        [
            [33, 44, masked_id, 45, 36]
            for masked_id in range(len(network.vocabulary.counts))
        ]
    )
    assert np.exp(
        network.predict(windows.ravel(), np.arange(len(windows)) * 5 + 2)
    ).sum() == pytest.approx(1, 1e-5)


def test_document_score_is_sum_of_window_scores_including_edge_cases(spark, network):
    def score_window(window: tuple[bytes | None, ...]) -> float:
        sequence = np.zeros(5, int)
        ids, rare = network.vocabulary.encode(
            pa.array(filter(None, window), pa.large_binary())
        )
        sequence[[token is not None for token in window]] = ids
        return network.predict(sequence, np.array([2]), rare=rare)[0]

    def compute_reference_score(text: str | None) -> float:
        tokens = [None, None, *reference_tokens(text), None, None]
        window_counts = Counter(
            tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        )
        return sum(n * score_window(window) for window, n in window_counts.items())

    rows = [(1, make_paired_token_text(1)), (2, "left1")] + make_edge_case_documents()
    scored_rows = with_pseudo_likelihood(
        with_conflicting_columns(make_df(spark, rows), "n_tokens"), network
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.n_tokens == len(reference_tokens(row.text))
        assert row.pseudo_log_likelihood == pytest.approx(
            compute_reference_score(row.text), 1e-4
        )
        assert (
            math.isfinite(row.pseudo_perplexity)
            if row.n_tokens
            else row.pseudo_perplexity is None
        )


def test_trained_network_outperforms_unigram_baseline_on_held_out_documents(
    spark, shop
):
    docs = read_corpus_table(spark, shop, "documents")
    trained_network = fit_window_network(docs.filter("doc_id % 5 > 0"))
    networks = trained_network, WindowNetwork(trained_network.vocabulary, 2, 0)
    scored_dfs = (
        with_pseudo_likelihood(docs.filter("doc_id % 5 = 0"), model)
        for model in networks
    )
    trained_score, baseline_score = (
        df.selectExpr("sum(pseudo_log_likelihood) / sum(n_tokens)").first()[0]
        for df in scored_dfs
    )
    assert trained_score > baseline_score + 0.3


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(
        Vocabulary(pa.array([b"a", b"b"]), np.ones(LONG_TOKEN + 3)), 1, 0
    )
    network.weights += rng.normal(0, 0.2, len(network.weights))
    sequence, positions = network.lay_out(
        rng.integers(1, LONG_TOKEN + 3, 40), np.array([0, 15, 40])
    )
    gradient = np.zeros_like(network.weights)
    initial_weights = network.weights
    network.predict(sequence, positions, gradient)
    for direction in rng.standard_normal((4, len(initial_weights)), np.float32):
        losses = []
        for step in (1e-3, -1e-3):
            network.weights = initial_weights + step * direction
            losses.append(-network.predict(sequence, positions).sum())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient @ direction, rel=0.01, abs=0.02
        )


def test_hierarchical_softmax_and_byte_model_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    words = [b"word%d" % i for i in range(900)]
    network = WindowNetwork(
        Vocabulary(pa.array(words[:600]), np.ones(LONG_TOKEN + 601)), 2, 0
    )
    network.weights += rng.normal(0, 0.2, len(network.weights))
    ids, rare = network.vocabulary.encode(
        pa.array([b"ab" * 20, *random.Random(0).choices(words, k=39)])
    )
    sequence, positions = network.lay_out(ids, np.array([0, 15, 40]))
    gradient = np.zeros_like(network.weights)
    initial_weights = network.weights
    network.predict(sequence, positions, gradient, rare)
    for direction in rng.standard_normal((4, len(initial_weights)), np.float32):
        losses = []
        for step in (1e-3, -1e-3):
            network.weights = initial_weights + step * direction
            losses.append(-network.predict(sequence, positions, rare=rare).sum())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient @ direction, rel=0.01, abs=0.02
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_without_tokens(spark, rows):
    docs = make_df(spark, rows)
    scored_df = with_pseudo_likelihood(docs, fit_window_network(docs, averagings=1))
    assert [row[-3:] for row in scored_df.collect()] == [(0, 0.0, None)] * len(rows)
