"""Language identification with a byte-level convolutional neural network.

The network embeds bytes, convolves a fixed-length window with filters of several widths, max-pools each filter, and
predicts the language with a softmax. It is trained on a bounded sample and applied to every window of every text,
without a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from pagetempo.llm.arrays import TextBlock, spread, iter_slices, iter_text_blocks
from pagetempo.llm.frames import (
    batch_udf,
    collect_bounded_sample,
    uniform,
    with_struct_fields,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW, PADDING, EMBEDDING_SIZE = 128, 256, 8
EXCERPT_BYTES, MAX_LANGUAGES = 1024, 1000
WINDOWS_PER_STEP = 64
WINDOWS_PER_PASS = 24
LEARNING_RATE = 0.02


class ByteConvNet:
    """Byte-level CNN classifier. Filters are stored as columns of one kernel matrix, with narrower ones zero-padded."""

    def __init__(
        self,
        languages: Sequence[str],
        filter_widths: Sequence[int],
        num_filters: int,
        rng: np.random.Generator,
    ):
        self.languages = list(languages)
        self.taps = max(filter_widths)
        self.mask = (
            np.arange(self.taps * EMBEDDING_SIZE)[:, None]
            < np.repeat(filter_widths, num_filters) * EMBEDDING_SIZE
        )
        num_features = self.mask.shape[1]
        self.embedding = (
            rng.standard_normal((PADDING + 1, EMBEDDING_SIZE), np.float32) * 0.5
        )
        self.kernel = rng.standard_normal(self.mask.shape, np.float32) * 0.2 * self.mask
        self.filter_bias = np.zeros(num_features, np.float32)
        self.output = np.zeros((num_features, len(languages)), np.float32)
        self.output_bias = np.zeros(len(languages), np.float32)

    def windows(
        self, block: TextBlock, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one padded byte window per start offset. Windows overlap so that no n-gram is lost at a boundary."""
        positions = starts[:, None] + np.arange(WINDOW + self.taps - 1)
        return np.where(
            positions < ends[:, None],
            block.data.take(positions, mode="clip"),
            np.int64(PADDING),
        )

    def shares(self, block: TextBlock) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by their byte length."""
        lengths = np.diff(block.bounds)
        text_idx, window_idx = spread(-(-lengths // WINDOW))
        starts = block.bounds[text_idx] + window_idx * WINDOW
        ends = block.bounds[text_idx + 1]
        weights = np.minimum(ends - starts, WINDOW) / lengths[text_idx]
        probs = np.zeros((len(block), len(self.languages)))
        for chunk in iter_slices(len(text_idx), WINDOWS_PER_PASS):
            _, feature_maps = self._convolve(
                self.windows(block, starts[chunk], ends[chunk])
            )
            np.add.at(
                probs,
                text_idx[chunk],
                self._classify(feature_maps)[1] * weights[chunk, None],
            )
        return probs

    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.kernel,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients in `weights` order. They flow only through the max-pooled positions."""
        patches, feature_maps = self._convolve(windows)
        pooled, logits_grad = self._classify(feature_maps)
        window_idx = np.arange(len(windows))
        logits_grad[window_idx, labels] -= 1
        logits_grad /= len(windows)
        pooled_grad = logits_grad @ self.output.T * (pooled > 0)
        max_positions = feature_maps.argmax(axis=0)
        kernel_grad = (
            np.einsum(
                "wfi,wf->if", patches[max_positions, window_idx[:, None]], pooled_grad
            )
            * self.mask
        )
        input_bytes = windows[
            window_idx[:, None, None], max_positions[:, :, None] + np.arange(self.taps)
        ].ravel()
        input_grad = (pooled_grad[:, :, None] * self.kernel.T).reshape(
            -1, EMBEDDING_SIZE
        )
        embedding_grad = np.stack(
            [np.bincount(input_bytes, column, PADDING + 1) for column in input_grad.T],
            axis=1,
        )
        return [
            embedding_grad,
            kernel_grad,
            pooled_grad.sum(axis=0),
            pooled.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and the feature maps, both indexed by (position, window)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.kernel), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return patches, (patches.reshape(-1, len(self.kernel)) @ self.kernel).reshape(
            WINDOW, len(windows), -1
        )

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_network(
    labelled_df: DataFrame,
    max_documents: int = 16_000,
    filter_widths: Sequence[int] = (2, 3, 5),
    num_filters: int = 16,
    training_steps: int = 600,
    seed: int = 0,
) -> ByteConvNet:
    """Train a network with `num_filters` filters per width on the `text` and `lang` columns of `labelled_df`.

    Samples at most `max_documents` distinct texts, with an equal quota per language, and takes a one-kilobyte excerpt
    of each at a random offset. Rows with no language or no letters are ignored; if none remain, the network has no
    languages. The result is deterministic regardless of row order or partitioning.
    """
    sample = _sample_excerpts(labelled_df, max_documents)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteConvNet(languages, filter_widths, num_filters, rng)
    if len(languages) > 1:
        _train(
            network,
            TextBlock.of(sample["excerpt"].combine_chunks()),
            labels,
            training_steps,
            rng,
        )
    return network


def _sample_excerpts(labelled_df: DataFrame, max_documents: int) -> pa.Table:
    texts_df = labelled_df.select("text", "lang").filter(col("lang").isNotNull())
    lang_counts = texts_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it does not hold languages."
        )
    count_by_lang = create_map(
        *(lit(value) for row in lang_counts for value in row)
    ).cast("map<string, long>")
    start = 1 + pmod(
        xxhash64("text"), greatest(octet_length("text") - EXCERPT_BYTES + 1, lit(1))
    )
    excerpts_df = texts_df.filter(col("text").rlike(LETTER_PATTERN)).select(
        "lang",
        substring(col("text").cast("binary"), start.cast("int"), EXCERPT_BYTES).alias(
            "excerpt"
        ),
        (uniform("text") * count_by_lang[col("lang")]).alias("place"),
    )
    return collect_bounded_sample(
        excerpts_df,
        col("place"),
        max_documents / max(len(lang_counts), 1),
        max_documents,
    )


def _train(
    network: ByteConvNet,
    texts: TextBlock,
    labels: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train on random windows using Adam with learning rate decay. Some windows are truncated to mimic text endings."""
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights()
    ]
    for step in range(1, num_steps + 1):
        text_idx = rng.integers(len(texts), size=WINDOWS_PER_STEP)
        text_starts = texts.bounds[text_idx]
        text_ends = texts.bounds[text_idx + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - WINDOW, text_starts) + 1
        )
        ends = np.minimum(
            text_ends, starts + rng.integers(4, 3 * WINDOW, size=WINDOWS_PER_STEP)
        )
        gradients = network.gradients(
            network.windows(texts, starts, ends), labels[text_idx]
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def with_language(docs_df: DataFrame, network: ByteConvNet) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` from 0 to 1, based only on the full `text`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the network has no languages.
    Ties go to the first language in code point order. All rows are preserved, and existing columns with these two
    names are replaced.
    """
    lang_codes = pa.array([*network.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            predictions = np.full(len(texts), len(network.languages))
            scores = np.zeros(len(texts))
            has_letter = (
                pc.match_substring_regex(texts, LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            if network.languages and has_letter.any():
                probs = np.concatenate(
                    [network.shares(block) for block in iter_text_blocks(texts)]
                )[has_letter]
                predictions[has_letter], scores[has_letter] = probs.argmax(
                    axis=1
                ), probs.max(axis=1).clip(0, 1)
            yield pa.StructArray.from_arrays(
                [lang_codes.take(predictions), pa.array(scores)], ["lang_pred", "score"]
            )

    return with_struct_fields(
        docs_df, batch_udf(predict, "lang_pred string, score double")("text")
    )


def filter_by_language_score(
    docs_df: DataFrame, network: ByteConvNet, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose text is in a known language with a score of at least `min_score`.

    The default threshold keeps texts split evenly between two languages. If the network has no languages, texts
    cannot be scored, so only those that are null or contain no letters are dropped.
    """
    if not network.languages:
        return docs_df.filter(col("text").rlike(LETTER_PATTERN))
    scored_df = with_language(docs_df.select(struct("*").alias("row"), "text"), network)
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")
