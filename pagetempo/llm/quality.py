"""Score document quality with hierarchical empirical Bayes.

A classifier maps text features to evidence: their log-likelihood ratio between good and bad documents. This
evidence updates a prior based on the document's host and path. Each path's rate of good documents is shrunk towards
its host's rate, and each host's towards the corpus rate, with the shrinkage estimated from the variance between
paths or hosts in the same corpus. Site statistics need only sums, so a site's documents are never collected.
"""

import operator
import string
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    try_divide,
    when,
)

from pagetempo.llm.frames import (
    null_safe_join,
    batch_udf,
    collect_bounded_sample,
    document_key,
    materialize_for_join,
    uniform,
)
from pagetempo.operators.joins import join_lookup
from pagetempo.sources.scratch import materialize

# Byte classes whose relative frequencies are features: uppercase, digits, punctuation, other symbols, newlines.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)],
    float,
)
NUM_FEATURES = len(BYTE_CLASSES) + 6
KNOT_QUANTILES = (0, 0.05, 0.5, 0.9, 0.97)
RIDGE = 1.0
NEWTON_STEPS = 25
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e4
URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)[^/?#]*(?:/([^/?#]*)/)?"


def text_features(text: Column | str) -> Column:
    """Compute language-independent quality features over the full text. Return null for text with no words."""

    def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = texts.cast(pa.large_binary())
            yield pa.array(
                [_extract_features(value.as_py() or b"") for value in encoded],
                pa.list_(pa.float32()),
            )

    return batch_udf(featurize_batches, "array<float>")(text)


def _extract_features(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    counts = Counter(words)
    lines = [line for line in text.splitlines() if line]
    return [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ BYTE_CLASS_MATRIX
        / len(text),
        np.log(len(words)),
        np.log(len(text) / len(words)),
        1 - len(counts) / len(words),
        (max(counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, islice(words, 1, None))) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    ]


def fit_quality_classifier(
    examples: DataFrame, max_examples: int
) -> tuple[Column, float]:
    """Fit the classifier and return its evidence expression over `features` and the base log-odds of a good `label`.

    The model is a ridge logistic regression with a linear spline per feature, fitted on at most `max_examples` rows.
    With fewer than two distinct labels in the sample, the evidence is 0 for every text.
    """
    fraction = max_examples / max(examples.count(), 1)
    sample = collect_bounded_sample(
        examples, uniform("doc_id", "features"), fraction, max_examples
    )
    labels = sample["label"].to_numpy()
    base_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(np.unique(labels)) < 2:
        return when(col("features").isNotNull(), 0.0), base_log_odds
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(float)
    )
    knots = np.quantile(features, KNOT_QUANTILES, axis=0)
    max_values = features.max(axis=0)
    scales = np.tile(features.std(axis=0) + 1e-3, len(knots))
    basis = np.maximum(features[:, None] - knots, 0).reshape(len(labels), -1)
    means = basis.mean(axis=0)
    weights = _fit_logistic_regression(
        np.column_stack([np.ones(len(labels)), (basis - means) / scales]),
        labels,
        base_log_odds,
    )
    slopes = weights[1:] / scales
    evidence = lit(float(weights[0] - slopes @ means))
    for feature, (feature_knots, coefs) in enumerate(
        zip(knots.T.tolist(), slopes.reshape(knots.shape).T.tolist())
    ):
        # Clip to the training maximum so that the spline stays constant outside the observed range.
        value = least(col("features")[feature], lit(float(max_values[feature])))
        evidence += sum(
            coef * greatest(value - knot, lit(0.0))
            for knot, coef in zip(feature_knots, coefs)
        )
    return when(col("features").isNotNull(), evidence), base_log_odds


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, offset: float
) -> np.ndarray:
    """Fit the weights by Newton's method, capping the step norm to avoid overshooting on separable classes."""
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh((design @ weights + offset) / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - RIDGE * weights)
        weights += step / max(1.0, np.linalg.norm(step))
    return weights


def with_site_priors(docs: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior` to a materialized DataFrame with `host`, `path` and `vote` (0 to 1, or null).

    Both are leave-one-out posterior means of the rate of good documents. A document's own vote is excluded because
    its text already counts as evidence.
    """
    vote_aggs = count("vote").alias("path_votes"), F.sum(
        coalesce("vote", lit(0.0))
    ).alias("path_good")
    paths = materialize(docs.groupBy("host", "path").agg(*vote_aggs))
    hosts = paths.groupBy("host").agg(
        F.sum("path_votes").alias("host_votes"), F.sum("path_good").alias("host_good")
    )
    sites = materialize_for_join(join_lookup(paths, hosts, ["host"]))
    total_votes, total_good = paths.agg(F.sum("path_votes"), F.sum("path_good")).first()
    total_votes = total_votes or 0
    total_good = total_good or 0.0
    host_strength = _estimate_prior_strength(
        hosts, "host", lit(total_votes), lit(total_good)
    )
    path_strength = _estimate_prior_strength(
        sites, "path", col("host_votes"), col("host_good")
    )

    def posterior_mean(level: str, parent_rate: Column, strength: float) -> Column:
        good = greatest(col(f"{level}_good") - coalesce("vote", lit(0.0)), lit(0.0))
        return (good + strength * parent_rate) / (
            col(f"{level}_votes") - isnotnull("vote").cast("int") + strength
        )

    return (
        join_lookup(docs, sites, ["host", "path"])
        .withColumn(
            "host_prior",
            posterior_mean(
                "host", lit((total_good + 1) / (total_votes + 2)), host_strength
            ),
        )
        .withColumn(
            "path_prior", posterior_mean("path", col("host_prior"), path_strength)
        )
        .select(*docs.columns, "host_prior", "path_prior")
    )


def _estimate_prior_strength(
    groups: DataFrame, level: str, parent_votes: Column, parent_good: Column
) -> float:
    """Estimate the beta-binomial prior strength, in votes, by the method of moments on Pearson's statistic."""
    votes = col(f"{level}_votes")
    rate = try_divide(parent_good, parent_votes)
    informative_groups = groups.filter(
        (votes > 0) & (votes < parent_votes) & rate.between(1e-9, 1 - 1e-9)
    )
    pearson = (col(f"{level}_good") - votes * rate) ** 2 / (votes * rate * (1 - rate))
    expected = 1 - votes / parent_votes
    excess, max_excess = informative_groups.agg(
        F.sum(pearson - expected), F.sum((votes - 1) * expected)
    ).first()
    return (
        min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if max_excess and excess > 0
        else MAX_STRENGTH
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    urls: DataFrame,
    min_score: float = 0.5,
    max_examples: int = 30_000,
) -> DataFrame:
    """Return one row per input row with its key, `host`, `path`, `text_score`, priors, `quality_score` and `keep`.

    `labels` has `doc_id` and `quality` (0 or 1), and `urls` has `doc_id` and `url`; either may cover only some
    documents. Multiple labels are averaged, other label values are ignored, and the lexicographically smallest URL
    is used. `path` is the URL's top-level directory. Without a URL, `host` falls back to `source`, even if null.
    Each document contributes a vote to its site's priors: its label if it has one, otherwise its `text_score`.

    Null or blank text scores 0 and has no vote. If there are no labels, all other text scores 0.5. `min_score` is
    inclusive. Duplicate rows each contribute a vote and an output row. Other columns are ignored.
    """
    key_cols = [value.alias(name) for name, value in document_key().items()]
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_urls = urls.groupBy("doc_id").agg(lower(F.min("url")).alias("url"))
    host = coalesce(nullif(regexp_extract("url", URL_PATTERN, 1), lit("")), "source")
    path = concat(lit("/"), coalesce(regexp_extract("url", URL_PATTERN, 2), lit("")))
    enriched = docs.select(*key_cols, "source", text_features("text").alias("features"))
    for lookup in (doc_labels, doc_urls):
        enriched = join_lookup(
            enriched, lookup.filter(col("doc_id").isNotNull()), ["doc_id"], "left"
        )
    doc_features = materialize(
        enriched.withColumns({"host": host, "path": path}).drop("url", "source")
    )

    examples = doc_features.select("doc_id", "features", "label").dropna()
    evidence, base_log_odds = fit_quality_classifier(examples, max_examples)
    doc_evidence = materialize(
        doc_features.withColumn("evidence", evidence).drop("features")
    )
    text_score = _sigmoid(col("evidence") + base_log_odds)
    doc_votes = doc_evidence.withColumn(
        "vote", when(text_score.isNotNull(), coalesce("label", text_score))
    )
    prior = least(col("path_prior"), lit(1 - 1e-12))
    score = coalesce(
        F.round(_sigmoid(col("evidence") + log(prior / (1 - prior))), 9), lit(0.0)
    )
    return with_site_priors(doc_votes).select(
        *document_key(),
        "host",
        "path",
        coalesce(text_score, lit(0.0)).alias("text_score"),
        "host_prior",
        "path_prior",
        score.alias("quality_score"),
        (score >= min_score).alias("keep"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def drop_low_quality(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out documents rejected by `score_quality`, leaving the remaining rows unchanged."""
    join_keys = document_key()
    return null_safe_join(
        docs,
        materialize_for_join(scores.filter(~col("keep")).select(*join_keys).distinct()),
        join_keys,
        "anti",
    )
