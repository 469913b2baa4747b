import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pagetempo.llm.quality import drop_low_quality, score_quality, with_site_priors
from pagetempo.llm.queries import read_corpus_table, quality_scores
from tests.llm.corpus import (
    LABEL_SCHEMA,
    collect_multiset,
    make_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

URL_SCHEMA = pa.schema({"doc_id": pa.int64(), "url": pa.string()})
VOTE_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "vote": pa.float64()}
)


def test_held_out_accuracy(spark, large_shop):
    docs, labels = (
        read_corpus_table(spark, large_shop, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs,
        labels.filter("doc_id % 3 > 0"),
        make_df(spark, [], URL_SCHEMA),
        max_examples=2000,
    )
    held_out = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id").select(
        "keep", col("quality") == 1
    )
    predicted, is_positive = np.array(held_out.collect()).T
    assert (
        (predicted == is_positive).mean() > 0.95
        and predicted[is_positive].mean() > 0.98
        and predicted[~is_positive].mean() < 0.25
    )


def test_host_and_path_are_derived_from_page_urls(spark, shop):
    rows = quality_scores(spark, shop).collect()
    assert len(rows) == 1000 and all(0 <= row.quality_score <= 1 for row in rows)
    assert {row.path for row in rows if ".example." in row.host} == {
        "/en",
        "/de",
        "/fr",
        "/es",
    }
    assert not any(row.host.startswith("www.") for row in rows)


def test_site_prior_determines_score_when_text_is_uninformative(spark):
    positive_rates = {
        "good.test/a": 0.95,
        "bad.test/a": 0.05,
        "both.test/news": 0.95,
        "both.test/spam": 0.05,
    }
    sites = (
        [site for site in positive_rates for _ in range(60)]
        + list(positive_rates)
        + ["new.test/a"]
    )
    rng = random.Random(0)
    labels = [
        (doc_id, int(rng.random() < positive_rates[site]))
        for doc_id, site in enumerate(sites[:240])
    ]
    urls = [
        (doc_id, f"https://user@WWW.{site}/{doc_id}?x=/y/")
        for doc_id, site in enumerate(sites)
    ]
    docs = make_df(spark, [(doc_id, prose(0)) for doc_id in range(len(sites))])
    scores = score_quality(
        docs, make_df(spark, labels, LABEL_SCHEMA), make_df(spark, urls, URL_SCHEMA)
    )
    unlabelled = scores.filter("doc_id >= 240").orderBy("doc_id").collect()
    assert [row.host + row.path for row in unlabelled] == sites[240:]
    assert [row.quality_score for row in unlabelled] == pytest.approx(
        [*positive_rates.values(), 0.5], abs=0.1
    )


def test_host_priors_are_leave_one_out_and_recover_shrinkage_strength(spark):
    rng = np.random.default_rng(0)
    positive_rates = rng.beta(8, 2, 600)
    votes = [
        (f"h{n}", "/", float(rng.random() < rate))
        for n, rate in enumerate(positive_rates)
        for _ in range(30)
    ]
    votes += [("sparse", "/", 0.0), ("sparse", "/", None), (None, None, None)]
    priors = {
        (row.host, row.vote): row.host_prior
        for row in with_site_priors(make_df(spark, votes, VOTE_SCHEMA)).collect()
    }
    global_prior = priors[None, None]
    assert global_prior == pytest.approx(0.8, abs=0.02) and priors[
        "sparse", 0.0
    ] == pytest.approx(global_prior)
    # One negative vote reduces the prior by a fraction 1 / (1 + strength), and Beta(8, 2) has strength 10.
    assert priors["sparse", None] / (
        global_prior - priors["sparse", None]
    ) == pytest.approx(10, rel=0.2)


def test_scores_edge_case_rows_and_drops_spam_and_blank_documents(spark):
    # The spam documents are synthetic test data.
    rows = [
        (n, prose(n) if n % 4 else f"BUY{n}!! " * 60, "ka", "s") for n in range(80)
    ] + make_edge_case_documents()
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (1000, 1),
        (5000, 0),
    ]
    urls = [
        (1, None),
        (2, "no address"),
        (3, "//b.test"),
        (3, "//a.test"),
        (None, "//c.test"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "keep", "label", "url", "host", "quality", "features"
    )
    scores = score_quality(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA), "text"),
        make_df(spark, urls, URL_SCHEMA),
    )
    assert collect_multiset(scores.select("doc_id")) == collect_multiset(
        docs.select("doc_id")
    )
    assert {row.host for row in scores.collect()} == {"s", "odd", "a.test", None}
    retained_rows = collect_multiset(drop_low_quality(docs, scores))
    dropped_ids = {row[0] for row in collect_multiset(docs) - retained_rows}
    assert not retained_rows - collect_multiset(docs) and dropped_ids - set(
        range(1003, 1008)
    ) == {*range(0, 80, 4), 1000, 1001, 1002}


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(1, "a text"), (2, None)], [(0.5, True), (0.0, False)])],
)
def test_keeps_all_non_blank_documents_when_labels_are_empty(spark, rows, expected):
    scores = score_quality(
        make_df(spark, rows),
        make_df(spark, [], LABEL_SCHEMA),
        make_df(spark, [], URL_SCHEMA),
    )
    assert (
        scores.orderBy("doc_id").select("quality_score", "keep").collect() == expected
    )
