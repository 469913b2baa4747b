import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pagetempo.llm.arrays import TextBlock
from pagetempo.llm.language import (
    ByteConvNet,
    fit_language_network,
    filter_by_language_score,
    with_language,
)
from pagetempo.llm.queries import read_corpus_table, language_predictions
from tests.llm.corpus import (
    collect_multiset,
    make_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELLED_ROWS = [
    (i, prose(i, lang=lang), lang) for i, lang in enumerate(["ka"] * 30 + ["ör"] * 6)
]


@pytest.fixture(scope="module")
def network(spark):
    return fit_language_network(
        make_df(spark, LABELLED_ROWS + make_edge_case_documents()), training_steps=60
    )


def test_held_out_accuracy_without_label_leakage(spark, shop, tmp_path):
    docs = read_corpus_table(spark, shop, "documents")
    predictions = language_predictions(spark, shop)
    scored_docs = docs.join(predictions, "doc_id")
    held_out = (
        scored_docs.filter("held_out")
        .select(col("lang") == col("lang_pred"), "score")
        .collect()
    )
    assert (
        200 < len(held_out) < 300
        and np.mean([is_correct for is_correct, _ in held_out]) > 0.97
    )
    assert all(0 <= score <= 1 for _, score in held_out)
    mislabelled_docs = scored_docs.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    ).select(docs.columns)
    pq.write_table(mislabelled_docs.toArrow(), tmp_path / "documents.parquet")
    columns = ("doc_id", "lang_pred", F.round("score", 3))
    assert collect_multiset(
        language_predictions(spark, str(tmp_path)).select(*columns)
    ) == collect_multiset(predictions.select(*columns))


def test_prediction_uses_full_text(spark, network):
    text = prose(1, 2000, "ka") + " " + prose(2, 6000, "ör")
    row = with_language(make_df(spark, [(1, text, "ka")]), network).first()
    assert row.lang_pred == "ör" and row.score == pytest.approx(
        1 - len(prose(1, 2000)) / len(text.encode()), abs=0.02
    )


def test_edge_case_rows_are_preserved_and_texts_without_letters_are_undetermined(
    spark, network
):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_documents()), "score", "LANG_PRED"
    )
    rows = with_language(docs, network).collect()
    assert len(rows) == len(make_edge_case_documents()) and {
        row["a.b c"] for row in rows
    } == {"mine"}
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (n, 0.0) for n in range(1000, 1004)
    }
    assert collect_multiset(
        filter_by_language_score(docs, network)
    ) == collect_multiset(docs.filter("doc_id IS NULL OR doc_id >= 1004"))


@pytest.mark.parametrize(
    "rows, expected",
    [([], "und"), ([(1, "text"), (2, "", "ka")], "und"), (LABELLED_ROWS[:1], "ka")],
)
def test_handles_insufficient_training_data(spark, rows, expected):
    model = fit_language_network(make_df(spark, rows))
    assert (
        with_language(make_df(spark, [(1, "text")]), model).first().lang_pred
        == expected
    )
    assert with_language(make_df(spark, []), model).collect() == []
    filtered_docs = filter_by_language_score(
        make_df(spark, [(1, "text"), (2, "123"), (3, None)]), model
    )
    assert [row.doc_id for row in filtered_docs.collect()] == [1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1])
    network = ByteConvNet(["a", "b"], (1, 3), 2, rng)
    block = TextBlock.of(pa.array(["kakimu", "örsch"]))
    network.output += rng.standard_normal(network.output.shape)
    windows = network.windows(block, block.bounds[:-1], block.bounds[1:])
    for weight, gradient in zip(network.weights(), network.gradients(windows, labels)):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            weight[max_grad_index] += delta
            losses.append(-np.log(network.shares(block)[[0, 1], labels]).mean())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[max_grad_index], rel=0.02
        )
