from collections import Counter

import pytest

from pagetempo.llm.mixing import (
    assign_cyclic_weights,
    compute_document_stats,
    plan_mix,
    sample_mix,
    with_copy_counts,
)
from pagetempo.llm.queries import build_production_plan, source_mix
from tests.llm.corpus import (
    collect_multiset,
    make_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["", "B", "a", *(f"s{i:03}" for i in range(200)), "￮", "😀", None]
    weights = assign_cyclic_weights(
        make_df(spark, [(1, "x", None, source) for source in sources[::-1] * 2]),
        (5, 2, 1),
    )
    assert dict(weights.collect()) == {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 590, "d": 0, None: 300}
    docs = make_df(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    # Of the 1,500-word budget, a and b are capped at 20 and 200. The null source's share is then two thirds of the
    # remaining 1,280, which exceeds its cap of 600.
    targets = dict(
        build_production_plan(compute_document_stats(docs))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx({"a": 20, "b": 200, "c": 680, "d": 0, None: 600})


def test_threshold_sampling_matches_sorted_selection_and_nests_across_budgets(spark):
    source = "elt(1 + int(id % 3), 'big', 'small', 'unwanted') AS source"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('w ', 1 + id % 17) AS text", source
    )
    doc_stats = compute_document_stats(docs)
    budgets = (0.1, 0.35, 0.9)
    weights = spark.sql(
        "VALUES ('big', 3.0), ('small', 1.0), ('absent', 9.0) AS weights(source, weight)"
    )
    rows = (
        with_copy_counts(doc_stats, plan_mix(doc_stats, weights, budgets, 3))
        .toPandas()
        .sort_values("draw")
    )
    for (source, budget), group in rows.groupby(["source", "budget"]):
        target = (
            budget
            * rows["size"].sum()
            / len(budgets)
            * {"big": 0.75, "small": 0.25, "unwanted": 0}[source]
        )
        epochs, remainder = divmod(round(target), group["size"].sum())
        assert group.target.iloc[0] == pytest.approx(target)
        assert (
            group.copies
            == epochs + (group["size"].cumsum() - group["size"] / 2 <= remainder)
        ).all()
    assert (
        rows.pivot(index="doc_id", columns="budget", values="copies")
        .diff(axis=1)
        .min()
        .min()
        >= 0
    )


def test_edge_case_rows_are_sized_and_sampled_unchanged(spark):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_documents()),
        "size",
        "draw",
        "copies",
        "budget",
        "target",
    )
    doc_stats = compute_document_stats(docs)
    assert Counter(size for (size,) in doc_stats.select("size").collect()) == {
        0: 3,
        1: 2,
        2: 1,
        4: 1,
        60: 4,
        80_000: 1,
    }
    plan = build_production_plan(doc_stats)
    mix = sample_mix(docs, plan, 1.5)
    planned_rows = with_copy_counts(doc_stats, plan).collect()
    assert mix.columns == docs.columns and set(collect_multiset(mix)) <= set(
        collect_multiset(docs)
    )
    assert collect_multiset(mix.select("doc_id")) == Counter(
        (row.doc_id,) for row in planned_rows for _ in range(row.copies)
    )
    assert len(planned_rows) == len(make_edge_case_documents()) and {
        row.copies for row in planned_rows
    } <= {1, 2}


def test_source_mix_meets_targets_deterministically_without_sorts_or_udfs(spark, shop):
    mix = source_mix(spark, shop)
    for _, rows in mix.toPandas().groupby("source"):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max() / 2 + 1
        assert (rows.taken <= 2 * rows["size"]).all()
    assert collect_multiset(mix) == collect_multiset(source_mix(spark, shop))
    assert not any(
        operator in mix._jdf.queryExecution().executedPlan().toString()
        for operator in ("Sort", "Python", "Arrow")
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = make_df(spark, rows)
    assert (
        sample_mix(
            docs, build_production_plan(compute_document_stats(docs)), 1.5
        ).count()
        == 0
    )
