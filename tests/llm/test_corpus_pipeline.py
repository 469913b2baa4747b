from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from pagetempo.llm.frames import BATCH_LIMIT, TEXT_BATCH_BYTES, limit_arrow_batch_size
from pagetempo.llm.queries import read_corpus_table, piece_model_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    PAGE_SCHEMA,
    collect_multiset,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)


def write_corpus(data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    for name, rows, schema in (
        ("documents", documents, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
        ("pages", [], PAGE_SCHEMA),
    ):
        pq.write_table(table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean = [
        (n, prose(n, 30 + 5 * n, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["ka", "ör"] * 45)
    ]
    # Synthetic low-quality documents.
    low_quality = [(100 + n, f"KAKI{n}!! " * 80, "ka", "s0") for n in range(20)]
    duplicates = [
        (200, clean[4][1], "ka", "s1"),
        (201, clean[88][1].replace(" ", "  ", 1) + " ka", "ka", None),
        clean[7],
    ]
    labels = [(n, 1) for n in range(60)] + [(100 + n, 0) for n in range(12)]
    data_dir = write_corpus(
        tmp_path, clean + low_quality + duplicates + make_edge_case_documents(), labels
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"),
        "score",
        "keep",
        "copies",
        "ids",
    )
    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(
        df.dtypes == docs.dtypes
        and set(collect_multiset(df)) <= set(collect_multiset(docs))
        for df in stage_dfs[1:-1]
    )

    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]
    raw, language_filtered, quality_filtered, deduplicated, mixed, encoded = id_counts
    assert set(raw - language_filtered) == {1000, 1001, 1002, 1003}
    assert set(language_filtered - quality_filtered) - set(range(1004, 1008)) == set(
        range(100, 120)
    )
    assert quality_filtered - deduplicated == {7: 1, 200: 1, 201: 1, 1050: 1}
    # One document has most of the words, so the other sources hit their caps and its source gets the remaining budget (1.36x its size).
    assert (
        all(mixed[doc_id] == 2 for doc_id in range(90))
        and mixed[1007] == 1
        and encoded == mixed
    )
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    assert sorted(
        tokenizer.decode(row.ids) for row in stage_dfs[5].collect()
    ) == sorted(row.text for row in stage_dfs[4].collect())


def test_arrow_batch_size_is_limited_unless_set_in_session(spark, settings):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes() -> int:
        limit_arrow_batch_size(spark)
        texts = spark.range(0, 200, 1, 1).selectExpr(
            "repeat(string(id % 10), 100000) AS text"
        )
        return max(
            size for (size,) in texts.mapInArrow(get_batch_sizes, "size long").collect()
        )

    settings({BATCH_LIMIT: "16m"})
    assert get_max_batch_bytes() > 3 * TEXT_BATCH_BYTES
    spark.conf.unset(BATCH_LIMIT)
    assert get_max_batch_bytes() < 1.1 * TEXT_BATCH_BYTES


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (
        result.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "round_trip"]
        and result.count() == 0
    )
