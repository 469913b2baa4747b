"""Five-stage pipeline that turns crawled documents into the token ids of a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All stages except the last return
unmodified rows of `docs`, including any extra columns, so they can be run, persisted and inspected independently.
No stage truncates long texts, and empty input produces empty output. Stages that pass text to Python workers set
the session's Arrow batch byte limit if it is not already set.
"""

from pyspark.sql import DataFrame, SparkSession

from pagetempo.llm import queries
from pagetempo.llm.frames import limit_arrow_batch_size
from pagetempo.llm.language import fit_language_network, filter_by_language_score
from pagetempo.llm.mixing import compute_document_stats, sample_mix
from pagetempo.llm.pieces import encode_texts, read_piece_model
from pagetempo.llm.quality import drop_low_quality
from pagetempo.llm.simhash import deduplicate_by_simhash
from pagetempo.sources.scratch import LoopCheckpointer


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. Rows with a null `lang` are scored like any other, and
    duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_network(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text and site.

    Null and blank texts are dropped, and documents with a probability of exactly 0.5 are kept. A null id or source
    is not penalized, and duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    return drop_low_quality(docs, queries.score_corpus_quality(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Duplicate rows are reduced to one. Null ids sort last, and null and blank texts form a single cluster.
    """
    limit_arrow_batch_size(spark)
    return deduplicate_by_simhash(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    A null source sorts last, null and blank texts count as zero words, and duplicate rows are sampled identically.
    """
    return sample_mix(
        docs,
        queries.build_production_plan(compute_document_stats(docs)),
        queries.MIX_BUDGET,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as piece ids, including duplicates. Null text yields null, and empty text an empty array."""
    limit_arrow_batch_size(spark)
    model = read_piece_model(spark, queries.piece_model_path())
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), model)


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    checkpointer = LoopCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
