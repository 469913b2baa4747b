"""Queries that run each operator with production settings on a full table of a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    crc32,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    sha1,
    transform,
    translate,
)

from pagetempo.llm.archive import write_archive
from pagetempo.llm.cap_filters import cluster_embeddings
from pagetempo.llm.frames import limit_arrow_batch_size
from pagetempo.llm.language import fit_language_network, with_language
from pagetempo.llm.licences import load_builtin_licences, with_licences
from pagetempo.llm.mixing import (
    assign_cyclic_weights,
    compute_document_stats,
    plan_mix,
    with_copy_counts,
)
from pagetempo.llm.neighbours import build_index, find_nearest_neighbours
from pagetempo.llm.pieces import encode_texts, read_piece_model
from pagetempo.llm.pseudo_likelihood import fit_window_network, with_pseudo_likelihood
from pagetempo.llm.quality import score_quality
from pagetempo.llm.simhash import cluster_by_simhash
from pagetempo.sources.scratch import new_scratch_path

WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_COSINE = 0.98
QUERY_STRIDE, NEIGHBOURS = 20, 20
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a context-window network trained on all documents."""
    limit_arrow_batch_size(spark)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudo_likelihood(docs, fit_window_network(docs)).drop("text")


def build_production_plan(doc_stats: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1, a budget of 1.5x the total word count and at most two epochs."""
    return plan_mix(
        doc_stats,
        assign_cyclic_weights(doc_stats, WEIGHT_CYCLE),
        [MIX_BUDGET],
        MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the number of words sampled from it."""
    doc_stats = compute_document_stats(read_corpus_table(spark, data_dir, "documents"))
    mixed = with_copy_counts(doc_stats, build_production_plan(doc_stats)).withColumn(
        "taken", col("size") * col("copies")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production SentencePiece model in `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids and report whether they round-trip to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, read_piece_model(spark, piece_model_path()))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return with_language(
        docs, fit_language_network(docs.filter(~col("held_out")))
    ).drop("text", "lang")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors by cosine similarity, returning edge count, cluster id and representative flag."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def score_corpus_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score documents using the corpus labels. Pages are matched to documents by the trailing id in the URL path."""
    labels, pages = (
        read_corpus_table(docs.sparkSession, data_dir, name)
        for name in ("labels", "pages")
    )
    doc_id = regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.html?|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    return score_quality(docs, labels, pages.select(doc_id.alias("doc_id"), "url"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality from its text and other documents on its site."""
    return score_corpus_quality(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    ).drop("text_hash")


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document, along with their match positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_licences(docs, load_builtin_licences(spark)).select(
        "doc_id", "licences", "matches"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is a multiple of 20."""
    index = build_index(read_corpus_table(spark, data_dir, "embeddings"))
    return find_nearest_neighbours(index, col("vec_id") % QUERY_STRIDE == 0, NEIGHBOURS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, read them back through its index, and return payload sizes and digests."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = write_archive(pages, new_scratch_path(spark, "archive"))
    return archive.read(archive.find(pages, "capture")).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        _hex_to_base32(sha1("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _hex_to_base32(digest: Column) -> Column:
    """Convert each chunk of ten hex digits to eight base-32 digits, then translate to the RFC 4648 alphabet."""
    hex_chunks = regexp_extract_all(digest, lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(
        array_join(base32_chunks, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


# DuckDB reference implementations of two of the queries, used by the tests to compute expected results.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
), originals AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::INT] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM embeddings AS one JOIN embeddings AS other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.embedding::DOUBLE[], other.embedding::DOUBLE[]) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id,
       min(origin) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""
